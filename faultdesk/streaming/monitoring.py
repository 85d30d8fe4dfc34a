"""Streaming jobs over monitoring data: power cut detection and ticket-to-alarm matching.

Files may arrive out of order, and a watermark would silently drop late rows. State is therefore
kept in time-partitioned tables instead of the state store, which would grow unbounded without a
watermark. Each micro-batch reads back only the time range that it covers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from faultdesk.functions.network import ELEMENT_KEY, HAS_ELEMENT
from faultdesk.operators.alarms import (
    SAME_OUTAGE_MINUTES,
    get_reported_outages,
    match_outages_to_alarms,
)
from faultdesk.operators.keyed import join_null_safe
from faultdesk.operators.power import (
    SECTOR_WINDOW_KEYS,
    get_windowed_battery_readings,
    detect_power_cuts,
)
from faultdesk.sources.lakehouse import Lakehouse
from faultdesk.sources.tables import AppendOnlyTable, PartitionedTable
from faultdesk.streaming.runner import cached, start_foreach_batch


def get_power_cuts_table(lake: Lakehouse) -> PartitionedTable:
    """Return the target table of ``stream_power_cuts``."""
    return lake.partitioned_table(
        "gold",
        "cortes_electricos",
        description="Sectors and quarters of an hour with several nodes on battery",
        source="power_readings",
        partitioning=lake.layout.by_time("ventana_inicio"),
    )


def get_alarm_matches_log(lake: Lakehouse) -> AppendOnlyTable:
    """Return the append-only target table of ``stream_alarm_matches``."""
    description = "Tickets and alarms that report the same drop"
    return lake.log(
        "gold", "alarmas_de_tickets", description, "tickets_noc and monitor_alarms"
    )


def stream_power_cuts(
    lake: Lakehouse, readings_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert one row per sector and window with a likely power cut as readings arrive.

    A replayed batch appends duplicate readings, which affect neither distinct counts nor minimums.
    """
    cuts_table = get_power_cuts_table(lake)
    battery_df = get_windowed_battery_readings(readings_df)
    state_table = lake.partitioned_table(
        "silver",
        "nodos_en_bateria",
        "Nodes on battery, by window",
        cuts_table.source,
        cuts_table.partitioning,
    )
    state_table.create(dict(battery_df.dtypes))
    cuts_table.create(dict(detect_power_cuts(battery_df).dtypes))

    def upsert_power_cuts(batch_df: DataFrame, _: int) -> None:
        state_table.append(batch_df)
        windows_df = batch_df.select(*SECTOR_WINDOW_KEYS).distinct()
        history_df = state_table.read_around(batch_df)
        with cached(
            detect_power_cuts(
                join_null_safe(history_df, windows_df, SECTOR_WINDOW_KEYS, "left_semi")
            )
        ) as cuts_df:
            cuts_table.upsert(cuts_df.select(*SECTOR_WINDOW_KEYS), cuts_df)

    return start_foreach_batch(
        battery_df, upsert_power_cuts, cuts_table, trigger_interval
    )


def stream_alarm_matches(
    lake: Lakehouse,
    tickets_df: DataFrame,
    alarms_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each ticket-alarm match exactly once, as soon as both records have arrived.

    Every match involves at least one unseen report, so no pair is emitted twice. Reports are added
    to the state table only after their matches are stored under the micro-batch ID.
    """
    matches_table = get_alarm_matches_log(lake)
    reports_df = get_reported_outages(tickets_df).unionByName(
        alarms_df.filter(HAS_ELEMENT).selectExpr(
            "alarma_id", *ELEMENT_KEY, "inicio AS hora_caida"
        ),
        allowMissingColumns=True,
    )
    state_table = lake.partitioned_table(
        "silver",
        "caidas_vistas",
        description="Drops that tickets and alarms have reported",
        source=matches_table.source,
        partitioning=lake.layout.by_time("hora_caida"),
    )
    if not matches_table.exists():
        state_table.replace(lake.spark.createDataFrame([], reports_df.schema).limit(0))
        matches_table.create(
            dict(
                _match_tickets_to_alarms(state_table.read(), state_table.read()).dtypes
            )
        )
    tolerance = f"INTERVAL {SAME_OUTAGE_MINUTES + 1} MINUTES"
    time_bounds_expr = f"explode(array(hora_caida - {tolerance}, hora_caida + {tolerance})) AS hora_caida"

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        history_df = state_table.read_around(batch_df.selectExpr(time_bounds_expr))
        with cached(
            join_null_safe(
                batch_df.distinct(), history_df, batch_df.columns, "left_anti"
            )
        ) as new_df:
            matches_table.append_at(
                batch_id,
                _match_tickets_to_alarms(new_df, new_df.union(history_df)).union(
                    _match_tickets_to_alarms(history_df, new_df)
                ),
            )
            state_table.append(new_df)

    return start_foreach_batch(
        reports_df, append_matches, matches_table, trigger_interval
    )


def _match_tickets_to_alarms(
    ticket_source_df: DataFrame, alarm_source_df: DataFrame
) -> DataFrame:
    return match_outages_to_alarms(
        ticket_source_df.filter("ticket IS NOT NULL").drop("alarma_id"),
        alarm_source_df.filter("ticket IS NULL").withColumnRenamed(
            "hora_caida", "inicio"
        ),
    )
