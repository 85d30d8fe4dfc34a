"""Power cut detection from the backup power supply telemetry of coax nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.decision import (
    MAINS_VOLTS,
    POWER_CUT_NODES,
    is_battery_voltage,
)
from faultdesk.functions.expressions import explode_rows, columns
from faultdesk.functions.network import COAX, HAS_SECTOR, SECTOR_KEY
from faultdesk.functions.times import time_bucket
from faultdesk.operators.keyed import join_null_safe
from faultdesk.operators.ordered import (
    aggregate_as_of,
    agg_preceding,
    agg_following,
    with_running_aggregates_by_time,
    agg_cumulative,
)

# Nodes report every five minutes during a power cut, so readings older than this are stale.
MAX_READING_AGE_MINUTES = 15

SECTOR_WINDOW_KEYS = (*SECTOR_KEY, "ventana_inicio")


def count_nodes_on_battery_at_outage(
    silver: DataFrame,
    readings_df: DataFrame,
    max_age_minutes: int = MAX_READING_AGE_MINUTES,
) -> DataFrame:
    """Count the sector's nodes with a recent battery reading at the start of each coax outage.

    A node increments its sector's count when it reports battery power and decrements it when that
    reading goes stale. Tickets look up the running count, which avoids joining them to readings.
    """
    outages_df = (
        silver.filter(f"tecnologia = '{COAX.name}' AND {HAS_SECTOR}")
        .groupBy("ticket", *SECTOR_KEY, "hora_caida")
        .agg(*columns(nodos_declarados="max(nodos_sector_en_bateria)"))
    )
    deltas_df = _compute_battery_count_deltas(
        readings_df, max_age_minutes
    ).withColumnRenamed("ts", "hora_caida")
    counts_df = aggregate_as_of(
        outages_df,
        deltas_df,
        SECTOR_KEY,
        "hora_caida",
        nodes=agg_cumulative("sum", "change"),
    )
    return join_null_safe(
        outages_df, counts_df, [*SECTOR_KEY, "hora_caida"]
    ).selectExpr(
        "ticket",
        *SECTOR_KEY,
        "hora_caida",
        "coalesce(nodes, 0) AS nodos_en_bateria",
        f"coalesce(nodes, 0) >= {POWER_CUT_NODES} AS corte_de_sector",
        "nodos_declarados",
    )


def find_battery_episodes(
    readings_df: DataFrame, max_gap_minutes: int = MAX_READING_AGE_MINUTES
) -> DataFrame:
    """Sessionize each node's battery readings, with minimum voltage and mains recovery time."""
    node_keys = ["nodo_id"]
    max_gap = f"INTERVAL {max_gap_minutes} MINUTES"
    valid_df = (
        readings_df.filter("fuente_voltaje > 0 AND NOT isnan(fuente_voltaje)")
        .groupBy(*node_keys, "ts")
        .agg(*columns(volts="min(fuente_voltaje)"))
    )
    reading_struct = "struct(ts, volts)"
    continues_episode = (
        f"previous.volts < {MAINS_VOLTS} AND ts - previous.ts <= {max_gap}"
    )
    is_mains_restored = f"next.volts >= {MAINS_VOLTS} AND next.ts - ts <= {max_gap}"
    with_adjacent_df = with_running_aggregates_by_time(
        valid_df,
        node_keys,
        ["ts"],
        previous=agg_preceding("max", reading_struct),
        next=agg_following("min", reading_struct),
    )
    on_battery_df = with_adjacent_df.filter(f"volts < {MAINS_VOLTS}").selectExpr(
        *valid_df.columns,
        f"IF({continues_episode}, NULL, ts) AS start",
        f"IF({is_mains_restored}, next.ts, NULL) AS recovery",
    )
    agg_exprs = columns(
        fin="max(ts)",
        n_lecturas="count(*)",
        voltaje_min="min(volts)",
        vuelta_red="max(recovery)",
    )
    sessionized_df = with_running_aggregates_by_time(
        on_battery_df, node_keys, ["ts"], inicio=agg_cumulative("max", "start")
    )
    return sessionized_df.groupBy(*node_keys, "inicio").agg(*agg_exprs)


def get_windowed_battery_readings(
    readings_df: DataFrame,
    window_minutes: int = MAX_READING_AGE_MINUTES,
    max_delay_hours: int = 24,
) -> DataFrame:
    """Assign battery readings to tumbling windows, dropping late arrivals. Supports streaming."""
    is_on_time = f"recibido <= ts + INTERVAL {max_delay_hours} HOURS"
    return (
        readings_df.filter(f"{is_battery_voltage()} AND {HAS_SECTOR} AND {is_on_time}")
        .withColumn("ventana_inicio", F.window("ts", f"{window_minutes} minutes").start)
        .select(*SECTOR_WINDOW_KEYS, "nodo_id", "fuente_voltaje")
    )


def detect_power_cuts(
    windowed_readings_df: DataFrame, min_nodes: int = POWER_CUT_NODES
) -> DataFrame:
    """Return the sector windows in which at least ``min_nodes`` distinct nodes were on battery."""
    agg_exprs = columns(
        nodos_en_bateria="count(DISTINCT nodo_id)", voltaje_min="min(fuente_voltaje)"
    )
    return (
        windowed_readings_df.groupBy(*SECTOR_WINDOW_KEYS)
        .agg(*agg_exprs)
        .filter(f"nodos_en_bateria >= {min_nodes}")
    )


def _compute_battery_count_deltas(
    readings_df: DataFrame, max_age_minutes: int
) -> DataFrame:
    """Return (sector, ``ts``, ``change``) rows whose running sum is the count of nodes on battery."""
    node_keys = [*SECTOR_KEY, "nodo_id"]
    stale_at = f"max(ts) + INTERVAL {max_age_minutes} MINUTES + INTERVAL 1 MICROSECOND"
    # Readings in the same time bucket form one continuous validity interval. Keeping one row per
    # node and bucket bounds the window partition below by the time range, not the reporting rate.
    intervals_df = (
        readings_df.filter(f"{is_battery_voltage()} AND {HAS_SECTOR}")
        .groupBy(*node_keys, *columns(slot=time_bucket("ts", 60 * max_age_minutes)))
        .agg(*columns(first="min(ts)", stale_at=stale_at))
    )
    previous_stale_at = (
        f"lag(stale_at) OVER (PARTITION BY {', '.join(node_keys)} ORDER BY slot)"
    )
    boundary_events = explode_rows(
        [{"ts": "since", "change": "1"}, {"ts": "stale_at", "change": "-1"}]
    )
    disjoint_intervals_df = intervals_df.withColumn(
        "since", F.expr(f"greatest(first, {previous_stale_at})")
    )
    return disjoint_intervals_df.select(*SECTOR_KEY, boundary_events)
