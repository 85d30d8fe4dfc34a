"""Test streaming jobs with out-of-order files and mid-batch failures."""

import os
import time
from pathlib import Path

import pytest

from faultdesk.operators.keyed import prefilter_by_keys
from faultdesk.operators.layers import to_bronze
from faultdesk.plans.alerting import get_audit_log
from faultdesk.queries.crosscheck import load_sql
from faultdesk.sources.feeds import (
    ALARMS,
    CHANGES,
    EXPORT,
    MAX_FILE_AGE_CONF_KEY,
    READINGS,
    TICKETS,
)
from faultdesk.sources.landing import stream_landing_csv, write_landing_csv
from faultdesk.sources.tables import AppendOnlyTable, PartitionedTable
from faultdesk.streaming import ingest, monitoring, tickets
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    time_at,
    append_source_file,
    create_df,
    build_gold_df,
    ticket,
    write_source_tables,
)
from tests.compare import assert_same_frames, assert_same_rows, run_sql
from tests.overrides import session_settings, stopped_at

TABLES = generate_edge_case_tables(seed=11, size=240)


@pytest.fixture
def data_dir(tmp_path):
    return write_source_tables(tmp_path / "data")


def run_three_batches_with_replay(data_dir, feeds, start_stream, crash_context):
    """Run the stream after each of three input batches, crashing the second to force a replay."""
    for batch_index in range(3):
        for feed in feeds:
            append_source_file(data_dir, feed, TABLES[feed.name][batch_index::3])
        if batch_index == 1:
            with crash_context:
                start_stream().awaitTermination()
        else:
            start_stream().awaitTermination()


def crash_after_upsert():
    return stopped_at(PartitionedTable, "upsert", after=True)


def assert_matches_sql(table, query_name, data_dir):
    expected = run_sql(load_sql(query_name), data_dir)[1]
    assert expected
    assert_same_rows(table.read().collect(), expected)


def test_sector_statistics(spark, lake, data_dir):
    def start_stream():
        return tickets.stream_sector_statistics(lake, TICKETS.stream(spark, data_dir))

    run_three_batches_with_replay(
        data_dir, [TICKETS], start_stream, crash_after_upsert()
    )
    assert_matches_sql(
        tickets.get_sector_statistics_table(lake), "stream_sector_stats", data_dir
    )


def test_open_backlog(spark, lake, data_dir):
    append_source_file(data_dir, TICKETS, TABLES[TICKETS.name])

    def start_stream():
        snapshot_df = TICKETS.read(spark, data_dir)
        return tickets.stream_open_backlog(
            lake, snapshot_df, CHANGES.stream(spark, data_dir)
        )

    run_three_batches_with_replay(
        data_dir, [CHANGES], start_stream, stopped_at(PartitionedTable, "_swap_in")
    )
    assert_matches_sql(tickets.get_backlog_table(lake), "stream_open_backlog", data_dir)


def test_power_cuts(spark, lake, data_dir):
    def start_stream():
        return monitoring.stream_power_cuts(lake, READINGS.stream(spark, data_dir))

    run_three_batches_with_replay(
        data_dir, [READINGS], start_stream, crash_after_upsert()
    )
    assert_matches_sql(
        monitoring.get_power_cuts_table(lake), "stream_power_cuts", data_dir
    )


@pytest.mark.parametrize(
    "last_step", [(AppendOnlyTable, "append_at"), (PartitionedTable, "append")]
)
def test_alarm_matches(spark, lake, data_dir, last_step):
    def start_stream():
        streams = TICKETS.stream(spark, data_dir), ALARMS.stream(spark, data_dir)
        return monitoring.stream_alarm_matches(lake, *streams)

    run_three_batches_with_replay(
        data_dir, [TICKETS, ALARMS], start_stream, stopped_at(*last_step, after=True)
    )
    assert_matches_sql(
        monitoring.get_alarm_matches_log(lake), "stream_ticket_alarm_matches", data_dir
    )


def test_alerts_are_audited_once_across_replays_and_gold_refreshes(spark, lake):
    first, second = (
        ticket(name, requiere_notificacion=True) for name in ("first", "second")
    )
    lake.gold.replace(build_gold_df(spark, [first, first, ticket("quiet")]))
    with stopped_at(AppendOnlyTable, "append_new", after=True):
        tickets.stream_alerts(lake).awaitTermination()
    lake.gold.replace(build_gold_df(spark, [first, second]))
    tickets.stream_alerts(lake).awaitTermination()
    assert sorted(row.ticket for row in get_audit_log(lake).read().collect()) == [
        "first",
        "second",
    ]


def test_landing_files_are_ingested_exactly_once_despite_replays(
    spark, lake, data_dir, tmp_path
):
    landing_dir = tmp_path / "landing"

    def run_ingestion():
        raw_df = stream_landing_csv(spark, str(landing_dir))
        ingest.stream_to_bronze(lake, raw_df).awaitTermination()
        ingest.stream_to_silver(lake).awaitTermination()

    for batch_index in range(2):
        rows = TABLES[EXPORT.name][batch_index::2]
        append_source_file(data_dir, EXPORT, rows)
        # Each week's files have an extra column and a different column order.
        export_df = create_df(spark, rows, EXPORT.schema).select(
            sorted(EXPORT.schema, reverse=batch_index == 1)
        )
        write_landing_csv(export_df, str(landing_dir / f"week{batch_index}"))
        run_ingestion()
        # Delete the checkpoint commit files so each stream replays its last batch.
        for commit_file in tmp_path.glob(f"lake/*/*/_stream/commits/*{batch_index}*"):
            commit_file.unlink()
    run_ingestion()
    assert_same_frames(lake.bronze.read(), to_bronze(EXPORT.read(spark, data_dir)))
    assert_matches_sql(lake.silver, "stream_landing_to_silver", data_dir)


@pytest.mark.parametrize(
    ("settings", "sectors"),
    [({}, {"new", "old"}), ({MAX_FILE_AGE_CONF_KEY: "30d"}, {"new"})],
)
def test_old_file_is_ingested_unless_max_file_age_is_set(
    spark, lake, data_dir, settings, sectors
):
    for sector, age_days in (("new", 0), ("old", 365)):
        mtime = time.time() - age_days * 24 * 3600
        os.utime(
            append_source_file(data_dir, TICKETS, [ticket(cable_padre=sector)]),
            (mtime, mtime),
        )
        with session_settings(spark, settings):
            stream_df = TICKETS.stream(spark, data_dir)
        tickets.stream_sector_statistics(lake, stream_df).awaitTermination()
    stored_rows = tickets.get_sector_statistics_table(lake).read().collect()
    assert {row.cable_padre for row in stored_rows} == sectors


def test_stream_rejects_table_loaded_by_batch_job(spark, lake, tmp_path):
    lake.bronze.replace(create_df(spark, [ticket()]))
    with pytest.raises(ValueError, match="loaded by a batch job"):
        ingest.stream_to_bronze(lake, stream_landing_csv(spark, str(tmp_path)))


def corrupt_files(folder, pattern):
    """Corrupt the matching files so that any attempt to read them fails."""
    files = list(Path(folder.removeprefix("file:")).glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"corrupted for the test")


def test_readings_batch_reads_only_affected_day_partitions(spark, lake, data_dir):
    def ingest_power_cut_readings(*days):
        reading = {"cable_padre": "CP_1", "fuente_voltaje": 45.0}
        times = [
            dict.fromkeys(["ts", "recibido"], time_at(day * 24 * 60)) for day in days
        ]
        append_source_file(
            data_dir,
            READINGS,
            [
                reading | time_fields | {"nodo_id": n}
                for time_fields in times
                for n in (1, 2)
            ],
        )
        monitoring.stream_power_cuts(
            lake, READINGS.stream(spark, data_dir)
        ).awaitTermination()

    ingest_power_cut_readings(0, 1, 3)
    corrupt_files(lake.root, "*/*/ventana_inicio_day=*/*.parquet")
    ingest_power_cut_readings(2)
    assert (
        monitoring.get_power_cuts_table(lake).read_partitions([20251008]).count() == 1
    )


def test_upsert_by_key_reads_only_affected_bucket(spark, lake):
    table = lake.partitioned_table(
        "gold", "keyed", "Numbers", "a test", lake.layout.by_key("id")
    )
    table.replace(spark.range(100))
    (target_bucket,) = table.locate(spark.range(1))
    corrupt_files(table.path, f"id_mod_8=[!{target_bucket}]/*.parquet")
    table.upsert(spark.range(1), spark.range(0))
    assert table.read_partitions([target_bucket]).filter("id = 0").isEmpty()


def test_log_skips_empty_appends_and_prefilters_without_shuffle(spark, lake):
    log = lake.log("gold", "numbers", "Numbers", "a test")
    log.append(spark.range(1000))
    assert log.append_new(spark.range(5), ["id"]).isEmpty()
    assert log.batches() == {1}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = prefilter_by_keys(log.read(), spark.range(5))
        assert (
            "hashpartitioning"
            not in filtered_df._jdf.queryExecution().executedPlan().toString()
        )
        assert filtered_df.count() == 5
