"""Tests for incrementally merging the change feed into the stored layers."""

from dataclasses import replace
from pathlib import Path

import pytest

from faultdesk.operators.layers import to_gold, to_silver
from faultdesk.plans import incremental
from faultdesk.plans.incremental import merge_into_bronze, merge_into_silver_and_gold
from faultdesk.schema import CHANGE
from faultdesk.sources.lakehouse import Layout
from faultdesk.sources.tables import PartitionedTable
from tests.builders import time_at, make_change, create_df, ticket
from tests.compare import assert_same_frames
from tests.overrides import stopped_at

DAY = 24 * 60

UNCHANGED_TICKETS = [ticket("old", start=-90 * DAY, cable_padre="CP_QUIET")] * 2 + [
    ticket(None)
]
NEIGHBOUR_TICKET = ticket("neighbour", restablecio_autonomo=True)
INITIAL_SNAPSHOT = [
    *UNCHANGED_TICKETS,
    NEIGHBOUR_TICKET,
    ticket("moved"),
    ticket("moved", clientes_afectados=7),
    ticket("alone", start=-40 * DAY, cable_padre="CP_ALONE"),
    ticket("reopened"),
]
MOVED_TICKET = ticket("moved", start=40 * DAY, end=41 * DAY, cable_padre=None)
LATE_CHANGES = [
    make_change(1, "U", ticket("alone")),
    make_change(2, "U", ticket("moved", adjuntos=1)),
]
CHANGES = [
    make_change(3, "U", MOVED_TICKET),
    make_change(4, "D", {"ticket": "alone"}),
    make_change(5, "U", ticket("reopened", end=None)),
    make_change(6, "I", ticket("new")),
    make_change(7, "D", {"ticket": None}),
]
EXPECTED_MERGED_TICKETS = [
    *UNCHANGED_TICKETS,
    NEIGHBOUR_TICKET,
    MOVED_TICKET,
    ticket("reopened", end=None),
    ticket("new"),
]


@pytest.fixture
def mergeable(lake):
    return replace(lake, mergeable=True, layout=Layout(buckets=64))


@pytest.fixture
def with_bronze(spark, mergeable):
    mergeable.bronze.replace(create_df(spark, INITIAL_SNAPSHOT))
    return mergeable


def get_data_files(table, ticket_id):
    files_df = (
        table.snapshot()
        .filter(f"ticket = '{ticket_id}'")
        .selectExpr("input_file_name()")
    )
    return {row[0] for row in files_df.collect()}


def assert_merged(lake):
    expected_silver_df = to_silver(create_df(lake.spark, EXPECTED_MERGED_TICKETS))
    assert_same_frames(lake.silver.read(), expected_silver_df)
    assert_same_frames(lake.gold.read(), to_gold(expected_silver_df))


def test_late_and_replayed_batches_do_not_revert_updates_or_deletes(spark, with_bronze):
    original_files = get_data_files(with_bronze.bronze, "old")
    for batch in (CHANGES, LATE_CHANGES, CHANGES):
        merge_into_bronze(with_bronze, create_df(spark, batch, CHANGE))
    assert_same_frames(
        with_bronze.bronze.read(), create_df(spark, EXPECTED_MERGED_TICKETS)
    )
    assert get_data_files(with_bronze.bronze, "old") == original_files


def test_merge_recovers_from_crash_during_partition_overwrite(spark, with_bronze):
    changes_df = create_df(spark, CHANGES, CHANGE)
    overwritten_files = get_data_files(with_bronze.bronze, "neighbour")
    with stopped_at(PartitionedTable, "_swap_in"):
        merge_into_bronze(with_bronze, changes_df)
    for file in overwritten_files:
        Path(file.removeprefix("file://")).unlink()
    with pytest.raises(LookupError, match="unfinished"):
        with_bronze.bronze.read()
    merge_into_bronze(with_bronze, changes_df)
    assert_same_frames(
        with_bronze.bronze.read(), create_df(spark, EXPECTED_MERGED_TICKETS)
    )


def test_full_reload_resets_applied_change_tracking(spark, with_bronze):
    changes_df = create_df(spark, CHANGES, CHANGE)
    merge_into_bronze(with_bronze, changes_df)
    with_bronze.bronze.replace(create_df(spark, INITIAL_SNAPSHOT))
    merge_into_bronze(with_bronze, changes_df)
    assert_same_frames(
        with_bronze.bronze.read(), create_df(spark, EXPECTED_MERGED_TICKETS)
    )


def test_merge_rejects_mismatched_partition_layout(spark, with_bronze):
    weekly_lake = replace(with_bronze, layout=Layout(period="week"))
    with pytest.raises(ValueError, match="not laid out for this merge"):
        merge_into_bronze(weekly_lake, create_df(spark, CHANGES, CHANGE))


def test_late_change_splits_history_interval_and_replay_is_idempotent(spark, lake):
    def update_and_collect_history(*changes):
        batch = [
            {**change, "ts_cambio": time_at(change["cambio_id"])} for change in changes
        ]
        history_df = incremental.update_decision_history(
            lake, create_df(spark, batch, CHANGE)
        )
        return sorted(history_df.drop("ticket", "accion_recomendada").collect())

    open_ticket_changes = [
        make_change(change_id, "U", ticket(end=None)) for change_id in (1, 3, 3, 4)
    ]
    assert update_and_collect_history(
        *open_ticket_changes, make_change(5, "D", {"ticket": "T1"})
    ) == [
        (1, "abierto", None, 1, 3, time_at(1), time_at(5)),
        (2, "borrado", None, 5, 1, time_at(5), None),
    ]
    assert update_and_collect_history(
        make_change(2, "U", ticket(nodo_vip=True)), *open_ticket_changes
    ) == [
        (1, "abierto", None, 1, 1, time_at(1), time_at(2)),
        (2, "cerrado", "P2", 2, 1, time_at(2), time_at(3)),
        (3, "abierto", None, 3, 2, time_at(3), time_at(5)),
        (4, "borrado", None, 5, 1, time_at(5), None),
    ]
