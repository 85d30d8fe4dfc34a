"""Incrementally update the layers from the change feed, without a full reload.

Each table tracks its applied changes, including deletes, so batches can arrive out of order and be
replayed safely. The applied-changes log is written last, so an interrupted batch is reapplied.
"""

from pyspark.sql import DataFrame

from faultdesk.operators.changes import (
    get_latest_changes,
    filter_newer_changes,
    get_upsert_rows,
)
from faultdesk.operators.decision_history import (
    HISTORY_SCHEMA,
    build_decision_history,
    derive_decisions,
)
from faultdesk.operators.keyed import join_null_safe, join_salted
from faultdesk.operators.layers import to_gold, to_silver
from faultdesk.sources.files import Folder
from faultdesk.sources.lakehouse import Lakehouse
from faultdesk.sources.scratch import materialize
from faultdesk.sources.tables import PartitionedTable, Table


def merge_into_bronze(lake: Lakehouse, changes_df: DataFrame) -> None:
    """Apply a batch of inserts, updates and deletes to the bronze table."""
    bronze = _require_mergeable(lake.bronze)
    unapplied_df = _get_unapplied_changes(bronze, changes_df)
    bronze.upsert(unapplied_df.select("ticket"), get_upsert_rows(unapplied_df))
    _record_applied_changes(bronze, unapplied_df)


def merge_into_silver_and_gold(lake: Lakehouse, changes_df: DataFrame) -> None:
    """Apply a batch of changes to the silver table and recompute gold for the affected sectors.

    Both tables are partitioned into the same sector buckets. A single two-column scan of silver
    finds the partitions that lose a row; after that, only those and the ones that gain a row are
    read or written. They are marked stale before silver is updated, because the upsert overwrites
    each ticket's previous sector.
    """
    silver = _require_mergeable(lake.silver)
    gold = _require_mergeable(lake.gold)
    silver.finish_rewrite()
    unapplied_df = _get_unapplied_changes(silver, changes_df)
    keys_df = unapplied_df.select("ticket")
    upserts_df = to_silver(get_upsert_rows(unapplied_df))
    affected_partitions = silver.locate(keys_df) | silver.partitions_of(upserts_df)
    gold.mark_stale(affected_partitions)

    silver.upsert(keys_df, upserts_df, affected_partitions)
    if stale_partitions := gold.stale_partitions():
        gold.rewrite_stale(to_gold(silver.read_partitions(stale_partitions)))
    _record_applied_changes(silver, unapplied_df)


def update_decision_history(lake: Lakehouse, changes_df: DataFrame) -> DataFrame:
    """Update the decision history of the changed tickets and return the full history table.

    A late-arriving change can split an existing interval, so the decision after every individual
    change is also stored.
    """
    partitioning = lake.layout.by_key("ticket")
    source = "ticket_changes"
    decisions_table = lake.partitioned_table(
        "silver", "decisiones", "Advice by change", source, partitioning
    )
    history_table = lake.partitioned_table(
        "gold", "historial", "Advice over time", source, partitioning
    )
    batch_df = materialize(derive_decisions(changes_df))
    decisions_table.create(dict(batch_df.dtypes))
    history_table.create(HISTORY_SCHEMA)

    existing_df = decisions_table.read_partitions(
        decisions_table.partitions_of(batch_df)
    )
    new_df = materialize(
        join_null_safe(
            batch_df, existing_df.select("cambio_id"), ["cambio_id"], "left_anti"
        )
    )
    keys_df = materialize(new_df.select("ticket").distinct())
    prior_df = join_salted(existing_df, keys_df, ["ticket"], "left_semi")
    history_table.upsert(
        keys_df,
        build_decision_history(prior_df.unionByName(new_df)),
        history_table.locate(keys_df),
    )
    decisions_table.append(new_df)
    return history_table.read()


def _require_mergeable(table: Table) -> PartitionedTable:
    if not isinstance(table, PartitionedTable):
        raise ValueError(f"{table.name} can take changes only in a mergeable lakehouse")
    return table


def _get_applied_changes_folder(table: Table) -> Folder:
    # Stored inside the table's folder so that a full reload resets the applied-changes log.
    return Folder(table.spark, f"{table.path}/_merge/applied")


def _get_unapplied_changes(table: Table, changes_df: DataFrame) -> DataFrame:
    applied_folder = _get_applied_changes_folder(table)
    applied_folder.create()
    applied_df = table.spark.read.schema("ticket string, cambio_id bigint").parquet(
        applied_folder.path
    )
    return materialize(filter_newer_changes(get_latest_changes(changes_df), applied_df))


def _record_applied_changes(table: Table, changes_df: DataFrame) -> None:
    changes_df.select("ticket", "cambio_id").write.parquet(
        _get_applied_changes_folder(table).path, mode="append"
    )
