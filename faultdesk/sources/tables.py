"""Parquet tables in Spark's catalog.

A ``Table`` is overwritten in full, a ``PartitionedTable`` also supports upserts by key, and an
``AppendOnlyTable`` grows in batches. Only append-only tables support concurrent writers.

New data is written to a staging folder and renamed into place, so a failed write leaves the table
intact. Replaced data is kept in the namespace's ``_retired`` folder, for the deployment to expire.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from faultdesk.functions.expressions import quoted
from faultdesk.operators.keyed import join_null_safe, join_salted, prefilter_by_keys
from faultdesk.schema import Schema, to_ddl
from faultdesk.sources.files import Folder

SOURCE_PROPERTY = "faultdesk.source"

# Metadata is stored inside the table's folder: Spark's readers skip names with a leading
# underscore, and replacing the table also resets its metadata.
_DEFINITION_FILE = "_table.json"
_STALE_PARTITIONS_PATH = "_merge/stale"
_JOURNAL_PATH = "_merge/pending"


class Namespace(NamedTuple):
    """A catalog schema and the folder that holds its tables."""

    name: str
    path: str
    description: str

    def create(self, spark: SparkSession) -> None:
        """Create the namespace in the catalog if it does not exist."""
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name}"
            f" COMMENT {quoted(self.description)} LOCATION {quoted(self.path)}"
        )


class _TableDefinition(NamedTuple):
    columns: dict[str, str]
    partition_column: str | None
    location: str
    source: str


@dataclass(frozen=True)
class Table:
    """An external table whose description records the ``source`` that it is built from.

    The definition is also stored with the data and is written last. A partially written table is
    therefore treated as missing, and sessions without a persistent metastore can find earlier tables.
    """

    spark: SparkSession
    namespace: Namespace
    short_name: str
    description: str
    source: str

    @property
    def name(self) -> str:
        """The qualified name in the catalog."""
        return f"{self.namespace.name}.{self.short_name}"

    @property
    def path(self) -> str:
        """The path of the table's folder."""
        return f"{self.namespace.path}/{self.short_name}"

    @cached_property
    def folder(self) -> Folder:
        """The table's folder, used to access metadata files."""
        return Folder(self.spark, self.path)

    @cached_property
    def _parent(self) -> Folder:
        return Folder(self.spark, self.namespace.path)

    @property
    def partition_column(self) -> str | None:
        """The integer partition column, if any. It is used only for layout and hidden from reads."""
        return None

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return bool(self.folder.read_text(_DEFINITION_FILE))

    def register(self) -> None:
        """Register the stored table in this session's catalog if it is missing."""
        if not self.spark.catalog.tableExists(self.name):
            self._add_to_catalog(self._definition())

    def read(self) -> DataFrame:
        """Read the current rows through the catalog."""
        column_names = self._settled_definition().columns
        return self._stored().selectExpr(*column_names)

    def snapshot(self) -> DataFrame:
        """Read a snapshot pinned to the table's current files.

        Every action on the result sees the same data, or fails if the files have been replaced.
        """
        definition = self._settled_definition()
        df = self.spark.read.schema(to_ddl(definition.columns)).parquet(
            definition.location
        )
        return df.selectExpr(*definition.columns)

    def create(self, columns: Schema) -> None:
        """Create an empty table if it does not exist. Safe to call from concurrent runs."""
        if not self.exists():
            self._refuse_foreign_table()
            definition = _TableDefinition(
                dict(columns), self.partition_column, self.path, self.source
            )
            self.folder.publish_text(_DEFINITION_FILE, json.dumps(definition._asdict()))
            self._add_to_catalog(definition)

    def link(self, location: str, columns: Schema, source: str) -> None:
        """Point the table at existing Parquet data in ``location`` without copying it."""
        if self.partition_column:
            raise ValueError(
                f"{self.name} is partitioned, so it has to hold its own data"
            )
        self._refuse_foreign_table()
        with self._parent.draft() as staging_dir:
            self._install(
                staging_dir, columns, Folder(self.spark, location).path, source
            )

    def replace(self, df: DataFrame, source: str | None = None) -> None:
        """Overwrite the table's data and schema, swapping them in after the write completes."""
        self._refuse_foreign_table()
        with self._parent.draft() as staging_dir:
            self._writer(df).parquet(f"{self._parent.path}/{staging_dir}")
            self._install(
                staging_dir, dict(df.dtypes), self.path, source or self.source
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _stored(self) -> DataFrame:
        self.register()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _register_partitions(self, partitions: Iterable[int]) -> None:
        self.register()
        if partition_specs := " ".join(
            f"PARTITION ({self.partition_column} = {n})" for n in partitions
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )

    def _read_folders(self, partitions: Iterable[int]) -> DataFrame:
        dir_names = (
            f"{self.partition_column}={partition}" for partition in sorted(partitions)
        )
        paths = [
            f"{self.path}/{name}" for name in dir_names if self.folder.contains(name)
        ]
        return self.spark.read.schema(to_ddl(self._definition().columns)).parquet(
            *paths
        )

    def _definition(self) -> _TableDefinition:
        definition_json = self.folder.read_text(_DEFINITION_FILE)
        if not definition_json:
            raise LookupError(f"There is no complete table {self.name} in {self.path}")
        return _TableDefinition(**json.loads(definition_json))

    def _settled_definition(self) -> _TableDefinition:
        """Return the definition, or raise if an unfinished merge left partitions missing or stale."""
        if self.folder.read_text(_STALE_PARTITIONS_PATH) or self.folder.read_text(
            _JOURNAL_PATH
        ):
            raise LookupError(
                f"A merge into {self.name} is unfinished; await or repeat it"
            )
        return self._definition()

    def _install(
        self, staging_dir: str, columns: Schema, location: str, source: str
    ) -> None:
        definition = _TableDefinition(
            dict(columns), self.partition_column, location, source
        )
        self._parent.write_text(
            f"{staging_dir}/{_DEFINITION_FILE}", json.dumps(definition._asdict())
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._parent.displace(staging_dir, self.short_name)
        self._add_to_catalog(definition)

    def _refuse_foreign_table(self) -> None:
        """Raise if the name belongs to a catalog table that this library did not register."""
        if self.spark.catalog.tableExists(self.name):
            properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            )
            if SOURCE_PROPERTY not in properties:
                raise ValueError(
                    f"The name {self.name} is taken by a table of another application"
                )

    def _add_to_catalog(self, definition: _TableDefinition) -> None:
        columns, partition_column, location, source = definition
        partition_clause = (
            f"PARTITIONED BY ({partition_column} int)" if partition_column else ""
        )
        self.namespace.create(self.spark)
        try:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(columns)}) USING parquet {partition_clause}"
                f" LOCATION {quoted(location)}"
                f" COMMENT {quoted(f'{self.description}. Source: {source}')}"
                f" TBLPROPERTIES ({quoted(SOURCE_PROPERTY)} = {quoted(source)})"
            )
        except AnalysisException as error:
            # IF NOT EXISTS does not prevent a race with a concurrent run creating the same table.
            if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
        if partition_column:
            self.spark.catalog.recoverPartitions(self.name)


class Partitioning(NamedTuple):
    """A scheme for assigning rows to partitions.

    The column name encodes the scheme, so a job with different settings cannot write to the table.
    ``expression`` computes a row's integer partition value and references only the ``key`` column.
    """

    column: str
    expression: str
    key: str


def partition_by_period(timestamp_col: str, period: str) -> Partitioning:
    """Partition by ``day``, ``week`` or ``month``, so recent changes do not rewrite older data."""
    period_start = (
        f"date({timestamp_col})"
        if period == "day"
        else f"trunc({timestamp_col}, {quoted(period)})"
    )
    partition_expr = f"nvl(int(date_format({period_start}, 'yyyyMMdd')), 0)"
    return Partitioning(f"{timestamp_col}_{period}", partition_expr, timestamp_col)


def partition_by_hash(key_col: str, num_buckets: int) -> Partitioning:
    """Hash-partition into a fixed number of buckets, co-locating rows with the same key."""
    partition_expr = f"int(pmod(xxhash64({key_col}), {num_buckets}))"
    return Partitioning(f"{key_col}_mod_{num_buckets}", partition_expr, key_col)


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table that is updated by rewriting only the affected partitions.

    Multiple partitions cannot be swapped atomically, so their staging folder is first recorded in
    a journal. After an interruption, the next run uses the journal to complete the swap.
    """

    partitioning: Partitioning

    @property
    def partition_column(self) -> str:
        return self.partitioning.column

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows belong to."""
        partitions_df = df.selectExpr(self.partitioning.expression).distinct()
        return {partition for (partition,) in partitions_df.collect()}

    def locate(self, keys_df: DataFrame) -> set[int]:
        """Return the partitions that may hold the keys, scanning only if they lack the partition key."""
        if self.partitioning.key in keys_df.columns:
            return self.partitions_of(keys_df)
        return self.partitions_of(prefilter_by_keys(self.read(), keys_df))

    def read_partitions(self, partitions: Iterable[int]) -> DataFrame:
        """Read the given partitions without listing or opening any other files."""
        self._check_layout()
        return self._read_folders(partitions)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows in the partitions of ``df`` that fall within its min/max key range."""
        key = self.partitioning.key
        partitions, *bounds = df.selectExpr(
            f"collect_set({self.partitioning.expression})",
            f"string(min({key}))",
            f"string(max({key}))",
        ).first()
        min_key, max_key = (
            F.lit(bound).cast(df.schema[key].dataType) for bound in bounds
        )
        return self.read_partitions(partitions).filter(
            F.col(key).between(min_key, max_key)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. This is not atomic: an interruption may leave a partial write."""
        self._check_layout()
        self._register_partitions(self.partitions_of(df))
        self._writer(df).parquet(self.path, "append")

    def upsert(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        affected_partitions: set[int] | None = None,
    ) -> None:
        """Delete the stored rows that match ``keys_df`` and insert the rows of ``df``.

        Pass ``affected_partitions`` if the partitions that lose or gain rows are already known.
        No other partitions are read or written. The upsert is idempotent.
        """
        self.finish_rewrite()
        if affected_partitions is None:
            affected_partitions = self.locate(keys_df) | self.partitions_of(df)
        unchanged_df = join_salted(
            self.read_partitions(affected_partitions),
            keys_df,
            keys_df.columns,
            "left_anti",
        )
        self._rewrite(affected_partitions, unchanged_df.unionByName(df))

    def finish_rewrite(self) -> None:
        """Complete a rewrite that was interrupted after writing its journal."""
        self._check_layout()
        if staging_dir := self.folder.read_text(_JOURNAL_PATH):
            self._swap_in(staging_dir)

    def stale_partitions(self) -> set[int]:
        """Return the partitions that are waiting for ``rewrite_stale``."""
        self._check_layout()
        return set(map(int, self.folder.read_text(_STALE_PARTITIONS_PATH).split()))

    def mark_stale(self, partitions: set[int]) -> None:
        """Add the partitions to the set of stale partitions that must be rewritten."""
        stale = self.stale_partitions()
        if partitions - stale:
            self.folder.write_text(
                _STALE_PARTITIONS_PATH, " ".join(map(str, stale | partitions))
            )

    def rewrite_stale(self, df: DataFrame) -> None:
        """Overwrite the stale partitions with ``df`` and clear the stale marker."""
        self.finish_rewrite()
        self._rewrite(self.stale_partitions(), df)
        self.folder.write_text(_STALE_PARTITIONS_PATH, "")

    def _rewrite(self, partitions: set[int], df: DataFrame) -> None:
        if not partitions:
            return
        with self._parent.draft(
            keep=lambda name: self.folder.read_text(_JOURNAL_PATH) == name
        ) as staging_dir:
            self._writer(df).parquet(f"{self._parent.path}/{staging_dir}")
            for partition in partitions:
                self._parent.create(
                    f"{staging_dir}/{self.partition_column}={partition}"
                )
            self._register_partitions(partitions)
            self.folder.write_text(_JOURNAL_PATH, staging_dir)
            self._swap_in(staging_dir)

    def _swap_in(self, staging_dir: str) -> None:
        column = self.partition_column
        for partition in Folder(
            self.spark, f"{self._parent.path}/{staging_dir}"
        ).numbers(column):
            partition_dir = f"{column}={partition}"
            self._parent.displace(
                f"{staging_dir}/{partition_dir}", f"{self.short_name}/{partition_dir}"
            )
        self.folder.write_text(_JOURNAL_PATH, "")
        self.register()
        self.spark.catalog.refreshTable(self.name)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer rebalanced by partition, to avoid one small file per task per partition."""
        with_partition_df = df.withColumn(
            self.partition_column, F.expr(self.partitioning.expression)
        )
        rebalanced_df = with_partition_df.hint("rebalance", self.partition_column)
        return rebalanced_df.write.partitionBy(self.partition_column)

    def _check_layout(self) -> None:
        stored_column = self._definition().partition_column
        if stored_column != self.partition_column:
            raise ValueError(
                f"{self.name} is not laid out for this merge: it is partitioned by {stored_column}"
                f" and not by {self.partition_column}"
            )


@dataclass(frozen=True)
class AppendOnlyTable(Table):
    """An append-only table made of numbered batches, each committed atomically.

    Empty batches are not stored. ``own_batches`` holds the batch IDs appended by this instance.
    """

    own_batches: set[int] = field(default_factory=set, compare=False)

    @property
    def partition_column(self) -> str:
        return "lote"

    def batches(self) -> set[int]:
        """Return the IDs of the stored batches."""
        return set(self.folder.numbers(self.partition_column))

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without opening any other files."""
        return self._read_folders(batch_ids)

    def after_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended after the given batch."""
        return self.read_batches(
            stored_id for stored_id in self.batches() if stored_id > batch_id
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once, store it as the next batch and return the stored rows."""
        return self._publish(count(self.folder.next_number(self.partition_column)), df)

    def append_at(self, batch_id: int, df: DataFrame) -> DataFrame | None:
        """Like ``append``, but with a given batch ID. If it exists, write nothing and return ``None``."""
        if self.folder.contains(f"{self.partition_column}={batch_id}"):
            # The original writer may have been interrupted before registering the partition.
            self._register_partitions([batch_id])
            return None
        return self._publish([batch_id], df)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], checked: Iterable[int] = ()
    ) -> DataFrame:
        """Append the rows whose key is not already in the table, and return them as stored.

        Batches in ``checked`` are skipped, as the caller has already checked them. The rest are
        prefiltered to the keys in ``df`` before any shuffle. If a concurrent writer commits the
        next batch ID first, the check is retried against that writer's rows as well.
        """
        self.create(dict(df.dtypes))
        appended_df = None
        while appended_df is None:
            stored_ids, new_df = self.batches(), df
            if unchecked_ids := stored_ids.difference(checked):
                existing_df = prefilter_by_keys(
                    self.read_batches(unchecked_ids), df.select(*keys)
                )
                new_df = join_null_safe(
                    df, existing_df.select(*keys).distinct(), keys, "left_anti"
                )
            appended_df = self.append_at(max(stored_ids, default=0) + 1, new_df)
        return appended_df

    def _publish(self, batch_ids: Iterable[int], df: DataFrame) -> DataFrame | None:
        self.create(dict(df.dtypes))
        has_rows = False

        def write_batch(path: str) -> None:
            nonlocal has_rows
            df.write.parquet(path)
            has_rows = (
                not self.spark.read.schema(df.schema)
                .parquet(f"{path}/part-*")
                .isEmpty()
            )

        candidate_ids = takewhile(lambda _: has_rows, batch_ids)
        batch_id = self.folder.publish(
            self.partition_column, candidate_ids, write_batch
        )
        if batch_id is None:
            return None if has_rows else self.read_batches([])
        self.own_batches.add(batch_id)
        self._register_partitions([batch_id])
        return self.read_batches([batch_id])
