"""Table names, storage locations and partition layout for a deployment."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from faultdesk.sources.files import Folder
from faultdesk.sources.tables import (
    AppendOnlyTable,
    Namespace,
    PartitionedTable,
    Partitioning,
    Table,
    partition_by_hash,
    partition_by_period,
)

LAYER_DESCRIPTIONS = {
    "bronze": "Tickets as they arrived, typed but unchecked",
    "silver": "Valid tickets with normalised severities and derived signals",
    "gold": "Tickets with their sector statistics and recommended action",
}


class TableNames(NamedTuple):
    """The ``namespace.table`` of each layer; the layer's other tables share the namespace."""

    bronze: str = "bronze.tickets_noc"
    silver: str = "silver.tickets_noc"
    gold: str = "gold.decision_cuadrilla"
    alert_view: str = "gold.notificaciones_whatsapp"

    def prefixed(self, prefix: str) -> "TableNames":
        """Return the table names with ``prefix`` prepended to each namespace."""
        return TableNames(*(prefix + name for name in self))


class Layout(NamedTuple):
    """Partition settings for tables that are updated in place. Finer layouts suit larger tables."""

    period: str = "day"
    buckets: int = 128

    def by_time(self, timestamp_col: str) -> Partitioning:
        """Return a partitioning with one partition per period."""
        return partition_by_period(timestamp_col, self.period)

    def by_key(self, key_col: str) -> Partitioning:
        """Return a partitioning with one partition per hash bucket."""
        return partition_by_hash(key_col, self.buckets)


@dataclass(frozen=True)
class Lakehouse:
    """The tables under one ``root`` folder, each stored in ``<root>/<namespace>/<table>``.

    If ``mergeable``, the three layers are partitioned so the change feed can be merged into them.
    """

    spark: SparkSession
    root: str
    names: TableNames = TableNames()
    mergeable: bool = False
    layout: Layout = Layout()

    def __post_init__(self) -> None:
        for name in self.names:
            if not re.fullmatch(r"\w+(\.\w+){1,2}", name, re.ASCII):
                raise ValueError(f"{name!r} is not of the form namespace.table")
        if len({name.lower() for name in self.names}) < len(self.names):
            raise ValueError(
                "Each layer and the alert view need a namespace.table of their own"
            )
        # Qualify the path: the catalog would resolve a relative one against its warehouse folder.
        object.__setattr__(self, "root", Folder(self.spark, self.root).path)

    @property
    def bronze(self) -> Table:
        """The table of typed, unfiltered tickets."""
        return self._main_table(
            "bronze", "tickets_noc", self.layout.by_time("hora_caida")
        )

    @property
    def silver(self) -> Table:
        """The table of valid tickets."""
        return self._main_table("silver", "bronze", self.layout.by_key("cable_padre"))

    @property
    def gold(self) -> Table:
        """The table of dispatch decisions."""
        return self._main_table("gold", "silver", self.layout.by_key("cable_padre"))

    def layers(self) -> dict[str, Table]:
        """Return the three main tables keyed by layer name, upstream first."""
        return {layer: getattr(self, layer) for layer in LAYER_DESCRIPTIONS}

    def namespace(self, layer: str) -> Namespace:
        """Return the namespace of a layer."""
        name = getattr(self.names, layer).rpartition(".")[0]
        return Namespace(
            name,
            f"{self.root}/{name}",
            f"{layer.title()} layer. {LAYER_DESCRIPTIONS[layer]}",
        )

    def create_layers(self) -> None:
        """Create the three layer namespaces if they do not exist."""
        for layer in LAYER_DESCRIPTIONS:
            self.namespace(layer).create(self.spark)

    def table(self, layer: str, name: str, description: str, source: str) -> Table:
        """Return an unpartitioned table in the layer's namespace."""
        return Table(self.spark, self.namespace(layer), name, description, source)

    def partitioned_table(
        self,
        layer: str,
        name: str,
        description: str,
        source: str,
        partitioning: Partitioning,
    ) -> PartitionedTable:
        """Return a partitioned table that supports upserts, in the layer's namespace."""
        namespace = self.namespace(layer)
        return PartitionedTable(
            self.spark, namespace, name, description, source, partitioning
        )

    def log(
        self, layer: str, name: str, description: str, source: str
    ) -> AppendOnlyTable:
        """Return an append-only table in the layer's namespace."""
        return AppendOnlyTable(
            self.spark, self.namespace(layer), name, description, source
        )

    def _main_table(
        self, layer: str, source: str, merge_partitioning: Partitioning
    ) -> Table:
        name = getattr(self.names, layer).rpartition(".")[2]
        lineage_suffix = (
            f", from {getattr(self.names, source)}"
            if source in LAYER_DESCRIPTIONS
            else ""
        )
        if self.mergeable:
            return self.partitioned_table(
                layer,
                name,
                LAYER_DESCRIPTIONS[layer] + lineage_suffix,
                source,
                merge_partitioning,
            )
        return self.table(
            layer, name, LAYER_DESCRIPTIONS[layer] + lineage_suffix, source
        )
