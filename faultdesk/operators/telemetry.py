"""Classify backup power supply readings as duplicate, invalid, conflicting or clean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import all_of, columns, case_when, is_true
from faultdesk.functions.network import SECTOR_KEY
from faultdesk.functions.numbers import finite_or_null
from faultdesk.functions.times import month_of
from faultdesk.operators.keyed import join_null_safe, join_salted
from faultdesk.sources.scratch import materialize

READING_CLASSES = ("copia", "invalida", "conflicto", "limpia")
COPY, INVALID, CONFLICT, CLEAN = READING_CLASSES
LATE_THRESHOLD_HOURS = 24

_READING_KEYS = ("nodo_id", "ts")
_MEASUREMENT_COLUMNS = ("fuente_voltaje", "fuente_amperaje")
_DEDUP_COLUMNS = (*_READING_KEYS, *SECTOR_KEY, *_MEASUREMENT_COLUMNS)
_IS_VALID = is_true(
    all_of(f"{finite_or_null(name)} >= 0" for name in _MEASUREMENT_COLUMNS)
)


def classify_readings(readings_df: DataFrame) -> DataFrame:
    """Add a ``clase`` column with the first class that applies to each reading.

    ``COPY`` duplicates a reading received earlier or at the same time. ``INVALID`` has a missing,
    negative or infinite measurement. ``CONFLICT`` shares its node and timestamp with another valid,
    non-duplicate reading. All other readings are ``CLEAN``.
    """
    # Exact duplicates need a row ID as a tiebreaker. Materialize so the IDs stay stable.
    indexed_df = materialize(
        readings_df.withColumn("serial", F.monotonically_increasing_id())
    )
    earliest_id_agg = columns(original="min(struct(recibido, serial)).serial")
    deduplicated_df = materialize(
        indexed_df.groupBy(*_DEDUP_COLUMNS).agg(*earliest_id_agg)
    )
    conflicts_df = (
        deduplicated_df.filter(_IS_VALID)
        .groupBy(*_READING_KEYS)
        .count()
        .filter("count > 1")
    )
    class_conditions = {
        COPY: "serial != original",
        INVALID: f"NOT {_IS_VALID}",
        CONFLICT: "count > 1",
    }
    joined_df = join_salted(
        indexed_df,
        join_null_safe(deduplicated_df, conflicts_df, _READING_KEYS),
        _DEDUP_COLUMNS,
    )
    return joined_df.select(
        *readings_df.columns, *columns(clase=case_when(class_conditions, CLEAN))
    )


def summarize_telemetry_quality(classified_df: DataFrame) -> DataFrame:
    """Count readings per class and nodes with no clean reading, by sector and month."""
    is_late = (
        f"clase = '{CLEAN}' AND recibido > ts + INTERVAL {LATE_THRESHOLD_HOURS} HOURS"
    )
    count_exprs = {
        "n_filas": "count(*)",
        **{f"n_{name}s": f"count_if(clase = '{name}')" for name in READING_CLASSES},
        "n_tardias": f"count_if({is_late})",
    }
    grouped_by_node = classified_df.groupBy(
        *SECTOR_KEY, *columns(mes=month_of("ts")), "nodo_id"
    )
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    return (
        grouped_by_node.agg(*columns(**count_exprs))
        .groupBy(*SECTOR_KEY, "mes")
        .agg(
            *columns(
                **sum_exprs,
                n_nodos="count(*)",
                n_nodos_sin_dato="count_if(n_limpias = 0)",
            )
        )
    )
