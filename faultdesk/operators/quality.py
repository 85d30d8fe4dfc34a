"""Data quality reports for incoming tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import explode_rows, columns, is_not_true, quoted
from faultdesk.functions.parsing import unreadable
from faultdesk.functions.quality import (
    IS_VALID,
    rejection_reasons,
    violation_conditions,
)
from faultdesk.schema import BRONZE


def find_cast_errors(raw_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return one row per string value that fails to cast to its bronze type, with its row's IDs."""
    target_types = {name: dtype for name, dtype in BRONZE.items() if dtype != "string"}
    error_exprs = (
        f"IF({unreadable(name, dtype)}, {name}, NULL) AS {name}"
        for name, dtype in target_types.items()
    )
    error_rows = explode_rows(
        {
            "columna": quoted(name),
            "tipo": quoted(dtype.removesuffix("_ntz")),
            "valor": name,
        }
        for name, dtype in target_types.items()
    )
    return (
        raw_df.selectExpr(*id_columns, *error_exprs)
        .select(*id_columns, error_rows)
        .filter("valor IS NOT NULL")
    )


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows rejected from silver, each with all its failed expectations (``motivos``)."""
    return bronze.filter(is_not_true(IS_VALID)).withColumn(
        "motivos", F.expr(rejection_reasons())
    )


def build_quality_report(bronze: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check, in a single pass."""
    checks = violation_conditions()
    count_exprs = {name: f"count_if({condition})" for name, condition in checks.items()}
    return bronze.agg(*columns(n_filas="count(*)", **count_exprs)).select(
        explode_rows({"regla": quoted(name), "n_fallas": name} for name in checks),
        "n_filas",
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys with their total, surplus and distinct row counts.

    Rows are compared by a 128-bit hash to avoid shuffling long text columns.
    """
    # xxhash64 skips nulls, so add null indicators to capture which columns are null.
    hash_inputs = [*df.columns, *(f"isnull({name})" for name in df.columns)]
    hash_columns = (
        F.expr(f"xxhash64({', '.join(args)})")
        for args in (hash_inputs, hash_inputs[::-1])
    )
    return (
        df.groupBy(key, *hash_columns)
        .count()
        .groupBy(key)
        .agg(
            *columns(
                n_filas="sum(count)",
                n_sobrantes="sum(count) - 1",
                n_versiones="count(*)",
            )
        )
        .filter("n_filas > 1")
    )
