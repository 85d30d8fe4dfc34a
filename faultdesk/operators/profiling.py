"""Descriptive statistics for any table, defaulting to the gold table's columns.

Results are in long format, one row per variable, ready for charting. Null, NaN and infinite
numeric values are excluded from every statistic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.decision import (
    ACTIONS,
    SEVERE_DAMAGE_COLUMN,
    SHORT_NAMES,
    count_action,
    is_power_cut,
)
from faultdesk.functions.expressions import explode_rows, columns, quoted
from faultdesk.functions.numbers import (
    finite_or_null,
    magnitude_bucket,
    percentage,
    rounded_ratio,
)
from faultdesk.operators.keyed import join_null_safe
from faultdesk.operators.ordered import (
    agg_following,
    with_running_aggregates,
    agg_cumulative,
)
from faultdesk.schema import CATEGORICAL_COLUMNS, FLAG_COLUMNS, NUMERIC_COLUMNS

HISTOGRAM_VARIABLES = (
    "clientes_afectados",
    "elementos_afectados",
    "tiempo_resolucion_min",
    "delta_correlacion_min",
    "fuente_voltaje",
    "nodos_sector_en_bateria",
    "pct_autorrestablecimiento_sector",
    "n_fallas_sector",
)
BOX_VARIABLES = ("clientes_afectados", "tiempo_resolucion_min")
CROSSTAB_VARIABLES = ("tecnologia", "region")
DECISION_FLAGS = (
    "falla_simultanea_nodo_arpon",
    "flag_en_bateria",
    "correlacion_grafica_monitoreo",
)

ALL_COLUMNS_LABEL = "_total"


def unpivot_expressions(
    rows: DataFrame, exprs: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named expressions into one (``variable``, ``valor``) row per input row and name."""
    wide_df = rows.selectExpr(
        *keep, *(f"{expr} AS `{name}`" for name, expr in exprs.items())
    )
    return wide_df.unpivot(list(keep), None, "variable", "valor")


def describe_table_shape(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and the table's row count."""
    column_info = explode_rows(
        {
            "columna": quoted(name),
            "posicion": str(position),
            "tipo": quoted(dtype.removesuffix("_ntz")),
        }
        for position, (name, dtype) in enumerate(rows.dtypes, 1)
    )
    return rows.agg(*columns(filas="count(*)")).select(column_info, "filas")


def compute_shared_totals(gold: DataFrame) -> DataFrame:
    """Compute shared aggregates in one scan; pass the row as ``totals`` to avoid recomputing."""
    agg_exprs = (
        _null_count_exprs(gold)
        | _flag_count_exprs(FLAG_COLUMNS)
        | _min_max_exprs(HISTOGRAM_VARIABLES)
        | _rule_confidence_exprs()
    )
    return _get_or_compute_totals(gold, agg_exprs, None)


def null_counts(rows: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Count nulls per column and in total across all columns."""
    null_exprs = {name: f"`nulls_{name}`" for name in rows.columns}
    null_exprs[ALL_COLUMNS_LABEL] = " + ".join(null_exprs.values())
    count_rows = explode_rows(
        {"columna": quoted(name), "n_nulos": expr} for name, expr in null_exprs.items()
    )
    return _get_or_compute_totals(rows, _null_count_exprs(rows), totals).select(
        count_rows, "n_filas"
    )


def numeric_summary(
    rows: DataFrame, variables: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute each variable's count, mean, sample stddev, min, max and approximate quartiles."""
    # A placeholder row per variable keeps the variable in the result when the table is empty.
    placeholders_df = rows.sparkSession.range(1).select(
        explode_rows({"variable": quoted(v)} for v in variables)
    )
    long_df = _unpivot_numeric(rows, variables).unionByName(
        placeholders_df, allowMissingColumns=True
    )
    quartiles = "percentile_approx(valor, array(0.25, 0.5, 0.75))"
    return long_df.groupBy("variable").agg(
        *columns(
            n="count(valor)",
            media="avg(valor)",
            desviacion="stddev_samp(valor)",
            minimo="min(valor)",
            p25=f"{quartiles}[0]",
            p50=f"{quartiles}[1]",
            p75=f"{quartiles}[2]",
            maximo="max(valor)",
        )
    )


def value_counts(
    rows: DataFrame, variables: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count the occurrences of each value of each variable, including null."""
    counts_df = (
        _unpivot_as_strings(rows, variables)
        .groupBy("variable", "valor")
        .agg(*columns(cantidad="count(*)"))
    )
    return counts_df.orderBy("variable", F.desc("cantidad"))


def flag_rates(
    rows: DataFrame,
    variables: Sequence[str] = FLAG_COLUMNS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Compute the percentage of each flag's non-null values that are true."""
    flag_rows = explode_rows(
        {"variable": quoted(flag), "n": f"{flag}.known", "n_verdadero": f"{flag}.on"}
        for flag in variables
    )
    true_pct = F.expr(percentage("n_verdadero", "n"))
    return (
        _get_or_compute_totals(rows, _flag_count_exprs(variables), totals)
        .select(flag_rows)
        .withColumn("porcentaje", true_pct)
    )


def action_crosstab(
    gold: DataFrame, variables: Sequence[str] = CROSSTAB_VARIABLES
) -> DataFrame:
    """Count tickets for each value of each variable, with one column per recommended action."""
    count_exprs = {
        name: count_action(action) for name, action in zip(SHORT_NAMES, ACTIONS)
    }
    long_df = _unpivot_as_strings(gold, variables, keep=["accion_recomendada"])
    return long_df.groupBy("variable", "valor").agg(*columns(**count_exprs))


def compute_action_crosstab_percent(
    gold: DataFrame, variables: Sequence[str] = CROSSTAB_VARIABLES + DECISION_FLAGS
) -> DataFrame:
    """Return the action crosstab as row percentages, excluding null values."""
    return (
        action_crosstab(gold, variables)
        .filter("valor IS NOT NULL")
        .withColumn("n", F.expr(" + ".join(SHORT_NAMES)))
        .selectExpr(
            "variable",
            "valor",
            "n",
            *(f"100 * {a} / n AS pct_{a}" for a in SHORT_NAMES),
        )
    )


def histograms(
    rows: DataFrame,
    variables: Sequence[str] = HISTOGRAM_VARIABLES,
    bins: int = 30,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Count values in equal-width bins between each variable's min and max, keeping empty bins."""
    long_df = _unpivot_numeric(rows, variables).filter("valor IS NOT NULL")
    bounds = explode_rows(
        {"variable": quoted(v), "low": f"min_{v}", "high": f"max_{v}"}
        for v in variables
    )
    margin = "IF(low = high, 0.5D, 0D)"
    ranges_df = (
        _get_or_compute_totals(rows, _min_max_exprs(variables), totals)
        .select(bounds)
        .select("variable", *columns(low=f"low - {margin}", high=f"high + {margin}"))
    )
    bin_expr = f"least(1 + int({bins} * (valor - low) / (high - low)), {bins})"
    bin_counts_df = (
        long_df.join(F.broadcast(ranges_df), "variable")
        .groupBy("variable", "low", "high", *columns(bin=bin_expr))
        .count()
        .groupBy("variable", "low", "high")
        .agg(*columns(counts="map_from_entries(collect_list(struct(bin, count)))"))
    )
    return bin_counts_df.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin"
    ).selectExpr(
        "variable",
        "bin",
        f"low + (bin - 1) * (high - low) / {bins} AS desde",
        f"IF(bin = {bins}, high, low + bin * (high - low) / {bins}) AS hasta",
        "coalesce(counts[bin], 0) AS cantidad",
    )


def box_stats(
    rows: DataFrame,
    variables: Sequence[str] = BOX_VARIABLES,
    by: str = "accion_recomendada",
) -> DataFrame:
    """Compute exact quartiles, whiskers at 1.5 IQR, and outlier counts per group.

    Quartiles are derived from cumulative value frequencies, because Spark's exact ``percentile``
    would collect all distinct values of a group in a single task's memory.
    """
    group_keys = ["variable", by]
    frequencies_df = (
        _unpivot_numeric(rows, variables, keep=[by])
        .filter("valor IS NOT NULL")
        .groupBy(*group_keys, "valor")
        .agg(*columns(times="count(*)"))
    )
    cumulative_df = with_running_aggregates(
        frequencies_df,
        group_keys,
        ["valor"],
        magnitude_bucket("valor"),
        up_to=agg_cumulative("sum", "times"),
        above=agg_following("sum", "times"),
    ).withColumn("n", F.expr("up_to + coalesce(above, 0)"))
    quartiles_df = cumulative_df.groupBy(*group_keys, "n").agg(
        *columns(
            q1=_quantile_expr(0.25),
            mediana=_quantile_expr(0.5),
            q3=_quantile_expr(0.75),
        )
    )
    is_inlier = "valor BETWEEN q1 - 1.5D * (q3 - q1) AND q3 + 1.5D * (q3 - q1)"
    whisker_aggs = columns(
        bigote_inferior=f"min(valor) FILTER (WHERE {is_inlier})",
        bigote_superior=f"max(valor) FILTER (WHERE {is_inlier})",
        n_atipicos=f"sum(IF({is_inlier}, 0, times))",
    )
    return (
        join_null_safe(frequencies_df, quartiles_df, group_keys)
        .groupBy(*quartiles_df.columns)
        .agg(*whisker_aggs)
    )


def compute_class_imbalance(class_counts_df: DataFrame) -> DataFrame:
    """Return one row with the ratio of the largest class count (``cantidad``) to the smallest."""
    return class_counts_df.agg(
        *columns(ratio_desbalance=rounded_ratio("max(cantidad)", "min(cantidad)", 1))
    )


def compute_rule_confidence(
    gold: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Return one row with the fraction of each rule's matching rows that store its action."""
    return _get_or_compute_totals(gold, _rule_confidence_exprs(), totals)


def _get_or_compute_totals(
    rows: DataFrame, agg_exprs: Mapping[str, str], totals: DataFrame | None
) -> DataFrame:
    return (
        rows.agg(*columns(**agg_exprs)) if totals is None else totals.select(*agg_exprs)
    )


def _null_count_exprs(rows: DataFrame) -> dict[str, str]:
    return {
        "n_filas": "count(*)",
        **{f"nulls_{c}": f"count(*) - count(`{c}`)" for c in rows.columns},
    }


def _flag_count_exprs(flags: Sequence[str]) -> dict[str, str]:
    return {
        flag: f"struct(count({flag}) AS known, count_if({flag}) AS on)"
        for flag in flags
    }


def _min_max_exprs(variables: Sequence[str]) -> dict[str, str]:
    return {
        f"{agg}_{v}": f"{agg}({finite_or_null(v)})"
        for v in variables
        for agg in ("min", "max")
    }


def _rule_confidence_exprs() -> dict[str, str]:
    rules = {
        "p_urgente": (SEVERE_DAMAGE_COLUMN, ACTIONS.urgent),
        "p_esperar": (f"{is_power_cut()} AND NOT {SEVERE_DAMAGE_COLUMN}", ACTIONS.wait),
    }
    return {
        name: f"avg(int(accion_recomendada <=> '{action}')) FILTER (WHERE {condition})"
        for name, (condition, action) in rules.items()
    }


def _unpivot_numeric(
    rows: DataFrame, variables: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return unpivot_expressions(
        rows, {name: finite_or_null(name) for name in variables}, keep
    )


def _unpivot_as_strings(
    rows: DataFrame, variables: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return unpivot_expressions(
        rows, {name: f"string({name})" for name in variables}, keep
    )


def _quantile_expr(quantile: float) -> str:
    position = f"({quantile}D * (n - 1))"
    lower, upper = (
        f"min(IF(up_to > {round_fn}({position}), valor, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"
