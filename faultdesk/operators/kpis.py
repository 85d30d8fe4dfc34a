"""Dashboard KPIs, each computed in one pre-aggregated pass over only the columns it needs.

The functions in ``ADDITIVE_KPIS`` accept either the gold table or the output of
``build_dashboard_aggregates``, so they can all share a single scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.decision import ACTIONS, count_action
from faultdesk.functions.expressions import (
    array_of,
    explode_rows,
    columns,
    is_true,
    quoted,
)
from faultdesk.functions.notification import (
    CRITICAL,
    CURRENT_RULE,
    GROUP_FORMAT,
    IMPACTS,
    URGENCIES,
    format_template,
)
from faultdesk.functions.numbers import percentage, rounded_mean, rounded_ratio
from faultdesk.sources.scratch import materialize

_TOTAL_CUSTOMERS = "sum(clientes_afectados)"
_MEAN_RESOLUTION_MINUTES = rounded_mean("tiempo_resolucion_min", 1)
_MEDIAN_RESOLUTION_MINUTES = "percentile_approx(tiempo_resolucion_min, 0.5)"
_MEAN_SECTOR_PERCENT = rounded_ratio("sum(milesimas_sector)", "10 * sum(tickets)", 2)

_DIMENSION_COLUMNS = (
    "region",
    "tecnologia",
    "accion_recomendada",
    "impacto",
    "urgencia",
    "requiere_notificacion",
)
_TRIGGER_CONDITIONS = {
    f"por_{trigger.name}": trigger.condition for trigger in CURRENT_RULE.triggers()
}
# Each ticket's contribution to the additive measures.
_ADDITIVE_MEASURES = {
    "tickets": "1",
    "clientes": "clientes_afectados",
    "con_clientes": "int(clientes_afectados IS NOT NULL)",
    "minutos": "tiempo_resolucion_min",
    "con_minutos": "int(tiempo_resolucion_min IS NOT NULL)",
    "nodos": "nodos_sector_en_bateria",
    "con_nodos": "int(nodos_sector_en_bateria IS NOT NULL)",
    "vip": f"int({is_true('nodo_vip')})",
    "en_bateria": f"int({is_true('flag_en_bateria')})",
    "clientes_en_bateria": "IF(flag_en_bateria, clientes_afectados, 0)",
    # Sector rates have three decimals, so summing them as integer thousandths is exact.
    "milesimas_sector": "bigint(rint(1000 * pct_autorrestablecimiento_sector))",
    **{
        name: f"int({is_true(condition)})"
        for name, condition in _TRIGGER_CONDITIONS.items()
    },
}

# Maps each management summary label to the SQL expression for its value.
SUMMARY_LINES = {
    "Total tickets": "total_tickets",
    "Tickets con notificacion requerida": "coalesce(total_con_notificacion, 0)",
    "Total clientes afectados": "total_clientes_afectados",
    "Tiempo resolucion promedio (min)": "CAST(tiempo_resolucion_prom_min AS DECIMAL(20, 1))",
    "Tickets TECNICO_URGENTE": "coalesce(total_tecnico_urgente, 0)",
}


def build_dashboard_aggregates(gold: DataFrame) -> DataFrame:
    """Pre-aggregate gold by region, technology, action, impact, urgency and notification flag."""
    agg_exprs = columns(
        **{name: f"sum({name})" for name in _ADDITIVE_MEASURES},
        mas_clientes="max(mas_clientes)",
    )
    return _ensure_measure_columns(gold).groupBy(*_DIMENSION_COLUMNS).agg(*agg_exprs)


def with_percent_of_total(
    df: DataFrame, measure_col: str, output_col: str
) -> DataFrame:
    """Add each group's percentage of the measure's grand total."""
    total = df.agg(F.sum(measure_col)).scalar()
    pct_expr = F.expr(percentage(measure_col, "_total"))
    return (
        df.withColumn("_total", total).withColumn(output_col, pct_expr).drop("_total")
    )


def order_by_rank(df: DataFrame, column: str, ranking: Sequence[str]) -> DataFrame:
    """Sort by the position of the column's value in ``ranking``, with unlisted values last."""
    rank_expr = f"nullif(array_position({array_of(map(quoted, ranking))}, {column}), 0)"
    return df.orderBy(F.expr(rank_expr).asc_nulls_last(), column)


def action_distribution(gold: DataFrame) -> DataFrame:
    """Return the ticket count and percentage per recommended action."""
    return _compute_distribution(gold, "accion_recomendada").orderBy(F.desc("cantidad"))


def impact_distribution(gold: DataFrame) -> DataFrame:
    """Return the ticket count and percentage per impact level, most severe first."""
    return order_by_rank(
        _compute_distribution(gold, "impacto"), "impacto", IMPACTS[::-1]
    )


def urgency_distribution(gold: DataFrame) -> DataFrame:
    """Return the ticket count and percentage per urgency level, most severe first."""
    return order_by_rank(
        _compute_distribution(gold, "urgencia"), "urgencia", URGENCIES[::-1]
    )


def actions_by_region(gold: DataFrame) -> DataFrame:
    """Return the distribution of recommended actions within each region."""
    return _compute_action_mix(gold, "region")


def actions_by_technology(gold: DataFrame) -> DataFrame:
    """Return the distribution of recommended actions within each technology."""
    return _compute_action_mix(gold, "tecnologia")


def self_restore_by_region(gold: DataFrame) -> DataFrame:
    """Rank regions by the mean sector self-restore rate of their tickets."""
    agg_exprs = columns(
        pct_autorres_promedio=_MEAN_SECTOR_PERCENT,
        total_tickets="sum(tickets)",
        tickets_esperados=_action_count_expr(ACTIONS.wait),
    )
    return (
        _ensure_measure_columns(gold)
        .groupBy("region")
        .agg(*agg_exprs)
        .orderBy(F.desc("pct_autorres_promedio"))
    )


def resolution_by_action(gold: DataFrame) -> DataFrame:
    """Return the mean, approximate median, min and max resolution minutes per recommended action."""
    return _compute_resolution_times(gold, "accion_recomendada")


def resolution_by_technology(gold: DataFrame) -> DataFrame:
    """Return the mean and approximate median resolution minutes per technology."""
    return _compute_resolution_times(gold, "tecnologia").drop(
        "tiempo_min", "tiempo_max"
    )


def customers_by_region(gold: DataFrame) -> DataFrame:
    """Return affected customers per region, with each region's percentage of the total."""
    agg_exprs = columns(
        clientes_afectados_total="sum(clientes)",
        clientes_afectados_promedio=_mean_expr("clientes", 0),
        clientes_afectados_max="max(mas_clientes)",
        n_tickets="sum(tickets)",
    )
    # Materialize, or Spark would run a separate scan for the grand total, which needs fewer columns.
    regions_df = materialize(
        _ensure_measure_columns(gold).groupBy("region").agg(*agg_exprs)
    )
    with_pct_df = with_percent_of_total(
        regions_df, "clientes_afectados_total", "pct_del_total"
    )
    return with_pct_df.orderBy(F.desc("clientes_afectados_total"))


def notifications_by_group(gold: DataFrame) -> DataFrame:
    """Count notifications per regional chat group, including critical and VIP counts."""
    agg_exprs = columns(
        n_notificaciones="sum(tickets)",
        clientes_afectados_total="sum(clientes)",
        n_criticos=f"sum(IF(impacto = '{IMPACTS[CRITICAL]}', tickets, 0))",
        n_vip="sum(vip)",
    )
    return (
        _ensure_measure_columns(gold.filter("requiere_notificacion"))
        .groupBy("region")
        .agg(*agg_exprs)
        .select(*columns(grupo_whatsapp=format_template(GROUP_FORMAT)), "*")
        .orderBy(F.desc("n_notificaciones"))
    )


def notification_reasons(gold: DataFrame) -> DataFrame:
    """Count each region's notifications by trigger. A ticket may match several triggers."""
    trigger_counts = {name: f"sum({name})" for name in _TRIGGER_CONDITIONS}
    return (
        _ensure_measure_columns(gold.filter("requiere_notificacion"))
        .groupBy("region")
        .agg(*columns(total_notificaciones="sum(tickets)", **trigger_counts))
        .orderBy(F.desc("total_notificaciones"))
    )


def top_sectors(gold: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` sectors with the most faults, as candidates for preventive maintenance."""
    agg_exprs = columns(
        max_fallas_sector="int(count(*))",
        n_tickets="count(*)",
        clientes_afectados_total=_TOTAL_CUSTOMERS,
        tiempo_prom_resolucion_min=_MEAN_RESOLUTION_MINUTES,
        region_principal="min(region)",
    )
    sectors_df = gold.groupBy("cable_padre").agg(*agg_exprs)
    return sectors_df.orderBy(
        F.desc("n_tickets"), F.asc_nulls_last("cable_padre")
    ).limit(k)


def battery_risk_by_region(gold: DataFrame) -> DataFrame:
    """Count the tickets and customers per region that depend on nodes running on battery."""
    agg_exprs = columns(
        n_tickets="sum(tickets)",
        n_en_bateria="sum(en_bateria)",
        prom_nodos_en_bateria=_mean_expr("nodos", 1),
        clientes_en_riesgo_bateria="sum(clientes_en_bateria)",
    )
    return (
        _ensure_measure_columns(gold)
        .groupBy("region")
        .agg(*agg_exprs)
        .orderBy(F.desc("n_en_bateria"))
    )


def executive_summary(gold: DataFrame) -> DataFrame:
    """Return the headline KPIs in one row. On empty input, all but the ticket count are null."""
    agg_exprs = columns(
        total_tickets="nvl(sum(tickets), 0)",
        total_con_notificacion="sum(IF(requiere_notificacion, tickets, 0))",
        total_clientes_afectados="sum(clientes)",
        tiempo_resolucion_prom_min=_mean_expr("minutos", 1),
        total_tecnico_urgente=_action_count_expr(ACTIONS.urgent),
        total_despachar=_action_count_expr(ACTIONS.dispatch),
        total_esperar=_action_count_expr(ACTIONS.wait),
        total_nodos_vip="sum(vip)",
        pct_autorres_global=_MEAN_SECTOR_PERCENT,
    )
    return _ensure_measure_columns(gold).agg(*agg_exprs)


def build_management_summary(summary_df: DataFrame) -> DataFrame:
    """Unpivot five executive summary KPIs into label and value rows, formatted as strings."""
    kpi_items = SUMMARY_LINES.items()
    return summary_df.select(
        explode_rows({"KPI": quoted(k), "Valor": f"string({v})"} for k, v in kpi_items)
    )


def filter_totals(gold: DataFrame) -> DataFrame:
    """Return the headline KPIs for every combination of the region and technology filters."""
    total_exprs = {
        "total_tickets": "count(*)",
        "total_despachar": count_action(ACTIONS.dispatch),
        "total_esperar": count_action(ACTIONS.wait),
        "total_tecnico_urgente": count_action(ACTIONS.urgent),
        "total_con_notificacion": "count_if(requiere_notificacion)",
        "total_clientes_afectados": _TOTAL_CUSTOMERS,
    }
    # Pre-aggregate first, because the cube expands each input row into four.
    preaggregated_df = gold.groupBy("region", "tecnologia").agg(
        *columns(minutos="sum(tiempo_resolucion_min)", **total_exprs)
    )
    cube_df = preaggregated_df.cube("region", "tecnologia").agg(
        *columns(
            todas_regiones="grouping(region) = 1",
            todas_tecnologias="grouping(tecnologia) = 1",
            tiempo_resolucion_prom_min=rounded_ratio(
                "sum(minutos)", "sum(total_tickets)", 1
            ),
            **{name: f"sum({name})" for name in total_exprs},
        )
    )
    filter_cols = ("todas_regiones", "todas_tecnologias", "region", "tecnologia")
    return cube_df.selectExpr(*filter_cols, *total_exprs, "tiempo_resolucion_prom_min")


ADDITIVE_KPIS: tuple[Callable[[DataFrame], DataFrame], ...] = (
    action_distribution,
    actions_by_region,
    actions_by_technology,
    self_restore_by_region,
    customers_by_region,
    notifications_by_group,
    notification_reasons,
    impact_distribution,
    urgency_distribution,
    battery_risk_by_region,
    executive_summary,
)
DASHBOARD_KPIS = (
    resolution_by_action,
    resolution_by_technology,
    top_sectors,
    *ADDITIVE_KPIS,
)


def _ensure_measure_columns(df: DataFrame) -> DataFrame:
    """Project tickets to dimension and measure columns; return pre-aggregated input unchanged.

    The sector self-restore rate column is optional and defaults to null.
    """
    if "tickets" in df.columns:
        return df
    if "pct_autorrestablecimiento_sector" not in df.columns:
        df = df.selectExpr("*", "double(NULL) AS pct_autorrestablecimiento_sector")
    return df.select(
        *_DIMENSION_COLUMNS,
        *columns(**_ADDITIVE_MEASURES, mas_clientes="clientes_afectados"),
    )


def _action_count_expr(action: str) -> str:
    return f"sum(IF(accion_recomendada = '{action}', tickets, 0))"


def _mean_expr(measure_col: str, decimals: int) -> str:
    return rounded_ratio(f"sum({measure_col})", f"sum(con_{measure_col})", decimals)


def _compute_distribution(gold: DataFrame, group_col: str) -> DataFrame:
    counts_df = (
        _ensure_measure_columns(gold)
        .groupBy(group_col)
        .agg(*columns(cantidad="sum(tickets)"))
    )
    return with_percent_of_total(counts_df, "cantidad", "porcentaje")


def _compute_action_mix(gold: DataFrame, group_col: str) -> DataFrame:
    pct_expr = percentage("cantidad", f"sum(cantidad) OVER (PARTITION BY {group_col})")
    return (
        _ensure_measure_columns(gold)
        .groupBy(group_col, "accion_recomendada")
        .agg(*columns(cantidad="sum(tickets)"))
        .withColumn(f"pct_dentro_{group_col}", F.expr(pct_expr))
        .orderBy(group_col, F.desc("cantidad"))
    )


def _compute_resolution_times(gold: DataFrame, group_col: str) -> DataFrame:
    agg_exprs = columns(
        tiempo_prom_min=_MEAN_RESOLUTION_MINUTES,
        tiempo_mediana_min=_MEDIAN_RESOLUTION_MINUTES,
        tiempo_min="min(tiempo_resolucion_min)",
        tiempo_max="max(tiempo_resolucion_min)",
        n_tickets="count(*)",
    )
    return gold.groupBy(group_col).agg(*agg_exprs).orderBy(F.desc("tiempo_prom_min"))
