"""Write the dashboard and descriptive report tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from faultdesk.operators import kpis, profiling
from faultdesk.operators.correlation import correlation_matrix
from faultdesk.session import run_concurrently
from faultdesk.sources.lakehouse import Lakehouse
from faultdesk.sources.scratch import materialize
from faultdesk.sources.tables import Table


def write_reports(
    lake: Lakehouse, prefix: str, reports: Mapping[str, DataFrame]
) -> dict[str, Table]:
    """Concurrently overwrite each report's gold-layer table, named ``<prefix>_<name>``."""
    tables = {
        name: lake.table(
            "gold", f"{prefix}_{name}", f"{prefix} {name}".replace("_", " "), "gold"
        )
        for name in reports
    }
    lake.namespace("gold").create(lake.spark)
    run_concurrently(
        lake.spark, lambda name: tables[name].replace(reports[name]), reports
    )
    return tables


def refresh_dashboard(lake: Lakehouse) -> DataFrame:
    """Overwrite all KPI tables from a single gold snapshot and return the management summary.

    Gold is scanned four times: for the aggregates most KPIs share, two medians, and the sectors.
    """
    gold = lake.gold.snapshot()
    aggregates_df = materialize(kpis.build_dashboard_aggregates(gold))
    reports = {
        kpi.__name__: kpi(aggregates_df if kpi in kpis.ADDITIVE_KPIS else gold)
        for kpi in kpis.DASHBOARD_KPIS
    }
    tables = write_reports(lake, "kpi", reports)
    return kpis.build_management_summary(tables["executive_summary"].read())


def write_descriptive_report(lake: Lakehouse) -> DataFrame:
    """Write all exploratory analysis tables and return a single row of summary metrics."""
    silver = lake.silver.snapshot()
    gold = lake.gold.snapshot()
    analyses = (
        correlation_matrix,
        profiling.box_stats,
        profiling.numeric_summary,
        profiling.value_counts,
        profiling.action_crosstab,
        kpis.action_distribution,
    )
    reports = {analysis.__name__: analysis(gold) for analysis in analyses}
    totals = materialize(profiling.compute_shared_totals(gold))
    for analysis in (profiling.histograms, profiling.null_counts, profiling.flag_rates):
        reports[analysis.__name__] = analysis(gold, totals=totals)
    tables = write_reports(lake, "report", reports)

    null_totals_df = (
        tables["null_counts"]
        .read()
        .filter(f"columna = '{profiling.ALL_COLUMNS_LABEL}'")
    )
    metrics = {
        "filas_silver": silver.selectExpr("count(*)"),
        "filas_gold": null_totals_df.select("n_filas"),
        "total_nulos": null_totals_df.select("n_nulos"),
        "tickets": gold.select("ticket").distinct().selectExpr("count(*)"),
        "ratio_desbalance": profiling.compute_class_imbalance(
            tables["action_distribution"].read()
        ),
    }
    return (
        profiling.compute_rule_confidence(gold, totals)
        .withColumns({name: metric_df.scalar() for name, metric_df in metrics.items()})
        .selectExpr(
            "filas_silver",
            f"{len(silver.columns)} AS columnas_silver",
            "filas_gold",
            f"{len(gold.columns)} AS columnas_gold",
            "total_nulos",
            "filas_gold - tickets AS tickets_duplicados",
            "ratio_desbalance",
            "p_urgente",
            "p_esperar",
        )
    )
