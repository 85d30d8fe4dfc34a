"""Tests for row order, error bounds and report tables, which the SQL cross-check cannot cover."""

import math
import statistics
from bisect import bisect_left, bisect_right
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from faultdesk.operators import kpis, profiling
from faultdesk.operators.correlation import correlation_matrix
from faultdesk.operators.layers import to_silver
from faultdesk.plans.reporting import refresh_dashboard, write_descriptive_report
from faultdesk.queries import alerting, dashboard
from faultdesk.queries import statistics as statistics_queries
from faultdesk.queries.crosscheck import load_sql
from faultdesk.queries.workspace import compute_gold
from faultdesk.schema import NUMERIC_COLUMNS
from faultdesk.sources.scratch import materialize
from tests.builders import create_df, build_gold_df, ticket, values
from tests.compare import assert_same_frames, run_sql
from tests.overrides import session_settings


def assert_near_quantile(value, sorted_values, quantile):
    """Assert that the value is present, with a rank error of at most 0.1% of the rows plus one."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 1 + len(sorted_values) / 1000
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


@pytest.fixture(scope="module")
def gold(spark, larger_sample_dir):
    return compute_gold(spark, larger_sample_dir).collect()


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (dashboard.kpi_action_distribution, "cantidad"),
        (dashboard.kpi_self_restore_by_region, "pct_autorres_promedio"),
        (dashboard.kpi_resolution_by_action, "tiempo_prom_min"),
        (dashboard.kpi_resolution_by_technology, "tiempo_prom_min"),
        (dashboard.kpi_customers_by_region, "clientes_afectados_total"),
        (dashboard.kpi_notifications_by_group, "n_notificaciones"),
        (dashboard.kpi_notification_reasons, "total_notificaciones"),
        (dashboard.kpi_top_sectors, "n_tickets"),
        (dashboard.kpi_battery_risk_by_region, "n_en_bateria"),
        (alerting.alerts_by_group, "n_notificaciones"),
    ],
)
def test_rankings_are_sorted_descending(spark, sample_dir, query, column):
    actual = [row[column] for row in query(spark, sample_dir).collect()]
    assert actual == sorted(actual, reverse=True)


def test_severities_are_sorted_from_critical_to_low(spark, sample_dir):
    impacts = [
        row[0] for row in dashboard.kpi_impact_distribution(spark, sample_dir).collect()
    ]
    urgencies = [
        row[0]
        for row in dashboard.kpi_urgency_distribution(spark, sample_dir).collect()
    ]
    assert impacts[:4] == ["Critico", "Alto", "Medio", "Bajo"]
    assert urgencies[:4] == ["Critica", "Alta", "Media", "Baja"]


def test_actions_by_region_are_sorted_with_nulls_first(spark, awkward_dir):
    rows = dashboard.kpi_actions_by_region(spark, awkward_dir).collect()
    assert rows[0].region is None
    assert rows == sorted(rows, key=lambda row: (row.region or "", -row.cantidad))


@pytest.mark.parametrize(
    "query",
    [dashboard.kpi_resolution_by_action, dashboard.kpi_resolution_by_technology],
)
def test_resolution_times(spark, larger_sample_dir, gold, query):
    result_df = query(spark, larger_sample_dir)
    groups = result_df.collect()
    group_key = result_df.columns[0]
    assert sum(group.n_tickets for group in groups) == len(gold)
    for group in groups:
        minutes = sorted(
            row.tiempo_resolucion_min
            for row in gold
            if row[group_key] == group[group_key]
        )
        assert (
            group.tiempo_prom_min == (20 * sum(minutes) // len(minutes) + 1) // 2 / 10
        )
        assert_near_quantile(group.tiempo_mediana_min, minutes, 0.5)
        if "tiempo_min" in group:
            assert (group.tiempo_min, group.tiempo_max) == (minutes[0], minutes[-1])


def test_numeric_summary(spark, larger_sample_dir, gold):
    summary = statistics_queries.numeric_summary(spark, larger_sample_dir).collect()
    assert sorted(row.variable for row in summary) == sorted(NUMERIC_COLUMNS)
    for row in summary:
        column_values = (gold_row[row.variable] for gold_row in gold)
        finite_values = sorted(
            value
            for value in column_values
            if value is not None and math.isfinite(value)
        )
        assert (row.n, row.minimo, row.maximo) == (
            len(finite_values),
            finite_values[0],
            finite_values[-1],
        )
        assert row.media == pytest.approx(statistics.fmean(finite_values))
        assert row.desviacion == pytest.approx(statistics.stdev(finite_values))
        for quantile, value in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert_near_quantile(value, finite_values, quantile)


def test_numeric_summary_lists_every_variable_for_empty_input(spark, empty_dir):
    summary = statistics_queries.numeric_summary(spark, empty_dir).collect()
    assert sorted(map(tuple, summary)) == sorted(
        (name, 0, *[None] * 7) for name in NUMERIC_COLUMNS
    )


def test_approx_distinct_counts_are_within_five_percent(spark, larger_sample_dir):
    exact_counts_sql = f"""
        SELECT
            region, coalesce(mes, 'total'), count(*),
            count(DISTINCT (cabecera, interfaz)) FILTER (cabecera != '' AND interfaz != ''),
            count(DISTINCT nullif(cable_padre, ''))
        FROM (SELECT *, strftime(hora_caida, '%Y-%m') AS mes FROM ({load_sql("valid_tickets")}))
        GROUP BY region, ROLLUP (mes)
    """
    expected = {
        row[:2]: row[2:] for row in run_sql(exact_counts_sql, larger_sample_dir)[1]
    }
    estimates = dashboard.failing_elements_estimate(spark, larger_sample_dir).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        assert row.n_tickets == expected[row[:2]][0]
        assert row[3:] == pytest.approx(expected[row[:2]][1:], rel=0.05, abs=2)


def test_histogram_of_constant_column_spans_one_unit(spark):
    df = create_df(spark, [{"x": 7.0, "y": None}] * 3, {"x": "double", "y": "double"})
    bins = profiling.histograms(df, ["x", "y"], bins=2).orderBy("bin").collect()
    assert list(map(tuple, bins)) == [("x", 1, 6.5, 7.0, 0), ("x", 2, 7.0, 7.5, 3)]


def test_correlation_is_numerically_stable_with_large_offset_across_partitions(spark):
    rng = Random(1)
    x = sorted(rng.random() for _ in range(500))
    y = [value + rng.random() for value in x]
    rows = [{"x": 1e9 + a, "y": b, "z": 0.1 if b > 1 else None} for a, b in zip(x, y)]
    df = create_df(spark, rows, dict.fromkeys("xyz", "double")).repartitionByRange(
        7, "x"
    )
    correlations = {
        row[:2]: row.r for row in correlation_matrix(df, ["x", "y", "z"]).collect()
    }
    assert correlations["x", "y"] == pytest.approx(
        statistics.correlation(x, y), abs=1e-6
    )
    assert (correlations["x", "x"], correlations["x", "z"], correlations["z", "z"]) == (
        1.0,
        None,
        None,
    )


def test_dashboard_refresh_overwrites_all_kpi_tables(spark, lake):
    for rows in (
        [ticket()],
        [ticket(end=1), ticket(end=2, clientes_afectados=2_000_000_000)] * 2,
    ):
        lake.gold.replace(build_gold_df(spark, rows))
        summary = values(refresh_dashboard(lake), "KPI", "Valor")
    assert summary["Total clientes afectados"] == "4000000200"
    assert summary["Tiempo resolucion promedio (min)"] == "1.5"
    assert len(kpis.DASHBOARD_KPIS) == 14
    for kpi in kpis.DASHBOARD_KPIS:
        stored_df = spark.table(f"{lake.namespace('gold').name}.kpi_{kpi.__name__}")
        assert_same_frames(stored_df, kpi(lake.gold.read()))


def test_dashboard_refresh_scans_gold_at_most_four_times(spark, lake):
    lake.gold.replace(build_gold_df(spark, [ticket()]))
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    untruncated_paths = session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    )
    with untruncated_paths, patch.object(DataFrameWriter, "parquet", parquet_spy):
        refresh_dashboard(lake)
    assert 0 < sum(plan.count(f"{lake.gold.path}]") for plan in plans) <= 4


def test_descriptive_report_writes_tables_and_computes_rule_metrics(spark, lake):
    rows = [ticket(str(n), falla_simultanea_nodo_arpon=True) for n in range(4)]
    mislabeled_df = build_gold_df(spark, rows[:1]).replace(
        "TECNICO_URGENTE", "DESPACHAR_CUADRILLA"
    )
    lake.silver.replace(to_silver(create_df(spark, rows)))
    lake.gold.replace(build_gold_df(spark, rows[1:]).union(mislabeled_df))
    summary = write_descriptive_report(lake).first()
    assert (summary.p_urgente, summary.p_esperar, summary.ratio_desbalance) == (
        0.75,
        None,
        3.0,
    )
    report_tables = spark.catalog.listTables(lake.namespace("gold").name, "report_*")
    assert len(report_tables) == 9


def test_additive_kpis_from_aggregates_match_kpis_from_gold(spark, awkward_dir):
    gold_df = materialize(compute_gold(spark, awkward_dir))
    aggregates_df = materialize(kpis.build_dashboard_aggregates(gold_df))
    assert len(set(kpis.DASHBOARD_KPIS) - set(kpis.ADDITIVE_KPIS)) == 3
    for kpi in kpis.ADDITIVE_KPIS:
        assert_same_frames(kpi(aggregates_df), kpi(gold_df))
