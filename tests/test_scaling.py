"""Check distributed operators against brute-force results and inspect their physical plans."""

import math
import re
from random import Random
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from faultdesk.functions.network import ELEMENT_KEY
from faultdesk.operators import keyed
from faultdesk.operators.alarms import match_outages_to_alarms
from faultdesk.operators.components import connected_components
from faultdesk.operators.history import SIGNAL_COLUMNS
from faultdesk.operators.keyed import (
    join_null_safe,
    join_salted,
    build_hot_key_condition,
    join_many_to_many,
    top_k_per_group,
)
from faultdesk.operators.neighbours import find_nearest_neighbours
from faultdesk.operators.ordered import (
    agg_preceding,
    agg_following,
    with_global_row_number,
    with_running_aggregates,
    with_running_aggregates_by_time,
    agg_cumulative,
)
from faultdesk.queries import dashboard, operations
from faultdesk.queries.crosscheck import load_sql
from faultdesk.queries.workspace import compute_gold
from faultdesk.sources import scratch
from faultdesk.sources.scratch import SCRATCH_DIR_CONF_KEY, create_scratch_folder
from tests.builders import create_df, values
from tests.compare import assert_same_frames, assert_same_rows, run_sql
from tests.overrides import session_settings

NO_COALESCING_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
LARGE_TABLE_CONF = {
    **NO_COALESCING_CONF,
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_largest_partition_fraction(df):
    partition_ids = [row[0] for row in df.select(F.spark_partition_id(), "*").collect()]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows spanning six weeks, a third of which share one hot key."""
    return spark.range(0, 60_000, numPartitions=16).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', string(id % 500)) AS key",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2025-10-01') AS time",
    )


def test_null_safe_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, skewed
):
    with session_settings(spark, LARGE_TABLE_CONF):
        joined_df = join_null_safe(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)
        assert get_largest_partition_fraction(joined_df) < 0.15


def test_salted_join_splits_duplicates_below_aqe_skew_threshold(spark, skewed):
    keys_df = skewed.select("key")
    with session_settings(
        spark, {**NO_COALESCING_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = join_salted(keys_df, keys_df.groupBy("key").count(), ["key"])
        assert get_largest_partition_fraction(joined_df) < 0.15
        assert_same_frames(
            joined_df, keys_df.join(keys_df.groupBy("key").count(), "key")
        )


def test_salted_join_splits_hot_key_from_single_partition(spark, skewed):
    coalesced_df = skewed.coalesce(1)
    with session_settings(
        spark, {**NO_COALESCING_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = join_salted(
            coalesced_df, skewed.groupBy("key").count(), ["key"], spread_by=["id"]
        )
        assert get_largest_partition_fraction(joined_df) < 0.15
        assert joined_df.filter("key = 'hot' AND count = 20000").count() == 20_000


@pytest.mark.parametrize("hot_pairs", [1, 2000, 10**6])
def test_many_to_many_join_matches_null_safe_inner_join(spark, hot_pairs):
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 11 END AS key"
    left_df = spark.range(120).selectExpr(key_expr, "id % 50 AS a")
    right_df = spark.range(90).selectExpr(key_expr, "id % 40 AS b")
    with patch.object(keyed, "HOT_KEY_PAIRS", hot_pairs):
        assert_same_frames(
            join_many_to_many(left_df, right_df, ["key"]),
            join_null_safe(left_df, right_df, ["key"], "inner"),
        )


def test_alarm_matches_for_flapping_element_are_spread_across_partitions(spark):
    flapping_df = spark.range(0, 150, numPartitions=1).selectExpr(
        *(f"'one' AS {name}" for name in ELEMENT_KEY),
        "id",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-10-01') AS time",
    )
    outages_df = flapping_df.toDF(*ELEMENT_KEY, "ticket", "hora_caida")
    alarms_df = flapping_df.toDF(*ELEMENT_KEY, "alarma_id", "inicio")
    for threshold in ("-1", "10MB"):
        settings = {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": threshold,
        }
        with session_settings(spark, settings), patch.object(
            keyed, "HOT_KEY_PAIRS", 10_000
        ):
            matches_df = match_outages_to_alarms(outages_df, alarms_df)
            assert get_largest_partition_fraction(matches_df) < 0.15
            assert matches_df.count() == matches_df.distinct().count() == 150 * 150


def test_running_aggregates_spread_one_hour_burst_across_partitions(spark, skewed):
    burst_time_expr = "timestampadd(MILLISECOND, 50 * id, TIMESTAMP_NTZ '2025-10-02')"
    burst_df = skewed.withColumn(
        "time", F.expr(f"IF(id > 3000, {burst_time_expr}, time)")
    )
    over_clause = "OVER (PARTITION BY key ORDER BY time, id)"
    expected_df = burst_df.selectExpr(
        "*", f"count(*) {over_clause} AS n", f"lead(time) {over_clause} AS next"
    )
    with session_settings(spark, NO_COALESCING_CONF):
        aggregates = {
            "n": agg_cumulative("sum", "1"),
            "next": agg_following("min", "time"),
        }
        actual_df = with_running_aggregates_by_time(
            burst_df, ["key"], ["time", "id"], **aggregates
        )
        assert get_largest_partition_fraction(actual_df) < 0.15
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_running_aggregates_spread_hot_key_across_partitions(spark, skewed):
    hot_key_counts_df = (
        skewed.filter(build_hot_key_condition(skewed, ["key"])).groupBy("key").count()
    )
    assert values(hot_key_counts_df, "key", "count") == {"hot": 20_000}
    with session_settings(spark, NO_COALESCING_CONF):
        actual_df = with_running_aggregates_by_time(
            skewed, ["key"], ["time"], n=agg_cumulative("sum", "1")
        )
        assert get_largest_partition_fraction(actual_df) < 0.15
        assert actual_df.filter("key = 'hot' AND n != id / 3 + 1").isEmpty()


def test_top_k_per_group_limits_groups_before_shuffle(skewed):
    plan = get_physical_plan(top_k_per_group(skewed, ["key"], "time", 3))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("split", ["true", "false", "key <=> 'a'"])
def test_running_aggregates_match_window_functions(spark, split):
    rng = Random(3)
    rows = [
        {
            "key": rng.choice(["a", "b", None]),
            "place": n,
            "x": rng.choice([-2, 1, 5, None]),
        }
        for n in rng.sample(range(1000), 200)
    ]
    df = create_df(spark, rows, {"key": "string", "place": "int", "x": "bigint"})
    aggregates = {
        "total": agg_cumulative("sum", "x"),
        "high": agg_preceding("max", "x"),
        "low": agg_following("min", "x"),
    }
    over_clause = "OVER (PARTITION BY key ORDER BY place ROWS BETWEEN"
    expected_df = df.selectExpr(
        "*",
        f"sum(x) {over_clause} UNBOUNDED PRECEDING AND CURRENT ROW) AS total",
        f"max(x) {over_clause} UNBOUNDED PRECEDING AND 1 PRECEDING) AS high",
        f"min(x) {over_clause} 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS low",
    )
    actual_df = with_running_aggregates(
        df, ["key"], ["place"], "place DIV 30", split, **aggregates
    )
    assert_same_frames(actual_df, expected_df)


def test_global_row_numbers_are_consecutive_with_many_duplicates(spark, skewed):
    with session_settings(spark, NO_COALESCING_CONF):
        numbered_df = with_global_row_number(skewed.select("key"), [F.desc("key")], "n")
    rows = numbered_df.orderBy("n").collect()
    assert [row.n for row in rows] == list(range(1, 60_001))
    assert [row.key for row in rows] == sorted((row.key for row in rows), reverse=True)
    rows_per_file_df = (
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy(F.input_file_name())
        .count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 0.15 * 60_000


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    graphs = {
        "chain": [(n, n + 1) for n in range(3000)],
        "star": [(0, n) for n in range(1, 3000)],
        "ring": [(n, (n + 1) % 7) for n in range(7)] * 2 + [(3, 3)],
        "pair": [(0, 1)],
    }
    rows = [
        {"a": f"{g} {a}", "b": f"{g} {b}"}
        for g, edges in graphs.items()
        for a, b in edges
    ]
    actual = connected_components(
        create_df(spark, rows, {"a": "string", "b": "string"})
    ).collect()
    assert sorted(row.node for row in actual) == sorted(
        {n for row in rows for n in row.values()}
    )
    assert all(row.node.split()[0] == row.component.split()[0] for row in actual)
    assert len({row.component for row in actual}) == len(graphs)


def test_connected_components_cleans_up_only_its_intermediate_files(spark, tmp_path):
    (tmp_path / "not-ours").mkdir()
    with patch.object(scratch, "_shared_root", return_value=str(tmp_path)):
        components_df = connected_components(
            spark.range(40).selectExpr("id AS a", "id + 1 AS b")
        )
    assert components_df.groupBy("component").count().first()["count"] == 41
    assert len(list(tmp_path.iterdir())) == 2 and (tmp_path / "not-ours").is_dir()


@pytest.mark.parametrize(("size", "cell_size"), [(3, 64), (600, 4), (600, 64)])
def test_nearest_neighbours_are_exact(spark, size, cell_size):
    rng = Random(size)

    def generate_point():
        clustered = [rng.gauss(0, 0.01), rng.gauss(5, 1), rng.randrange(3)]
        return rng.choice(
            [clustered, [1.0, 1.0, 1.0], [rng.paretovariate(1) for _ in "xyz"]]
        )

    points = {str(n): generate_point() for n in range(size)}
    queries = {
        **{str(n): generate_point() for n in range(-30, 30)},
        "far": [-500.0, 0.0, 0.0],
    }
    schema = {"id": "string", **dict.fromkeys("xyz", "double")}
    input_dfs = (
        create_df(
            spark,
            [
                {"id": point_id, **dict(zip("xyz", coords))}
                for point_id, coords in dataset.items()
            ],
            schema,
        )
        for dataset in (queries, points)
    )
    actual = find_nearest_neighbours(
        *input_dfs, list("xyz"), k=5, cell_size=cell_size
    ).collect()

    expected = []
    for query_id, coords in queries.items():
        distances = sorted(
            math.dist(coords, point)
            for point_id, point in points.items()
            if point_id != query_id
        )
        expected += [
            (query_id, rank, distance) for rank, distance in enumerate(distances[:5], 1)
        ]
    assert_same_rows([(row.id, row.rank, row.distance) for row in actual], expected)
    assert len({(row.id, row.neighbour) for row in actual}) == len(actual)
    for row in actual:
        assert row.distance == pytest.approx(
            math.dist(queries[row.id], points[row.neighbour])
        )


@pytest.mark.parametrize("tables", ["larger_sample_dir", "awkward_dir", "empty_dir"])
def test_similar_tickets_match_brute_force_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    squared_diffs = (
        f"((o.{s} - c.{s}) / coalesce(nullif(unit.{s}, 0), 1)) ** 2"
        for s in SIGNAL_COLUMNS
    )
    brute_force_sql = f"""
        WITH points AS (
            SELECT ticket, motivos = '' AS closed, max(COLUMNS({list(SIGNAL_COLUMNS)}))::DOUBLE
            FROM ({load_sql("checked_tickets")})
            WHERE isfinite({" + ".join(SIGNAL_COLUMNS)})
                AND (motivos = '' OR ticket IS NOT NULL AND hora_restablecimiento IS NULL)
            GROUP BY ALL
        ),
        unit AS (SELECT stddev_pop(COLUMNS({list(SIGNAL_COLUMNS)})) FROM points WHERE closed)
        SELECT o.ticket, sqrt({" + ".join(squared_diffs)}) AS distance,
            row_number() OVER (PARTITION BY o.ticket ORDER BY distance) AS place
        FROM points o, points c, unit
        WHERE c.closed AND NOT o.closed AND o.ticket != c.ticket
        QUALIFY place <= 5
    """
    actual_df = operations.similar_tickets(spark, data_dir).select(
        "ticket", "distancia", "orden"
    )
    assert_same_rows(actual_df.collect(), run_sql(brute_force_sql, data_dir)[1])


def test_scratch_folder_uses_configured_dir_or_falls_back_to_warehouse(spark, tmp_path):
    settings = {"spark.sql.warehouse.dir": f"{tmp_path}/warehouse"}
    mock_spark = Mock(conf=settings, _jvm=spark._jvm, _jsc=spark._jsc)
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert create_scratch_folder(mock_spark, "test").startswith(
        f"file:{tmp_path}/warehouse/"
    )
    settings[SCRATCH_DIR_CONF_KEY] = f"{tmp_path}/shared"
    assert create_scratch_folder(mock_spark, "test").startswith(
        f"file:{tmp_path}/shared/"
    )


def test_gold_plan_has_no_windows_or_python_udfs(spark, sample_dir):
    assert not re.search(
        "Window|Python|Arrow", get_physical_plan(compute_gold(spark, sample_dir))
    )


def test_kpi_query_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(dashboard.kpi_notification_reasons(spark, sample_dir))
    assert "Join" not in plan
    assert "avances" not in plan and "cable_padre" not in plan
    assert re.search(r"PushedFilters: .*EqualTo\(requiere_notificacion,true\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        operations.fault_history,
        operations.open_ticket_triage,
        operations.monitoring_correlation,
        operations.simultaneous_failures,
        operations.nodes_on_battery_at_outage,
        operations.similar_tickets,
    ],
)
def test_temporal_and_similarity_queries_use_only_equi_joins(spark, sample_dir, query):
    assert not re.search(
        "NestedLoop|Cartesian", get_physical_plan(query(spark, sample_dir))
    )
