"""Tests for train/test splitting, feature encoding, training, model persistence and scoring."""

import json
import math
from collections import Counter
from dataclasses import replace
from statistics import fmean
from unittest.mock import patch

import pytest
from pyspark.ml.functions import array_to_vector

from faultdesk.functions.decision import ACTIONS, OUTCOMES, PROBABILITY_COLUMNS
from faultdesk.ml import backtest, features
from faultdesk.ml.features import Encoding, Inputs, one_hot_encode
from faultdesk.ml.forest import ACTION_MODEL_CONFIG, Classifier, sample_training_rows
from faultdesk.ml.registry import ModelRegistry
from faultdesk.ml.scoring import parse_requests
from faultdesk.ml.split import stratified_split
from faultdesk.plans import training
from faultdesk.queries import modelling
from faultdesk.queries.crosscheck import load_sql
from faultdesk.queries.workspace import (
    compute_gold,
    modelling_lakehouse,
    compute_silver,
)
from faultdesk.schema import REQUEST
from faultdesk.sources.feeds import PILOT_SCORES, REQUESTS, TICKETS
from faultdesk.sources.files import Folder
from tests.builders import POWER_CUT_SIGNALS, create_df, build_gold_df, ticket, values
from tests.compare import assert_same_frames, assert_same_rows, run_sql
from tests.overrides import session_settings, stopped_at

SMALL_FOREST_RECIPE = replace(ACTION_MODEL_CONFIG, trees=3, max_depth=3)
LABEL_COLUMN = ACTION_MODEL_CONFIG.label


def compute_macro_recall(pairs):
    pairs = list(pairs)
    return fmean(
        fmean(predicted == label for actual, predicted in pairs if actual == label)
        for label in {actual for actual, _ in pairs}
    )


class TestSplit:
    @pytest.fixture
    def rows(self, spark):
        """Return duplicated tickets, including a single-ticket class and a single-row class."""
        tickets = (
            [(str(n // 3), "a") for n in range(3001)]
            + [("hot", "b")] * 502
            + [("one", "c")]
        )
        return spark.createDataFrame(tickets, "ticket string, label string")

    def test_holds_out_quarter_of_each_class_grouped_by_ticket(self, rows):
        split_rows = stratified_split(rows, "label").collect()
        assert_same_rows([row[:2] for row in split_rows], rows.collect())
        test_sizes = Counter(row.label for row in split_rows if row.particion == "test")
        assert test_sizes == {"a": 750, "b": 126}
        splits_per_ticket = Counter(row[:2] for row in set(split_rows))
        overlap_counts = Counter(
            label for (_, label), count in splits_per_ticket.items() if count > 1
        )
        assert max(overlap_counts.values()) == 1
        test_ids = [int(row.ticket) for row in split_rows if row[1:] == ("a", "test")]
        assert 430 < fmean(test_ids) < 570

    def test_split_depends_on_seed_but_not_partitioning(self, rows):
        split_df = stratified_split(rows, "label")
        assert_same_frames(stratified_split(rows.repartition(7), "label"), split_df)
        assert (
            not stratified_split(rows, "label", seed=43).exceptAll(split_df).isEmpty()
        )


class TestEncoding:
    INPUTS = Inputs(("x", "constant"), ("flag",), ("kind",))
    SCHEMA = {"x": "double", "constant": "double", "flag": "boolean", "kind": "string"}

    def test_encodes_new_rows_with_fitted_statistics(self, spark, lake):
        train_rows = [
            {"x": x, "constant": 0.1, "kind": kind}
            for x, kind in [(1.0, "é"), (5.0, "z"), (math.inf, None)]
        ]
        training.save_encoding(
            lake, "kept", create_df(spark, train_rows, self.SCHEMA), self.INPUTS
        )
        encoding = training.load_encoding(lake, "kept")
        new_rows = [
            {"x": 7.0, "constant": 9.0, "flag": True, "kind": "é"},
            {"x": math.nan, "kind": "new"},
        ]
        encoded_df = create_df(spark, new_rows, self.SCHEMA).transform(
            encoding.with_vector, "v"
        )
        names = [name for _, name in sorted(encoding.feature_names().collect())]
        assert names == ["x", "constant", "flag", "kind_z", "kind_é"]
        assert values(encoded_df, "kind", "v") == {
            "é": [2, 0, 1, 0, 1],
            "new": [0, 0, 0, 0, 0],
        }

    def test_combined_lookup_preserves_category_indices_per_encoding(self, spark):
        def make_df(*pairs):
            return spark.createDataFrame(pairs, "kind string, zone string")

        encodings = {
            "one": Encoding.fit(
                make_df(("b", "b"), ("c", "x")), Inputs(categories=("kind", "zone"))
            ),
            "other": Encoding.fit(
                make_df(("", "x"), ("b", "x")), Inputs(categories=("kind",))
            ),
            "neither": Encoding.fit(make_df(("b", "x")), Inputs()),
        }
        input_df = make_df(("b", "x"), ("b", "x"), ("", "b"), (None, ""))
        expected = [("b", "x", [0, 3], [1], [])] * 2
        expected += [("", "b", [-1, 2], [0], []), (None, "", [-1, -1], [-1], [])]
        assert_same_rows(
            features.with_category_indices(input_df, encodings).collect(), expected
        )

    def test_constant_column_has_zero_stddev_across_partitions(self, spark):
        df = spark.range(0, 1000, numPartitions=7).selectExpr(
            "0.1D AS x", "0.217D AS y"
        )
        assert Encoding.fit(df, Inputs(numbers=("x", "y"))).deviations == {
            "x": 0,
            "y": 0,
        }

    def test_encodes_high_cardinality_column_without_inlining_categories_in_plan(
        self, spark
    ):
        df = spark.range(5000).selectExpr(
            "id AS ticket", "format_string('R%04d', id) AS kind"
        )
        encoded_df = one_hot_encode(df, Encoding.fit(df, Inputs(categories=("kind",))))
        assert "R4321" not in encoded_df._jdf.queryExecution().toString()
        assert encoded_df.filter("ticket = 4321").first()[1] == [
            n == 4321 for n in range(5000)
        ]


class TestRegistry:
    @pytest.fixture(scope="class")
    @classmethod
    def classifier(cls, spark):
        return Classifier.fit(
            build_gold_df(spark, [ticket(), ticket(**POWER_CUT_SIGNALS)] * 5),
            SMALL_FOREST_RECIPE,
        )

    def test_load_raises_for_missing_model_or_version(
        self, spark, tmp_path, classifier
    ):
        registry = ModelRegistry(spark, str(tmp_path / "models"))
        with pytest.raises(LookupError, match="No model"):
            registry.load()
        assert registry.save(classifier) == 1
        with pytest.raises(LookupError, match="no version 2"):
            registry.load(2)

    def test_latest_version_uses_numeric_order(self, spark, tmp_path, classifier):
        (tmp_path / "version=9").mkdir()
        registry = ModelRegistry(spark, str(tmp_path))
        assert registry.save(classifier) == registry.latest() == 10
        assert registry.load().encoding == classifier.encoding

    def test_interrupted_save_registers_no_version(self, spark, tmp_path, classifier):
        registry = ModelRegistry(spark, str(tmp_path))
        with stopped_at(Folder, "write_text"):
            registry.save(classifier)
        assert registry.versions() == []

    def test_action_unseen_in_training_has_zero_probability(self, spark, classifier):
        urgent_df = build_gold_df(
            spark, [ticket(falla_simultanea_nodo_arpon=True, region="nueva")]
        )
        prediction = classifier.score(urgent_df).first()
        assert prediction.p_urgente == 0
        assert prediction.p_despachar + prediction.p_esperar == pytest.approx(1)

    def test_reloaded_versions_give_identical_predictions(
        self, spark, lake, awkward_dir
    ):
        gold_df = compute_gold(spark, awkward_dir)
        report_df = training.verify_saved_versions(
            gold_df, training.get_action_model_registry(lake), SMALL_FOREST_RECIPE
        )
        row_count = gold_df.count()
        assert_same_rows(
            report_df.collect(),
            [("1", 1, 22, row_count, 0), ("ultima", 2, 20, row_count, 0)],
        )

    def test_verification_bounds_partition_size(self, spark, lake):
        row_count = 40 * spark.sparkContext.defaultParallelism
        gold_df = build_gold_df(
            spark, [ticket(), ticket(**POWER_CUT_SIGNALS)] * (row_count // 2)
        )
        original_score = Classifier.score
        max_partition_sizes = []

        def score_spy(*args, **kwargs):
            scored_df = original_score(*args, **kwargs)
            partition_sizes = Counter(
                scored_df.selectExpr("spark_partition_id()").collect()
            )
            max_partition_sizes.append(max(partition_sizes.values()))
            return scored_df

        with (
            patch.object(training, "COMPARED_ROWS_PER_TASK", 10),
            patch.object(Classifier, "score", score_spy),
        ):
            registry = training.get_action_model_registry(lake)
            report_df = training.verify_saved_versions(
                gold_df, registry, SMALL_FOREST_RECIPE
            )
        assert len(max_partition_sizes) == 4 and max(max_partition_sizes) <= 20
        assert_same_rows(
            report_df.collect(),
            [("1", 1, 22, row_count, 0), ("ultima", 2, 20, row_count, 0)],
        )

    def test_verification_bounds_partition_size_without_auto_broadcast(
        self, spark, lake
    ):
        row_count = 40 * spark.sparkContext.defaultParallelism
        gold_df = build_gold_df(
            spark, [ticket(), ticket(**POWER_CUT_SIGNALS)] * (row_count // 2)
        )
        original_score, scored_dfs = Classifier.score, []

        def score_spy(*args, **kwargs):
            scored_dfs.append(original_score(*args, **kwargs))
            return scored_dfs[-1]

        with (
            session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
            patch.object(training, "COMPARED_ROWS_PER_TASK", 10),
            patch.object(Classifier, "score", score_spy),
        ):
            training.verify_saved_versions(
                gold_df, training.get_action_model_registry(lake), SMALL_FOREST_RECIPE
            )
            scored_rows = (
                scored_dfs[-1].selectExpr("spark_partition_id() AS task", "*").collect()
            )
        assert (
            len(scored_rows) == row_count
            and max(Counter(row.task for row in scored_rows).values()) <= 20
        )
        assert all(
            (row.before_0, row.before_1) == (row.after_0, row.after_1)
            for row in scored_rows
        )

    def test_four_forests_share_one_python_worker_per_task(self, spark, lake):
        gold_df = build_gold_df(spark, [ticket(), ticket(**POWER_CUT_SIGNALS)] * 4)
        report_df = training.verify_saved_versions(
            gold_df, training.get_action_model_registry(lake), SMALL_FOREST_RECIPE
        )
        plan_lines = (
            report_df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        assert [
            line.count("vote(") for line in plan_lines if "ArrowEvalPython" in line
        ] == [4]

    def test_reloaded_full_size_forests_give_identical_predictions(
        self, spark, sample_dir
    ):
        report_df = modelling.model_version_reload(spark, sample_dir)
        row_count = compute_gold(spark, sample_dir).count()
        assert_same_rows(
            report_df.collect(),
            [("1", 1, 22, row_count, 0), ("ultima", 2, 20, row_count, 0)],
        )


class TestFitting:
    def test_capped_sample_preserves_weight_of_duplicate_rows(self, spark):
        df = spark.range(30_010).selectExpr(
            "IF(id < 10000, -1, id) AS x",
            f"IF(id < 30000, '{ACTIONS.dispatch}', '{ACTIONS.wait}') AS {LABEL_COLUMN}",
        )
        config = replace(
            SMALL_FOREST_RECIPE, inputs=Inputs(numbers=("x",)), rows_per_class=500
        )
        sampled_rows = sample_training_rows(df, config).collect()
        assert Counter(row[LABEL_COLUMN] for row in sampled_rows) == {
            ACTIONS.dispatch: 500,
            ACTIONS.wait: 10,
        }
        weights = {row.x: row.peso for row in sampled_rows}
        assert weights[-1] == pytest.approx(1 / 3, abs=0.04)
        assert (weights[30_000], sum(weights.values())) == pytest.approx((0.1, 2))

    def test_fit_is_independent_of_input_partitioning(
        self, spark, sample_dir, tmp_path
    ):
        def compute_importances(num_files):
            compute_gold(spark, sample_dir).repartition(num_files).write.parquet(
                f"{tmp_path}/{num_files}"
            )
            forest = Classifier.fit(
                spark.read.parquet(f"{tmp_path}/{num_files}"), SMALL_FOREST_RECIPE
            ).forest
            return forest.featureImportances.toArray().tolist()

        assert compute_importances(3) == pytest.approx(compute_importances(4))

    def test_logs_evaluation_per_version_and_skips_empty_gold(self, spark, lake):
        for rows in ([ticket()] * 8, [], [ticket(), ticket(**POWER_CUT_SIGNALS)] * 4):
            lake.gold.replace(build_gold_df(spark, rows))
            training.train_action_classifier(lake, SMALL_FOREST_RECIPE)
        evaluations = {
            row[:2]: row[2:]
            for row in training.get_evaluation_log(lake).read().collect()
        }
        assert Counter(version for version, _ in evaluations) == {1: 3, 2: 4}
        assert (
            evaluations[1, ACTIONS.dispatch]
            == evaluations[1, "macro avg"]
            == (8, 2, 2, 0, 0, 1, 1, 1)
        )
        assert evaluations[2, "weighted avg"][:2] == (8, 2)

    @pytest.mark.parametrize(
        "query",
        [
            modelling.train_action_classifier,
            modelling.score_tickets,
            modelling.score_requests,
            modelling.feature_importance,
            modelling.model_version_reload,
            modelling.model_evaluation_history,
            modelling.open_ticket_scores,
        ],
    )
    def test_empty_input_returns_no_rows(self, spark, empty_dir, query):
        assert query(spark, empty_dir).collect() == []


class TestScoring:
    INPUTS = Inputs(("x", "y"), ("flag",), ("kind",))

    @pytest.mark.parametrize("depth", [0, 1, 14])
    def test_batch_scoring_matches_mllib_probabilities_exactly(self, spark, depth):
        """Use random labels so that deep trees have hundreds of leaves, many of them impure."""
        train_df = spark.range(4001).selectExpr(
            "id",
            "double(nullif(id % 29, 7)) AS x",
            "double(hash(id, 1)) AS y",
            "nullif(id % 3, 2) = 1 AS flag",
            "string(nullif(id % 5, 4)) AS kind",
            f"array{tuple(ACTIONS)}[pmod(hash(id), 3)] AS {LABEL_COLUMN}",
        )
        config = replace(
            SMALL_FOREST_RECIPE,
            inputs=self.INPUTS,
            max_depth=depth,
            features_per_split="all",
        )
        classifier = Classifier.fit(train_df, config)
        # Adding 0.5 puts values exactly on the split thresholds between integers.
        edge_case_df = train_df.selectExpr(
            "-1 - id", "x + 0.5", "double('NaN')", "flag", "'unseen'", LABEL_COLUMN
        )
        input_df = train_df.union(edge_case_df)
        encoded_df = classifier.encoding.with_vector(input_df, "v")
        mllib_df = classifier.forest.transform(
            encoded_df.withColumn("features", array_to_vector("v"))
        )
        expected = {
            n: tuple(p) for n, p in values(mllib_df, "id", "probability").items()
        }

        with (
            patch.object(
                classifier.forest, "transform", side_effect=AssertionError("row by row")
            ),
            session_settings(
                spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "333"}
            ),
        ):
            scored_rows = (
                classifier.score(input_df).select("id", *PROBABILITY_COLUMNS).collect()
            )
            assert classifier.score(input_df.filter("y = 0.5")).collect() == []
        assert sorted((row.id, row[1:]) for row in scored_rows) == sorted(
            expected.items()
        )


class TestActionClassifier:
    """Tests for the full-size random forest, trained once for the whole class."""

    @pytest.fixture(scope="class", autouse=True)
    @classmethod
    def summary(cls, spark, larger_sample_dir):
        return modelling.train_action_classifier(spark, larger_sample_dir).collect()

    def test_holdout_metrics_meet_threshold_and_match_confusion_matrix(self, summary):
        correct_count = sum(
            row[3 + ACTIONS.index(row[LABEL_COLUMN])] for row in summary
        )
        assert len(summary) == 3
        for row in summary:
            assert abs(row.n_test - row.n_filas / 4) <= 1
            assert (
                row.pred_despachar + row.pred_esperar + row.pred_urgente == row.n_test
            )
            assert row.accuracy == correct_count / sum(
                class_row.n_test for class_row in summary
            )
            assert min(row.recall_despachar, row.accuracy, row.f1_macro) >= 0.95

    def test_records_training_run(self, spark, larger_sample_dir):
        gold_namespace = (
            modelling_lakehouse(spark, larger_sample_dir).namespace("gold").name
        )
        (run,) = spark.table(f"{gold_namespace}.metricas_modelo").collect()
        assert (run.version, run.n_arboles, run.profundidad_max, run.n_entradas) == (
            1,
            300,
            12,
            22,
        )
        assert spark.table(f"{gold_namespace}.evaluaciones_modelo").count() == 5

    def test_scores_every_gold_row(self, spark, larger_sample_dir, summary):
        scored_rows = modelling.score_tickets(spark, larger_sample_dir).collect()
        assert len(scored_rows) == sum(row.n_filas for row in summary)
        assert (
            compute_macro_recall(
                (row[LABEL_COLUMN], row.accion_predicha) for row in scored_rows
            )
            >= 0.99
        )
        for row in scored_rows:
            probabilities = dict(
                zip(ACTIONS, (row[name] for name in PROBABILITY_COLUMNS))
            )
            assert sum(probabilities.values()) == pytest.approx(1)
            assert probabilities[row.accion_predicha] == max(probabilities.values())

    def test_request_predictions_agree_with_decision_rule(
        self, spark, larger_sample_dir
    ):
        bodies = values(
            REQUESTS.read(spark, larger_sample_dir), "solicitud_id", "cuerpo"
        )
        responses = modelling.score_requests(spark, larger_sample_dir).collect()

        def get_rule_action(response):
            record = json.loads(bodies[response.solicitud_id])["dataframe_records"][
                response.posicion
            ]
            confirmed = (
                record["flag_en_bateria"] and record["correlacion_grafica_monitoreo"]
            )
            if record["falla_simultanea_nodo_arpon"]:
                return ACTIONS.urgent
            return ACTIONS[confirmed and record["nodos_sector_en_bateria"] >= 2]

        assert {row.solicitud_id for row in responses} == set(bodies)
        assert all((row.estado == "ok") == (row.score is not None) for row in responses)
        assert (
            fmean(
                row.accion_predicha == get_rule_action(row)
                for row in responses
                if row.score
            )
            >= 0.95
        )

    def test_decision_rule_features_rank_high_in_importance(
        self, spark, larger_sample_dir
    ):
        ranking = modelling.feature_importance(spark, larger_sample_dir).collect()
        names = [row.variable for row in ranking]
        assert [row.puesto for row in ranking] == list(range(1, 21))
        assert "falla_simultanea_nodo_arpon" in names[:3]
        assert {"flag_en_bateria", *list(POWER_CUT_SIGNALS)[1:]} <= set(names[:10])


def test_parse_requests_validates_each_body_and_record_independently(spark):
    # Synthetic request bodies, most of them deliberately malformed.
    valid_record = (
        '{"kind": "S\\u0055R", "other": [1], "other": 2, "flag": false, "x": 1e2}'
    )
    invalid_records = [
        '{"x": "1", "flag": true, "kind": "a"}',
        '{"x": true, "flag": true, "kind": "a"}',
        '{"x": 1, "flag": 1, "kind": "a"}',
        '{"x": 1, "flag": true, "kind": 7}',
        '{"x": 1, "flag": true, "kind": null}',
        '{"X": 1, "flag": true, "kind": "a"}',
        "null",
        "[]",
    ]
    mixed_body = (
        f'{{"dataframe_records": [{", ".join([valid_record, *invalid_records])}]}}'
    )
    invalid_bodies = [
        None,
        "",
        "[]",
        mixed_body[:-1],
        mixed_body + "}",
        mixed_body + ", 1",
        mixed_body.replace('"', "'"),
    ]
    invalid_bodies += [
        f'{{"dataframe_records": {value}}}'
        for value in ("[]", "null", valid_record, '"[1]"')
    ]
    rows = [
        {"solicitud_id": n, "cuerpo": body}
        for n, body in enumerate([mixed_body, *invalid_bodies])
    ]

    records_df = parse_requests(
        create_df(spark, rows, REQUEST), Inputs(("x",), ("flag",), ("kind",))
    )
    expected = [(0, 0, "ok")]
    expected += [
        (0, n, "registro_invalido") for n in range(1, len(invalid_records) + 1)
    ]
    expected += [(n, 0, "cuerpo_invalido") for n in range(1, len(invalid_bodies) + 1)]
    assert_same_rows([row[:3] for row in records_df.collect()], expected)
    assert records_df.filter("estado = 'ok'").first()[3:] == (100.0, False, "SUR")


def test_record_pilot_metrics_is_idempotent_and_preserves_earlier_runs(
    spark, lake, sample_dir
):
    scores_df = PILOT_SCORES.read(spark, sample_dir)
    row_counts = [
        training.record_pilot_metrics(lake, scores_df, run_id).count()
        for run_id in ("a", "b", "a")
    ]
    assert row_counts == [4, 4, 4]
    assert spark.table(f"{lake.namespace('gold').name}.metricas_piloto").count() == 8


class TestOutcomes:
    @pytest.fixture(scope="class")
    @classmethod
    def known(cls, larger_sample_dir):
        """Return each ticket's opening month, closing month, actual and rule-based outcome."""
        sql = f"""
            SELECT strftime(hora_caida, '%Y-%m'), strftime(hora_restablecimiento, '%Y-%m'),
                forma_resolucion, {list(OUTCOMES)}[rama]
            FROM ({load_sql("valid_tickets")}) WHERE forma_resolucion IN {tuple(OUTCOMES)}
        """
        return run_sql(sql, larger_sample_dir)[1]

    def test_latest_month_recall_is_comparable_to_rule_baseline(
        self, spark, larger_sample_dir, known
    ):
        latest_month = max(known)[0]
        baseline_pairs = [row[2:] for row in known if row[0] == latest_month]
        predictions = modelling.outcome_classifier(spark, larger_sample_dir).collect()
        assert len(predictions) == len(baseline_pairs)
        assert (
            compute_macro_recall(row[2:] for row in predictions)
            >= compute_macro_recall(baseline_pairs) - 0.05
        )

    def test_backtest_trains_only_on_tickets_closed_in_earlier_months(
        self, spark, larger_sample_dir, known
    ):
        months = modelling.monthly_retrain_backtest(spark, larger_sample_dir).collect()
        assert (
            sorted(month.mes for month in months)
            == sorted({row[0] for row in known})[1:]
        )
        for month in months:
            baseline_pairs = [row[2:] for row in known if row[0] == month.mes]
            assert month.n_train == sum(row[1] < month.mes for row in known)
            assert month.n_test == len(baseline_pairs)
            assert month.recall_medio_regla == pytest.approx(
                compute_macro_recall(baseline_pairs)
            )
            assert month.recall_medio >= month.recall_medio_regla - 0.05

    def test_no_predictions_without_training_history(self, spark, sample_dir):
        first_month_df = compute_silver(spark, sample_dir).filter(
            "hora_caida < '2025-10-01'"
        )
        predictions = backtest.predict_latest_month(first_month_df).collect()
        assert {row.forma_predicha for row in predictions} == {None}
        assert backtest.monthly_retrain_backtest(first_month_df).isEmpty()

    def test_scores_open_tickets_without_target_leakage(
        self, spark, lake, larger_sample_dir
    ):
        assert (
            training.train_outcome_classifier(
                lake, compute_silver(spark, larger_sample_dir)
            )
            == 1
        )
        resolution_fields = {
            "forma_resolucion": OUTCOMES.urgent,
            "tiempo_resolucion_min": 9999,
        }
        rows = [
            ticket("cut", end=None, **POWER_CUT_SIGNALS),
            ticket("told", end=None, **POWER_CUT_SIGNALS, **resolution_fields),
        ]
        bronze_df = TICKETS.read(spark, larger_sample_dir).union(create_df(spark, rows))
        scored_rows = training.write_open_ticket_scores(lake, bronze_df).collect()

        without_resolution, with_resolution = (
            row[1:] for row in scored_rows if row.ticket in ("cut", "told")
        )
        assert (
            without_resolution == with_resolution
            and without_resolution[-1] == "CORTE_ELECTRICO"
        )
        assert (
            len(scored_rows)
            == len(run_sql(load_sql("open_ticket_triage"), larger_sample_dir)[1]) + 2
        )
        assert (
            fmean(row.accion_modelo == row.accion_recomendada for row in scored_rows)
            > 0.8
        )
        for row in scored_rows:
            assert row.revisar == (
                row.accion_modelo == ACTIONS.wait and row.score < 0.8
            )
            assert row.accion_final == (
                ACTIONS.dispatch if row.revisar else row.accion_modelo
            )

    def test_missing_model_falls_back_to_rule_and_flags_for_review(self, spark, lake):
        bronze_df = create_df(spark, [ticket(end=None, **POWER_CUT_SIGNALS)])
        (row,) = training.write_open_ticket_scores(lake, bronze_df).collect()
        assert row[2:] == (
            *[None] * 6,
            ACTIONS.wait,
            True,
            ACTIONS.wait,
            "CORTE_ELECTRICO",
        )
