"""Small test cases with hand-calculated expected results."""

import math

import pytest

from faultdesk.functions.decision import ACTIONS, PROBABILITY_COLUMNS
from faultdesk.ml import drift, evaluation, pilot
from faultdesk.ml.features import Inputs
from faultdesk.operators import history, outcomes, profiling
from faultdesk.operators.layers import to_silver, valid_tickets, with_recommended_action
from faultdesk.plans.telemetry import validate_readings
from faultdesk.schema import PILOT_SCORE, READING
from tests.builders import POWER_CUT_SIGNALS, time_at, create_df, ticket, values

DISPATCH, WAIT, URGENT = ACTIONS
MONTH = 31 * 24 * 60


def build_silver_df(spark, *tickets):
    return to_silver(create_df(spark, list(tickets)))


def create_scores_df(spark, *scores):
    """Create pilot scores from tuples of ticket, three class probabilities and analyst decision."""
    columns = ("ticket", *PROBABILITY_COLUMNS, "decision_analista")
    rows = [
        {
            "puntaje_id": n,
            "version_modelo": 1,
            "ts": time_at(n),
            **dict(zip(columns, score)),
        }
        for n, score in enumerate(scores)
    ]
    return create_df(spark, rows, PILOT_SCORE)


def test_drift_for_numeric_and_categorical_features(spark):
    baseline_tickets = [
        ticket(clientes_afectados=n, region=r) for n, r in zip((1, 2, 3, 4), "AABB")
    ]
    next_month_tickets = [
        ticket("T", MONTH, MONTH, clientes_afectados=n, region="A")
        for n in (4, 9, None)
    ]
    inputs = Inputs(numbers=("clientes_afectados",), categories=("region",))
    drift_df = drift.compute_feature_drift(
        build_silver_df(spark, *baseline_tickets, *next_month_tickets), inputs
    )
    assert values(drift_df, "variable", "n_base", "n_mes", "distancia") == {
        "clientes_afectados": (4, 2, 0.75),
        "region": (4, 3, 0.5),
    }


def test_box_plot_stats_with_one_outlier(spark):
    silver_df = build_silver_df(
        spark, *(ticket(clientes_afectados=n) for n in (1, 2, 3, 4, 5, 100))
    )
    stats = profiling.box_stats(
        with_recommended_action(silver_df), ["clientes_afectados"]
    ).first()
    assert stats[2:] == (6, 2.25, 3.5, 4.75, 1, 5, 1)


def test_classification_report_with_one_misclassification(spark):
    rows = [("T", 0.9, 0.1, 0.0, DISPATCH)] * 2
    rows += [("T", 0.2, 0.8, 0.0, DISPATCH), ("T", 0.2, 0.8, 0.0, WAIT)]
    report_df = evaluation.classification_report(
        pilot.pilot_confusion_counts(create_scores_df(spark, *rows), ())
    )
    metrics = values(report_df, "clase", "precision", "recall", "f1", "soporte")
    assert metrics[DISPATCH] == pytest.approx((1, 2 / 3, 0.8, 3))
    assert metrics[WAIT] == pytest.approx((0.5, 1, 2 / 3, 1))
    assert metrics["macro avg"] == pytest.approx((0.75, 5 / 6, 11 / 15, 4))
    assert metrics["weighted avg"] == pytest.approx((0.875, 0.75, 23 / 30, 4))


def test_sweep_selects_lowest_threshold_without_false_positive_waits(spark):
    scores_df = create_scores_df(
        spark, ("T", 0.4, 0.6, 0.0, DISPATCH), ("T", 0.1, 0.9, 0.0, WAIT)
    )
    sweep_df = pilot.wait_threshold_sweep(scores_df, percents=(60, 65, 95)).drop(
        "version_modelo"
    )
    assert sorted(sweep_df.collect()) == [
        (60, 2, 1, 0, False),
        (65, 1, 0, 1, True),
        (95, 0, 0, 1, False),
    ]


def test_recommendation_uses_latest_score_and_flags_low_confidence_wait_for_review(
    spark,
):
    gold_df = with_recommended_action(
        build_silver_df(spark, ticket("sure", **POWER_CUT_SIGNALS), ticket("doubtful"))
    )
    rows = [
        ("doubtful", 0.0, 1.0, 0.0),
        ("doubtful", 0.21, 0.79, 0.0),
        ("sure", 0.2, 0.8, 0.0),
    ]
    assert sorted(
        pilot.explain_recommendation(gold_df, create_scores_df(spark, *rows)).collect()
    ) == [
        ("doubtful", WAIT, 0.79, DISPATCH, True, DISPATCH, "SIN_CAUSA_EXTERNA"),
        ("sure", WAIT, 0.8, WAIT, False, WAIT, "CORTE_ELECTRICO"),
    ]


def test_dispatch_savings_and_recommendation_adoption_for_power_cuts(spark):
    rows = [
        ticket(
            accion_recomendada=DISPATCH,
            restablecio_autonomo=True,
            end=10,
            **POWER_CUT_SIGNALS,
        ),
        ticket(accion_recomendada=URGENT, end=15, **POWER_CUT_SIGNALS),
        ticket(
            accion_recomendada=WAIT,
            restablecio_autonomo=True,
            end=40,
            **POWER_CUT_SIGNALS,
        ),
        ticket(
            accion_recomendada="esperar", restablecio_autonomo=None, **POWER_CUT_SIGNALS
        ),
    ]
    tickets_df = valid_tickets(create_df(spark, rows))
    assert outcomes.compute_dispatch_savings(tickets_df).collect() == [
        ("SUR", "2025-10", 4, 2, 1, 1, 1, 1500)
    ]
    assert outcomes.compute_recommendation_adoption(tickets_df).first()[2:] == (
        WAIT,
        4,
        1,
        2,
        1,
        33.33,
        40,
        12.5,
    )


def test_history_and_triage_count_only_previously_closed_tickets(spark):
    closed_tickets = [
        ticket("a", 0, 10, restablecio_autonomo=True, solucion_aplicada="reinicio"),
        ticket("b", 0, 20, interfaz="GE1", solucion_aplicada="empalme"),
        ticket("c", 21, 30, solucion_aplicada="too late"),
    ]
    silver_df = build_silver_df(spark, *closed_tickets)
    assert history.compute_fault_history(silver_df).filter("ticket = 'c'").first()[
        2:
    ] == (1, 1, 2, 0.5)
    triage_df = history.open_ticket_triage(
        create_df(spark, [ticket("d", 30, None, nodo_vip=True)]), silver_df
    )
    assert triage_df.collect() == [
        ("d", "CP_1", time_at(30), DISPATCH, True, "P2", 2, 1, "empalme")
    ]


def test_every_reading_is_stored_as_clean_or_quarantined(spark, lake):
    readings = [
        (1, 54, 1441),
        (1, 54, 2000),
        (1, math.nan, 0),
        (1, math.nan, 0),
        (2, 45, 0),
        (2, 0, 0),
    ]
    common_fields = {"cable_padre": None, "ts": time_at(0), "fuente_amperaje": 1.0}
    rows = [
        {
            **common_fields,
            "nodo_id": node_id,
            "fuente_voltaje": voltage,
            "recibido": time_at(delay_minutes),
        }
        for node_id, voltage, delay_minutes in readings
    ]
    report_df = validate_readings(lake, create_df(spark, rows, READING))
    assert report_df.collect() == [(None, "2025-10", 6, 2, 1, 2, 1, 1, 2, 1)]
    silver_namespace = lake.namespace("silver").name
    assert values(
        spark.table(f"{silver_namespace}.lecturas"), "nodo_id", "recibido"
    ) == {1: time_at(1441)}
    assert spark.table(f"{silver_namespace}.lecturas_rechazadas").count() == 5
