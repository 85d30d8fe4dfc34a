"""Evaluation of the decision rule against recorded outcomes."""

from pyspark.sql import DataFrame

from faultdesk.functions.decision import ACTIONS, OUTCOMES, select_branch
from faultdesk.functions.expressions import columns, is_in
from faultdesk.functions.numbers import percentage, rounded_mean
from faultdesk.functions.times import month_of


def derive_expected_outcomes(silver: DataFrame) -> DataFrame:
    """Return each ticket's expected outcome, its recorded outcome and whether they match."""
    outcomes_df = silver.select(
        "ticket",
        *columns(expected=select_branch(OUTCOMES), recorded="forma_resolucion"),
    )
    return outcomes_df.selectExpr(
        "ticket",
        "expected AS forma_resolucion",
        f"expected = '{OUTCOMES.wait}' AS restablecio_autonomo",
        "recorded AS forma_registrada",
        "expected = recorded AS coincide",
    )


def compute_dispatch_savings(tickets_df: DataFrame) -> DataFrame:
    """Count the dispatches the rule would avoid and the faults it would miss, by region and month.

    Expects valid tickets whose ``accion_recomendada`` still holds the operator's original choice.
    """
    is_dispatched = is_in("accion_recomendada", [ACTIONS.dispatch, ACTIONS.urgent])
    is_unnecessary_dispatch = f"{is_dispatched} AND restablecio_autonomo"
    is_wait_recommended = f"{select_branch()} = '{ACTIONS.wait}'"
    is_false_wait = f"{is_wait_recommended} AND NOT restablecio_autonomo"
    customer_minutes = "bigint(greatest(clientes_afectados, 0)) * tiempo_resolucion_min"
    return tickets_df.groupBy("region", *columns(mes=month_of("hora_caida"))).agg(
        *columns(
            n_tickets="count(*)",
            n_despachos=f"count_if({is_dispatched})",
            n_en_vano=f"count_if({is_unnecessary_dispatch})",
            n_evitables=f"count_if({is_unnecessary_dispatch} AND {is_wait_recommended})",
            n_falsas_esperas=f"count_if({is_false_wait})",
            minutos_cliente_en_riesgo=f"coalesce(sum(IF({is_false_wait}, {customer_minutes}, 0)), 0)",
        )
    )


def compute_recommendation_adoption(tickets_df: DataFrame) -> DataFrame:
    """Compute how often operators followed the rule, by region, month and recommended action.

    Also reports the mean resolution time when the recommendation was and was not followed.
    Expects valid tickets whose ``accion_recomendada`` still holds the operator's original choice.
    Any value other than the three known actions counts as no decision.
    """
    has_decision = is_in("accion_recomendada", ACTIONS)
    comparison_df = tickets_df.selectExpr(
        "region",
        f"{month_of('hora_caida')} AS mes",
        f"{select_branch()} AS advice",
        f"IF({has_decision}, accion_recomendada = {select_branch()}, NULL) AS followed",
        "tiempo_resolucion_min AS minutes",
    )
    return comparison_df.groupBy(
        "region", "mes", *columns(accion_recomendada="advice")
    ).agg(
        *columns(
            n_tickets="count(*)",
            n_seguidas="count_if(followed)",
            n_no_seguidas="count_if(NOT followed)",
            n_sin_decision="count_if(followed IS NULL)",
            pct_adopcion=percentage("count_if(followed)", "count(followed)"),
            tiempo_prom_seguidas_min=rounded_mean("IF(followed, minutes, NULL)", 1),
            tiempo_prom_no_seguidas_min=rounded_mean(
                "IF(NOT followed, minutes, NULL)", 1
            ),
        )
    )
