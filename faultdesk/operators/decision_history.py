"""Type 2 slowly changing dimension (SCD) of ticket decisions, derived from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import columns, case_when, is_in
from faultdesk.functions.notification import CURRENT_RULE, priority
from faultdesk.functions.quality import IS_VALID, IS_VALID_OPEN_TICKET
from faultdesk.operators.keyed import join_null_safe, build_hot_key_condition
from faultdesk.operators.layers import with_recommended_action, with_derived_signals
from faultdesk.operators.ordered import (
    agg_preceding,
    with_running_aggregates,
    agg_cumulative,
)
from faultdesk.schema import Schema
from faultdesk.sources.scratch import materialize

HISTORY_SCHEMA: Schema = {
    "ticket": "string",
    "version": "int",
    "estado": "string",
    "accion_recomendada": "string",
    "prioridad": "string",
    "cambio_id": "bigint",
    "n_cambios": "bigint",
    "valido_desde": "timestamp_ntz",
    "valido_hasta": "timestamp_ntz",
}

_DECISION_COLUMNS = ("estado", "accion_recomendada", "prioridad")
# To limit skew, tickets with many changes are processed in parallel blocks of 4096 change ids.
_CHANGE_BLOCK_EXPR = "cambio_id DIV 4096"


def derive_decisions(changes_df: DataFrame) -> DataFrame:
    """Derive the ticket state, recommended action and priority after each change.

    The action and priority are null for deleted or invalid tickets.
    """
    state_cases = {
        "borrado": "operacion = 'D'",
        "cerrado": IS_VALID,
        "abierto": IS_VALID_OPEN_TICKET,
    }
    is_valid_state = is_in("estado", ["cerrado", "abierto"])
    return (
        with_recommended_action(
            with_derived_signals(changes_df.filter("ticket IS NOT NULL"))
        )
        .withColumn("estado", F.expr(case_when(state_cases, otherwise="invalido")))
        .withColumn(
            "prioridad",
            F.expr(
                f"IF({is_valid_state} AND {CURRENT_RULE.fires()}, {priority()}, NULL)"
            ),
        )
        .withColumn(
            "accion_recomendada",
            F.expr(f"IF({is_valid_state}, accion_recomendada, NULL)"),
        )
        .select("ticket", "cambio_id", "ts_cambio", *_DECISION_COLUMNS)
        .dropDuplicates(["cambio_id"])
    )


def build_decision_history(decisions_df: DataFrame) -> DataFrame:
    """Collapse each ticket's consecutive identical decisions into numbered versions.

    Takes the output of ``derive_decisions``. A version is valid from its first change until the
    first change of the next version.
    """
    window_args = (
        ["ticket"],
        ["cambio_id"],
        _CHANGE_BLOCK_EXPR,
        build_hot_key_condition(decisions_df, ["ticket"]),
    )
    decision_struct = f"struct({', '.join(_DECISION_COLUMNS)})"
    previous_agg = agg_preceding(
        "max", f"struct(cambio_id, {decision_struct} AS decision)"
    )
    lagged_df = materialize(
        with_running_aggregates(decisions_df, *window_args, previous=previous_agg)
    )
    change_flag = f"int(NOT previous.decision <=> {decision_struct})"
    agg_exprs = columns(
        cambio_id="min(cambio_id)",
        n_cambios="count(*)",
        valido_desde="min_by(ts_cambio, cambio_id)",
    )
    numbered_df = with_running_aggregates(
        lagged_df, *window_args, version=agg_cumulative("sum", change_flag)
    )
    versions_df = materialize(
        numbered_df.groupBy("ticket", "version", *_DECISION_COLUMNS).agg(*agg_exprs)
    )
    valid_to_df = versions_df.selectExpr(
        "ticket", "version - 1 AS version", "valido_desde AS valido_hasta"
    )
    return join_null_safe(versions_df, valid_to_df, ["ticket", "version"]).withColumn(
        "version", F.expr("int(version)")
    )
