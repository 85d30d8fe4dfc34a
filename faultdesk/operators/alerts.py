"""Alert queue, alert summaries and notification rule analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.decision import SEVERE_DAMAGE_COLUMN
from faultdesk.functions.expressions import (
    explode_rows,
    columns,
    case_when,
    is_true,
    quoted,
)
from faultdesk.functions.notification import (
    CRITICAL,
    CURRENT_RULE,
    GROUP_FORMAT,
    HIGH,
    IMPACTS,
    MESSAGE_FORMAT,
    PRIORITIES,
    NotificationRule,
    format_template,
    priority,
)
from faultdesk.functions.numbers import percentage, rounded_mean
from faultdesk.schema import ALERT

_NOTIFICATION_FLAG = "requiere_notificacion"
# Order matters: the message references the priority and reasons columns.
_ALERT_FIELDS = {
    "grupo_whatsapp": format_template(GROUP_FORMAT),
    "prioridad": priority(),
    "motivo_notificacion": CURRENT_RULE.reasons(),
    "mensaje": format_template(MESSAGE_FORMAT),
}


def compose_alerts(gold_df: DataFrame) -> DataFrame:
    """Return flagged tickets with their group, priority, reasons and message. Streaming-safe."""
    passthrough_cols = [name for name in gold_df.columns if name not in _ALERT_FIELDS]
    alert_exprs = (
        f"{expression} AS {name}" for name, expression in _ALERT_FIELDS.items()
    )
    return gold_df.filter(_NOTIFICATION_FLAG).selectExpr(
        *passthrough_cols, *alert_exprs
    )


def alert_queue_sql(gold_table: str) -> str:
    """Build the SQL query that lists a gold table's alerts, most urgent first."""
    select_list = ", ".join(
        f"{_ALERT_FIELDS.get(name, name)} AS {name}" for name in ALERT
    )
    order_by = "prioridad, clientes_afectados DESC"
    return f"SELECT {select_list} FROM {gold_table} WHERE {_NOTIFICATION_FLAG} ORDER BY {order_by}"


def alert_queue(gold_df: DataFrame) -> DataFrame:
    """Run the alert queue query against a gold DataFrame."""
    return gold_df.sparkSession.sql(alert_queue_sql("{gold}"), gold=gold_df)


def alerts_by_group(alerts_df: DataFrame) -> DataFrame:
    """Aggregate alert counts by priority, affected customers and VIP cases per chat group."""
    agg_exprs = columns(
        n_notificaciones="count(*)",
        clientes_total="sum(clientes_afectados)",
        **{
            f"n_{level.lower()}": f"count_if(prioridad = '{level}')"
            for level in PRIORITIES
        },
        n_vip="count_if(nodo_vip)",
    )
    return (
        alerts_df.groupBy("grupo_whatsapp")
        .agg(*agg_exprs)
        .orderBy(F.desc("n_notificaciones"))
    )


def alerts_by_priority(alerts_df: DataFrame) -> DataFrame:
    """Aggregate alerts, affected customers and VIP cases per priority, with an example message."""
    agg_exprs = columns(
        n_tickets="count(*)",
        clientes_prom=f"int({rounded_mean('clientes_afectados', 0)})",
        clientes_total="sum(clientes_afectados)",
        n_vip="count_if(nodo_vip)",
        ejemplo_mensaje="min(mensaje)",
    )
    return alerts_df.groupBy("prioridad").agg(*agg_exprs).orderBy("prioridad")


def recheck_notification_flag(
    silver_df: DataFrame, rule: NotificationRule = CURRENT_RULE
) -> DataFrame:
    """Classify each stored flag against the rule as a match, false negative or false positive."""
    status_cases = {
        "coincide": f"requiere_regla = {is_true(_NOTIFICATION_FLAG)}",
        "falta": "requiere_regla",
    }
    return silver_df.select(
        "ticket",
        _NOTIFICATION_FLAG,
        *columns(
            requiere_regla=rule.fires(),
            estado=case_when(status_cases, otherwise="sobra"),
        ),
    )


def simulate_rule_variants(
    gold_df: DataFrame,
    customer_thresholds: Sequence[int] = (2000, 3000, 5000, 10000),
    severities: Sequence[int] = (HIGH, CRITICAL),
) -> DataFrame:
    """Count the alerts each rule variant would raise and the urgent faults it would miss.

    All variants are aggregated in a single pass, without replicating tickets per variant.
    """
    rules = [
        NotificationRule(limit, level)
        for limit in customer_thresholds
        for level in severities
    ]
    count_exprs = {"tickets": "count(*)"}
    for i, rule in enumerate(rules):
        count_exprs[f"raised_{i}"] = f"count_if({rule.fires()})"
        count_exprs[f"missed_{i}"] = (
            f"count_if({SEVERE_DAMAGE_COLUMN} AND NOT {rule.fires()})"
        )
    return gold_df.agg(*columns(**count_exprs)).select(
        explode_rows(
            {
                "umbral_clientes": str(rule.customers),
                "severidad_minima": quoted(IMPACTS[rule.severity].lower()),
                "n_alertas": f"raised_{i}",
                "pct_tickets": percentage(f"raised_{i}", "tickets"),
                "n_urgentes_sin_alerta": f"missed_{i}",
            }
            for i, rule in enumerate(rules)
        )
    )
