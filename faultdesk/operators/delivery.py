"""Alert delivery to chat groups: scheduling, sending, retries and delivery reports."""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import columns, case_when, is_in, quoted
from faultdesk.functions.parsing import audit_time
from faultdesk.functions.times import utc_now_string
from faultdesk.operators.keyed import join_null_safe, join_salted, first_per_group
from faultdesk.operators.ordered import with_global_row_number
from faultdesk.schema import AUDIT, to_ddl
from faultdesk.sources.messaging import (
    FAILED,
    MESSAGES_PER_SECOND,
    SENT,
    SIMULATED,
    Messenger,
    RateLimitedSender,
)

PREVIEW_LENGTH = 80

IS_DELIVERED = is_in("status_envio", [SENT, SIMULATED])


def build_alert_outbox(
    alerts_df: DataFrame, priority: str = "P1", k: int = 10
) -> DataFrame:
    """Simulate sending the top ``k`` alerts of the given priority, ranked by affected customers."""
    tie_breakers = map(F.asc_nulls_last, ["ticket", "mensaje", "grupo_whatsapp"])
    top_alerts_df = (
        alerts_df.where(f"prioridad = {quoted(priority)}")
        .orderBy(F.desc("clientes_afectados"), *tie_breakers)
        .limit(k)
    )
    return top_alerts_df.selectExpr(
        "ticket",
        "grupo_whatsapp AS grupo",
        "prioridad",
        f"'{SIMULATED}' AS status",
        f"left(mensaje, {PREVIEW_LENGTH}) AS mensaje_preview",
    )


def unsent_alerts(alerts_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return the alerts whose ticket has no send attempt of any status in the audit log."""
    return join_salted(
        alerts_df, audit_df.select("ticket").distinct(), ["ticket"], "left_anti"
    )


def build_send_schedule(
    alerts_df: DataFrame, messages_per_second: float = MESSAGES_PER_SECOND
) -> DataFrame:
    """Return each ticket's most urgent alert with its queue position and send offset in seconds."""
    queue_order = ["prioridad", F.desc("clientes_afectados"), "ticket"]
    numbered_df = with_global_row_number(
        _get_top_alert_per_ticket(alerts_df), queue_order, "posicion"
    )
    return numbered_df.withColumn(
        "segundo", F.expr(f"bigint((posicion - 1) / {messages_per_second})")
    )


def simulate_sends(alerts_df: DataFrame) -> DataFrame:
    """Return one simulated audit row per ticket, for its highest-priority alert."""
    top_alerts_df = first_per_group(
        alerts_df, ["ticket"], "prioridad, grupo_whatsapp NULLS LAST"
    )
    return top_alerts_df.selectExpr(
        "ticket",
        "grupo_whatsapp AS grupo",
        "prioridad",
        f"'{SIMULATED}' AS status_envio",
        "'' AS error_msg",
        f"{utc_now_string()} AS ts_envio_utc",
    )


def send_scheduled_alerts(
    schedule_df: DataFrame, messenger: Messenger, num_senders: int | None = None
) -> DataFrame:
    """Send scheduled alerts from ``num_senders`` tasks and return one audit row per attempt.

    Defaults to one sender per core, capped so that each can send about once a second or more.

    Every action on the result sends the messages, so write it once and do not reuse it.
    A task retried after executor loss resends its messages with the same idempotency keys.
    """
    num_cores = schedule_df.sparkSession.sparkContext.defaultParallelism
    num_senders = num_senders or min(
        num_cores, math.ceil(messenger.per_second or num_cores)
    )
    audit_columns = list(AUDIT)

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sender = RateLimitedSender(messenger, num_senders)
        for batch in batches:
            attempts = [
                (alert.ticket, alert.grupo_whatsapp, alert.prioridad, *attempt)
                for alert in batch.itertuples()
                for attempt in sender.attempts(
                    alert.grupo_whatsapp, alert.mensaje, alert.clave
                )
            ]
            yield pd.DataFrame(attempts, columns=audit_columns)

    return (
        schedule_df.repartition(num_senders, "posicion")
        .sortWithinPartitions("posicion")
        .withColumn("clave", F.sha2("ticket", 256))
        .mapInPandas(send_partition, to_ddl(AUDIT))
    )


def build_delivery_report(audit_df: DataFrame) -> DataFrame:
    """Summarize each ticket's send attempts and status: pending, delivered or duplicated."""
    agg_exprs = columns(
        n_intentos="count(*)",
        n_envios=f"count_if({IS_DELIVERED})",
        n_errores=f"count_if(status_envio = '{FAILED}')",
        primer_envio=f"min(IF({IS_DELIVERED}, {audit_time('ts_envio_utc')}, NULL))",
    )
    status_expr = case_when(
        {"pendiente": "n_envios = 0", "entregado": "n_envios = 1"}, "doble"
    )
    attempts_df = audit_df.where("ticket IS NOT NULL").distinct()
    return (
        attempts_df.groupBy("ticket")
        .agg(*agg_exprs)
        .withColumn("estado", F.expr(status_expr))
    )


def build_retry_queue(alerts_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return the most urgent alert and attempt count for each attempted but undelivered ticket."""
    pending_df = (
        build_delivery_report(audit_df)
        .where("n_envios = 0")
        .select("ticket", "n_intentos")
    )
    return join_null_safe(
        _get_top_alert_per_ticket(alerts_df), pending_df, ["ticket"], "inner"
    )


def _get_top_alert_per_ticket(alerts_df: DataFrame) -> DataFrame:
    order_by = "prioridad, clientes_afectados DESC, grupo_whatsapp NULLS LAST"
    return first_per_group(alerts_df, ["ticket"], order_by)
