"""Publish the alert queue, send alerts and maintain the send audit log."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import columns
from faultdesk.operators.alerts import (
    alert_queue,
    alert_queue_sql,
    alerts_by_group,
    alerts_by_priority,
)
from faultdesk.operators.delivery import (
    IS_DELIVERED,
    build_alert_outbox,
    send_scheduled_alerts,
    build_send_schedule,
    simulate_sends,
    unsent_alerts,
)
from faultdesk.operators.keyed import join_null_safe, join_salted
from faultdesk.plans.reporting import write_reports
from faultdesk.schema import AUDIT
from faultdesk.sources.lakehouse import Lakehouse
from faultdesk.sources.messaging import Messenger
from faultdesk.sources.scratch import materialize
from faultdesk.sources.tables import AppendOnlyTable

# Interval between audit writes in live delivery. Bounds duplicate sends after an interrupted run.
WAVE = timedelta(minutes=2)
# A claim with no audited attempt expires after this long, releasing the ticket to other runs.
CLAIM_LIFETIME = timedelta(hours=1)

_SEND_COLUMNS = (
    "ticket",
    "grupo_whatsapp",
    "prioridad",
    "clientes_afectados",
    "mensaje",
)
# A claim is keyed on a ticket's next attempt, so it is released once that attempt is audited.
_CLAIM_KEYS = ("ticket", "intentos_previos")


def publish_alert_view(lake: Lakehouse) -> None:
    """Create or replace the catalog view of current alerts over the gold table."""
    lake.gold.register()
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.names.alert_view}"
        f" COMMENT 'Alerts for the regional chat groups. Source: {lake.gold.name}'"
        f" AS {alert_queue_sql(lake.gold.name)}"
    )


def load_alerts(lake: Lakehouse) -> DataFrame:
    """Read the alert queue from its view, or compute it from gold if the view does not exist."""
    gold = lake.gold.read()
    if lake.spark.catalog.tableExists(lake.names.alert_view):
        return lake.spark.table(lake.names.alert_view)
    return alert_queue(gold)


def get_audit_log(lake: Lakehouse) -> AppendOnlyTable:
    """Return the audit log of all send attempts, creating an empty table on first use."""
    log = lake.log(
        "gold", "auditoria_envios", "Every attempt to send an alert", "alert queue"
    )
    log.create(AUDIT)
    return log


def import_audit(lake: Lakehouse, prior_attempts_df: DataFrame) -> None:
    """Seed the audit log from another system's log. Only the first import takes effect."""
    get_audit_log(lake).append_at(0, prior_attempts_df)


def run_send_simulation(
    lake: Lakehouse, priority: str = "P1", k: int = 10
) -> DataFrame:
    """Write the queue's two summary reports and simulate sending its ``k`` most urgent alerts."""
    alerts_df = load_alerts(lake)
    summaries = {
        "by_group": alerts_by_group(alerts_df),
        "by_priority": alerts_by_priority(alerts_df),
    }
    write_reports(lake, "alerts", summaries)
    return build_alert_outbox(alerts_df, priority, k)


def record_simulated_sends(
    audit_log: AppendOnlyTable, alerts_df: DataFrame
) -> DataFrame:
    """Append one simulated send per ticket not yet in the audit log, and return the new rows."""
    return audit_log.append_new(simulate_sends(alerts_df), ["ticket"])


def deliver_alerts(
    lake: Lakehouse,
    messenger: Messenger,
    senders: int | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Send each unsent ticket's alert, most urgent first, and return the new audit rows.

    With ``retry_failed``, tickets whose attempts have all failed are treated as unsent.

    Alerts are sent in batches. Each batch's tickets are claimed before sending, so concurrent runs
    never take the same ticket; the rate limit, however, is enforced per run. The audit and claim
    logs are read once up front; each batch reads only what other runs have appended since.
    """
    lake.spark.range(1, numPartitions=1).foreach(lambda _: messenger.check())
    audit_log = get_audit_log(lake)
    claim_log = lake.log(
        "gold", "intentos_reclamados", "Sends that a run has taken on", "alert queue"
    )
    initial_audit_batches = audit_log.batches()
    initial_claim_batches = claim_log.batches()

    pending_df = _get_pending_alerts(
        load_alerts(lake), audit_log.read_batches(initial_audit_batches), retry_failed
    )
    if initial_claim_batches:
        is_unexpired = (
            f"reclamado > now() - INTERVAL {CLAIM_LIFETIME.total_seconds()} SECONDS"
        )
        active_claims_df = (
            claim_log.read_batches(initial_claim_batches)
            .filter(is_unexpired)
            .select(*_CLAIM_KEYS)
        )
        pending_df = join_null_safe(
            pending_df, active_claims_df, _CLAIM_KEYS, "left_anti"
        )

    for batch_df in _iter_send_batches(
        build_send_schedule(pending_df), messenger.per_second
    ):
        if (
            concurrent_batches := audit_log.batches()
            - initial_audit_batches
            - audit_log.own_batches
        ):
            batch_df = unsent_alerts(
                batch_df, audit_log.read_batches(concurrent_batches)
            )
        candidates_df = batch_df.withColumn("reclamado", F.now())
        claimed_df = claim_log.append_new(
            candidates_df,
            _CLAIM_KEYS,
            checked=initial_claim_batches | claim_log.own_batches,
        )
        audit_log.append(send_scheduled_alerts(claimed_df, messenger, senders))
    return audit_log.read_batches(audit_log.own_batches)


def _get_pending_alerts(
    alerts_df: DataFrame, attempts_df: DataFrame, retry_failed: bool
) -> DataFrame:
    """Return the alerts to send, each with its ticket's number of previous attempts."""
    attempt_aggs = columns(tried="count(*)", delivered=f"any({IS_DELIVERED})")
    history_df = attempts_df.groupBy("ticket").agg(*attempt_aggs)
    return (
        join_salted(alerts_df.select(*_SEND_COLUMNS), history_df, ["ticket"])
        .filter("delivered IS NOT TRUE" if retry_failed else "tried IS NULL")
        .selectExpr(*_SEND_COLUMNS, "nvl(tried, 0) AS intentos_previos")
    )


def _iter_send_batches(
    schedule_df: DataFrame, per_second: float | None
) -> Iterator[DataFrame]:
    row_count = schedule_df.count()
    batch_size = max(
        1, int(per_second * WAVE.total_seconds()) if per_second else row_count
    )
    if row_count > batch_size:
        # Materialize the positions so each batch can skip row groups outside its range.
        schedule_df = materialize(schedule_df)
    for offset in range(0, row_count, batch_size):
        yield schedule_df.filter(
            F.col("posicion").between(offset + 1, offset + batch_size)
        )
