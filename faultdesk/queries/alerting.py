"""Queries for the alert queue and alert delivery."""

from pyspark.sql import DataFrame, SparkSession

from faultdesk.operators import alerts, delivery
from faultdesk.plans import alerting
from faultdesk.queries.workspace import (
    compute_ticket_decisions,
    compute_gold,
    create_lakehouse_with_gold,
    compute_silver,
    create_temp_lakehouse,
)
from faultdesk.schema import ALERT
from faultdesk.sources.feeds import SEND_AUDIT
from faultdesk.sources.messaging import DryRunMessenger

_SCHEDULE_COLUMNS = ("ticket", "grupo_whatsapp", "prioridad", "clientes_afectados")
# The dry run is rate limited like a live run, but fast enough to drain months of alerts in seconds.
_DRY_RUN_PER_SECOND = 10_000


def alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the alert view over the gold table and return its rows in queue order."""
    lake = create_lakehouse_with_gold(spark, data_dir)
    alerting.publish_alert_view(lake)
    return alerting.load_alerts(lake)


def alert_send_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the queue's summary reports and simulate sending its ten most urgent P1 alerts."""
    return alerting.run_send_simulation(create_lakehouse_with_gold(spark, data_dir))


def alerts_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each chat group's alerts by priority."""
    return alerts.alerts_by_group(_build_alerts(spark, data_dir))


def alerts_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alerts by priority, with a sample message for each."""
    return alerts.alerts_by_priority(_build_alerts(spark, data_dir))


def notification_flag_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the source's alert flag and the notification rule."""
    return alerts.recheck_notification_flag(compute_silver(spark, data_dir))


def alert_rule_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate stricter notification rules and report the alerts avoided and the cases missed."""
    return alerts.simulate_rule_variants(compute_ticket_decisions(spark, data_dir))


def unsent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for tickets not yet in the send audit log."""
    queue_df = alerts.compose_alerts(compute_gold(spark, data_dir)).selectExpr(*ALERT)
    return delivery.unsent_alerts(queue_df, SEND_AUDIT.read(spark, data_dir))


def alert_send_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unsent ticket's queue position and send time in seconds under the rate limit."""
    queue_df = _build_alerts(spark, data_dir).select(*_SCHEDULE_COLUMNS)
    return delivery.build_send_schedule(
        delivery.unsent_alerts(queue_df, SEND_AUDIT.read(spark, data_dir))
    )


def audit_append_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a simulated send for each unsent ticket to the audit log and return the new rows."""
    lake = create_temp_lakehouse(spark)
    alerting.import_audit(lake, SEND_AUDIT.read(spark, data_dir))
    return alerting.record_simulated_sends(
        alerting.get_audit_log(lake), _build_alerts(spark, data_dir)
    )


def alert_send_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim, send and audit all unsent alerts in a rate-limited dry run; return the new audit rows.

    A temporary audit log would lose the record of what was sent, so real messages are sent only
    from a deployment's own lakehouse: ``python -m faultdesk send --gateway URL``.
    """
    lake = create_lakehouse_with_gold(spark, data_dir)
    alerting.import_audit(lake, SEND_AUDIT.read(spark, data_dir))
    return alerting.deliver_alerts(lake, DryRunMessenger(_DRY_RUN_PER_SECOND))


def alert_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which audited tickets were delivered, were sent twice, or still need a retry."""
    return delivery.build_delivery_report(SEND_AUDIT.read(spark, data_dir))


def alert_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts whose attempts all failed, which regular send runs skip."""
    queue_df = _build_alerts(spark, data_dir).select(*_SCHEDULE_COLUMNS)
    return delivery.build_retry_queue(queue_df, SEND_AUDIT.read(spark, data_dir))


def _build_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.compose_alerts(compute_ticket_decisions(spark, data_dir))
