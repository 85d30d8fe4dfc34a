"""Tests for the alert view, the send audit log and live delivery."""

import json
import re
import time
import urllib.error
from collections import Counter
from datetime import datetime, timedelta, timezone
from unittest.mock import Mock, patch

import pytest

from faultdesk.operators.delivery import build_send_schedule
from faultdesk.plans import alerting
from faultdesk.queries import alerting as queries
from faultdesk.queries import streams
from faultdesk.queries.crosscheck import load_sql
from faultdesk.schema import AUDIT
from faultdesk.session import run_concurrently
from faultdesk.sources import messaging
from faultdesk.sources.messaging import (
    TOKEN_ENV_VAR,
    ChatGateway,
    DryRunMessenger,
    RateLimitedSender,
    SendError,
)
from faultdesk.sources.tables import AppendOnlyTable
from tests.builders import create_df, build_gold_df, ticket, values
from tests.compare import assert_same_frames, assert_same_rows, run_sql
from tests.overrides import session_settings, stopped_at


def make_flagged_ticket(ticket_id, **overrides):
    return ticket(ticket_id, requiere_notificacion=True, **overrides)


def make_audit_record(ticket_id, status):
    return {
        "ticket": ticket_id,
        "status_envio": status,
        "error_msg": "",
        "ts_envio_utc": "earlier",
    }


def count_audit_records(lake):
    return Counter(row.ticket for row in alerting.get_audit_log(lake).read().collect())


@pytest.fixture
def queue(spark, lake):
    """Return a lakehouse with four flagged tickets, of which one was sent twice and one failed."""
    rows = [
        make_flagged_ticket("sent"),
        make_flagged_ticket("failed"),
        make_flagged_ticket("new"),
        make_flagged_ticket("new", nodo_vip=True),
    ]
    lake.gold.replace(
        build_gold_df(
            spark, [*rows, make_flagged_ticket("nowhere", region=None), ticket("quiet")]
        )
    )
    audit_records = [make_audit_record("sent", "enviado")] * 2 + [
        make_audit_record("failed", "error")
    ]
    alerting.import_audit(lake, create_df(spark, audit_records, AUDIT))
    return lake


EXPECTED_AUDIT_COUNTS = {"sent": 2, "failed": 1, "new": 1, "nowhere": 1}


def test_alert_view_reflects_gold_updates_and_is_sorted(spark, lake):
    lake.gold.replace(build_gold_df(spark, [make_flagged_ticket("before")]))
    alerting.publish_alert_view(lake)
    assert spark.table(lake.names.alert_view).count() == 1
    rows = [
        make_flagged_ticket("4th", clientes_afectados=9000),
        make_flagged_ticket("3rd", nodo_vip=True, clientes_afectados=None),
        make_flagged_ticket("2nd", nodo_vip=True, clientes_afectados=-1),
        make_flagged_ticket("1st", impacto="Critico"),
    ]
    lake.gold.replace(build_gold_df(spark, rows))
    view_rows = spark.table(lake.names.alert_view).collect()
    assert [row.ticket for row in view_rows] == ["1st", "2nd", "3rd", "4th"]


def test_alerts_match_with_and_without_view(queue):
    without_view_df = alerting.load_alerts(queue)
    alerting.publish_alert_view(queue)
    assert_same_frames(alerting.load_alerts(queue), without_view_df)


def test_send_simulation_writes_summaries_without_modifying_audit_log(spark, queue):
    outbox_df = alerting.run_send_simulation(queue, priority="P3", k=2)
    gold_namespace = queue.namespace("gold").name
    assert [row.ticket for row in outbox_df.collect()] == ["failed", "new"]
    assert spark.table(f"{gold_namespace}.alerts_by_group").count() == 2
    assert values(
        spark.table(f"{gold_namespace}.alerts_by_priority"), "prioridad", "n_tickets"
    ) == {
        "P2": 1,
        "P3": 4,
    }
    assert count_audit_records(queue) == {"sent": 2, "failed": 1}


@pytest.mark.parametrize(
    "query", [queries.audit_append_sends, streams.stream_alerts_once]
)
def test_audits_each_unsent_ticket_once_with_utc_timestamp(spark, awkward_dir, query):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Bogota"}):
        appended_rows = query(spark, awkward_dir).collect()
    expected_sql = f"""
        SELECT DISTINCT ON (ticket) ticket, grupo_whatsapp, prioridad, 'simulado', ''
        FROM ({load_sql("unsent_alerts")}) ORDER BY prioridad, grupo_whatsapp NULLS LAST
    """
    assert_same_rows(
        [row[:5] for row in appended_rows], run_sql(expected_sql, awkward_dir)[1]
    )
    for row in appended_rows:
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?", row.ts_envio_utc)
        sent_at = datetime.fromisoformat(row.ts_envio_utc[:19]).replace(
            tzinfo=timezone.utc
        )
        assert abs(datetime.now(timezone.utc) - sent_at) < timedelta(minutes=10)


def test_concurrent_and_repeated_runs_do_not_duplicate_audit_records(spark, queue):
    def record_sends(_):
        audit_log = alerting.get_audit_log(queue)
        return alerting.record_simulated_sends(
            audit_log, alerting.load_alerts(queue)
        ).count()

    assert sorted(run_concurrently(spark, record_sends, range(3))) == [0, 0, 2]
    assert record_sends(None) == 0
    assert count_audit_records(queue) == EXPECTED_AUDIT_COUNTS


def test_concurrent_writers_to_new_log_get_distinct_batch_ids(spark, lake):
    def append_row(row_id):
        lake.log("gold", "raced", "A log", "a test").append(
            spark.range(row_id, row_id + 1, 1, 1)
        )

    run_concurrently(spark, append_row, range(8))
    log_df = spark.table(f"{lake.namespace('gold').name}.raced")
    assert sorted(values(log_df, "id", "lote").values()) == list(range(1, 9))


def test_delivery_sends_in_batches_and_audits_failures(queue):
    with patch.object(alerting, "WAVE", timedelta(milliseconds=10)):
        attempts_df = alerting.deliver_alerts(
            queue, DryRunMessenger(per_second=100), senders=2
        )
    sorted_df = attempts_df.orderBy("ts_envio_utc").select(
        "ticket", "prioridad", "status_envio"
    )
    assert list(map(tuple, sorted_df.collect())) == [
        ("new", "P2", "simulado"),
        ("nowhere", "P3", "error"),
    ]
    assert alerting.deliver_alerts(queue, DryRunMessenger()).isEmpty()
    retried_df = alerting.deliver_alerts(queue, DryRunMessenger(), retry_failed=True)
    assert values(retried_df, "ticket", "status_envio") == {
        "failed": "simulado",
        "nowhere": "error",
    }


def test_send_batches_push_down_position_filter(spark, queue):
    schedule_df = build_send_schedule(alerting.load_alerts(queue))
    with patch.object(alerting, "WAVE", timedelta(seconds=1)):
        batches = list(alerting._iter_send_batches(schedule_df, per_second=3))
    assert [
        sorted(row.posicion for row in batch_df.collect()) for batch_df in batches
    ] == [[1, 2, 3], [4]]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = batches[1]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(posicion,4\)", plan)


def test_missing_token_fails_before_claiming_alerts(queue):
    with pytest.raises(Exception, match=f"{TOKEN_ENV_VAR} is not set"):
        alerting.deliver_alerts(queue, ChatGateway("https://chat.invalid"))
    alerting.deliver_alerts(queue, DryRunMessenger())
    assert count_audit_records(queue) == EXPECTED_AUDIT_COUNTS


def test_concurrent_deliveries_send_each_ticket_once(spark, queue):
    run_concurrently(
        spark,
        lambda _: alerting.deliver_alerts(queue, DryRunMessenger(), senders=1),
        range(2),
    )
    assert count_audit_records(queue) == EXPECTED_AUDIT_COUNTS


def test_alerts_claimed_by_crashed_run_are_sent_after_claim_expires(queue):
    with stopped_at(AppendOnlyTable, "append"):
        alerting.deliver_alerts(queue, DryRunMessenger())
    assert alerting.deliver_alerts(queue, DryRunMessenger()).isEmpty()
    with patch.object(alerting, "CLAIM_LIFETIME", timedelta(0)):
        alerting.deliver_alerts(queue, DryRunMessenger())
    assert count_audit_records(queue) == EXPECTED_AUDIT_COUNTS


def test_dry_run_query_attempts_every_scheduled_alert(spark, awkward_dir):
    attempts = queries.alert_send_live(spark, awkward_dir).collect()
    scheduled = run_sql(load_sql("alert_send_schedule"), awkward_dir)[1]
    assert_same_rows([row[:3] for row in attempts], [row[:3] for row in scheduled])


@pytest.fixture
def http(monkeypatch):
    """Mock HTTP requests. The URL and token used in these tests are fake."""
    monkeypatch.setenv(TOKEN_ENV_VAR, "made-up-token")
    with patch("urllib.request.urlopen") as mock_urlopen:
        yield mock_urlopen


def get_attempt_statuses(side_effects, mock_urlopen):
    mock_urlopen.side_effect = side_effects
    sender = RateLimitedSender(
        ChatGateway("https://chat.invalid", None), 1, retry_waits=(0, 0)
    )
    return [
        attempt.status_envio
        for attempt in sender.attempts("GRP_NOC_SUR", "hola", "key")
    ]


def make_http_error(status_code):
    return urllib.error.HTTPError(
        "https://chat.invalid", status_code, "refused", {}, None
    )


def test_gateway_posts_message_with_bearer_token_and_idempotency_key(http):
    gateway = ChatGateway(
        "https://chat.invalid/messages", recipients={"GRP_NOC_SUR": "group-7"}
    )
    assert gateway.send("GRP_NOC_SUR", "¡Caída!", "key-1") == "enviado"
    request = http.call_args.args[0]
    body = json.loads(request.data)
    assert (body["to"], body["text"]["body"]) == ("group-7", "¡Caída!")
    assert request.get_header("Authorization") == "Bearer made-up-token"
    assert request.get_header("Idempotency-key") == "key-1"
    with pytest.raises(SendError, match="no recipient id"):
        gateway.send("GRP_NOC_Sur", "hola", "key-2")


def test_retries_only_transient_errors(http):
    ok_response = http.return_value
    assert get_attempt_statuses(
        [make_http_error(429), TimeoutError(), ok_response], http
    ) == ["error", "error", "enviado"]
    assert get_attempt_statuses([make_http_error(400), ok_response], http) == ["error"]
    assert get_attempt_statuses([make_http_error(503)] * 5, http) == ["error"] * 3


def test_sender_respects_per_sender_rate_limit():
    start_time = time.monotonic()
    sender = RateLimitedSender(DryRunMessenger(per_second=100), senders=4)
    for _ in range(10):
        list(sender.attempts("GRP_NOC_SUR", "hola", "key"))
    assert time.monotonic() - start_time >= 10 * 4 / 100


class OversleepingClock:
    """Fake clock whose sleep() always overshoots by two milliseconds."""

    now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds + 0.002


def simulate_send_start_times(message_count, stalls):
    """Return the start time of each send at a per-sender limit of 100 messages per second.

    `stalls` maps a 1-based message number to the seconds that its send takes.
    """
    clock, start_times = OversleepingClock(), []

    def fake_send(*_):
        start_times.append(clock.now)
        clock.now += stalls.get(len(start_times), 0)

    with patch.object(messaging, "time", clock):
        sender = RateLimitedSender(Mock(per_second=400, send=fake_send), senders=4)
        for _ in range(message_count):
            list(sender.attempts("GRP_NOC_SUR", "hola", "key"))
    return start_times


def test_sleep_overshoot_does_not_accumulate():
    assert 10 <= simulate_send_start_times(1000, stalls={})[-1] < 10.05


def test_catch_up_bursts_stay_within_per_second_rate_limit():
    start_times = simulate_send_start_times(1000, stalls={50: 0.08, 300: 5, 420: 0.3})
    assert (
        min(later - earlier for earlier, later in zip(start_times, start_times[100:]))
        >= 1
    )
    assert max(Counter(start_times).values()) <= 100 * messaging.CATCH_UP_SECONDS + 2
