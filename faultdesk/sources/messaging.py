"""Chat service clients with rate limiting and retries. This code runs inside Spark tasks."""

import json
import math
import os
import sys
import time
import urllib.error
import urllib.request
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import NamedTuple, Protocol

from pyspark import cloudpickle

TOKEN_ENV_VAR = "FAULTDESK_CHAT_TOKEN"

# Status values recorded in the send audit table.
SENT = "enviado"
SIMULATED = "simulado"
FAILED = "error"

MESSAGES_PER_SECOND = 20
# Maximum lag, in seconds, that a sender may recover by bursting when it falls behind schedule.
CATCH_UP_SECONDS = 0.1


class SendError(Exception):
    """Raised when a message is not accepted; ``transient`` marks the error as retryable."""

    def __init__(self, reason: str, transient: bool = False) -> None:
        super().__init__(reason)
        self.transient = transient


class Messenger(Protocol):
    """A message client limited to ``per_second`` messages per second; ``None`` means no limit."""

    per_second: float | None

    def check(self) -> None:
        """Raise ``SendError`` if this process is unable to send messages."""

    def send(self, group: str, text: str, key: str) -> str:
        """Send one message and return its audit status, or raise ``SendError``.

        ``key`` is an idempotency key that stays the same across retries of a message.
        """


@dataclass(frozen=True)
class DryRunMessenger:
    """A messenger that simulates delivery without sending anything."""

    per_second: float | None = None

    def check(self) -> None:
        """Do nothing, since a dry run has no prerequisites."""

    def send(self, group: str, text: str, key: str) -> str:
        """Return ``SIMULATED`` without sending the message."""
        return SIMULATED


@dataclass(frozen=True)
class ChatGateway:
    """A client for an HTTP endpoint that accepts WhatsApp text messages as JSON.

    ``recipients`` maps group names to the service's own ids; without it the names are used. The
    bearer token is read from each executor's environment, so it is never part of a serialised task.
    """

    url: str
    per_second: float | None = MESSAGES_PER_SECOND
    recipients: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 10

    def check(self) -> None:
        """Raise ``SendError`` if the bearer token is not set."""
        if not os.environ.get(TOKEN_ENV_VAR):
            raise SendError(f"{TOKEN_ENV_VAR} is not set on the executor")

    def send(self, group: str, text: str, key: str) -> str:
        """Post the message, with ``key`` as its idempotency key."""
        self.check()
        if self.recipients and not self.recipients.get(group):
            raise SendError(f"The group {group} has no recipient id")
        body = {
            "messaging_product": "whatsapp",
            "to": self.recipients.get(group, group),
            "type": "text",
            "text": {"body": text},
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), method="POST"
        )
        request.add_header("Content-Type", "application/json")
        request.add_header("Idempotency-Key", key)
        request.add_unredirected_header(
            "Authorization", f"Bearer {os.environ[TOKEN_ENV_VAR]}"
        )
        try:
            urllib.request.urlopen(request, timeout=self.timeout_seconds).close()
        except urllib.error.HTTPError as http_error:
            raise SendError(
                str(http_error), http_error.code == 429 or http_error.code >= 500
            ) from http_error
        except (OSError, HTTPException) as connection_error:
            raise SendError(
                repr(connection_error), transient=True
            ) from connection_error
        return SENT


class SendAttempt(NamedTuple):
    """The result of one send attempt, with fields named after the send audit columns."""

    status_envio: str
    error_msg: str
    ts_envio_utc: str


class RateLimitedSender:
    """One of ``senders`` parallel senders, each throttled to its share of the messenger's rate limit.

    Attempts follow a fixed schedule, so oversleeping does not accumulate drift. Even while catching
    up, a sender starts no more attempts in any second than its share, rounded up.
    """

    def __init__(
        self, messenger: Messenger, senders: int, retry_waits: Iterable[float] = (1, 4)
    ) -> None:
        self._messenger = messenger
        self._gap = senders / messenger.per_second if messenger.per_second else 0
        self._retry_waits = tuple(retry_waits)
        self._turn = time.monotonic()
        self._starts = deque(maxlen=math.ceil((messenger.per_second or 1) / senders))

    def attempts(
        self, group: str | None, text: str | None, key: str
    ) -> Iterator[SendAttempt]:
        """Send a message, retrying on transient errors, and yield the result of each attempt."""
        if group is None or text is None:
            yield _create_attempt(FAILED, "The alert has no group or no message")
            return
        for backoff in (0, *self._retry_waits):
            self._wait(backoff)
            try:
                status = self._messenger.send(group, text, key)
            except SendError as error:
                yield _create_attempt(FAILED, str(error))
                if not error.transient:
                    return
            else:
                yield _create_attempt(status, "")
                return

    def _wait(self, min_delay: float) -> None:
        now = time.monotonic()
        self._turn = max(self._turn + self._gap, now - CATCH_UP_SECONDS)
        delay = max(min_delay, self._turn - now)
        if len(self._starts) == self._starts.maxlen:
            delay = max(delay, self._starts[0] + len(self._starts) * self._gap - now)
        if delay > 0:
            time.sleep(delay)
        self._starts.append(time.monotonic())


def _create_attempt(status: str, error: str) -> SendAttempt:
    return SendAttempt(
        status, error, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
