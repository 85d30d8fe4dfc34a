"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

SECONDS_PER_HOUR = 3600

_EPOCH = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def seconds_since_origin(timestamp: str) -> str:
    """Compute the whole seconds elapsed since midnight on 0000-01-01."""
    return f"bigint({timestamp} - {_EPOCH})"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Compute the index of the timestamp's clock-aligned tumbling window of the given length."""
    return f"({seconds_since_origin(timestamp)} DIV {seconds})"


def minutes_between(first: str, second: str) -> str:
    """Compute the absolute difference between two timestamps, rounded down to whole minutes."""
    return f"(abs(bigint({second} - {first})) DIV 60)"


def resolution_minutes(start: str, end: str) -> str:
    """Compute the outage duration in whole minutes, after truncating both timestamps to seconds."""
    return f"try_cast(({seconds_since_origin(end)} - {seconds_since_origin(start)}) DIV 60 AS INT)"


def month_of(timestamp: str) -> str:
    """Format the timestamp's calendar month as ``yyyy-MM``."""
    return f"date_format(date({timestamp}), 'yyyy-MM')"


def utc_now_string() -> str:
    """Format the current UTC time as the ISO 8601 string used in the delivery audit log."""
    now = "timestampadd(MICROSECOND, unix_micros(now()), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"replace(string({now}), ' ', 'T')"
