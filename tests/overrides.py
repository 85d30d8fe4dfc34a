"""Temporary changes that bring out large-scale or failure behaviour on small tables."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from faultdesk.operators import keyed


class SimulatedCrash(Exception):
    """Stands for the job being killed."""


@contextmanager
def session_settings(spark, values):
    """Other session settings."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def lower_hot_key_threshold():
    """Keys count as hot from a few dozen rows."""
    return patch.multiple(keyed, PROBED_SHARE=1.0, HOT_KEY_ROWS=30)


@contextmanager
def stopped_at(owner, method, call=1, after=False):
    """The job inside must stop just before, or just after, that call of the method."""
    original, calls = getattr(owner, method), count(1)

    def stopping(*args, **kwargs):
        if next(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("simulated stop")

    with patch.object(owner, method, stopping), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
