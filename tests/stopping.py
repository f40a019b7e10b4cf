"""Fault injection helpers that interrupt a job at its most vulnerable point: right after a write is committed."""

import itertools
import time
from contextlib import contextmanager
from unittest import mock

import pytest

from airshed.sources.folders import HadoopPath


@contextmanager
def stopped_after_write(number=1):
    """Interrupt the enclosed job after it publishes `number` directories, and assert that the error propagates."""
    original_publish = HadoopPath.publish
    write_counter = itertools.count(1)

    def publish_then_fail(location, name, write):
        published = original_publish(location, name, write)
        if published and next(write_counter) == number:
            raise InterruptedError("stopped by the test")
        return published

    with mock.patch.object(HadoopPath, "publish", publish_then_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def wait_until(condition, queries):
    deadline = time.monotonic() + 180
    while not condition():
        assert all(query.isActive for query in queries), [
            query.exception() for query in queries
        ]
        assert time.monotonic() < deadline
        time.sleep(0.5)
