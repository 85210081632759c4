"""Fault injection helpers that simulate pre-commit failures and executor loss."""

from contextlib import contextmanager
from itertools import count
from threading import Event, Thread
from unittest.mock import patch

import pytest

from armsize.storage.location import Location


@contextmanager
def stopped_before_commit(number):
    """Inject a failure before commit ``number`` (1-based) and assert that the block raises it."""
    original_publish = Location.publish_text
    commit_counter = count(1)

    def publish_or_fail(location, text):
        if next(commit_counter) == number:
            raise ConnectionError("stopped by the test")
        original_publish(location, text)

    with patch.object(Location, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def losing_shuffle_output(spark, times=3, every_seconds=0.6):
    """Simulate executor loss by repeatedly unregistering all shuffle output within the block."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = Event()

    def drop_shuffle_output():
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
