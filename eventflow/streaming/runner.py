"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventflow.sources.sinks import TableTarget


# Stateful operators keep their state in RocksDB, on executor-local disk with
# checkpoints to the shared folder, so large per-window device sets do not
# live on the JVM heap; processing-time timers also need it.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


@contextmanager
def session_setting(spark, key: str, value: str):
    """Set one session setting for the duration of a ``with`` block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def start(spark, writer, trigger: dict | None = None):
    """Start a streaming query with RocksDB state; ``trigger`` defaults to a
    10-second cadence.

    The session's ``spark.sql.shuffle.partitions`` at the first start becomes
    the number of state partitions for the query's whole life (it is recorded
    in the checkpoint), so set it for the volume to come.
    """
    with session_setting(spark, *STATE_STORE):
        return with_trigger(writer, trigger or {"processingTime": "10 seconds"}).start()


def with_trigger(writer, trigger: dict | None):
    """Apply a trigger given as keyword arguments, e.g. ``{"availableNow": True}``
    for a bounded catch-up run or ``{"processingTime": "10 seconds"}``."""
    return writer.trigger(**trigger) if trigger else writer


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to drain its input,
    however long that takes, and re-raise its failure if it had one."""
    try:
        query.awaitTermination()
    except BaseException:
        # The wait was interrupted: never leave the query running behind the
        # caller's back.
        if query.isActive:
            query.stop()
        raise
    error = query.exception()
    if error is not None:
        raise error
    return query


def run_until(query: StreamingQuery, done: Callable[[], bool], poll_s: float = 1.0) -> StreamingQuery:
    """Let a continuously running query work until ``done()`` is true, then stop
    it; its failure is raised.  Used for processing-time jobs whose timers fire
    on the wall clock."""
    try:
        while not done():
            if query.exception() is not None:
                raise query.exception()
            time.sleep(poll_s)
    finally:
        query.stop()
    return query


def append_each_batch(target: TableTarget):
    """A ``foreachBatch`` function appending every micro-batch to ``target``.

    Source progress is committed only after the function returns, so rows are
    delivered at least once: after a failure the batch in flight is written
    again, as exact copies.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        target.append_batch(batch, batch_id)
    return write
