"""Start a streaming query with a trigger and stop it on a deadline or when idle."""

from __future__ import annotations

import time
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.config import DEFAULT_CONF

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COUNT_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None, count_rows: bool = False):
    """Start a query with ``partitions`` shuffle (and state store) partitions; the
    session's setting if not given.

    A streaming query copies the session settings when it starts and keeps its
    partition count in its checkpoint for every restart, so the session's own
    setting is restored as soon as the query has started.

    State is kept in RocksDB whatever the session says: it grows with every message
    seen, and the store in memory copies all of it in each micro-batch.  Its rows are
    counted for the query's progress only with ``count_rows``, since that looks up every
    row once more when it is written.  Java does not
    compile methods of over 8,000 bytes, so Spark is told not to generate them for the
    many fields of a flight.
    """
    previous = {name: spark.conf.get(name, None) for name in (SHUFFLE_PARTITIONS, STATE_STORE, METHOD_LIMIT, COUNT_ROWS)}
    settings = {SHUFFLE_PARTITIONS: str(partitions or previous[SHUFFLE_PARTITIONS]),
                STATE_STORE: DEFAULT_CONF[STATE_STORE], METHOD_LIMIT: "8000", COUNT_ROWS: str(count_rows).lower()}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``'available_now'``: process what is there and stop;
    anything else is a processing-time interval such as ``'1 second'``."""
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def await_queries(queries: Sequence[StreamingQuery], timeout: float | None = None,
                  idle_seconds: float | None = None, poll_seconds: float = 0.5) -> None:
    """Wait until all queries of a job have ended, and stop them once ``timeout``
    seconds have passed since the call or none has had work for ``idle_seconds``.

    A query that is busy with a micro-batch is never idle, however long the
    micro-batch takes; the idle time starts when the last one has ended.
    """
    started = last_work = time.monotonic()
    batches: dict[str, int] = {}
    while running := [query for query in queries if query.isActive]:
        running[0].awaitTermination(poll_seconds)
        now = time.monotonic()
        for query in running:
            status, progress = query.status, query.lastProgress
            done = progress["batchId"] if progress and progress["numInputRows"] > 0 else -1
            if status["isTriggerActive"] and status["isDataAvailable"] or done != batches.get(query.id, -1):
                last_work = now
            batches[query.id] = done
        if (timeout is not None and now - started > timeout
                or idle_seconds is not None and now - last_work > idle_seconds):
            for query in running:
                query.stop()
    for query in queries:
        if error := query.exception():
            raise error
