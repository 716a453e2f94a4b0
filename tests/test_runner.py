"""Settings with which streams start."""

from __future__ import annotations

from skyledger.streaming.runner import COUNT_ROWS, STATE_STORE, state_partitions


def test_streams_keep_their_state_in_rocksdb_whatever_the_session_says(spark):
    before = spark.conf.get(STATE_STORE)
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(STATE_STORE, in_memory)
    try:
        with state_partitions(spark, 3):
            assert spark.conf.get(STATE_STORE).endswith("RocksDBStateStoreProvider")
            assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        assert spark.conf.get(STATE_STORE) == in_memory
    finally:
        spark.conf.set(STATE_STORE, before)


def test_rows_of_the_state_are_counted_only_when_asked(spark):
    before = spark.conf.get(COUNT_ROWS, None)
    for asked in (False, True):
        with state_partitions(spark, 3, count_rows=asked):
            assert spark.conf.get(COUNT_ROWS) == str(asked).lower()
        assert spark.conf.get(COUNT_ROWS, None) == before
