"""Published lookup tables and versioned snapshots on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SNAPSHOT_PREFIX = "v="


def publish_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                        sort_by: Sequence[Column], fmt: str = "parquet",
                        options: dict[str, str] | None = None, writers: int | None = None) -> None:
    """Write a lookup table partitioned by its key and sorted by score in each file.

    Rows are shuffled by the partition key so each key lands in one file, over
    ``writers`` tasks, as many as the session has shuffle partitions by default
    (a table of small keys would otherwise be coalesced into one task writing
    every folder in turn).  The write replaces only the partitions present in
    ``df``; other keys stay as they are.  ``fmt`` and ``options`` choose another
    store than Parquet files.
    """
    tasks = writers or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(tasks, *partition_by).sortWithinPartitions(*partition_by, *sort_by)
     .write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "dynamic")
     .options(**(options or {})).partitionBy(*partition_by).save(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _fs(spark, path)
    return fs.exists(folder)


def lookup_key_rows(spark: SparkSession, table_path: str, key_column: str, key: str,
                    k: int, order: Sequence[Column]) -> DataFrame:
    """First k rows of one key of a published table, reading only that key's
    partition folder (no listing of the other keys)."""
    root = table_path.rstrip("/")
    escaped = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog \
        .ExternalCatalogUtils.escapePathName(key)
    part = (spark.read.option("basePath", root)
            .parquet(f"{root}/{key_column}={escaped}"))
    return part.orderBy(*order).limit(k)


def write_store(df: DataFrame, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Replace a table in any store that Spark can write, named by its format and
    options (``path`` for files).  Needs no folders, and writing again is harmless."""
    df.write.format(fmt).options(**(options or {})).mode("overwrite").save()


def read_store(spark: SparkSession, schema: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    return spark.read.schema(schema).format(fmt).options(**(options or {})).load()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def snapshot_versions(spark: SparkSession, base: str) -> list[int]:
    """Versions of the complete snapshots under ``base`` (those with a _SUCCESS marker)."""
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(versions)


def snapshot_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/{SNAPSHOT_PREFIX}{version:012d}"


def latest_snapshot(spark: SparkSession, base: str, before: int | None = None) -> str | None:
    """Path of the newest complete snapshot, optionally older than ``before``."""
    versions = [v for v in snapshot_versions(spark, base) if before is None or v < before]
    return snapshot_path(base, versions[-1]) if versions else None


def write_snapshot(df: DataFrame, base: str, version: int) -> str:
    """Write ``df`` as snapshot ``version``.  Writing the same version again (a
    replayed micro-batch) rewrites it with the same content; the table being
    read is always an older version, never the one written."""
    path = snapshot_path(base, version)
    df.write.mode("overwrite").parquet(path)
    return path


class SnapshotSeries:
    """The results of one stream under ``base``: one version per micro-batch.

    A stream with a new ``checkpoint`` starts after the versions that others have
    left there and never reads them.  The number it starts from is kept beside
    its checkpoint, so a restart goes on where it stopped.
    """

    def __init__(self, spark: SparkSession, base: str, checkpoint: str):
        self.spark, self.base = spark, base
        self.written: list[int] = []
        name = base.rstrip("/").rpartition("/")[2]
        fs, marker = _fs(spark, f"{checkpoint.rstrip('/')}/first-version-{name}")
        if fs.exists(marker):
            stream = fs.open(marker)
            self.first = stream.readLong()
        else:
            self.first = max(snapshot_versions(spark, base), default=-1) + 1
            stream = fs.create(marker)
            stream.writeLong(self.first)
        stream.close()

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Store a micro-batch's result.  Of the versions that this run has written,
        the newest two stay: one may still be read, or be needed for a replay."""
        path = write_snapshot(df, self.base, self.first + batch_id)
        if self.first + batch_id not in self.written:
            self.written.append(self.first + batch_id)
        while len(self.written) > 2:
            fs, old = _fs(self.spark, snapshot_path(self.base, self.written.pop(0)))
            fs.delete(old, True)
        return path

    def newest(self, before_batch: int | None = None) -> str | None:
        """Path of this stream's newest version, or of the newest before a micro-batch."""
        versions = [v for v in snapshot_versions(self.spark, self.base) if v >= self.first
                    and (before_batch is None or v < self.first + before_batch)]
        return snapshot_path(self.base, versions[-1]) if versions else None

    def read(self, schema: str) -> DataFrame:
        """The newest version; an empty table if the stream stopped before any."""
        path = self.newest()
        return self.spark.createDataFrame([], schema) if path is None else self.spark.read.parquet(path)


def newest_rows(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A merge for a ``ChangeLog``: of each key, the rows of the last micro-batch that
    has any."""
    def merge(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("_newest", F.max("_batch").over(Window.partitionBy(*keys)))
                .where("_batch = _newest").drop("_newest"))
    return merge


class ChangeLog(SnapshotSeries):
    """A stored table to which every micro-batch adds only the rows that it changed.

    ``merge`` turns all rows added so far into the table; their column ``_batch``
    numbers the micro-batch.  Every ``every``-th version holds the merged table, so
    readers take that one and what was added since; ``expire`` may then drop rows of
    earlier micro-batches for good.  A micro-batch reads earlier
    versions only and writes its own, so repeating one that broke off is harmless.
    """

    def __init__(self, spark: SparkSession, base: str, checkpoint: str, merge: Callable[[DataFrame], DataFrame], every: int = 16,
                 expire: Callable[[DataFrame], DataFrame] | None = None):
        super().__init__(spark, base, checkpoint)
        self.merge, self.every, self.expire = merge, every, expire

    def before(self, batch_id: int) -> DataFrame | None:
        """The table as it was before a micro-batch; None if nothing was added."""
        whole = max(0, (batch_id - 1) // self.every * self.every)
        paths = [snapshot_path(self.base, v) for v in snapshot_versions(self.spark, self.base)
                 if self.first + whole <= v < self.first + batch_id]
        return self.merge(self.spark.read.parquet(*paths)) if paths else None

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Add the rows that a micro-batch changed; returns where they are."""
        df = df.withColumn("_batch", F.lit(batch_id).cast("long"))
        earlier = self.before(batch_id) if batch_id % self.every == 0 else None
        if earlier is not None:
            df = self.merge((self.expire(earlier) if self.expire else earlier).unionByName(df))
        path = write_snapshot(df, self.base, self.first + batch_id)
        self.written = sorted({*self.written, self.first + batch_id})
        # What the last two whole versions have taken in is no longer read.
        while self.written[0] < self.first + (batch_id // self.every - 1) * self.every:
            fs, old = _fs(self.spark, snapshot_path(self.base, self.written.pop(0)))
            fs.delete(old, True)
        return path

    def read(self, schema: str) -> DataFrame:
        versions = [v for v in snapshot_versions(self.spark, self.base) if v >= self.first]
        table = self.before(versions[-1] - self.first + 1) if versions else None
        return self.spark.createDataFrame([], schema) if table is None else table.drop("_batch")
