"""Shared pieces of the Structured Streaming jobs: sources, idempotent batch sinks,
and keyed tables merged one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.operators.shape import dealt
from cartpulse.session import job_dir
from cartpulse.sources.tables import schema_of, use_utc


def stream_table(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one raw table (a folder, a file or a glob) under its declared schema.

    Files are picked up in arrival (modification) order; on a real feed the
    folder receives new files from the collector.
    """
    use_utc(spark)
    # Late files are part of the feed, however old they are beside the newest one.
    reader = spark.readStream.schema(schema_of(table)).option("maxFileAge", "3650d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_glob(data_dir: str, table: str) -> str:
    """Path pattern that matches a table stored as one parquet file or as a folder of files."""
    return f"{data_dir.rstrip('/')}/{table}.parquet*"


def run_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Per-source folder of a streaming job (state, checkpoints and output) in the shared root."""
    return job_dir(spark, job, data_dir)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``; a replayed batch replaces
    its own partition, so reprocessing after a failure never duplicates rows."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def read_if_there(spark: SparkSession, path: str, schema_ddl: str, base_path: str | None = None) -> DataFrame | None:
    """The files in ``path``, or None if it doesn't exist. Every other error is raised, so that a listing that
    fails is never taken for an empty state. Folders below ``base_path`` are partitions."""
    try:
        reader = spark.read.schema(schema_ddl)
        return (reader.option("basePath", base_path) if base_path else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_batches(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """All batch partitions written by ``write_batch`` (empty when nothing was written yet)."""
    schema = f"{schema_ddl}, batch_id bigint"
    found = read_if_there(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class DailyLog:
    """Rows kept once per key, however late they or their copies arrive.

    Copies of a row share its time, so a micro-batch is compared only with the stored keys of the days that it
    touches. Rows lie in a folder per day and micro-batch; a replayed batch ignores what it wrote before and replaces it.
    """

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str, time_col: str):
        self.spark, self.path, self.schema_ddl, self.time_col = spark, path.rstrip("/"), schema_ddl, time_col

    def _day(self) -> Column:
        return F.coalesce(F.to_date(self.time_col), F.to_date(F.lit("1970-01-01")))

    def new_rows(self, batch: DataFrame, batch_id: int, keys: list[str]) -> DataFrame:
        """The rows of ``batch``, one for each value of ``keys``, that no earlier batch has stored."""
        sizes = {str(r[0]): r[1] for r in batch.groupBy(self._day()).count().collect()}  # bounded by the calendar
        rows = dealt(batch, sum(sizes.values()), *keys).dropDuplicates(keys)
        if not sizes:
            return rows
        stored = read_if_there(self.spark, f"{self.path}/day={{{','.join(sizes)}}}", f"{self.schema_ddl}, batch_id bigint", self.path)
        if stored is None:
            return rows
        return rows.join(stored.filter(F.col("batch_id") < batch_id).select(*keys), keys, "left_anti")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's new rows. The same batch always has the same new rows, so a replay replaces all it wrote.

        Rows are brought together by day first, or every task would write a file for each day.
        """
        (rows.withColumn("day", self._day()).withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint("rebalance", "day")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.path))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """All stored rows, or those of one batch."""
        path = self.path if batch_id is None else f"{self.path}/day=*/batch_id={batch_id}"
        found = read_if_there(self.spark, path, f"{self.schema_ddl}, day date, batch_id bigint", self.path)
        return self.spark.createDataFrame([], self.schema_ddl) if found is None else found.drop("day", "batch_id")


class BucketTable:
    """Rows by key, kept up to date by micro-batches that rewrite only the hash buckets of their own keys.

    Every bucket has two slots. A batch writes the unused slot of each bucket it touches, then a new index that says
    which slots hold; until then readers see the table as it was. A slot is written again by the next batch but one
    that touches its bucket, so the table takes at most twice its size, and a reader has until then to finish.
    A batch that is replayed after its index was written is skipped; one that failed before starts afresh.

    The first batch fixes the number of ``buckets``. Choose it so that a bucket will hold about 100 MB.
    """

    INDEX = "batch_id bigint, slots string, turn int"

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str, key: str, buckets: int = 64):
        self.spark, self.path, self.schema_ddl, self.key, self.buckets = spark, path.rstrip("/"), schema_ddl, key, buckets

    def index(self) -> tuple[int, str, int]:
        """The last batch merged (-1: none), the slot of each bucket (0, 1, or - for an empty bucket), and the index's own turn."""
        found = read_if_there(self.spark, f"{self.path}/index", self.INDEX)
        newest = None if found is None else found.orderBy(F.desc("batch_id")).first()  # of two rows
        if newest is None:
            return -1, "-" * self.buckets, 1
        return newest["batch_id"], newest["slots"], newest["turn"]

    def _bucket(self, slots: str) -> Column:
        return F.pmod(F.hash(self.key), F.lit(len(slots)))

    def _touched(self, slots: str, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self._bucket(slots)).distinct().collect()]  # at most as many as there are buckets

    def _rows(self, slots: str, buckets: Iterable[int]) -> DataFrame:
        folders = [f"{self.path}/rows/bucket={b}/slot={slots[b]}" for b in buckets if slots[b] != "-"]
        return self.spark.read.schema(self.schema_ddl).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema_ddl)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """The rows as of the last batch merged: all, or those with one of ``keys``, for which only their buckets are read."""
        slots = self.index()[1]
        if keys is None:
            return self._rows(slots, range(len(slots)))
        wanted = keys.select(F.col(self.key).alias("_wanted")).distinct()
        return self._rows(slots, self._touched(slots, keys)).join(wanted, F.col(self.key).eqNullSafe(F.col("_wanted")), "left_semi")

    def merge(self, changes: DataFrame, batch_id: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the stored rows of each bucket that ``changes`` touch by ``combine(stored, changes)``.

        ``combine`` returns a row or more for each key of either side.
        """
        merged, slots, turn = self.index()
        touched = self._touched(slots, changes) if batch_id > merged else []
        if not touched:
            return
        new = "".join(slot if b not in touched else "1" if slot == "0" else "0" for b, slot in enumerate(slots))
        rows = combine(self._rows(slots, touched), changes).withColumn("bucket", self._bucket(slots))
        self._write(rows.withColumn("slot", F.substring(F.lit(new), F.col("bucket") + 1, F.lit(1))).repartition(len(touched), "bucket"),
                    "rows", "bucket", "slot")
        # Two indexes take turns, so that the older one is whole while the other is written.
        self._write(self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(new).alias("slots"),
                                               F.lit(1 - turn).alias("turn")), "index", "turn")

    def _write(self, rows: DataFrame, folder: str, *parts: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
             .parquet(f"{self.path}/{folder}"))


def merge_batch(table: BucketTable, changes: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the reduced rows of a micro-batch; ``combine`` reduces stored and new rows alike."""
    changes = changes.persist()  # read once to find the buckets and once to merge
    table.merge(changes, batch_id, lambda stored, new: combine(stored.unionByName(new)))
    changes.unpersist()
