"""Groups of rows inside Spark tasks, and groups of linked ids across them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.llm.common import written


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of a partition sorted by ``key``, one table for each run of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = pc.run_end_encode(batch.column(key)).run_ends.to_pylist()
        start = 0
        for end in ends:
            part = batch.slice(start, end - start)
            if held and held[-1].column(key)[0] != part.column(key)[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
            start = end
    if held:
        yield pa.Table.from_batches(held)


def connected(links: DataFrame) -> DataFrame:
    """The groups that ``links`` (columns ``a`` and ``b``) form: ``id`` and ``root``, the smallest id of its group.

    Every round hangs each id's neighbours on the smallest of them, first the larger neighbours and then
    the smaller ones, so that paths shorten quickly and no id keeps more than one parent in the end. Each
    round is a written table; only the number of changed links goes to the driver.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .filter("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("m").alias("b")).filter("a != b").distinct()
        new = written(small, "links")
        if new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty():
            return new.select(F.col("a").alias("id"), F.col("b").alias("root"))
        edges = new
