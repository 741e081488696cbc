"""Ordinals and previous rows on more rows than one shuffle sample holds."""

import pytest
from pyspark.sql import functions as F

from cartpulse.functions.columns import json_object_ok
from cartpulse.operators.sequence import ordinal_by_day, ordinal_within, with_previous


@pytest.mark.parametrize("partitions", ["4", "16"])
def test_every_row_is_numbered(spark, scratch_dir, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        # A third of the rows belong to one user, and some have no user or no time.
        rows = spark.range(120_000).select(
            "id", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 1000 == 1, None).otherwise(F.col("id") % 5000).alias("user"),
            F.when(F.col("id") % 997 != 0, F.timestamp_seconds(F.col("id") * 7919 % 9_000_000)).alias("at"))
        for i, numbered in enumerate((ordinal_by_day(rows, "user", "at", "id", "n"), ordinal_within(rows, "user", ["at", "id"], "n"))):
            numbered.write.parquet(f"{scratch_dir}/{i}")
        a, b = (spark.read.parquet(f"{scratch_dir}/{i}").select("id", "n") for i in range(2))
        assert a.count() == b.count() == 120_000 and a.exceptAll(b).isEmpty()
        previous = with_previous(rows, "user", ["at", "id"], ["id"])
        assert previous.count() == 120_000
        assert previous.filter("previous_id IS NULL").count() == rows.select("user").distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_json_objects_are_judged_strictly(spark):
    texts = {'{"a": 1}': True, ' {"a": {"b": [1]}} ': True, "{}": True, '{"a": 1, "a": 2}': True, "{'a': 1}": False, '{"a": 1} x': False,
             '{"a": 1}]': False, '{"a": 1}, {"b": 2}': False, '{"a": 1}, "end": 1': False, '{"a": 1': False, "[1]": False,
             "": False, "null": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_object_ok("t").alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in rows} == texts
