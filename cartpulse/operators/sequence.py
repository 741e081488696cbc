"""Ordinals and previous rows of a key.

``ordinal_within`` and ``with_previous`` sort each key's rows in one task, for keys that have a handful of
rows by nature, such as the payments of a checkout. ``ordinal_by_day`` is for keys that may have very many: it
numbers the rows of each key and day and adds the rows of earlier days, so a hot key is spread over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ordinal_within(df: DataFrame, key: str, order: Sequence[str], name: str = "ordinal") -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``key`` in ``order`` (which must break all ties); null keys are one key."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(*order)))


def with_previous(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                  prefix: str = "previous_") -> DataFrame:
    """Add ``prefix + column`` from the row just before each row of the same ``key``."""
    before = Window.partitionBy(key).orderBy(*order)
    return df.withColumns({prefix + c: F.lag(c).over(before) for c in columns})


def ordinal_by_day(df: DataFrame, key: str, time: str, tie_breaker: str, name: str = "ordinal") -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``key`` by ``time`` and ``tie_breaker``; rows without a time come first."""
    rows = df.withColumn("_day", F.to_date(time))
    inside = rows.withColumn("_inside", F.row_number().over(Window.partitionBy(key, "_day").orderBy(time, tie_breaker)))
    earlier = Window.partitionBy("_key").orderBy("_on").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_on")).agg(F.count(F.lit(1)).alias("_n"))
                .select("_key", "_on", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (inside.join(days, F.col(key).eqNullSafe(F.col("_key")) & F.col("_day").eqNullSafe(F.col("_on")))
                  .withColumn(name, (F.col("_before") + F.col("_inside")).cast("int"))
                  .drop("_day", "_inside", "_key", "_on", "_before"))


def running_total(df: DataFrame, key: str, time: str, value: str, name: str = "total") -> DataFrame:
    """Add ``name`` = the sum of ``value`` over the rows of the same ``key`` up to this row's ``time``, equal times included.

    Each key is summed up hour by hour, so that a hot key is spread over its hours.
    """
    rows = df.withColumn("_hour", F.date_trunc("hour", time))
    inside = rows.withColumn("_inside", F.sum(value).over(Window.partitionBy(key, "_hour").orderBy(time)))
    earlier = Window.partitionBy("_key").orderBy("_on").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy(F.col(key).alias("_key"), F.col("_hour").alias("_on")).agg(F.sum(value).alias("_sum"))
                 .select("_key", "_on", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    return (inside.join(hours, F.col(key).eqNullSafe(F.col("_key")) & F.col("_hour").eqNullSafe(F.col("_on")))
                  .withColumn(name, F.col("_before") + F.col("_inside")).drop("_hour", "_inside", "_key", "_on", "_before"))
