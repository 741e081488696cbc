"""Distinct users over trailing day windows (DAU / WAU / MAU) for every calendar day.

The textbook form joins each calendar day to the 30 days before it (a range
join that Spark plans as a nested loop) or explodes each active user-day into
30 rows. Both grow with windows x user-days. Here each active user-day
``a`` contributes to a window of ``w`` days exactly on the days
``[a, min(next_active_day, a + w))``, because on those days ``a`` is the user's
latest activity. Turning those intervals into +1/-1 deltas per day and taking
a running sum over the calendar gives exact counts from four rows per
user-day, whatever the window lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def calendar(days: DataFrame, day_col: str) -> DataFrame:
    """Every date from the first to the last value of ``day_col`` (gaps included).

    The result has one row per day of the span, so it stays small however
    many rows feed it.
    """
    bounds = days.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(day_col))


def rolling_distinct_exact(activity: DataFrame, user_col: str, day_col: str,
                           windows: dict[str, int]) -> DataFrame:
    """Exact distinct users per calendar day over trailing windows of ``windows[name]`` days."""
    act = activity.select(user_col, day_col).where(F.col(day_col).isNotNull()).distinct()
    nxt = F.lead(day_col).over(Window.partitionBy(user_col).orderBy(day_col))
    act = act.withColumn("_next", nxt)
    names = list(windows)
    deltas = [F.struct(F.col(day_col).alias("_d"), *[F.lit(1).alias(n) for n in names])]
    for n, w in windows.items():
        end = F.date_add(F.col(day_col), w)
        stop = F.when(F.col("_next").isNotNull() & (F.col("_next") < end), F.col("_next")).otherwise(end)
        deltas.append(F.struct(stop.alias("_d"), *[F.lit(-1 if m == n else 0).alias(m) for m in names]))
    per_day = (act.select(F.inline(F.array(*deltas)))
                  .groupBy("_d").agg(*[F.sum(n).alias(n) for n in names])
                  .withColumnRenamed("_d", day_col))
    cal = calendar(act, day_col)
    running = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, 0)
    out = cal.join(per_day, day_col, "left")
    return out.select(day_col, *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).cast("bigint").alias(n)
                                 for n in names])


def rolling_distinct_sketch(activity: DataFrame, user_col: str, day_col: str,
                            windows: dict[str, int], lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct users per calendar day over trailing windows, with HLL sketches.

    Days without activity report 0. Work shuffled: one sketch per day and task.
    """
    act = activity.select(user_col, day_col).where(F.col(day_col).isNotNull())
    per_day = act.groupBy(day_col).agg(F.hll_sketch_agg(F.col(user_col), lg_config_k).alias("_sk"))
    days = calendar(act, day_col).join(per_day, day_col, "left")
    cols = []
    for name, w in windows.items():
        frame = Window.orderBy(day_col).rowsBetween(-(w - 1), 0)
        est = F.hll_sketch_estimate(F.hll_union_agg("_sk", False).over(frame))
        cols.append(F.coalesce(est, F.lit(0)).cast("bigint").alias(name))
    return days.select(day_col, *cols)
