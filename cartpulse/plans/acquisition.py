"""Acquisition reports: who converts, by segment, cohort, channel and spend.

A user converts when their first order (or first delivered order) lands within
seven days of first opening the app. All reports share one plan shape: orders
are reduced to one row of first-order facts per user, joined once to users
on ``user_id``, and grouped by the segment columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.columns import (
    count_when, month_start, norm_label, period_label, plus_days, ratio, week_start,
)
from cartpulse.operators.outcomes import (
    converted_within, delivered_conversion, eligible_new_users, with_order_firsts,
)
from cartpulse.operators.shape import conform, stack
from cartpulse.sources.tables import Tables


def conversion_by_segment(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Seven-day first-order conversion of eligible new users per channel, platform and city.

    The first order counts whatever its final status; it must fall inside
    ``[first_seen_at, first_seen_at + days]``. Segment labels are trimmed and
    lower-cased so that case and padding do not split a segment.
    """
    t = Tables(spark, data_dir)
    users = eligible_new_users(t.app_users)
    df = (with_order_firsts(users, t.shop_orders)
          .select(norm_label("acquisition_channel").alias("acquisition_channel"),
                  norm_label("initial_platform").alias("initial_platform"),
                  norm_label("initial_city").alias("initial_city"),
                  converted_within("first_order_at", "first_seen_at", days).alias("converted")))
    out = (df.groupBy("acquisition_channel", "initial_platform", "initial_city")
             .agg(F.count(F.lit(1)).alias("new_users"), count_when(F.col("converted")).alias("converted_users"))
             .withColumn("conversion_7d", ratio("converted_users", "new_users")))
    return conform(out, "acquisition_channel string, initial_platform string, initial_city string, "
                        "new_users bigint, converted_users bigint, conversion_7d double")


CONVERSION_BY_SEGMENT_SQL = """
WITH firsts AS (SELECT user_id, min(order_placed_at) AS first_order_at FROM shop_orders GROUP BY user_id),
u AS (
  SELECT lower(trim(acquisition_channel)) AS acquisition_channel, lower(trim(initial_platform)) AS initial_platform,
         lower(trim(initial_city)) AS initial_city,
         coalesce(f.first_order_at BETWEEN a.first_seen_at AND a.first_seen_at + INTERVAL 7 DAY, false) AS converted
  FROM app_users a LEFT JOIN firsts f USING (user_id)
  WHERE a.is_serviceable AND a.signup_completed_at IS NOT NULL)
SELECT acquisition_channel, initial_platform, initial_city, count(*) AS new_users,
       count(*) FILTER (WHERE converted) AS converted_users,
       (count(*) FILTER (WHERE converted))::DOUBLE / count(*) AS conversion_7d
FROM u GROUP BY ALL
"""


def segment_conversion_with_cac(spark: SparkSession, data_dir: str, days: int = 7,
                                min_size: int = 50) -> DataFrame:
    """Eligible users by channel, platform, city and device tier, with conversion and mean CAC.

    Conversion has no lower bound here: a first order at or before
    ``first_seen_at + days`` counts. Segments smaller than ``min_size`` are dropped.
    """
    t = Tables(spark, data_dir)
    users = eligible_new_users(t.app_users)
    keys = ["acquisition_channel", "initial_platform", "initial_city", "device_tier"]
    df = (with_order_firsts(users, t.shop_orders)
          .select(*[norm_label(k).alias(k) for k in keys], "acquisition_cost",
                  converted_within("first_order_at", "first_seen_at", days, lower_bound=False)
                  .alias("converted")))
    out = (df.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("users"),
                  count_when(F.col("converted")).alias("converted_users"),
                  F.avg(F.col("acquisition_cost").cast("double")).alias("avg_acquisition_cost"))
             .where(F.col("users") >= min_size)
             .withColumn("conversion_7d", ratio("converted_users", "users")))
    return conform(out, "acquisition_channel string, initial_platform string, initial_city string, "
                        "device_tier string, users bigint, converted_users bigint, "
                        "conversion_7d double, avg_acquisition_cost double")


SEGMENT_CONVERSION_WITH_CAC_SQL = """
WITH firsts AS (SELECT user_id, min(order_placed_at) AS first_order_at FROM shop_orders GROUP BY user_id),
u AS (
  SELECT lower(trim(acquisition_channel)) AS acquisition_channel, lower(trim(initial_platform)) AS initial_platform,
         lower(trim(initial_city)) AS initial_city, lower(trim(device_tier)) AS device_tier, acquisition_cost,
         coalesce(f.first_order_at <= a.first_seen_at + INTERVAL 7 DAY, false) AS converted
  FROM app_users a LEFT JOIN firsts f USING (user_id)
  WHERE a.is_serviceable AND a.signup_completed_at IS NOT NULL)
SELECT acquisition_channel, initial_platform, initial_city, device_tier, count(*) AS users,
       count(*) FILTER (WHERE converted) AS converted_users,
       (count(*) FILTER (WHERE converted))::DOUBLE / count(*) AS conversion_7d,
       avg(acquisition_cost::DOUBLE) AS avg_acquisition_cost
FROM u GROUP BY ALL HAVING count(*) >= 50
"""


def weekly_cohort_conversion(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Seven-day delivered first-order conversion per weekly acquisition cohort, all users."""
    t = Tables(spark, data_dir)
    df = delivered_conversion(t.app_users, t.shop_orders, days)
    out = (df.groupBy(week_start("first_seen_at").alias("acquisition_week"))
             .agg(F.count(F.lit(1)).alias("acquired_users"),
                  count_when(F.col("converted")).alias("converted_users"))
             .withColumn("conversion_7d", ratio("converted_users", "acquired_users")))
    return conform(out, "acquisition_week date, acquired_users bigint, converted_users bigint, "
                        "conversion_7d double")


_DELIVERED_CONVERSION_CTE = """
firsts AS (SELECT user_id, min(delivered_at) FILTER (WHERE final_status = 'delivered') AS first_delivered_at
           FROM shop_orders GROUP BY user_id),
conv AS (
  SELECT a.*, coalesce(f.first_delivered_at BETWEEN a.first_seen_at AND a.first_seen_at + INTERVAL 7 DAY, false)
              AS converted,
         CASE WHEN a.first_seen_at < TIMESTAMPTZ '2026-04-15 00:00:00+00' THEN 'pre_change' ELSE 'post_change' END
              AS period
  FROM app_users a LEFT JOIN firsts f USING (user_id))
"""

WEEKLY_COHORT_CONVERSION_SQL = "WITH " + _DELIVERED_CONVERSION_CTE + """
SELECT date_trunc('week', first_seen_at::DATE)::DATE AS acquisition_week, count(*) AS acquired_users,
       count(*) FILTER (WHERE converted) AS converted_users,
       (count(*) FILTER (WHERE converted))::DOUBLE / count(*) AS conversion_7d
FROM conv GROUP BY 1
"""


def cost_per_conversion(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Acquisition spend per converted user and converted users per 1,000 of spend,
    by fee period and channel (delivered first order within ``days``)."""
    t = Tables(spark, data_dir)
    df = delivered_conversion(t.app_users, t.shop_orders, days)
    out = (df.groupBy(period_label("first_seen_at").alias("period"),
                      norm_label("acquisition_channel").alias("acquisition_channel"))
             .agg(F.count(F.lit(1)).alias("users"),
                  F.sum("acquisition_cost").alias("acquisition_cost"),
                  count_when(F.col("converted")).alias("converted_users"))
             .withColumn("cost_per_converted_user", ratio("acquisition_cost", "converted_users"))
             .withColumn("converted_per_1000",
                         F.when(F.col("acquisition_cost") > 0,
                                F.lit(1000.0) * F.col("converted_users")
                                / F.col("acquisition_cost").cast("double"))))
    return conform(out, "period string, acquisition_channel string, users bigint, "
                        "acquisition_cost decimal(20,2), converted_users bigint, "
                        "cost_per_converted_user double, converted_per_1000 double")


COST_PER_CONVERSION_SQL = "WITH " + _DELIVERED_CONVERSION_CTE + """
SELECT period, lower(trim(acquisition_channel)) AS acquisition_channel, count(*) AS users,
       sum(acquisition_cost) AS acquisition_cost, count(*) FILTER (WHERE converted) AS converted_users,
       CASE WHEN count(*) FILTER (WHERE converted) > 0
            THEN sum(acquisition_cost)::DOUBLE / count(*) FILTER (WHERE converted) END AS cost_per_converted_user,
       CASE WHEN sum(acquisition_cost) > 0
            THEN 1000.0 * count(*) FILTER (WHERE converted) / sum(acquisition_cost)::DOUBLE END AS converted_per_1000
FROM conv GROUP BY 1, 2
"""


def signup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup rate and minutes from first app open to completed signup, per platform and channel.

    Signups recorded before first open are counted as invalid and left out of
    the mean latency.
    """
    t = Tables(spark, data_dir)
    u = t.app_users
    signed = F.col("signup_completed_at").isNotNull()
    invalid = F.col("signup_completed_at") < F.col("first_seen_at")
    minutes = ((F.unix_micros("signup_completed_at") - F.unix_micros("first_seen_at")).cast("double")
               / F.lit(60_000_000.0))
    out = (u.groupBy(norm_label("initial_platform").alias("initial_platform"),
                     norm_label("acquisition_channel").alias("acquisition_channel"))
            .agg(F.count(F.lit(1)).alias("users"),
                 count_when(signed).alias("signed_up"),
                 count_when(invalid).alias("invalid_signups"),
                 F.avg(F.when(signed & ~invalid, minutes)).alias("avg_minutes_to_signup"))
            .withColumn("signup_rate", ratio("signed_up", "users")))
    return conform(out, "initial_platform string, acquisition_channel string, users bigint, "
                        "signed_up bigint, signup_rate double, invalid_signups bigint, "
                        "avg_minutes_to_signup double")


SIGNUP_LATENCY_SQL = """
SELECT lower(trim(initial_platform)) AS initial_platform, lower(trim(acquisition_channel)) AS acquisition_channel,
       count(*) AS users, count(signup_completed_at) AS signed_up,
       count(signup_completed_at)::DOUBLE / count(*) AS signup_rate,
       count(*) FILTER (WHERE signup_completed_at < first_seen_at) AS invalid_signups,
       avg((epoch_us(signup_completed_at) - epoch_us(first_seen_at)) / 60000000.0)
         FILTER (WHERE signup_completed_at >= first_seen_at) AS avg_minutes_to_signup
FROM app_users GROUP BY 1, 2
"""


def cohort_value_curve(spark: SparkSession, data_dir: str, days: tuple[int, ...] = (7, 14, 30, 60),
                       data_end: str = "2026-08-08 00:00:00") -> DataFrame:
    """Cumulative delivered order value per acquired user at fixed day marks, by monthly cohort.

    A user is counted at day *d* only when ``first_seen_at + d`` is not after
    ``data_end`` (the cohort is mature). Delivered orders are summed per user
    with one conditional sum per day mark, so orders are read and shuffled once.
    """
    t = Tables(spark, data_dir)
    users = t.app_users.select("user_id", "first_seen_at")
    delivered = (t.shop_orders.where(F.col("final_status") == "delivered")
                 .select("user_id", "delivered_at", "order_value"))
    per_user = (delivered.join(users, "user_id")
                .where(F.col("delivered_at") >= F.col("first_seen_at"))
                .groupBy("user_id")
                .agg(*[F.sum(F.when(F.col("delivered_at") <= plus_days("first_seen_at", d),
                                    F.col("order_value"))).alias(f"v{d}") for d in days]))
    end = F.to_timestamp(F.lit(data_end))
    long = stack(users.join(per_user, "user_id", "left"), ["user_id", "first_seen_at"],
                 [(str(d), f"v{d}") for d in days], "day_number", "value")
    long = (long.withColumn("day_number", F.col("day_number").cast("int"))
                .where(F.col("first_seen_at") + F.make_interval(days=F.col("day_number")) <= end))
    out = (long.groupBy(month_start("first_seen_at").alias("cohort_month"), "day_number")
               .agg(F.count(F.lit(1)).alias("mature_users"),
                    F.coalesce(F.sum("value"), F.lit(0)).alias("value"),
                    count_when(F.col("value") > 0).alias("buyers"))
               .withColumn("value_per_user", ratio("value", "mature_users")))
    return conform(out, "cohort_month date, day_number int, mature_users bigint, value decimal(22,2), "
                        "value_per_user double, buyers bigint")


COHORT_VALUE_CURVE_SQL = """
WITH d(day_number) AS (VALUES (7), (14), (30), (60)),
uv AS (
  SELECT a.user_id, a.first_seen_at, d.day_number,
         (SELECT sum(o.order_value) FROM shop_orders o
           WHERE o.user_id = a.user_id AND o.final_status = 'delivered'
             AND o.delivered_at BETWEEN a.first_seen_at AND a.first_seen_at + d.day_number * INTERVAL 1 DAY) AS value
  FROM app_users a CROSS JOIN d
  WHERE a.first_seen_at + d.day_number * INTERVAL 1 DAY <= TIMESTAMPTZ '2026-08-08 00:00:00+00')
SELECT date_trunc('month', first_seen_at::DATE)::DATE AS cohort_month, day_number::INT AS day_number,
       count(*) AS mature_users, coalesce(sum(value), 0)::DECIMAL(22,2) AS value,
       coalesce(sum(value), 0)::DOUBLE / count(*) AS value_per_user,
       count(*) FILTER (WHERE value > 0) AS buyers
FROM uv GROUP BY 1, 2
"""
