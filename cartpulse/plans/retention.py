"""Exact-day retention: is a user active again exactly *d* days after first open?

Activity is reduced to distinct ``(user_id, activity_date)`` pairs first, which
collapses the many sessions of heavy users into at most one row per day; the
join to users is then an equi-join on ``(user_id, date)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.columns import count_when, date_lit, ratio, ts_lit, utc_date, week_start
from cartpulse.operators.shape import conform
from cartpulse.sources.tables import Tables

RETENTION_DAYS = (1, 7, 14, 30)


def activity_days(sessions: DataFrame) -> DataFrame:
    """Distinct (user_id, activity_date) pairs from session starts."""
    return sessions.select("user_id", utc_date("session_started_at").alias("activity_date")).distinct()


def cohort_retention_weekly(spark: SparkSession, data_dir: str, days: tuple[int, ...] = RETENTION_DAYS,
                            analysis_date: str = "2026-08-08") -> DataFrame:
    """Exact-day retention per weekly cohort, counting a cohort date for day *d* only when
    ``cohort_date <= analysis_date - d`` (it has had *d* days to come back)."""
    t = Tables(spark, data_dir)
    users = (t.app_users
             .select("user_id", utc_date("first_seen_at").alias("cohort_date"))
             .withColumn("day_number", F.explode(F.array(*[F.lit(d) for d in days])))
             .where(F.col("cohort_date") <= F.date_sub(date_lit(analysis_date), F.col("day_number")))
             .withColumn("activity_date", F.date_add("cohort_date", F.col("day_number"))))
    act = activity_days(t.app_sessions).withColumn("retained", F.lit(True))
    df = users.join(act, ["user_id", "activity_date"], "left")
    out = (df.groupBy(week_start("cohort_date").alias("cohort_week"), "day_number")
             .agg(F.count(F.lit(1)).alias("eligible_users"),
                  count_when(F.col("retained")).alias("retained_users"))
             .withColumn("retention_rate", ratio("retained_users", "eligible_users")))
    return conform(out, "cohort_week date, day_number int, eligible_users bigint, retained_users bigint, "
                        "retention_rate double")


COHORT_RETENTION_WEEKLY_SQL = """
WITH act AS (SELECT DISTINCT user_id, session_started_at::DATE AS d FROM app_sessions),
u AS (SELECT a.user_id, a.first_seen_at::DATE AS cohort_date, k.day_number
      FROM app_users a CROSS JOIN (VALUES (1), (7), (14), (30)) k(day_number)
      WHERE a.first_seen_at::DATE <= DATE '2026-08-08' - k.day_number)
SELECT date_trunc('week', cohort_date)::DATE AS cohort_week, day_number::INT AS day_number,
       count(*) AS eligible_users, count(act.user_id) AS retained_users,
       count(act.user_id)::DOUBLE / count(*) AS retention_rate
FROM u LEFT JOIN act ON act.user_id = u.user_id AND act.d = u.cohort_date + u.day_number
GROUP BY 1, 2
"""


def overall_retention(spark: SparkSession, data_dir: str, days: tuple[int, ...] = RETENTION_DAYS,
                      cutoff: str = "2026-08-08 00:00:00") -> DataFrame:
    """Published D1/D7/D14/D30 retention: eligible when ``first_seen_at <= cutoff - d days``
    (timestamps), retained when a session starts exactly *d* calendar days after first open."""
    t = Tables(spark, data_dir)
    cut = ts_lit(cutoff)
    users = (t.app_users
             .select("user_id", "first_seen_at", utc_date("first_seen_at").alias("cohort_date"))
             .withColumn("day_number", F.explode(F.array(*[F.lit(d) for d in days])))
             .where(F.col("first_seen_at") <= cut - F.make_interval(days=F.col("day_number")))
             .withColumn("activity_date", F.date_add("cohort_date", F.col("day_number"))))
    act = activity_days(t.app_sessions).withColumn("retained", F.lit(True))
    df = users.join(act, ["user_id", "activity_date"], "left")
    counts = (df.groupBy("day_number")
                .agg(F.countDistinct("user_id").alias("eligible_users"),
                     F.countDistinct(F.when(F.col("retained"), F.col("user_id"))).alias("retained_users")))
    labels = F.array(*[F.struct(F.lit(d).alias("day_number"), F.lit(f"D{d}").alias("day")) for d in days])
    frame = spark.range(1).select(F.inline(labels))
    out = (frame.join(counts, "day_number", "left")
                .withColumn("eligible_users", F.coalesce("eligible_users", F.lit(0)))
                .withColumn("retained_users", F.coalesce("retained_users", F.lit(0)))
                .withColumn("retention_rate", ratio("retained_users", "eligible_users")))
    return conform(out, "day string, eligible_users bigint, retained_users bigint, retention_rate double")


OVERALL_RETENTION_SQL = """
WITH act AS (SELECT DISTINCT user_id, session_started_at::DATE AS d FROM app_sessions),
k(day_number) AS (VALUES (1), (7), (14), (30)),
u AS (SELECT a.user_id, a.first_seen_at::DATE AS cohort_date, k.day_number
      FROM app_users a CROSS JOIN k
      WHERE a.first_seen_at <= TIMESTAMPTZ '2026-08-08 00:00:00+00' - k.day_number * INTERVAL 1 DAY),
c AS (SELECT u.day_number, count(DISTINCT u.user_id) AS eligible_users, count(DISTINCT act.user_id) AS retained_users
      FROM u LEFT JOIN act ON act.user_id = u.user_id AND act.d = u.cohort_date + u.day_number
      GROUP BY 1)
SELECT 'D' || k.day_number AS day, coalesce(eligible_users, 0) AS eligible_users,
       coalesce(retained_users, 0) AS retained_users,
       CASE WHEN eligible_users > 0 THEN retained_users::DOUBLE / eligible_users END AS retention_rate
FROM k LEFT JOIN c USING (day_number)
"""
