"""Engagement: active users, session frequency and length, app versions, event lag,
and sessions derived from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartpulse.functions.columns import count_when, ratio, seconds_between, utc_date, week_start
from cartpulse.operators.rolling import rolling_distinct_exact, rolling_distinct_sketch
from cartpulse.operators.shape import conform
from cartpulse.sources.tables import Tables


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU, WAU (d-6..d), MAU (d-29..d) and DAU/MAU for every calendar day of the
    session span, days without activity included. Exact counts."""
    t = Tables(spark, data_dir)
    act = t.app_sessions.select("user_id", utc_date("session_started_at").alias("activity_date"))
    out = (rolling_distinct_exact(act, "user_id", "activity_date", {"dau": 1, "wau": 7, "mau": 30})
           .withColumn("dau_mau_stickiness", ratio("dau", "mau")))
    return conform(out, "activity_date date, dau bigint, wau bigint, mau bigint, dau_mau_stickiness double")


ROLLING_ACTIVE_USERS_SQL = """
WITH a AS (SELECT DISTINCT user_id, session_started_at::DATE AS d FROM app_sessions),
cal AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS activity_date FROM a)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (WHERE d = activity_date) AS dau,
       count(DISTINCT user_id) FILTER (WHERE d BETWEEN activity_date - 6 AND activity_date) AS wau,
       count(DISTINCT user_id) FILTER (WHERE d BETWEEN activity_date - 29 AND activity_date) AS mau,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE d BETWEEN activity_date - 29 AND activity_date) > 0
            THEN (count(DISTINCT user_id) FILTER (WHERE d = activity_date))::DOUBLE
                 / count(DISTINCT user_id) FILTER (WHERE d BETWEEN activity_date - 29 AND activity_date) END
            AS dau_mau_stickiness
FROM cal LEFT JOIN a ON a.d BETWEEN cal.activity_date - 29 AND cal.activity_date
GROUP BY activity_date
"""


def approx_daily_active_users(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """DAU/WAU/MAU from the event stream with HyperLogLog sketches.

    One sketch per day is built with partial aggregation (a sketch per task,
    merged per day), then 7- and 30-day unions slide over the per-day sketches.
    Nothing proportional to the number of users is shuffled. With
    ``lg_config_k=16`` the relative standard error is about 0.4 %, so counts
    stay well inside 2 % of the exact values.
    """
    t = Tables(spark, data_dir)
    ev = t.app_events.select("user_id", utc_date("event_timestamp").alias("activity_date"))
    out = rolling_distinct_sketch(ev, "user_id", "activity_date", {"dau": 1, "wau": 7, "mau": 30},
                                  lg_config_k)
    return conform(out, "activity_date date, dau bigint, wau bigint, mau bigint")


def weekly_session_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, distinct active users and sessions per active user per calendar week."""
    t = Tables(spark, data_dir)
    out = (t.app_sessions.groupBy(week_start("session_started_at").alias("week"))
           .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("active_users"))
           .withColumn("sessions_per_user", ratio("sessions", "active_users")))
    return conform(out, "week date, sessions bigint, active_users bigint, sessions_per_user double")


WEEKLY_SESSION_FREQUENCY_SQL = """
SELECT date_trunc('week', session_started_at::DATE)::DATE AS week, count(*) AS sessions,
       count(DISTINCT user_id) AS active_users, count(*)::DOUBLE / count(DISTINCT user_id) AS sessions_per_user
FROM app_sessions GROUP BY 1
"""


def session_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly session length per platform; sessions ending before they start are counted
    as invalid and kept out of the duration statistics."""
    t = Tables(spark, data_dir)
    s = t.app_sessions
    invalid = F.col("session_ended_at") < F.col("session_started_at")
    dur = F.when(~invalid, seconds_between("session_ended_at", "session_started_at"))
    out = (s.groupBy(week_start("session_started_at").alias("week"), "platform")
            .agg(F.count(F.lit(1)).alias("sessions"), count_when(invalid).alias("invalid_sessions"),
                 F.avg(dur).alias("avg_duration_seconds"), F.max(dur).alias("max_duration_seconds")))
    return conform(out, "week date, platform string, sessions bigint, invalid_sessions bigint, "
                        "avg_duration_seconds double, max_duration_seconds double")


SESSION_DURATION_STATS_SQL = """
SELECT date_trunc('week', session_started_at::DATE)::DATE AS week, platform, count(*) AS sessions,
       count(*) FILTER (WHERE session_ended_at < session_started_at) AS invalid_sessions,
       avg((epoch_us(session_ended_at) - epoch_us(session_started_at)) / 1e6)
         FILTER (WHERE session_ended_at >= session_started_at) AS avg_duration_seconds,
       max((epoch_us(session_ended_at) - epoch_us(session_started_at)) / 1e6)
         FILTER (WHERE session_ended_at >= session_started_at) AS max_duration_seconds
FROM app_sessions GROUP BY 1, 2
"""


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of sessions per app version, and sessions still on an older version
    when a newer one had already been released.

    A version's release time is its earliest session. A session lags when the
    next release after its own version's release happened at or before the
    session start; that next release time is computed once per version (a
    table with one row per version) and joined on ``app_version``.
    """
    t = Tables(spark, data_dir)
    s = t.app_sessions.select("app_version", "session_started_at")
    versions = s.groupBy("app_version").agg(F.min("session_started_at").alias("released_at"))
    releases = versions.select("released_at").distinct()
    nxt = releases.withColumn("next_release_at", F.lead("released_at").over(Window.orderBy("released_at")))
    versions = versions.join(nxt, "released_at")
    df = (s.join(versions, "app_version")
          .withColumn("lagging", F.coalesce(F.col("next_release_at") <= F.col("session_started_at"),
                                            F.lit(False)))
          .withColumn("week", week_start("session_started_at")))
    per = df.groupBy("week", "app_version").agg(F.count(F.lit(1)).alias("sessions"),
                                                count_when(F.col("lagging")).alias("lagging_sessions"))
    out = per.withColumn("share", ratio("sessions", F.sum("sessions").over(Window.partitionBy("week"))))
    return conform(out, "week date, app_version string, sessions bigint, share double, lagging_sessions bigint")


APP_VERSION_ADOPTION_SQL = """
WITH v AS (SELECT app_version, min(session_started_at) AS released_at FROM app_sessions GROUP BY 1),
s AS (SELECT s.app_version, s.session_started_at,
             EXISTS (SELECT 1 FROM v v2 WHERE v2.released_at > v.released_at
                                          AND v2.released_at <= s.session_started_at) AS lagging
      FROM app_sessions s JOIN v USING (app_version)),
g AS (SELECT date_trunc('week', session_started_at::DATE)::DATE AS week, app_version, count(*) AS sessions,
             count(*) FILTER (WHERE lagging) AS lagging_sessions FROM s GROUP BY 1, 2)
SELECT week, app_version, sessions, sessions::DOUBLE / sum(sessions) OVER (PARTITION BY week) AS share,
       lagging_sessions
FROM g
"""


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector delivery lag per ingestion day over distinct events: late (> 1 h),
    very late (> 1 day), negative lag (device clock behind) and the largest lag."""
    t = Tables(spark, data_dir)
    ev = t.app_events.select("event_id", "event_timestamp", "ingested_at").dropDuplicates(["event_id"])
    lag = seconds_between("ingested_at", "event_timestamp")
    out = (ev.withColumn("lag", lag)
             .groupBy(utc_date("ingested_at").alias("ingest_date"))
             .agg(F.count(F.lit(1)).alias("events"),
                  count_when(F.col("lag") > 3600).alias("late_events"),
                  count_when(F.col("lag") > 86400).alias("very_late_events"),
                  count_when(F.col("lag") < 0).alias("negative_lag_events"),
                  F.max("lag").alias("max_lag_seconds")))
    return conform(out, "ingest_date date, events bigint, late_events bigint, very_late_events bigint, "
                        "negative_lag_events bigint, max_lag_seconds double")


LATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_timestamp, ingested_at FROM app_events),
l AS (SELECT ingested_at::DATE AS ingest_date, (epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6 AS lag FROM e)
SELECT ingest_date, count(*) AS events, count(*) FILTER (WHERE lag > 3600) AS late_events,
       count(*) FILTER (WHERE lag > 86400) AS very_late_events, count(*) FILTER (WHERE lag < 0) AS negative_lag_events,
       max(lag) AS max_lag_seconds
FROM l GROUP BY 1
"""


def with_session_number(events: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Events (one row each) with ``g``, the number of their user's activity session: a new one starts after more than
    ``gap_minutes`` without an event of the same user.

    The sort that finds gaps runs per ``(user, time bucket)``, so even a user
    with a third of all events is spread over many tasks. Sessions that cross
    a bucket edge are then stitched with one running count over the per-bucket
    summaries (one row per active user-bucket), and every event is mapped to
    its stitched session.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    ev = (events
          .withColumn("us", F.unix_micros("event_timestamp"))
          .withColumn("bucket", F.floor(F.col("us") / F.lit(bucket_seconds * 1_000_000))))
    w_local = Window.partitionBy("user_id", "bucket").orderBy("us", "event_id")
    new_local = F.coalesce((F.col("us") - F.lag("us").over(w_local)) > gap_us, F.lit(False))
    ev = (ev.withColumn("new_local", new_local.cast("int"))
            .withColumn("local", F.sum("new_local").over(w_local.rowsBetween(Window.unboundedPreceding, 0))))
    buckets = ev.groupBy("user_id", "bucket").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"),
        (F.max("local") + 1).alias("n_local"))
    w_user = Window.partitionBy("user_id").orderBy("bucket")
    merged = F.coalesce((F.col("first_us") - F.lag("last_us").over(w_user)) <= gap_us, F.lit(False))
    buckets = (buckets.withColumn("merged", merged.cast("int"))
                      .withColumn("starts", F.col("n_local") - F.col("merged"))
                      .withColumn("before", F.coalesce(
                          F.sum("starts").over(w_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                      .select("user_id", "bucket", "merged", "before"))
    return (ev.join(buckets, ["user_id", "bucket"])
              .withColumn("g", F.col("before") + F.col("local") + F.lit(1) - F.col("merged")))


def sessionize_events(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions derived from events, with the number of recorded app sessions that each spans."""
    t = Tables(spark, data_dir)
    events = t.app_events.select("event_id", "user_id", "session_id", "event_timestamp").dropDuplicates(["event_id"])
    ev = with_session_number(events, gap_minutes)
    sessions = ev.groupBy("user_id", "g").agg(
        F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"))
    app = (ev.where(F.col("session_id").isNotNull()).select("user_id", "g", "session_id").distinct()
             .groupBy("user_id", "g").agg(F.count(F.lit(1)).alias("app_sessions")))
    out = sessions.join(app, ["user_id", "g"], "left").withColumn(
        "app_sessions", F.coalesce("app_sessions", F.lit(0)))
    return conform(out, "user_id bigint, session_start timestamp, session_end timestamp, events bigint, "
                        "app_sessions bigint")


SESSIONIZE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, session_id, event_timestamp FROM app_events),
f AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                       OR epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS new_s
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)),
g AS (SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events,
       count(DISTINCT session_id) AS app_sessions
FROM g GROUP BY user_id, sid
"""
