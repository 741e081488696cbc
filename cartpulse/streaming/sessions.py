"""Activity sessions kept up to date by a stream, however late events arrive.

Each micro-batch turns its new events into pieces of sessions. Events of later batches may lie between two pieces or
join them, so the view merges pieces that overlap or are no further apart than the allowed gap. That gives the
sessions of all events read so far, whatever the batches were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.operators.shape import conform
from cartpulse.plans.engagement import with_session_number
from cartpulse.streaming.common import DailyLog, read_batches, run_dir, run_until_caught_up, table_glob, write_batch
from cartpulse.streaming.events import start_event_job

SEEN = "event_id bigint, user_id bigint, session_id bigint, event_timestamp timestamp"
PIECES = "user_id bigint, session_id bigint, first_at timestamp, last_at timestamp, events bigint"


def start_sessions(spark: SparkSession, source: str, out_path: str, checkpoint: str, gap_minutes: int = 30, **trigger) -> StreamingQuery:
    """Write the pieces of sessions that each micro-batch adds, one row per app session in them."""
    log = DailyLog(spark, f"{out_path}/seen", SEEN, "event_timestamp")

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.append(log.new_rows(batch.select("event_id", "user_id", "session_id", "event_timestamp"), batch_id, ["event_id"]), batch_id)
        pieces = with_session_number(log.read(batch_id), gap_minutes).groupBy("user_id", "g", "session_id").agg(
            F.min("event_timestamp").alias("first_at"), F.max("event_timestamp").alias("last_at"), F.count(F.lit(1)).alias("events"))
        write_batch(pieces.drop("g"), f"{out_path}/pieces", batch_id)

    return start_event_job(spark, source, sink, checkpoint, **trigger)


def running_max(rows: DataFrame, value: Column, name: str, order: list[str], last: int) -> DataFrame:
    """``rows`` with the greatest ``value`` of their user up to the row ``last`` places away, in ``order`` within ``day``.

    Days are summed up first, so that a very active user's rows are sorted day by day in many tasks.
    """
    within = Window.partitionBy("user_id", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_value", value)
    days = (rows.groupBy("user_id", "day").agg(F.max("_value").alias("_most"))
                .select("user_id", "day", F.max("_most").over(earlier).alias("_before")))
    return (rows.withColumn("_so_far", F.max("_value").over(within)).join(days, ["user_id", "day"])
                .withColumn(name, F.greatest("_so_far", "_before")).drop("_value", "_so_far", "_before"))


def sessions_view(spark: SparkSession, out_path: str, gap_minutes: int = 30) -> DataFrame:
    """The sessions of all events so far. ``closed``: events of other users are already further ahead than the gap.

    A late event may still extend a closed session or join two.
    """
    pieces = read_batches(spark, f"{out_path}/pieces", PIECES).withColumn("day", F.to_date("first_at"))
    order = ["first_at", "last_at", "session_id", "batch_id"]
    gap = F.make_interval(mins=F.lit(gap_minutes))
    rows = running_max(pieces, F.col("last_at"), "reached", order, -1)
    starts = F.when(F.col("reached").isNull() | (F.col("first_at") > F.col("reached") + gap), F.col("first_at"))
    rows = running_max(rows, starts, "session_start", order, 0)
    sessions = rows.groupBy("user_id", "session_start").agg(
        F.max("last_at").alias("session_end"), F.sum("events").alias("events"), F.count_distinct("session_id").alias("app_sessions"))
    latest = pieces.agg(F.max("last_at").alias("latest"))
    out = sessions.crossJoin(F.broadcast(latest)).withColumn("closed", F.col("session_end") + gap < F.col("latest"))
    return conform(out, "user_id bigint, session_start timestamp, session_end timestamp, events bigint, app_sessions bigint, closed boolean")


def live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions maintained by a stream over app_events: a session ends with 30 minutes without an event of its user."""
    base = run_dir(spark, "sessions", data_dir)
    run_until_caught_up(start_sessions(spark, table_glob(data_dir, "app_events"), f"{base}/state", f"{base}/checkpoint"))
    return sessions_view(spark, f"{base}/state")


LIVE_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, session_id, event_timestamp FROM app_events),
f AS (SELECT *, coalesce(event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) > INTERVAL 30 MINUTE, true) AS starts
      FROM e),
g AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events, count(DISTINCT session_id) AS app_sessions,
       max(event_timestamp) + INTERVAL 30 MINUTE < (SELECT max(event_timestamp) FROM e) AS closed
FROM g GROUP BY user_id, sid
"""
