"""Streaming jobs over the app event feed.

The collector delivers rows minutes to days late and repeats about one row in a
hundred verbatim. No row is dropped for being late: a micro-batch is compared with
the event ids stored for the days that it touches, so there is no watermark behind which an
event would be lost or a repeat counted again, and no state that grows in memory.

Sinks are exactly-once: each micro-batch writes to partitions named after its
batch id, which a replay after a failure simply replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.functions.columns import band_left, json_field, json_object_ok
from cartpulse.operators.shape import conform
from cartpulse.sources.tables import SCHEMAS_DDL
from cartpulse.streaming.common import BucketTable, DailyLog, merge_batch, read_batches, run_dir, run_until_caught_up, \
    stream_table, table_glob, write_batch

DISTINCT_EVENTS = SCHEMAS_DDL["app_events"] + ", properties_valid boolean"


def start_event_job(spark: SparkSession, source: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Feed the micro-batches of app_events to ``sink``."""
    events = stream_table(spark, source, "app_events", max_files_per_trigger)
    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------------- dedup table

def event_log(spark: SparkSession, path: str) -> DailyLog:
    return DailyLog(spark, path, DISTINCT_EVENTS, "event_timestamp")


def start_event_dedup(spark: SparkSession, source: str, table_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append each new distinct event, with ``properties_valid``, to a parquet table."""
    log = event_log(spark, table_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = log.new_rows(batch, batch_id, ["event_id"])
        log.append(new.withColumn("properties_valid", json_object_ok("event_properties")), batch_id)

    return start_event_job(spark, source, sink, checkpoint, **trigger)


def event_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated event table maintained by a stream over app_events: one row per
    event id, every column unchanged, plus whether the properties parse as a JSON object.

    Running it again resumes from the recorded progress and adds only new rows.
    """
    base = run_dir(spark, "distinct_events", data_dir)
    run_until_caught_up(start_event_dedup(spark, table_glob(data_dir, "app_events"), f"{base}/table",
                                          f"{base}/checkpoint"))
    return conform(event_log(spark, f"{base}/table").read(), DISTINCT_EVENTS)


# ---------------------------------------------------------------------------------- live counts

LIVE_FACTS = "event_id bigint, window_start timestamp, event_name string, user_id bigint"
LIVE_COUNTS = "window_start timestamp, event_name string, events bigint, users bigint"


def counts_table(spark: SparkSession, out_path: str) -> BucketTable:
    return BucketTable(spark, f"{out_path}/counts", LIVE_COUNTS, "window_start")


def start_live_event_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                            window_minutes: int = 5, **trigger) -> StreamingQuery:
    """Per micro-batch, count first occurrences per (window, event name).

    Each new event adds one to ``events``, each new user of a window one to ``users``. A batch adds its
    increments to the stored counts of its windows, so a late row simply adds to an old window.
    The events seen so far are kept beside them, without their properties.
    """
    counts = counts_table(spark, out_path)
    log = DailyLog(spark, f"{out_path}/seen", LIVE_FACTS, "window_start")
    group = ["window_start", "event_name"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        start = F.window("event_timestamp", f"{window_minutes} minutes").start
        facts = batch.select("event_id", start.alias("window_start"), "event_name", "user_id")
        log.append(log.new_rows(facts, batch_id, ["event_id"]), batch_id)
        new = log.read(batch_id)
        users = log.new_rows(new.filter("user_id IS NOT NULL"), batch_id, [*group, "user_id"])
        deltas = new.select(*group, F.lit(1).alias("e"), F.lit(0).alias("u")).unionByName(
            users.select(*group, F.lit(0).alias("e"), F.lit(1).alias("u")))
        added = deltas.groupBy(*group).agg(F.sum("e").alias("events"), F.sum("u").alias("users"))
        merge_batch(counts, added, batch_id, lambda rows: rows.groupBy(*group).agg(F.sum("events").alias("events"), F.sum("users").alias("users")))

    return start_event_job(spark, source, sink, checkpoint, **trigger)


def live_counts_view(spark: SparkSession, out_path: str, window_minutes: int = 5) -> DataFrame:
    """Current counts per (window, event name): all events read so far."""
    out = counts_table(spark, out_path).read().withColumn(
        "window_end", F.col("window_start") + F.make_interval(mins=F.lit(window_minutes)))
    return conform(out, "window_start timestamp, window_end timestamp, event_name string, events bigint, "
                        "users bigint")


def live_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts and distinct users per five-minute window and event name, maintained
    by a stream over app_events (late rows included, repeats once)."""
    base = run_dir(spark, "event_window_counts", data_dir)
    run_until_caught_up(start_live_event_counts(spark, table_glob(data_dir, "app_events"), f"{base}/windows",
                                                f"{base}/checkpoint"))
    return live_counts_view(spark, f"{base}/windows")


LIVE_EVENT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_name, event_timestamp FROM app_events)
SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_timestamp) + INTERVAL 5 MINUTE AS window_end,
       event_name, count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users
FROM e GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------------- checkout monitor

CHECKOUT_FACTS = ("checkout_id bigint, event_name string, event_timestamp timestamp, cart_band string")


def start_checkout_monitor(spark: SparkSession, source: str, out_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the checkout_started, payment_attempted and order_placed facts of every checkout.

    The cart band comes from the subtotal in the checkout_started properties. A fact that is repeated in a later
    batch is kept again; the view counts checkouts, so repeats change nothing.
    """
    kinds = ["checkout_started", "payment_attempted", "order_placed"]
    band = F.when(F.col("event_name") == "checkout_started",
                  F.coalesce(band_left(json_field("event_properties", "subtotal").try_cast("decimal(12,2)")), F.lit("unknown")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        facts = batch.where(F.col("event_name").isin(kinds) & F.col("checkout_id").isNotNull())
        write_batch(facts.select("checkout_id", "event_name", "event_timestamp", band.alias("cart_band")).distinct(), out_path, batch_id)

    return start_event_job(spark, source, sink, checkpoint, **trigger)


def checkout_monitor_view(spark: SparkSession, out_path: str) -> DataFrame:
    """Hourly checkouts, attempted and ordered by cart band, from the facts seen so far.

    A payment or order fact counts for its checkout whenever it arrives, before
    or after the checkout_started fact that fixes the hour and band.
    """
    facts = read_batches(spark, out_path, CHECKOUT_FACTS)
    per = facts.groupBy("checkout_id").agg(
        F.min(F.when(F.col("event_name") == "checkout_started", F.col("event_timestamp"))).alias("started_at"),
        F.min_by(F.col("cart_band"), F.when(F.col("event_name") == "checkout_started",
                                            F.col("event_timestamp"))).alias("cart_band"),
        F.max(F.col("event_name") == "payment_attempted").alias("attempted"),
        F.max(F.col("event_name") == "order_placed").alias("ordered"))
    per = per.where(F.col("started_at").isNotNull())
    out = (per.groupBy(F.date_trunc("hour", "started_at").alias("hour"), "cart_band")
              .agg(F.count(F.lit(1)).alias("checkouts"), F.count(F.when(F.col("attempted"), 1)).alias("attempted"),
                   F.count(F.when(F.col("ordered"), 1)).alias("ordered"))
              .withColumn("attempt_rate", F.col("attempted") / F.col("checkouts")))
    return conform(out, "hour timestamp, cart_band string, checkouts bigint, attempted bigint, ordered bigint, "
                        "attempt_rate double")


def live_checkout_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly checkout starts, payment attempts and placed orders by cart band, from a
    stream over app_events."""
    base = run_dir(spark, "checkout_facts", data_dir)
    run_until_caught_up(start_checkout_monitor(spark, table_glob(data_dir, "app_events"), f"{base}/facts",
                                               f"{base}/checkpoint"))
    return checkout_monitor_view(spark, f"{base}/facts")


LIVE_CHECKOUT_MONITOR_SQL = """
WITH e AS (SELECT DISTINCT event_id, checkout_id, event_name, event_timestamp, event_properties FROM app_events
           WHERE checkout_id IS NOT NULL AND event_name IN ('checkout_started', 'payment_attempted', 'order_placed')),
s AS (SELECT checkout_id, arg_min(event_properties, event_timestamp) AS props, min(event_timestamp) AS started_at
      FROM e WHERE event_name = 'checkout_started' GROUP BY 1),
b AS (SELECT checkout_id, started_at,
             CASE WHEN NOT json_valid(props) THEN 'unknown'
                  WHEN json_type(props::JSON) <> 'OBJECT' THEN 'unknown'
                  WHEN try_cast(props::JSON ->> '$.subtotal' AS DECIMAL(12,2)) IS NULL THEN 'unknown'
                  WHEN try_cast(props::JSON ->> '$.subtotal' AS DECIMAL(12,2)) < 199 THEN '<199'
                  WHEN try_cast(props::JSON ->> '$.subtotal' AS DECIMAL(12,2)) < 399 THEN '199-398'
                  ELSE '399+' END AS cart_band FROM s),
f AS (SELECT b.*, EXISTS (SELECT 1 FROM e WHERE e.checkout_id = b.checkout_id AND e.event_name = 'payment_attempted')
                  AS attempted,
             EXISTS (SELECT 1 FROM e WHERE e.checkout_id = b.checkout_id AND e.event_name = 'order_placed') AS ordered
      FROM b)
SELECT date_trunc('hour', started_at) AS hour, cart_band, count(*) AS checkouts,
       count(*) FILTER (WHERE attempted) AS attempted, count(*) FILTER (WHERE ordered) AS ordered,
       (count(*) FILTER (WHERE attempted))::DOUBLE / count(*) AS attempt_rate
FROM f GROUP BY 1, 2
"""


EVENT_STREAM_DEDUP_SQL = """
WITH e AS (SELECT DISTINCT * FROM app_events)
SELECT *, coalesce(json_valid(event_properties)
                   AND json_type(CASE WHEN json_valid(event_properties) THEN event_properties END) = 'OBJECT', false)
          AS properties_valid
FROM e
"""
