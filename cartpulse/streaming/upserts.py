"""Incremental upserts: current order status and user profiles, merged per micro-batch.

Each micro-batch is reduced to one row per key and merged with the stored rows of the same hash buckets, so a small
batch reads and writes a small share of the table. A replayed batch changes nothing, and any split of
the input into batches gives the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.columns import norm_label
from cartpulse.operators.shape import conform
from cartpulse.streaming.common import BucketTable, merge_batch, run_dir, run_until_caught_up, stream_table, table_glob

TERMINAL_STATUSES = ("delivered", "cancelled")


# ------------------------------------------------------------------------------ order status

STATUS_STATE = ("order_id bigint, latest struct<ts: timestamp, id: bigint, status: string>, "
                "placed_at timestamp, event_ids array<bigint>")


def status_rows(log: DataFrame) -> DataFrame:
    """One state row per order from a batch of status transitions."""
    latest = F.struct(F.col("status_timestamp").alias("ts"), F.col("status_event_id").alias("id"),
                      F.col("order_status").alias("status"))
    return log.groupBy("order_id").agg(
        F.max(latest).alias("latest"),
        F.min(F.when(F.col("order_status") == "placed", F.col("status_timestamp"))).alias("placed_at"),
        F.array_sort(F.collect_set("status_event_id")).alias("event_ids"))


def _combine_status(rows: DataFrame) -> DataFrame:
    # The ids of one order are bounded by its lifecycle (a handful of transitions).
    return rows.groupBy("order_id").agg(
        F.max("latest").alias("latest"), F.min("placed_at").alias("placed_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("event_ids")))).alias("event_ids"))


def status_table(spark: SparkSession, path: str, buckets: int = 64) -> BucketTable:
    return BucketTable(spark, path, STATUS_STATE, "order_id", buckets)


def merge_status(table: BucketTable, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of transitions into the status table, in whatever order they come."""
    merge_batch(table, status_rows(batch), batch_id, _combine_status)


def status_view(state: DataFrame) -> DataFrame:
    """The current-status table: latest status by (timestamp, event id) per order."""
    out = state.select(
        "order_id", F.col("latest.status").alias("current_status"), F.col("latest.ts").alias("status_at"),
        "placed_at", F.col("latest.status").isin(*TERMINAL_STATUSES).alias("is_terminal"),
        F.size("event_ids").alias("n_transitions"))
    return conform(out, "order_id bigint, current_status string, status_at timestamp, placed_at timestamp, "
                        "is_terminal boolean, n_transitions bigint")


def start_status_current(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None, buckets: int = 64):
    """Stream status transitions into the current-status table."""
    table = status_table(spark, table_path, buckets)
    stream = stream_table(spark, source, "order_status_log", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: merge_status(table, batch, batch_id)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def order_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's latest status, merged from the status log as it arrives."""
    base = run_dir(spark, "order_status_table", data_dir)
    run_until_caught_up(start_status_current(spark, table_glob(data_dir, "order_status_log"), f"{base}/state",
                                             f"{base}/checkpoint"))
    return status_view(status_table(spark, f"{base}/state").read())


ORDER_STATUS_CURRENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_status_log)
SELECT order_id, arg_max(order_status, (status_timestamp, status_event_id)) AS current_status,
       max(status_timestamp) AS status_at, min(status_timestamp) FILTER (WHERE order_status = 'placed') AS placed_at,
       arg_max(order_status, (status_timestamp, status_event_id)) IN ('delivered', 'cancelled') AS is_terminal,
       count(DISTINCT status_event_id) AS n_transitions
FROM d GROUP BY order_id
"""


# ------------------------------------------------------------------------------ user profiles

PROFILE_STATE = ("user_id bigint, has_user boolean, acquisition_channel string, first_seen_at timestamp, "
                 "first_order_at timestamp, first_delivered_at timestamp, delivered_orders bigint, "
                 "delivered_value decimal(22,2), sessions bigint, last_session_at timestamp")


def profile_facts(users: DataFrame | None = None, orders: DataFrame | None = None,
                  sessions: DataFrame | None = None) -> DataFrame:
    """Project user, order and session rows to one fact shape (any of them may be absent)."""
    null = F.lit(None)
    frames = []
    if users is not None:
        frames.append(users.select(
            "user_id", F.lit(True).alias("has_user"), norm_label("acquisition_channel").alias("acquisition_channel"),
            "first_seen_at", null.cast("timestamp").alias("first_order_at"),
            null.cast("timestamp").alias("first_delivered_at"), F.lit(0).cast("bigint").alias("delivered_orders"),
            null.cast("decimal(22,2)").alias("delivered_value"), F.lit(0).cast("bigint").alias("sessions"),
            null.cast("timestamp").alias("last_session_at")))
    if orders is not None:
        delivered = F.col("final_status") == "delivered"
        frames.append(orders.select(
            "user_id", F.lit(False).alias("has_user"), null.cast("string").alias("acquisition_channel"),
            null.cast("timestamp").alias("first_seen_at"), F.col("order_placed_at").alias("first_order_at"),
            F.when(delivered, F.col("delivered_at")).alias("first_delivered_at"),
            F.when(delivered, 1).otherwise(0).cast("bigint").alias("delivered_orders"),
            F.when(delivered, F.col("order_value")).cast("decimal(22,2)").alias("delivered_value"),
            F.lit(0).cast("bigint").alias("sessions"), null.cast("timestamp").alias("last_session_at")))
    if sessions is not None:
        frames.append(sessions.select(
            "user_id", F.lit(False).alias("has_user"), null.cast("string").alias("acquisition_channel"),
            null.cast("timestamp").alias("first_seen_at"), null.cast("timestamp").alias("first_order_at"),
            null.cast("timestamp").alias("first_delivered_at"), F.lit(0).cast("bigint").alias("delivered_orders"),
            null.cast("decimal(22,2)").alias("delivered_value"), F.lit(1).cast("bigint").alias("sessions"),
            F.col("session_started_at").alias("last_session_at")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _combine_profile(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.max("has_user").alias("has_user"), F.max("acquisition_channel").alias("acquisition_channel"),
        F.min("first_seen_at").alias("first_seen_at"), F.min("first_order_at").alias("first_order_at"),
        F.min("first_delivered_at").alias("first_delivered_at"),
        F.sum("delivered_orders").cast("bigint").alias("delivered_orders"),
        F.sum("delivered_value").cast("decimal(22,2)").alias("delivered_value"),
        F.sum("sessions").cast("bigint").alias("sessions"), F.max("last_session_at").alias("last_session_at"))


def profile_table(spark: SparkSession, path: str, buckets: int = 64) -> BucketTable:
    return BucketTable(spark, path, PROFILE_STATE, "user_id", buckets)


def merge_profiles(table: BucketTable, facts: DataFrame, batch_id: int) -> None:
    """Merge a batch of profile facts into the profile table (sums add, extremes combine)."""
    merge_batch(table, _combine_profile(facts), batch_id, _combine_profile)


def profile_view(state: DataFrame) -> DataFrame:
    """One row per known user; facts of users absent from app_users stay out."""
    out = (state.where(F.col("has_user"))
           .withColumn("delivered_value", F.coalesce("delivered_value", F.lit(0).cast("decimal(22,2)"))))
    return conform(out, "user_id bigint, acquisition_channel string, first_seen_at timestamp, "
                        "first_order_at timestamp, first_delivered_at timestamp, delivered_orders bigint, "
                        "delivered_value decimal(22,2), sessions bigint, last_session_at timestamp")


def start_profile_upsert(spark: SparkSession, sources: dict[str, str], table_path: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None, buckets: int = 64):
    """Stream app_users, shop_orders and app_sessions files into the profile table."""
    table = profile_table(spark, table_path, buckets)
    facts = profile_facts(
        users=stream_table(spark, sources["app_users"], "app_users", max_files_per_trigger),
        orders=stream_table(spark, sources["shop_orders"], "shop_orders", max_files_per_trigger),
        sessions=stream_table(spark, sources["app_sessions"], "app_sessions", max_files_per_trigger))

    writer = facts.writeStream.foreachBatch(lambda batch, batch_id: merge_profiles(table, batch, batch_id)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per user (acquisition, first orders, delivered value, sessions), merged
    incrementally from users, orders and sessions as they arrive."""
    base = run_dir(spark, "user_profile_table", data_dir)
    sources = {t: table_glob(data_dir, t) for t in ("app_users", "shop_orders", "app_sessions")}
    run_until_caught_up(start_profile_upsert(spark, sources, f"{base}/state", f"{base}/checkpoint"))
    return profile_view(profile_table(spark, f"{base}/state").read())


USER_PROFILE_UPSERT_SQL = """
WITH o AS (SELECT user_id, min(order_placed_at) AS first_order_at,
                  min(delivered_at) FILTER (WHERE final_status = 'delivered') AS first_delivered_at,
                  count(*) FILTER (WHERE final_status = 'delivered') AS delivered_orders,
                  coalesce(sum(order_value) FILTER (WHERE final_status = 'delivered'), 0) AS delivered_value
           FROM shop_orders GROUP BY 1),
s AS (SELECT user_id, count(*) AS sessions, max(session_started_at) AS last_session_at FROM app_sessions GROUP BY 1)
SELECT u.user_id, lower(trim(u.acquisition_channel)) AS acquisition_channel, u.first_seen_at, o.first_order_at,
       o.first_delivered_at, coalesce(o.delivered_orders, 0) AS delivered_orders,
       coalesce(o.delivered_value, 0)::DECIMAL(22,2) AS delivered_value, coalesce(s.sessions, 0) AS sessions,
       s.last_session_at
FROM app_users u LEFT JOIN o USING (user_id) LEFT JOIN s USING (user_id)
"""
