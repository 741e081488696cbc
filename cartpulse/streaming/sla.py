"""Delivery SLA alerts: orders that reach no final status within 45 minutes of placement.

The earliest placed and final time of each order is kept in a keyed table, so it doesn't matter in which order transitions
arrive, and no late one is dropped. Orders whose deadline is still ahead are kept as a list of their own. A batch looks at
that list and at the orders it mentions, not at earlier batches. An order alerts in the first batch by which its deadline
has passed, in event time, without a final status before it. A batch that is replayed replaces its own alerts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.operators.shape import conform
from cartpulse.streaming.common import BucketTable, read_batches, read_if_there, run_dir, run_until_caught_up, stream_table, \
    table_glob, write_batch

SLA_MINUTES = 45
TIMES_SCHEMA = "order_id bigint, placed_at timestamp, final struct<at: timestamp, not_delivered: boolean>, alerted boolean"
ALERTS_SCHEMA = "order_id bigint, placed_at timestamp"


def order_times(log: DataFrame) -> DataFrame:
    """Per order: earliest placed time, earliest final transition (delivered first on ties), newest time seen."""
    at, status = F.col("status_timestamp"), F.col("order_status")
    final = F.struct(at.alias("at"), (status != "delivered").alias("not_delivered"))
    return log.groupBy("order_id").agg(
        F.min(F.when(status == "placed", at)).alias("placed_at"),
        F.min(F.when(status.isin("delivered", "cancelled") & at.isNotNull(), final)).alias("final"), F.max(at).alias("newest"))


def times_table(spark: SparkSession, out_path: str, buckets: int = 64) -> BucketTable:
    return BucketTable(spark, f"{out_path}/times", TIMES_SCHEMA, "order_id", buckets)


def breached(sla_minutes: int) -> Column:
    """No final status up to the deadline."""
    deadline = F.col("placed_at") + F.make_interval(mins=F.lit(sla_minutes))
    return F.col("placed_at").isNotNull() & (F.col("final").isNull() | (F.col("final.at") > deadline))


def passed(sla_minutes: int, now: datetime | None) -> Column:
    """The deadline lies before ``now``; false where either is missing."""
    deadline = F.col("placed_at") + F.make_interval(mins=F.lit(sla_minutes))
    return F.coalesce(deadline < F.lit(now).cast("timestamp"), F.lit(False))


def start_sla_alerts(spark: SparkSession, source: str, out_path: str, checkpoint: str, sla_minutes: int = SLA_MINUTES,
                     available_now: bool = True, max_files_per_trigger: int | None = None, buckets: int = 64):
    """Stream the status log; keep order times, and write the alerts of each batch, under ``out_path``."""
    log = (stream_table(spark, source, "order_status_log", max_files_per_trigger)
           .select("order_id", "order_status", "status_timestamp"))

    table = times_table(spark, out_path, buckets)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # What the next batch needs to know takes turns in two folders, so that a replay finds what its first run found.
        last, this = (f"{out_path}/open/{(batch_id - n) % 2}" for n in (1, 0))
        clock = read_if_there(spark, f"{last}/clock", "now timestamp") if batch_id else None
        before = clock.first()["now"] if clock else None
        seen = order_times(batch).persist()
        newest = seen.agg(F.max("newest")).first()[0]
        now = max((t for t in (before, newest) if t), default=None)

        def combine(stored: DataFrame, new: DataFrame) -> DataFrame:
            # An order that was overdue when the last batch ended has alerted, though its row wasn't touched then.
            alerted = F.col("alerted") | (breached(sla_minutes) & passed(sla_minutes, before))
            return stored.withColumn("alerted", alerted).unionByName(new).groupBy("order_id").agg(
                F.min("placed_at").alias("placed_at"), F.min("final").alias("final"), F.max("alerted").alias("alerted"))

        table.merge(seen.drop("newest").withColumn("alerted", F.lit(False)), batch_id, combine)
        waiting = read_if_there(spark, f"{last}/orders", TIMES_SCHEMA) if batch_id else None
        orders = table.read(seen).filter(~F.col("alerted"))
        if waiting is not None:
            orders = orders.unionByName(waiting.join(seen, "order_id", "left_anti"))
        orders = orders.filter(breached(sla_minutes))
        write_batch(orders.filter(passed(sla_minutes, now)).select("order_id", "placed_at"), f"{out_path}/alerts", batch_id)
        orders.filter(~passed(sla_minutes, now)).write.mode("overwrite").parquet(f"{this}/orders")
        spark.range(1).select(F.lit(now).cast("timestamp").alias("now")).write.mode("overwrite").parquet(f"{this}/clock")
        seen.unpersist()

    writer = log.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def alerts_view(spark: SparkSession, out_path: str) -> DataFrame:
    """Alerts raised so far: one per order that passed the deadline without a final status."""
    return read_batches(spark, f"{out_path}/alerts", ALERTS_SCHEMA)


def breaches_view(spark: SparkSession, out_path: str, sla_minutes: int = SLA_MINUTES) -> DataFrame:
    """Orders with a placed transition whose final status is missing or came after the deadline."""
    late = times_table(spark, out_path).read().where(breached(sla_minutes))
    out = late.select("order_id", "placed_at", F.col("final.at").alias("final_at"),
                      F.when(F.col("final.not_delivered"), "cancelled").when(~F.col("final.not_delivered"), "delivered")
                       .alias("final_status"))
    out = out.withColumn("minutes_to_final",
                         (F.unix_micros("final_at") - F.unix_micros("placed_at")).cast("double") / 60_000_000.0)
    return conform(out, "order_id bigint, placed_at timestamp, final_at timestamp, final_status string, "
                        "minutes_to_final double")


def delivery_sla_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that reached no final status within 45 minutes of being placed, from a
    stream over the status log (repeated transitions change nothing)."""
    base = run_dir(spark, "delivery_sla", data_dir)
    run_until_caught_up(start_sla_alerts(spark, table_glob(data_dir, "order_status_log"), f"{base}/out",
                                         f"{base}/checkpoint"))
    return breaches_view(spark, f"{base}/out")


DELIVERY_SLA_ALERTS_SQL = """
WITH p AS (SELECT order_id, min(status_timestamp) FILTER (WHERE order_status = 'placed') AS placed_at,
                  min(status_timestamp) FILTER (WHERE order_status IN ('delivered', 'cancelled')) AS final_at
           FROM order_status_log GROUP BY 1),
f AS (SELECT p.*, (SELECT max(order_status) FROM order_status_log l
                   WHERE l.order_id = p.order_id AND l.status_timestamp = p.final_at
                     AND l.order_status IN ('delivered', 'cancelled')) AS final_status FROM p)
SELECT order_id, placed_at, final_at, final_status,
       (epoch_us(final_at) - epoch_us(placed_at)) / 60000000.0 AS minutes_to_final
FROM f WHERE placed_at IS NOT NULL AND (final_at IS NULL OR final_at > placed_at + INTERVAL 45 MINUTE)
"""
