"""Trust in the event log: what it fails to report, and which accounts in it are machines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.columns import count_when, week_start
from cartpulse.operators.shape import conform
from cartpulse.session import job_dir
from cartpulse.sources.tables import MAIN_TIMESTAMP, Tables, key_of

# The event that reports a row of each table. It carries the row's id in the column of the same name.
REPORTED_BY = {"searches": "search_submitted", "checkouts": "checkout_started", "payments": "payment_attempted", "shop_orders": "order_placed"}
CHECKED = "fact_table string, id bigint, event_id bigint, week date, reported_twice boolean, other_time boolean, state string"


def check_tracking(t: Tables) -> DataFrame:
    """One row per fact, 'reported' or 'unreported', and one per event that reports an 'unknown' fact."""
    facts = reduce(DataFrame.unionByName, [
        getattr(t, table).select(F.lit(table).alias("fact_table"), F.col(key_of(table)).alias("id"), F.col(MAIN_TIMESTAMP[table]).alias("at"))
        for table in REPORTED_BY])
    name = F.col("event_name")
    ids = F.coalesce(*[F.when(name == event, F.col(key_of(table))) for table, event in REPORTED_BY.items()])
    tables = F.coalesce(*[F.when(name == event, F.lit(table)) for table, event in REPORTED_BY.items()])
    events = (t.app_events.filter(name.isin(*REPORTED_BY.values()))
               .select("event_id", tables.alias("fact_table"), ids.alias("id"), F.col("event_timestamp").alias("event_at"))
               .dropDuplicates(["event_id"]))
    reports = events.join(facts.withColumn("known", F.lit(True)), ["fact_table", "id"], "left")
    unknown = reports.filter(F.col("known").isNull()).select("fact_table", "id", "event_id", week_start("event_at").alias("week"),
                                                          F.lit("unknown").alias("state"))
    known = (reports.filter("known").groupBy("fact_table", "id")
                    .agg(F.count(F.lit(1)).alias("events"), F.max(F.col("event_at") == F.col("at")).alias("same_time")))
    checked = facts.join(known, ["fact_table", "id"], "left").select(
        "fact_table", "id", week_start("at").alias("week"), (F.col("events") > 1).alias("reported_twice"),
        (~F.col("same_time")).alias("other_time"), F.when(F.col("events").isNull(), "unreported").otherwise("reported").alias("state"))
    return conform(checked.unionByName(unknown, allowMissingColumns=True), CHECKED)


def event_tracking_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly gaps between the event log and the searches, checkouts, payments and orders it reports.

    Every checked row is written under ``out_dir`` by state: ``state=unreported`` lists the facts to backfill,
    ``state=unknown`` the events whose fact doesn't exist. The weekly counts are taken from what was written.
    """
    out_dir = out_dir or job_dir(spark, "tracking-audit", data_dir)
    (check_tracking(Tables(spark, data_dir)).write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("state").parquet(out_dir))
    state = F.col("state")
    out = spark.read.schema(CHECKED).parquet(out_dir).groupBy("fact_table", "week").agg(
        count_when(state != "unknown").alias("facts"), count_when(state == "unreported").alias("unreported"),
        count_when(F.col("reported_twice")).alias("reported_twice"), count_when(F.col("other_time")).alias("other_time"),
        count_when(state == "unknown").alias("unknown_events"))
    return conform(out, "fact_table string, week date, facts bigint, unreported bigint, reported_twice bigint, other_time bigint, unknown_events bigint")


EVENT_TRACKING_AUDIT_SQL = f"""
WITH f AS ({" UNION ALL ".join(f"SELECT '{t}' AS fact_table, {key_of(t)} AS id, {MAIN_TIMESTAMP[t]} AS since FROM {t}" for t in REPORTED_BY)}),
e AS ({" UNION ALL ".join(f"SELECT DISTINCT event_id, '{t}' AS fact_table, {key_of(t)} AS id, event_timestamp AS since FROM app_events WHERE event_name = '{n}'"
                          for t, n in REPORTED_BY.items())}),
c AS (SELECT f.fact_table, date_trunc('week', f.since::DATE)::DATE AS week, count(e.event_id) AS n, coalesce(bool_or(e.since = f.since), false) AS same
      FROM f LEFT JOIN e ON e.fact_table = f.fact_table AND e.id = f.id GROUP BY f.fact_table, f.id, f.since),
r AS (SELECT fact_table, week, 1 AS facts, (n = 0)::INT AS unreported, (n > 1)::INT AS twice, (n > 0 AND NOT same)::INT AS other, 0 AS unknown FROM c
      UNION ALL
      SELECT fact_table, date_trunc('week', since::DATE)::DATE, 0, 0, 0, 0, 1 FROM e
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.fact_table = e.fact_table AND f.id = e.id))
SELECT fact_table, week, sum(facts) AS facts, sum(unreported) AS unreported, sum(twice) AS reported_twice, sum(other) AS other_time,
       sum(unknown) AS unknown_events
FROM r GROUP BY 1, 2
"""


def automated_accounts(spark: SparkSession, data_dir: str, busy_factor: float = 2.0, min_views: int = 100) -> DataFrame:
    """Accounts that machines run, such as test and monitoring accounts, so that other figures can leave them out.

    An account is listed if its days are far busier than those of nearly all users (``busy_factor`` times the 99th
    percentile of events per active day), and if it looks at ``min_views`` products or more without ever putting one in a cart or ordering.
    """
    t = Tables(spark, data_dir)
    events = t.app_events.select("event_id", "user_id", "event_name", "event_timestamp").dropDuplicates(["event_id"])
    # Per day first: a machine's days are spread over many tasks.
    days = events.groupBy("user_id", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), count_when(F.col("event_name") == "product_viewed").alias("views"),
        count_when(F.col("event_name").isin("add_to_cart", "order_placed")).alias("purchases"))
    users = days.groupBy("user_id").agg(F.count(F.lit(1)).alias("active_days"), F.sum("events").alias("events"),
                                        F.sum("views").alias("product_views"), F.sum("purchases").alias("purchases"))
    users = users.withColumn("events_per_day", F.col("events") / F.col("active_days"))
    usual = users.agg(F.percentile_approx("events_per_day", 0.99).alias("busy_user_events_per_day"))  # one row
    orders = t.shop_orders.select("user_id").distinct()
    found = (users.crossJoin(F.broadcast(usual))
                  .filter((F.col("events_per_day") > busy_factor * F.col("busy_user_events_per_day")) & (F.col("purchases") == 0)
                          & (F.col("product_views") >= min_views)).join(orders, "user_id", "left_anti"))
    return conform(found, "user_id bigint, active_days bigint, events bigint, product_views bigint, events_per_day double, busy_user_events_per_day double")
