"""Running the stores and the app: session facts, release health, fee effects, alerts and staffing forecasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.columns import FEE_CHANGE_AT, count_when, norm_label, ratio, seconds_between, ts_lit, two_sided_p, utc_date
from cartpulse.operators.sequence import ordinal_by_day, running_total
from cartpulse.operators.shape import conform
from cartpulse.session import job_dir
from cartpulse.sources.tables import Tables, table_path

RELEASES_DDL = "release_id BIGINT, app_version STRING, released_at TIMESTAMP"


def summed(parts: list[DataFrame], key: str, measures: list[str]) -> DataFrame:
    """Add up measures of several tables per key in one shuffle; a part may lack measures, which are 0 then."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(key).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])


# --------------------------------------------------------------------------- sessions

def session_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per session with its searches, product activity, checkouts, payments and orders.

    The table is written divided by date into the job's folder, in place of that of an earlier run.
    """
    t = Tables(spark, data_dir)
    measures = ["searches", "zero_result_searches", "product_views", "cart_adds", "checkouts", "payment_attempts", "orders",
                "delivered_value"]
    one = F.lit(1)

    def flag(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    bought = summed([
        t.payments.select("checkout_id", one.alias("payment_attempts")),
        t.shop_orders.select("checkout_id", one.alias("orders"),
                             F.when(F.col("final_status") == "delivered", F.col("order_value")).alias("delivered_value")),
    ], "checkout_id", ["payment_attempts", "orders", "delivered_value"])
    events = (t.app_events.filter(F.col("event_name").isin("product_viewed", "add_to_cart"))
              .select("event_id", "session_id", "event_name").dropDuplicates(["event_id"]))
    activity = summed([
        t.searches.select("session_id", one.alias("searches"), flag(F.col("result_count") == 0).alias("zero_result_searches")),
        events.select("session_id", flag(F.col("event_name") == "product_viewed").alias("product_views"),
                      flag(F.col("event_name") == "add_to_cart").alias("cart_adds")),
        t.checkouts.select("checkout_id", "session_id", one.alias("checkouts")).join(bought, "checkout_id", "left").drop("checkout_id"),
    ], "session_id", measures)
    sessions = ordinal_by_day(t.app_sessions.select("session_id", "user_id", "session_started_at"), "user_id", "session_started_at",
                              "session_id", "session_number")
    users = t.app_users.select("user_id", norm_label("acquisition_channel").alias("acquisition_channel"))
    out = (sessions.join(users, "user_id", "left").join(activity, "session_id", "left")
                   .withColumn("session_date", utc_date("session_started_at")).fillna(0, measures))
    out = conform(out, "session_id bigint, user_id bigint, session_date date, session_number bigint, acquisition_channel string, "
                       "searches bigint, zero_result_searches bigint, product_views bigint, cart_adds bigint, checkouts bigint, "
                       "payment_attempts bigint, orders bigint, delivered_value decimal(22,2)")
    path = job_dir(spark, "session-facts", data_dir)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("session_date")
        .parquet(path))
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


SESSION_FACT_BUILD_SQL = """
WITH e AS (SELECT DISTINCT event_id, session_id, event_name FROM app_events),
ev AS (SELECT session_id, count(*) FILTER (WHERE event_name = 'product_viewed') AS pv,
              count(*) FILTER (WHERE event_name = 'add_to_cart') AS ca FROM e GROUP BY 1),
se AS (SELECT session_id, count(*) AS n, count(*) FILTER (WHERE result_count = 0) AS z FROM searches GROUP BY 1),
ch AS (SELECT session_id, count(*) AS n FROM checkouts GROUP BY 1),
pa AS (SELECT c.session_id, count(*) AS n FROM checkouts c JOIN payments USING (checkout_id) GROUP BY 1),
od AS (SELECT c.session_id, count(*) AS n, sum(order_value) FILTER (WHERE final_status = 'delivered') AS v
       FROM checkouts c JOIN shop_orders o ON o.checkout_id = c.checkout_id GROUP BY 1)
SELECT s.session_id, s.user_id, s.session_started_at::DATE AS session_date,
       row_number() OVER (PARTITION BY s.user_id ORDER BY s.session_started_at, s.session_id) AS session_number,
       lower(trim(u.acquisition_channel)) AS acquisition_channel, coalesce(se.n, 0) AS searches,
       coalesce(se.z, 0) AS zero_result_searches, coalesce(ev.pv, 0) AS product_views, coalesce(ev.ca, 0) AS cart_adds,
       coalesce(ch.n, 0) AS checkouts, coalesce(pa.n, 0) AS payment_attempts, coalesce(od.n, 0) AS orders,
       coalesce(od.v, 0) AS delivered_value
FROM app_sessions s LEFT JOIN app_users u ON u.user_id = s.user_id LEFT JOIN se ON se.session_id = s.session_id
LEFT JOIN ev ON ev.session_id = s.session_id LEFT JOIN ch ON ch.session_id = s.session_id
LEFT JOIN pa ON pa.session_id = s.session_id LEFT JOIN od ON od.session_id = s.session_id
"""


# --------------------------------------------------------------------------- releases

def release_health_report(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Each release against the version before it over its first two weeks: completed checkouts and failed payments."""
    t = Tables(spark, data_dir)
    releases = spark.read.schema(RELEASES_DDL).parquet(table_path(data_dir, "release_calendar"))
    order = Window.orderBy("released_at", "release_id")
    pairs = (releases.withColumns({"previous_version": F.lag("app_version").over(order), "position": F.row_number().over(order)})
                     .filter("position > 1").drop("position"))
    sides = pairs.select("release_id", "released_at", F.inline(F.array(
        F.struct(F.lit("new").alias("side"), F.col("app_version").alias("version")),
        F.struct(F.lit("old").alias("side"), F.col("previous_version").alias("version")))))
    attempts = t.payments.groupBy("checkout_id").agg(
        F.count(F.lit(1)).alias("attempts"), count_when(F.col("payment_status") == "failed").alias("failed"))
    per_session = (t.checkouts.select("checkout_id", "session_id", "checkout_outcome").join(attempts, "checkout_id", "left")
                   .groupBy("session_id").agg(
                       F.count(F.lit(1)).alias("checkouts"), count_when(F.col("checkout_outcome") == "order_created").alias("completed"),
                       F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed")))
    inside = ((F.col("app_version") == F.col("version")) & (F.col("session_started_at") >= F.col("released_at"))
              & (F.col("session_started_at") < F.col("released_at") + F.make_interval(days=F.lit(days))))
    counted = (t.app_sessions.select("session_id", "app_version", "session_started_at").join(sides, inside)
               .join(per_session, "session_id", "left").withColumn("sessions", F.lit(1)))
    measures = ["sessions", "checkouts", "completed", "attempts", "failed"]
    totals = counted.groupBy("release_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("side") == side, F.col(m))), F.lit(0)).alias(f"{side}_{m}") for side in ("new", "old") for m in measures])
    out = pairs.join(totals, "release_id", "left").fillna(0, [f"{side}_{m}" for side in ("new", "old") for m in measures])
    for side in ("new", "old"):
        out = out.withColumns({f"{side}_completion_rate": ratio(f"{side}_completed", f"{side}_checkouts"),
                               f"{side}_payment_failure_rate": ratio(f"{side}_failed", f"{side}_attempts")})
    pooled = ratio(F.col("new_completed") + F.col("old_completed"), F.col("new_checkouts") + F.col("old_checkouts"))
    error = F.sqrt(pooled * (1 - pooled) * (ratio(F.lit(1), "new_checkouts") + ratio(F.lit(1), "old_checkouts")))
    z = F.when(error > 0, (F.col("new_completion_rate") - F.col("old_completion_rate")) / error)
    return conform(out.withColumn("p_value", two_sided_p(z)),
                   "release_id bigint, app_version string, previous_version string, new_sessions bigint, old_sessions bigint, "
                   "new_checkouts bigint, old_checkouts bigint, new_completion_rate double, old_completion_rate double, "
                   "new_payment_failure_rate double, old_payment_failure_rate double, p_value double")


# All columns but the p-value, which SQL has no function for.
RELEASE_HEALTH_SQL = """
WITH r AS (SELECT *, lag(app_version) OVER w AS previous_version, row_number() OVER w AS k FROM release_calendar
           WINDOW w AS (ORDER BY released_at, release_id)),
v AS (SELECT release_id, released_at, true AS new, app_version AS version FROM r WHERE k > 1
      UNION ALL SELECT release_id, released_at, false, previous_version FROM r WHERE k > 1),
s AS (SELECT v.release_id, v.new, s.session_id FROM v JOIN app_sessions s ON s.app_version = v.version
      AND s.session_started_at >= v.released_at AND s.session_started_at < v.released_at + INTERVAL 14 DAY),
c AS (SELECT s.release_id, s.new, c.checkout_id, c.checkout_outcome = 'order_created' AS done FROM s JOIN checkouts c USING (session_id)),
p AS (SELECT c.release_id, c.new, p.payment_status = 'failed' AS failed FROM c JOIN payments p USING (checkout_id))
SELECT release_id, app_version, previous_version,
       (SELECT count(*) FROM s WHERE s.release_id = r.release_id AND new) AS new_sessions,
       (SELECT count(*) FROM s WHERE s.release_id = r.release_id AND NOT new) AS old_sessions,
       (SELECT count(*) FROM c WHERE c.release_id = r.release_id AND new) AS new_checkouts,
       (SELECT count(*) FROM c WHERE c.release_id = r.release_id AND NOT new) AS old_checkouts,
       (SELECT avg(done::INT) FROM c WHERE c.release_id = r.release_id AND new) AS new_completion_rate,
       (SELECT avg(done::INT) FROM c WHERE c.release_id = r.release_id AND NOT new) AS old_completion_rate,
       (SELECT avg(failed::INT) FROM p WHERE p.release_id = r.release_id AND new) AS new_payment_failure_rate,
       (SELECT avg(failed::INT) FROM p WHERE p.release_id = r.release_id AND NOT new) AS old_payment_failure_rate
FROM r WHERE k > 1
"""


# --------------------------------------------------------------------------- fees

def fee_change_effect(spark: SparkSession, data_dir: str, threshold: int = 399) -> DataFrame:
    """How far the fee rise lowered payment attempts, by difference in differences per channel and over all of them.

    Carts from ``threshold`` on pay no fee and serve as comparison. Checkouts are counted per user before they meet the
    user table, so a user with very many of them is one row.
    """
    t = Tables(spark, data_dir)
    post = F.col("checkout_started_at") >= ts_lit(FEE_CHANGE_AT)
    affected = F.col("subtotal") < threshold
    cells = {"ab": affected & ~post, "ap": affected & post, "cb": ~affected & ~post, "cp": ~affected & post}
    tried = F.col("checkout_outcome").isin("payment_failed", "order_created")
    names = [f"{x}_{c}" for c in cells for x in ("n", "k")]
    per_user = t.checkouts.groupBy("user_id").agg(*[
        count_when(condition & more).alias(f"{x}_{c}") for c, condition in cells.items() for x, more in (("n", F.lit(True)), ("k", tried))])
    channels = (per_user.join(t.app_users.select("user_id", norm_label("acquisition_channel").alias("acquisition_channel")), "user_id")
                        .groupBy("acquisition_channel").agg(*[F.sum(n).alias(n) for n in names]))
    rate = {c: ratio(f"k_{c}", f"n_{c}") for c in cells}
    channels = (channels.withColumn("effect", (rate["ap"] - rate["ab"]) - (rate["cp"] - rate["cb"]))
                        .withColumn("variance", sum([r * (1 - r) / F.col(f"n_{c}") for c, r in rate.items()], F.lit(0.0)))
                        .withColumnRenamed("n_ap", "affected_post"))
    n, known = F.col("affected_post"), F.col("effect").isNotNull()
    total = F.coalesce(F.sum(F.when(known, n)), F.lit(0))
    overall = channels.agg(F.lit("all").alias("acquisition_channel"), total.alias("affected_post"),
                           ratio(F.sum(n * F.col("effect")), total).alias("effect"),
                           ratio(F.sum(n * n * F.col("variance")), total * total).alias("variance"))
    out = channels.select(overall.columns).unionByName(overall).withColumn("standard_error", F.sqrt("variance"))
    out = out.withColumns({"ci_low": F.col("effect") - 1.96 * F.col("standard_error"),
                           "ci_high": F.col("effect") + 1.96 * F.col("standard_error")})
    return conform(out, "acquisition_channel string, affected_post bigint, effect double, standard_error double, ci_low double, "
                        "ci_high double")


FEE_CHANGE_EFFECT_SQL = """
WITH c AS (SELECT lower(trim(u.acquisition_channel)) AS ch, c.subtotal < 399 AS a,
                  c.checkout_started_at >= TIMESTAMPTZ '2026-04-15 00:00:00+00' AS p,
                  (c.checkout_outcome IN ('payment_failed', 'order_created'))::INT AS y
           FROM checkouts c JOIN app_users u USING (user_id)),
g AS (SELECT ch, a, p, count(*) AS n, avg(y) AS r FROM c GROUP BY 1, 2, 3),
e AS (SELECT ch, coalesce(sum(n) FILTER (WHERE a AND p), 0)::BIGINT AS n,
             CASE WHEN count(*) = 4 THEN sum(CASE WHEN a = p THEN r ELSE -r END) END AS e,
             CASE WHEN count(*) = 4 THEN sum(r * (1 - r) / n) END AS v FROM g GROUP BY 1),
t AS (SELECT ch, n, e, sqrt(v) AS s FROM e
      UNION ALL SELECT 'all', coalesce(sum(n) FILTER (WHERE e IS NOT NULL), 0)::BIGINT,
                       sum(n * e) / nullif(sum(n) FILTER (WHERE e IS NOT NULL), 0),
                       sqrt(sum(n * n * v)) / nullif(sum(n) FILTER (WHERE e IS NOT NULL), 0) FROM e)
SELECT ch AS acquisition_channel, n AS affected_post, e AS effect, s AS standard_error, e - 1.96 * s AS ci_low, e + 1.96 * s AS ci_high
FROM t
"""


# --------------------------------------------------------------------------- stores

def store_metric_alerts(spark: SparkSession, data_dir: str, history: int = 28, limit: float = 3.0) -> DataFrame:
    """Days on which a store's sessions, checkouts, payments or orders leave the range of the four weeks before."""
    t = Tables(spark, data_dir)

    def daily(rows: DataFrame, at: str, metrics: Column) -> DataFrame:
        return rows.select("store_id", utc_date(at).alias("day"), F.explode(metrics).alias("metric"))

    failed = (t.payments.filter(F.col("payment_status") == "failed").select("checkout_id", "attempted_at")
              .join(t.checkouts.select("checkout_id", "store_id"), "checkout_id"))
    orders = F.when(F.col("final_status") != "delivered", F.array(F.lit("orders"), F.lit("undelivered_orders"))).otherwise(
        F.array(F.lit("orders")))
    rows = [daily(t.app_sessions, "session_started_at", F.array(F.lit("sessions"))),
            daily(t.checkouts, "checkout_started_at", F.array(F.lit("checkouts"))),
            daily(failed, "attempted_at", F.array(F.lit("failed_payments"))), daily(t.shop_orders, "order_placed_at", orders)]
    counts = reduce(DataFrame.unionByName, rows).groupBy("store_id", "day", "metric").agg(F.count(F.lit(1)).alias("value"))
    days = t.app_sessions.agg(F.min("session_started_at").alias("a"), F.max("session_started_at").alias("b")).select(
        F.explode(F.sequence(utc_date("a"), utc_date("b"))).alias("day"))
    metrics = F.array(*[F.lit(m) for m in ("sessions", "checkouts", "failed_payments", "orders", "undelivered_orders")])
    grid = t.stores.select("store_id", F.explode(metrics).alias("metric")).crossJoin(F.broadcast(days))  # stores times dates, by design
    before = Window.partitionBy("store_id", "metric").orderBy("day").rowsBetween(-history, -1)
    judged = (grid.join(counts, ["store_id", "day", "metric"], "left").fillna(0, ["value"])
                  .withColumns({"expected": F.avg("value").over(before), "seen": F.count("value").over(before),
                                "spread": F.greatest(F.stddev_samp("value").over(before), F.lit(1.0))})
                  .withColumn("deviation", (F.col("value") - F.col("expected")) / F.col("spread")))
    out = judged.filter((F.col("seen") == history) & (F.abs("deviation") > limit))
    return conform(out, "store_id bigint, day date, metric string, value bigint, expected double, deviation double")


STORE_METRIC_ALERTS_SQL = """
WITH r AS (
  SELECT store_id, session_started_at::DATE AS day, 'sessions' AS metric FROM app_sessions
  UNION ALL SELECT store_id, checkout_started_at::DATE, 'checkouts' FROM checkouts
  UNION ALL SELECT c.store_id, p.attempted_at::DATE, 'failed_payments' FROM payments p JOIN checkouts c USING (checkout_id)
            WHERE payment_status = 'failed'
  UNION ALL SELECT store_id, order_placed_at::DATE, 'orders' FROM shop_orders
  UNION ALL SELECT store_id, order_placed_at::DATE, 'undelivered_orders' FROM shop_orders WHERE final_status <> 'delivered'),
n AS (SELECT store_id, day, metric, count(*) AS value FROM r GROUP BY 1, 2, 3),
d AS (SELECT unnest(generate_series(min(session_started_at)::DATE, max(session_started_at)::DATE, INTERVAL 1 DAY))::DATE AS day
      FROM app_sessions),
m AS (SELECT unnest(['sessions', 'checkouts', 'failed_payments', 'orders', 'undelivered_orders']) AS metric),
g AS (SELECT s.store_id, d.day, m.metric, coalesce(n.value, 0) AS value FROM stores s CROSS JOIN d CROSS JOIN m
      LEFT JOIN n ON n.store_id = s.store_id AND n.day = d.day AND n.metric = m.metric),
w AS (SELECT *, avg(value) OVER b AS expected, greatest(stddev_samp(value) OVER b, 1) AS spread, count(*) OVER b AS seen FROM g
      WINDOW b AS (PARTITION BY store_id, metric ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT store_id, day, metric, value, expected, (value - expected) / spread AS deviation
FROM w WHERE seen = 28 AND abs(value - expected) > 3 * spread
"""


def store_demand_forecast(spark: SparkSession, data_dir: str, start: str = "2026-07-25", days: int = 7, history: int = 28) -> DataFrame:
    """Expected orders of each store for each day of the coming week.

    A store's mean over the last four weeks, times how busy that weekday was at all stores together: a single store
    has too few orders to tell its own weekdays from chance. Only orders before ``start`` count.
    """
    t = Tables(spark, data_dir)
    first = F.to_date(F.lit(start))
    recent = (t.shop_orders.select("store_id", utc_date("order_placed_at").alias("day"))
              .filter((F.col("day") < first) & (F.col("day") >= F.date_sub(first, history)))
              .groupBy("store_id", F.weekday("day").alias("weekday")).agg(F.count(F.lit(1)).alias("n")))
    stores = recent.groupBy("store_id").agg((F.sum("n") / history).alias("mean"))
    weekdays = (recent.groupBy("weekday").agg(F.sum("n").alias("n"))
                      .select("weekday", (7 * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("factor")))
    coming = t.stores.select("store_id", F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("day"))
    out = (coming.join(stores, "store_id", "left").withColumn("weekday", F.weekday("day")).join(weekdays, "weekday", "left")
                 .withColumn("expected_orders", F.coalesce(F.col("mean") * F.col("factor"), F.lit(0.0))))
    return conform(out, "store_id bigint, day date, expected_orders double")


# --------------------------------------------------------------------------- store capacity

def store_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery time and lateness by the number of orders a store has in hand when it takes another one.

    An order is in hand from its placement until it is delivered or cancelled. The load at each moment is a running
    total of orders taken and finished, so no order is compared with the others of its store.
    """
    t = Tables(spark, data_dir)
    orders = t.shop_orders.select("order_id", "checkout_id", "store_id", "order_placed_at", "final_status", "delivered_at",
                                  F.coalesce("delivered_at", "cancelled_at").alias("done_at"))
    orders = orders.withColumn("counted", F.coalesce(F.col("done_at") > F.col("order_placed_at"), F.lit(False)).cast("int"))
    steps = orders.select("store_id", F.inline(F.array(
        F.struct(F.col("order_placed_at").alias("at"), F.col("counted").alias("step")),
        F.struct(F.when(F.col("counted") == 1, F.col("done_at")).alias("at"), (-F.col("counted")).alias("step"))))).filter("at IS NOT NULL")
    load = running_total(steps.groupBy("store_id", "at").agg(F.sum("step").alias("step")), "store_id", "at", "step", "load")
    load = load.select("store_id", F.col("at").alias("order_placed_at"), "load")
    delivered = (F.col("final_status") == "delivered") & F.col("delivered_at").isNotNull()
    minutes = F.when(delivered, seconds_between("delivered_at", "order_placed_at") / 60.0)
    out = (orders.join(load, ["store_id", "order_placed_at"])
                 .join(t.checkouts.select("checkout_id", "estimated_delivery_minutes"), "checkout_id", "left")
                 .withColumn("open_orders", F.col("load") + 1 - F.col("counted")).groupBy("store_id", "open_orders").agg(
                     F.count(F.lit(1)).alias("orders"), count_when(delivered).alias("delivered_orders"),
                     F.avg(minutes).alias("avg_delivery_minutes"),
                     F.avg((minutes > F.col("estimated_delivery_minutes")).cast("double")).alias("late_rate")))
    return conform(out, "store_id bigint, open_orders bigint, orders bigint, delivered_orders bigint, avg_delivery_minutes double, "
                        "late_rate double")


STORE_ORDER_LOAD_SQL = """
WITH o AS (SELECT *, coalesce(delivered_at, cancelled_at) AS done_at FROM shop_orders),
l AS (SELECT o.order_id, 1 + count(h.order_id) AS open_orders
      FROM o LEFT JOIN o h ON h.store_id = o.store_id AND h.order_id <> o.order_id AND h.order_placed_at <= o.order_placed_at
                          AND h.done_at > o.order_placed_at GROUP BY 1),
d AS (SELECT o.store_id, l.open_orders, estimated_delivery_minutes AS eta,
             CASE WHEN final_status = 'delivered' THEN (epoch_us(delivered_at) - epoch_us(order_placed_at)) / 60000000.0 END AS minutes
      FROM o JOIN l USING (order_id) LEFT JOIN checkouts c ON c.checkout_id = o.checkout_id)
SELECT store_id, open_orders, count(*) AS orders, count(minutes) AS delivered_orders, avg(minutes) AS avg_delivery_minutes,
       avg((minutes > eta)::INT) AS late_rate
FROM d GROUP BY 1, 2
"""
