"""What customers are worth, what they buy together, and what leads them to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.columns import count_when, norm_label, ratio, seconds_between, week_start
from cartpulse.operators.shape import conform
from cartpulse.sources.tables import Tables

DISCOVERY_EVENTS = ["home_view", "category_viewed", "search_results_viewed", "zero_results_seen"]


# --------------------------------------------------------------------------- campaigns

def campaign_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of its spend each campaign's users have earned back, and after how many days.

    Orders are summed per campaign and day before anything is accumulated, so the running
    total is over days only. Every campaign has a day 0, even without an order.
    """
    t = Tables(spark, data_dir)
    group = ["acquisition_channel", "campaign_name"]
    users = t.app_users.select(
        "user_id", "first_seen_at", norm_label("acquisition_channel").alias("acquisition_channel"),
        F.coalesce("campaign_name", F.lit("none")).alias("campaign_name"), "acquisition_cost")
    goods = t.order_lines.groupBy("order_id").agg(F.sum(F.col("unit_cost") * F.col("quantity")).alias("goods"))
    orders = (t.shop_orders.filter(F.col("final_status") == "delivered").join(goods, "order_id", "left")
              .select("user_id", "delivered_at", (
                  F.col("order_value") - F.col("refund_amount") - F.col("fulfillment_cost") - F.col("payment_processing_cost")
                  - F.coalesce("goods", F.lit(0))).cast("decimal(38,2)").alias("margin")))
    day = F.greatest(F.lit(0), F.floor(seconds_between("delivered_at", "first_seen_at") / 86400)).cast("int")
    earned = (orders.join(users.drop("acquisition_cost"), "user_id")
                    .groupBy(*group, day.alias("day")).agg(F.sum("margin").alias("margin"))
                    .withColumns({"users": F.lit(0), "spend": F.lit(0)}))
    spent = users.groupBy(*group).agg(F.count(F.lit(1)).alias("users"), F.sum("acquisition_cost").alias("spend"))
    days = (earned.unionByName(spent.withColumns({"day": F.lit(0), "margin": F.lit(0)}))
                  .groupBy(*group, "day").agg(*[F.sum(c).alias(c) for c in ("margin", "users", "spend")]))
    so_far = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("earned", F.sum("margin").over(so_far)).withColumn("all_spend", F.sum("spend").over(Window.partitionBy(*group)))
    out = (days.groupBy(*group).agg(
        F.sum("users").alias("users"), F.sum("spend").alias("spend"), F.sum("margin").alias("margin"),
        F.min(F.when(F.col("earned") >= F.col("all_spend"), F.col("day"))).alias("payback_day"))
        .withColumn("recovered_share", F.when(F.col("spend") > 0, ratio("margin", "spend"))))
    return conform(out, "acquisition_channel string, campaign_name string, users bigint, spend decimal(22,2), "
                        "margin decimal(38,2), recovered_share double, payback_day int")


CAMPAIGN_PAYBACK_SQL = """
WITH u AS (SELECT user_id, first_seen_at, lower(trim(acquisition_channel)) AS ch, coalesce(campaign_name, 'none') AS ca,
                  acquisition_cost FROM app_users),
s AS (SELECT ch, ca, count(*) AS users, sum(acquisition_cost) AS spend FROM u GROUP BY 1, 2),
o AS (SELECT u.ch, u.ca,
             coalesce(greatest(0, floor((epoch_us(o.delivered_at) - epoch_us(u.first_seen_at)) / 86400000000.0)), 0)::INT AS d,
             o.order_value - o.refund_amount - o.fulfillment_cost - o.payment_processing_cost
             - coalesce((SELECT sum(l.unit_cost * l.quantity) FROM order_lines l WHERE l.order_id = o.order_id), 0) AS m
      FROM shop_orders o JOIN u USING (user_id) WHERE o.final_status = 'delivered'),
k AS (SELECT DISTINCT ch, ca, d FROM o UNION SELECT ch, ca, 0 FROM s),
c AS (SELECT k.ch, k.ca, k.d, coalesce((SELECT sum(m) FROM o WHERE o.ch = k.ch AND o.ca = k.ca AND o.d <= k.d), 0) AS m FROM k)
SELECT s.ch AS acquisition_channel, s.ca AS campaign_name, s.users, s.spend,
       coalesce((SELECT sum(m) FROM o WHERE o.ch = s.ch AND o.ca = s.ca), 0) AS margin,
       CASE WHEN s.spend > 0 THEN coalesce((SELECT sum(m) FROM o WHERE o.ch = s.ch AND o.ca = s.ca), 0)::DOUBLE / s.spend::DOUBLE
       END AS recovered_share,
       (SELECT min(d) FROM c WHERE c.ch = s.ch AND c.ca = s.ca AND c.m >= s.spend) AS payback_day
FROM s
"""


# --------------------------------------------------------------------------- buyers

def quantile_cuts(values: DataFrame, widths: list[int], parts: int = 5) -> DataFrame:
    """One row with ``c<measure>_<k>``: the value that ends the k-th of ``parts`` equal shares of the rows.

    ``values`` has ``measure`` (0, 1, ...) and a whole number ``v``. Exact running counts come from the totals of
    ranges ``widths[measure]`` wide, so no task sorts all rows.
    """
    width = F.element_at(F.array(*[F.lit(w) for w in widths]), F.col("measure") + 1)
    counts = (values.groupBy("measure", "v").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("range", F.floor(F.col("v") / width)))
    ranges = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = (counts.groupBy("measure", "range").agg(F.sum("n").alias("total"))
                   .withColumn("base", F.coalesce(F.sum("total").over(ranges), F.lit(0)))
                   .withColumn("everything", F.sum("total").over(Window.partitionBy("measure"))))
    inside = Window.partitionBy("measure", "range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    placed = (counts.withColumn("within", F.sum("n").over(inside)).join(bases, ["measure", "range"])
                    .withColumn("up_to", F.col("base") + F.col("within")))
    return placed.agg(*[
        F.min(F.when((F.col("measure") == m) & (F.col("up_to") * parts >= F.col("everything") * k), F.col("v"))).alias(f"c{m}_{k}")
        for m in range(len(widths)) for k in range(1, parts)])


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer's recency, frequency and value of delivered orders, each scored from 1 to 5.

    A score tells how many fifths of all buyers are strictly below; equal values score alike.
    """
    t = Tables(spark, data_dir)
    buyers = (t.shop_orders.filter(F.col("final_status") == "delivered").groupBy("user_id").agg(
        F.max("order_placed_at").alias("last_order_at"), F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("value")))
    measures = [F.unix_micros("last_order_at"), F.col("orders"), (F.col("value") * 100).cast("bigint")]
    hour, one, rupee = 3_600_000_000, 1, 100
    values = buyers.select(F.inline(F.array(*[F.struct(F.lit(i).alias("measure"), m.alias("v")) for i, m in enumerate(measures)])))
    scored = buyers.crossJoin(F.broadcast(quantile_cuts(values, [hour, one, rupee])))
    for i, (name, m) in enumerate(zip(("recency_score", "frequency_score", "value_score"), measures)):
        scored = scored.withColumn(name, sum([(m > F.col(f"c{i}_{k}")).cast("int") for k in range(1, 5)], F.lit(1)))
    return conform(scored, "user_id bigint, last_order_at timestamp, orders bigint, value decimal(22,2), recency_score int, "
                           "frequency_score int, value_score int")


CUSTOMER_RFM_SEGMENTS_SQL = """
WITH b AS (SELECT user_id, max(order_placed_at) AS last_order_at, count(*) AS orders, sum(order_value) AS value
           FROM shop_orders WHERE final_status = 'delivered' GROUP BY 1)
SELECT user_id, last_order_at, orders, value,
       (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY value) - 1) // count(*) OVER ())::INT AS value_score
FROM b
"""


# --------------------------------------------------------------------------- baskets

def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products found in the same orders, with support, confidence and lift.

    A basket holds each product once, so its pairs are bounded by the range of goods, however many lines it has.
    A product paired with itself counts its baskets in the same pass.
    """
    t = Tables(spark, data_dir)
    baskets = t.order_lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    counts = (baskets.select("items", F.explode("items").alias("a"))
                     .select("a", F.explode(F.filter("items", lambda x: x >= F.col("a"))).alias("b"))
                     .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    alone = counts.filter("a = b")
    everything = t.order_lines.agg(F.count_distinct("order_id").alias("everything"))
    out = (counts.filter("a < b").select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("n").alias("baskets_together"))
                 .join(alone.select(F.col("a").alias("product_a"), F.col("n").alias("n_a")), "product_a")
                 .join(alone.select(F.col("a").alias("product_b"), F.col("n").alias("n_b")), "product_b")
                 .crossJoin(F.broadcast(everything))
                 .withColumn("support", ratio("baskets_together", "everything"))
                 .withColumn("confidence_ab", ratio("baskets_together", "n_a"))
                 .withColumn("confidence_ba", ratio("baskets_together", "n_b"))
                 .withColumn("lift", F.col("confidence_ab") / ratio("n_b", "everything")))
    return conform(out, "product_a bigint, product_b bigint, baskets_together bigint, support double, confidence_ab double, "
                        "confidence_ba double, lift double")


PRODUCT_AFFINITY_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM order_lines),
p AS (SELECT product_id, count(*) AS k FROM i GROUP BY 1),
c AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_together
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets_together, baskets_together / n.n AS support,
       baskets_together::DOUBLE / x.k AS confidence_ab, baskets_together::DOUBLE / y.k AS confidence_ba,
       (baskets_together::DOUBLE / x.k) / (y.k / n.n) AS lift
FROM c JOIN p x ON x.product_id = product_a JOIN p y ON y.product_id = product_b, n
"""


# --------------------------------------------------------------------------- discovery

def cart_discovery_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users looked at last before they added to the cart, per week, and how often those sessions end in an order."""
    t = Tables(spark, data_dir)
    events = (t.app_events.filter(F.col("event_name").isin([*DISCOVERY_EVENTS, "add_to_cart", "order_placed"]))
              .select("event_id", "session_id", "event_name", "event_timestamp").dropDuplicates(["event_id"]))
    discovery = F.col("event_name").isin(DISCOVERY_EVENTS)
    # At one moment, discovery comes before the cart.
    before = (Window.partitionBy("session_id").orderBy("event_timestamp", F.when(discovery, 0).otherwise(1), "event_id")
                    .rowsBetween(Window.unboundedPreceding, 0))
    adds = (events.withColumn("source", F.last(F.when(discovery, F.col("event_name")), ignorenulls=True).over(before))
                  .withColumn("last_order_at", F.max(F.when(F.col("event_name") == "order_placed", F.col("event_timestamp")))
                              .over(Window.partitionBy("session_id")))
                  .filter(F.col("event_name") == "add_to_cart"))
    sessions = (adds.groupBy(week_start("event_timestamp").alias("week"), F.coalesce("source", F.lit("none")).alias("source"), "session_id")
                    .agg(F.count(F.lit(1)).alias("adds"), F.min("event_timestamp").alias("first_add_at"),
                         F.max("last_order_at").alias("last_order_at")))
    out = (sessions.groupBy("week", "source").agg(
        F.sum("adds").alias("cart_adds"), F.count("session_id").alias("sessions"),
        count_when(F.col("last_order_at") >= F.col("first_add_at")).alias("ordered_sessions"))
        .withColumn("share", ratio("cart_adds", F.sum("cart_adds").over(Window.partitionBy("week")))))
    return conform(out, "week date, source string, cart_adds bigint, share double, sessions bigint, ordered_sessions bigint")


CART_DISCOVERY_SOURCE_SQL = """
WITH e AS (SELECT DISTINCT event_id, session_id, event_name, event_timestamp AS ts FROM app_events),
d AS (SELECT * FROM e WHERE event_name IN ('home_view', 'category_viewed', 'search_results_viewed', 'zero_results_seen')),
s AS (SELECT a.event_id, max({'ts': d.ts, 'id': d.event_id, 'name': d.event_name}) AS best
      FROM e a JOIN d ON d.session_id = a.session_id AND d.ts <= a.ts WHERE a.event_name = 'add_to_cart' GROUP BY 1),
a AS (SELECT e.*, coalesce(s.best.name, 'none') AS source, date_trunc('week', e.ts)::DATE AS week
      FROM e LEFT JOIN s USING (event_id) WHERE e.event_name = 'add_to_cart'),
g AS (SELECT week, source, session_id, count(*) AS n, min(ts) AS t FROM a GROUP BY 1, 2, 3),
o AS (SELECT session_id, max(ts) AS t FROM e WHERE event_name = 'order_placed' GROUP BY 1)
SELECT week, source, sum(n)::BIGINT AS cart_adds, sum(n)::DOUBLE / sum(sum(n)) OVER (PARTITION BY week) AS share,
       count(*) AS sessions, count(*) FILTER (WHERE o.t >= g.t) AS ordered_sessions
FROM g LEFT JOIN o USING (session_id) GROUP BY 1, 2
"""
