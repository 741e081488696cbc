"""Order economics: GMV, margins, repeat purchase, guardrails, category and store views.

Order lines are always reduced to one row per order before they meet the
order header, so a header's value is never counted once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartpulse.functions.columns import count_when, month_start, ratio, seconds_between, share_when, \
    utc_date, week_start
from cartpulse.operators.shape import conform
from cartpulse.sources.tables import Tables



def delivered() -> Column:
    """Order reached the customer."""
    return F.col("final_status") == F.lit("delivered")


def line_cost(lines: DataFrame) -> DataFrame:
    """Per order: ``cogs`` = sum of unit_cost x quantity over its lines."""
    return lines.groupBy("order_id").agg(
        F.sum(F.col("unit_cost") * F.col("quantity").cast("bigint")).alias("cogs"))


def margin(cogs: Column | None = None):
    c = F.col("cogs") if cogs is None else cogs
    return (F.col("order_value") - F.col("refund_amount") - c - F.col("fulfillment_cost")
            - F.col("payment_processing_cost"))


def monthly_monetization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delivered orders, GMV, AOV, GMV per buyer and mean contribution margin,
    over delivered orders that have at least one line."""
    t = Tables(spark, data_dir)
    orders = t.shop_orders.where(delivered())
    df = orders.join(line_cost(t.order_lines), "order_id").withColumn("margin", margin())
    out = (df.groupBy(month_start("order_placed_at").alias("month"))
             .agg(F.count(F.lit(1)).alias("delivered_orders"), F.sum("order_value").alias("gmv"),
                  F.countDistinct("user_id").alias("buyers"),
                  F.avg(F.col("margin").cast("double")).alias("contribution_margin_per_order"))
             .withColumn("aov", ratio("gmv", "delivered_orders"))
             .withColumn("gmv_per_buyer", ratio("gmv", "buyers")))
    return conform(out, "month date, delivered_orders bigint, gmv decimal(22,2), aov double, "
                        "gmv_per_buyer double, contribution_margin_per_order double")


MONTHLY_MONETIZATION_SQL = """
WITH c AS (SELECT order_id, sum(unit_cost * quantity) AS cogs FROM order_lines GROUP BY 1),
o AS (SELECT o.*, o.order_value - o.refund_amount - c.cogs - o.fulfillment_cost - o.payment_processing_cost AS m
      FROM shop_orders o JOIN c USING (order_id) WHERE o.final_status = 'delivered')
SELECT date_trunc('month', order_placed_at::DATE)::DATE AS month, count(*) AS delivered_orders,
       sum(order_value) AS gmv, sum(order_value)::DOUBLE / count(*) AS aov,
       sum(order_value)::DOUBLE / count(DISTINCT user_id) AS gmv_per_buyer,
       avg(m::DOUBLE) AS contribution_margin_per_order
FROM o GROUP BY 1
"""


def repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers of delivered orders, share of them with two or more, and orders per buyer."""
    t = Tables(spark, data_dir)
    per = t.shop_orders.where(delivered()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    out = (per.agg(F.count(F.lit(1)).alias("buyers"), count_when(F.col("n") >= 2).alias("repeaters"),
                   F.sum("n").alias("orders"))
              .withColumn("repeat_purchase_rate", ratio("repeaters", "buyers"))
              .withColumn("orders_per_buyer", ratio("orders", "buyers")))
    return conform(out, "buyers bigint, repeat_purchase_rate double, orders_per_buyer double")


REPEAT_PURCHASE_SQL = """
WITH p AS (SELECT user_id, count(*) AS n FROM shop_orders WHERE final_status = 'delivered' GROUP BY 1)
SELECT count(*) AS buyers,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) END AS repeat_purchase_rate,
       CASE WHEN count(*) > 0 THEN sum(n)::DOUBLE / count(*) END AS orders_per_buyer
FROM p
"""


def contribution_margin_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contribution margin of every delivered order, with missing line costs counted as 0."""
    t = Tables(spark, data_dir)
    df = (t.shop_orders.where(delivered()).join(line_cost(t.order_lines), "order_id", "left")
          .withColumn("cogs", F.coalesce(F.col("cogs"), F.lit(0).cast("decimal(38,2)")))
          .withColumn("contribution_margin", margin()))
    return conform(df, "order_id bigint, user_id bigint, cogs decimal(38,2), contribution_margin decimal(38,2)")


CONTRIBUTION_MARGIN_PER_ORDER_SQL = """
WITH c AS (SELECT order_id, sum(unit_cost * quantity) AS cogs FROM order_lines GROUP BY 1)
SELECT o.order_id, o.user_id, coalesce(c.cogs, 0)::DECIMAL(38,2) AS cogs,
       (o.order_value - o.refund_amount - coalesce(c.cogs, 0) - o.fulfillment_cost
        - o.payment_processing_cost)::DECIMAL(38,2) AS contribution_margin
FROM shop_orders o LEFT JOIN c USING (order_id) WHERE o.final_status = 'delivered'
"""


def weekly_successful_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """North-star metric: delivered orders per calendar week, all orders and delivered share."""
    t = Tables(spark, data_dir)
    out = (t.shop_orders.groupBy(week_start("order_placed_at").alias("week"))
           .agg(F.count(F.lit(1)).alias("orders"), count_when(delivered()).alias("delivered_orders"))
           .withColumn("delivered_share", ratio("delivered_orders", "orders")))
    return conform(out, "week date, orders bigint, delivered_orders bigint, delivered_share double")


WEEKLY_SUCCESSFUL_ORDERS_SQL = """
SELECT date_trunc('week', order_placed_at::DATE)::DATE AS week, count(*) AS orders,
       count(*) FILTER (WHERE final_status = 'delivered') AS delivered_orders,
       (count(*) FILTER (WHERE final_status = 'delivered'))::DOUBLE / count(*) AS delivered_share
FROM shop_orders GROUP BY 1
"""


def guardrail_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cancellation, refund and refunded-value rates of orders, and payment
    failure rate of attempts. Orders and attempts are aggregated separately and
    stacked, so one month appears once even when only one side has rows."""
    t = Tables(spark, data_dir)
    o = t.shop_orders.select(
        month_start("order_placed_at").alias("month"), F.lit(1).alias("o"),
        F.when(~delivered() | F.col("final_status").isNull(), 1).otherwise(0).alias("cancelled"),
        F.when(F.col("refund_amount") > 0, 1).otherwise(0).alias("refunded"),
        F.col("refund_amount").alias("refund"), F.col("order_value").alias("value"),
        F.lit(0).alias("p"), F.lit(0).alias("failed"))
    p = t.payments.select(
        month_start("attempted_at").alias("month"), F.lit(0).alias("o"), F.lit(0).alias("cancelled"),
        F.lit(0).alias("refunded"), F.lit(None).cast("decimal(12,2)").alias("refund"),
        F.lit(None).cast("decimal(12,2)").alias("value"), F.lit(1).alias("p"),
        F.when(F.col("payment_status") == "failed", 1).otherwise(0).alias("failed"))
    g = (o.unionByName(p).groupBy("month")
         .agg(F.sum("o").alias("orders"), F.sum("cancelled").alias("cancelled"),
              F.sum("refunded").alias("refunded"), F.sum("refund").alias("refund"),
              F.sum("value").alias("value"), F.sum("p").alias("payment_attempts"),
              F.sum("failed").alias("failed")))
    out = (g.withColumn("cancellation_rate", ratio("cancelled", "orders"))
            .withColumn("refund_rate", ratio("refunded", "orders"))
            .withColumn("refund_value_share", ratio("refund", "value"))
            .withColumn("payment_failure_rate", ratio("failed", "payment_attempts")))
    return conform(out, "month date, orders bigint, cancellation_rate double, refund_rate double, "
                        "refund_value_share double, payment_attempts bigint, payment_failure_rate double")


GUARDRAIL_RATES_SQL = """
WITH o AS (SELECT date_trunc('month', order_placed_at::DATE)::DATE AS month, count(*) AS orders,
                  count(*) FILTER (WHERE final_status IS DISTINCT FROM 'delivered') AS cancelled,
                  count(*) FILTER (WHERE refund_amount > 0) AS refunded,
                  sum(refund_amount) AS refund, sum(order_value) AS value
           FROM shop_orders GROUP BY 1),
p AS (SELECT date_trunc('month', attempted_at::DATE)::DATE AS month, count(*) AS payment_attempts,
             count(*) FILTER (WHERE payment_status = 'failed') AS failed FROM payments GROUP BY 1)
SELECT month, coalesce(orders, 0) AS orders,
       CASE WHEN orders > 0 THEN cancelled::DOUBLE / orders END AS cancellation_rate,
       CASE WHEN orders > 0 THEN refunded::DOUBLE / orders END AS refund_rate,
       CASE WHEN value <> 0 THEN refund::DOUBLE / value::DOUBLE END AS refund_value_share,
       coalesce(payment_attempts, 0) AS payment_attempts,
       CASE WHEN payment_attempts > 0 THEN failed::DOUBLE / payment_attempts END AS payment_failure_rate
FROM o FULL OUTER JOIN p USING (month)
"""


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units, revenue, cost and substitution rate per product category of
    delivered orders; lines naming an unknown product fall under 'unknown'.

    The product catalogue is a small dimension: adaptive execution turns the
    join into a broadcast once it sees its size, which also keeps heavily
    skewed product ids from piling into one task.
    """
    t = Tables(spark, data_dir)
    orders = t.shop_orders.where(delivered()).select("order_id", month_start("order_placed_at").alias("month"))
    lines = t.order_lines.join(orders, "order_id")
    products = t.products.select("product_id", "category")
    df = (lines.join(products, "product_id", "left")
          .withColumn("category", F.coalesce(F.col("category"), F.lit("unknown"))))
    out = (df.groupBy("month", "category")
             .agg(F.countDistinct("order_id").alias("orders"),
                  F.sum(F.col("quantity").cast("bigint")).alias("units"),
                  F.sum("item_total").alias("revenue"),
                  F.sum(F.col("unit_cost") * F.col("quantity").cast("bigint")).alias("cogs"),
                  share_when(F.col("was_substituted")).alias("substitution_rate")))
    return conform(out, "month date, category string, orders bigint, units bigint, revenue decimal(22,2), "
                        "cogs decimal(38,2), substitution_rate double")


def stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly shelf availability per store and product category.

    Over the lines of every order (whatever its final status; availability is
    known at checkout): lines, lines whose item was unavailable at checkout and
    their share, substituted lines and their share, and the share of unavailable
    lines that were covered by a substitution. Lines of unknown products fall
    under 'unknown'; lines without an order header are not counted.
    """
    t = Tables(spark, data_dir)
    orders = t.shop_orders.select("order_id", "store_id", week_start("order_placed_at").alias("week"))
    lines = t.order_lines.select("order_id", "product_id", "was_substituted", "was_available_at_checkout")
    products = t.products.select("product_id", "category")
    df = (lines.join(orders, "order_id")
          .join(products, "product_id", "left")
          .withColumn("category", F.coalesce(F.col("category"), F.lit("unknown"))))
    missing = ~F.col("was_available_at_checkout")
    out = (df.groupBy("week", "store_id", "category")
             .agg(F.count(F.lit(1)).alias("lines"), count_when(missing).alias("unavailable_lines"),
                  count_when(F.col("was_substituted")).alias("substituted_lines"),
                  count_when(missing & F.col("was_substituted")).alias("covered_lines"))
             .withColumn("unavailable_share", ratio("unavailable_lines", "lines"))
             .withColumn("substituted_share", ratio("substituted_lines", "lines"))
             .withColumn("covered_share", ratio("covered_lines", "unavailable_lines")))
    return conform(out, "week date, store_id bigint, category string, lines bigint, unavailable_lines bigint, "
                        "unavailable_share double, substituted_lines bigint, substituted_share double, "
                        "covered_share double")


STOCKOUT_RATE_SQL = """
SELECT date_trunc('week', o.order_placed_at::DATE)::DATE AS week, o.store_id, coalesce(p.category, 'unknown') AS category,
       count(*) AS lines, count(*) FILTER (WHERE NOT l.was_available_at_checkout) AS unavailable_lines,
       (count(*) FILTER (WHERE NOT l.was_available_at_checkout))::DOUBLE / count(*) AS unavailable_share,
       count(*) FILTER (WHERE l.was_substituted) AS substituted_lines,
       (count(*) FILTER (WHERE l.was_substituted))::DOUBLE / count(*) AS substituted_share,
       CASE WHEN count(*) FILTER (WHERE NOT l.was_available_at_checkout) > 0
            THEN (count(*) FILTER (WHERE NOT l.was_available_at_checkout AND l.was_substituted))::DOUBLE
                 / count(*) FILTER (WHERE NOT l.was_available_at_checkout) END AS covered_share
FROM order_lines l JOIN shop_orders o USING (order_id) LEFT JOIN products p USING (product_id)
GROUP BY 1, 2, 3
"""


CATEGORY_SALES_SQL = """
SELECT date_trunc('month', o.order_placed_at::DATE)::DATE AS month, coalesce(p.category, 'unknown') AS category,
       count(DISTINCT l.order_id) AS orders, sum(l.quantity)::BIGINT AS units, sum(l.item_total) AS revenue,
       sum(l.unit_cost * l.quantity) AS cogs, avg(CASE WHEN l.was_substituted THEN 1.0 ELSE 0.0 END) AS substitution_rate
FROM order_lines l JOIN shop_orders o USING (order_id) LEFT JOIN products p USING (product_id)
WHERE o.final_status = 'delivered' GROUP BY 1, 2
"""


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and delivered value by ISO weekday (1 = Monday) and UTC hour of placement."""
    t = Tables(spark, data_dir)
    o = t.shop_orders
    out = (o.groupBy((F.weekday("order_placed_at") + 1).alias("weekday"), F.hour("order_placed_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), count_when(delivered()).alias("delivered_orders"),
                 F.coalesce(F.sum(F.when(delivered(), F.col("order_value"))), F.lit(0)).alias("delivered_value"))
            .withColumn("cancellation_rate",
                        ratio(F.col("orders") - F.col("delivered_orders"), "orders")))
    return conform(out, "weekday int, hour int, orders bigint, delivered_orders bigint, "
                        "delivered_value decimal(22,2), cancellation_rate double")


HOURLY_DEMAND_PROFILE_SQL = """
SELECT isodow(order_placed_at)::INT AS weekday, hour(order_placed_at)::INT AS hour, count(*) AS orders,
       count(*) FILTER (WHERE final_status = 'delivered') AS delivered_orders,
       coalesce(sum(order_value) FILTER (WHERE final_status = 'delivered'), 0) AS delivered_value,
       1.0 - (count(*) FILTER (WHERE final_status = 'delivered'))::DOUBLE / count(*) AS cancellation_rate
FROM shop_orders GROUP BY 1, 2
"""


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders not delivered, by final status, actor and reason (nulls are their own value),
    with share of all non-delivered orders and refunded value."""
    t = Tables(spark, data_dir)
    o = t.shop_orders.where(~delivered() | F.col("final_status").isNull())
    g = o.groupBy("final_status", "cancellation_actor", "cancellation_reason").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("refund_amount").alias("refund_value"))
    out = g.withColumn("share", ratio("orders", F.sum("orders").over(Window.partitionBy())))
    return conform(out, "final_status string, cancellation_actor string, cancellation_reason string, "
                        "orders bigint, share double, refund_value decimal(22,2)")


CANCELLATION_REASONS_SQL = """
SELECT final_status, cancellation_actor, cancellation_reason, count(*) AS orders,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share, sum(refund_amount) AS refund_value
FROM shop_orders WHERE final_status IS DISTINCT FROM 'delivered' GROUP BY 1, 2, 3
"""


def store_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store scorecard: sessions, checkouts, orders, delivered orders and value.

    The three facts are projected to a common shape and stacked, then grouped
    once by ``(store_id, day)``: one shuffle instead of two full outer joins.
    """
    t = Tables(spark, data_dir)

    def facts(df, ts, s=0, c=0, o=0):
        return df.where(F.col("store_id").isNotNull()).select(
            "store_id", utc_date(ts).alias("day"), F.lit(s).alias("s"), F.lit(c).alias("c"),
            F.lit(o).alias("o"),
            (F.when(delivered(), 1).otherwise(0) if o else F.lit(0)).alias("d"),
            (F.when(delivered(), F.col("order_value")) if o else F.lit(None).cast("decimal(12,2)")).alias("v"))

    stacked = (facts(t.app_sessions, "session_started_at", s=1)
               .unionByName(facts(t.checkouts, "checkout_started_at", c=1))
               .unionByName(facts(t.shop_orders, "order_placed_at", o=1)))
    g = stacked.groupBy("store_id", "day").agg(
        F.sum("s").alias("sessions"), F.sum("c").alias("checkouts"), F.sum("o").alias("orders"),
        F.sum("d").alias("delivered_orders"), F.coalesce(F.sum("v"), F.lit(0)).alias("delivered_value"))
    out = (g.join(t.stores.select("store_id", "store_name"), "store_id", "left")
            .withColumn("checkout_to_order", ratio("orders", "checkouts")))
    return conform(out, "store_id bigint, day date, store_name string, sessions bigint, checkouts bigint, "
                        "orders bigint, delivered_orders bigint, delivered_value decimal(22,2), "
                        "checkout_to_order double")


STORE_DAILY_PERFORMANCE_SQL = """
WITH f AS (
  SELECT store_id, session_started_at::DATE AS day, 1 AS s, 0 AS c, 0 AS o, 0 AS d, NULL::DECIMAL(12,2) AS v
  FROM app_sessions WHERE store_id IS NOT NULL
  UNION ALL SELECT store_id, checkout_started_at::DATE, 0, 1, 0, 0, NULL FROM checkouts WHERE store_id IS NOT NULL
  UNION ALL SELECT store_id, order_placed_at::DATE, 0, 0, 1, CASE WHEN final_status = 'delivered' THEN 1 ELSE 0 END,
                   CASE WHEN final_status = 'delivered' THEN order_value END
  FROM shop_orders WHERE store_id IS NOT NULL)
SELECT f.store_id, f.day, any_value(st.store_name) AS store_name, sum(s) AS sessions, sum(c) AS checkouts,
       sum(o) AS orders, sum(d) AS delivered_orders, coalesce(sum(v), 0)::DECIMAL(22,2) AS delivered_value,
       CASE WHEN sum(c) > 0 THEN sum(o)::DOUBLE / sum(c) END AS checkout_to_order
FROM f LEFT JOIN stores st USING (store_id) GROUP BY 1, 2
"""


def fulfilment_time_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly delivery minutes and on-time rate per store, against the estimate shown at checkout."""
    t = Tables(spark, data_dir)
    o = t.shop_orders.where(delivered() & F.col("delivered_at").isNotNull())
    c = t.checkouts.select("checkout_id", "estimated_delivery_minutes")
    df = (o.join(c, "checkout_id")
           .withColumn("minutes", seconds_between("delivered_at", "order_placed_at") / F.lit(60.0)))
    out = (df.groupBy("store_id", week_start("order_placed_at").alias("week"))
             .agg(F.count(F.lit(1)).alias("delivered_orders"), F.avg("minutes").alias("avg_delivery_minutes"),
                  share_when(F.col("minutes") <= F.col("estimated_delivery_minutes")).alias("on_time_rate")))
    return conform(out, "store_id bigint, week date, delivered_orders bigint, avg_delivery_minutes double, "
                        "on_time_rate double")


FULFILMENT_TIME_BY_STORE_SQL = """
WITH d AS (SELECT o.store_id, o.order_placed_at, c.estimated_delivery_minutes,
                  (epoch_us(o.delivered_at) - epoch_us(o.order_placed_at)) / 60000000.0 AS minutes
           FROM shop_orders o JOIN checkouts c USING (checkout_id)
           WHERE o.final_status = 'delivered' AND o.delivered_at IS NOT NULL)
SELECT store_id, date_trunc('week', order_placed_at::DATE)::DATE AS week, count(*) AS delivered_orders,
       avg(minutes) AS avg_delivery_minutes,
       avg(CASE WHEN minutes <= estimated_delivery_minutes THEN 1.0 ELSE 0.0 END) AS on_time_rate
FROM d GROUP BY 1, 2
"""


def delivery_eta_accuracy(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """How far delivery lands from the estimate shown at checkout, per store and hour
    of placement (UTC), for slot planning and promise tuning.

    Error = actual minutes (placed to delivered) minus the estimated minutes of the
    order's checkout; positive means late. Per (store, hour): delivered orders,
    mean error, share later than promised, share more than ten minutes late, and
    the median and 90th percentile of the error. Percentiles come from a
    fixed-size sketch (rank error at most 1 / ``accuracy``), so a store with a
    third of all orders still aggregates in bounded memory per task.
    """
    t = Tables(spark, data_dir)
    o = t.shop_orders.where(delivered() & F.col("delivered_at").isNotNull()).select(
        "checkout_id", "store_id", "order_placed_at", "delivered_at")
    c = t.checkouts.select("checkout_id", "estimated_delivery_minutes")
    err = seconds_between("delivered_at", "order_placed_at") / F.lit(60.0) - F.col("estimated_delivery_minutes")
    df = o.join(c, "checkout_id").select("store_id", F.hour("order_placed_at").alias("hour_of_day"),
                                          err.alias("error_minutes"))
    q = F.percentile_approx("error_minutes", [0.5, 0.9], accuracy)
    out = (df.groupBy("store_id", "hour_of_day")
             .agg(F.count(F.lit(1)).alias("delivered_orders"), F.avg("error_minutes").alias("avg_error_minutes"),
                  share_when(F.col("error_minutes") > 0).alias("late_share"),
                  share_when(F.col("error_minutes") > 10).alias("very_late_share"), q.alias("_q"))
             .withColumn("p50_error_minutes", F.col("_q")[0])
             .withColumn("p90_error_minutes", F.col("_q")[1]))
    return conform(out, "store_id bigint, hour_of_day int, delivered_orders bigint, avg_error_minutes double, "
                        "late_share double, very_late_share double, p50_error_minutes double, "
                        "p90_error_minutes double")



# Refund drivers in precedence order; an order counts under the first that applies.
REFUND_DRIVERS = ("unavailable_items", "substitutions", "late_delivery", "other")


def refund_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds of delivered orders per month of placement, split by what went wrong.

    Each delivered order falls under one driver, the first that applies: a line
    unavailable at checkout ('unavailable_items'), a substituted line
    ('substitutions'), delivery later than the estimate shown at checkout
    ('late_delivery'), else 'other'. Per (month, driver): delivered orders,
    orders with a refund, refund rate, refunded value and the driver's share of
    the month's refunded value. Orders without lines or without a checkout row
    carry no line or lateness flag.
    """
    t = Tables(spark, data_dir)
    flags = t.order_lines.groupBy("order_id").agg(
        F.max((~F.col("was_available_at_checkout")).cast("int")).alias("unavailable"),
        F.max(F.col("was_substituted").cast("int")).alias("substituted"))
    o = t.shop_orders.where(delivered()).select(
        "order_id", "checkout_id", "order_placed_at", "delivered_at", "refund_amount")
    c = t.checkouts.select("checkout_id", "estimated_delivery_minutes")
    minutes = seconds_between("delivered_at", "order_placed_at") / F.lit(60.0)
    late = F.coalesce(minutes > F.col("estimated_delivery_minutes"), F.lit(False))
    driver = (F.when(F.col("unavailable") == 1, F.lit(REFUND_DRIVERS[0]))
               .when(F.col("substituted") == 1, F.lit(REFUND_DRIVERS[1]))
               .when(late, F.lit(REFUND_DRIVERS[2]))
               .otherwise(F.lit(REFUND_DRIVERS[3])))
    refunded = F.col("refund_amount") > 0
    g = (o.join(flags, "order_id", "left").join(c, "checkout_id", "left")
          .groupBy(month_start("order_placed_at").alias("month"), driver.alias("driver"))
          .agg(F.count(F.lit(1)).alias("delivered_orders"), count_when(refunded).alias("refunded_orders"),
               F.sum("refund_amount").alias("refunded_value")))
    # At most four rows per month meet here, so the window is tiny.
    month_total = F.sum("refunded_value").over(Window.partitionBy("month"))
    out = (g.withColumn("refund_rate", ratio("refunded_orders", "delivered_orders"))
            .withColumn("refunded_value_share", ratio(F.col("refunded_value").cast("double"),
                                                      month_total.cast("double"))))
    return conform(out, "month date, driver string, delivered_orders bigint, refunded_orders bigint, "
                        "refund_rate double, refunded_value decimal(22,2), refunded_value_share double")


REFUND_DRIVERS_SQL = """
WITH f AS (SELECT order_id, bool_or(NOT was_available_at_checkout) AS unavailable, bool_or(was_substituted) AS substituted
           FROM order_lines GROUP BY 1),
d AS (SELECT date_trunc('month', o.order_placed_at::DATE)::DATE AS month,
             CASE WHEN f.unavailable THEN 'unavailable_items' WHEN f.substituted THEN 'substitutions'
                  WHEN coalesce((epoch_us(o.delivered_at) - epoch_us(o.order_placed_at)) / 60000000.0
                                > c.estimated_delivery_minutes, false) THEN 'late_delivery'
                  ELSE 'other' END AS driver, o.refund_amount
      FROM shop_orders o LEFT JOIN f USING (order_id) LEFT JOIN checkouts c USING (checkout_id)
      WHERE o.final_status = 'delivered'),
g AS (SELECT month, driver, count(*) AS delivered_orders, count(*) FILTER (WHERE refund_amount > 0) AS refunded_orders,
             sum(refund_amount)::DECIMAL(22,2) AS refunded_value FROM d GROUP BY 1, 2)
SELECT month, driver, delivered_orders, refunded_orders,
       CASE WHEN delivered_orders > 0 THEN refunded_orders::DOUBLE / delivered_orders END AS refund_rate,
       refunded_value,
       CASE WHEN sum(refunded_value) OVER (PARTITION BY month) <> 0
            THEN refunded_value::DOUBLE / sum(refunded_value) OVER (PARTITION BY month)::DOUBLE END
         AS refunded_value_share
FROM g
"""
