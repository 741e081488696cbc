"""Root cause of the conversion drop after the fee change (2026-04-15).

Two lenses: checkouts by period and cart band (did fee-exposed carts stop
paying?) and new users by period and channel (did the channel mix shift, or
did every channel convert worse?). The mix/within split is exact: with every
channel present in both periods the two effects sum to the total change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartpulse.functions.columns import (
    FEE_CHANGE_AT, band_left, band_right, count_when, norm_label, period_label, ratio, share_when, ts_lit,
    two_sided_p, week_start,
)
from cartpulse.operators.outcomes import delivered_conversion
from cartpulse.operators.shape import conform
from cartpulse.sources.tables import Tables


def _paid(outcome: str = "checkout_outcome"):
    return F.col(outcome).isin("payment_failed", "order_created")


def _created(outcome: str = "checkout_outcome"):
    return F.col(outcome) == F.lit("order_created")


def checkout_band_localization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout-to-payment and completion rates by period and cart band (closed on the left)."""
    t = Tables(spark, data_dir)
    c = t.checkouts
    out = (c.groupBy(period_label("checkout_started_at").alias("period"), band_left("subtotal").alias("cart_band"))
            .agg(F.count(F.lit(1)).alias("checkouts"), share_when(_paid()).alias("payment_attempt_rate"),
                 share_when(_created()).alias("checkout_completion_rate")))
    return conform(out, "period string, cart_band string, checkouts bigint, payment_attempt_rate double, "
                        "checkout_completion_rate double")


_PERIOD_SQL = ("CASE WHEN {ts} < TIMESTAMPTZ '2026-04-15 00:00:00+00' THEN 'pre_change' "
               "WHEN {ts} IS NOT NULL THEN 'post_change' END")
_BAND_LEFT_SQL = ("CASE WHEN subtotal < 199 THEN '<199' WHEN subtotal < 399 THEN '199-398' "
                  "WHEN subtotal IS NOT NULL THEN '399+' END")

CHECKOUT_BAND_LOCALIZATION_SQL = f"""
SELECT {_PERIOD_SQL.format(ts='checkout_started_at')} AS period, {_BAND_LEFT_SQL} AS cart_band, count(*) AS checkouts,
       avg(CASE WHEN checkout_outcome IN ('payment_failed', 'order_created') THEN 1.0 ELSE 0.0 END)
         AS payment_attempt_rate,
       avg(CASE WHEN checkout_outcome = 'order_created' THEN 1.0 ELSE 0.0 END) AS checkout_completion_rate
FROM checkouts GROUP BY 1, 2
"""


def checkout_band_right_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published cart-band table: payment-attempt rate by period and right-closed band,
    over checkouts of known users (a semi join keeps each checkout once)."""
    t = Tables(spark, data_dir)
    c = t.checkouts.join(t.app_users.select("user_id"), "user_id", "left_semi")
    df = c.withColumn("cart_band", band_right("subtotal")).where(F.col("cart_band").isNotNull())
    out = (df.groupBy(period_label("checkout_started_at").alias("period"), "cart_band")
             .agg(F.count(F.lit(1)).alias("checkouts"), share_when(_paid()).alias("payment_attempt_rate")))
    return conform(out, "period string, cart_band string, checkouts bigint, payment_attempt_rate double")


CHECKOUT_BAND_RIGHT_CLOSED_SQL = f"""
WITH c AS (SELECT *, CASE WHEN subtotal <= -1 THEN NULL WHEN subtotal <= 199 THEN '<₹199'
                          WHEN subtotal <= 399 THEN '₹199–398' WHEN subtotal IS NOT NULL THEN '₹399+' END AS cart_band
           FROM checkouts WHERE user_id IN (SELECT user_id FROM app_users))
SELECT {_PERIOD_SQL.format(ts='checkout_started_at')} AS period, cart_band, count(*) AS checkouts,
       avg(CASE WHEN checkout_outcome IN ('payment_failed', 'order_created') THEN 1.0 ELSE 0.0 END)
         AS payment_attempt_rate
FROM c WHERE cart_band IS NOT NULL GROUP BY 1, 2
"""


def users_by_period(spark: SparkSession, data_dir: str, days: int = 7, before: str = "pre_change",
                    after: str = "post_change") -> DataFrame:
    """All users with period (by first_seen_at), normalized channel and the seven-day
    delivered first-order conversion flag."""
    t = Tables(spark, data_dir)
    users = t.app_users.select("user_id", "first_seen_at", "acquisition_channel")
    return (delivered_conversion(users, t.shop_orders, days)
            .select(period_label("first_seen_at", FEE_CHANGE_AT, before, after).alias("period"),
                    norm_label("acquisition_channel").alias("acquisition_channel"), "converted"))


def composition(users: DataFrame) -> DataFrame:
    """Per (period, channel): users, share of the period's users, conversion."""
    g = users.groupBy("period", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("users"), share_when(F.col("converted")).alias("conversion"))
    return g.withColumn("share", ratio("users", F.sum("users").over(Window.partitionBy("period"))))


def channel_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published channel table: users, share within period and seven-day delivered
    conversion per channel and period."""
    out = composition(users_by_period(spark, data_dir))
    return conform(out, "period string, acquisition_channel string, users bigint, share double, conversion double")


_CONV_CTE = f"""
f AS (SELECT user_id, min(delivered_at) FILTER (WHERE final_status = 'delivered') AS fd FROM shop_orders GROUP BY 1),
u AS (SELECT {_PERIOD_SQL.format(ts='a.first_seen_at')} AS period,
             lower(trim(a.acquisition_channel)) AS acquisition_channel,
             coalesce(f.fd BETWEEN a.first_seen_at AND a.first_seen_at + INTERVAL 7 DAY, false) AS converted
      FROM app_users a LEFT JOIN f USING (user_id))
"""

CHANNEL_COMPOSITION_SQL = f"""
WITH {_CONV_CTE}
SELECT period, acquisition_channel, count(*) AS users,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY period) AS share,
       avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) AS conversion
FROM u GROUP BY 1, 2
"""


def _side_by_side(comp: DataFrame) -> DataFrame:
    """One row per channel with pre and post share, users and conversion."""
    return comp.groupBy("acquisition_channel").agg(*[
        F.max(F.when(F.col("period") == p, F.col(c))).alias(f"{p[:3]}_{c}")
        for p in ("pre_change", "post_change") for c in ("users", "share", "conversion")])


def mix_within_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the change in conversion into a channel-mix and a within-channel effect, in points.

    mix = 100 x sum_c (s_post - s_pre) x r_pre; within = 100 x sum_c s_post x (r_post - r_pre);
    channels missing from a period contribute to neither. The residual against the
    total change is reported so that a missing channel is visible.
    """
    users = users_by_period(spark, data_dir)
    wide = _side_by_side(composition(users))
    both = F.col("pre_users").isNotNull() & F.col("pos_users").isNotNull()
    effects = wide.agg(
        (F.lit(100.0) * F.sum(F.when(both, (F.col("pos_share") - F.col("pre_share")) * F.col("pre_conversion")))
         ).alias("mix_effect_pp"),
        (F.lit(100.0) * F.sum(F.when(both, F.col("pos_share") * (F.col("pos_conversion") - F.col("pre_conversion"))))
         ).alias("within_effect_pp"))
    totals = users.agg(
        (F.lit(100.0) * (F.avg(F.when(F.col("period") == "post_change", F.col("converted").cast("double")))
                         - F.avg(F.when(F.col("period") == "pre_change", F.col("converted").cast("double"))))
         ).alias("total_change_pp"))
    # Both sides are single rows (global aggregates): the join only attaches scalars.
    out = (effects.join(totals, how="inner", on=F.lit(True))
           .withColumn("mix_effect_pp", F.coalesce("mix_effect_pp", F.lit(0.0)))
           .withColumn("within_effect_pp", F.coalesce("within_effect_pp", F.lit(0.0)))
           .withColumn("residual_pp", F.col("total_change_pp") - F.col("mix_effect_pp") - F.col("within_effect_pp")))
    return conform(out, "mix_effect_pp double, within_effect_pp double, total_change_pp double, residual_pp double")


MIX_WITHIN_DECOMPOSITION_SQL = f"""
WITH {_CONV_CTE},
c AS (SELECT period, acquisition_channel, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY period) AS s,
             avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) AS r FROM u GROUP BY 1, 2),
w AS (SELECT a.s AS s0, a.r AS r0, b.s AS s1, b.r AS r1
      FROM c a JOIN c b ON a.acquisition_channel = b.acquisition_channel
      WHERE a.period = 'pre_change' AND b.period = 'post_change'),
e AS (SELECT coalesce(100.0 * sum((s1 - s0) * r0), 0.0) AS mix_effect_pp,
             coalesce(100.0 * sum(s1 * (r1 - r0)), 0.0) AS within_effect_pp FROM w),
t AS (SELECT 100.0 * (avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) FILTER (WHERE period = 'post_change')
                    - avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) FILTER (WHERE period = 'pre_change'))
             AS total_change_pp FROM u)
SELECT mix_effect_pp, within_effect_pp, total_change_pp, total_change_pp - mix_effect_pp - within_effect_pp
       AS residual_pp
FROM e, t
"""


def _period_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    users = users_by_period(spark, data_dir)
    pre, post = F.col("period") == "pre_change", F.col("period") == "post_change"
    conv = F.col("converted").cast("double")
    return users.agg(count_when(pre).alias("pre_users"), count_when(post).alias("post_users"),
                     F.avg(F.when(pre, conv)).alias("pre_conversion_7d"),
                     F.avg(F.when(post, conv)).alias("post_conversion_7d"))


def period_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day delivered conversion before and after the fee change, absolute change in
    points and relative change."""
    out = (_period_rates(spark, data_dir)
           .withColumn("absolute_change_pp",
                       F.lit(100.0) * (F.col("post_conversion_7d") - F.col("pre_conversion_7d")))
           .withColumn("relative_conversion_change",
                       F.when(F.col("pre_conversion_7d") != 0,
                              F.col("post_conversion_7d") / F.col("pre_conversion_7d") - F.lit(1.0))))
    return conform(out, "pre_users bigint, post_users bigint, pre_conversion_7d double, post_conversion_7d double, "
                        "absolute_change_pp double, relative_conversion_change double")


PERIOD_RATE_CHANGE_SQL = f"""
WITH {_CONV_CTE},
r AS (SELECT count(*) FILTER (WHERE period = 'pre_change') AS pre_users,
             count(*) FILTER (WHERE period = 'post_change') AS post_users,
             avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) FILTER (WHERE period = 'pre_change') AS pre_c,
             avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) FILTER (WHERE period = 'post_change') AS post_c FROM u)
SELECT pre_users, post_users, pre_c AS pre_conversion_7d, post_c AS post_conversion_7d,
       100.0 * (post_c - pre_c) AS absolute_change_pp,
       CASE WHEN pre_c <> 0 THEN post_c / pre_c - 1.0 END AS relative_conversion_change
FROM r
"""


def recovered_users_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted users the post-change cohort would gain at the pre-change rate."""
    out = (_period_rates(spark, data_dir)
           .withColumn("rate_gap", F.col("pre_conversion_7d") - F.col("post_conversion_7d"))
           .withColumn("users_recovered", F.col("post_users") * F.col("rate_gap")))
    return conform(out, "post_users bigint, rate_gap double, users_recovered double")


RECOVERED_USERS_IMPACT_SQL = f"""
WITH {_CONV_CTE},
r AS (SELECT count(*) FILTER (WHERE period = 'post_change') AS post_users,
             avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) FILTER (WHERE period = 'pre_change') AS pre_c,
             avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) FILTER (WHERE period = 'post_change') AS post_c FROM u)
SELECT post_users, pre_c - post_c AS rate_gap, post_users * (pre_c - post_c) AS users_recovered FROM r
"""


def channel_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per channel: pre and post share and conversion side by side, with changes."""
    users = users_by_period(spark, data_dir, before="pre", after="post")
    g = users.groupBy("period", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("users"), share_when(F.col("converted")).alias("conversion"))
    g = g.withColumn("share", ratio("users", F.sum("users").over(Window.partitionBy("period"))))
    wide = g.groupBy("acquisition_channel").agg(*[
        F.max(F.when(F.col("period") == p, F.col(c))).alias(f"{p}_{c}")
        for p in ("pre", "post") for c in ("users", "share", "conversion")])
    totals = users.agg(count_when(F.col("period") == "pre").alias("n_pre"),
                       count_when(F.col("period") == "post").alias("n_post"))
    # ``totals`` is one row (a global aggregate) attached to each channel row.
    out = (wide.join(totals, how="inner", on=F.lit(True))
           .withColumn("pre_users", F.coalesce("pre_users", F.lit(0)))
           .withColumn("post_users", F.coalesce("post_users", F.lit(0)))
           .withColumn("pre_share", ratio("pre_users", "n_pre"))
           .withColumn("post_share", ratio("post_users", "n_post"))
           .withColumn("share_change", F.col("post_share") - F.col("pre_share"))
           .withColumn("conversion_change", F.col("post_conversion") - F.col("pre_conversion")))
    return conform(out, "acquisition_channel string, pre_users bigint, post_users bigint, pre_share double, "
                        "post_share double, pre_conversion double, post_conversion double, share_change double, "
                        "conversion_change double")


CHANNEL_PERIOD_COMPARISON_SQL = f"""
WITH {_CONV_CTE},
n AS (SELECT count(*) FILTER (WHERE period = 'pre_change') AS n_pre,
             count(*) FILTER (WHERE period = 'post_change') AS n_post FROM u),
c AS (SELECT acquisition_channel,
             count(*) FILTER (WHERE period = 'pre_change') AS pre_users,
             count(*) FILTER (WHERE period = 'post_change') AS post_users,
             avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) FILTER (WHERE period = 'pre_change') AS pre_conversion,
             avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) FILTER (WHERE period = 'post_change') AS post_conversion
      FROM u GROUP BY 1)
SELECT acquisition_channel, pre_users, post_users,
       CASE WHEN n_pre > 0 THEN pre_users::DOUBLE / n_pre END AS pre_share,
       CASE WHEN n_post > 0 THEN post_users::DOUBLE / n_post END AS post_share,
       pre_conversion, post_conversion,
       CASE WHEN n_post > 0 THEN post_users::DOUBLE / n_post END
         - CASE WHEN n_pre > 0 THEN pre_users::DOUBLE / n_pre END AS share_change,
       post_conversion - pre_conversion AS conversion_change
FROM c, n
"""


def checkout_health_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly attempt, success and completion rates per cart band and acquisition channel."""
    t = Tables(spark, data_dir)
    users = t.app_users.select("user_id", norm_label("acquisition_channel").alias("acquisition_channel"))
    c = t.checkouts.join(users, "user_id", "left")
    paid, created = _paid(), _created()
    out = (c.groupBy(week_start("checkout_started_at").alias("week"), band_left("subtotal").alias("cart_band"),
                     "acquisition_channel")
            .agg(F.count(F.lit(1)).alias("checkouts"), count_when(paid).alias("paid"),
                 count_when(created).alias("created"))
            .withColumn("payment_attempt_rate", ratio("paid", "checkouts"))
            .withColumn("payment_success_rate", ratio("created", "paid"))
            .withColumn("completion_rate", ratio("created", "checkouts")))
    return conform(out, "week date, cart_band string, acquisition_channel string, checkouts bigint, "
                        "payment_attempt_rate double, payment_success_rate double, completion_rate double")


CHECKOUT_HEALTH_WEEKLY_SQL = f"""
WITH c AS (SELECT c.*, lower(trim(a.acquisition_channel)) AS ch FROM checkouts c LEFT JOIN app_users a USING (user_id))
SELECT date_trunc('week', checkout_started_at::DATE)::DATE AS week, {_BAND_LEFT_SQL} AS cart_band,
       ch AS acquisition_channel, count(*) AS checkouts,
       (count(*) FILTER (WHERE checkout_outcome IN ('payment_failed', 'order_created')))::DOUBLE / count(*)
         AS payment_attempt_rate,
       CASE WHEN count(*) FILTER (WHERE checkout_outcome IN ('payment_failed', 'order_created')) > 0
            THEN (count(*) FILTER (WHERE checkout_outcome = 'order_created'))::DOUBLE
                 / count(*) FILTER (WHERE checkout_outcome IN ('payment_failed', 'order_created')) END
         AS payment_success_rate,
       (count(*) FILTER (WHERE checkout_outcome = 'order_created'))::DOUBLE / count(*) AS completion_rate
FROM c GROUP BY 1, 2, 3
"""


def abandonment_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where abandoned checkouts stop, by period and cart band, with each stage's share."""
    t = Tables(spark, data_dir)
    c = t.checkouts.where(F.col("checkout_outcome") == "abandoned")
    g = (c.groupBy(period_label("checkout_started_at").alias("period"), band_left("subtotal").alias("cart_band"),
                   "abandonment_stage")
          .agg(F.count(F.lit(1)).alias("abandoned")))
    out = g.withColumn("share", ratio("abandoned", F.sum("abandoned").over(
        Window.partitionBy("period", "cart_band"))))
    return conform(out, "period string, cart_band string, abandonment_stage string, abandoned bigint, share double")


ABANDONMENT_BY_STAGE_SQL = f"""
WITH g AS (SELECT {_PERIOD_SQL.format(ts='checkout_started_at')} AS period, {_BAND_LEFT_SQL} AS cart_band,
                  abandonment_stage, count(*) AS abandoned
           FROM checkouts WHERE checkout_outcome = 'abandoned' GROUP BY 1, 2, 3)
SELECT period, cart_band, abandonment_stage, abandoned,
       abandoned::DOUBLE / sum(abandoned) OVER (PARTITION BY period, cart_band) AS share
FROM g
"""


def fee_schedule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute delivery fee (25 below a 199 subtotal), handling fee (5, or 19 from the fee
    change, below 399) and payable total, and flag checkouts that disagree."""
    t = Tables(spark, data_dir)
    c = t.checkouts
    sub = F.col("subtotal")
    zero = F.lit(0).cast("decimal(10,2)")
    delivery = F.when(sub < 199, F.lit(25).cast("decimal(10,2)")).otherwise(zero)
    handling = (F.when(sub >= 399, zero)
                 .when(F.col("checkout_started_at") < ts_lit(FEE_CHANGE_AT), F.lit(5).cast("decimal(10,2)"))
                 .otherwise(F.lit(19).cast("decimal(10,2)")))
    df = (c.withColumn("expected_delivery_fee", delivery).withColumn("expected_handling_fee", handling)
           .withColumn("expected_total", F.greatest(F.lit(0).cast("decimal(14,2)"),
                       sub + F.col("expected_delivery_fee") + F.col("expected_handling_fee")
                       - F.col("discount_amount")))
           .withColumn("fee_ok", (F.col("expected_delivery_fee") == F.col("delivery_fee"))
                       & (F.col("expected_handling_fee") == F.col("handling_fee")))
           .withColumn("total_ok", F.abs(F.col("total_payable") - F.col("expected_total")) <= F.lit(0.01)))
    return conform(df, "checkout_id bigint, expected_delivery_fee decimal(10,2), expected_handling_fee decimal(10,2), "
                       "expected_total decimal(14,2), fee_ok boolean, total_ok boolean")


FEE_SCHEDULE_CHECK_SQL = """
WITH e AS (SELECT checkout_id, delivery_fee, handling_fee, total_payable, discount_amount, subtotal,
                  CASE WHEN subtotal < 199 THEN 25.00 ELSE 0.00 END::DECIMAL(10,2) AS d,
                  CASE WHEN subtotal >= 399 THEN 0.00
                       WHEN checkout_started_at < TIMESTAMPTZ '2026-04-15 00:00:00+00' THEN 5.00
                       ELSE 19.00 END::DECIMAL(10,2) AS h
           FROM checkouts)
SELECT checkout_id, d AS expected_delivery_fee, h AS expected_handling_fee,
       greatest(0, subtotal + d + h - discount_amount)::DECIMAL(14,2) AS expected_total,
       d = delivery_fee AND h = handling_fee AS fee_ok,
       abs(total_payable - greatest(0, subtotal + d + h - discount_amount)) <= 0.01 AS total_ok
FROM e
"""


SEGMENT_ATTRIBUTES = ["acquisition_channel", "initial_platform", "initial_city", "device_tier"]


def conversion_drop_segments(spark: SparkSession, data_dir: str, min_users: int = 50) -> DataFrame:
    """Change of seven-day conversion after the fee rise in every segment of channel, platform, city and device tier.

    With so many segments some seem to change by chance, so ``adjusted_p`` bounds the share of such chance finds
    (Benjamini-Hochberg). Users are counted per full combination before these are rolled up to segments.
    """
    t = Tables(spark, data_dir)
    users = delivered_conversion(t.app_users, t.shop_orders).withColumns(
        {c: F.coalesce(norm_label(c), F.lit("unknown")) for c in SEGMENT_ATTRIBUTES})
    post = F.coalesce(F.col("first_seen_at") >= ts_lit(FEE_CHANGE_AT), F.lit(True))
    sums = {"pre_users": ~post, "post_users": post, "pre_converted": ~post & F.col("converted"), "post_converted": post & F.col("converted")}
    cells = users.groupBy(*SEGMENT_ATTRIBUTES).agg(*[count_when(c).alias(n) for n, c in sums.items()])
    segments = (cells.cube(*SEGMENT_ATTRIBUTES).agg(*[F.sum(n).alias(n) for n in sums])
                     .filter((F.col("pre_users") + F.col("post_users") >= min_users) & (F.col("pre_users") > 0) & (F.col("post_users") > 0))
                     .withColumns({f"{p}_conversion": ratio(f"{p}_converted", f"{p}_users") for p in ("pre", "post")})
                     .withColumn("change", F.col("post_conversion") - F.col("pre_conversion"))
                     .withColumn("p", ratio(F.col("pre_converted") + F.col("post_converted"), F.col("pre_users") + F.col("post_users"))))
    error = F.sqrt(F.col("p") * (1 - F.col("p")) * (1 / F.col("pre_users") + 1 / F.col("post_users")))
    tested = segments.withColumn("p_value", F.when(F.col("p").isin(0.0, 1.0), F.lit(1.0)).otherwise(two_sided_p(F.col("change") / error)))
    # One window over all segments: their number depends on the labels in use, not on the users.
    rising = Window.orderBy("p_value")
    limit = F.col("p_value") * F.count(F.lit(1)).over(Window.partitionBy()) / F.count(F.lit(1)).over(rising)
    out = tested.withColumn("limit", limit).withColumn(
        "adjusted_p", F.min("limit").over(rising.rangeBetween(Window.currentRow, Window.unboundedFollowing)))
    return conform(out, "acquisition_channel string, initial_platform string, initial_city string, device_tier string, "
                        "pre_users bigint, post_users bigint, pre_conversion double, post_conversion double, change double, "
                        "p_value double, adjusted_p double")


# The segments and their rates; the p-values need the normal distribution, which SQL lacks.
CONVERSION_DROP_RATES_SQL = f"""
WITH f AS (SELECT user_id, min(delivered_at) AS first_at FROM shop_orders WHERE final_status = 'delivered' GROUP BY 1),
u AS (SELECT {", ".join(f"coalesce(lower(trim({c})), 'unknown') AS {c}" for c in SEGMENT_ATTRIBUTES)},
             first_seen_at < TIMESTAMPTZ '{FEE_CHANGE_AT}+00' AS pre,
             coalesce(first_at BETWEEN first_seen_at AND first_seen_at + INTERVAL 7 DAY, false)::INT AS converted
      FROM app_users LEFT JOIN f USING (user_id))
SELECT {", ".join(SEGMENT_ATTRIBUTES)}, count(*) FILTER (WHERE pre) AS pre_users, count(*) FILTER (WHERE NOT pre) AS post_users,
       avg(converted) FILTER (WHERE pre) AS pre_conversion, avg(converted) FILTER (WHERE NOT pre) AS post_conversion
FROM u GROUP BY CUBE ({", ".join(SEGMENT_ATTRIBUTES)})
HAVING count(*) >= 50 AND count(*) FILTER (WHERE pre) > 0 AND count(*) FILTER (WHERE NOT pre) > 0
"""


def fee_waiver_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far completion must rise for a handling-fee waiver on first orders below 399 to pay for itself.

    Waiving costs the fee on every delivered order, so completion times (margin - fee) must reach today's completion times margin.
    """
    t = Tables(spark, data_dir)
    started = F.col("checkout_started_at")
    first = t.shop_orders.groupBy("user_id").agg(F.min("order_placed_at").alias("first_order_at"))
    new = (t.checkouts.filter(F.col("subtotal") < 399).select("checkout_id", "user_id", "checkout_started_at", band_left("subtotal").alias("cart_band"))
            .join(first, "user_id", "left").filter(F.col("first_order_at").isNull() | (F.col("first_order_at") >= started)))
    costs = t.order_lines.groupBy("order_id").agg(F.sum(F.col("unit_cost") * F.col("quantity")).alias("goods"))
    margin = (F.col("order_value") - F.col("refund_amount") - F.col("fulfillment_cost") - F.col("payment_processing_cost")
              - F.coalesce("goods", F.lit(0)))
    delivered = (t.shop_orders.filter(F.col("final_status") == "delivered").join(costs, "order_id", "left")
                  .select("checkout_id", F.col("handling_fee").cast("double").alias("fee"), margin.cast("double").alias("margin"),
                          F.lit(1.0).alias("delivered")))
    post = started >= ts_lit(FEE_CHANGE_AT)
    rate = F.coalesce("delivered", F.lit(0.0))
    out = new.join(delivered, "checkout_id", "left").groupBy("cart_band").agg(
        count_when(~post).alias("pre_checkouts"), count_when(post).alias("post_checkouts"),
        F.avg(F.when(~post, rate)).alias("pre_completion"), F.avg(F.when(post, rate)).alias("post_completion"),
        F.avg(F.when(post, F.col("fee"))).alias("fee"), F.avg(F.when(post, F.col("margin"))).alias("margin"))
    needed = F.when(F.col("margin") > F.col("fee"), F.col("post_completion") * F.col("margin") / (F.col("margin") - F.col("fee")))
    out = out.withColumn("break_even_completion", needed).withColumn("pays_back", F.col("pre_completion") >= F.col("break_even_completion"))
    return conform(out, "cart_band string, pre_checkouts bigint, post_checkouts bigint, pre_completion double, post_completion double, "
                        "fee double, margin double, break_even_completion double, pays_back boolean")


FEE_WAIVER_BREAK_EVEN_SQL = f"""
WITH c AS (SELECT *, CASE WHEN subtotal < 199 THEN '<199' ELSE '199-398' END AS cart_band,
                  checkout_started_at >= TIMESTAMPTZ '{FEE_CHANGE_AT}+00' AS post
           FROM checkouts k WHERE subtotal < 399 AND NOT EXISTS (
               SELECT 1 FROM shop_orders o WHERE o.user_id = k.user_id AND o.order_placed_at < k.checkout_started_at)),
g AS (SELECT order_id, sum(unit_cost * quantity) AS goods FROM order_lines GROUP BY 1),
d AS (SELECT checkout_id, o.handling_fee AS fee, order_value - refund_amount - fulfillment_cost - payment_processing_cost - coalesce(goods, 0) AS margin
      FROM shop_orders o LEFT JOIN g USING (order_id) WHERE final_status = 'delivered'),
r AS (SELECT cart_band, count(*) FILTER (WHERE NOT post) AS pre_checkouts, count(*) FILTER (WHERE post) AS post_checkouts,
             avg((d.checkout_id IS NOT NULL)::INT) FILTER (WHERE NOT post) AS pre_completion,
             avg((d.checkout_id IS NOT NULL)::INT) FILTER (WHERE post) AS post_completion,
             avg(fee) FILTER (WHERE post) AS fee, avg(margin) FILTER (WHERE post) AS margin
      FROM c LEFT JOIN d ON d.checkout_id = c.checkout_id GROUP BY 1),
b AS (SELECT *, CASE WHEN margin > fee THEN post_completion * margin / (margin - fee) END AS break_even_completion FROM r)
SELECT *, pre_completion >= break_even_completion AS pays_back FROM b
"""
