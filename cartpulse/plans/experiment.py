"""Randomized experiments: assignment, exposure stamping, intent-to-treat readouts,
significance, power, sample-ratio and guardrail checks, and a bootstrap interval.

Analysis always follows assignment (intent to treat), never exposure: exposure is
not randomized. Statistics are Column expressions over a handful of aggregated
rows, so nothing is collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cartpulse.functions.columns import between_days, count_when, json_field, ratio, share_when, two_sided_p
from cartpulse.operators.outcomes import order_firsts
from cartpulse.operators.shape import conform
from cartpulse.session import job_dir
from cartpulse.sources.tables import Tables

# Standard normal quantiles used for power and confidence intervals.
Z_ALPHA_HALF_5PCT = 1.959964   # two-sided alpha 0.05
Z_POWER_80PCT = 0.841621       # power 0.80
Z_CI_95 = 1.96                 # 95% interval of a difference


def first_order_conversion(assignments: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Assignments with ``converted``: the user's first-ever order lies in
    ``[assigned_at, assigned_at + days]`` (an earlier order makes them unconverted)."""
    firsts = order_firsts(orders).select("user_id", "first_order_at")
    return (assignments.join(firsts, "user_id", "left")
            .withColumn("converted", F.coalesce(between_days("first_order_at", "assigned_at", days), F.lit(False))))


def orders_after_assignment(assignments: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """Each assignment with each order that its user placed in ``[assigned_at, assigned_at + days]``.

    Both sides meet on user and calendar day, so that the orders of one very active user spread over many tasks.
    """
    last = F.to_date(F.col("assigned_at") + F.make_interval(days=F.lit(days)))
    spread = assignments.withColumn("day", F.explode(F.sequence(F.to_date("assigned_at"), last)))
    return (spread.join(orders.withColumn("day", F.to_date("order_placed_at")), ["user_id", "day"])
                  .where(between_days("order_placed_at", "assigned_at", days)).drop("day"))


def any_order_conversion(assignments: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Assignments with ``converted``: any order placed in ``[assigned_at, assigned_at + days]``."""
    keys = assignments.select("assignment_id", "user_id", "assigned_at")
    hit = (orders_after_assignment(keys, orders.select("user_id", "order_placed_at"), days)
           .select("assignment_id").distinct().withColumn("converted", F.lit(True)))
    return (assignments.join(hit, "assignment_id", "left")
            .withColumn("converted", F.coalesce(F.col("converted"), F.lit(False))))


def _exposed() -> Column:
    return F.col("first_exposed_at").isNotNull()


def experiment_itt_readout(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Intent-to-treat readout per experiment and variant: assigned, exposed, exposure rate,
    users with any order within seven days of assignment, conversion."""
    t = Tables(spark, data_dir)
    df = any_order_conversion(t.assignments, t.shop_orders, days)
    out = (df.groupBy("experiment_id", "variant")
             .agg(F.count(F.lit(1)).alias("assigned_users"), count_when(_exposed()).alias("exposed_users"),
                  count_when(F.col("converted")).alias("converted_users"))
             .withColumn("exposure_rate", ratio("exposed_users", "assigned_users"))
             .withColumn("conversion_7d", ratio("converted_users", "assigned_users")))
    return conform(out, "experiment_id string, variant string, assigned_users bigint, exposed_users bigint, "
                        "exposure_rate double, converted_users bigint, conversion_7d double")


EXPERIMENT_ITT_READOUT_SQL = """
WITH c AS (SELECT a.*, EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = a.user_id
                               AND o.order_placed_at BETWEEN a.assigned_at AND a.assigned_at + INTERVAL 7 DAY) AS conv
           FROM assignments a)
SELECT experiment_id, variant, count(*) AS assigned_users, count(first_exposed_at) AS exposed_users,
       count(first_exposed_at)::DOUBLE / count(*) AS exposure_rate, count(*) FILTER (WHERE conv) AS converted_users,
       (count(*) FILTER (WHERE conv))::DOUBLE / count(*) AS conversion_7d
FROM c GROUP BY 1, 2
"""


def first_order_readout(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    t = Tables(spark, data_dir)
    df = first_order_conversion(t.assignments, t.shop_orders, days)
    return (df.groupBy("experiment_id", "variant")
              .agg(F.count(F.lit(1)).alias("assigned_users"), count_when(_exposed()).alias("exposed_users"),
                   count_when(F.col("converted")).alias("converted_users")))


def experiment_first_order_readout(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Published experiment table: per variant, users whose first-ever order falls within
    seven days of assignment."""
    out = (first_order_readout(spark, data_dir, days)
           .withColumn("conversion_rate", ratio("converted_users", "assigned_users"))
           .withColumn("exposure_rate", ratio("exposed_users", "assigned_users")))
    return conform(out, "experiment_id string, variant string, assigned_users bigint, exposed_users bigint, "
                        "converted_users bigint, conversion_rate double, exposure_rate double")


_FIRST_ORDER_CTE = """
f AS (SELECT user_id, min(order_placed_at) AS fo FROM shop_orders GROUP BY 1),
r AS (SELECT a.experiment_id, a.variant, count(*) AS n, count(a.first_exposed_at) AS exposed,
             count(*) FILTER (WHERE f.fo BETWEEN a.assigned_at AND a.assigned_at + INTERVAL 7 DAY) AS x
      FROM assignments a LEFT JOIN f USING (user_id) GROUP BY 1, 2)
"""

EXPERIMENT_FIRST_ORDER_READOUT_SQL = "WITH " + _FIRST_ORDER_CTE + """
SELECT experiment_id, variant, n AS assigned_users, exposed AS exposed_users, x AS converted_users,
       x::DOUBLE / n AS conversion_rate, exposed::DOUBLE / n AS exposure_rate
FROM r
"""


def _arms(readout: DataFrame) -> DataFrame:
    """One row per experiment with control (a) and treatment (b) counts side by side."""
    def pick(variant, c):
        return F.sum(F.when(F.col("variant") == variant, F.col(c)))
    return readout.groupBy("experiment_id").agg(
        pick("control", "assigned_users").alias("n_a"), pick("control", "converted_users").alias("x_a"),
        pick("treatment", "assigned_users").alias("n_b"), pick("treatment", "converted_users").alias("x_b"))


def proportion_test_columns(n_a: Column, x_a: Column, n_b: Column, x_b: Column) -> dict[str, Column]:
    """Two-proportion z-test (pooled SE) and unpooled 95% interval of ``r_b - r_a``.

    Everything is null when an arm is empty; z and p are null when the pooled
    standard error is 0.
    """
    ok = (n_a > 0) & (n_b > 0)
    na, nb = n_a.cast("double"), n_b.cast("double")
    one = F.lit(1.0)
    ra, rb = F.try_divide(x_a, na), F.try_divide(x_b, nb)
    diff = rb - ra
    pooled = F.try_divide(x_a + x_b, na + nb)
    se = F.sqrt(pooled * (one - pooled) * (F.try_divide(one, na) + F.try_divide(one, nb)))
    z = F.when(ok & (se > 0), diff / se)
    se_diff = F.sqrt(F.try_divide(ra * (one - ra), na) + F.try_divide(rb * (one - rb), nb))
    return {
        "control_rate": F.when(ok, ra), "treatment_rate": F.when(ok, rb), "diff": F.when(ok, diff),
        "z": z, "p_value": two_sided_p(z),
        "ci_low": F.when(ok, diff - F.lit(Z_CI_95) * se_diff), "ci_high": F.when(ok, diff + F.lit(Z_CI_95) * se_diff),
    }


def two_proportion_test(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Significance of treatment minus control first-order conversion per experiment:
    two-sided p-value (normal distribution function as a rational approximation) and
    95% interval."""
    arms = _arms(first_order_readout(spark, data_dir, days))
    cols = proportion_test_columns(F.col("n_a"), F.col("x_a"), F.col("n_b"), F.col("x_b"))
    out = arms.select("experiment_id", *[c.alias(k) for k, c in cols.items()])
    return conform(out, "experiment_id string, control_rate double, treatment_rate double, diff double, z double, "
                        "p_value double, ci_low double, ci_high double")


def sample_size_per_arm(spark: SparkSession, data_dir: str, delta: float = 0.01, days: int = 7) -> DataFrame:
    """Users per arm needed to detect an absolute lift of ``delta`` over the control's
    first-order conversion with 80% power at two-sided 5%."""
    arms = _arms(first_order_readout(spark, data_dir, days))
    p1 = F.try_divide(F.col("x_a"), F.col("n_a").cast("double"))
    p2 = p1 + F.lit(delta)
    z = (Z_ALPHA_HALF_5PCT + Z_POWER_80PCT) ** 2
    n = F.ceil(F.lit(z) * (p1 * (F.lit(1.0) - p1) + p2 * (F.lit(1.0) - p2)) / F.lit(delta * delta))
    out = (arms.withColumn("baseline_rate", F.when(F.col("n_a") > 0, p1))
               .withColumn("n_per_arm", F.when(F.col("n_a") > 0, n))
               .withColumn("assigned_per_arm", (F.coalesce("n_a", F.lit(0)) + F.coalesce("n_b", F.lit(0))) / 2.0)
               .withColumn("adequately_powered", F.col("assigned_per_arm") >= F.col("n_per_arm")))
    return conform(out, "experiment_id string, baseline_rate double, n_per_arm bigint, assigned_per_arm double, "
                        "adequately_powered boolean")


def assign_experiment(users: DataFrame, experiment_id: str, start: str, end: str,
                      treatment_share: float = 0.5, reason: str = "new_serviceable_user",
                      buckets: int = 10_000) -> DataFrame:
    """Assign eligible new users first seen in ``[start, end)`` to control or treatment.

    The variant is a pure function of ``(experiment_id, user_id)``: the first 8 hex
    digits of ``md5('<experiment_id>:<user_id>')`` modulo ``buckets``, below the
    control share's cut-off meaning control. Reruns, re-partitioning and newly
    added users never move an existing user.
    """
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(experiment_id), F.col("user_id").cast("string"))), 1, 8),
               16, 10).cast("bigint") % F.lit(buckets)
    cut = int(round((1.0 - treatment_share) * buckets))
    eligible = users.where(F.col("is_serviceable") & F.col("signup_completed_at").isNotNull()
                           & (F.col("first_seen_at") >= F.to_timestamp(F.lit(start)))
                           & (F.col("first_seen_at") < F.to_timestamp(F.lit(end))))
    return eligible.select(
        F.lit(experiment_id).alias("experiment_id"), "user_id",
        F.when(h < cut, F.lit("control")).otherwise(F.lit("treatment")).alias("variant"),
        F.col("first_seen_at").alias("assigned_at"), F.lit(reason).alias("eligibility_reason"))


def experiment_assignment(spark: SparkSession, data_dir: str, experiment_id: str = "fee_preview_v1",
                          start: str = "2026-07-01 00:00:00", end: str = "2026-08-01 00:00:00") -> DataFrame:
    """Assign eligible July 2026 new users to the fee-preview experiment, 50/50: write the
    assignment table and return its rows."""
    t = Tables(spark, data_dir)
    out = assign_experiment(t.app_users, experiment_id, start, end)
    write_assignments(out, job_dir(spark, "assignments", data_dir))
    return conform(out, "experiment_id string, user_id bigint, variant string, assigned_at timestamp, "
                        "eligibility_reason string")


EXPERIMENT_ASSIGNMENT_SQL = """
SELECT 'fee_preview_v1' AS experiment_id, user_id,
       CASE WHEN ('0x' || substr(md5('fee_preview_v1:' || user_id::VARCHAR), 1, 8))::BIGINT % 10000 < 5000
            THEN 'control' ELSE 'treatment' END AS variant,
       first_seen_at AS assigned_at, 'new_serviceable_user' AS eligibility_reason
FROM app_users
WHERE is_serviceable AND signup_completed_at IS NOT NULL
  AND first_seen_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND first_seen_at < TIMESTAMPTZ '2026-08-01 00:00:00+00'
"""


def write_assignments(assignments: DataFrame, path: str) -> None:
    """Write the assignment table, one folder per experiment; a rerun replaces only the
    experiments it contains (dynamic partition overwrite)."""
    (assignments.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("experiment_id").parquet(path))


def exposure_firsts(events: DataFrame) -> DataFrame:
    """Earliest exposure event per (user_id, experiment_id read from the JSON properties)."""
    ev = events.where(F.col("event_name") == "experiment_exposure")
    exp = json_field("event_properties", "experiment_id")
    return (ev.select("user_id", "event_timestamp", exp.alias("experiment_id"))
              .where(F.col("experiment_id").isNotNull())
              .groupBy("user_id", "experiment_id").agg(F.min("event_timestamp").alias("derived_exposed_at")))


def first_exposure_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp each assignment with its first exposure event and compare with the recorded time."""
    t = Tables(spark, data_dir)
    df = (t.assignments.join(exposure_firsts(t.app_events), ["user_id", "experiment_id"], "left")
          .withColumn("recorded_exposed_at", F.col("first_exposed_at"))
          .withColumn("matches", F.col("derived_exposed_at").eqNullSafe(F.col("recorded_exposed_at"))))
    return conform(df, "assignment_id bigint, derived_exposed_at timestamp, recorded_exposed_at timestamp, "
                       "matches boolean")


FIRST_EXPOSURE_STAMP_SQL = """
WITH e AS (SELECT user_id, CASE WHEN json_valid(event_properties) THEN event_properties::JSON ->> '$.experiment_id' END
                  AS experiment_id, event_timestamp
           FROM app_events WHERE event_name = 'experiment_exposure'),
f AS (SELECT user_id, experiment_id, min(event_timestamp) AS d FROM e WHERE experiment_id IS NOT NULL GROUP BY 1, 2)
SELECT a.assignment_id, f.d AS derived_exposed_at, a.first_exposed_at AS recorded_exposed_at,
       f.d IS NOT DISTINCT FROM a.first_exposed_at AS matches
FROM assignments a LEFT JOIN f USING (user_id, experiment_id)
"""


def sample_ratio_check(spark: SparkSession, data_dir: str, alpha: float = 0.001) -> DataFrame:
    """Sample-ratio mismatch: chi-square of the arm sizes against a 50/50 split."""
    t = Tables(spark, data_dir)
    g = t.assignments.groupBy("experiment_id").agg(
        count_when(F.col("variant") == "control").alias("n_control"),
        count_when(F.col("variant") == "treatment").alias("n_treatment"))
    expected = (F.col("n_control") + F.col("n_treatment")).cast("double") / 2.0
    chi = F.when(expected > 0, ((F.col("n_control") - expected) ** 2 + (F.col("n_treatment") - expected) ** 2)
                 / expected)
    out = (g.withColumn("chi_square", chi)
            .withColumn("p_value", two_sided_p(F.sqrt(F.col("chi_square"))))
            .withColumn("mismatch", F.col("p_value") < F.lit(alpha)))
    return conform(out, "experiment_id string, n_control bigint, n_treatment bigint, chi_square double, "
                        "p_value double, mismatch boolean")


def experiment_guardrails(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per experiment arm: orders placed within seven days of assignment, orders per user,
    cancellation rate, mean delivered order value and refunded share of value."""
    t = Tables(spark, data_dir)
    a = t.assignments.select("experiment_id", "variant", "user_id", "assigned_at")
    o = t.shop_orders.select("user_id", "order_placed_at", "final_status", "order_value", "refund_amount")
    win = orders_after_assignment(a, o, days)
    delivered = F.col("final_status") == "delivered"
    per = win.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("orders"), share_when(~delivered | F.col("final_status").isNull())
        .alias("cancellation_rate"),
        F.avg(F.when(delivered, F.col("order_value").cast("double"))).alias("aov_delivered"),
        F.sum("refund_amount").alias("refund"), F.sum("order_value").alias("value"))
    sizes = a.groupBy("experiment_id", "variant").agg(F.count(F.lit(1)).alias("assigned_users"))
    out = (sizes.join(per, ["experiment_id", "variant"], "left")
           .withColumn("orders", F.coalesce("orders", F.lit(0)))
           .withColumn("orders_per_user", ratio("orders", "assigned_users"))
           .withColumn("refund_value_share", ratio("refund", "value")))
    return conform(out, "experiment_id string, variant string, assigned_users bigint, orders bigint, "
                        "orders_per_user double, cancellation_rate double, aov_delivered double, "
                        "refund_value_share double")


EXPERIMENT_GUARDRAILS_SQL = """
WITH w AS (SELECT a.experiment_id, a.variant, o.* FROM assignments a JOIN shop_orders o USING (user_id)
           WHERE o.order_placed_at BETWEEN a.assigned_at AND a.assigned_at + INTERVAL 7 DAY),
p AS (SELECT experiment_id, variant, count(*) AS orders,
             avg(CASE WHEN final_status = 'delivered' THEN 0.0 ELSE 1.0 END) AS cancellation_rate,
             avg(order_value::DOUBLE) FILTER (WHERE final_status = 'delivered') AS aov_delivered,
             CASE WHEN sum(order_value) <> 0 THEN sum(refund_amount)::DOUBLE / sum(order_value)::DOUBLE END
               AS refund_value_share
      FROM w GROUP BY 1, 2),
s AS (SELECT experiment_id, variant, count(*) AS assigned_users FROM assignments GROUP BY 1, 2)
SELECT s.experiment_id, s.variant, s.assigned_users, coalesce(p.orders, 0) AS orders,
       coalesce(p.orders, 0)::DOUBLE / s.assigned_users AS orders_per_user, p.cancellation_rate, p.aov_delivered,
       p.refund_value_share
FROM s LEFT JOIN p USING (experiment_id, variant)
"""


def exposed_vs_unexposed_conversion(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per experiment arm, conversion of exposed versus never-exposed users (descriptive:
    exposure is not randomized)."""
    t = Tables(spark, data_dir)
    df = any_order_conversion(t.assignments, t.shop_orders, days)
    out = (df.groupBy("experiment_id", "variant", _exposed().alias("exposed"))
             .agg(F.count(F.lit(1)).alias("users"), count_when(F.col("converted")).alias("converted_users"))
             .withColumn("conversion_7d", ratio("converted_users", "users")))
    return conform(out, "experiment_id string, variant string, exposed boolean, users bigint, "
                        "converted_users bigint, conversion_7d double")


EXPOSED_VS_UNEXPOSED_CONVERSION_SQL = """
WITH c AS (SELECT a.*, EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = a.user_id
                               AND o.order_placed_at BETWEEN a.assigned_at AND a.assigned_at + INTERVAL 7 DAY) AS conv
           FROM assignments a)
SELECT experiment_id, variant, first_exposed_at IS NOT NULL AS exposed, count(*) AS users,
       count(*) FILTER (WHERE conv) AS converted_users, (count(*) FILTER (WHERE conv))::DOUBLE / count(*) AS conversion_7d
FROM c GROUP BY 1, 2, 3
"""


@F.arrow_udf(LongType())
def poisson(seed: pa.Array, mean: pa.Array) -> pa.Array:
    """A Poisson variable for each mean, drawn from a generator of its own seed."""
    return pa.array([int(np.random.default_rng(s & (1 << 64) - 1).poisson(m)) for s, m in zip(seed.to_pylist(), mean.to_pylist())], pa.int64())


def bootstrap_lift_interval(spark: SparkSession, data_dir: str, replicates: int = 400, seed: int = 7,
                            days: int = 7, level: float = 0.95) -> DataFrame:
    """Poisson-bootstrap interval of treatment minus control first-order conversion.

    In a replicate every assignment has a Poisson(1) weight. Only sums of weights matter, and those of n assignments
    are Poisson(n), so one number is drawn for each replicate, arm and outcome, whatever the number of users. Seeds are
    hashes of what a number stands for, so reruns agree. The normal-approximation interval is reported beside it.
    """
    t = Tables(spark, data_dir)
    df = first_order_conversion(t.assignments, t.shop_orders, days).select(
        "experiment_id", "variant", F.col("converted").cast("int").alias("c"))
    cells = df.groupBy("experiment_id", "variant", "c").agg(F.count(F.lit(1)).alias("n"))
    reps = cells.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    reps = reps.withColumn("w", poisson(F.xxhash64(F.lit(seed), "replicate", "experiment_id", "variant", "c"), F.col("n").cast("double")))
    sums = reps.groupBy("experiment_id", "replicate").agg(
        F.sum(F.when(F.col("variant") == "control", F.col("w"))).alias("wa"),
        F.sum(F.when(F.col("variant") == "control", F.col("w") * F.col("c"))).alias("ca"),
        F.sum(F.when(F.col("variant") == "treatment", F.col("w"))).alias("wb"),
        F.sum(F.when(F.col("variant") == "treatment", F.col("w") * F.col("c"))).alias("cb"))
    lifts = sums.select("experiment_id", (ratio("cb", "wb") - ratio("ca", "wa")).alias("lift"))
    lo, hi = (1.0 - level) / 2.0, 1.0 - (1.0 - level) / 2.0
    boot = lifts.groupBy("experiment_id").agg(
        F.percentile("lift", F.lit(lo)).alias("boot_ci_low"), F.percentile("lift", F.lit(hi)).alias("boot_ci_high"),
        F.stddev_samp("lift").alias("boot_se"), F.count("lift").alias("replicates"))
    arms = _arms(df.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("assigned_users"), F.sum("c").alias("converted_users")))
    cols = proportion_test_columns(F.col("n_a"), F.col("x_a"), F.col("n_b"), F.col("x_b"))
    normal = arms.select("experiment_id", cols["control_rate"].alias("control_rate"),
                         cols["treatment_rate"].alias("treatment_rate"), cols["diff"].alias("diff"),
                         cols["ci_low"].alias("normal_ci_low"), cols["ci_high"].alias("normal_ci_high"))
    out = normal.join(boot, "experiment_id", "left")
    return conform(out, "experiment_id string, control_rate double, treatment_rate double, diff double, "
                        "boot_ci_low double, boot_ci_high double, boot_se double, replicates bigint, "
                        "normal_ci_low double, normal_ci_high double")
