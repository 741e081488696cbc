"""Payments and checkouts: method quality, retries, provider health, attempt
numbering, processing cost and checkout outcomes.

Per-checkout facts such as "the final attempt's method" are taken with
``max_by`` / ``min_by`` over a (attempt_number, payment_attempt_id) ordering:
an aggregate that Spark computes partially on the map side, instead of a
window that would sort all attempts of a checkout in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.columns import count_when, ratio, share_when, week_start
from cartpulse.operators.sequence import ordinal_within
from cartpulse.operators.shape import conform
from cartpulse.session import job_dir
from cartpulse.sources.tables import Tables



def attempt_order():
    """Ordering of the attempts of one checkout: attempt number, then attempt id."""
    return F.struct(F.col("attempt_number"), F.col("payment_attempt_id"))


def payment_method_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment method: attempts, success rate, mean processing time, mean attempt number."""
    t = Tables(spark, data_dir)
    out = t.payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("attempts"),
        share_when(F.col("payment_status") == "success").alias("success_rate"),
        F.avg("processing_time_ms").alias("avg_processing_ms"),
        F.avg("attempt_number").alias("avg_attempt_number"))
    return conform(out, "payment_method string, attempts bigint, success_rate double, "
                        "avg_processing_ms double, avg_attempt_number double")


PAYMENT_METHOD_QUALITY_SQL = """
SELECT payment_method, count(*) AS attempts, avg(CASE WHEN payment_status = 'success' THEN 1.0 ELSE 0.0 END)
       AS success_rate, avg(processing_time_ms) AS avg_processing_ms, avg(attempt_number) AS avg_attempt_number
FROM payments GROUP BY 1
"""


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts whose first attempt failed, by its failure code: how many still
    succeeded on a retry, and their mean number of attempts."""
    t = Tables(spark, data_dir)
    per = t.payments.groupBy("checkout_id").agg(
        F.min_by(F.struct("payment_status", "failure_code"), attempt_order()).alias("first"),
        F.max(F.col("payment_status") == "success").alias("any_success"),
        F.count(F.lit(1)).alias("attempts"))
    failed_first = per.where(F.col("first.payment_status") == "failed")
    out = (failed_first.groupBy(F.col("first.failure_code").alias("failure_code"))
           .agg(F.count(F.lit(1)).alias("checkouts"), count_when(F.col("any_success")).alias("recovered"),
                F.avg("attempts").alias("avg_attempts"))
           .withColumn("recovery_rate", ratio("recovered", "checkouts")))
    return conform(out, "failure_code string, checkouts bigint, recovered bigint, recovery_rate double, "
                        "avg_attempts double")


PAYMENT_RETRY_RECOVERY_SQL = """
WITH c AS (SELECT checkout_id,
                  arg_min({'status': payment_status, 'code': failure_code},
                          (attempt_number, payment_attempt_id)) AS first,
                  bool_or(payment_status = 'success') AS any_success, count(*) AS attempts
           FROM payments GROUP BY 1),
c2 AS (SELECT *, first.status AS first_status, first.code AS first_code FROM c)
SELECT first_code AS failure_code, count(*) AS checkouts, count(*) FILTER (WHERE any_success) AS recovered,
       (count(*) FILTER (WHERE any_success))::DOUBLE / count(*) AS recovery_rate, avg(attempts) AS avg_attempts
FROM c2 WHERE first_status = 'failed' GROUP BY 1
"""


def payment_provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly provider health: attempts, failure and pending rates, mean processing
    time and the most frequent failure code (ties by code). A null provider is a group.

    Attempts are first counted per (week, provider, failure_code), then rolled up
    to (week, provider) in the same pipeline, so the top code needs no join back.
    """
    t = Tables(spark, data_dir)
    p = t.payments.withColumn("week", week_start("attempted_at"))
    failed = F.col("payment_status") == "failed"
    fine = p.groupBy("week", "payment_provider", "failure_code").agg(
        F.count(F.lit(1)).alias("n"), count_when(failed).alias("failed"),
        count_when(F.col("payment_status") == "pending").alias("pending"),
        F.sum("processing_time_ms").alias("ms"))
    top = F.min_by(F.col("failure_code"),
                   F.when((F.col("failed") > 0) & F.col("failure_code").isNotNull(),
                          F.struct((-F.col("failed")).alias("f"), F.col("failure_code").alias("c"))))
    out = (fine.groupBy("week", "payment_provider")
           .agg(F.sum("n").alias("attempts"), F.sum("failed").alias("f"), F.sum("pending").alias("pn"),
                F.sum("ms").alias("ms"), top.alias("top_failure_code"))
           .withColumn("failure_rate", ratio("f", "attempts"))
           .withColumn("pending_rate", ratio("pn", "attempts"))
           .withColumn("avg_processing_ms", ratio("ms", "attempts")))
    return conform(out, "week date, payment_provider string, attempts bigint, failure_rate double, "
                        "pending_rate double, avg_processing_ms double, top_failure_code string")


PAYMENT_PROVIDER_HEALTH_SQL = """
WITH p AS (SELECT *, date_trunc('week', attempted_at::DATE)::DATE AS week FROM payments),
codes AS (SELECT week, payment_provider, failure_code, count(*) AS n FROM p
          WHERE payment_status = 'failed' AND failure_code IS NOT NULL GROUP BY ALL),
top AS (SELECT week, payment_provider, arg_min(failure_code, (-n, failure_code)) AS top_failure_code
        FROM codes GROUP BY ALL),
g AS (SELECT week, payment_provider, count(*) AS attempts,
             avg(CASE WHEN payment_status = 'failed' THEN 1.0 ELSE 0.0 END) AS failure_rate,
             avg(CASE WHEN payment_status = 'pending' THEN 1.0 ELSE 0.0 END) AS pending_rate,
             avg(processing_time_ms) AS avg_processing_ms FROM p GROUP BY ALL)
SELECT g.*, top.top_failure_code
FROM g LEFT JOIN top ON g.week = top.week AND g.payment_provider IS NOT DISTINCT FROM top.payment_provider
"""


def payment_attempt_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber attempts per checkout by (attempted_at, payment_attempt_id) and compare
    with the recorded attempt numbers."""
    t = Tables(spark, data_dir)
    p = t.payments.select("payment_attempt_id", "checkout_id", "attempted_at", "attempt_number")
    df = (ordinal_within(p, "checkout_id", ["attempted_at", "payment_attempt_id"], "derived_number")
          .withColumn("recorded_number", F.col("attempt_number"))
          .withColumn("matches", F.col("derived_number") == F.col("recorded_number")))
    return conform(df, "payment_attempt_id bigint, checkout_id bigint, derived_number int, "
                       "recorded_number int, matches boolean")


PAYMENT_ATTEMPT_NUMBERING_SQL = """
SELECT payment_attempt_id, checkout_id,
       row_number() OVER (PARTITION BY checkout_id ORDER BY attempted_at, payment_attempt_id)::INT AS derived_number,
       attempt_number AS recorded_number,
       row_number() OVER (PARTITION BY checkout_id ORDER BY attempted_at, payment_attempt_id) = attempt_number
         AS matches
FROM payments
"""


def final_attempts(payments: DataFrame) -> DataFrame:
    """Per checkout: attempts, whether any succeeded, and the final attempt's method."""
    return payments.groupBy("checkout_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("payment_status") == "success").alias("any_success"),
        F.max_by(F.col("payment_method"), attempt_order()).alias("last_method"))


def processing_cost_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected payment processing cost from the final attempt's method (0.6 % for UPI,
    1.2 % otherwise), rounded half away from zero to the cent, against the stored cost."""
    t = Tables(spark, data_dir)
    o = t.shop_orders.select("order_id", "checkout_id", "order_value", "payment_processing_cost")
    df = o.join(final_attempts(t.payments), "checkout_id", "left")
    rate = F.when(F.col("last_method") == "UPI", F.lit(0.006).cast("decimal(4,3)")) \
            .when(F.col("last_method").isNotNull(), F.lit(0.012).cast("decimal(4,3)"))
    df = (df.withColumn("final_method", F.col("last_method"))
            .withColumn("expected_cost", F.round(F.col("order_value") * rate, 2))
            .withColumn("recorded_cost", F.col("payment_processing_cost"))
            .withColumn("cost_ok", F.abs(F.col("recorded_cost") - F.col("expected_cost")) <= F.lit(0.01)))
    return conform(df, "order_id bigint, final_method string, expected_cost decimal(12,2), "
                       "recorded_cost decimal(10,2), cost_ok boolean")


PROCESSING_COST_RECOMPUTE_SQL = """
WITH f AS (SELECT checkout_id, arg_max(payment_method, (attempt_number, payment_attempt_id)) AS m
           FROM payments GROUP BY 1),
o AS (SELECT o.order_id, f.m, round(o.order_value * CASE WHEN f.m = 'UPI' THEN 0.006
                                                       WHEN f.m IS NOT NULL THEN 0.012 END, 2)::DECIMAL(12,2) AS e,
             o.payment_processing_cost AS r
      FROM shop_orders o LEFT JOIN f USING (checkout_id))
SELECT order_id, m AS final_method, e AS expected_cost, r AS recorded_cost, abs(r - e) <= 0.01 AS cost_ok FROM o
"""


def checkout_outcome_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each checkout's outcome from its attempts (none: abandoned at fee review;
    no success: payment_failed; else order_created) and compare with the recorded one."""
    t = Tables(spark, data_dir)
    c = t.checkouts.select("checkout_id", "checkout_outcome")
    df = c.join(final_attempts(t.payments), "checkout_id", "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0))
    derived = (F.when(attempts == 0, F.lit("abandoned"))
                .when(~F.coalesce(F.col("any_success"), F.lit(False)), F.lit("payment_failed"))
                .otherwise(F.lit("order_created")))
    df = (df.withColumn("attempts", attempts).withColumn("derived_outcome", derived)
            .withColumn("derived_stage", F.when(F.col("derived_outcome") == "abandoned", F.lit("fee_review")))
            .withColumn("recorded_outcome", F.col("checkout_outcome"))
            .withColumn("matches", F.col("derived_outcome") == F.col("recorded_outcome")))
    return conform(df, "checkout_id bigint, attempts bigint, derived_outcome string, derived_stage string, "
                       "recorded_outcome string, matches boolean, last_method string")


CHECKOUT_OUTCOME_DERIVATION_SQL = """
WITH f AS (SELECT checkout_id, count(*) AS attempts, bool_or(payment_status = 'success') AS ok,
                  arg_max(payment_method, (attempt_number, payment_attempt_id)) AS last_method
           FROM payments GROUP BY 1),
d AS (SELECT c.checkout_id, coalesce(f.attempts, 0) AS attempts,
             CASE WHEN coalesce(f.attempts, 0) = 0 THEN 'abandoned' WHEN NOT coalesce(f.ok, false) THEN 'payment_failed'
                  ELSE 'order_created' END AS derived_outcome, c.checkout_outcome, f.last_method
      FROM checkouts c LEFT JOIN f USING (checkout_id))
SELECT checkout_id, attempts, derived_outcome,
       CASE WHEN derived_outcome = 'abandoned' THEN 'fee_review' END AS derived_stage,
       checkout_outcome AS recorded_outcome, derived_outcome = checkout_outcome AS matches, last_method
FROM d
"""


def payment_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts whose money and orders disagree; the open issues are also written for the finance team.

    Both tables are reduced together, so each checkout is shuffled once and neither side can be missing.
    """
    t = Tables(spark, data_dir)
    none = F.lit(0)
    paid = t.payments.filter(F.col("payment_status") == "success").select(
        "checkout_id", F.lit(1).alias("paid"), F.col("amount").alias("paid_amount"), none.alias("ordered"), none.alias("order_value"))
    ordered = t.shop_orders.select(
        "checkout_id", none.alias("paid"), none.alias("paid_amount"), F.lit(1).alias("ordered"), "order_value")
    sides = (paid.unionByName(ordered).groupBy("checkout_id").agg(
        F.sum("paid").alias("successful_attempts"), F.sum("paid_amount").alias("paid_amount"),
        F.sum("ordered").alias("orders"), F.sum("order_value").alias("order_value"))
        .withColumn("difference", F.col("paid_amount") - F.col("order_value")))
    issue = (F.when(F.col("orders") == 0, F.lit("paid_without_order"))
              .when(F.col("successful_attempts") == 0, F.lit("order_without_payment"))
              .when(F.col("successful_attempts") > 1, F.lit("paid_twice"))
              .when(F.abs("difference") > 0.01, F.lit("amount_differs")))
    out = conform(sides.withColumn("issue", issue).filter(F.col("issue").isNotNull()),
                  "checkout_id bigint, issue string, successful_attempts bigint, paid_amount decimal(22,2), orders bigint, "
                  "order_value decimal(22,2), difference decimal(23,2)")
    path = job_dir(spark, "payment-issues", data_dir)
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


PAYMENT_ORDER_RECONCILIATION_SQL = """
WITH p AS (SELECT checkout_id, count(*) AS n, sum(amount) AS v FROM payments WHERE payment_status = 'success' GROUP BY 1),
o AS (SELECT checkout_id, count(*) AS n, sum(order_value) AS v FROM shop_orders GROUP BY 1),
j AS (SELECT checkout_id, coalesce(p.n, 0) AS successful_attempts, coalesce(p.v, 0) AS paid_amount, coalesce(o.n, 0) AS orders,
             coalesce(o.v, 0) AS order_value, coalesce(p.v, 0) - coalesce(o.v, 0) AS difference
      FROM p FULL JOIN o USING (checkout_id)),
i AS (SELECT *, CASE WHEN orders = 0 THEN 'paid_without_order' WHEN successful_attempts = 0 THEN 'order_without_payment'
                     WHEN successful_attempts > 1 THEN 'paid_twice' WHEN abs(difference) > 0.01 THEN 'amount_differs' END AS issue
      FROM j)
SELECT checkout_id, issue, successful_attempts, paid_amount, orders, order_value, difference FROM i WHERE issue IS NOT NULL
"""
