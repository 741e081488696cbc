"""Predictive models trained with Spark ML: checkout abandonment and new-user conversion.

Features are built with DataFrame expressions, then a Spark ML pipeline
(indexers, one-hot encoders, assembler, logistic regression) is fitted with
distributed gradient aggregation; nothing is collected to the driver apart
from the model coefficients. Training and scoring rows are split by time, so
a model never sees the period it is judged on.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.columns import FEE_CHANGE_AT, band_left, between_days, norm_label, plus_days, ts_lit
from cartpulse.operators.outcomes import order_firsts
from cartpulse.operators.shape import conform
from cartpulse.sources.tables import Tables


def logistic_pipeline(categorical: list[str], numeric: list[str], label: str = "label",
                      reg: float = 0.01) -> Pipeline:
    """Index and one-hot the categorical columns, assemble with the numeric ones, fit a
    regularized logistic regression."""
    # One multi-column indexer: a single pass over the training rows for all labels.
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features",
                          handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                            maxIter=100, standardization=True)
    return Pipeline(stages=[idx, enc, asm, lr])


def fit_on(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit ``pipeline`` with the training rows persisted for the duration of the fit: the
    indexer pass and every optimizer iteration then read the materialized rows instead of
    re-running the joins behind them. Lost blocks are recomputed from lineage."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def score_with(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the positive-class probability, to ``df``.

    The feature stages of the fitted pipeline build the feature vector; the logistic
    function is then applied as a column expression over the fitted coefficients
    (one per feature, so bounded by the one-hot widths). Scoring stays in generated
    code, and no fitted estimator, with its training summary, travels to the tasks.
    """
    *prep, lr = model.stages
    feats = PipelineModel(prep).transform(df)
    weights = F.array(*[F.lit(float(w)) for w in lr.coefficients.toArray()])
    margin = F.aggregate(F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w),
                         F.lit(float(lr.intercept)), lambda acc, v: acc + v)
    return feats.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


# ------------------------------------------------------------------------ checkout abandonment

ABANDON_CATEGORICAL = ["cart_band", "platform", "device_tier", "channel", "hour_of_day", "day_of_week"]
ABANDON_NUMERIC = ["log_subtotal", "item_count", "delivery_fee_d", "handling_fee_d", "discount_d",
                   "total_payable_d", "eta_minutes", "post_change", "fee_exposed", "serviceable",
                   "acquisition_cost_d", "tenure_days"]


def checkout_features(checkouts: DataFrame, users: DataFrame) -> DataFrame:
    """Cart, fee, time and user features of each checkout (no outcome columns)."""
    u = users.select("user_id", norm_label("initial_platform").alias("platform"),
                     F.coalesce(norm_label("device_tier"), F.lit("unknown")).alias("device_tier"),
                     norm_label("acquisition_channel").alias("channel"), "is_serviceable", "acquisition_cost",
                     "first_seen_at")
    df = checkouts.join(u, "user_id", "left")
    post = F.col("checkout_started_at") >= ts_lit(FEE_CHANGE_AT)
    return df.select(
        "checkout_id", "checkout_started_at",
        F.coalesce(band_left("subtotal"), F.lit("unknown")).alias("cart_band"),
        F.coalesce("platform", F.lit("unknown")).alias("platform"),
        F.coalesce("device_tier", F.lit("unknown")).alias("device_tier"),
        F.coalesce("channel", F.lit("unknown")).alias("channel"),
        F.hour("checkout_started_at").cast("string").alias("hour_of_day"),
        F.weekday("checkout_started_at").cast("string").alias("day_of_week"),
        F.log1p(F.greatest(F.col("subtotal").cast("double"), F.lit(0.0))).alias("log_subtotal"),
        F.col("item_count").cast("double").alias("item_count"),
        F.col("delivery_fee").cast("double").alias("delivery_fee_d"),
        F.col("handling_fee").cast("double").alias("handling_fee_d"),
        F.col("discount_amount").cast("double").alias("discount_d"),
        F.col("total_payable").cast("double").alias("total_payable_d"),
        F.col("estimated_delivery_minutes").cast("double").alias("eta_minutes"),
        post.cast("double").alias("post_change"),
        (post & (F.col("handling_fee") > 0)).cast("double").alias("fee_exposed"),
        F.col("is_serviceable").cast("double").alias("serviceable"),
        F.col("acquisition_cost").cast("double").alias("acquisition_cost_d"),
        ((F.unix_seconds("checkout_started_at") - F.unix_seconds("first_seen_at")) / 86400.0).alias("tenure_days"))


def checkout_abandonment_model(spark: SparkSession, data_dir: str, split_at: str = "2026-07-01 00:00:00"
                               ) -> DataFrame:
    """Probability that a checkout is abandoned, learned on checkouts started before
    ``split_at`` and scored for every checkout started from then on."""
    t = Tables(spark, data_dir)
    feats = checkout_features(t.checkouts, t.app_users)
    labels = t.checkouts.select("checkout_id", (F.col("checkout_outcome") == "abandoned").cast("double")
                                .alias("label"))
    cut = ts_lit(split_at)
    train = feats.where(F.col("checkout_started_at") < cut).join(labels, "checkout_id")
    model = fit_on(logistic_pipeline(ABANDON_CATEGORICAL, ABANDON_NUMERIC), train)
    scored = score_with(model, feats.where(F.col("checkout_started_at") >= cut))
    return conform(scored.withColumnRenamed("score", "abandon_score"), "checkout_id bigint, abandon_score double")


# ------------------------------------------------------------------------ new-user conversion

# Behavioural events counted in a new user's first day.
FIRST_DAY_EVENTS = [
    "app_open", "home_view", "serviceability_checked", "signup_started", "search_submitted",
    "search_results_viewed", "zero_results_seen", "category_viewed", "product_viewed", "add_to_cart",
    "cart_viewed", "checkout_started", "fee_breakdown_viewed", "payment_attempted", "payment_failed",
    "payment_succeeded", "order_placed", "experiment_exposure",
]
PROPENSITY_CATEGORICAL = ["platform", "device_tier", "channel", "city"]


def first_day_features(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per user: counts of each event name in the 24 hours after first open (distinct events),
    plus acquisition attributes."""
    u = users.select("user_id", "first_seen_at")
    ev = (events.select("event_id", "user_id", "event_name", "event_timestamp").dropDuplicates(["event_id"])
          .join(u, "user_id")
          .where((F.col("event_timestamp") >= F.col("first_seen_at"))
                 & (F.col("event_timestamp") < plus_days("first_seen_at", 1))))
    counts = ev.groupBy("user_id").agg(*[
        F.count(F.when(F.col("event_name") == n, 1)).cast("double").alias(f"n_{n}") for n in FIRST_DAY_EVENTS])
    attrs = users.select(
        "user_id", "first_seen_at",
        F.coalesce(norm_label("initial_platform"), F.lit("unknown")).alias("platform"),
        F.coalesce(norm_label("device_tier"), F.lit("unknown")).alias("device_tier"),
        F.coalesce(norm_label("acquisition_channel"), F.lit("unknown")).alias("channel"),
        F.coalesce(norm_label("initial_city"), F.lit("unknown")).alias("city"),
        F.col("is_serviceable").cast("double").alias("serviceable"),
        F.col("signup_completed_at").isNotNull().cast("double").alias("signed_up"),
        F.col("acquisition_cost").cast("double").alias("acquisition_cost_d"))
    out = attrs.join(counts, "user_id", "left")
    return out.fillna(0.0, subset=[f"n_{n}" for n in FIRST_DAY_EVENTS])


def conversion_propensity_model(spark: SparkSession, data_dir: str, holdout_from: str = "2026-06-01 00:00:00",
                                days: int = 7) -> DataFrame:
    """Propensity of a new user to have a delivered first order within seven days, from
    their first day of activity. Users first seen before ``holdout_from`` train the
    model; every user is scored, with the split and the observed outcome alongside
    so that held-out quality can be measured."""
    t = Tables(spark, data_dir)
    users = t.app_users
    feats = first_day_features(users, t.app_events)
    firsts = order_firsts(t.shop_orders).select("user_id", "first_delivered_at")
    labelled = (feats.join(firsts, "user_id", "left")
                .withColumn("label", F.coalesce(between_days("first_delivered_at", "first_seen_at", days),
                                                F.lit(False)).cast("double"))
                .withColumn("split", F.when(F.col("first_seen_at") < ts_lit(holdout_from), F.lit("train"))
                            .otherwise(F.lit("holdout"))))
    numeric = ["serviceable", "signed_up", "acquisition_cost_d"] + [f"n_{n}" for n in FIRST_DAY_EVENTS]
    model = fit_on(logistic_pipeline(PROPENSITY_CATEGORICAL, numeric), labelled.where(F.col("split") == "train"))
    scored = score_with(model, labelled)
    out = scored.select("user_id", "split", F.col("score").alias("propensity"),
                        (F.col("label") > 0).alias("converted_7d"))
    return conform(out, "user_id bigint, split string, propensity double, converted_7d boolean")


# ------------------------------------------------------------------------ customer value

VALUE_FEATURES = ["recency", "recency_squared", "new_user", "sessions_28d", "sessions_7d", "orders_28d", "orders_84d", "value_28d", "value_84d"]


def value_features(t: Tables, at: str) -> DataFrame:
    """Every user first seen before ``at``, with features from sessions started and orders placed before then."""
    now = ts_lit(at)

    def within(time: str, days: int) -> Column:
        return F.col(time) >= plus_days(now, -days)

    sessions = t.app_sessions.filter(F.col("session_started_at") < now).groupBy("user_id").agg(
        F.max("session_started_at").alias("last_session_at"),
        *[F.count(F.when(within("session_started_at", d), 1)).alias(f"sessions_{d}d") for d in (7, 28)])
    orders = t.shop_orders.filter(F.col("order_placed_at") < now).groupBy("user_id").agg(
        *[F.count(F.when(within("order_placed_at", d), 1)).alias(f"orders_{d}d") for d in (28, 84)],
        *[F.sum(F.when(within("order_placed_at", d), F.col("order_value"))).cast("double").alias(f"value_{d}d") for d in (28, 84)])
    users = t.app_users.filter(F.col("first_seen_at") < now).select("user_id", "first_seen_at")
    # Weeks since the last session count less and less; who never had one is as good as gone.
    recency = F.coalesce(F.exp(-(F.unix_seconds(now) - F.unix_seconds("last_session_at")) / (14 * 86400.0)), F.lit(0.0))
    out = (users.join(sessions, "user_id", "left").join(orders, "user_id", "left").withColumn("recency", recency)
                .withColumn("recency_squared", F.col("recency") * F.col("recency"))
                .withColumn("new_user", within("first_seen_at", 28).cast("double")))
    counts = VALUE_FEATURES[3:]
    return out.select("user_id", *VALUE_FEATURES[:3], *[F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in counts])


def value_between(orders: DataFrame, start: Column, days: int) -> DataFrame:
    """Delivered value per user of the orders placed in ``[start, start + days)``."""
    placed = F.col("order_placed_at")
    return (orders.filter((F.col("final_status") == "delivered") & (placed >= start) & (placed < plus_days(start, days)))
                  .groupBy("user_id").agg(F.sum("order_value").cast("double").alias("actual_value")))


def customer_value_forecast(spark: SparkSession, data_dir: str, at: str = "2026-07-01 00:00:00", days: int = 28) -> DataFrame:
    """Expected spending of every user in the ``days`` from ``at`` on, learned from what users spent in the same span just before."""
    t = Tables(spark, data_dir)
    earlier = str(datetime.fromisoformat(at) - timedelta(days=days))
    seen = value_features(t, earlier).join(value_between(t.shop_orders, ts_lit(earlier), days), "user_id", "left").fillna(0.0, ["actual_value"])
    regression = LinearRegression(labelCol="actual_value", regParam=0.1, elasticNetParam=0.0)
    model = fit_on(Pipeline(stages=[VectorAssembler(inputCols=VALUE_FEATURES, outputCol="features"), regression]), seen).stages[-1]
    value = sum((F.col(c) * float(w) for c, w in zip(VALUE_FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return conform(value_features(t, at).withColumn("expected_value", F.greatest(value, F.lit(0.0))), "user_id bigint, expected_value double")
