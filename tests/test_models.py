import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cartpulse.plans import models
from cartpulse.sources.tables import Tables, read_table


def _auc(df, score, label):
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(df.select(F.col(score).cast("double"), F.col(label).cast("double")))


def test_abandonment_scores_are_useful_and_calibrated(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    scored = models.checkout_abandonment_model(spark, data_dir)
    labels = read_table(spark, data_dir, "checkouts").select(
        "checkout_id", (F.col("checkout_outcome") == "abandoned").cast("double").alias("label"),
        "checkout_started_at")
    df = scored.join(labels, "checkout_id")
    late = labels.where(F.col("checkout_started_at") >= F.lit("2026-07-01").cast("timestamp"))
    assert scored.count() == late.count() >= 500
    assert df.agg(F.min("abandon_score"), F.max("abandon_score")).first()[0] >= 0.0
    assert _auc(df, "abandon_score", "label") >= 0.52
    mean_score, share = df.agg(F.avg("abandon_score"), F.avg("label")).first()
    assert abs(mean_score - share) <= 0.05


def test_propensity_beats_chance_on_held_out_users(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    scored = models.conversion_propensity_model(spark, data_dir)
    held = scored.where(F.col("split") == "holdout")
    assert held.count() > 500
    assert scored.count() == read_table(spark, data_dir, "app_users").count()
    assert _auc(held, "propensity", "converted_7d") >= 0.6


def test_expression_scores_match_the_fitted_model(spark):
    from pyspark.ml.functions import vector_to_array

    # Small made-up training rows, with an unseen label and a null among the scored ones.
    train = spark.createDataFrame(
        [("a", 1.0, 1.0), ("a", 2.0, 1.0), ("b", 0.5, 0.0), ("b", 3.0, 0.0), ("c", 1.5, 1.0), ("c", 0.1, 0.0),
         ("a", 0.2, 0.0), ("b", 2.5, 1.0)],
        "kind string, x double, label double")
    model = models.fit_on(models.logistic_pipeline(["kind"], ["x"]), train)
    unseen = spark.createDataFrame([("a", 1.2), ("z", 0.7), (None, 2.0)], "kind string, x double")
    ours = models.score_with(model, unseen).select("kind", "x", "score")
    theirs = model.transform(unseen).select("kind", "x", vector_to_array("probability")[1].alias("p"))
    got = {(r.kind, r.x): r.score for r in ours.collect()}
    for r in theirs.collect():
        assert abs(got[(r.kind, r.x)] - r.p) < 1e-9


def test_value_forecast_finds_the_best_customers(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    t, start = Tables(spark, data_dir), F.lit("2026-07-01").cast("timestamp")
    rows = (models.customer_value_forecast(spark, data_dir).join(models.value_between(t.shop_orders, start, 28), "user_id", "left")
            .join(t.app_sessions.filter(F.col("session_started_at") < start).groupBy("user_id").agg(F.max("session_started_at").alias("last")), "user_id", "left")
            .fillna(0.0, ["actual_value"]).collect())
    assert len(rows) == t.app_users.filter(F.col("first_seen_at") < start).count() and min(r.expected_value for r in rows) >= 0
    total = sum(r.actual_value for r in rows)

    def share(key):
        return sum(r.actual_value for r in sorted(rows, key=lambda r: (-key(r), r.user_id))[:len(rows) // 5]) / total
    ours, recent = share(lambda r: r.expected_value), share(lambda r: r.last.timestamp() if r.last else 0)
    assert ours >= 0.9 * recent
    assert abs(sum(r.expected_value for r in rows) - total) <= 0.4 * total
