"""The product review job: six result tables and the scalar metric set.

Result tables (small: one row per week, stage, channel, band, day or arm) are
written as header CSV for spreadsheets and dashboards; the metric set is
written as JSON and returned in long form ``(metric, scope, value)``, where
``scope`` names the experiment for experiment metrics. Values are unrounded;
rounding is left to presentation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartpulse.functions.columns import RIGHT_CLOSED_CART_BANDS, ratio
from cartpulse.plans import acquisition, experiment, funnel, monetization, retention, rootcause
from cartpulse.operators.shape import conform
from cartpulse.session import job_dir
from cartpulse.sources.tables import Tables

BAND_ORDER = f"array_position(array{RIGHT_CLOSED_CART_BANDS}, cart_band)"

# Result tables of the review: the report that produces each, and the order of its rows as SQL expressions.
RESULT_TABLES = {
    "weekly_conversion": (acquisition.weekly_cohort_conversion, ["acquisition_week"]),
    "funnel_summary": (funnel.funnel_unordered, ["stage_no"]),
    "channel_decomposition": (rootcause.channel_composition, ["period = 'post_change'", "acquisition_channel"]),
    "checkout_cart_band": (rootcause.checkout_band_right_closed, ["period = 'post_change'", BAND_ORDER]),
    "retention_summary": (retention.overall_retention, ["length(day)", "day"]),
    "experiment_summary": (experiment.experiment_first_order_readout, ["experiment_id", "variant"]),
}


def write_result_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, StructType]:
    """Write each result table (small: a row per week, stage, band, day or arm) as one sorted CSV; return their types."""
    types = {}
    for name, (job, order) in RESULT_TABLES.items():
        table = job(spark, data_dir)
        table.coalesce(1).sortWithinPartitions(*map(F.expr, order)).write.mode("overwrite").option("header", "true").csv(f"{out_dir}/{name}")
        types[name] = table.schema
    return types


def _long(df: DataFrame, metrics: list[str], scope: str | None = None) -> DataFrame:
    """Unpivot named numeric columns of a small frame to (metric, scope, value) rows."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    scope_col = F.col(scope).cast("string") if scope else F.lit(None).cast("string")
    return df.select(scope_col.alias("scope"), F.inline(pairs)).select("metric", "scope", "value")


def review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scalar metric set of the product review, in long form."""
    t = Tables(spark, data_dir)
    volumes = reduce(DataFrame.unionByName, [
        getattr(t, table).agg(F.lit(name).alias("metric"), F.lit(None).cast("string").alias("scope"),
                              F.count(F.lit(1)).cast("double").alias("value"))
        for name, table in (("users", "app_users"), ("sessions", "app_sessions"), ("events", "app_events"),
                            ("orders", "shop_orders"))])
    margins = monetization.contribution_margin_per_order(spark, data_dir)
    delivered = t.shop_orders.where(F.col("final_status") == "delivered")
    money = delivered.agg(F.count(F.lit(1)).alias("delivered_orders"), F.sum("order_value").alias("gmv"),
                          F.avg(F.col("order_value").cast("double")).alias("aov"))
    margin = margins.agg(F.avg(F.col("contribution_margin").cast("double")).alias("mean_contribution_margin"))
    repeat = monetization.repeat_purchase(spark, data_dir)
    change = rootcause.period_rate_change(spark, data_dir)
    mix = (rootcause.mix_within_decomposition(spark, data_dir)
           .withColumnRenamed("within_effect_pp", "within_segment_effect_pp"))
    test = (experiment.two_proportion_test(spark, data_dir)
            .select("experiment_id", F.col("control_rate").alias("experiment_control_rate"),
                    F.col("treatment_rate").alias("experiment_treatment_rate"),
                    (ratio("treatment_rate", "control_rate") - 1).alias("experiment_relative_lift"),
                    (F.col("diff") * 100).alias("experiment_absolute_lift_pp"),
                    F.col("p_value").alias("experiment_p_value"),
                    (F.col("ci_low") * 100).alias("experiment_ci_low_pp"),
                    (F.col("ci_high") * 100).alias("experiment_ci_high_pp")))
    ret = retention.overall_retention(spark, data_dir).select(
        F.concat(F.lower("day"), F.lit("_retention")).alias("metric"), F.lit(None).cast("string").alias("scope"),
        F.col("retention_rate").alias("value"))
    parts = [
        volumes,
        _long(money, ["delivered_orders", "gmv", "aov"]),
        _long(repeat, ["repeat_purchase_rate"]),
        _long(margin, ["mean_contribution_margin"]),
        _long(change, ["pre_conversion_7d", "post_conversion_7d", "relative_conversion_change"]),
        _long(mix, ["mix_effect_pp", "within_segment_effect_pp"]),
        _long(test, [c for c in test.columns if c != "experiment_id"], scope="experiment_id"),
        ret,
    ]
    return reduce(DataFrame.unionByName, parts)


def product_metrics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the six result tables as CSV and the metric set as JSON; return the metrics."""
    out_dir = out_dir or job_dir(spark, "product_review", data_dir)
    write_result_tables(spark, data_dir, out_dir)
    metrics = review_metrics(spark, data_dir)
    metrics.coalesce(1).write.mode("overwrite").json(f"{out_dir}/metrics")
    return spark.read.schema("metric string, scope string, value double").json(f"{out_dir}/metrics")


FIGURES = ("users bigint, post_conversion_7d double, relative_conversion_change double, gmv double, aov double, "
           "tests array<struct<experiment_id: string, diff: double, p_value: double>>")


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the single figures of the dashboard; experiments are a list in it."""
    t = Tables(spark, data_dir)
    money = t.shop_orders.filter(F.col("final_status") == "delivered").agg(
        F.sum("order_value").alias("gmv"), F.avg(F.col("order_value").cast("double")).alias("aov"))
    tests = experiment.two_proportion_test(spark, data_dir).agg(
        F.sort_array(F.collect_list(F.struct("experiment_id", "diff", "p_value"))).alias("tests"))  # a few experiments
    out = t.app_users.agg(F.count(F.lit(1)).alias("users")).crossJoin(rootcause.period_rate_change(spark, data_dir))
    return conform(out.crossJoin(money).crossJoin(tests), FIGURES)  # one row each


def dashboard_panels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every chart point and card of the executive dashboard as one row.

    The result tables are written as sorted CSV files and the single figures as JSON. The panels are built from
    these files alone, so the dashboard shows what was published.
    """
    out_dir = out_dir or job_dir(spark, "dashboard", data_dir)
    types = write_result_tables(spark, data_dir, out_dir)
    headline_figures(spark, data_dir).coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(f"{out_dir}/figures")
    one = F.lit("")

    def panel(name: str, table: str, series: Column, label: Column, value: str, order: Column) -> DataFrame:
        rows = spark.read.schema(types[table]).option("header", "true").option("mode", "FAILFAST").csv(f"{out_dir}/{table}")
        place = F.row_number().over(Window.partitionBy("series").orderBy("order"))
        return (rows.select(F.lit(name).alias("panel"), series.alias("series"), label.alias("label"), F.col(value).alias("value"), order.alias("order"))
                    .withColumn("position", place).drop("order"))

    figures = spark.read.schema(FIGURES).option("mode", "FAILFAST").json(f"{out_dir}/figures")

    def cards(rows: DataFrame, series: Column, names: list[str]) -> DataFrame:
        values = F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).cast("double").alias("value"), F.lit(i).alias("position"))
                           for i, n in enumerate(names, 1)])
        return rows.select(F.lit("card").alias("panel"), series.alias("series"), F.inline(values))

    panels = [
        panel("weekly_conversion", "weekly_conversion", one, F.date_format("acquisition_week", "yyyy-MM-dd"), "conversion_7d", F.col("acquisition_week")),
        panel("funnel", "funnel_summary", one, F.col("stage"), "overall_conversion", F.col("stage_no")),
        panel("cart_band", "checkout_cart_band", F.col("period"), F.col("cart_band"), "payment_attempt_rate", F.expr(BAND_ORDER)),
        panel("retention", "retention_summary", one, F.col("day"), "retention_rate", F.struct(F.length("day"), "day")),
        panel("experiment", "experiment_summary", F.col("experiment_id"), F.col("variant"), "conversion_rate", F.col("variant")),
        cards(figures, one, ["users", "post_conversion_7d", "relative_conversion_change", "gmv", "aov"]),
        cards(figures.select(F.inline("tests")), F.col("experiment_id"), ["diff", "p_value"]),
    ]
    return conform(reduce(DataFrame.unionByName, panels), "panel string, series string, label string, position int, value double")
