"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight that changes linearly over the course of training. The
integral of a source's schedule, scaled to its target, says how many words of it
have been demanded by any moment; inverting that curve gives each document the
moment at which its words are due. Documents are dealt in a fixed pseudo-random
order within their source, and a source whose target exceeds its size starts over,
at most ``max_repeats`` times in all.

The running totals that this needs are built from bucket totals, so the largest
source is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.llm.common import table, written

#: Rows of one source that one task orders at a time.
ROWS_PER_BUCKET = 20_000
LEAST_BUCKETS = 256


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has one row per source: ``source, source_size, weight``. All sources share
    the total of all sizes by weight; no target exceeds ``max_repeats`` times its source,
    and what a full source can't take goes to the others by weight. In order of
    size per weight, a source is full exactly if the share per weight left for it and all
    later ones reaches its cap, so one running sum over the sources settles it.
    """
    cap = F.lit(float(max_repeats)) * F.col("source_size")
    order = Window.orderBy((F.col("source_size") / F.col("weight")), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    ranked = sizes.withColumn("cap", cap).withColumn("level", level)
    # The share per weight that holds for all sources which stay below their caps.
    shared = F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(everything)
    return (ranked.withColumn("target", F.least(F.col("cap"), F.coalesce(shared * F.col("weight"), F.col("cap"))))
                  .drop("cap", "level"))


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... by code point of the source name, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % 3 + 1).cast("double"))


def due(share: Column, slope: Column) -> Column:
    """When a source has delivered ``share`` of its words, training being 0 to 1.

    Its rate is ``1 + slope * (2t - 1)``, whose integral is ``t + slope * (t * t - t)``;
    this is the root of that integral at ``share``.
    """
    b = 1 - slope
    return F.when(F.abs(slope) < 1e-9, share).otherwise(
        (F.sqrt(F.greatest(b * b + 4 * slope * share, F.lit(0.0))) - b) / (2 * slope))


def row_key(id_col: str, text_col: str, source_col: str) -> Column:
    """The place of a document in the fixed pseudo-random order of its source."""
    return F.xxhash64(F.col(id_col), F.lit("deal"), F.col(text_col), F.col(source_col))


def mix(docs: DataFrame, weights=cyclic_weights, max_repeats: int = 3, drift: float = 0.5,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Each document with the moments at which the mix uses it.

    Returns ``row_key, doc_id, size, source, source_size, target, taken, positions``:
    ``size`` in words, ``positions`` the moments in [0, 1) at which the document is due (none: left out;
    several: repeated), ``taken`` its words over all of them. ``weights`` adds a ``weight``
    column to the distinct sources. ``drift`` is how far heavy sources move from the
    start of training towards its end, light ones the other way. Documents without words take
    nothing. Null sources form one source. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"),
                       row_key(id_col, text_col, source_col).alias("row_key"))
    rows = written(rows, "mix")  # the texts are read once; all that follows needs only their sizes
    totals = (rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows")))
    plan = source_targets(weights(totals), max_repeats)
    heaviest = F.max("weight").over(Window.partitionBy())
    lightest = F.min("weight").over(Window.partitionBy())
    plan = plan.withColumn("slope", F.when(heaviest > lightest, F.lit(drift) * (
        2 * (F.col("weight") - lightest) / (heaviest - lightest) - 1)).otherwise(F.lit(0.0)))
    plan = plan.withColumn("buckets", F.greatest(
        F.lit(LEAST_BUCKETS), F.ceil(F.col("source_rows") / ROWS_PER_BUCKET)).cast("long"))
    plan = plan.select(F.col("source").alias("p_source"), "source_size", "target", "slope", "buckets")

    dealt = (rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("p_source")))
             if _few(plan) else rows.join(plan, F.col("source").eqNullSafe(F.col("p_source")))).drop("p_source")
    # Buckets follow the order of row_key, so that bucket totals can be summed up in that order.
    dealt = dealt.withColumn("bucket", F.floor(
        (F.shiftrightunsigned("row_key", 32) / F.lit(float(2 ** 32))) * F.col("buckets")))
    earlier = Window.partitionBy("b_source").orderBy("b_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (dealt.groupBy(F.col("source").alias("b_source"), F.col("bucket").alias("b_bucket"))
                  .agg(F.sum("size").alias("words"))
                  .withColumn("base", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words"))
    inside = (Window.partitionBy("source", "bucket")
                    .orderBy(F.shiftrightunsigned("row_key", 32), "row_key", "doc_id", "size")
                    .rowsBetween(Window.unboundedPreceding, -1))
    placed = (dealt.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
                   .join(bases, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("bucket") == F.col("b_bucket"))))
    middle = F.col("base") + F.col("within") + F.col("size") / 2
    rounds = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    moments = F.filter(F.transform(rounds, lambda r: middle + r * F.col("source_size")),
                       lambda at: (F.col("size") > 0) & (at < F.col("target")))
    return (placed.withColumn("positions", F.transform(moments, lambda at: due(at / F.col("target"), F.col("slope"))))
                  .select("row_key", "doc_id", "size", "source", "source_size", "target",
                          (F.col("size") * F.size("positions")).cast("long").alias("taken"), "positions"))


def _few(plan: DataFrame, most: int = 10_000) -> bool:
    """Whether the table of sources is small enough to send to every task."""
    return plan.select("p_source").limit(most + 1).count() <= most


def training_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   position_col: str = "position", **options) -> DataFrame:
    """The documents as training reads them: repeated or left out, range-sorted by position.

    Rows equal in id, text and source are used at the same moments. Keeps the columns of
    ``docs`` and adds ``position_col``, in place of a column that has this name already.
    """
    used = (mix(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
            .groupBy(F.col("row_key").alias("__mix_key")).agg(F.max("positions").alias("__positions"))
            .filter(F.size("__positions") > 0))
    return (docs.withColumn("__key", row_key(id_col, text_col, source_col))
                .join(used, F.col("__key") == F.col("__mix_key"))
                .withColumn(position_col, F.explode("__positions"))
                .drop("__key", "__mix_key", "__positions")
                .sort(position_col, id_col))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and when, earliest first."""
    mixed = mix(table(spark, data_dir, "documents"))
    return (mixed.select("doc_id", "size", "source_size", "target", "taken",
                         F.get("positions", F.lit(0)).alias("first_position"), "positions")
                 .sort("first_position", "doc_id"))
