"""Ten products for every user with a history, from item-to-item scores.

A product's score for a user is an estimate of how likely an order of theirs holds it. The start is its share of all
earlier orders. What is bought together with the products that the user viewed, put in the cart or bought adds
to it, as does the user's own interest in the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.columns import ts_lit
from cartpulse.operators.shape import conform, dealt
from cartpulse.sources.tables import Tables

#: How much a view, a cart addition and a purchase say about a user's interest.
INTEREST = {"product_viewed": 1.0, "add_to_cart": 3.0, "purchase": 5.0}


#: Candidates that a user has for each of their events, about; tasks are sized by it.
CANDIDATES_PER_EVENT = 10


def product_histories(events: DataFrame, bought: DataFrame, size: int = 0) -> DataFrame:
    """``user_id, product_id, own``: each user's interest in each product, as shares that sum to 1.

    ``events`` has views and cart additions, one row per event; ``bought`` one row per order line. Products per user are bounded by
    the range of goods, however many events there are. A user's products lie in one task; there are as many tasks as the candidates
    of about ``size`` events need.
    """
    weight = F.create_map(*[F.lit(x) for pair in INTEREST.items() for x in pair])
    rows = events.select("user_id", "product_id", "event_name").unionByName(
        bought.select("user_id", "product_id", F.lit("purchase").alias("event_name")))
    per = rows.groupBy("user_id", "product_id").agg(F.sum(weight[F.col("event_name")]).alias("w"))
    per = dealt(per, CANDIDATES_PER_EVENT * size, "user_id")
    return per.withColumn("own", F.col("w") / F.sum("w").over(Window.partitionBy("user_id"))).drop("w")


def bought_together(bought: DataFrame, least_orders: int = 5, neighbours: int = 50) -> tuple[DataFrame, DataFrame]:
    """How often each product is in an order (``product_id, share``), and by how much another in it raises that (``a, b, excess``).

    For each product its strongest ``neighbours`` are kept, each seen together in at least ``least_orders`` orders.
    """
    baskets = bought.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    pairs = (baskets.select("items", F.explode("items").alias("a")).select("a", F.explode("items").alias("b"))
                    .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    orders = baskets.agg(F.count(F.lit(1)).alias("orders"))
    shares = pairs.where("a = b").crossJoin(F.broadcast(orders)).select(F.col("a").alias("product_id"), "n", (F.col("n") / F.col("orders")).alias("share"))
    raised = (pairs.where((F.col("a") != F.col("b")) & (F.col("n") >= least_orders))
                   .join(shares.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a")
                   .join(shares.select(F.col("product_id").alias("b"), "share"), "b")
                   .withColumn("excess", F.col("n") / F.col("n_a") - F.col("share")).where("excess > 0"))
    strongest = Window.partitionBy("a").orderBy(F.desc("excess"), "b")
    raised = raised.withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= neighbours)
    return shares.select("product_id", "share"), raised.select("a", "b", "excess")


def recommend(events: DataFrame, bought: DataFrame, products: DataFrame, n: int = 10, own_weight: float = 0.3, size: int = 0) -> DataFrame:
    """``user_id, rank, product_id, score``: the ``n`` best active products for every user with a history.

    What each product speaks for is a short list, bounded by the range of goods. It goes to the users' tasks, so that their candidates, many
    times the events, are scored where they arise and never shuffled. ``size`` is about the number of events.
    """
    known = products.select("product_id", "is_active").distinct()
    sources = known.select(F.col("product_id").alias("a")).distinct()
    shares, raised = bought_together(bought)
    active = (known.where("is_active").join(shares, "product_id", "left").select("product_id", F.coalesce("share", F.lit(0.0)).alias("share")))
    popular = active.orderBy(F.desc("share"), "product_id").limit(n)
    speaks_for = (raised.join(sources, "a").select("a", "b", "excess")
                        .unionByName(sources.select("a", F.col("a").alias("b"), F.lit(own_weight).alias("excess")))
                        .unionByName(sources.crossJoin(F.broadcast(popular.select(F.col("product_id").alias("b")))).withColumn("excess", F.lit(0.0)))
                        .groupBy("a", "b").agg(F.sum("excess").alias("weight"))
                        .join(active.withColumnRenamed("product_id", "b"), "b"))
    scored = (product_histories(events, bought, size).withColumnRenamed("product_id", "a").join(F.broadcast(speaks_for), "a")
              .groupBy("user_id", F.col("b").alias("product_id"))
              .agg((F.sum(F.col("own") * F.col("weight")) + F.max("share")).alias("score")))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= n)


def product_recommendations(spark: SparkSession, data_dir: str, until: str = "2026-07-01 00:00:00") -> DataFrame:
    """Ten products for every user who viewed, added or bought one before ``until``; nothing later is read."""
    t = Tables(spark, data_dir)
    events = (t.app_events.select("event_id", "user_id", "event_name", "product_id", "event_timestamp")
               .where(F.col("event_name").isin("product_viewed", "add_to_cart") & (F.col("event_timestamp") < ts_lit(until)) & F.col("product_id").isNotNull())
               .dropDuplicates(["event_id"]))
    orders = t.shop_orders.where(F.col("order_placed_at") < ts_lit(until)).select("order_id", "user_id")
    bought = t.order_lines.select("order_id", "product_id").join(orders, "order_id")
    return conform(recommend(events, bought, t.products, size=t.app_events.count()), "user_id bigint, rank int, product_id bigint, score double")
