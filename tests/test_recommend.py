"""Recommendations judged on later orders, and their scores on small built rows."""

import os
from collections import Counter

from cartpulse.plans import recommend
from cartpulse.sources.tables import Tables


def test_lists_hit_later_orders_and_are_personal(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    t, lists = Tables(spark, folder), {}
    for r in sorted(recommend.product_recommendations(spark, folder).collect()):
        lists.setdefault(r.user_id, []).append(r)
    active = {r.product_id for r in t.products.where("is_active").collect()}
    for rows in lists.values():
        assert [r["rank"] for r in rows] == list(range(1, 11)) and len({r.product_id for r in rows} & active) == 10
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    lines = t.order_lines.join(t.shop_orders, "order_id").selectExpr("user_id", "order_id", "product_id", "order_placed_at >= '2026-07-01' AS later").distinct().collect()
    sold = Counter(r.product_id for r in lines if not r.later and r.product_id in active)
    best = set(sorted(sold, key=lambda p: (-sold[p], p))[:10])
    later = {}
    for r in lines:
        if r.later and r.user_id in lists:
            later.setdefault(r.user_id, set()).add(r.product_id)
    assert len(later) >= 50
    hits = sum(bool(items & {r.product_id for r in lists[u]}) for u, items in later.items())
    assert hits >= 0.7 * sum(bool(items & best) for items in later.values())
    assert max(Counter(tuple(r.product_id for r in rows) for rows in lists.values()).values()) <= len(lists) / 2


def test_scores_follow_baskets_and_interest(spark):
    # Made-up orders: 1 and 2 are bought together, 3 often alone; 4 is not sold any more.
    bought = [(i, 10 + i, p) for i in range(6) for p in (1, 2)] + [(i, 10 + i, 3) for i in range(6, 16)] + [(16, 99, 4)]
    products = spark.createDataFrame([(p, p != 4) for p in range(1, 6)], "product_id long, is_active boolean")
    events = spark.createDataFrame([(1, 50, "product_viewed", 1)] * 3 + [(2, 51, "add_to_cart", 5), (3, 51, "product_viewed", None)],
                                   "event_id long, user_id long, event_name string, product_id long")
    rows = recommend.recommend(events, spark.createDataFrame(bought, "order_id long, user_id long, product_id long"), products, n=4).collect()
    lists = {u: [r.product_id for r in sorted(rows, key=lambda r: r["rank"]) if r.user_id == u] for u in {r.user_id for r in rows}}
    assert (lists[50], lists[51], lists[99]) == ([2, 1, 3, 5], [3, 1, 2, 5], [3, 1, 2, 5])


def test_candidates_are_scored_without_a_shuffle(spark):
    events = spark.createDataFrame([(1, 50, "product_viewed", 1)], "event_id long, user_id long, event_name string, product_id long")
    bought = spark.createDataFrame([(1, 60, 1), (1, 60, 2)], "order_id long, user_id long, product_id long")
    products = spark.createDataFrame([(1, True), (2, True)], "product_id long, is_active boolean")
    plan = recommend.recommend(events, bought, products)._jdf.queryExecution().executedPlan().toString()
    after_the_lists_are_joined = plan.split("BroadcastHashJoin")[0]
    assert "HashAggregate" in after_the_lists_are_joined and "Exchange" not in after_the_lists_are_joined
