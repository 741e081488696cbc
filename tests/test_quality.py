"""Referential checks on small built rows, against a brute-force count in Python."""

import random

from cartpulse.plans import quality


def brute_orphans(child_rows, parent_rows):
    parents = set(parent_rows)
    complete = [r for r in child_rows if all(v is not None for v in r)]
    return len(complete), sum(1 for r in complete if r not in parents)


def test_orphan_counts_single_key_with_hot_key_and_nulls(spark):
    rng = random.Random(7)
    parent = [(k,) for k in range(1, 40)] + [(5,), (5,)]  # repeated parent keys count once
    child = [(5,)] * 300  # one key holds a third of all rows
    child += [(rng.randint(1, 60),) for _ in range(600)]  # keys above 39 have no parent
    child += [(None,)] * 25  # incomplete keys are not checked
    rng.shuffle(child)
    c = spark.createDataFrame(child, "product_id long")
    p = spark.createDataFrame(parent, "product_id long")
    row = quality.orphan_counts(c, p, ["product_id"], "r").collect()[0]
    assert (row["checked_rows"], row["orphans"]) == brute_orphans(child, parent)
    assert row["relation"] == "r" and row["orphans"] > 0


def test_orphan_counts_composite_key(spark):
    parent = [(s, s % 7) for s in range(1, 50)]
    child = [(s, s % 7) for s in range(1, 50)] * 3
    child += [(3, 4), (3, 4), (60, 4), (None, 1), (2, None), (8, 1)]  # mismatched pairs and partial keys
    c = spark.createDataFrame(child, "session_id long, user_id long")
    p = spark.createDataFrame(parent, "session_id long, user_id long")
    row = quality.orphan_counts(c, p, ["session_id", "user_id"], "r").collect()[0]
    assert (row["checked_rows"], row["orphans"]) == brute_orphans(child, parent)


def test_orphan_counts_empty_child(spark):
    c = spark.createDataFrame([], "order_id long")
    p = spark.createDataFrame([(1,)], "order_id long")
    row = quality.orphan_counts(c, p, ["order_id"], "r").collect()[0]
    assert (row["checked_rows"], row["orphans"]) == (0, 0)
