"""Keys and numeric limits on small rows that break them, and score cuts against sorting."""

from pyspark.sql import functions as F

from cartpulse.plans import customers, limits


def test_repeated_keys_ignore_incomplete_ones(spark):
    rows = [(1, "a")] * 4 + [(1, "b"), (2, "a"), (2, "a"), (None, "a"), (None, "a"), (3, None), (3, None)]
    got = limits.repeated_keys(spark.createDataFrame(rows, "k int, t string"), ("k", "t")).first()
    assert tuple(got) == (11, 2, 4)


def test_every_broken_limit_is_found_and_kept(spark):
    columns = ["mrp", "base_selling_price"]
    rows = [(1, 10, 9), (2, 0, 0), (3, 5, 6), (4, None, 7), (5, 8, None), (6, -1, -2)]
    products = spark.createDataFrame(rows, "product_id long, mrp int, base_selling_price int")
    counts = {(r.column_name, r.rule): (r.checked, r.violations) for r in limits.limit_counts(products, "products").collect()}
    assert counts == {("mrp", "> 0"): (5, 2), ("base_selling_price", "> 0"): (5, 2), ("base_selling_price", "<= mrp"): (4, 1)}
    found = {(r.row_id, r.column_name, r.rule, int(r.value)) for r in limits.offending_values(products, "products").collect()}
    assert found == {(2, columns[0], "> 0", 0), (6, columns[0], "> 0", -1), (2, columns[1], "> 0", 0), (6, columns[1], "> 0", -2),
                     (3, columns[1], "<= mrp", 6)}


def test_cuts_match_sorting(spark):
    values = [7] * 40 + list(range(-20, 43))  # one value holds more than a third of all rows
    rows = spark.createDataFrame([(v,) for v in values], "v long").withColumn("measure", F.lit(0))
    cuts, order, n = customers.quantile_cuts(rows, [10]).first(), sorted(values), len(values)
    for v in values:
        assert sum(v > c for c in cuts) == 5 * sum(x < v for x in order) // n
