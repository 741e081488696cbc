"""Statistics of the experiment reports against closed-form values computed in Python."""

import datetime as dt
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartpulse.functions.columns import normal_upper_tail
from cartpulse.plans import experiment

from .helpers import duck

FIRST_ORDER_COUNTS = """
WITH f AS (SELECT user_id, min(order_placed_at) AS fo FROM shop_orders GROUP BY 1)
SELECT a.experiment_id, a.variant, count(*) AS n,
       count(*) FILTER (WHERE f.fo BETWEEN a.assigned_at AND a.assigned_at + INTERVAL 7 DAY) AS x
FROM assignments a LEFT JOIN f USING (user_id) GROUP BY 1, 2
"""


def _phi_upper(x):
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def _counts(data_dir):
    arms = {}
    for exp, variant, n, x in duck(data_dir).execute(FIRST_ORDER_COUNTS).fetchall():
        arms.setdefault(exp, {})[variant] = (n, x)
    return arms


def _expected_test(na, xa, nb, xb):
    ra, rb = xa / na, xb / nb
    p = (xa + xb) / (na + nb)
    se = math.sqrt(p * (1 - p) * (1 / na + 1 / nb))
    z = (rb - ra) / se
    se_d = math.sqrt(ra * (1 - ra) / na + rb * (1 - rb) / nb)
    return {"diff": rb - ra, "z": z, "p_value": 2 * _phi_upper(abs(z)),
            "ci_low": rb - ra - 1.96 * se_d, "ci_high": rb - ra + 1.96 * se_d}


def test_normal_tail_matches_erfc(spark):
    xs = [0.0, 0.1, 0.5, 1.0, 1.96, 2.5, 3.3, 5.0, 7.5, 9.0, 12.0, 40.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", normal_upper_tail("x").alias("q"))
    for row in df.collect():
        assert math.isclose(row["q"], _phi_upper(row["x"]), rel_tol=1e-7, abs_tol=1e-15)


def test_published_counts_give_published_p_value(spark):
    df = spark.createDataFrame([(4916, 518, 4891, 526)], "n_a long, x_a long, n_b long, x_b long")
    cols = experiment.proportion_test_columns(F.col("n_a"), F.col("x_a"), F.col("n_b"), F.col("x_b"))
    row = df.select(*[c.alias(k) for k, c in cols.items()]).first()
    assert round(row["p_value"], 6) == 0.727041
    assert round(row["ci_low"], 6) == -0.010034
    assert round(row["ci_high"], 6) == 0.014383


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_two_proportion_test_matches_formula(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    arms = _counts(data_dir)
    rows = {r["experiment_id"]: r for r in experiment.two_proportion_test(spark, data_dir).collect()}
    assert set(rows) == set(arms)
    for exp, a in arms.items():
        (na, xa), (nb, xb) = a["control"], a["treatment"]
        exp_vals = _expected_test(na, xa, nb, xb)
        for k, v in exp_vals.items():
            assert math.isclose(rows[exp][k], v, rel_tol=1e-9, abs_tol=1e-12), (exp, k)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_size_matches_formula(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    arms = _counts(data_dir)
    for r in experiment.sample_size_per_arm(spark, data_dir).collect():
        (na, xa), (nb, _) = arms[r["experiment_id"]]["control"], arms[r["experiment_id"]]["treatment"]
        p1 = xa / na
        p2 = p1 + 0.01
        n = math.ceil((1.959964 + 0.841621) ** 2 * (p1 * (1 - p1) + p2 * (1 - p2)) / 0.0001)
        assert r["n_per_arm"] == n
        assert r["assigned_per_arm"] == (na + nb) / 2
        assert r["adequately_powered"] == ((na + nb) / 2 >= n)


def test_sample_size_published_baselines(spark):
    z = (1.959964 + 0.841621) ** 2
    for p1, n in ((0.105, 15365), (0.10537, 15410)):
        p2 = p1 + 0.01
        assert math.ceil(z * (p1 * (1 - p1) + p2 * (1 - p2)) / 0.0001) == n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_ratio_matches_formula(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    counts = dict(((e, v), n) for e, v, n in duck(data_dir).execute(
        "SELECT experiment_id, variant, count(*) FROM assignments GROUP BY 1, 2").fetchall())
    for r in experiment.sample_ratio_check(spark, data_dir).collect():
        nc, nt = counts.get((r["experiment_id"], "control"), 0), counts.get((r["experiment_id"], "treatment"), 0)
        e = (nc + nt) / 2
        chi = ((nc - e) ** 2 + (nt - e) ** 2) / e
        assert (r["n_control"], r["n_treatment"]) == (nc, nt)
        assert math.isclose(r["chi_square"], chi, rel_tol=1e-12)
        assert math.isclose(r["p_value"], 2 * _phi_upper(math.sqrt(chi)), rel_tol=1e-9)
        assert r["mismatch"] == (r["p_value"] < 0.001)


def test_bootstrap_interval_is_reproducible_and_near_normal(spark, sf001):
    a = experiment.bootstrap_lift_interval(spark, sf001, replicates=300).orderBy("experiment_id").collect()
    b = experiment.bootstrap_lift_interval(spark, sf001, replicates=300).orderBy("experiment_id").collect()
    assert a == b
    for r in a:
        assert r["replicates"] == 300
        half = (r["normal_ci_high"] - r["normal_ci_low"]) / 2
        assert r["boot_ci_low"] < r["diff"] < r["boot_ci_high"]
        assert abs(r["boot_ci_low"] - r["normal_ci_low"]) < 0.35 * half
        assert abs(r["boot_ci_high"] - r["normal_ci_high"]) < 0.35 * half


def test_assignment_is_stable_and_balanced(spark, sf001):
    df = experiment.experiment_assignment(spark, sf001)
    again = experiment.experiment_assignment(spark, sf001).repartition(3)
    assert sorted(df.collect()) == sorted(again.collect())
    big = spark.range(200_000).select(
        F.col("id").alias("user_id"), F.lit(True).alias("is_serviceable"),
        F.to_timestamp(F.lit("2026-07-02 00:00:00")).alias("signup_completed_at"),
        F.to_timestamp(F.lit("2026-07-02 00:00:00")).alias("first_seen_at"))
    share = (experiment.assign_experiment(big, "fee_preview_v1", "2026-07-01", "2026-08-01")
             .agg(F.avg((F.col("variant") == "treatment").cast("double"))).first()[0])
    assert abs(share - 0.5) < 0.01


def test_assignment_table_is_written(spark, sf0001):
    from cartpulse.session import job_dir
    rows = experiment.experiment_assignment(spark, sf0001)
    stored = spark.read.parquet(job_dir(spark, "assignments", sf0001)).select(*rows.columns)
    assert stored.count() > 0 and stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()


def test_orders_within_a_window_for_a_very_active_user(spark):
    rng = random.Random(3)
    start = dt.datetime(2026, 7, 1)
    rows = [(i, i % 40, start + dt.timedelta(hours=rng.uniform(0, 900))) for i in range(80)]
    orders = [(0 if rng.random() < 0.4 else rng.randrange(60), start + dt.timedelta(hours=rng.uniform(-100, 1200))) for _ in range(300)]
    orders += [(rows[5][1], rows[5][2]), (rows[6][1], rows[6][2] + dt.timedelta(days=7))]
    a = spark.createDataFrame(rows, "assignment_id int, user_id int, assigned_at timestamp")
    o = spark.createDataFrame(orders, "user_id int, order_placed_at timestamp")
    got = Counter(r.assignment_id for r in experiment.orders_after_assignment(a, o, 7).collect())
    want = Counter(i for i, u, at in rows for v, placed in orders if u == v and at <= placed <= at + dt.timedelta(days=7))
    assert got == want
    assert {r.assignment_id for r in experiment.any_order_conversion(a, o).where("converted").collect()} == set(want)


def test_exposures_are_read_from_whole_json_objects_only(spark):
    # Made-up properties: sound, with a repeated name, with trailing text, cut off, and no object.
    texts = ['{"experiment_id":"x"}', '{"a":1,"a":2,"experiment_id":"x"}', '{"experiment_id":"x"} trailing', '{"experiment_id":"x"', '"x"', None]
    rows = spark.createDataFrame([(i, "experiment_exposure", dt.datetime(2026, 7, 1), t) for i, t in enumerate(texts)],
                                 "user_id int, event_name string, event_timestamp timestamp, event_properties string")
    assert sorted((r.user_id, r.experiment_id) for r in experiment.exposure_firsts(rows).collect()) == [(0, "x"), (1, "x")]
