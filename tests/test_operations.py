"""Release health against SQL, and the forecast against what happened."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cartpulse.plans import operations
from cartpulse.sources.tables import Tables

from .helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_health_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    report = operations.release_health_report(spark, data_dir).persist()
    assert_matches_sql(report.drop("p_value"), data_dir, operations.RELEASE_HEALTH_SQL)
    for r in report.collect():
        a, b = r.new_checkouts, r.old_checkouts
        p = (a * r.new_completion_rate + b * r.old_completion_rate) / (a + b) if a and b else 0
        if 0 < p < 1:
            z = (r.new_completion_rate - r.old_completion_rate) / math.sqrt(p * (1 - p) * (1 / a + 1 / b))
            assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-9)
        else:
            assert r.p_value is None


def test_forecast_is_as_good_as_the_last_four_weekdays(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    placed = (Tables(spark, data_dir).shop_orders.groupBy("store_id", F.to_date("order_placed_at").alias("day")).count().collect())
    orders = {(r["store_id"], r["day"].toordinal()): r["count"] for r in placed}
    rows = operations.store_demand_forecast(spark, data_dir).collect()
    error = plain = 0
    for r in rows:
        day = r.day.toordinal()
        actual = orders.get((r.store_id, day), 0)
        error += abs(r.expected_orders - actual)
        plain += abs(sum(orders.get((r.store_id, day - 7 * w), 0) for w in range(1, 5)) / 4 - actual)
    total = sum(orders.get((r.store_id, r.day.toordinal()), 0) for r in rows)
    assert error <= 1.05 * plain
    assert abs(sum(r.expected_orders for r in rows) - total) <= 0.4 * total
