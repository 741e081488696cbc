import os

import pytest

from cartpulse.plans import monetization

from .helpers import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_eta_accuracy_against_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    groups = {}
    for store, hour, err in con.execute(
            "SELECT o.store_id, hour(o.order_placed_at), "
            "(epoch_us(o.delivered_at) - epoch_us(o.order_placed_at)) / 60000000.0 - c.estimated_delivery_minutes "
            "FROM shop_orders o JOIN checkouts c USING (checkout_id) "
            "WHERE o.final_status = 'delivered' AND o.delivered_at IS NOT NULL").fetchall():
        groups.setdefault((store, hour), []).append(err)
    rows = monetization.delivery_eta_accuracy(spark, data_dir).collect()
    assert {(r["store_id"], r["hour_of_day"]) for r in rows} == set(groups)
    for r in rows:
        values = groups[(r["store_id"], r["hour_of_day"])]
        n = len(values)
        assert r["delivered_orders"] == n
        assert r["avg_error_minutes"] == pytest.approx(sum(values) / n, rel=1e-9, abs=1e-9)
        assert r["late_share"] == pytest.approx(sum(v > 0 for v in values) / n)
        assert r["very_late_share"] == pytest.approx(sum(v > 10 for v in values) / n)
        for q, name in ((0.5, "p50_error_minutes"), (0.9, "p90_error_minutes")):
            v = r[name]
            assert min(abs(v - x) for x in values) < 1e-6
            assert sum(x < v - 1e-9 for x in values) / n <= q + 1e-3
            assert sum(x <= v + 1e-9 for x in values) / n >= q - 1e-3
