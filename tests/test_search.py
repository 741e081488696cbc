import os

import pytest

from cartpulse.plans import search

from .helpers import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_percentiles_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    weeks = {}
    for week, ms in con.execute("SELECT date_trunc('week', searched_at::DATE)::DATE, response_time_ms "
                                "FROM searches").fetchall():
        weeks.setdefault(week, []).append(ms)
    rows = search.approx_search_latency_percentiles(spark, data_dir).collect()
    assert {r["week"] for r in rows} == set(weeks)
    for r in rows:
        values = weeks[r["week"]]
        n = len(values)
        assert r["searches"] == n
        for q, name in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            v = r[name]
            assert v in values
            assert sum(x < v for x in values) / n <= q + 0.01
            assert sum(x <= v for x in values) / n >= q - 0.01
