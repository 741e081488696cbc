import os

import pytest

from cartpulse.plans import engagement

from .helpers import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_actives_within_two_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["activity_date"]: r for r in engagement.approx_daily_active_users(spark, data_dir).collect()}
    exact = duck(data_dir).execute("""
        WITH a AS (SELECT DISTINCT user_id, event_timestamp::DATE AS d FROM app_events),
        cal AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM a)
        SELECT day, count(DISTINCT user_id) FILTER (WHERE d = day),
               count(DISTINCT user_id) FILTER (WHERE d BETWEEN day - 6 AND day),
               count(DISTINCT user_id) FILTER (WHERE d BETWEEN day - 29 AND day)
        FROM cal LEFT JOIN a ON a.d BETWEEN cal.day - 29 AND cal.day GROUP BY day""").fetchall()
    assert len(got) == len(exact)
    for day, dau, wau, mau in exact:
        row = got[day]
        for name, true in (("dau", dau), ("wau", wau), ("mau", mau)):
            if true == 0:
                assert row[name] == 0
            else:
                assert abs(row[name] - true) <= 0.02 * true, (day, name, row[name], true)
