import math
import os

from cartpulse.functions.columns import RIGHT_CLOSED_CART_BANDS
from cartpulse.plans import acquisition, experiment, report

from .helpers import duck


def test_review_writes_tables_and_metrics(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = report.product_metrics_report(spark, data_dir, scratch_dir).collect()
    metrics = {(r["metric"], r["scope"]): r["value"] for r in rows}
    con = duck(data_dir)
    for name in report.RESULT_TABLES:
        assert os.path.isdir(os.path.join(scratch_dir, name))
    assert metrics[("users", None)] == con.execute("SELECT count(*) FROM app_users").fetchone()[0]
    gmv, n = con.execute("SELECT sum(order_value), count(*) FROM shop_orders WHERE final_status = 'delivered'"
                         ).fetchone()
    assert math.isclose(metrics[("gmv", None)], float(gmv))
    assert metrics[("delivered_orders", None)] == n
    assert math.isclose(metrics[("aov", None)], float(gmv) / n)
    exps = {r[0] for r in con.execute("SELECT DISTINCT experiment_id FROM assignments").fetchall()}
    for e in exps:
        assert ("experiment_p_value", e) in metrics
    for d in (1, 7, 14, 30):
        assert (f"d{d}_retention", None) in metrics
    pre, post = metrics[("pre_conversion_7d", None)], metrics[("post_conversion_7d", None)]
    assert math.isclose(metrics[("relative_conversion_change", None)], post / pre - 1)


def test_panels_show_the_reports(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    panels = {}
    for r in report.dashboard_panels(spark, data_dir, scratch_dir).collect():
        panels.setdefault((r.panel, r.series), []).append((r.position, r.label, r.value))
    panels = {k: [v[1:] for v in sorted(rows)] for k, rows in panels.items()}
    weeks = acquisition.weekly_cohort_conversion(spark, data_dir).orderBy("acquisition_week").collect()
    assert panels["weekly_conversion", ""] == [(str(r.acquisition_week), r.conversion_7d) for r in weeks]
    assert [d for d, _ in panels["retention", ""]] == ["D1", "D7", "D14", "D30"]
    assert [b for b, _ in panels["cart_band", "post_change"]] == list(RIGHT_CLOSED_CART_BANDS)
    for test in experiment.two_proportion_test(spark, data_dir).collect():
        assert panels["card", test.experiment_id] == [("diff", test["diff"]), ("p_value", test.p_value)]
    assert [name for name, _ in panels["card", ""]] == ["users", "post_conversion_7d", "relative_conversion_change", "gmv", "aov"]
    files = [f for f in os.listdir(os.path.join(scratch_dir, "retention_summary")) if f.endswith(".csv")]
    with open(os.path.join(scratch_dir, "retention_summary", files[0])) as lines:
        assert len(files) == 1 and [line.split(",")[0] for line in lines] == ["day", "D1", "D7", "D14", "D30"]
