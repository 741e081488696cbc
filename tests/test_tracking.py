import os

import pytest

from cartpulse.plans import tracking


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_only_the_automation_account_is_found(spark, data_root, folder):
    found = tracking.automated_accounts(spark, os.path.join(data_root, folder)).collect()
    assert [r.user_id for r in found] == [1000]


def test_gaps_are_listed(spark, data_root, scratch_dir):
    weeks = tracking.event_tracking_audit(spark, os.path.join(data_root, "odd"), scratch_dir).collect()
    checked = spark.read.parquet(scratch_dir)
    assert checked.filter("state = 'unreported' AND id IS NOT NULL").count() == sum(r.unreported for r in weeks)
    assert checked.filter("state = 'unknown' AND event_id IS NOT NULL").count() == sum(r.unknown_events for r in weeks)
