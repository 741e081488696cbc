"""The checked release: what is set aside, and what a failing check leaves behind."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartpulse.plans import quality, release

from .helpers import assert_matches_sql


@pytest.fixture()
def tables(data_root, scratch_dir):
    """The odd tables in a folder of their own, so that a test may add rows."""
    for name in release.PARENTS:
        shutil.copyfile(os.path.join(data_root, "odd", f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


def test_rows_kept_and_set_aside(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.01")
    for _ in range(2):  # a rerun replaces the release
        assert_matches_sql(release.checked_release_build(spark, folder, scratch_dir), folder, release.CHECKED_RELEASE_BUILD_SQL)
    kept = {r.table_name: r.kept for r in release.checked_release_build(spark, folder, scratch_dir).collect()}
    assert {name: release.read_release(spark, scratch_dir, name).count() for name in kept} == kept


def test_a_failing_check_keeps_the_release_before(spark, tables, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    release.checked_release_build(spark, tables, out)
    before = release.read_release(spark, out, "payments").count()
    for name in ("app_users", "payments"):  # every id twice, which no rule for single rows finds
        path = os.path.join(tables, f"{name}.parquet")
        rows = pq.read_table(path)
        pq.write_table(pa.concat_tables([rows, rows]), path)
    with pytest.raises(Exception, match=r"checks failed: app_users_id_not_unique \(\d+\), payments_id_not_unique \(\d+\)"):
        release.checked_release_build(spark, tables, out)
    assert release.read_release(spark, out, "payments").count() == before


def test_checks_are_enforced_in_the_plan(spark):
    checks = spark.createDataFrame([("b", 2), ("a", 1), ("c", 0)], "check_name string, violations long")
    with pytest.raises(Exception, match=r"data-contract checks failed: a \(1\), b \(2\)"):
        quality.enforced(checks).collect()
    assert quality.enforced(checks.where("violations = 0")).collect() == [("c", 0)]


def test_the_suite_names_every_failing_check(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    failing = {r.check_name for r in quality.contract_check_suite(spark, folder).where("NOT passed").collect()}
    with pytest.raises(quality.ContractViolation) as error:
        quality.run_contract_suite(spark, folder)
    assert failing and all(f"{name} (" in str(error.value) for name in failing)
