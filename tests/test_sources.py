"""Loads, snapshots and samples written to a scratch folder and read back."""

import os

import pytest

from cartpulse.operators import shape
from cartpulse.sources import load, snapshots
from cartpulse.sources.tables import TABLE_NAMES, key_of, schema_of

from .helpers import assert_matches_sql, duck


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_raw_table_load_accounts_for_every_row(spark, odd_dir, scratch_dir):
    report = {r["table_name"]: r for r in load.raw_table_load(spark, odd_dir, scratch_dir).collect()}
    con = duck(odd_dir)
    assert set(report) == set(TABLE_NAMES)
    for table, r in report.items():
        assert r["rows_read"] == con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        assert r["rows_read"] == r["rows_written"] + r["rows_quarantined"] + r["repeats_removed"]
        typed = spark.read.parquet(f"{scratch_dir}/typed/{table}")
        quarantine = spark.read.parquet(f"{scratch_dir}/quarantine/{table}")
        assert typed.count() == r["rows_written"]
        assert quarantine.count() == r["rows_quarantined"]
        assert quarantine.where("size(broken_rules) = 0").count() == 0
    events = report["app_events"]
    assert events["repeats_removed"] == con.execute(
        "SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) FROM app_events").fetchone()[0]
    # Expected quarantine counts for two tables, stated independently.
    checkouts = con.execute("""
        SELECT count(*) FROM checkouts WHERE checkout_outcome NOT IN ('abandoned', 'payment_failed', 'order_created')
           OR checkout_ended_at < checkout_started_at
           OR abs(total_payable - (subtotal + delivery_fee + handling_fee - discount_amount)) > 0.01""").fetchone()[0]
    assert report["checkouts"]["rows_quarantined"] == checkouts
    users = con.execute("""
        SELECT count(*) FROM app_users WHERE acquisition_cost < 0 OR signup_completed_at < first_seen_at
           OR device_tier NOT IN ('low', 'mid', 'high')""").fetchone()[0]
    assert report["app_users"]["rows_quarantined"] == users
    # A rerun replaces the output instead of appending.
    load.raw_table_load(spark, odd_dir, scratch_dir).collect()
    assert spark.read.parquet(f"{scratch_dir}/typed/stores").count() == report["stores"]["rows_written"]


def test_a_larger_event_table_is_loaded_by_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(shape, "ROWS_PER_TASK", 20)
    values = {"event_id": "id % 290", "user_id": "1", "session_id": "1", "event_name": "'app_open'", "event_timestamp": "timestamp'2026-03-01'",
              "ingested_at": "timestamp'2026-03-01'", "event_properties": "'{}'"}
    rows = spark.range(300).selectExpr(*[f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema_of("app_events")])
    rows.write.parquet(f"{scratch_dir}/in/app_events.parquet")
    counts = load.load_table(spark, f"{scratch_dir}/in", "app_events", f"{scratch_dir}/out")
    assert counts == {"rows_read": 300, "rows_written": 290, "rows_quarantined": 0, "repeats_removed": 10}
    files = [f for f in os.listdir(f"{scratch_dir}/out/typed/app_events") if f.endswith(".parquet")]
    assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_csv_snapshot_round_trip_is_lossless(spark, odd_dir, scratch_dir):
    con = duck(odd_dir)
    for r in snapshots.csv_snapshot_load(spark, odd_dir, scratch_dir).collect():
        n = con.execute(f"SELECT count(*) FROM {r['table_name']}").fetchone()[0]
        assert (r["rows_loaded"], r["rows_equal"], r["bad_rows"]) == (n, n, 0), r


def test_large_csv_snapshots_come_as_many_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(snapshots, "ROWS_PER_FILE", 2)
    stores = spark.range(5).selectExpr("id AS store_id", "concat('A\\n', id) AS store_name", "'Pune' AS city", "'Baner' AS zone", "date'2024-01-01' AS opened_at",
                                       "true AS is_active").coalesce(1)
    snapshots.write_csv(stores, "stores", f"{scratch_dir}/stores")
    assert len([f for f in os.listdir(f"{scratch_dir}/stores") if f.endswith(".csv")]) == 3
    back = snapshots.read_csv(spark, "stores", f"{scratch_dir}/stores")
    assert snapshots.multiset_overlap(back, stores).first() == (5, 5, 0)


def test_csv_load_reports_unparsable_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stores_bad")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        # Made-up rows for the test: the second has a date that does not parse.
        fh.write("store_id,store_name,city,zone,opened_at,is_active\n")
        fh.write('1.0,"A ""quoted"" name",Pune,Baner,2024-01-01,True\n')
        fh.write("2,B,Pune,Baner,not-a-date,False\n")
    rows = snapshots.read_csv(spark, "stores", path).orderBy("store_id").collect()
    assert rows[0]["store_name"] == 'A "quoted" name' and rows[0]["_bad"] is False
    assert rows[1]["_bad"] is True


def test_sample_extract_takes_lowest_keys(spark, odd_dir, scratch_dir):
    con = duck(odd_dir)
    for r in snapshots.sample_extract(spark, odd_dir, scratch_dir).collect():
        t = r["table_name"]
        n = snapshots.SAMPLE_ROWS[t]
        k = key_of(t)
        lo, hi, cnt = con.execute(f"SELECT min({k}), max({k}), count(*) FROM (SELECT {k} FROM "
                                  f"(SELECT DISTINCT * FROM {t}) ORDER BY {k} LIMIT {n})").fetchone()
        assert (r["rows_written"], r["min_key"], r["max_key"]) == (cnt, lo, hi)


def test_manifest_matches_sql(spark, odd_dir, scratch_dir):
    df = snapshots.row_count_manifest(spark, odd_dir, os.path.join(scratch_dir, "manifest"))
    assert_matches_sql(df, odd_dir, snapshots.ROW_COUNT_MANIFEST_SQL)


def test_tables_kept_only_as_csv_read_the_same(spark, odd_dir, scratch_dir):
    from cartpulse.plans import acquisition
    from cartpulse.sources.tables import TABLE_NAMES, read_table

    csv_dir = os.path.join(scratch_dir, "csv_only")
    for t in TABLE_NAMES:
        snapshots.write_csv(read_table(spark, odd_dir, t), t, os.path.join(csv_dir, f"{t}.csv"))
    for t in ("stores", "app_events", "shop_orders"):
        a, b = read_table(spark, odd_dir, t), read_table(spark, csv_dir, t)
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    got = acquisition.conversion_by_segment(spark, csv_dir)
    want = acquisition.conversion_by_segment(spark, odd_dir)
    assert sorted(got.collect()) == sorted(want.collect())
