"""Streaming jobs fed file by file, stopped and restarted, against one batch pass."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartpulse.streaming import events

from .helpers import assert_matches_sql, duck


def split_by(src_file, column, out_dir, parts):
    """Write the table as ``parts`` files in ``column`` order, like a collector would deliver it."""
    table = pq.read_table(src_file)
    table = table.take(pc.sort_indices(table, sort_keys=[(column, "ascending")]))
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def feed(data_root, scratch_dir):
    """app_events of the odd tables split in three arrival-ordered files, first two delivered."""
    staged = split_by(os.path.join(data_root, "odd", "app_events.parquet"), "ingested_at",
                      os.path.join(scratch_dir, "staged"), 3)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    for p in staged[:2]:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    return inbox, staged


def deliver_rest(inbox, staged):
    os.link(staged[2], os.path.join(inbox, os.path.basename(staged[2])))


def test_event_dedup_survives_restart(spark, data_root, scratch_dir, feed):
    inbox, staged = feed
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    events.start_event_dedup(spark, inbox, table, ck, max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(table).count()
    deliver_rest(inbox, staged)
    events.start_event_dedup(spark, inbox, table, ck, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    events.start_event_dedup(spark, inbox, table, ck).awaitTermination()
    out = spark.read.parquet(table)
    con = duck(os.path.join(data_root, "odd"))
    distinct = con.execute("SELECT count(DISTINCT event_id) FROM app_events").fetchone()[0]
    assert 0 < first < distinct
    assert out.count() == distinct == out.select("event_id").distinct().count()
    bad = con.execute("SELECT count(DISTINCT event_id) FROM app_events WHERE NOT coalesce(json_valid(event_properties) "
                      "AND json_type(CASE WHEN json_valid(event_properties) THEN event_properties END) = 'OBJECT', false)"
                      ).fetchone()[0]
    assert out.where("NOT properties_valid").count() == bad


def test_live_counts_restart_equals_one_pass(spark, data_root, scratch_dir, feed):
    inbox, staged = feed
    deltas, ck = os.path.join(scratch_dir, "deltas"), os.path.join(scratch_dir, "ck")
    events.start_live_event_counts(spark, inbox, deltas, ck, max_files_per_trigger=1).awaitTermination()
    deliver_rest(inbox, staged)
    events.start_live_event_counts(spark, inbox, deltas, ck, max_files_per_trigger=1).awaitTermination()
    assert_matches_sql(events.live_counts_view(spark, deltas), os.path.join(data_root, "odd"),
                       events.LIVE_EVENT_COUNTS_SQL)


def test_checkout_monitor_restart_equals_one_pass(spark, data_root, scratch_dir, feed):
    inbox, staged = feed
    facts, ck = os.path.join(scratch_dir, "facts"), os.path.join(scratch_dir, "ck")
    events.start_checkout_monitor(spark, inbox, facts, ck, max_files_per_trigger=1).awaitTermination()
    deliver_rest(inbox, staged)
    events.start_checkout_monitor(spark, inbox, facts, ck, max_files_per_trigger=1).awaitTermination()
    assert_matches_sql(events.checkout_monitor_view(spark, facts), os.path.join(data_root, "odd"),
                       events.LIVE_CHECKOUT_MONITOR_SQL)


def test_status_current_any_split_and_replay(spark, data_root, scratch_dir):
    from cartpulse.streaming import upserts
    odd = os.path.join(data_root, "odd")
    staged = split_by(os.path.join(odd, "order_status_log.parquet"), "status_event_id",
                      os.path.join(scratch_dir, "log"), 4)
    state, ck = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ck")
    upserts.start_status_current(spark, os.path.join(scratch_dir, "log"), state, ck,
                                 max_files_per_trigger=1).awaitTermination()
    table = upserts.status_table(spark, state)
    assert table.index()[0] == len(staged) - 1
    assert_matches_sql(upserts.status_view(table.read()), odd, upserts.ORDER_STATUS_CURRENT_SQL)
    # Replaying a batch on top of the final state changes nothing, nor do the same rows in a new batch.
    for batch_id in (1, len(staged)):
        upserts.merge_status(table, spark.read.parquet(staged[1]), batch_id)
        assert_matches_sql(upserts.status_view(table.read()), odd, upserts.ORDER_STATUS_CURRENT_SQL)


def test_profile_upsert_any_split(spark, data_root, scratch_dir):
    from cartpulse.streaming import upserts
    odd = os.path.join(data_root, "odd")
    sources = {}
    for table, col in (("app_users", "first_seen_at"), ("shop_orders", "order_placed_at"),
                       ("app_sessions", "session_started_at")):
        split_by(os.path.join(odd, f"{table}.parquet"), col, os.path.join(scratch_dir, table), 3)
        sources[table] = os.path.join(scratch_dir, table)
    state, ck = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ck")
    upserts.start_profile_upsert(spark, sources, state, ck, max_files_per_trigger=1).awaitTermination()
    view = upserts.profile_view(upserts.profile_table(spark, state).read())
    assert_matches_sql(view, odd, upserts.USER_PROFILE_UPSERT_SQL)


def test_sla_alerts_restart_equals_one_pass(spark, data_root, scratch_dir):
    from cartpulse.streaming import sla
    odd = os.path.join(data_root, "odd")
    split_by(os.path.join(odd, "order_status_log.parquet"), "status_timestamp", os.path.join(scratch_dir, "log"), 4)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    src = os.path.join(scratch_dir, "log")
    sla.start_sla_alerts(spark, src, out, ck, max_files_per_trigger=2).awaitTermination()
    sla.start_sla_alerts(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    assert_matches_sql(sla.breaches_view(spark, out), odd, sla.DELIVERY_SLA_ALERTS_SQL)
    alerts = sla.alerts_view(spark, out)
    # One alert per order at most, and every alerted order is a breach.
    assert alerts.count() == alerts.select("order_id").distinct().count()
    breached = {r["order_id"] for r in sla.breaches_view(spark, out).collect()}
    assert {r["order_id"] for r in alerts.collect()} <= breached


def test_state_is_not_lost_when_a_listing_fails(spark, scratch_dir):
    from cartpulse.streaming.common import BucketTable
    bad = BucketTable(spark, "nosuchstore://folder/table", "id bigint", "id")
    with pytest.raises(Exception, match="nosuchstore"):
        bad.index()
    assert BucketTable(spark, os.path.join(scratch_dir, "none"), "id bigint", "id").index()[0] == -1


def test_a_small_batch_rewrites_only_its_buckets(spark, scratch_dir):
    from cartpulse.streaming.common import BucketTable
    table = BucketTable(spark, os.path.join(scratch_dir, "table"), "id bigint, n bigint", "id", buckets=16)

    def merge(rows, batch_id, fail=False):
        def combine(stored, new):
            if fail:
                new = new.selectExpr("id", "raise_error('lost')::bigint AS n")
            return stored.unionByName(new).groupBy("id").agg(F.sum("n").alias("n"))
        table.merge(spark.createDataFrame(rows, "id bigint, n bigint"), batch_id, combine)

    def files():
        return {os.path.join(folder, f) for folder, _, names in os.walk(os.path.join(scratch_dir, "table", "rows")) for f in names if f.endswith(".parquet")}

    merge([(i, 1) for i in range(500)] + [(None, 1)], 0)
    first = files()
    assert len(first) == 16
    merge([(7, 10)], 1)
    assert first < files() and len(files()) == 17  # one bucket was written, the rest left alone
    merge([(7, 10)], 1)  # replayed
    with pytest.raises(Exception, match="lost"):
        merge([(7, 100)], 2, fail=True)
    expected = {**{i: 1 for i in range(500)}, None: 1, 7: 11}
    assert {r.id: r.n for r in table.read().collect()} == expected
    merge([(7, 100), (600, 1)], 2)
    assert {r.id: r.n for r in table.read().collect()} == {**expected, 7: 111, 600: 1}
    assert {r.id: r.n for r in table.read(spark.createDataFrame([(7,), (None,), (999,)], "id bigint")).collect()} == {7: 111, None: 1}
    # The number of buckets stays as it was at first, whatever a later reader or writer asks for.
    other = BucketTable(spark, table.path, table.schema_ddl, "id", buckets=32)
    other.merge(spark.createDataFrame([(7, 1000)], "id bigint, n bigint"), 3, lambda a, b: a.unionByName(b).groupBy("id").agg(F.sum("n").alias("n")))
    assert {r.id: r.n for r in other.read().collect()} == {**expected, 7: 1111, 600: 1}


def test_sla_alert_raised_once_when_deadline_passes(spark, scratch_dir):
    import datetime as dt

    import pyarrow as pa

    from cartpulse.streaming import sla
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

    def log(rows):
        # Made-up transitions for the test: (status_event_id, order_id, status, minutes after t0).
        return pa.table({"status_event_id": [r[0] for r in rows], "order_id": [r[1] for r in rows],
                         "order_status": [r[2] for r in rows],
                         "status_timestamp": pa.array([t0 + dt.timedelta(minutes=r[3]) for r in rows],
                                                      pa.timestamp("us", tz="UTC")),
                         "reason_code": pa.array([None] * len(rows), pa.string())})
    src = os.path.join(scratch_dir, "log")
    os.makedirs(src)
    pq.write_table(log([(1, 1, "placed", 0), (2, 2, "placed", 0), (3, 2, "delivered", 10)]),
                   os.path.join(src, "a.parquet"))
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    sla.start_sla_alerts(spark, src, out, ck).awaitTermination()
    assert sla.alerts_view(spark, out).count() == 0
    # Later traffic moves event time past the deadlines of orders 1 and 3; each alerts exactly once.
    pq.write_table(log([(4, 3, "placed", 120), (5, 1, "placed", 0)]), os.path.join(src, "b.parquet"))
    sla.start_sla_alerts(spark, src, out, ck).awaitTermination()
    # A copy of an old transition doesn't raise its alert again.
    pq.write_table(log([(6, 4, "placed", 240), (4, 3, "placed", 120), (1, 1, "placed", 0)]), os.path.join(src, "c.parquet"))
    sla.start_sla_alerts(spark, src, out, ck).awaitTermination()
    assert sorted(r["order_id"] for r in sla.alerts_view(spark, out).collect()) == [1, 3]
    breaches = {r["order_id"]: r for r in sla.breaches_view(spark, out).collect()}
    assert set(breaches) == {1, 3, 4} and breaches[1]["final_at"] is None


def event(data_root, changes):
    """One of the odd tables' events with other values in some columns."""
    row = pq.read_table(os.path.join(data_root, "odd", "app_events.parquet")).slice(0, 1).to_pylist()[0]
    return {**row, **changes}


def test_an_event_that_is_30_days_late_counts_once(spark, data_root, scratch_dir):
    import datetime as dt

    import pyarrow as pa
    schema = pq.read_schema(os.path.join(data_root, "odd", "app_events.parquet"))
    start, inbox = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc), os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)

    def deliver(name, rows):
        pq.write_table(pa.Table.from_pylist([event(data_root, {"event_id": i, "user_id": u, "event_name": "home_view", "event_timestamp": start + dt.timedelta(days=d)})
                                             for i, u, d in rows], schema), os.path.join(inbox, name))

    def run():
        events.start_event_dedup(spark, inbox, f"{scratch_dir}/table", f"{scratch_dir}/a", max_files_per_trigger=1).awaitTermination()
        events.start_live_event_counts(spark, inbox, f"{scratch_dir}/counts", f"{scratch_dir}/b", max_files_per_trigger=1).awaitTermination()
        return (sorted(r.event_id for r in events.event_log(spark, f"{scratch_dir}/table").read().collect()),
                {(r.window_start.day, r.events, r.users) for r in events.live_counts_view(spark, f"{scratch_dir}/counts").collect()})

    deliver("1.parquet", [(1, 7, 0), (2, 7, 30)])
    deliver("2.parquet", [(3, 7, 30), (4, 8, 0), (4, 8, 0), (1, 7, 0)])  # 4 is late, 1 a late copy
    assert run() == ([1, 2, 3, 4], {(1, 2, 2), (31, 2, 1)})
    deliver("3.parquet", [(4, 8, 0), (5, 8, 0), (2, 7, 30)])  # after a restart
    assert run() == ([1, 2, 3, 4, 5], {(1, 3, 2), (31, 2, 1)})


def test_a_replayed_batch_changes_nothing(spark, scratch_dir):
    from cartpulse.streaming.common import DailyLog
    log = DailyLog(spark, os.path.join(scratch_dir, "log"), "id int, at timestamp", "at")
    batches = [spark.sql(f"SELECT id, timestamp'2026-03-0{d} 10:00:00' AS at FROM VALUES {v} t(id)") for d, v in ((1, "(1), (2), (2)"), (1, "(2), (3)"))]
    for number in (0, 1, 1, 0, 1):
        log.append(log.new_rows(batches[number], number, ["id"]), number)
    assert sorted(r.id for r in log.read().collect()) == [1, 2, 3]
    assert [r.id for r in log.read(1).collect()] == [3]


def test_a_larger_batch_means_more_tasks_but_not_more_files(spark, scratch_dir, monkeypatch):
    from cartpulse.operators import shape
    from cartpulse.streaming.common import DailyLog
    monkeypatch.setattr(shape, "ROWS_PER_TASK", 10)
    log = DailyLog(spark, os.path.join(scratch_dir, "log"), "id bigint, at timestamp", "at")
    batch = spark.range(200).selectExpr("id % 190 AS id", "timestamp'2026-03-01' + make_interval(0, 0, 0, cast(id % 190 % 2 AS int)) AS at")
    new = log.new_rows(batch, 0, ["id"])
    assert new.rdd.getNumPartitions() == 20
    log.append(new, 0)
    assert sorted(r.id for r in log.read().collect()) == list(range(190))
    for day in ("2026-03-01", "2026-03-02"):
        assert len([f for f in os.listdir(f"{scratch_dir}/log/day={day}/batch_id=0") if f.endswith(".parquet")]) == 1


@pytest.mark.parametrize("order", ["ingested_at", "event_id"])
def test_streamed_sessions_equal_one_pass(spark, data_root, scratch_dir, order):
    from cartpulse.streaming import sessions
    odd, inbox = os.path.join(data_root, "odd"), os.path.join(scratch_dir, "inbox")
    split_by(os.path.join(odd, "app_events.parquet"), order, inbox, 3)
    sessions.start_sessions(spark, inbox, f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1).awaitTermination()
    assert_matches_sql(sessions.sessions_view(spark, f"{scratch_dir}/out"), odd, sessions.LIVE_SESSIONS_SQL)
