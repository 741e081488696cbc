"""New-user funnels and journey paths over the first seven days.

Events are reduced to one row per user *before* meeting the user table: the
earliest timestamp of each stage is a conditional ``min``, which Spark
aggregates partially on the map side, so a hot user (the automation account
sends about a tenth of all events) never forms one large group. Because the
funnel windows have no lower bound, the earliest event of a stage lies inside
``[.., first_seen_at + 7 days]`` exactly when any event of that stage does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartpulse.functions.columns import count_when, plus_days, ratio, ts_lit
from cartpulse.operators.outcomes import eligible_new_users
from cartpulse.operators.shape import conform
from cartpulse.sources.tables import Tables

# Ordered first-touch funnel: output column and the event names that count for it.
FIRST_TOUCH_STAGES: list[tuple[str, tuple[str, ...]]] = [
    ("app_open", ("app_open",)),
    ("discovery", ("search_submitted", "category_viewed")),
    ("product_view", ("product_viewed",)),
    ("add_to_cart", ("add_to_cart",)),
    ("checkout", ("checkout_started",)),
    ("payment", ("payment_attempted",)),
    ("purchase", ("order_placed",)),
]

# Published funnel: one event name per stage, reached in any order.
UNORDERED_STAGES: list[str] = [
    "app_open", "search_submitted", "product_viewed", "add_to_cart",
    "checkout_started", "payment_attempted", "order_placed",
]

# Key stages of a journey path, in tie-break order.
JOURNEY_STAGES: list[str] = [
    "search_submitted", "category_viewed", "product_viewed", "add_to_cart",
    "checkout_started", "payment_attempted", "order_placed",
]


def stage_first_times(events: DataFrame, stages: list[tuple[str, tuple[str, ...]]]) -> DataFrame:
    """One row per user with the earliest timestamp of every stage (null if never)."""
    names = sorted({n for _, ev in stages for n in ev})
    ev = events.where(F.col("event_name").isin(names))
    return ev.groupBy("user_id").agg(*[
        F.min(F.when(F.col("event_name").isin(list(ev_names)), F.col("event_timestamp"))).alias(stage)
        for stage, ev_names in stages])


def funnel_first_touch(spark: SparkSession, data_dir: str, days: int = 7,
                       cohort_before: str = "2026-08-01 00:00:00") -> DataFrame:
    """Ordered seven-day funnel: stage k counts when its first occurrence is not earlier
    than the first occurrence of stage k-1 (ties pass). One row of user counts."""
    t = Tables(spark, data_dir)
    users = (eligible_new_users(t.app_users)
             .where(F.col("first_seen_at") < ts_lit(cohort_before))
             .select("user_id", "first_seen_at"))
    firsts = stage_first_times(t.app_events, FIRST_TOUCH_STAGES)
    df = users.join(firsts, "user_id")
    bound = plus_days("first_seen_at", days)
    reached = []
    prev_reached, prev_t = None, None
    for stage, _ in FIRST_TOUCH_STAGES:
        t_k = F.when(F.col(stage) <= bound, F.col(stage))
        if prev_reached is None:
            r = t_k.isNotNull()
        else:
            r = prev_reached & t_k.isNotNull() & (t_k >= prev_t)
        reached.append(count_when(r).alias(stage))
        prev_reached, prev_t = r, t_k
    out = df.agg(*reached)
    return conform(out, ", ".join(f"{s} bigint" for s, _ in FIRST_TOUCH_STAGES))


FUNNEL_FIRST_TOUCH_SQL = """
WITH u AS (SELECT user_id, first_seen_at FROM app_users
           WHERE is_serviceable AND signup_completed_at IS NOT NULL
             AND first_seen_at < TIMESTAMPTZ '2026-08-01 00:00:00+00'),
e AS (SELECT e.user_id, e.event_name, e.event_timestamp FROM app_events e JOIN u USING (user_id)
      WHERE e.event_timestamp <= u.first_seen_at + INTERVAL 7 DAY),
t AS (SELECT u.user_id,
        min(event_timestamp) FILTER (WHERE event_name = 'app_open') AS t1,
        min(event_timestamp) FILTER (WHERE event_name IN ('search_submitted', 'category_viewed')) AS t2,
        min(event_timestamp) FILTER (WHERE event_name = 'product_viewed') AS t3,
        min(event_timestamp) FILTER (WHERE event_name = 'add_to_cart') AS t4,
        min(event_timestamp) FILTER (WHERE event_name = 'checkout_started') AS t5,
        min(event_timestamp) FILTER (WHERE event_name = 'payment_attempted') AS t6,
        min(event_timestamp) FILTER (WHERE event_name = 'order_placed') AS t7
      FROM u LEFT JOIN e USING (user_id) GROUP BY u.user_id),
r AS (SELECT t1 IS NOT NULL AS r1,
        t1 IS NOT NULL AND coalesce(t2 >= t1, false) AS r2,
        t1 IS NOT NULL AND coalesce(t2 >= t1 AND t3 >= t2, false) AS r3,
        t1 IS NOT NULL AND coalesce(t2 >= t1 AND t3 >= t2 AND t4 >= t3, false) AS r4,
        t1 IS NOT NULL AND coalesce(t2 >= t1 AND t3 >= t2 AND t4 >= t3 AND t5 >= t4, false) AS r5,
        t1 IS NOT NULL AND coalesce(t2 >= t1 AND t3 >= t2 AND t4 >= t3 AND t5 >= t4 AND t6 >= t5, false) AS r6,
        t1 IS NOT NULL AND coalesce(t2 >= t1 AND t3 >= t2 AND t4 >= t3 AND t5 >= t4 AND t6 >= t5 AND t7 >= t6, false) AS r7
      FROM t)
SELECT count(*) FILTER (WHERE r1) AS app_open, count(*) FILTER (WHERE r2) AS discovery,
       count(*) FILTER (WHERE r3) AS product_view, count(*) FILTER (WHERE r4) AS add_to_cart,
       count(*) FILTER (WHERE r5) AS checkout, count(*) FILTER (WHERE r6) AS payment,
       count(*) FILTER (WHERE r7) AS purchase
FROM r
"""


def funnel_unordered(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Published seven-day funnel: a user reaches stage k when they have at least one event
    of every stage 1..k inside the window, in any order. One row per stage."""
    t = Tables(spark, data_dir)
    users = eligible_new_users(t.app_users).select("user_id", "first_seen_at")
    firsts = stage_first_times(t.app_events, [(s, (s,)) for s in UNORDERED_STAGES])
    df = users.join(firsts, "user_id", "left")
    bound = plus_days("first_seen_at", days)
    aggs, cum = [F.count(F.lit(1)).alias("eligible")], None
    for i, s in enumerate(UNORDERED_STAGES, start=1):
        has = F.coalesce(F.col(s) <= bound, F.lit(False))
        cum = has if cum is None else cum & has
        aggs.append(count_when(cum).alias(f"s{i}"))
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("stage_no"), F.lit(s).alias("stage"), F.col(f"s{i}").alias("users"),
                 (F.col(f"s{i - 1}") if i > 1 else F.lit(None).cast("bigint")).alias("prev_users"))
        for i, s in enumerate(UNORDERED_STAGES, start=1)])
    long = counts.select("eligible", F.inline(rows))
    out = (long.withColumn("step_conversion",
                           F.when(F.col("stage_no") == 1, F.lit(1.0))
                            .otherwise(ratio("users", "prev_users")))
               .withColumn("overall_conversion", ratio("users", "eligible"))
               .withColumn("drop_off", F.coalesce(F.col("prev_users") - F.col("users"), F.lit(0))))
    return conform(out, "stage_no int, stage string, users bigint, step_conversion double, "
                        "overall_conversion double, drop_off bigint")


FUNNEL_UNORDERED_SQL = """
WITH u AS (SELECT user_id, first_seen_at FROM app_users WHERE is_serviceable AND signup_completed_at IS NOT NULL),
f AS (SELECT u.user_id,
        bool_or(e.event_name = 'app_open') AS h1, bool_or(e.event_name = 'search_submitted') AS h2,
        bool_or(e.event_name = 'product_viewed') AS h3, bool_or(e.event_name = 'add_to_cart') AS h4,
        bool_or(e.event_name = 'checkout_started') AS h5, bool_or(e.event_name = 'payment_attempted') AS h6,
        bool_or(e.event_name = 'order_placed') AS h7
      FROM u LEFT JOIN app_events e ON e.user_id = u.user_id AND e.event_timestamp <= u.first_seen_at + INTERVAL 7 DAY
      GROUP BY u.user_id),
c AS (SELECT count(*) AS eligible,
        count(*) FILTER (WHERE h1) AS s1, count(*) FILTER (WHERE h1 AND h2) AS s2,
        count(*) FILTER (WHERE h1 AND h2 AND h3) AS s3, count(*) FILTER (WHERE h1 AND h2 AND h3 AND h4) AS s4,
        count(*) FILTER (WHERE h1 AND h2 AND h3 AND h4 AND h5) AS s5,
        count(*) FILTER (WHERE h1 AND h2 AND h3 AND h4 AND h5 AND h6) AS s6,
        count(*) FILTER (WHERE h1 AND h2 AND h3 AND h4 AND h5 AND h6 AND h7) AS s7 FROM f),
l AS (SELECT eligible, unnest([1, 2, 3, 4, 5, 6, 7]) AS stage_no,
             unnest(['app_open', 'search_submitted', 'product_viewed', 'add_to_cart', 'checkout_started',
                     'payment_attempted', 'order_placed']) AS stage,
             unnest([s1, s2, s3, s4, s5, s6, s7]) AS users,
             unnest([NULL, s1, s2, s3, s4, s5, s6]) AS prev FROM c)
SELECT stage_no::INT AS stage_no, stage, users,
       CASE WHEN stage_no = 1 THEN 1.0 WHEN prev > 0 THEN users::DOUBLE / prev END AS step_conversion,
       CASE WHEN eligible > 0 THEN users::DOUBLE / eligible END AS overall_conversion,
       coalesce(prev - users, 0) AS drop_off
FROM l
"""


def user_journey_paths(spark: SparkSession, data_dir: str, days: int = 7, top: int = 20) -> DataFrame:
    """The most common ordered paths of key stages in users' first seven days.

    A path lists each key stage once, in order of first occurrence inside
    ``[first_seen_at, first_seen_at + days]`` (ties by stage order), joined with
    ``>``. Shares are over users with any event in their window.
    """
    t = Tables(spark, data_dir)
    users = t.app_users.select("user_id", "first_seen_at")
    ev = t.app_events.select("user_id", "event_name", "event_timestamp")
    in_window = (ev.join(users, "user_id")
                 .where((F.col("event_timestamp") >= F.col("first_seen_at"))
                        & (F.col("event_timestamp") <= plus_days("first_seen_at", days))))
    per_user = in_window.groupBy("user_id").agg(*[
        F.min(F.when(F.col("event_name") == s, F.col("event_timestamp"))).alias(f"t{i}")
        for i, s in enumerate(JOURNEY_STAGES)])
    steps = F.array(*[F.struct(F.col(f"t{i}").alias("t"), F.lit(i).alias("o"), F.lit(s).alias("s"))
                      for i, s in enumerate(JOURNEY_STAGES)])
    ordered = F.array_sort(F.filter(steps, lambda x: x["t"].isNotNull()))
    paths = per_user.select(F.array_join(F.transform(ordered, lambda x: x["s"]), ">").alias("path"))
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("users"))
    # One row per distinct path: at most the ordered subsets of seven stages.
    counts = counts.withColumn("total", F.sum("users").over(Window.partitionBy()))
    top_rows = counts.orderBy(F.col("users").desc(), F.col("path").asc()).limit(top)
    out = (top_rows
           .withColumn("rank", F.row_number().over(Window.orderBy(F.col("users").desc(), F.col("path").asc())))
           .withColumn("share", ratio("users", "total")))
    return conform(out, "rank int, path string, users bigint, share double")


USER_JOURNEY_PATHS_SQL = """
WITH w AS (SELECT e.user_id, e.event_name, e.event_timestamp FROM app_events e JOIN app_users a USING (user_id)
           WHERE e.event_timestamp BETWEEN a.first_seen_at AND a.first_seen_at + INTERVAL 7 DAY),
k AS (SELECT user_id, event_name, min(event_timestamp) AS t,
             list_position(['search_submitted', 'category_viewed', 'product_viewed', 'add_to_cart',
                            'checkout_started', 'payment_attempted', 'order_placed'], event_name) AS o
      FROM w WHERE event_name IN ('search_submitted', 'category_viewed', 'product_viewed', 'add_to_cart',
                                  'checkout_started', 'payment_attempted', 'order_placed')
      GROUP BY user_id, event_name),
p AS (SELECT u.user_id, coalesce(string_agg(k.event_name, '>' ORDER BY k.t, k.o), '') AS path
      FROM (SELECT DISTINCT user_id FROM w) u LEFT JOIN k USING (user_id) GROUP BY u.user_id),
c AS (SELECT path, count(*) AS users FROM p GROUP BY 1)
SELECT (row_number() OVER (ORDER BY users DESC, path))::INT AS rank, path, users,
       users::DOUBLE / sum(users) OVER () AS share
FROM c ORDER BY users DESC, path LIMIT 20
"""
