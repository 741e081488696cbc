"""Search and discovery: query quality, weekly top queries and products, search-led
sessions and response-time percentiles.

Queries are normalized (Unicode lower case, outer white space removed, inner runs
collapsed) so that case and spacing never split a query; plurals and accents
stay distinct. Weekly top-k lists filter on ``row_number() <= k``, which Spark
executes with a partial per-task limit before the shuffle, so a week with
millions of distinct queries still sends only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartpulse.functions.columns import count_when, norm_text, ratio, share_when, week_start
from cartpulse.operators.shape import conform
from cartpulse.sources.tables import Tables

# Unicode white space for DuckDB (RE2) patterns in the SQL restatements.
_WS_SQL = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"
_NORM_SQL = (f"lower(regexp_replace(regexp_replace(search_query, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), "
             f"'{_WS_SQL}+', ' ', 'g'))")


def search_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized query: searches, distinct users, zero-result rate and response times."""
    t = Tables(spark, data_dir)
    s = t.searches.withColumn("query", norm_text("search_query"))
    out = s.groupBy("query").agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct("user_id").alias("users"),
        share_when(F.col("result_count") == 0).alias("zero_result_rate"),
        F.avg("response_time_ms").alias("avg_response_ms"), F.max("response_time_ms").alias("max_response_ms"))
    return conform(out, "query string, searches bigint, users bigint, zero_result_rate double, "
                        "avg_response_ms double, max_response_ms int")


SEARCH_QUALITY_REPORT_SQL = f"""
SELECT {_NORM_SQL} AS query, count(*) AS searches, count(DISTINCT user_id) AS users,
       avg(CASE WHEN result_count = 0 THEN 1.0 ELSE 0.0 END) AS zero_result_rate,
       avg(response_time_ms) AS avg_response_ms, max(response_time_ms) AS max_response_ms
FROM searches GROUP BY 1
"""


def top_search_queries(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most searched normalized queries of each week (ties by query), with zero-result rate."""
    t = Tables(spark, data_dir)
    s = t.searches.select(week_start("searched_at").alias("week"), norm_text("search_query").alias("query"),
                          "result_count")
    g = s.groupBy("week", "query").agg(F.count(F.lit(1)).alias("searches"),
                                       share_when(F.col("result_count") == 0).alias("zero_result_rate"))
    w = Window.partitionBy("week").orderBy(F.col("searches").desc(), F.col("query").asc())
    out = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return conform(out, "week date, rank int, query string, searches bigint, zero_result_rate double")


TOP_SEARCH_QUERIES_SQL = f"""
WITH g AS (SELECT date_trunc('week', searched_at::DATE)::DATE AS week, {_NORM_SQL} AS query, count(*) AS searches,
                  avg(CASE WHEN result_count = 0 THEN 1.0 ELSE 0.0 END) AS zero_result_rate
           FROM searches GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY searches DESC, query) AS rank FROM g)
SELECT week, rank::INT AS rank, query, searches, zero_result_rate FROM r WHERE rank <= 20
"""


def search_session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether searching sessions add to cart and order after their first search, by week
    and by whether the session saw zero results.

    One aggregation per session suffices: a cart addition at or after the first
    search exists exactly when the latest cart addition is not before it.
    """
    t = Tables(spark, data_dir)
    ev = t.app_events.where(F.col("event_name").isin("search_submitted", "zero_results_seen", "add_to_cart",
                                                     "order_placed"))

    def ts_of(name):
        return F.when(F.col("event_name") == name, F.col("event_timestamp"))

    per = ev.groupBy("session_id").agg(
        F.min(ts_of("search_submitted")).alias("first_search_at"),
        F.max(F.col("event_name") == "zero_results_seen").alias("hit_zero"),
        F.max(ts_of("add_to_cart")).alias("last_cart_at"), F.max(ts_of("order_placed")).alias("last_order_at"))
    per = per.where(F.col("first_search_at").isNotNull())
    carted = F.coalesce(F.col("last_cart_at") >= F.col("first_search_at"), F.lit(False))
    ordered = F.coalesce(F.col("last_order_at") >= F.col("first_search_at"), F.lit(False))
    out = (per.groupBy(week_start("first_search_at").alias("week"), F.col("hit_zero"))
              .agg(F.count(F.lit(1)).alias("sessions"), count_when(carted).alias("carted"),
                   count_when(ordered).alias("ordered"))
              .withColumn("cart_rate", ratio("carted", "sessions"))
              .withColumn("order_rate", ratio("ordered", "sessions")))
    return conform(out, "week date, hit_zero boolean, sessions bigint, carted bigint, ordered bigint, "
                        "cart_rate double, order_rate double")


SEARCH_SESSION_CONVERSION_SQL = """
WITH s AS (SELECT session_id,
                  min(event_timestamp) FILTER (WHERE event_name = 'search_submitted') AS fs,
                  bool_or(event_name = 'zero_results_seen') AS hit_zero,
                  max(event_timestamp) FILTER (WHERE event_name = 'add_to_cart') AS lc,
                  max(event_timestamp) FILTER (WHERE event_name = 'order_placed') AS lo
           FROM app_events WHERE event_name IN ('search_submitted', 'zero_results_seen', 'add_to_cart', 'order_placed')
           GROUP BY 1)
SELECT date_trunc('week', fs::DATE)::DATE AS week, hit_zero, count(*) AS sessions,
       count(*) FILTER (WHERE lc >= fs) AS carted, count(*) FILTER (WHERE lo >= fs) AS ordered,
       (count(*) FILTER (WHERE lc >= fs))::DOUBLE / count(*) AS cart_rate,
       (count(*) FILTER (WHERE lo >= fs))::DOUBLE / count(*) AS order_rate
FROM s WHERE fs IS NOT NULL GROUP BY 1, 2
"""


def top_viewed_products(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most viewed products of each week (ties by product id) with distinct viewers,
    cart additions and the view-to-cart ratio; each event id counts once."""
    t = Tables(spark, data_dir)
    ev = (t.app_events.where(F.col("event_name").isin("product_viewed", "add_to_cart")
                             & F.col("product_id").isNotNull())
          .select("event_id", "event_name", "user_id", "product_id", "event_timestamp")
          .dropDuplicates(["event_id"]))
    view = F.col("event_name") == "product_viewed"
    g = (ev.groupBy(week_start("event_timestamp").alias("week"), "product_id")
           .agg(count_when(view).alias("views"), F.countDistinct(F.when(view, F.col("user_id"))).alias("views_users"),
                count_when(F.col("event_name") == "add_to_cart").alias("carts"))
           .where(F.col("views") > 0))
    w = Window.partitionBy("week").orderBy(F.col("views").desc(), F.col("product_id").asc())
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    out = (ranked.join(t.products.select("product_id", "product_name"), "product_id", "left")
                 .withColumn("cart_per_view", ratio("carts", "views")))
    return conform(out, "week date, rank int, product_id bigint, product_name string, views bigint, "
                        "views_users bigint, carts bigint, cart_per_view double")


TOP_VIEWED_PRODUCTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_name, user_id, product_id, event_timestamp FROM app_events
           WHERE event_name IN ('product_viewed', 'add_to_cart') AND product_id IS NOT NULL),
g AS (SELECT date_trunc('week', event_timestamp::DATE)::DATE AS week, product_id,
             count(*) FILTER (WHERE event_name = 'product_viewed') AS views,
             count(DISTINCT user_id) FILTER (WHERE event_name = 'product_viewed') AS views_users,
             count(*) FILTER (WHERE event_name = 'add_to_cart') AS carts
      FROM e GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY views DESC, product_id) AS rank FROM g WHERE views > 0)
SELECT r.week, r.rank::INT AS rank, r.product_id, p.product_name, r.views, r.views_users, r.carts,
       r.carts::DOUBLE / r.views AS cart_per_view
FROM r LEFT JOIN products p USING (product_id) WHERE r.rank <= 20
"""


def approx_search_latency_percentiles(spark: SparkSession, data_dir: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Weekly p50/p90/p99 of search response time from mergeable quantile summaries.

    ``percentile_approx`` keeps a summary per task and merges them per week;
    with ``accuracy=10000`` the rank error is at most 1/10000, far inside the
    0.01 bound, and every reported value is an observed response time.
    """
    t = Tables(spark, data_dir)
    s = t.searches
    q = F.percentile_approx("response_time_ms", [0.5, 0.9, 0.99], accuracy)
    out = (s.groupBy(week_start("searched_at").alias("week"))
            .agg(F.count(F.lit(1)).alias("searches"), q.alias("q"))
            .select("week", "searches", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                    F.col("q")[2].alias("p99_ms")))
    return conform(out, "week date, searches bigint, p50_ms int, p90_ms int, p99_ms int")


def search_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users search for next in the session after a search without results, and whether that one finds something
    and fills the cart before the search after it.

    Searches and cart events of a session are sorted together: a search filled the cart if a cart event comes right after it.
    """
    t = Tables(spark, data_dir)
    searches = t.searches.select("session_id", F.col("searched_at").alias("at"), F.lit(0).alias("cart"), F.col("search_id").alias("id"),
                                 "user_id", norm_text("search_query").alias("query"), "result_count")
    carts = t.app_events.filter(F.col("event_name") == "add_to_cart").select(
        "session_id", F.col("event_timestamp").alias("at"), F.lit(1).alias("cart"), F.col("event_id").alias("id"))
    session = Window.partitionBy("session_id")
    rows = (searches.unionByName(carts, allowMissingColumns=True)
                    .withColumn("carted", F.coalesce(F.lead("cart").over(session.orderBy("at", "cart", "id")), F.lit(0)))
                    .filter(F.col("cart") == 0))
    following = {f"next_{c}": F.lead(c).over(session.orderBy("at", "id")) for c in ("query", "result_count", "carted")}
    pairs = rows.withColumns(following).filter((F.col("result_count") == 0) & (F.col("next_query") != F.col("query")))
    out = pairs.groupBy("query", "next_query").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("user_id").alias("users"),
        count_when(F.col("next_result_count") > 0).alias("found"), F.sum("next_carted").alias("carted"))
    out = out.withColumn("share", ratio("pairs", F.sum("pairs").over(Window.partitionBy("query"))))
    return conform(out, "query string, next_query string, pairs bigint, users bigint, share double, found bigint, carted bigint")


SEARCH_REFORMULATIONS_SQL = f"""
WITH s AS (SELECT *, {_NORM_SQL} AS q FROM searches),
n AS (SELECT session_id, user_id, q, result_count, lead(q) OVER w AS next_q, lead(result_count) OVER w AS next_count,
             lead(searched_at) OVER w AS next_at, lead(searched_at, 2) OVER w AS end_at
      FROM s WINDOW w AS (PARTITION BY session_id ORDER BY searched_at, search_id)),
p AS (SELECT *, EXISTS (SELECT 1 FROM app_events e WHERE e.session_id = n.session_id AND e.event_name = 'add_to_cart'
                        AND e.event_timestamp >= n.next_at AND (n.end_at IS NULL OR e.event_timestamp < n.end_at)) AS in_cart
      FROM n WHERE result_count = 0 AND next_q <> q)
SELECT q AS query, next_q AS next_query, count(*) AS pairs, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY q) AS share, count(*) FILTER (WHERE next_count > 0) AS found,
       count(*) FILTER (WHERE in_cart) AS carted
FROM p GROUP BY 1, 2
"""
