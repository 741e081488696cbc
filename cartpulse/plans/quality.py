"""Data-contract checks over the raw tables.

Every check returns the offending rows, or one ``(check, count)`` row, as a
DataFrame; ``run_contract_suite`` evaluates the fixed suite in one Spark job
and raises naming every failing check. Null operands never offend: a check
that compares two columns ignores rows where either is null.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.columns import count_when, ratio, seconds_between
from cartpulse.operators.sequence import with_previous
from cartpulse.operators.shape import conform
from cartpulse.sources.tables import CATALOGUE_DDL, TABLE_NAMES, Tables, columns_of, key_of, table_path

TOLERANCE = 0.01  # one paisa

# Lifecycle rank of an order status; a transition to a lower rank is a regression.
STATUS_RANK = {"placed": 1, "confirmed": 2, "packed": 3, "out_for_delivery": 4, "delivered": 5, "cancelled": 5}

# Accepted values of enumerated columns: (table, column) -> values. Compared exactly.
ACCEPTED_VALUES: dict[tuple[str, str], tuple[str, ...]] = {
    ("app_users", "initial_platform"): ("Android", "iOS"),
    ("app_users", "device_tier"): ("low", "mid", "high"),
    ("app_sessions", "platform"): ("Android", "iOS"),
    ("app_sessions", "network_type"): ("Wi-Fi", "4G", "5G"),
    ("checkouts", "checkout_outcome"): ("abandoned", "payment_failed", "order_created"),
    ("payments", "payment_method"): ("UPI", "card", "wallet", "netbanking"),
    ("payments", "payment_status"): ("success", "failed", "pending"),
    ("shop_orders", "final_status"): ("delivered", "cancelled_by_user", "cancelled_by_store", "delivery_failed"),
    ("shop_orders", "refund_status"): ("none", "partial", "full"),
    ("order_status_log", "order_status"): ("placed", "confirmed", "packed", "out_for_delivery", "delivered",
                                           "cancelled"),
    ("assignments", "variant"): ("control", "treatment"),
}

# Declared relationships: (child table, child columns, parent table). Parent columns share the names.
RELATIONS: list[tuple[str, tuple[str, ...], str]] = [
    ("app_sessions", ("user_id",), "app_users"),
    ("searches", ("session_id", "user_id"), "app_sessions"),
    ("checkouts", ("session_id", "user_id"), "app_sessions"),
    ("checkouts", ("store_id",), "stores"),
    ("payments", ("checkout_id",), "checkouts"),
    ("shop_orders", ("checkout_id", "user_id", "store_id"), "checkouts"),
    ("order_lines", ("order_id",), "shop_orders"),
    ("order_lines", ("product_id",), "products"),
    ("order_status_log", ("order_id",), "shop_orders"),
    ("assignments", ("user_id",), "app_users"),
    ("app_events", ("session_id", "user_id"), "app_sessions"),
    ("app_events", ("product_id",), "products"),
    ("app_events", ("order_id",), "shop_orders"),
]

# Timestamp pairs that must be ordered: rule -> (table, earlier, later).
TIME_ORDER_RULES: dict[str, tuple[str, str, str]] = {
    "signup": ("app_users", "first_seen_at", "signup_completed_at"),
    "session": ("app_sessions", "session_started_at", "session_ended_at"),
    "checkout": ("checkouts", "checkout_started_at", "checkout_ended_at"),
    "exposure": ("assignments", "assigned_at", "first_exposed_at"),
    "delivery": ("shop_orders", "order_placed_at", "delivered_at"),
    "confirmation": ("shop_orders", "order_placed_at", "confirmed_at"),
}

# Text columns of the reference data checked for blanks and padding.
TEXT_COLUMNS: list[tuple[str, str]] = [
    ("stores", "store_name"), ("stores", "city"), ("stores", "zone"),
    ("products", "product_name"), ("products", "category"), ("products", "subcategory"),
    ("products", "brand"), ("searches", "search_query"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def header_expected() -> Column:
    """subtotal + delivery_fee + handling_fee - discount_amount."""
    return F.col("subtotal") + F.col("delivery_fee") + F.col("handling_fee") - F.col("discount_amount")


def line_expected() -> Column:
    """unit_price x quantity - item_discount."""
    return F.col("unit_price") * F.col("quantity") - F.col("item_discount")


def _off(recorded: Column, expected: Column) -> Column:
    return F.abs(recorded - expected) > F.lit(TOLERANCE)


def status_rank(c: str | Column) -> Column:
    m = F.create_map(*[x for k, v in STATUS_RANK.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, F.col(c) if isinstance(c, str) else c)


# --------------------------------------------------------------------------- row-level checks

def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once, and whether all copies are identical.

    Identity is tested as ``min(row) = max(row)`` over the whole row as a struct
    (nulls equal), an aggregate that Spark computes partially per task.
    """
    t = Tables(spark, data_dir)
    ev = t.app_events
    row = F.struct(*[F.col(c) for c in ev.columns])
    out = (ev.groupBy("event_id")
             .agg(F.count(F.lit(1)).alias("copies"), (F.min(row) == F.max(row)).alias("identical"))
             .where(F.col("copies") > 1))
    return conform(out, "event_id bigint, copies bigint, identical boolean")


DUPLICATE_EVENT_ROWS_SQL = """
SELECT event_id, count(*) AS copies, count(DISTINCT (user_id, session_id, event_name, event_timestamp, ingested_at,
       product_id, search_id, checkout_id, payment_attempt_id, order_id, store_id, screen_name, event_properties)) = 1
       AS identical
FROM app_events GROUP BY 1 HAVING count(*) > 1
"""


def _relation_name(child: str, cols: tuple[str, ...], parent: str) -> str:
    return f"{child}({','.join(cols)})>{parent}"


def orphan_counts(child: DataFrame, parent: DataFrame, cols: list[str], relation: str) -> DataFrame:
    """One row: child rows with a complete key, and those whose key has no parent row.

    Child rows are counted per key before the join: the partial aggregate runs map
    side, so a hot key (one product in a third of all events) reaches the join as
    one row per task, and the join reuses the aggregate's hash partitioning.
    """
    complete = (child.select(*cols).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")))
    keys = parent.select(*cols).distinct().withColumn("_hit", F.lit(True))
    joined = complete.join(keys, cols, "left")
    return joined.agg(F.lit(relation).alias("relation"),
                      F.coalesce(F.sum("_n"), F.lit(0)).alias("checked_rows"),
                      F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).alias("orphans"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose reference finds no parent, for every declared relationship."""
    t = Tables(spark, data_dir)
    frames = [orphan_counts(getattr(t, child), getattr(t, parent), list(cols), _relation_name(child, cols, parent))
              for child, cols, parent in RELATIONS]
    return conform(_union(frames), "relation string, checked_rows bigint, orphans bigint")


def _orphans_sql() -> str:
    parts = []
    for child, cols, parent in RELATIONS:
        nn = " AND ".join(f"c.{c} IS NOT NULL" for c in cols)
        on = " AND ".join(f"p.{c} = c.{c}" for c in cols)
        parts.append(f"SELECT '{_relation_name(child, cols, parent)}' AS relation, count(*) AS checked_rows, "
                     f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE {on})) AS orphans "
                     f"FROM {child} c WHERE {nn}")
    return "\nUNION ALL\n".join(parts)


ORPHAN_REFERENCES_SQL = _orphans_sql()


def amount_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts, orders and lines whose stored total differs from its parts by more than a paisa."""
    t = Tables(spark, data_dir)
    specs = [("checkouts", t.checkouts, header_expected(), F.col("total_payable")),
             ("shop_orders", t.shop_orders, header_expected(), F.col("order_value")),
             ("order_lines", t.order_lines, line_expected(), F.col("item_total"))]
    frames = []
    for name, df, expected, recorded in specs:
        frames.append(df.select(F.lit(name).alias("table_name"), F.col(key_of(name)).alias("row_id"),
                                expected.cast("decimal(38,2)").alias("expected"),
                                recorded.cast("decimal(38,2)").alias("recorded"))
                      .where(_off(F.col("recorded"), F.col("expected"))))
    out = _union(frames).withColumn("difference", F.col("recorded") - F.col("expected"))
    return conform(out, "table_name string, row_id bigint, expected decimal(38,2), recorded decimal(38,2), "
                        "difference decimal(38,2)")


AMOUNT_MISMATCH_ROWS_SQL = """
WITH r AS (
  SELECT 'checkouts' AS table_name, checkout_id AS row_id,
         (subtotal + delivery_fee + handling_fee - discount_amount)::DECIMAL(38,2) AS expected,
         total_payable::DECIMAL(38,2) AS recorded FROM checkouts
  UNION ALL SELECT 'shop_orders', order_id, (subtotal + delivery_fee + handling_fee - discount_amount)::DECIMAL(38,2),
         order_value::DECIMAL(38,2) FROM shop_orders
  UNION ALL SELECT 'order_lines', order_item_id, (unit_price * quantity - item_discount)::DECIMAL(38,2),
         item_total::DECIMAL(38,2) FROM order_lines)
SELECT table_name, row_id, expected, recorded, (recorded - expected)::DECIMAL(38,2) AS difference
FROM r WHERE abs(recorded - expected) > 0.01
"""


def order_lines_sum_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without lines, or whose subtotal or item count disagrees with their lines."""
    t = Tables(spark, data_dir)
    lines = t.order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("item_total").alias("lines_total"),
        F.sum(F.col("quantity").cast("bigint")).alias("lines_quantity"))
    df = t.shop_orders.select("order_id", "subtotal", "item_count").join(lines, "order_id", "left")
    no_lines = F.col("line_count").isNull()
    amount = F.coalesce(_off(F.col("subtotal"), F.col("lines_total")), F.lit(False))
    qty = F.coalesce(F.col("item_count") != F.col("lines_quantity"), F.lit(False))
    problem = (F.when(no_lines, F.lit("no_lines"))
                .when(amount & qty, F.lit("amount_and_quantity"))
                .when(amount, F.lit("amount")).when(qty, F.lit("quantity")))
    out = (df.withColumn("problem", problem).where(F.col("problem").isNotNull())
             .withColumn("line_count", F.coalesce("line_count", F.lit(0))))
    return conform(out, "order_id bigint, line_count bigint, lines_total decimal(22,2), subtotal decimal(12,2), "
                        "lines_quantity bigint, item_count int, problem string")


ORDER_LINES_SUM_MISMATCH_SQL = """
WITH l AS (SELECT order_id, count(*) AS n, sum(item_total) AS tot, sum(quantity)::BIGINT AS q FROM order_lines GROUP BY 1),
d AS (SELECT o.order_id, coalesce(l.n, 0) AS line_count, l.tot AS lines_total, o.subtotal, l.q AS lines_quantity,
             o.item_count,
             CASE WHEN l.n IS NULL THEN 'no_lines'
                  WHEN abs(o.subtotal - l.tot) > 0.01 AND o.item_count <> l.q THEN 'amount_and_quantity'
                  WHEN abs(o.subtotal - l.tot) > 0.01 THEN 'amount'
                  WHEN o.item_count <> l.q THEN 'quantity' END AS problem
      FROM shop_orders o LEFT JOIN l USING (order_id))
SELECT * FROM d WHERE problem IS NOT NULL
"""


def status_sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status transitions that move an order backwards (rank or time), judged against the
    previous transition of the same order by status_event_id."""
    t = Tables(spark, data_dir)
    log = t.order_status_log.select("status_event_id", "order_id", "order_status", "status_timestamp")
    df = with_previous(log, "order_id", ["status_event_id"], ["order_status", "status_timestamp"])
    rank_back = F.coalesce(status_rank("order_status") < status_rank("previous_order_status"), F.lit(False))
    time_back = F.coalesce(F.col("status_timestamp") < F.col("previous_status_timestamp"), F.lit(False))
    kind = (F.when(rank_back & time_back, F.lit("rank_and_time")).when(rank_back, F.lit("rank"))
             .when(time_back, F.lit("time")))
    out = (df.withColumn("kind", kind).where(F.col("kind").isNotNull())
             .withColumnRenamed("previous_order_status", "previous_status")
             .withColumnRenamed("previous_status_timestamp", "previous_timestamp"))
    return conform(out, "status_event_id bigint, order_id bigint, order_status string, previous_status string, "
                        "status_timestamp timestamp, previous_timestamp timestamp, kind string")


_RANK_SQL = ("CASE {c} WHEN 'placed' THEN 1 WHEN 'confirmed' THEN 2 WHEN 'packed' THEN 3 "
             "WHEN 'out_for_delivery' THEN 4 WHEN 'delivered' THEN 5 WHEN 'cancelled' THEN 5 END")

STATUS_SEQUENCE_VIOLATIONS_SQL = f"""
WITH p AS (SELECT status_event_id, order_id, order_status, status_timestamp,
                  lag(order_status) OVER w AS previous_status, lag(status_timestamp) OVER w AS previous_timestamp
           FROM order_status_log WINDOW w AS (PARTITION BY order_id ORDER BY status_event_id)),
k AS (SELECT *, coalesce({_RANK_SQL.format(c='order_status')} < {_RANK_SQL.format(c='previous_status')}, false) AS rb,
             coalesce(status_timestamp < previous_timestamp, false) AS tb FROM p)
SELECT status_event_id, order_id, order_status, previous_status, status_timestamp, previous_timestamp,
       CASE WHEN rb AND tb THEN 'rank_and_time' WHEN rb THEN 'rank' ELSE 'time' END AS kind
FROM k WHERE rb OR tb
"""


def timestamp_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose later timestamp is strictly before the earlier one, per rule."""
    t = Tables(spark, data_dir)
    frames = []
    for rule, (table, earlier, later) in TIME_ORDER_RULES.items():
        frames.append(getattr(t, table).where(F.col(later) < F.col(earlier)).select(
            F.lit(rule).alias("rule"), F.col(key_of(table)).alias("row_id"), F.col(earlier).alias("earlier_at"),
            F.col(later).alias("later_at"), seconds_between(earlier, later).alias("gap_seconds")))
    return conform(_union(frames), "rule string, row_id bigint, earlier_at timestamp, later_at timestamp, "
                                   "gap_seconds double")


def _time_rules_sql() -> str:
    parts = []
    for rule, (table, earlier, later) in TIME_ORDER_RULES.items():
        parts.append(f"SELECT '{rule}' AS rule, {key_of(table)} AS row_id, {earlier} AS earlier_at, {later} AS later_at, "
                     f"(epoch_us({earlier}) - epoch_us({later})) / 1e6 AS gap_seconds FROM {table} "
                     f"WHERE {later} < {earlier}")
    return "\nUNION ALL\n".join(parts)


TIMESTAMP_ORDER_VIOLATIONS_SQL = _time_rules_sql()


def one_order_per_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts with several orders, with an order but no order_created outcome, or
    with an order but no checkout row."""
    t = Tables(spark, data_dir)
    per = t.shop_orders.groupBy("checkout_id").agg(F.count(F.lit(1)).alias("orders"))
    c = t.checkouts.select("checkout_id", "checkout_outcome", F.lit(True).alias("_has"))
    df = per.join(c, "checkout_id", "left")
    problem = (F.when(F.col("orders") > 1, F.lit("several_orders"))
                .when(F.col("_has").isNull(), F.lit("missing_checkout"))
                .when(~F.col("checkout_outcome").eqNullSafe(F.lit("order_created")), F.lit("outcome")))
    out = df.withColumn("problem", problem).where(F.col("problem").isNotNull())
    return conform(out, "checkout_id bigint, orders bigint, checkout_outcome string, problem string")


ONE_ORDER_PER_CHECKOUT_SQL = """
WITH o AS (SELECT checkout_id, count(*) AS orders FROM shop_orders GROUP BY 1),
d AS (SELECT o.checkout_id, o.orders, c.checkout_outcome,
             CASE WHEN o.orders > 1 THEN 'several_orders' WHEN c.checkout_id IS NULL THEN 'missing_checkout'
                  WHEN c.checkout_outcome IS DISTINCT FROM 'order_created' THEN 'outcome' END AS problem
      FROM o LEFT JOIN checkouts c USING (checkout_id))
SELECT * FROM d WHERE problem IS NOT NULL
"""


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of enumerated columns outside their accepted lists (exact match; null accepted)."""
    t = Tables(spark, data_dir)
    frames = []
    for (table, column), values in ACCEPTED_VALUES.items():
        frames.append(getattr(t, table).where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
                      .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"))
    return conform(_union(frames), "table_name string, column_name string, value string, rows bigint")


def _accepted_sql() -> str:
    parts = []
    for (table, column), values in ACCEPTED_VALUES.items():
        vals = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS rows "
                     f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({vals}) GROUP BY {column}")
    return "\nUNION ALL\n".join(parts)


ACCEPTED_VALUE_VIOLATIONS_SQL = _accepted_sql()

_WS_CLASS = r"(?U)\s"


def blank_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference text column: blank values (null, empty or only white space), values
    padded with white space, and the longest value in characters."""
    t = Tables(spark, data_dir)
    frames = []
    for table, column in TEXT_COLUMNS:
        c = F.col(column)
        blank = c.isNull() | F.regexp_like(c, F.lit(f"^{_WS_CLASS}*$"))
        padded = ~blank & F.regexp_like(c, F.lit(f"^{_WS_CLASS}|{_WS_CLASS}$"))
        frames.append(getattr(t, table).agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            count_when(blank).alias("blank_rows"), count_when(padded).alias("padded_rows"),
            F.max(F.char_length(c)).alias("longest")))
    return conform(_union(frames), "table_name string, column_name string, blank_rows bigint, padded_rows bigint, "
                                   "longest int")


def _blank_sql() -> str:
    ws = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"
    parts = []
    for table, column in TEXT_COLUMNS:
        blank = f"({column} IS NULL OR regexp_full_match({column}, '{ws}*'))"
        parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                     f"count(*) FILTER (WHERE {blank}) AS blank_rows, "
                     f"count(*) FILTER (WHERE NOT {blank} AND regexp_matches({column}, '^{ws}|{ws}$')) AS padded_rows, "
                     f"max(length({column}))::INT AS longest FROM {table}")
    return "\nUNION ALL\n".join(parts)


BLANK_TEXT_CHECK_SQL = _blank_sql()


def store_coverage_check(spark: SparkSession, data_dir: str, expected: int = 3,
                         latest_open: str = "2026-01-01") -> DataFrame:
    """Stores per city against the expected count, late openings, names used by more than
    one store, and inactive stores."""
    t = Tables(spark, data_dir)
    s = t.stores
    dup_names = (s.groupBy("store_name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                 .select("store_name", F.lit(True).alias("_dup")))
    df = s.join(dup_names, "store_name", "left")
    out = (df.groupBy("city").agg(
        F.count(F.lit(1)).alias("stores"),
        count_when(F.col("opened_at") > F.to_date(F.lit(latest_open))).alias("opened_late"),
        F.countDistinct(F.when(F.col("_dup"), F.col("store_name"))).alias("duplicate_names"),
        count_when(~F.col("is_active")).alias("inactive"))
        .withColumn("expected", F.lit(expected))
        .withColumn("count_ok", F.col("stores") == F.col("expected")))
    return conform(out, "city string, stores bigint, expected int, count_ok boolean, opened_late bigint, "
                        "duplicate_names bigint, inactive bigint")


STORE_COVERAGE_CHECK_SQL = """
WITH d AS (SELECT store_name FROM stores GROUP BY 1 HAVING count(*) > 1)
SELECT city, count(*) AS stores, 3 AS expected, count(*) = 3 AS count_ok,
       count(*) FILTER (WHERE opened_at > DATE '2026-01-01') AS opened_late,
       count(DISTINCT s.store_name) FILTER (WHERE d.store_name IS NOT NULL) AS duplicate_names,
       count(*) FILTER (WHERE NOT is_active) AS inactive
FROM stores s LEFT JOIN d USING (store_name) GROUP BY city
"""


def _profile_value(c: Column, type_name: str) -> tuple[Column, Column]:
    """A value as (num, text) with exactly one side set (both null for null): whole
    numbers, flags, dates and timestamps map one-to-one onto 64-bit numbers, which
    group faster than their text; other values keep their exact text."""
    num = {"long": c, "integer": c.cast("bigint"), "short": c.cast("bigint"), "byte": c.cast("bigint"),
           "boolean": c.cast("bigint"), "date": F.unix_date(c).cast("bigint"),
           "timestamp": F.unix_micros(c)}.get(type_name)
    if num is not None:
        return num.alias("num"), F.lit(None).cast("string").alias("text")
    return F.lit(None).cast("bigint").alias("num"), c.cast("string").alias("text")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every table: rows, nulls, null share and exact distinct non-null values.

    Every table is unpivoted to (table, column, value-as-text) cells inside its
    tasks; the cells of all tables are reduced together, first by value (partial
    aggregation collapses repeated values before the shuffle) and then by column,
    so the whole profile costs two shuffles however many tables and columns there
    are. The declared schemas supply the row list, so an empty table still gets
    its rows (with zero counts).
    """
    t = Tables(spark, data_dir)
    cells = []
    for table in TABLE_NAMES:
        df = getattr(t, table)
        pairs = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(i).alias("position"),
                                   *_profile_value(F.col(f.name), f.dataType.typeName()))
                          for i, f in enumerate(df.schema.fields, start=1)])
        cells.append(df.select(F.inline(pairs)))
    keys = ["table_name", "position"]
    vals = _union(cells).groupBy(*keys, "num", "text").agg(F.count(F.lit(1)).alias("n"))
    is_null = F.col("num").isNull() & F.col("text").isNull()
    per = vals.groupBy(*keys).agg(
        F.sum("n").alias("rows"), F.sum(F.when(is_null, F.col("n"))).alias("nulls"),
        F.count(F.when(~is_null, 1)).alias("distinct_values"))
    columns = spark.createDataFrame(
        [(table, c, i) for table in TABLE_NAMES for i, (c, _) in enumerate(columns_of(table), start=1)],
        "table_name string, column_name string, position int")
    out = (columns.join(per, keys, "left")
           .select("table_name", "column_name", "position",
                   *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")])
           .withColumn("null_share", ratio("nulls", "rows")))
    return conform(out, "table_name string, column_name string, position int, rows bigint, nulls bigint, "
                        "null_share double, distinct_values bigint")


def _null_profile_sql() -> str:
    parts = []
    for table in TABLE_NAMES:
        for i, (c, _) in enumerate(columns_of(table), start=1):
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i} AS position, count(*) AS rows, "
                         f"count(*) - count({c}) AS nulls, (count(*) - count({c}))::DOUBLE / count(*) AS null_share, "
                         f"count(DISTINCT {c}) AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


# --------------------------------------------------------------------------- the contract suite

SUITE_CHECKS = (
    "duplicate_event_rows", "session_end_before_start", "signup_before_first_seen", "exposure_before_assignment",
    "checkout_total_mismatch", "order_value_mismatch", "line_total_mismatch", "order_without_lines",
    "line_unknown_product", "order_lines_sum_mismatch", "price_above_mrp", "negative_acquisition_cost",
    "event_unknown_session", "status_regression",
)


def _count(name: str, df: DataFrame, cond: Column | None = None) -> DataFrame:
    agg = F.count(F.lit(1)) if cond is None else count_when(cond)
    return df.agg(F.lit(name).alias("check_name"), agg.alias("violations"))


def _orphan_check(name: str, child: DataFrame, parent: DataFrame, cols: list[str]) -> DataFrame:
    return orphan_counts(child, parent, cols, name).select(F.col("relation").alias("check_name"),
                                                           F.col("orphans").alias("violations"))


def contract_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fixed contract check with its violation count; ``passed`` when 0."""
    t = Tables(spark, data_dir)
    ev = t.app_events
    lines = t.order_lines
    orders = t.shop_orders
    order_ids = lines.select("order_id").distinct()
    line_sums = lines.groupBy("order_id").agg(F.sum("item_total").alias("_tot"))
    log = t.order_status_log.select("status_event_id", "order_id", "order_status")
    prev = with_previous(log, "order_id", ["status_event_id"], ["order_status"])
    frames = [
        ev.agg(F.lit("duplicate_event_rows").alias("check_name"),
               (F.count(F.lit(1)) - F.countDistinct("event_id")).alias("violations")),
        _count("session_end_before_start", t.app_sessions, F.col("session_ended_at") < F.col("session_started_at")),
        _count("signup_before_first_seen", t.app_users, F.col("signup_completed_at") < F.col("first_seen_at")),
        _count("exposure_before_assignment", t.assignments, F.col("first_exposed_at") < F.col("assigned_at")),
        _count("checkout_total_mismatch", t.checkouts, _off(F.col("total_payable"), header_expected())),
        _count("order_value_mismatch", orders, _off(F.col("order_value"), header_expected())),
        _count("line_total_mismatch", lines, _off(F.col("item_total"), line_expected())),
        _count("order_without_lines", orders.join(order_ids, "order_id", "left_anti")),
        _orphan_check("line_unknown_product", lines, t.products, ["product_id"]),
        _count("order_lines_sum_mismatch", orders.join(line_sums, "order_id"), _off(F.col("subtotal"), F.col("_tot"))),
        _count("price_above_mrp", t.products, F.col("base_selling_price") > F.col("mrp")),
        _count("negative_acquisition_cost", t.app_users, F.col("acquisition_cost") < 0),
        _orphan_check("event_unknown_session", ev, t.app_sessions, ["session_id", "user_id"]),
        _count("status_regression", prev, status_rank("order_status") < status_rank("previous_order_status")),
    ]
    out = _union(frames).withColumn("passed", F.col("violations") == 0)
    return conform(out, "check_name string, violations bigint, passed boolean")


def contract_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract suite as a report (one row per check); see ``run_contract_suite`` to fail on violations."""
    return contract_checks(spark, data_dir)


class ContractViolation(AssertionError):
    """Raised when at least one data-contract check has violations."""


def enforced(checks: DataFrame) -> DataFrame:
    """``checks`` (``check_name, violations``), unless one has violations: then the job that reads them ends with an
    error that names all of those. Counts and verdict are one plan, so nothing is computed twice."""
    failing = F.array_sort(F.collect_list(F.when(F.col("violations") > 0, F.concat("check_name", F.lit(" ("), "violations", F.lit(")"))))
                           .over(Window.partitionBy(F.lit(1))))  # one row per check
    stop = F.raise_error(F.concat(F.lit("data-contract checks failed: "), F.array_join("_failing", ", ")))
    return (checks.withColumn("_failing", failing)
                  .where(F.when(F.size("_failing") > 0, stop.cast("boolean")).otherwise(True)).drop("_failing"))


def run_contract_suite(spark: SparkSession, data_dir: str) -> list[tuple[str, int]]:
    """Evaluate every check in one job; raise naming every failing check."""
    try:
        return [(r["check_name"], r["violations"]) for r in enforced(contract_checks(spark, data_dir)).collect()]
    except PySparkException as error:
        found = re.search(r"data-contract checks failed: [^\n]*\)", str(error))
        if not found:
            raise
        raise ContractViolation(found.group()) from error


CONTRACT_CHECK_SUITE_SQL = f"""
WITH s AS (
  SELECT 'duplicate_event_rows' AS check_name, count(*) - count(DISTINCT event_id) AS violations FROM app_events
  UNION ALL SELECT 'session_end_before_start', count(*) FILTER (WHERE session_ended_at < session_started_at) FROM app_sessions
  UNION ALL SELECT 'signup_before_first_seen', count(*) FILTER (WHERE signup_completed_at < first_seen_at) FROM app_users
  UNION ALL SELECT 'exposure_before_assignment', count(*) FILTER (WHERE first_exposed_at < assigned_at) FROM assignments
  UNION ALL SELECT 'checkout_total_mismatch',
    count(*) FILTER (WHERE abs(total_payable - (subtotal + delivery_fee + handling_fee - discount_amount)) > 0.01)
    FROM checkouts
  UNION ALL SELECT 'order_value_mismatch',
    count(*) FILTER (WHERE abs(order_value - (subtotal + delivery_fee + handling_fee - discount_amount)) > 0.01)
    FROM shop_orders
  UNION ALL SELECT 'line_total_mismatch',
    count(*) FILTER (WHERE abs(item_total - (unit_price * quantity - item_discount)) > 0.01) FROM order_lines
  UNION ALL SELECT 'order_without_lines', count(*) FROM shop_orders o
    WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
  UNION ALL SELECT 'line_unknown_product', count(*) FROM order_lines l
    WHERE l.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
  UNION ALL SELECT 'order_lines_sum_mismatch', count(*) FROM shop_orders o
    JOIN (SELECT order_id, sum(item_total) AS t FROM order_lines GROUP BY 1) l USING (order_id)
    WHERE abs(o.subtotal - l.t) > 0.01
  UNION ALL SELECT 'price_above_mrp', count(*) FILTER (WHERE base_selling_price > mrp) FROM products
  UNION ALL SELECT 'negative_acquisition_cost', count(*) FILTER (WHERE acquisition_cost < 0) FROM app_users
  UNION ALL SELECT 'event_unknown_session', count(*) FROM app_events e
    WHERE e.session_id IS NOT NULL AND e.user_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM app_sessions s WHERE s.session_id = e.session_id AND s.user_id = e.user_id)
  UNION ALL SELECT 'status_regression', count(*) FILTER (WHERE
      {_RANK_SQL.format(c='order_status')} < {_RANK_SQL.format(c='prev')})
    FROM (SELECT order_status, lag(order_status) OVER (PARTITION BY order_id ORDER BY status_event_id) AS prev
          FROM order_status_log))
SELECT check_name, violations, violations = 0 AS passed FROM s
"""


# --------------------------------------------------------------------------- catalogue

def catalogue_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every product against the table of what may be sold.

    The group of a product is its category and subcategory. A catalogue row fits if brand, item and pack size make
    up the product's name, whatever its case and outer blanks. Flags: the group exists; the brand is allowed in it;
    some row fits; the label price lies in the range of a fitting row. ``conforms`` is all four.
    """
    t = Tables(spark, data_dir)
    allowed = spark.read.schema(CATALOGUE_DDL).parquet(table_path(data_dir, "catalogue")).select(
        F.col("category").alias("_c"), F.col("subcategory").alias("_s"), "item", "pack_size", "brands", "mrp_low", "mrp_high")
    same = (F.col("category") == F.col("_c")) & (F.col("subcategory") == F.col("_s"))
    fits = (F.lower(F.concat_ws(" ", "brand", "item", "pack_size")) == F.lower(F.regexp_replace("product_name", r"^\s+|\s+$", ""))
            ) & F.col("brand").isNotNull() & F.col("item").isNotNull() & F.col("pack_size").isNotNull()

    def any_row(condition: Column) -> Column:
        return F.coalesce(F.bool_or(condition), F.lit(False))

    out = (t.products.join(allowed, same, "left").groupBy("product_id").agg(
        any_row(F.col("_c").isNotNull()).alias("group_ok"),
        any_row(F.array_contains("brands", F.col("brand"))).alias("brand_ok"), any_row(fits).alias("pack_ok"),
        any_row(fits & F.col("mrp").between(F.col("mrp_low"), F.col("mrp_high"))).alias("price_ok"))
        .withColumn("conforms", F.col("group_ok") & F.col("brand_ok") & F.col("pack_ok") & F.col("price_ok")))
    return conform(out, "product_id bigint, group_ok boolean, brand_ok boolean, pack_ok boolean, price_ok boolean, "
                        "conforms boolean")


CATALOGUE_CONFORMANCE_SQL = r"""
WITH j AS (
  SELECT p.*, c.catalogue_id, c.brands, c.mrp_low, c.mrp_high,
         lower(p.brand || ' ' || c.item || ' ' || c.pack_size) = lower(regexp_replace(p.product_name, '^\s+|\s+$', '', 'g')) AS fits
  FROM products p LEFT JOIN catalogue c ON p.category = c.category AND p.subcategory = c.subcategory),
g AS (
  SELECT product_id, coalesce(bool_or(catalogue_id IS NOT NULL), false) AS group_ok,
         coalesce(bool_or(list_contains(brands, brand)), false) AS brand_ok, coalesce(bool_or(fits), false) AS pack_ok,
         coalesce(bool_or(fits AND mrp BETWEEN mrp_low AND mrp_high), false) AS price_ok
  FROM j GROUP BY product_id)
SELECT *, group_ok AND brand_ok AND pack_ok AND price_ok AS conforms FROM g
"""
