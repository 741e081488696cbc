"""Declared keys, row counts and numeric limits of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.columns import count_when
from cartpulse.operators.shape import conform
from cartpulse.session import job_dir
from cartpulse.sources.tables import TABLE_NAMES, Tables, key_of

# Keys besides the first column of each table.
MORE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("stores", ("store_name",)),
    ("app_sessions", ("session_id", "user_id")),
    ("checkouts", ("checkout_id", "user_id", "store_id")),
    ("payments", ("checkout_id", "attempt_number")),
    ("shop_orders", ("checkout_id",)),
    ("assignments", ("experiment_id", "user_id")),
]

# Tables with a fixed number of rows.
EXPECTED_ROWS = {"stores": 15, "products": 600}

# Numeric limits: rule -> table -> columns. The right side is 0 or another column of the row.
NUMERIC_RULES: dict[str, dict[str, tuple[str, ...]]] = {
    "> 0": {
        "products": ("mrp", "base_selling_price"),
        "checkouts": ("item_count", "estimated_delivery_minutes"),
        "payments": ("attempt_number", "amount"),
        "shop_orders": ("item_count",),
        "order_lines": ("quantity",),
    },
    ">= 0": {
        "app_users": ("acquisition_cost",),
        "searches": ("result_count", "response_time_ms"),
        "checkouts": ("subtotal", "delivery_fee", "handling_fee", "discount_amount", "total_payable"),
        "payments": ("processing_time_ms",),
        "shop_orders": ("subtotal", "order_value", "refund_amount", "fulfillment_cost", "payment_processing_cost"),
        "order_lines": ("unit_price", "unit_cost", "item_total"),
    },
    "<= mrp": {"products": ("base_selling_price",)},
    "<= order_value": {"shop_orders": ("refund_amount",)},
}


def declared_keys() -> list[tuple[str, tuple[str, ...]]]:
    return [(table, (key_of(table),)) for table in TABLE_NAMES] + MORE_KEYS


def repeated_keys(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row: ``rows, repeated_keys, surplus_rows``. A key with a null never repeats."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    repeats = complete & (F.col("_n") > 1)
    return (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), count_when(repeats).alias("repeated_keys"),
                     F.coalesce(F.sum(F.when(repeats, F.col("_n") - 1)), F.lit(0)).alias("surplus_rows")))


def key_and_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of every declared key, and the row counts of tables whose size is fixed.

    Rows are counted per key value inside the tasks that read them, so a value that repeats
    very often costs no more than any other.
    """
    t = Tables(spark, data_dir)
    found = [repeated_keys(getattr(t, table), columns).select(
        F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("key_columns"), "*",
        F.lit(EXPECTED_ROWS.get(table)).cast("bigint").alias("expected_rows")) for table, columns in declared_keys()]
    out = reduce(DataFrame.unionByName, found).withColumn(
        "passed", (F.col("repeated_keys") == 0) & (F.col("rows") == F.coalesce("expected_rows", "rows")))
    return conform(out, "table_name string, key_columns string, rows bigint, repeated_keys bigint, surplus_rows bigint, "
                        "expected_rows bigint, passed boolean")


def _key_sql(table: str, columns: tuple[str, ...]) -> str:
    names, expected = ", ".join(columns), EXPECTED_ROWS.get(table)
    filled = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    return f"""
SELECT '{table}' AS table_name, '{",".join(columns)}' AS key_columns, (SELECT count(*) FROM {table}) AS rows,
       count(*) AS repeated_keys, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
       {expected or "NULL"}::BIGINT AS expected_rows,
       count(*) = 0 AND {f"(SELECT count(*) FROM {table}) = {expected}" if expected else "true"} AS passed
FROM (SELECT count(*) AS n FROM {table} WHERE {filled} GROUP BY {names} HAVING count(*) > 1)"""


KEY_AND_COUNT_CHECK_SQL = "\nUNION ALL".join(_key_sql(table, columns) for table, columns in declared_keys())


def rules_of(table: str) -> list[tuple[str, str]]:
    """``(column, rule)`` for every limit of a table."""
    return [(column, rule) for rule, tables in NUMERIC_RULES.items() for column in tables.get(table, ())]


def holds(column: str, rule: str) -> Column:
    """Whether a value keeps its limit; null if it or what it is compared with is null."""
    sign, bound = rule.split(" ")
    other = F.lit(0) if bound == "0" else F.col(bound)
    return {">": F.col(column) > other, ">=": F.col(column) >= other, "<=": F.col(column) <= other}[sign]


def limit_counts(rows: DataFrame, table: str) -> DataFrame:
    """Checked and offending rows for each limit of one table, from one pass over it."""
    rules = rules_of(table)
    counts = rows.agg(*[F.struct(F.count(holds(c, r)).alias("checked"), count_when(~holds(c, r)).alias("violations")).alias(f"r{i}")
                        for i, (c, r) in enumerate(rules)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                 F.col(f"r{i}.checked").alias("checked"), F.col(f"r{i}.violations").alias("violations"))
        for i, (c, r) in enumerate(rules)])))


def offending_values(rows: DataFrame, table: str) -> DataFrame:
    """``table_name, row_id, column_name, rule, value`` of each value beyond its limit."""
    broken = F.array(*[F.when(~holds(c, r), F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                                                     F.col(c).cast("decimal(38,2)").alias("value"))) for c, r in rules_of(table)])
    return rows.select(F.lit(table).alias("table_name"), F.col(key_of(table)).alias("row_id"),
                       F.inline(F.filter(broken, lambda x: x.isNotNull())))


def numeric_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every numeric limit, and set the offending values aside as a table in the job's folder."""
    t = Tables(spark, data_dir)
    tables = [table for table in TABLE_NAMES if rules_of(table)]
    offending = reduce(DataFrame.unionByName, [offending_values(getattr(t, table), table) for table in tables])
    offending.write.mode("overwrite").parquet(job_dir(spark, "numeric-violations", data_dir))
    out = reduce(DataFrame.unionByName, [limit_counts(getattr(t, table), table) for table in tables])
    return conform(out, "table_name string, column_name string, rule string, checked bigint, violations bigint")


NUMERIC_RULE_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
    f"count({column} {rule}) AS checked, count(*) FILTER (WHERE NOT ({column} {rule})) AS violations FROM {table}"
    for table in TABLE_NAMES for column, rule in rules_of(table))
