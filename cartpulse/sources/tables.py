"""Declared schemas of the twelve raw tables and the reader used by every job.

Schemas are declared, never inferred: a job must fail loudly when a source
changes shape instead of silently reading a column as text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Column lists of the twelve raw tables, in storage order, as Spark DDL.
SCHEMAS_DDL: dict[str, str] = {
    "stores": (
        "store_id BIGINT, store_name STRING, city STRING, zone STRING, "
        "opened_at DATE, is_active BOOLEAN"
    ),
    "products": (
        "product_id BIGINT, product_name STRING, category STRING, subcategory STRING, "
        "brand STRING, mrp DECIMAL(10,2), base_selling_price DECIMAL(10,2), is_active BOOLEAN"
    ),
    "app_users": (
        "user_id BIGINT, first_seen_at TIMESTAMP, signup_completed_at TIMESTAMP, "
        "acquisition_channel STRING, campaign_name STRING, initial_city STRING, "
        "initial_platform STRING, device_tier STRING, is_serviceable BOOLEAN, "
        "acquisition_cost DECIMAL(10,2)"
    ),
    "app_sessions": (
        "session_id BIGINT, user_id BIGINT, session_started_at TIMESTAMP, "
        "session_ended_at TIMESTAMP, platform STRING, app_version STRING, device_type STRING, "
        "network_type STRING, city STRING, store_id BIGINT"
    ),
    "searches": (
        "search_id BIGINT, user_id BIGINT, session_id BIGINT, searched_at TIMESTAMP, "
        "search_query STRING, result_count INT, response_time_ms INT"
    ),
    "checkouts": (
        "checkout_id BIGINT, user_id BIGINT, session_id BIGINT, store_id BIGINT, "
        "checkout_started_at TIMESTAMP, checkout_ended_at TIMESTAMP, item_count INT, "
        "subtotal DECIMAL(12,2), delivery_fee DECIMAL(10,2), handling_fee DECIMAL(10,2), "
        "discount_amount DECIMAL(10,2), total_payable DECIMAL(12,2), "
        "estimated_delivery_minutes INT, checkout_outcome STRING, abandonment_stage STRING"
    ),
    "payments": (
        "payment_attempt_id BIGINT, checkout_id BIGINT, attempt_number INT, "
        "attempted_at TIMESTAMP, payment_method STRING, payment_provider STRING, "
        "payment_status STRING, failure_code STRING, failure_reason STRING, "
        "amount DECIMAL(12,2), processing_time_ms INT"
    ),
    "shop_orders": (
        "order_id BIGINT, checkout_id BIGINT, user_id BIGINT, store_id BIGINT, "
        "order_placed_at TIMESTAMP, confirmed_at TIMESTAMP, delivered_at TIMESTAMP, "
        "cancelled_at TIMESTAMP, final_status STRING, item_count INT, subtotal DECIMAL(12,2), "
        "delivery_fee DECIMAL(10,2), handling_fee DECIMAL(10,2), discount_amount DECIMAL(10,2), "
        "order_value DECIMAL(12,2), refund_amount DECIMAL(12,2), refund_status STRING, "
        "fulfillment_cost DECIMAL(10,2), payment_processing_cost DECIMAL(10,2), "
        "cancellation_actor STRING, cancellation_reason STRING"
    ),
    "order_lines": (
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
        "unit_price DECIMAL(10,2), unit_cost DECIMAL(10,2), item_discount DECIMAL(10,2), "
        "item_total DECIMAL(12,2), was_substituted BOOLEAN, was_available_at_checkout BOOLEAN"
    ),
    "order_status_log": (
        "status_event_id BIGINT, order_id BIGINT, order_status STRING, "
        "status_timestamp TIMESTAMP, reason_code STRING"
    ),
    "assignments": (
        "assignment_id BIGINT, experiment_id STRING, user_id BIGINT, variant STRING, "
        "assigned_at TIMESTAMP, first_exposed_at TIMESTAMP, eligibility_reason STRING"
    ),
    "app_events": (
        "event_id BIGINT, user_id BIGINT, session_id BIGINT, event_name STRING, "
        "event_timestamp TIMESTAMP, ingested_at TIMESTAMP, product_id BIGINT, "
        "search_id BIGINT, checkout_id BIGINT, payment_attempt_id BIGINT, order_id BIGINT, "
        "store_id BIGINT, screen_name STRING, event_properties STRING"
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS_DDL)

# What may be sold, one row per pack size of an item; kept beside the raw tables.
CATALOGUE_DDL = ("catalogue_id BIGINT, category STRING, subcategory STRING, item STRING, pack_size STRING, "
                 "brands ARRAY<STRING>, mrp_low DECIMAL(10,2), mrp_high DECIMAL(10,2)")

# Columns each table must always fill (its data contract).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "stores": ("store_id", "store_name", "city", "zone", "opened_at", "is_active"),
    "products": ("product_id", "product_name", "category", "subcategory", "brand", "mrp",
                 "base_selling_price", "is_active"),
    "app_users": ("user_id", "first_seen_at", "acquisition_channel", "initial_city",
                  "initial_platform", "is_serviceable", "acquisition_cost"),
    "app_sessions": ("session_id", "user_id", "session_started_at", "session_ended_at",
                     "platform", "app_version", "device_type", "city"),
    "searches": ("search_id", "user_id", "session_id", "searched_at", "search_query",
                 "result_count", "response_time_ms"),
    "checkouts": ("checkout_id", "user_id", "session_id", "store_id", "checkout_started_at",
                  "checkout_ended_at", "item_count", "subtotal", "delivery_fee",
                  "handling_fee", "discount_amount", "total_payable",
                  "estimated_delivery_minutes", "checkout_outcome"),
    "payments": ("payment_attempt_id", "checkout_id", "attempt_number", "attempted_at",
                 "payment_method", "payment_status", "amount", "processing_time_ms"),
    "shop_orders": ("order_id", "checkout_id", "user_id", "store_id", "order_placed_at",
                    "final_status", "item_count", "subtotal", "delivery_fee", "handling_fee",
                    "discount_amount", "order_value", "refund_amount", "refund_status",
                    "fulfillment_cost", "payment_processing_cost"),
    "order_lines": ("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                    "unit_cost", "item_discount", "item_total", "was_substituted",
                    "was_available_at_checkout"),
    "order_status_log": ("status_event_id", "order_id", "order_status", "status_timestamp"),
    "assignments": ("assignment_id", "experiment_id", "user_id", "variant", "assigned_at",
                    "eligibility_reason"),
    "app_events": ("event_id", "user_id", "session_id", "event_name", "event_timestamp",
                   "ingested_at", "event_properties"),
}

# The main timestamp of each table (null where a table has none).
MAIN_TIMESTAMP: dict[str, str | None] = {
    "stores": None,
    "products": None,
    "app_users": "first_seen_at",
    "app_sessions": "session_started_at",
    "searches": "searched_at",
    "checkouts": "checkout_started_at",
    "payments": "attempted_at",
    "shop_orders": "order_placed_at",
    "order_lines": None,
    "order_status_log": "status_timestamp",
    "assignments": "assigned_at",
    "app_events": "event_timestamp",
}


def schema_of(name: str) -> StructType:
    """Declared StructType of a raw table."""
    return StructType.fromDDL(SCHEMAS_DDL[name])


def columns_of(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a table, read from its DDL without a Spark session."""
    out, depth, token = [], 0, ""
    for ch in SCHEMAS_DDL[name] + ",":
        if ch == "," and depth == 0:
            col, typ = token.strip().split(" ", 1)
            out.append((col, typ.strip()))
            token = ""
            continue
        depth += {"(": 1, ")": -1}.get(ch, 0)
        token += ch
    return out


def key_of(name: str) -> str:
    """First column of a table: its row id."""
    return columns_of(name)[0][0]


def use_utc(spark: SparkSession) -> None:
    """All day, week and month boundaries of the reports are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` under its declared schema.

    Reading with an explicit schema skips footer-based inference and lets the
    parquet scan prune to the columns a job actually selects. A folder that
    holds a table only as ``<name>.csv`` (header CSV, empty field = null, as the
    snapshots write it) is read from there instead, converted under the same
    schema; a row with a value that does not convert fails the job that reads it.
    """
    use_utc(spark)
    try:
        return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    from cartpulse.sources.snapshots import read_csv

    path = f"{data_dir.rstrip('/')}/{name}.csv"
    rows = read_csv(spark, name, path)
    failed = F.raise_error(F.lit(f"{path} has rows that do not fit the schema of {name}"))
    return rows.filter(F.when(F.col("_bad"), failed.cast("boolean")).otherwise(True)).drop("_bad")


class Tables:
    """Lazy accessor: ``Tables(spark, dir).app_users`` reads on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS_DDL:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
