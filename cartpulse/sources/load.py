"""Raw table load: declared schemas, row validation, typed tables and quarantine.

Every source row ends in exactly one place: the typed table of the same name,
or its quarantine with the names of the rules it broke. Only verbatim repeats
of app_events rows are dropped (one kept per set of identical copies). Row
counts are taken with ``observe`` while the outputs are written, so counting
costs no extra pass over the data; rows read come from the parquet footers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartpulse.operators.shape import dealt
from cartpulse.session import job_dir
from cartpulse.sources.tables import REQUIRED_COLUMNS, TABLE_NAMES, read_table

# Enumerated columns checked at load, with their accepted values (exact match, null passes).
LOAD_ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("app_sessions", "platform"): ("Android", "iOS"),
    ("app_users", "device_tier"): ("low", "mid", "high"),
    ("app_sessions", "network_type"): ("Wi-Fi", "4G", "5G"),
    ("checkouts", "checkout_outcome"): ("abandoned", "payment_failed", "order_created"),
    ("payments", "payment_method"): ("UPI", "card", "wallet", "netbanking"),
    ("payments", "payment_status"): ("success", "failed", "pending"),
    ("shop_orders", "final_status"): ("delivered", "cancelled_by_user", "cancelled_by_store", "delivery_failed"),
    ("shop_orders", "refund_status"): ("none", "partial", "full"),
    ("assignments", "variant"): ("control", "treatment"),
}

# End timestamps that must not precede their start: table -> [(rule, start, end)].
LOAD_ORDER_RULES: dict[str, list[tuple[str, str, str]]] = {
    "app_sessions": [("session_end_before_start", "session_started_at", "session_ended_at")],
    "checkouts": [("checkout_end_before_start", "checkout_started_at", "checkout_ended_at")],
    "assignments": [("exposure_before_assignment", "assigned_at", "first_exposed_at")],
    "app_users": [("signup_before_first_seen", "first_seen_at", "signup_completed_at")],
}


def _money_rules(table: str) -> list[tuple[str, Column]]:
    header = F.col("subtotal") + F.col("delivery_fee") + F.col("handling_fee") - F.col("discount_amount")
    if table == "checkouts":
        return [("total_mismatch", F.abs(F.col("total_payable") - header) > 0.01)]
    if table == "shop_orders":
        return [("total_mismatch", F.abs(F.col("order_value") - header) > 0.01)]
    if table == "order_lines":
        line = F.col("unit_price") * F.col("quantity") - F.col("item_discount")
        return [("total_mismatch", F.abs(F.col("item_total") - line) > 0.01)]
    if table == "products":
        return [("price_above_mrp", F.col("base_selling_price") > F.col("mrp"))]
    if table == "app_users":
        return [("negative_acquisition_cost", F.col("acquisition_cost") < 0)]
    return []


def row_rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, condition that is true when the row breaks it) for one table."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS[table]]
    rules += [(f"accepted_values:{c}", F.col(c).isNotNull() & ~F.col(c).isin(list(vals)))
              for (t, c), vals in LOAD_ENUMS.items() if t == table]
    rules += [(name, F.col(end) < F.col(start)) for name, start, end in LOAD_ORDER_RULES.get(table, [])]
    rules += _money_rules(table)
    return rules


def validate(df: DataFrame, table: str) -> DataFrame:
    """Add ``broken_rules``: names of the rules a row breaks (empty when valid)."""
    checks = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in row_rules(table)]
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array().cast("array<string>")
    return df.withColumn("broken_rules", broken)


def load_table(spark: SparkSession, data_dir: str, table: str, out_dir: str) -> dict[str, int]:
    """Validate one table and write ``typed/<table>`` and ``quarantine/<table>`` (overwrite)."""
    src = read_table(spark, data_dir, table)
    rows_read = src.count()
    dedup = table == "app_events"
    checked = validate(dealt(src, rows_read, *src.columns).dropDuplicates() if dedup else src, table)
    # Both outputs come from the same rows: when they cost a de-duplicating shuffle,
    # keep them (memory, spilling to disk) for the second write instead of shuffling
    # again; lost blocks are recomputed from lineage. Plain tables are just re-scanned.
    if dedup:
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed_obs, quar_obs = Observation(f"typed_{table}"), Observation(f"quarantine_{table}")
        typed = checked.where(F.size("broken_rules") == 0).drop("broken_rules")
        typed.observe(typed_obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            f"{out_dir}/typed/{table}")
        quarantined = checked.where(F.size("broken_rules") > 0)
        quarantined.observe(quar_obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/{table}")
    finally:
        if dedup:
            checked.unpersist()
    written, quarantined_n = typed_obs.get["n"], quar_obs.get["n"]
    return {"rows_read": rows_read, "rows_written": written, "rows_quarantined": quarantined_n,
            "repeats_removed": rows_read - written - quarantined_n}


def raw_table_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the twelve raw tables, write typed tables and quarantines, and report counts.

    A rerun replaces the earlier output. The report has one row per table and
    ``rows_read = rows_written + rows_quarantined + repeats_removed``.
    """
    out_dir = out_dir or job_dir(spark, "raw_table_load", data_dir)
    rows = []
    for table in TABLE_NAMES:
        c = load_table(spark, data_dir, table, out_dir)
        rows.append((table, c["rows_read"], c["rows_written"], c["rows_quarantined"], c["repeats_removed"]))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, "
                                       "rows_quarantined bigint, repeats_removed bigint")
