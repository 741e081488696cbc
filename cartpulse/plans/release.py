"""A release of the core tables that passes every data check.

Each table is read, judged and written once, parents before children. A row is set aside if it is faulty itself or if
a row that it hangs on is missing or was set aside. The written release is then checked as a whole. It is
published, by one more row in the list of releases, only if no check fails.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.operators.shape import conform
from cartpulse.plans.quality import enforced, header_expected, line_expected
from cartpulse.session import job_dir
from cartpulse.sources.tables import Tables, key_of

#: Tables in the order in which they are judged, with the columns that refer to a parent's key.
PARENTS = {
    "app_users": {}, "app_sessions": {}, "app_events": {"user_id": "app_users", "session_id": "app_sessions"},
    "checkouts": {"session_id": "app_sessions"}, "payments": {"checkout_id": "checkouts"}, "shop_orders": {"checkout_id": "checkouts"},
    "order_lines": {"order_id": "shop_orders"},
}
RELEASES = "release string, published_at timestamp"


def _differs(total: str, expected: Column) -> Column:
    return F.coalesce(F.abs(F.col(total) - expected) > 0.01, F.lit(False))


def faults() -> dict[str, Column]:
    """What makes a row of each table faulty by itself."""
    same_checkout = F.count(F.lit(1)).over(Window.partitionBy("checkout_id")) > 1
    return {
        "app_sessions": F.coalesce(F.col("session_ended_at") < F.col("session_started_at"), F.lit(False)),
        "checkouts": _differs("total_payable", header_expected()),
        "shop_orders": _differs("order_value", header_expected()) | (F.col("checkout_id").isNotNull() & same_checkout),
        "order_lines": _differs("item_total", line_expected()),
    }


def judged(rows: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``status``: kept, repeat, faulty or cut_off. ``parents`` maps columns to the kept rows' keys."""
    repeat = F.lit(False)
    if name == "app_events":
        repeat = F.row_number().over(Window.partitionBy("event_id").orderBy("ingested_at")) > 1
    rows = rows.withColumns({"_repeat": repeat, "_faulty": faults().get(name, F.lit(False))})
    missing = F.lit(False)
    for column, keys in parents.items():
        found = keys.select(F.col(keys.columns[0]).alias(f"_{column}")).distinct().withColumn(f"_has_{column}", F.lit(True))
        rows = rows.join(found, F.col(column) == F.col(f"_{column}"), "left").drop(f"_{column}")
        missing = missing | F.col(f"_has_{column}").isNull()
    status = F.when(F.col("_repeat"), "repeat").when(F.col("_faulty"), "faulty").when(missing, "cut_off").otherwise("kept")
    return rows.withColumn("status", status).drop("_repeat", "_faulty", *[f"_has_{c}" for c in parents])


def release_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """``check_name, violations`` over a release: unique ids, parents, time order, totals, one order per checkout."""
    def count(name: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("violations"))

    checks = [count(f"{name}_id_not_unique", rows.groupBy(key_of(name)).count().where("count > 1")) for name, rows in tables.items()]
    for name, references in PARENTS.items():
        for column, parent in references.items():
            keys = tables[parent].select(F.col(key_of(parent)).alias(column))
            checks.append(count(f"{name}_without_{parent}", tables[name].select(column).join(keys, column, "left_anti")))
    wrong = {"app_sessions": "session_ends_before_start", "checkouts": "checkout_total_differs", "order_lines": "line_total_differs"}
    checks += [count(label, tables[name].where(faults()[name])) for name, label in wrong.items()]
    orders = tables["shop_orders"]
    checks.append(count("order_value_differs", orders.where(_differs("order_value", header_expected()))))
    checks.append(count("checkout_with_several_orders", orders.groupBy("checkout_id").count().where("count > 1")))
    return reduce(DataFrame.unionByName, checks)


def read_release(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One table of the release published last."""
    last = spark.read.schema(RELEASES).parquet(f"{out_dir}/releases").orderBy(F.desc("published_at")).first()
    return spark.read.parquet(f"{out_dir}/{last.release}/{table}/status=kept")


def checked_release_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and publish a release of the seven core tables, and report how many rows of each were kept or set aside.

    Rows set aside lie beside the kept ones, in a folder named for the reason. If a check of the written release fails, the run
    ends naming every failing check and the release before it stays the published one. A rerun publishes anew.
    """
    t, out_dir = Tables(spark, data_dir), out_dir or job_dir(spark, "release", data_dir)
    release = f"release-{uuid.uuid4().hex}"
    kept: dict[str, DataFrame] = {}
    counts = []
    for name, references in PARENTS.items():
        path = f"{out_dir}/{release}/{name}"
        keys = {column: kept[parent].select(key_of(parent)) for column, parent in references.items()}
        source = getattr(t, name)
        judged(source, name, keys).write.partitionBy("status").parquet(path)
        written = spark.read.schema(source.schema.add("status", "string")).parquet(path)
        kept[name] = written.where("status = 'kept'").drop("status")
        counts.append(written.groupBy("status").count().withColumn("table_name", F.lit(name)))
    enforced(release_checks(kept)).collect()  # one row per check
    spark.createDataFrame([(release,)], "release string").withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(f"{out_dir}/releases")
    names = spark.createDataFrame([(name,) for name in PARENTS], "table_name string")
    per = names.join(reduce(DataFrame.unionByName, counts), "table_name", "left").groupBy("table_name").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows_read"),
        *[F.coalesce(F.sum(F.when(F.col("status") == status, F.col("count"))), F.lit(0)).alias(column)
          for status, column in (("repeat", "repeats"), ("faulty", "faulty"), ("cut_off", "cut_off"), ("kept", "kept"))])
    return conform(per, "table_name string, rows_read bigint, repeats bigint, faulty bigint, cut_off bigint, kept bigint")


CHECKED_RELEASE_BUILD_SQL = """
WITH s AS (SELECT session_id, coalesce(session_ended_at < session_started_at, false) AS bad FROM app_sessions),
e AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS copy FROM app_events),
c AS (SELECT checkout_id, coalesce(abs(total_payable - (subtotal + delivery_fee + handling_fee - discount_amount)) > 0.01, false) AS bad,
             session_id IN (SELECT session_id FROM s WHERE NOT bad) AS held FROM checkouts),
o AS (SELECT order_id, coalesce(abs(order_value - (subtotal + delivery_fee + handling_fee - discount_amount)) > 0.01, false)
                       OR count(*) OVER (PARTITION BY checkout_id) > 1 AS bad,
             checkout_id IN (SELECT checkout_id FROM c WHERE held AND NOT bad) AS held FROM shop_orders),
r AS (SELECT 'app_users' AS t, false AS again, false AS bad, true AS held FROM app_users
      UNION ALL SELECT 'app_sessions', false, bad, true FROM s
      UNION ALL SELECT 'app_events', copy > 1, false, user_id IN (SELECT user_id FROM app_users) AND session_id IN (SELECT session_id FROM s WHERE NOT bad) FROM e
      UNION ALL SELECT 'checkouts', false, bad, held FROM c
      UNION ALL SELECT 'payments', false, false, checkout_id IN (SELECT checkout_id FROM c WHERE held AND NOT bad) FROM payments
      UNION ALL SELECT 'shop_orders', false, bad, held FROM o
      UNION ALL SELECT 'order_lines', false, coalesce(abs(item_total - (unit_price * quantity - item_discount)) > 0.01, false),
                       order_id IN (SELECT order_id FROM o WHERE held AND NOT bad) FROM order_lines)
SELECT t AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE again) AS repeats, count(*) FILTER (WHERE NOT again AND bad) AS faulty,
       count(*) FILTER (WHERE NOT again AND NOT bad AND NOT held) AS cut_off, count(*) FILTER (WHERE NOT again AND NOT bad AND held) AS kept
FROM r GROUP BY 1
"""
