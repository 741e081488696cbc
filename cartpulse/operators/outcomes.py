"""Per-user first-event facts and conversion flags.

Facts are aggregated per user *before* they are joined to the user table, so a
join never multiplies users by their orders, and the aggregation runs partial
(map-side) first: a user with a third of all orders costs one partial row per
input partition, not one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.functions.columns import between_days, plus_days


def order_firsts(orders: DataFrame, user_col: str = "user_id") -> DataFrame:
    """One row per user: ``first_order_at`` (any status) and ``first_delivered_at``."""
    delivered = F.col("final_status") == F.lit("delivered")
    return orders.groupBy(user_col).agg(
        F.min("order_placed_at").alias("first_order_at"),
        F.min(F.when(delivered, F.col("delivered_at"))).alias("first_delivered_at"),
    )


def with_order_firsts(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users left-joined to their first-order facts (users without orders keep nulls)."""
    return users.join(order_firsts(orders), "user_id", "left")


def converted_within(event_at: str, start_at: str, days: int, lower_bound: bool = True):
    """Conversion flag: event inside ``[start, start + days]``; missing event is false."""
    if lower_bound:
        cond = between_days(event_at, start_at, days)
    else:
        cond = F.col(event_at) <= plus_days(start_at, days)
    return F.coalesce(cond, F.lit(False))


def eligible_new_users(users: DataFrame) -> DataFrame:
    """Serviceable users who completed signup."""
    return users.where(F.col("is_serviceable") & F.col("signup_completed_at").isNotNull())


def delivered_conversion(users: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Users with ``converted``: first delivered order inside ``[first_seen, +days]``."""
    return (with_order_firsts(users, orders)
            .withColumn("converted", converted_within("first_delivered_at", "first_seen_at", days)))
