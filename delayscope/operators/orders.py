"""Order-level labelling and derived features.

`label_orders` keeps delivered orders with both delivery timestamps, removes
repeated rows (rows sharing an order id are copies) and labels lateness on full
timestamps. `order_features` derives the calendar, promise, ratio and route-flag
columns of the analytical table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.columns import flag, fractional_days, safe_ratio

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

LABEL_COLUMNS = ["is_late", "actual_delivery_days", "days_late"]


def delivered_orders(orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Orders whose status is exactly `status` with both the delivered and the
    promised timestamps present, one row per order id."""
    kept = orders.where(
        (F.col("order_status") == F.lit(status))
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    # Rows sharing an order id are identical copies, so whole-row distinct keeps
    # exactly one per id, as a hash aggregation keyed by the row.
    return kept.distinct()


def label_orders(orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Delivered orders with `is_late` (delivered strictly after the estimate) and
    signed fractional-day durations `actual_delivery_days` and `days_late`."""
    d = delivered_orders(orders, status).select(*ORDER_COLUMNS)
    delivered, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    return d.select(
        *ORDER_COLUMNS,
        flag(delivered > promised).alias("is_late"),
        fractional_days(delivered, "order_purchase_timestamp").alias("actual_delivery_days"),
        fractional_days(delivered, promised).alias("days_late"),
    )


def calendar_features(df: DataFrame, ts: str = "order_purchase_timestamp", prefix: str = "purchase_") -> DataFrame:
    """Year, month, Monday-0 weekday, hour, weekend flag and ISO week of `ts`."""
    t = F.col(ts)
    return df.withColumns(
        {
            f"{prefix}year": F.year(t).cast("int"),
            f"{prefix}month": F.month(t).cast("int"),
            f"{prefix}day_of_week": F.weekday(t).cast("int"),
            f"{prefix}hour": F.hour(t).cast("int"),
            f"{prefix}is_weekend": flag(F.weekday(t) >= 5),
            f"{prefix}week_of_year": F.weekofyear(t).cast("int"),
        }
    )


def promise_window(df: DataFrame) -> DataFrame:
    """`estimated_delivery_days`: estimate minus purchase, in fractional days."""
    return df.withColumn(
        "estimated_delivery_days", fractional_days("order_estimated_delivery_date", "order_purchase_timestamp")
    )


def ratio_features(df: DataFrame) -> DataFrame:
    """Freight and weight ratios; a zero or null divisor gives null."""
    return df.withColumns(
        {
            "freight_ratio": safe_ratio("total_freight", "total_price"),
            "price_per_item": safe_ratio("total_price", "n_items"),
            "freight_per_kg": safe_ratio("total_freight", "total_weight_g") * F.lit(1000.0),
            "weight_per_item_g": safe_ratio("total_weight_g", "n_items"),
        }
    )


def route_flags(df: DataFrame, hub_state: str = "SP") -> DataFrame:
    """`same_state`, `is_sao_paulo_seller` (seller in the hub state) and
    `multi_seller_order`; null inputs give 0."""
    return df.withColumns(
        {
            "same_state": flag(F.col("customer_state") == F.col("seller_state")),
            "is_sao_paulo_seller": flag(F.col("seller_state") == F.lit(hub_state)),
            "multi_seller_order": flag(F.col("n_sellers") > 1),
        }
    )


FEATURE_COLUMNS = [
    "purchase_year",
    "purchase_month",
    "purchase_day_of_week",
    "purchase_hour",
    "purchase_is_weekend",
    "purchase_week_of_year",
    "estimated_delivery_days",
    "freight_ratio",
    "price_per_item",
    "freight_per_kg",
    "weight_per_item_g",
    "same_state",
    "is_sao_paulo_seller",
    "multi_seller_order",
]


def order_features(df: DataFrame, hub_state: str = "SP") -> DataFrame:
    """All 14 derived columns, appended to an assembled order table."""
    return route_flags(ratio_features(promise_window(calendar_features(df))), hub_state)
