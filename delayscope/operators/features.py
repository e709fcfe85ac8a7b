"""The model contract: which analytical columns a late-delivery model may use.

A feature list is checked before any projection: naming a column that leaks the
outcome (delivery timestamps, durations, review score, ...) or one the table
lacks is an error, never a silently narrower model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Features in model order: promise, geography, money, basket, calendar.
NUMERIC_FEATURES = [
    "estimated_delivery_days",
    "distance_km",
    "customer_lat",
    "customer_lng",
    "seller_lat",
    "seller_lng",
    "same_state",
    "is_sao_paulo_seller",
    "total_price",
    "total_freight",
    "freight_ratio",
    "price_per_item",
    "freight_per_kg",
    "total_payment_value",
    "max_installments",
    "n_payment_methods",
    "n_items",
    "n_distinct_products",
    "n_sellers",
    "multi_seller_order",
    "total_weight_g",
    "max_volume_cm3",
    "weight_per_item_g",
    "avg_photos_qty",
    "avg_description_len",
    "purchase_month",
    "purchase_day_of_week",
    "purchase_hour",
    "purchase_week_of_year",
    "purchase_is_weekend",
]

CATEGORICAL_FEATURES = ["customer_state", "seller_state", "primary_category", "payment_type"]

MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

LABEL = "is_late"
KEY = "order_id"

# Columns known only after delivery (or otherwise leaking the outcome).
BANNED_FEATURES = [
    "order_delivered_customer_date",
    "order_delivered_carrier_date",
    "order_approved_at",
    "order_estimated_delivery_date",
    "order_status",
    "actual_delivery_days",
    "days_late",
    "review_score",
    "purchase_year",
    "shipping_limit_date",
    "is_late",
]


class FeatureContractError(ValueError):
    """A feature list names a banned or an absent column."""


def check_feature_contract(columns: Sequence[str], features: Sequence[str] = MODEL_FEATURES) -> None:
    banned = [f for f in features if f in BANNED_FEATURES]
    if banned:
        raise FeatureContractError(f"banned leakage columns listed as features: {banned}")
    missing = [f for f in features if f not in columns]
    if missing:
        raise FeatureContractError(f"feature columns missing from the table: {missing}")


def select_model_features(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Key, the checked features and the label, values unchanged."""
    check_feature_contract(df.columns, features)
    for c in (key, label):
        if c not in df.columns:
            raise FeatureContractError(f"column {c!r} missing from the table")
    return df.select(key, *features, label)
