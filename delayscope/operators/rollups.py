"""Reductions to the order grain: item baskets and payments.

Both are one hash aggregation keyed by order id; the arg-max picks use `max_by`
inside the same aggregate, so there is no sort or join back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ITEM_ROLLUP_COLUMNS = [
    "n_items",
    "n_distinct_products",
    "n_sellers",
    "total_price",
    "total_freight",
    "max_item_price",
    "total_weight_g",
    "max_volume_cm3",
    "avg_photos_qty",
    "avg_description_len",
    "primary_category",
    "primary_seller_id",
]

PAYMENT_ROLLUP_COLUMNS = ["total_payment_value", "max_installments", "n_payment_methods", "payment_type"]


def translate_categories(products: DataFrame, translation: DataFrame, unknown: str = "unknown") -> DataFrame:
    """Products with `category`: the English name, else the local name, else
    `unknown` when the local name is null. The translation is a small lookup,
    which adaptive execution broadcasts."""
    t = translation.select(
        F.col("product_category_name").alias("_pcn"), F.col("product_category_name_english").alias("_eng")
    )
    joined = products.join(t, products["product_category_name"] == F.col("_pcn"), "left")
    return joined.withColumn(
        "category", F.coalesce(F.col("_eng"), F.col("product_category_name"), F.lit(unknown))
    ).drop("_pcn", "_eng")


def product_volume(products: DataFrame) -> DataFrame:
    """`product_volume_cm3` = length x height x width; null if any side is null."""
    return products.withColumn(
        "product_volume_cm3", F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    )


def enrich_items(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Items with their product's category, weight, volume, photos and description
    length (left match: an unmatched product leaves these null)."""
    p = product_volume(translate_categories(products, translation)).select(
        "product_id",
        "category",
        "product_weight_g",
        "product_volume_cm3",
        "product_photos_qty",
        "product_description_lenght",
    )
    return items.join(p, "product_id", "left")


def item_rollup(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per order with basket totals and the primary (highest-priced,
    lowest item number on ties) item's category and seller."""
    # Orders have few items: the rows themselves take less room in the shuffle than partial baskets.
    e = enrich_items(items, products, translation).repartition("order_id")
    primary = F.max_by(
        F.struct(F.col("category").alias("c"), F.col("seller_id").alias("s")),
        F.struct(F.col("price"), (-F.col("order_item_id")).alias("neg_item")),
    )
    return (
        e.groupBy("order_id")
        .agg(
            F.count("order_item_id").alias("n_items"),
            F.size(F.collect_set("product_id")).cast("long").alias("n_distinct_products"),
            F.size(F.collect_set("seller_id")).cast("long").alias("n_sellers"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_price"),
            F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("total_freight"),
            F.max("price").alias("max_item_price"),
            F.coalesce(F.sum("product_weight_g"), F.lit(0.0)).alias("total_weight_g"),
            F.max("product_volume_cm3").alias("max_volume_cm3"),
            F.avg("product_photos_qty").alias("avg_photos_qty"),
            F.avg("product_description_lenght").alias("avg_description_len"),
            primary.alias("_p"),
        )
        .select("order_id", *ITEM_ROLLUP_COLUMNS[:-2], F.col("_p.c").alias("primary_category"), F.col("_p.s").alias("primary_seller_id"))
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """One row per order with payments: total paid, most instalments, number of
    payment rows and the type of the largest payment (lowest sequence on ties)."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").cast("int").alias("max_installments"),
        F.count(F.lit(1)).alias("n_payment_methods"),
        F.max_by(
            F.col("payment_type"), F.struct(F.col("payment_value"), (-F.col("payment_sequential")).alias("neg_seq"))
        ).alias("payment_type"),
    )
