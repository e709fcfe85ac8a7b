"""Declared schemas of the raw marketplace tables and readers that bind by name.

Columns are matched by name, cast to their declared type, and any extra column a
file carries is kept after the declared ones, so whole-row audits see every
stored column. Timestamps are naive (TIMESTAMP_NTZ) and money is double.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.session import path_exists
from delayscope.sources.csv_records import named_field, read_csv_records

TS = T.TimestampNTZType()
S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
L = T.LongType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": T.StructType(
        [
            T.StructField("order_id", S),
            T.StructField("customer_id", S),
            T.StructField("order_status", S),
            T.StructField("order_purchase_timestamp", TS),
            T.StructField("order_approved_at", TS),
            T.StructField("order_delivered_carrier_date", TS),
            T.StructField("order_delivered_customer_date", TS),
            T.StructField("order_estimated_delivery_date", TS),
        ]
    ),
    "order_items": T.StructType(
        [
            T.StructField("order_id", S),
            T.StructField("order_item_id", I),
            T.StructField("product_id", S),
            T.StructField("seller_id", S),
            T.StructField("shipping_limit_date", TS),
            T.StructField("price", D),
            T.StructField("freight_value", D),
        ]
    ),
    "order_payments": T.StructType(
        [
            T.StructField("order_id", S),
            T.StructField("payment_sequential", I),
            T.StructField("payment_type", S),
            T.StructField("payment_installments", I),
            T.StructField("payment_value", D),
        ]
    ),
    "order_reviews": T.StructType(
        [
            T.StructField("review_id", S),
            T.StructField("order_id", S),
            T.StructField("review_score", I),
            T.StructField("review_comment_title", S),
            T.StructField("review_comment_message", S),
            T.StructField("review_creation_date", TS),
            T.StructField("review_answer_timestamp", TS),
        ]
    ),
    "customers": T.StructType(
        [
            T.StructField("customer_id", S),
            T.StructField("customer_unique_id", S),
            T.StructField("customer_zip_code_prefix", I),
            T.StructField("customer_city", S),
            T.StructField("customer_state", S),
        ]
    ),
    "sellers": T.StructType(
        [
            T.StructField("seller_id", S),
            T.StructField("seller_zip_code_prefix", I),
            T.StructField("seller_city", S),
            T.StructField("seller_state", S),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("product_id", S),
            T.StructField("product_category_name", S),
            T.StructField("product_name_lenght", D),
            T.StructField("product_description_lenght", D),
            T.StructField("product_photos_qty", D),
            T.StructField("product_weight_g", D),
            T.StructField("product_length_cm", D),
            T.StructField("product_height_cm", D),
            T.StructField("product_width_cm", D),
        ]
    ),
    "geolocation": T.StructType(
        [
            T.StructField("geolocation_zip_code_prefix", I),
            T.StructField("geolocation_lat", D),
            T.StructField("geolocation_lng", D),
            T.StructField("geolocation_city", S),
            T.StructField("geolocation_state", S),
        ]
    ),
    "category_translation": T.StructType(
        [
            T.StructField("product_category_name", S),
            T.StructField("product_category_name_english", S),
        ]
    ),
}

# The nine raw tables, in the order reports list them.
RAW_TABLES = list(RAW_SCHEMAS)

REQUEST_FIELDS = [
    "seller_state",
    "customer_state",
    "promised_days",
    "category",
    "order_value",
    "freight_value",
    "weight_grams",
    "item_count",
    "seller_count",
    "payment_type",
    "installments",
    "purchase_date",
]

REQUEST_SCHEMA = T.StructType(
    [T.StructField("upload_id", S), T.StructField("line_no", I)] + [T.StructField(f, S) for f in REQUEST_FIELDS]
)

BOUNDARY_SCHEMA = T.StructType(
    [
        T.StructField("feature_no", L),
        T.StructField("feature_type", S),
        T.StructField("properties", T.MapType(S, S)),
        T.StructField("geometry", T.StructType([T.StructField("type", S), T.StructField("coordinates", S)])),
    ]
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Bind declared columns by name, cast them to their declared types (NaN in a
    double column becomes null), and keep any extra columns after them."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{name}: missing declared columns {missing}")
    declared = []
    for f in schema.fields:
        c = F.col(f"`{present[f.name.lower()]}`")
        if isinstance(f.dataType, T.DoubleType):
            c = c.cast("double")
            c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
        else:
            c = c.cast(f.dataType)
        declared.append(c.alias(f.name))
    names = {f.name.lower() for f in schema.fields}
    extras = [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]
    return df.select(*declared, *extras)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table by its short name, from `<name>.parquet` or else the headed CSV export
    `<name>.csv`; an unknown name is an error."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}; expected one of {RAW_TABLES}")
    export = os.path.join(root, f"{name}.csv")
    if not path_exists(spark, table_path(root, name)) and path_exists(spark, export):
        return read_raw_csv(spark, export, name)
    return conform(spark.read.parquet(table_path(root, name)), RAW_SCHEMAS[name], name)


def read_all_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All nine raw tables, keyed by short name."""
    return {name: read_raw(spark, root, name) for name in RAW_TABLES}


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A raw table exported as headed CSV: bound by trimmed header name and converted with
    lenient casts (bad values and NA tokens become null). Text stays as it is, line breaks
    included, but empty fields are null; a missing column is an error that names it. Extra
    columns are kept as text after the declared ones."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}")
    declared = RAW_SCHEMAS[name].fields
    rows, layouts = read_csv_records(spark, path, [f.name for f in declared])
    cols = []
    for f in declared:
        src = named_field(f.name)
        if not isinstance(f.dataType, T.StringType):
            src = F.trim(src)
            src = F.when(~src.isin("", "NA", "NaN", "nan", "null", "NULL", "None"), src)
            src = F.try_to_timestamp(src).cast(TS) if isinstance(f.dataType, T.TimestampNTZType) else src.try_cast(f.dataType)
        cols.append(src.alias(f.name))
    known = {f.name.lower() for f in declared}
    extras = {c.lower(): c for names in layouts for c in names if c.lower() not in known}
    return rows.select(*cols, *(named_field(c).alias(c) for c in extras.values()))


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """The uploaded scoring requests table: all 12 fields as text, with upload and line."""
    df = spark.read.parquet(table_path(root, "score_requests"))
    return check_request_columns(df)


def check_request_columns(df: DataFrame) -> DataFrame:
    """Fail when any of the 12 request fields is missing; keep extra columns."""
    missing = [c for c in REQUEST_FIELDS if c not in df.columns]
    if missing:
        raise ValueError(f"request upload is missing columns: {missing}")
    return df


def read_request_csv(spark: SparkSession, path: str, upload_id: str | None = None) -> DataFrame:
    """Request files uploaded as CSV: a file or a folder of them. Every column is kept as
    text, empty fields are null, and rows are numbered by record (the header is 1).

    An upload is named by its file, or by its folder if that is `upload_id=<name>`;
    `file_columns` are the columns of its own file. A file that lacks a request field or has
    no record is an error that names it."""
    rows, layouts = read_csv_records(spark, path, REQUEST_FIELDS)
    # Local files are listed as file:/// but known to their rows as file:/.
    files = spark.createDataFrame([(f, re.sub("^file:/+", "file:/", f)) for f in spark.read.text(path).inputFiles()], "file string, own string")
    with_rows = rows.select(F.regexp_replace("file", "^file:/+", "file:/").alias("own"))
    empty = files.join(with_rows, "own", "left_anti").orderBy("file").take(1)
    if empty or not layouts:
        raise ValueError(f"request upload is empty: {empty[0].file if empty else path}")
    file = F.url_decode(F.replace(F.col("file"), F.lit("+"), F.lit("%2B")))
    name = F.coalesce(F.nullif(F.regexp_extract(file, "upload_id=([^/]+)/", 1), F.lit("")), F.regexp_extract(file, "([^/]+)$", 1))
    columns = {c.lower(): c for names in layouts for c in names}
    columns |= {c: c for c in REQUEST_FIELDS}
    return rows.select(
        (F.lit(upload_id) if upload_id is not None else name).alias("upload_id"),
        F.col("record").cast("int").alias("line_no"),
        *(named_field(c).alias(c) for c in columns.values() if c not in ("upload_id", "line_no")),
        F.col("names").alias("file_columns"),
    )


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """The features of a GeoJSON file as rows of the boundary table, numbered from 0 in file
    order. Property keys keep their case and coordinates stay GeoJSON text. A file without a
    list of features is an error."""
    feature = T.StructType([*BOUNDARY_SCHEMA.fields[2:], T.StructField("type", S)])
    collection = spark.read.schema(T.StructType([T.StructField("features", T.ArrayType(feature))])).json(path, multiLine=True)
    features = F.coalesce("features", F.raise_error(F.lit("the file holds no list of features")))
    rows = collection.select(F.posexplode(features).alias("_at", "_f"))
    return rows.select(
        F.col("_at").cast("long").alias("feature_no"), F.col("_f.type").alias("feature_type"), "_f.properties", "_f.geometry"
    )


def read_boundaries_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "state_boundaries"))
