"""Loading a marketplace's CSV exports into typed stored tables."""

from __future__ import annotations

import os
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.operators.models import side_by_side
from delayscope.session import stored_table
from delayscope.sources.sinks import write_table
from delayscope.sources.tables import RAW_SCHEMAS, read_raw_csv, table_path


def column_measures(df: DataFrame, table: str) -> DataFrame:
    """What a table holds, a row for each column: (table_name, column_name, n_rows,
    n_filled, n_characters, total, earliest, latest). Measures that don't suit the type
    of a column, or find no value, are null. One pass over the table."""
    counted = []
    for field in df.schema.fields:
        value, kind = F.col(f"`{field.name}`"), field.dataType
        moment = isinstance(kind, T.TimestampNTZType)
        counted.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count(value).alias("n_filled"),
                (F.sum(F.length(value)) if isinstance(kind, T.StringType) else F.lit(None)).cast("long").alias("n_characters"),
                (F.sum(value.cast("double")) if isinstance(kind, T.NumericType) else F.lit(None)).cast("double").alias("total"),
                (F.min(value) if moment else F.lit(None)).cast("timestamp_ntz").alias("earliest"),
                (F.max(value) if moment else F.lit(None)).cast("timestamp_ntz").alias("latest"),
            )
        )
    return df.agg(F.array(*counted).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns"))


def load_csv_exports(spark: SparkSession, exports: str, out: str) -> DataFrame:
    """Store the nine raw tables from `<exports>/<name>.csv` (files or folders) as typed
    Parquet `<out>/<name>.parquet`, from which every other job can start, and report what
    arrived; see `column_measures`. A file that lacks a column stops the load with an error
    that names it."""

    def load(name: str) -> DataFrame:
        write_table(read_raw_csv(spark, os.path.join(exports, f"{name}.csv"), name), table_path(out, name))
        return column_measures(spark.read.parquet(table_path(out, name)), name)

    measures = side_by_side([partial(load, name) for name in RAW_SCHEMAS])
    return stored_table(reduce(DataFrame.unionAll, measures), "loaded-exports")
