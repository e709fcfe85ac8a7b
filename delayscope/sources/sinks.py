"""Sinks: Parquet tables, headed CSV reports and JSON lookups.

Writers refuse to replace an existing path unless the caller asks for another
mode: the library never deletes data it did not write in the same run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _csv_safe(df: DataFrame) -> DataFrame:
    """CSV has no nested types: arrays and structs are written as JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_report(
    df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = True, partition_by: list[str] | None = None
) -> None:
    """A headed CSV report. Reports are small summaries, so by default they are
    written as one file; large outputs pass `single_file=False`. Text is written so that
    any CSV reader gets it back, white space and quotes included."""
    out = _csv_safe(df)
    if single_file:
        out = out.repartition(1)
    writer = out.write.mode(mode).options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    writer.partitionBy(*(partition_by or [])).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """A Snappy-compressed Parquet table, optionally partitioned."""
    w = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.repartition(1).write.mode(mode).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
