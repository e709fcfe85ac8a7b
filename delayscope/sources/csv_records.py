"""Headed CSV files as records, whatever their text holds.

Quoted fields may hold line breaks, so a line alone doesn't tell where a record starts.
Files are still read in splits: quotes are counted within each split, totals of earlier
splits tell whether it begins inside a quoted field, and only records of several lines
are put together again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.session import stored_table

def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file, split, order in it and number of quotes. Only \\n ends a line."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")]
    lines = spark.read.option("lineSep", "\n").text(path).select(*place, F.monotonically_increasing_id().alias("at"), "value")
    return lines.withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))


def _joined_lines(lines: DataFrame) -> DataFrame:
    """(file, record, text) of each record; blank lines between records don't count."""
    so_far = Window.partitionBy("file", "split").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("odd", F.pmod(F.sum("quotes").over(so_far) - F.col("quotes"), F.lit(2)))
    blank = F.rtrim("value", F.lit("\r")) == ""
    # Records that start in a split, if it begins between records or inside a field.
    starts = {"starts0": (F.col("odd") == 0) & ~blank, "starts1": (F.col("odd") == 1) & ~blank}
    lines = lines.withColumns({name: F.sum(start.cast("int")).over(so_far) for name, start in starts.items()})
    splits = lines.groupBy("file", "split").agg(
        F.pmod(F.sum("quotes"), F.lit(2)).alias("odd"), F.max("starts0").alias("starts0"), F.max("starts1").alias("starts1")
    )
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)  # a row a split
    splits = splits.withColumn("inside", F.pmod(F.coalesce(F.sum("odd").over(earlier), F.lit(0)), F.lit(2)))
    splits = splits.withColumn("own", F.when(F.col("inside") == 0, F.col("starts0")).otherwise(F.col("starts1")))
    splits = splits.select("file", "split", "inside", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))

    lines = lines.join(splits, ["file", "split"])
    inside = F.col("odd") != F.col("inside")
    here = F.when(F.col("inside") == 0, F.col("starts0")).otherwise(F.col("starts1"))
    lines = lines.select("file", (F.col("before") + here).alias("record"), "split", "at", "value", inside.alias("inside"), (F.col("quotes") % 2 == 0).alias("even"))
    whole = ~F.col("inside") & F.col("even")
    single = lines.where(whole & ~blank)
    several = lines.where(~whole).groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("split", "at", "value"))).alias("lines"))
    text = F.array_join(F.col("lines").getField("value"), "\n")
    return single.select("file", "record", F.col("value").alias("text")).unionAll(several.select("file", "record", text))


def _fields(text: Column) -> Column:
    """The fields of a record, without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), F.rtrim(text, F.lit("\r"))), F.lit(r'(?s),("(?:[^"]++|"")*+"|[^,]*+)'), 1)
    plain = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(f.startswith('"'), plain(f)).otherwise(f))


def read_csv_records(spark: SparkSession, path: str, required: Sequence[str] = ()) -> tuple[DataFrame, list[list[str]]]:
    """Every record but the headers of one or several headed CSV files: (file, record,
    names, fields), and the different headers found.

    `record` is the place in the file, the header being 1. `names` are the header's, without
    white space around them or a byte-order mark. Text is kept as it is, line breaks
    included. A file without one of the `required` columns (in any case) is an error that
    names both. An empty file has no records."""
    records = stored_table(_joined_lines(_lines(spark, path)), "csv-records")
    names = F.transform(_fields(F.ltrim("text", F.lit("\ufeff"))), lambda n: F.regexp_replace(n, r"^[\s\uFEFF]+|\s+$", ""))
    headers = records.where(F.col("record") == 1).select("file", names.alias("names"))
    layouts = headers.groupBy("names").agg(F.min("file").alias("file")).orderBy("file").collect()
    for layout in layouts:
        lacking = {c.lower() for c in required} - {n.lower() for n in layout.names}
        if lacking:
            raise ValueError(f"{layout.file}: missing columns {sorted(lacking)}")
    rows = records.where(F.col("record") > 1).join(headers, "file").select("file", "record", "names", _fields(F.col("text")).alias("fields"))
    return rows, [layout.names for layout in layouts]


def named_field(name: str) -> Column:
    """The field of a column, by its name in any case; null if empty or absent."""
    lower = F.transform("names", lambda n: F.lower(n))
    return F.nullif(F.get("fields", (F.array_position(lower, F.lit(name.lower())) - 1).cast("int")), F.lit(""))
