"""CSV exports become the tables they came from."""

import csv
import threading

import pytest
from pyspark.sql import functions as F

from delayscope.plans.analytical import analytical_table
from delayscope.plans import exports
from delayscope.plans.exports import load_csv_exports
from delayscope.sources.tables import RAW_SCHEMAS, RAW_TABLES, read_all_raw


def export(df, path):
    names = df.columns[::-1]
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file)
        out.writerow(names)
        out.writerows([["" if r[c] is None else r[c] for c in names] for r in df.collect()])


def test_exports_load_as_the_tables_they_came_from(spark, sf0001, tmp_path):
    tables = read_all_raw(spark, sf0001)
    hard = F.concat("customer_city", F.lit(' "x",\r\n\n y, '))  # made up for the test
    tables["customers"] = tables["customers"].withColumn("customer_city", hard)
    for name in RAW_TABLES:
        export(tables[name], tmp_path / f"{name}.csv")
    report = load_csv_exports(spark, str(tmp_path), str(tmp_path / "out")).collect()
    loaded = read_all_raw(spark, str(tmp_path / "out"))
    for name in RAW_TABLES:
        filled = tables[name].select(*(F.nullif(c, F.lit("")).alias(c) if t == "string" else c for c, t in tables[name].dtypes))
        assert loaded[name].dtypes == filled.dtypes
        assert loaded[name].exceptAll(filled).isEmpty() and filled.exceptAll(loaded[name]).isEmpty(), name
    city = next(r for r in report if r.column_name == "customer_city")
    assert (city.n_rows, city.n_characters) == tables["customers"].agg(F.count("*"), F.sum(F.length("customer_city"))).first()
    assert analytical_table(spark, str(tmp_path / "out")).count() == analytical_table(spark, sf0001).count()

    export(tables["sellers"].drop("seller_city"), tmp_path / "sellers.csv")
    with pytest.raises(ValueError, match="sellers.csv.*seller_city"):
        load_csv_exports(spark, str(tmp_path), str(tmp_path / "again"))


def test_tables_are_loaded_at_the_same_time(spark, tmp_path, monkeypatch):
    others = threading.Barrier(3)

    def read(spark, path, name):
        others.wait(60)
        return spark.createDataFrame([], RAW_SCHEMAS[name])

    monkeypatch.setattr(exports, "read_raw_csv", read)
    loaded = exports.load_csv_exports(spark, "", str(tmp_path))
    assert loaded.select("table_name").distinct().count() == len(RAW_SCHEMAS)
