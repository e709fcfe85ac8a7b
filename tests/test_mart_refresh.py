"""The mart kept up to date month by month."""

import os
from delayscope.plans.mart_refresh import read_refreshed_mart, refresh_mart
from delayscope.sources.tables import read_all_raw


def written(path):
    return {os.path.join(d, f) for d, _, files in os.walk(path) for f in files if f.startswith("part-")}


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_no_orders(spark, sf0001, tmp_path):
    none = {name: table.where("false") for name, table in read_all_raw(spark, sf0001).items()}
    assert refresh_mart(spark, none, str(tmp_path / "mart")).collect() == []
    assert read_refreshed_mart(spark, str(tmp_path / "mart")).collect() == []
