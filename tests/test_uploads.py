"""Uploads without a valid row."""

import os

import pytest
from pyspark.sql import functions as F

from delayscope.plans.scoring import run_validate_requests
from delayscope.sources.tables import RAW_TABLES, REQUEST_SCHEMA


def test_an_upload_without_a_valid_row_fails_alone(spark, sf0001, tmp_path):
    # Made-up requests for the test: one good row and two with broken numbers.
    good = ("SP", "SP", "10", "toys", "100", "10", "500", "1", "1", "boleto", "1", "2018-03-01")
    bad = (*good[:4], "abc", *good[5:])
    for name in RAW_TABLES:
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    requests = spark.createDataFrame([("a", 2, *good), ("a", 3, *bad), ("b", 2, *bad)], REQUEST_SCHEMA)
    requests.write.parquet(f"{tmp_path}/score_requests.parquet")
    out = str(tmp_path / "rejected")
    checked = run_validate_requests(spark, str(tmp_path), out)
    assert {(r.upload_id, r.line_no, r.valid) for r in checked.collect()} == {("a", 2, True), ("a", 3, False), ("b", 2, False)}
    assert spark.read.csv(out, header=True).count() == 2
    assert [r.upload_id for r in spark.read.csv(f"{out}/_failed_uploads", header=True).collect()] == ["b"]

    requests.where(F.col("upload_id") == "b").write.mode("overwrite").parquet(f"{tmp_path}/score_requests.parquet")
    with pytest.raises(ValueError, match="valid request row: b"):
        run_validate_requests(spark, str(tmp_path))
