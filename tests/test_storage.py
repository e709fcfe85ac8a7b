"""Stored intermediate tables, input folders and CSV exports."""

import pytest

from delayscope.operators.dashboard import MartFilter
from delayscope.plans.analytical import run_build_analytical_table, stored_analytical
from delayscope.plans.lookups import run_dashboard_filter
from delayscope.plans.modeling import request_source
from delayscope.session import input_key
from delayscope.sources.tables import RAW_TABLES, read_raw, read_raw_csv


def test_stored_table_is_pruned_and_follows_its_input(spark, sf0001, tmp_path):
    for name in RAW_TABLES:
        read_raw(spark, sf0001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    before = stored_analytical(spark, str(tmp_path))
    assert stored_analytical(spark, str(tmp_path)) is before
    plan = before.groupBy("is_late").count()._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<is_late:" in plan and "order_id" not in plan.split("ReadSchema")[1]

    old = before.select("order_id").first().order_id
    for name in ("shop_orders", "order_items"):
        more = read_raw(spark, sf0001, name).where(f"order_id = '{old}'").replace(old, "f" * 32, "order_id")
        more.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    after = stored_analytical(spark, str(tmp_path))
    assert after.count() == before.count() + 1 and after.where(f"order_id = '{'f' * 32}'").count() == 1


def test_panels_read_only_the_months_they_show(spark, sf0001):
    view = run_dashboard_filter(spark, sf0001, MartFilter(month_from="2018-03", month_to="2018-04", states=("SP",)))
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "purchase_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert {r.purchase_month.month for r in view.collect()} == {3, 4}


def test_requests_stream_from_a_folder_of_part_files_and_from_a_single_file(spark, sf0001, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/score_requests.parquet")
    assert request_source(spark, str(tmp_path)) == (f"{tmp_path}/score_requests.parquet", None)
    assert request_source(spark, sf0001) == (sf0001, "score_requests.parquet")
    assert input_key(spark, str(tmp_path)) == input_key(spark, str(tmp_path))


def test_csv_text_is_kept_and_a_missing_column_is_an_error(spark, tmp_path):
    path = tmp_path / "translation.csv"
    path.write_text('product_category_name_english,product_category_name\n" NA, big ",x\n,y\n', encoding="utf-8")
    rows = {r.product_category_name: r.product_category_name_english for r in read_raw_csv(spark, str(path), "category_translation").collect()}
    assert rows == {"x": " NA, big ", "y": None}
    path.write_text("product_category_name\nx\n", encoding="utf-8")
    with pytest.raises(ValueError, match="product_category_name_english"):
        read_raw_csv(spark, str(path), "category_translation")


def test_the_funnel_lies_beside_the_analytical_table(spark, sf0001, tmp_path):
    table = run_build_analytical_table(spark, sf0001, str(tmp_path / "out"))
    funnel = spark.read.csv(str(tmp_path / "out/funnel"), header=True).orderBy("step_no").collect()
    assert [r.step for r in funnel][::6] == ["all_orders", "with_seller"] and int(funnel[-1].n_orders) == table.count()
    assert spark.read.parquet(str(tmp_path / "out/table")).count() == table.count()
