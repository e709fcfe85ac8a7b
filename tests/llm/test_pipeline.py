"""The stages of the corpus pipeline on made-up documents."""

import corpus_pipeline
from tests.llm.rows import odd_documents, prose


def test_every_stage_takes_the_previous_ones_documents(spark, tmp_path):
    rows = [(i, prose(i, 80), "en", f"host{i % 3}", 0) for i in range(30)]
    rows += [(30, prose(1, 80), "en", "host1", 0), (31, prose(2, 80) + " end", "en", None, 0), (32, "too short", "en", "host1", 0), (33, None, None, None, None)]
    rows += [(34, prose(77, 40) + " a.b@example.org " + prose(78, 40), "en", "host2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    seen, steps = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        seen = steps[name] = stage(spark, seen, str(tmp_path))
    ids = {name: sorted(r.doc_id for r in df.select("doc_id").distinct().collect()) for name, df in steps.items()}
    assert ids["quality rules"] == [*range(32), 34]
    assert len(ids["near duplicates"]) == 31
    assert len({1, 30}.intersection(ids["near duplicates"])) == len({2, 31}.intersection(ids["near duplicates"])) == 1
    assert ids["packing"] == ids["personal data"] == ids["near duplicates"]
    masked = steps["personal data"].where("doc_id = 34").first()
    assert "[email]" in masked.text and masked.n_chars == len(masked.text)
    assert steps["personal data"].columns == docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == steps["packing"].count()


def test_odd_rows_pass_through_the_filtering_stages(spark):
    good = spark.createDataFrame([(i, prose(i, 50), "d") for i in range(100, 130)], "doc_id long, text string, source string")
    docs = odd_documents(spark).unionByName(good, allowMissingColumns=True)
    for _, stage in corpus_pipeline.STAGES[:3]:
        assert stage(spark, docs.limit(0), "").count() == 0
        docs = stage(spark, docs, "")
    # Most documents of the third odd host break a rule, so its good ones go too.
    assert sorted(r.doc_id for r in docs.collect()) == [4, 10, *range(100, 130)]
