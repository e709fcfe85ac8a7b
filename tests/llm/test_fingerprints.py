"""Fingerprints against plain sets of shingles."""

from pyspark.sql import functions as F

from delayscope.llm.fingerprints import AT_LEAST, ONE_IN, containment, fingerprints, likeness, merged
from tests.llm.rows import odd_documents


def numbered(start, n):
    """n words that no other range has."""
    return [f"w{i}" for i in range(start, start + n)]


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def pairs(spark, cases):
    rows = spark.createDataFrame([(i, " ".join(a), " \n".join(b)) for i, (a, b) in enumerate(cases)], "i int, a string, b string")
    return fingerprints(fingerprints(rows, "a", "fa"), "b", "fb")


def test_short_texts_are_compared_exactly(spark):
    cases = [(numbered(0, n), numbered(k, m)) for n, k, m in [(60, 5, 40), (30, 0, 30), (50, 50, 9), (3, 0, 3), (3, 0, 4), (0, 0, 0), (0, 0, 9), (20, 4, 8)]]
    found = pairs(spark, cases).select("i", likeness(F.col("fa"), F.col("fb")), containment(F.col("fa"), F.col("fb"))).collect()
    for i, like, within in found:
        a, b = map(shingles, cases[i])
        assert like == (len(a & b) / len(a | b) if a | b else 1)
        assert within == (len(a & b) / len(a) if a else 1)


def test_long_texts_are_estimated(spark):
    whole = numbered(0, 40000)
    cases = [(whole, numbered(10000, 40000)), (numbered(500, 2000), whole), (whole, whole), (whole, numbered(50000, 3000))]
    rows = pairs(spark, cases)
    found = rows.select("i", likeness(F.col("fa"), F.col("fb")), containment(F.col("fa"), F.col("fb")), F.size("fa"), F.size("fb")).collect()
    for i, like, within, na, nb in found:
        a, b = map(shingles, cases[i])
        assert abs(like - len(a & b) / len(a | b)) < 0.05 and abs(within - len(a & b) / len(a)) < 0.05
        assert all(n >= AT_LEAST and abs(n * ONE_IN / len(s) - 1) < 0.2 for n, s in ((na, a), (nb, b)))


def test_merged_parts_equal_the_whole(spark):
    """Parts that share four words have all shingles of the whole between them."""
    for n in (90, 5000):
        words = numbered(0, n)
        rows = pairs(spark, [(words[: n // 3 + 4], words[n // 3 :])]).withColumn("text", F.lit(" ".join(words)))
        one = fingerprints(rows).select(merged(F.col("fa"), F.col("fb")).alias("m"), "fingerprint").first()
        assert one.m == one.fingerprint


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = fingerprints(docs).collect()
    assert len(found) == docs.count() and found[0].asDict().keys() == {*docs.columns, "fingerprint"}
    by_text = {r.text: r.fingerprint for r in found}
    assert all(r.fingerprint == by_text[r.text] for r in found)
    assert by_text[None] == by_text[""] == by_text["  \n\t "] == [] and len(by_text["a" * 30000]) == len(by_text["word " * 3000]) == 1
    assert fingerprints(docs.where("false")).collect() == []
