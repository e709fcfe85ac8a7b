"""The near-duplicate join against all pairs of shingle sets."""

import random
import re

import numpy as np

from delayscope.llm import similarity_join
from delayscope.llm.components import components
from tests.llm.rows import odd_documents, prose


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_links(texts, threshold=0.8):
    sets = [shingle_set(t) for t in texts]
    return [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= threshold * len(a | b)] for i, a in enumerate(sets)]


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in similarity_join.link_similar_documents(docs).collect()}
    links = plain_links(texts)
    assert {i: r.n_links for i, r in got.items()} == {i: len(found) for i, found in enumerate(links)}
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in found)]) for i, found in enumerate(links)]
    named = [i for i, t in enumerate(texts) if shingle_set(t)]
    assert len({(label[i], got[i].class_id) for i in named}) == len({label[i] for i in named}) == len({got[i].class_id for i in named})
    kept = [r.doc_id for r in similarity_join.drop_near_duplicates(docs).collect()]
    assert sorted(label[i] for i in kept) == sorted({label[i] for i in named} | set(range(len(texts))).difference(named))


def variants(seed, n, words, edits):
    """Made-up near copies: a text with single words replaced."""
    pick, base = random.Random(seed), prose(seed, words).split(" ")
    for _ in range(n):
        copy = list(base)
        for _ in range(pick.randint(0, edits)):
            copy[pick.randrange(words)] = f"w{pick.randrange(10**6)}"
        yield " ".join(copy)


def test_groups_of_near_copies(spark):
    texts = [*variants(1, 25, 120, 4), *variants(2, 10, 60, 2), *(prose(i, 50) for i in range(100, 130)), prose(100, 50), prose(101, 50).upper(), None, "", " ", "one", "one", "ONE two"]
    check(spark, texts)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", 7)
    check(spark, [*variants(3, 60, 100, 5), *(prose(i, 40) for i in range(200, 210))])


def test_odd_rows_and_columns(spark):
    docs = odd_documents(spark)
    assert similarity_join.link_similar_documents(docs).count() == docs.count()
    kept = similarity_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert similarity_join.link_similar_documents(docs.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    pick, looks = np.random.default_rng(1), similarity_join.least_matches()
    first = pick.integers(0, 2**16, (4000, 240)).astype(np.uint16)
    alike = np.where(pick.random(first.shape) < 0.8, first, first + 1)
    apart = np.where(pick.random(first.shape) < 0.4, first, first + 1)
    a, b = np.arange(4000), np.arange(4000, 8000)
    assert len(similarity_join.likely_pairs(np.concatenate((first, alike)), a, b, looks)[0]) > 3990
    assert len(similarity_join.likely_pairs(np.concatenate((first, apart)), a, b, looks)[0]) == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}
