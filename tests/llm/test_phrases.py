"""Phrase mining against plain counting."""

import random
import re
from collections import Counter

import numpy as np

from delayscope.llm.phrases import collocations, equal_partitions
from tests.llm.rows import odd_documents, prose


def plain_collocations(rows, longest, least, top):
    """The same ranking, from counts of all phrases kept in one dictionary."""
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    common = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    around = Counter()
    for p, a in common.items():
        for size in range(2, len(p) - 1):
            for i in range(1, len(p) - size + 1):
                part = (p[0], *p[i : i + size])
                around[part] = max(around[part], a)
    for p, a in common.items():
        if 100 * around[p] >= 50 * a:
            continue
        cuts = [(10**6 * a * a // (f[p[: k + 1]] * f[(p[0], *p[k + 1 :])]), k) for k in range(1, len(p) - 1)]
        score, k = min(cuts)
        found.append((p[0], -score, -a, " ".join(p[1:]).encode(), f[p[: k + 1]], f[(p[0], *p[k + 1 :])]))
    ranks, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return out


def check(spark, rows, longest=3, least=10, top=2000):
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "lang as words", "lang as key", "1 as n")
    found = collocations(docs, longest, least, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, longest, least, top)


def test_against_plain_counts(spark):
    rows = [(prose(i, 200), random.Random(i).choice(["en", "de", None, ""])) for i in range(60)]
    rows += [("The river STONE about. the river stone, about the river\nstone", "en")] * 12 + [(None, "en"), ("", None), (" \t\n", "de")]
    check(spark, rows)
    check(spark, rows, longest=4, least=3, top=7)


def test_hot_pair_and_ties(spark):
    hot = " ".join(f"very common w{i % 40}" for i in range(3000))
    check(spark, [(hot, "en"), ("a b c " * 20, "en"), ("d e f " * 20, "en"), ("A a a a a a a a a a a a", "fr")], least=5, top=50)


def test_buckets_and_odd_rows(spark, monkeypatch):
    from delayscope.llm import phrases

    monkeypatch.setattr(phrases, "HELD", 500)  # many buckets
    check(spark, [(prose(i, 400), "en") for i in range(30)])
    docs = odd_documents(spark)
    rows = [(r.text, r.source) for r in docs.collect()]
    assert sorted(map(tuple, collocations(docs, lang_col="source").collect())) == plain_collocations(rows, 3, 10, 2000)
    assert collocations(docs.where("false"), lang_col="source").collect() == []


def test_partitions_are_equal_words():
    pick = np.random.default_rng(7)
    keys = pick.integers(1, 9, (4, 3000)).astype(np.uint64)
    keys[2:, ::5] = 0
    weights = pick.integers(1, 4, 3000)
    plain = Counter()
    for i in range(3000):
        for d in range(1, 5):
            if keys[d - 1, i]:
                plain[tuple(keys[:d, i].tolist())] += int(weights[i])
    found = {tuple(keys[:d, p].tolist()): int(n) for d, at, size in equal_partitions(keys, weights, 9) for p, n in zip(at, size)}
    assert found == {p: n for p, n in plain.items() if n >= 9}
