"""Common phrases of each language: word sequences far more frequent than their parts suggest.

Suffix pointers, one for each word, are routed by their first two words, so that a task
holds every suffix with the leading words it is given. A multikey three-way quicksort
then splits them word by word: the size of each partition of equal words is the count of
a phrase, and partitions that are too small are given up at once. Words are compared by
64-bit hashes, which are checked for clashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.llm.tables import corpus_table, stored
from delayscope.llm.text_arrays import mixed, text_bytes, text_slices, word_hashes

#: Suffixes that a task gathers before it sends them on, and that a bucket holds on average.
HELD = 1 << 19

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(10, 14)]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[9, 32]] = True


def equal_partitions(keys: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort of pointers to the columns of `keys` (words by depth,
    0 after the last word). Yields (depth, pointers, sizes): one pointer into each
    partition of equal leading words that weighs `least` or more, and what it weighs.

    All partitions are split side by side, each around the word of its middle pointer."""
    order = np.arange(keys.shape[1])
    lengths, depth = np.array([len(order)]), np.array([0])
    while len(order):
        starts = np.cumsum(lengths) - lengths
        heavy = np.add.reduceat(weights[order], starts) >= least
        order = order[np.repeat(heavy, lengths)]
        lengths, depth = lengths[heavy], depth[heavy]
        if not len(order):
            return
        starts = np.cumsum(lengths) - lengths
        pivot = keys[depth, order[starts + lengths // 2]]
        part = np.repeat(np.arange(len(lengths)), lengths)
        here, middle = keys[depth[part], order], pivot[part]
        pieces = []
        for side, deeper in ((here < middle, 0), (here == middle, 1), (here > middle, 0)):
            size = np.bincount(part[side], minlength=len(lengths))
            pieces.append([order[side], size[size > 0], (depth + deeper)[size > 0]])
        # Equal partitions are never empty. Those past the last word hold no phrase.
        same, size, below = pieces[1]
        weight = np.add.reduceat(weights[same], np.cumsum(size) - size)
        real = pivot != 0
        for d in np.unique(below[real]):
            told = real & (below == d) & (weight >= least)
            yield int(d), same[(np.cumsum(size) - size)[told]], weight[told]
        go_on = real & (below < len(keys))
        pieces[1] = [same[np.repeat(go_on, size)], size[go_on], below[go_on]]
        order, lengths, depth = (np.concatenate(x) for x in zip(*pieces))


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For slices of (text, lang): the slice, its text bytes with A-Z lower-cased, and each
    word's start, end, key (a hash of its language and letters, never 0), piece and row."""
    for part in text_slices(batch, 0):
        data, offsets = text_bytes(part.column(0))
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        inside = ~_ENDS_WORD[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1] | cut[1:-1]
        end[:-1] &= ~inside[1:] | cut[1:-1]
        starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        row = np.searchsorted(offsets, starts, side="right") - 1
        letters, at = text_bytes(part.column(1))
        lang = np.zeros(len(part), np.uint64)
        named = np.diff(at) > 0
        lang[named] = word_hashes(letters, at[:-1][named], at[1:][named])
        keys = mixed(word_hashes(data, starts, ends) + mixed(lang + np.uint64(1))[row])
        yield part, data, starts, ends, np.maximum(keys, np.uint64(1)), np.cumsum(_ENDS_PIECE[data])[starts] + row, row


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a slice of texts once, with its language, key and count."""
    for batch in batches:
        for part, data, starts, ends, keys, _, row in _words(batch):
            found, at, n = np.unique(keys, return_index=True, return_counts=True)
            size = ends[at] - starts[at]
            offsets = np.concatenate([[0], np.cumsum(size)])
            letters = data[np.arange(offsets[-1]) + np.repeat(starts[at] - offsets[:-1], size)]
            words = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
            langs = part.column(1).take(pa.array(row[at]))
            yield pa.RecordBatch.from_arrays([langs, words, pa.array(found.view(np.int64)), pa.array(n)], ["lang", "word", "key", "n"])


def _routed(suffixes: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row for each bucket: its distinct suffixes, column by column, and their counts."""
    words = np.concatenate(suffixes, axis=1)
    bucket = mixed(words[0] + mixed(words[1])) % np.uint64(buckets)
    order = np.lexsort([*words[::-1], bucket])
    words, bucket = words[:, order], bucket[order]
    new = np.ones(len(order), bool)
    new[1:] = (words[:, 1:] != words[:, :-1]).any(axis=0)
    at = np.flatnonzero(new)
    found, first = np.unique(bucket[at], return_index=True)
    ends = np.append(first, len(at)).astype(np.int32) * 8

    def packed(column: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(column))])

    columns = [packed(column[at]) for column in words] + [packed(np.diff(np.append(at, len(order))).astype(np.int64))]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *columns], ["bucket", *(f"w{k}" for k in range(len(words))), "n"])


def _suffixes(longest: int, buckets: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for *_, keys, piece, _ in _words(batch):
                words = np.zeros((longest, len(keys)), np.uint64)
                for k in range(longest):
                    words[k, : len(keys) - k] = np.where(piece[k:] == piece[: len(keys) - k], keys[k:], 0)
                held.append(words[:, words[1] != 0])
                size += held[-1].shape[1]
                if size >= HELD:
                    yield _routed(held, buckets)
                    held, size = [], 0
        if size:
            yield _routed(held, buckets)

    return work


def _frequent(longest: int, least: int):
    def work(bucket: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(x.as_py() for x in bucket.column(name)), kind)

        keys, weights = np.stack([column(f"w{k}", np.uint64) for k in range(longest)]), column("n", np.int64)
        phrases, counts = [], []
        for depth, at, n in equal_partitions(keys, weights, least):
            if depth > 1:  # suffixes of one leading word are spread over buckets
                phrases += keys[:depth, at].T.view(np.int64).tolist()
                counts += n.tolist()
        return pa.table({"words": pa.array(phrases, pa.list_(pa.int64())), "n": pa.array(counts, pa.int64())})

    return work


def count_phrases(documents: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang"):
    """How often words and phrases occur in each language, as two stored tables: words
    (lang, word, key, n), and phrases of two to `longest` words (words, n) with at least
    `least` occurrences, named by the keys of their words.

    A-Z count as a-z. Phrases don't reach across . , ; : ! ? or line ends. A null text is
    empty, a null language is `und`, and repeated rows count each time."""
    texts = documents.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    words = texts.mapInArrow(_vocabulary, "lang string, word string, key bigint, n bigint")
    words = stored(words.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "words")
    total, clash = words.agg(F.sum("n"), F.count("key") - F.count_distinct("key")).first()
    if clash:
        raise ValueError(f"{clash} words have the hash of another word")
    buckets = 1 + (total or 0) // HELD
    columns = ", ".join(f"w{k} binary" for k in range(longest))
    suffixes = texts.mapInArrow(_suffixes(longest, buckets), f"bucket bigint, {columns}, n binary")
    phrases = suffixes.groupBy("bucket").applyInArrow(_frequent(longest, least), "words array<bigint>, n bigint")
    return words, stored(phrases, "phrases")


def collocations(
    documents: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The `top` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase occurs `a` times, its parts `l` and `r` times, where it is cut so that the
    score, a million times a * a / (l * r) rounded down, is lowest (ties: the first cut).
    `n` is the number of words of the language. A phrase that lies within a longer one at
    least half as frequent is left out. Ties go to the more frequent, then to the lesser
    phrase. Texts and languages as in `count_phrases`; no text gives no rows."""
    words, phrases = count_phrases(documents, longest, least, text_col, lang_col)
    counts = phrases.unionByName(words.where(F.col("n") >= least).select(F.array("key").alias("words"), "n"))

    def part(name: str) -> DataFrame:
        return counts.select(F.col("words").alias(name), F.col("n").cast("decimal(15,0)").alias(f"n_{name}"))

    cuts = phrases.select("words", F.col("n").cast("decimal(15,0)").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
    cuts = cuts.join(part("left"), "left").join(part("right"), "right")
    cuts = cuts.withColumn("score", F.expr("(1000000BD * (a * a)) div (n_left * n_right)"))
    scored = cuts.groupBy("words").agg(F.min(F.struct("score", "k", "n_left", "n_right", "a")).alias("cut"))

    # The most frequent longer phrase around each phrase.
    inner = F.expr(
        """flatten(transform(sequence(2, size(words) - 1), size -> transform(sequence(1, size(words) - size + 1), at -> slice(words, at, size))))"""
    )
    around = phrases.where(F.size("words") > 2).select(F.explode(inner).alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))
    kept = scored.join(around, "words", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("cut.a")))

    named = kept.select("words", "cut", F.posexplode("words").alias("at", "key")).join(words.select("key", "lang", "word"), "key")
    named = named.groupBy("words").agg(
        F.first("lang").alias("lang"), F.first("cut").alias("cut"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt")
    )
    named = named.select("lang", F.array_join("spelt.word", " ").alias("phrase"), "cut")
    # The best of each share of a language's phrases first, so that no task ranks them all.
    ranked = named
    for group in (["lang", F.pmod(F.hash("phrase"), F.lit(64))], ["lang"]):
        best = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    return ranked.join(totals, "lang").select(
        "lang",
        F.col("rank").cast("long"),
        "phrase",
        *(F.col(f"cut.{c}").cast("long").alias(name) for c, name in (("a", "a"), ("n_left", "l"), ("n_right", "r"))),
        F.col("total").alias("n"),
        F.col("cut.score").cast("long").alias("score"),
    )


def run_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of two and three words in each language of the documents."""
    return collocations(corpus_table(spark, tables_dir, "documents"))
