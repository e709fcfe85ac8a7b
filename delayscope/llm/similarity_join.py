"""Near-duplicate texts: Jaccard similarity of their five-word shingles.

1. Each text gets a fingerprint of its words, which joins exact copies, and a
   MinHash signature. Texts that agree in a whole band of the signature share a bucket.
2. Within buckets, pairs compare their MinHash values a few at a time. The matches so
   far give a posterior for the similarity; a pair goes as soon as the probability of
   reaching the threshold falls below a tolerance. The others connect candidate groups.
3. Within candidate groups, all shingle sets are compared exactly.

Large buckets and groups are split into cells, one for each two blocks of members, so
that a group of any size spreads over many tasks. A cell returns rows by text, not by
pair: how many documents each text is linked to, and the smallest text it hangs on.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.llm.components import components
from delayscope.llm.tables import corpus_table, stored
from delayscope.llm.text_arrays import mixed, text_bytes, text_slices, window_hashes, word_hashes, word_spans

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 40 bands of 6 values: a pair at the threshold misses every bucket with probability 5e-6.
BANDS, BAND_ROWS = 40, 6
#: Values compared between two looks at the posterior, and the probability below which a pair goes.
LOOK = 16
TOLERANCE = 1e-6
BLOCK_TEXTS = 512

_rng = np.random.default_rng(5)
_FACTOR = _rng.integers(1, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)
_BAND_CODE = _rng.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values of equal width."""
    rows = np.ascontiguousarray(rows)
    width = rows.itemsize * rows.shape[1]
    offsets = np.arange(len(rows) + 1, dtype=np.int64) * width
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def _rows(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The matrix that _binary packed."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles, where each text's start, and a 128-bit fingerprint of
    each text's words. A text of fewer than five words is one shingle; A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    words, count = word_hashes(data, starts, ends, fold_case=True), np.diff(first)
    windows, at = window_hashes(words, first, SHINGLE_WORDS)
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(first[:-1], count).astype(np.uint64)
    prints = np.zeros((len(texts), 2), np.uint64)
    filled = count > 0
    for k in range(2) if len(words) else ():
        each = mixed(words + mixed(place + np.uint64(k + 1 << 40)))
        prints[filled, k] = mixed(np.add.reduceat(each, first[:-1][filled]) + count[filled].astype(np.uint64))
    short = np.flatnonzero(filled & (count < SHINGLE_WORDS))
    owner = np.concatenate((np.searchsorted(first, at, side="right") - 1, short))
    values = np.concatenate((windows, prints[short, 0]))
    order = np.argsort(owner, kind="stable")
    return values[order], np.searchsorted(owner[order], np.arange(len(texts) + 1)), prints


def signature(values: np.ndarray) -> np.ndarray:
    """The low 16 bits of each MinHash value of a set of shingle hashes."""
    low, best = (values >> np.uint64(32)).astype(np.uint32), np.full(len(_FACTOR), 2**32 - 1, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(best, (low[i : i + 1024, None] * _FACTOR + _SHIFT).min(0), out=best)
    return best.astype(np.uint16)


def text_signatures(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, key, signature) of every document; both null where a text has no words."""

    def work(batches):
        for whole in batches:
            for batch in text_slices(whole, 1):
                values, first, prints = shingles(batch.column(1))
                signs = np.zeros((batch.num_rows, len(_FACTOR)), np.uint16)
                for i in np.flatnonzero(np.diff(first)):
                    signs[i] = signature(values[first[i] : first[i + 1]])
                none, void = pa.array(np.diff(first) == 0), pa.scalar(None, pa.binary())
                columns = [pc.if_else(none, void, _binary(c)) for c in (prints, signs)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "key", "signature"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(work, f"id {kind}, key binary, signature binary")


def buckets(texts: DataFrame) -> DataFrame:
    """(bucket, key): the texts that share a band. Buckets with the same members as
    another one, and those of one text, are left out."""

    def work(batches):
        for batch in batches:
            if batch.num_rows:
                signs = _rows(batch.column(1), np.uint16, len(_FACTOR)).astype(np.uint64)
                bands = (signs * _BAND_CODE).reshape(-1, BANDS, BAND_ROWS).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                keys = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), BANDS)))
                yield pa.RecordBatch.from_arrays([pa.array(mixed(bands).ravel().view(np.int64)), keys], ["bucket", "key"])

    rows = texts.select("key", "signature").mapInArrow(work, "bucket bigint, key binary")
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("key")).alias("members"))
    chosen = sizes.where("size > 1").groupBy("size", "members").agg(F.min("bucket").alias("bucket"))
    return rows.join(chosen.select("bucket", "size"), "bucket")


def in_cells(members: DataFrame, group: str, size: str) -> DataFrame:
    """Deal groups into cells of two blocks each, as columns cell and block. A group of
    n blocks has a cell for every two of them; a text is in n of these."""
    blocks = F.ceil(F.col(size) / BLOCK_TEXTS).cast("int")
    dealt = members.withColumn("block", F.pmod(F.xxhash64("key", F.lit(1)), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    name = F.format_string("%s %d %d", F.col(group), F.least("block", "other"), F.greatest("block", "other"))
    return dealt.withColumn("cell", name).drop("other", group, size).repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The cells of sorted rows, one by one."""
    left: list[pa.Table] = []
    for batch in batches:
        cells = batch.column("cell").dictionary_encode().indices.to_numpy()
        table, cuts = pa.Table.from_batches([batch]), [*(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
        at = 0
        for cut in cuts:
            part = table.slice(at, cut - at)
            if left and part.num_rows and left[0]["cell"][0] != part["cell"][0]:
                yield pa.concat_tables(left).combine_chunks()
                left = []
            if part.num_rows:
                left.append(part)
            at = cut
    if left:
        yield pa.concat_tables(left).combine_chunks()


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each member's component under the links a-b."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
        if (root == before).all():
            return root


def least_matches(threshold: float = SIMILARITY, tolerance: float = TOLERANCE, values: int = BANDS * BAND_ROWS) -> list[tuple[int, int]]:
    """For each look, the values compared and the matches a pair needs to go on. With a
    flat prior, similarity after m of n matches is beta distributed, and reaches t with
    the probability that n + 1 trials of chance t succeed at most m times."""
    out = []
    for n in range(LOOK, values + 1, LOOK):
        chance, m = 0.0, 0
        for m in range(n + 1):
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if chance >= tolerance:
                break
        out.append((n, m))
    return out


def likely_pairs(signs: np.ndarray, a: np.ndarray, b: np.ndarray, looks: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs a-b that no look rules out."""
    matches, seen = np.zeros(len(a), np.int32), 0
    for n, least in looks:
        matches += (signs[a, seen:n] == signs[b, seen:n]).sum(1)
        stay = matches >= least
        a, b, matches, seen = a[stay], b[stay], matches[stay], n
    return a, b


def pairs_of(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a cell with one block, or those across a cell's two blocks."""
    low, high = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    if low[0] == high[0]:
        return np.triu_indices(len(block), 1)
    return np.repeat(low, len(high)), np.tile(high, len(low))


def candidate_links(members: DataFrame) -> DataFrame:
    """From bucket members with signatures: (key, root), links that survive the pruning."""
    looks = least_matches()

    def work(batches):
        for cell in whole_cells(batches):
            signs, keys = _rows(cell["signature"], np.uint16, len(_FACTOR)), cell["key"].combine_chunks()
            a, b = pairs_of(cell["block"].to_numpy())
            root = roots(len(keys), *likely_pairs(signs, a, b, looks))
            at = np.flatnonzero(root != np.arange(len(keys)))
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(at)), keys.take(pa.array(root[at]))], ["key", "root"])

    return in_cells(members, "bucket", "size").select("cell", "block", "key", "signature").mapInArrow(work, "key binary, root binary")


def similar(values: np.ndarray, first: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of which shingle sets are similar. Only shingles in two or more sets count towards overlaps."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    order = np.lexsort((owner, values))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    size = np.bincount(owner, minlength=n)
    start = np.ones(len(values), bool)
    start[1:] = values[1:] != values[:-1]
    number = np.cumsum(start) - 1
    shared = np.bincount(number) > 1 if len(number) else np.zeros(0, bool)
    column = (np.cumsum(shared) - 1)[number]
    keep = shared[number]
    owner, column = owner[keep], column[keep]
    both = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, (low, low + 4096)))
        there = np.zeros((n, min(4096, int(shared.sum()) - low)), np.float32)
        there[owner[part], column[part] - low] = 1
        both += there @ there.T
    return both >= threshold * (size[:, None] + size - both) - 1e-4


def exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """From the texts of candidate groups: (key, links, root) for each text and cell, with
    the documents it is similar to there and the smallest text it is connected to."""

    def work(batches):
        for cell in whole_cells(batches):
            values, first, _ = shingles(cell["text"].combine_chunks())
            block, copies = cell["block"].to_numpy(), cell["copies"].to_numpy()
            linked = similar(values, first, threshold)
            np.fill_diagonal(linked, False)
            if block.min() != block.max():
                linked &= block[:, None] != block
            root = roots(len(block), *np.nonzero(np.triu(linked)))
            keys = cell["key"].combine_chunks()
            yield pa.RecordBatch.from_arrays([keys, pa.array(linked @ copies), keys.take(pa.array(root))], ["key", "links", "root"])

    cells = in_cells(members, "group", "size").select("cell", "block", "key", "copies", "text")
    return cells.mapInArrow(work, "key binary, links bigint, root binary")


def key_map(keys: DataFrame) -> np.ndarray:
    """Which of the 2^24 possible starts of a fingerprint occur in `keys`: a map of
    fixed size that can be sent to every task, whatever the number of keys."""
    starts = keys.select(F.conv(F.hex(F.substring("key", 1, 3)), 16, 10).cast("long").alias("start"))
    words = starts.groupBy(F.expr("start div 32 AS word")).agg(F.expr("bit_or(shiftleft(1L, cast(start % 32 AS int))) AS bits"))
    bits = np.zeros(1 << 19, np.uint32)
    found = words.toPandas()
    bits[found["word"]] = found["bits"]
    return bits


def keyed(documents: DataFrame, text_col: str, keep: list[str], bits: np.ndarray, found_only: bool = False) -> DataFrame:
    """The documents as (row, key, found): a struct of the columns `keep`, the
    fingerprint of the words, and whether the map `bits` has its start."""
    sent = documents.sparkSession.sparkContext.broadcast(bits)

    def work(batches):
        for whole in batches:
            for batch in text_slices(whole, 1):
                _, first, prints = shingles(batch.column(1))
                start = prints.view(np.uint8).reshape(len(prints), 16)[:, :3].astype(np.int64) @ [1 << 16, 1 << 8, 1]
                found = (np.diff(first) > 0) & ((sent.value[start >> 5] >> (start & 31).astype(np.uint32)) & 1 > 0)
                rows = pa.RecordBatch.from_arrays([batch.column(0), _binary(prints), pa.array(found)], ["row", "key", "found"])
                yield rows.filter(rows.column(2)) if found_only else rows

    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text_col}`").alias("text"))
    return packed.mapInArrow(work, T.StructType([packed.schema["row"], *T._parse_datatype_string("key binary, found boolean")]))


def text_classes(documents: DataFrame, texts: DataFrame, threshold: float, text_col: str) -> DataFrame:
    """(key, copies, links, root) of every distinct text: its number of documents, the
    documents with other texts that are similar, and the first text of its class."""
    members = buckets(texts).join(texts.select("key", "signature"), "key")
    groups = components(stored(candidate_links(members), "candidate-links")).toDF("key", "group")
    groups = groups.join(groups.groupBy("group").agg(F.count(F.lit(1)).alias("size")), "group")
    groups = stored(groups.join(texts.select("key", "copies"), "key").withColumn("group", F.hex("group")), "candidate-groups")
    whole = keyed(documents, text_col, [text_col], key_map(groups), found_only=True)
    whole = whole.groupBy("key").agg(F.first(F.col("row").getField(text_col)).alias("text"))
    links = stored(exact_links(whole.join(groups, "key"), threshold), "exact-links")
    classes = components(links.select("key", "root")).toDF("key", "root")
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    found = texts.select("key", "copies").join(counts, "key", "left").join(classes, "key", "left")
    return found.select("key", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "key").alias("root"))


def distinct_texts(signed: DataFrame) -> DataFrame:
    """(key, copies, signature) of every text with words."""
    texts = signed.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature"))
    return stored(texts, "distinct-texts")


def link_similar_documents(documents: DataFrame, threshold: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, class_id, n_links, n_copies).

    Documents share a class if a chain of similar ones joins them; n_links counts the
    other documents whose texts are similar or equal, n_copies all with the same words.
    Texts without words are similar to nothing: their class is null. Repeated rows are
    copies of each other; other columns are not carried."""
    signed = stored(text_signatures(documents, id_col, text_col), "signatures")
    classes = text_classes(documents, distinct_texts(signed), threshold, text_col)
    found = signed.select("id", "key").join(classes, "key", "left")
    links = F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0))
    return found.select(
        F.col("id").alias(id_col), F.hex("root").alias("class_id"), links.alias("n_links"), F.coalesce("copies", F.lit(1)).alias("n_copies")
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, with all its columns: of the class's first text, the
    copy with the smallest id. Texts without words all stay."""
    texts = distinct_texts(text_signatures(documents, id_col, text_col))
    classes = stored(text_classes(documents, texts, threshold, text_col), "text-classes")
    extra = classes.where((F.col("copies") > 1) | (F.col("key") != F.col("root")))
    rows = keyed(documents, text_col, documents.columns, key_map(extra))
    number = F.col("row").getField(id_col)
    best = rows.where("found").groupBy("key").agg(F.min_by("row", F.struct(number.isNull(), number)).alias("row"))
    best = best.join(extra.where(F.col("key") != F.col("root")).select("key"), "key", "left_anti")
    return rows.where("not found").select("row.*").unionAll(best.select("row.*"))


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return link_similar_documents(corpus_table(spark, tables_dir, "documents"))
