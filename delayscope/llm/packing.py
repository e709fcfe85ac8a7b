"""Packing tokenized documents into training sequences of fixed capacity.

Documents are tokenized and cut into pieces; the pieces are dealt into blocks of a
few thousand, and each block is packed by a grouping genetic algorithm. A solution
is a set of bins. Crossover injects whole well-filled bins of one parent into the
other, drops the bins that would hold a document twice, and puts displaced
documents where they fit best. Each block evolves on several islands as separate
Spark rows; between epochs every island sends its best solution to the next one.
"""

from __future__ import annotations

import functools
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delayscope.llm.tables import corpus_table, stored, tokenizer_file
from delayscope.llm.text_arrays import text_bytes, text_slices
from delayscope.llm.token_transducer import byte_of_character

CAPACITY = 2048
END_ID = 0
BLOCK_PIECES = 4096
ISLANDS = 3
EPOCHS = 2
CHILDREN = 12


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit integers, for tokenizers
    that ignore the case of A-Z and never join across ASCII white space.

    Each word is encoded once, by the tokenizer library. Words of plain letters go
    straight to its merge model, which normalisation and splitting wouldn't change."""

    most_words = 2_000_000

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.printable = {byte: char for char, byte in byte_of_character().items()}
        for trial in ("The end, of it.", "caf\u00e9 1's (a.b)!?", "x-ray\tWORDS"):
            if b"".join(map(self.__getitem__, trial.encode().lower().split())) != self.encoded(trial):
                raise ValueError(f"{path}: this tokenizer doesn't treat lower-case words apart")

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        stem, text = word.rstrip(b".,;:!?"), word.decode()
        if text.isalpha() and text.islower() and max(text) < "\u0300":
            tokens = self.model.tokenize(word.decode("latin-1").translate(self.printable))
            ids = np.array([t.id for t in tokens], "<u4").tobytes()
        elif len(stem) < len(word) and stem.isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = self.encoded(text)
        self[word] = ids
        return ids

    def of_text(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text."""
        if len(self) > self.most_words:
            self.clear()
        words = text if b"<|" in text else text.lower()  # special strings count in lower case only
        return b"".join(map(self.__getitem__, words.split()))


@functools.cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The tokens of every document, ended by END_ID, in pieces of at most `capacity`:
    (id, piece, start, length, ids_crc32), and the ids themselves on request.

    A null or empty text is one piece that holds only the end; repeated rows give
    repeated pieces; other columns are not carried."""
    end = END_ID.to_bytes(4, "little")

    def work(batches):
        words = word_ids(tokenizer)
        for whole in batches:
            for batch in text_slices(whole, 1):
                data, offsets = text_bytes(batch.column(1))
                raw, at = data.tobytes(), offsets.tolist()
                rows, piece, start, length, crc, ids = [], [], [], [], [], []
                for row in range(batch.num_rows):
                    tokens = words.of_text(raw[at[row] : at[row + 1]]) + end
                    for k, low in enumerate(range(0, len(tokens), 4 * capacity)):
                        part = tokens[low : low + 4 * capacity]
                        rows.append(row)
                        piece.append(k)
                        start.append(low // 4)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                        if with_ids:
                            ids.append(np.frombuffer(part, "<u4").astype(np.int32))
                columns = [
                    batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(crc, pa.int64()), *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else []),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return documents.select(id_col, text_col).mapInArrow(work, schema).withColumnRenamed("id", id_col)


class Packer:
    """Grouping genetic algorithm for one block of pieces."""

    def __init__(self, sizes: list[int], capacity: int, seed: int | list[int]):
        self.sizes, self.capacity = sizes, capacity
        self.random = np.random.default_rng(seed)
        large = sum(2 * s > capacity for s in sizes)
        self.least = max(large, -(-sum(sizes) // capacity))  # no packing has fewer bins

    def place(self, bins: list[list[int]], items: list[int]) -> list[list[int]]:
        """Put items, longest first, into the fullest bins that still hold them."""
        room = sorted((self.capacity - sum(self.sizes[i] for i in b), k) for k, b in enumerate(bins))
        for item in sorted(items, key=self.sizes.__getitem__, reverse=True):
            size = self.sizes[item]
            at = bisect_left(room, (size, -1))
            if at < len(room):
                left, k = room.pop(at)
                bins[k].append(item)
            else:
                left, k = self.capacity, len(bins)
                bins.append([item])
            if left > size:
                insort(room, (left - size, k))
        return bins

    def fitness(self, bins: list[list[int]]) -> tuple[int, int]:
        """Fewer bins first, then fuller ones."""
        return len(bins), -sum(sum(self.sizes[i] for i in b) ** 2 for b in bins)

    def cross(self, giver: list[list[int]], taker: list[list[int]]) -> list[list[int]]:
        fill = [sum(self.sizes[i] for i in b) for b in giver]
        well = np.flatnonzero(np.array(fill) >= np.median(fill))
        chosen = self.random.choice(well, max(1, int(len(well) * self.random.uniform(0.2, 0.8))), replace=False)
        injected = [list(giver[k]) for k in chosen]
        there = {i for b in injected for i in b}
        kept, displaced = [], []
        for b in taker:
            if there.isdisjoint(b):
                kept.append(list(b))
            else:
                displaced += [i for i in b if i not in there]
        # The emptiest bins are emptied too, so that displaced pieces can fill the others.
        kept.sort(key=lambda b: sum(self.sizes[i] for i in b), reverse=True)
        for _ in range(min(len(kept), 1 + len(kept) // 50)):
            displaced += kept.pop()
        return self.place(injected + kept, displaced)

    def evolve(self, population: list[list[list[int]]], children: int) -> list[list[int]]:
        """The best solution after a number of crossovers; it starts at the lower bound or
        from best fit, in decreasing and in shuffled order."""
        everything = list(range(len(self.sizes)))
        population = [*population, self.place([], everything)]
        if min(map(len, population)) > self.least:
            half = self.random.permutation(len(everything))[: len(everything) // 2].tolist()
            population.append(self.place(self.place([], half), list(set(everything).difference(half))))
        ranked = sorted(((self.fitness(p), k, p) for k, p in enumerate(population)), key=lambda x: x[:2])
        for k in range(children):
            if ranked[0][0][0] <= self.least or len(ranked) < 2:
                break
            a, b = self.random.choice(min(4, len(ranked)), 2, replace=False)
            child = self.cross(ranked[a][2], ranked[b][2])
            ranked = sorted([*ranked, (self.fitness(child), len(population) + k, child)], key=lambda x: x[:2])[:4]
        return ranked[0][2]


def _bins(numbers: list[int]) -> list[list[int]]:
    bins: dict[int, list[int]] = {}
    for item, number in enumerate(numbers):
        bins.setdefault(number, []).append(item)
    return list(bins.values())


def _evolved(islands: DataFrame, capacity: int, children: int) -> DataFrame:
    """One epoch of every island (row): its best solution as a bin and an offset per piece."""

    def work(batches):
        for batch in batches:
            out = []
            for row in batch.select(["block", "island", "sizes", "solutions"]).to_pylist():
                packer = Packer(row["sizes"], capacity, [row["block"], row["island"], len(row["solutions"])])
                best = packer.evolve([_bins(s) for s in row["solutions"]], children)
                number, offset = [0] * len(row["sizes"]), [0] * len(row["sizes"])
                for k, items in enumerate(best):
                    at = 0
                    for i in items:
                        number[i], offset[i] = k, at
                        at += row["sizes"][i]
                out.append((row["block"], row["island"], len(best), number, offset))
            kinds = pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*out) if out else [()] * 5, kinds, strict=True)], ["block", "island", "n_bins", "bins", "offsets"]
            )

    return islands.mapInArrow(work, "block bigint, island int, n_bins int, bins array<int>, offsets array<int>")


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES, islands: int = ISLANDS, epochs: int = EPOCHS, children: int = CHILDREN
) -> DataFrame:
    """Places all pieces (any table with a `length` of at most `capacity`) in as few
    sequences as it can: its columns, then sequence_id and offset.

    Blocks hold about `block_pieces` pieces at random, whatever the ids, so equal or
    repeated rows spread evenly. An empty table stays empty."""
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    blocks = max(1, round(pieces.count() / block_pieces))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns])
    dealt = pieces.select(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).alias("block"), row.alias("piece"))
    dealt = stored(dealt.groupBy("block").agg(F.collect_list("piece").alias("pieces")), "piece-blocks")
    state = dealt.select(
        "block",
        F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        F.transform("pieces", lambda p: p["length"].cast("int")).alias("sizes"),
    )
    evolved = None
    for _ in range(epochs):
        if evolved is None:
            start = state.withColumn("solutions", F.array().cast("array<array<int>>"))
        else:
            migrants = evolved.select("block", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("bins").alias("arrived"))
            start = state.join(evolved.select("block", "island", "bins"), ["block", "island"]).join(migrants, ["block", "island"])
            start = start.select("block", "island", "sizes", F.array("bins", "arrived").alias("solutions"))
        evolved = stored(_evolved(start.repartition(tasks, "block", "island"), capacity, children), "islands")
    best = evolved.groupBy("block").agg(F.min_by(F.struct("bins", "offsets"), F.struct("n_bins", "island")).alias("best"))
    placed = dealt.join(best, "block").select("block", F.inline(F.arrays_zip("pieces", "best.bins", "best.offsets")))
    return placed.select(
        "pieces.*", (F.shiftleft("block", 32) + F.col("bins")).alias("sequence_id"), F.col("offsets").cast("bigint").alias("offset")
    )


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize and pack: (id, piece, start, length, ids_crc32, sequence_id, offset)."""
    return pack_pieces(token_pieces(documents, tokenizer, capacity, id_col=id_col, text_col=text_col), capacity)


def run_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(corpus_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
