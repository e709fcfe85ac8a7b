"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from delayscope.llm.tables import corpus_table, tokenizer_file

#: The split pattern of the rank files: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts above this many characters are encoded in parts of about this length.
PART_CHARS = 1 << 16

# The pattern always starts a new match at a single space between two visible characters.
_SAFE_CUT = re.compile(r"(?<=[!-~])(?= [!-~])")


@functools.cache
def encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (lines of base64 token and rank), without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """The text in parts that encode on their own to the same ids as in one piece.
    A stretch without a safe boundary stays whole."""
    at = 0
    while len(text) - at > part_chars:
        cut = _SAFE_CUT.search(text, at + part_chars)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(coder: tiktoken.Encoding, text: str, part_chars: int = PART_CHARS) -> list[int]:
    """Token ids of a whole text of any length."""
    if len(text) <= part_chars:
        return coder.encode_ordinary(text)
    return [i for part in safe_parts(text, part_chars) for i in coder.encode_ordinary(part)]


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if packed.itemsize != 4 or array("H", [1]).tobytes() != b"\x01\x00":
        return b"".join(i.to_bytes(4, "little") for i in ids)
    return packed.tobytes()


def encode_documents(documents: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: (id, ids array<long>). A null text has no ids;
    repeated rows give repeated results; other columns are not carried."""

    def work(batches):
        coder = encoding(rank_file)
        for batch in batches:
            ids = [encode(coder, text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int64()))], ["id", "ids"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(work, f"id {kind}, ids array<bigint>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Raw bytes of every id list: (id, decoded binary). They need not be valid
    UTF-8 when a list was cut inside a character; null lists give no bytes."""

    def work(batches):
        coder = encoding(rank_file)
        for batch in batches:
            out = [coder.decode_bytes(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["id", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(work, f"id {kind}, decoded binary").withColumnRenamed("id", id_col)


def round_trip_digests(documents: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and keep digests of both: (id,
    n_tokens, ids_sha256, decoded_sha256). Ids stay inside the task, so the result
    is small whatever the length of the texts. A null text counts as empty."""

    def work(batches):
        coder = encoding(rank_file)
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for text in batch.column(1):
                ids = encode(coder, text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(id_bytes(ids)).hexdigest())
                of_bytes.append(hashlib.sha256(coder.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return documents.select(id_col, text_col).mapInArrow(work, schema).withColumnRenamed("id", id_col)


def run_encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    return round_trip_digests(corpus_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
