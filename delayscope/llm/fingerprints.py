"""Fingerprints of documents that tell how much text two of them share.

A text's five-word shingles are hashed, and every hash below a fixed share of the hash
range is kept. The fingerprint so grows with the text, which makes it possible to tell
that a short document lies within a long one, and fingerprints of parts can be merged.
Of short texts, the smallest hashes are kept as well, up to a fixed number. Everything is
DataFrame operations; a task holds the words of one text at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
#: One hash in so many is kept, but no fewer than this many of a text.
ONE_IN = 8
AT_LEAST = 64

_LIMIT = -(1 << 63) + (1 << 64) // ONE_IN
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _kept(hashes: Column) -> Column:
    """What a fingerprint keeps of distinct hashes, in order."""
    low = F.filter(hashes, lambda h: h < _LIMIT)
    return F.when(F.size(low) >= AT_LEAST, F.sort_array(low)).otherwise(F.slice(F.sort_array(hashes), 1, AT_LEAST))


def fingerprints(documents: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """The documents with a fingerprint column `out` (array<bigint>, ascending).

    Words are parted by ASCII white space. A text of fewer than five words is one shingle;
    a null text or one without words has an empty fingerprint. Repeated rows, other
    columns and their nulls stay as they are."""
    text = F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(_WHITE_SPACE))
    words = F.when(text == "", F.array().cast("array<bigint>")).otherwise(F.transform(F.split(text, "[ \t\n\x0b\x0c\r]+"), lambda w: F.xxhash64(w)))
    # One step after another, so that each is worked out once.
    rows = documents.withColumn("_words", words)
    begins = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - (WORDS - 1), F.lit(1)))
    shingle = lambda first, at: F.xxhash64(first, *(F.get("_words", at + k) for k in range(1, WORDS)))
    rows = rows.withColumn("_shingles", F.array_distinct(F.transform(begins, shingle)))
    return rows.withColumn(out, _kept(F.col("_shingles"))).drop("_words", "_shingles")


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of the shingles of both."""
    return _kept(F.array_union(a, b))


def _known(a: Column, b: Column) -> tuple[Column, Column]:
    """Both fingerprints up to the highest hash below which neither lacks any."""
    complete = lambda f: F.when(F.size(f) < AT_LEAST, F.lit((1 << 63) - 1)).otherwise(F.greatest(F.array_max(f), F.lit(_LIMIT - 1)))
    until = F.least(complete(a), complete(b))
    return F.filter(a, lambda h: h <= until), F.filter(b, lambda h: h <= until)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of two texts that both have (Jaccard), from their
    fingerprints: 0 to 1, and 1 if both are empty."""
    a, b = _known(a, b)
    both = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(both, F.size(a) + F.size(b) - both), F.lit(1.0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that lie in the second: 0 to 1, and 1
    if the first is empty."""
    a, b = _known(a, b)
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(a)), F.lit(1.0))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
