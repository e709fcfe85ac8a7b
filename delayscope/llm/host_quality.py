"""Quality rules judged with the help of the host that a document comes from.

Each text is measured once (words, symbols, repeated lines, repeated windows of
words) and checked against fixed rules. Failures are then counted by host, each
host's failure rate is shrunk towards the corpus with a beta prior fitted to all
hosts, and the hosts' verdicts are joined back to their documents. A host with few
documents is thus judged mostly by the corpus, one with many by its own record.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.llm.tables import corpus_table, stored
from delayscope.llm.text_arrays import sums_by_text, text_bytes, text_slices, window_hashes, word_hashes, word_spans

#: Characters counted as symbols: markup, code and list debris.
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True


@dataclass(frozen=True)
class QualityRules:
    """Limits of the document rules and of a host's shrunk failure rate."""

    least_words: int = 10
    most_repeat_percent: int = 20
    most_symbol_percent: int = 10  # symbols for each hundred words
    most_duplicate_line_percent: int = 10  # repeated lines for each hundred words
    most_host_failures: float = 0.5

    def base_failed(self) -> Column:
        """Too short, or too many of its words lie in repeated windows."""
        return (F.col("n_words") < self.least_words) | (
            100 * F.col("n_repeat_words") > self.most_repeat_percent * F.col("n_words")
        )

    def failed(self) -> Column:
        """Any document rule: the base rules, many symbols, or lines said again and again."""
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.most_symbol_percent * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > self.most_duplicate_line_percent * F.col("n_words"))
        )


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def measure_texts(texts: pa.Array) -> list[np.ndarray]:
    """The columns of MEASURES for each text."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    continuation = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) == 0x80, out=continuation[1:])
    chars = ends - starts - (continuation[ends] - continuation[starts])
    raw = data.tobytes()
    lines = [duplicate_lines(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]

    windows, at = window_hashes(word_hashes(data, starts, ends), first, WINDOW_WORDS)
    windows += np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)[at] * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + WINDOW_WORDS, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return [n_words, sums_by_text(chars, first), sums_by_text(_IS_SYMBOL[data], offsets), np.array(lines, np.int64), sums_by_text(covered, first)]


def measured(documents: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """One row per document: struct `row` with the columns `keep`, then MEASURES.
    A null text counts as empty. The struct keeps names from clashing."""

    def work(batches):
        for whole in batches:
            for batch in text_slices(whole, 1):
                columns = [pa.array(c, pa.int64()) for c in measure_texts(batch.column(1))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["row", *MEASURES])

    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text_col}`").alias("text"))
    schema = T.StructType([packed.schema["row"], *[T.StructField(c, T.LongType()) for c in MEASURES]])
    return packed.mapInArrow(work, schema)


def host_verdicts(failures: DataFrame, rules: QualityRules) -> DataFrame:
    """From (host, failed) per document: (host, n_docs, n_failed, failure_rate,
    host_blocked). The beta prior's mean and weight come from all hosts by moments."""
    hosts = failures.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("failed").alias("n_failed"))
    totals = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("n_docs").alias("docs"),
        F.sum("n_failed").alias("failed"),
        F.sum(F.col("n_docs").cast("double") ** 2).alias("squares"),
        F.sum(F.col("n_failed").cast("double") ** 2 / F.col("n_docs")).alias("explained"),
    ).first()
    mean, weight = 0.0, 1.0
    if totals.docs:
        mean = totals.failed / totals.docs
        chance = mean * (1 - mean)
        spread = totals.explained - totals.docs * mean**2 - (totals.hosts - 1) * chance
        free = totals.docs - totals.squares / totals.docs
        between = spread / free if free > 0 else 0.0
        weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    rate = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_rate", rate).withColumn("host_blocked", F.col("failure_rate") > rules.most_host_failures)


def judge_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), id_col: str = "doc_id", host_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """Measures and verdict of every document: (id, MEASURES, base_failed, kept,
    host, host_failure_rate).

    A document is kept if it breaks no rule and its host isn't blocked. Null and
    empty texts have no words and fail; documents without a host share one (null);
    repeated rows are judged alike and count each; other columns are not carried."""
    rows = measured(documents, [id_col, host_col], text_col).select(
        F.col("row").getField(id_col).alias("id"),
        F.col("row").getField(host_col).alias("host"),
        *MEASURES,
        rules.base_failed().alias("base_failed"),
        rules.failed().alias("failed"),
    )
    rows = stored(rows, "quality-measures")
    hosts = host_verdicts(rows, rules).select(F.col("host").alias("judged"), "failure_rate", "host_blocked")
    joined = rows.join(hosts, F.col("host").eqNullSafe(F.col("judged")), "left")
    return joined.select(
        F.col("id").alias(id_col), *MEASURES, "base_failed",
        (~F.col("failed") & ~F.col("host_blocked")).alias("kept"), "host", F.col("failure_rate").alias("host_failure_rate"),
    )


def keep_good_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """The documents that judge_documents keeps, with all their columns. The texts
    are measured twice, once for the hosts and once to filter, instead of being stored."""
    failures = measured(documents, [host_col], text_col).select(F.col("row").getField(host_col).alias("host"), rules.failed().alias("failed"))
    blocked = host_verdicts(stored(failures, "host-failures"), rules)
    blocked = blocked.where("host_blocked").select(F.col("host").alias("blocked_host"))
    good = measured(documents, documents.columns, text_col).where(~rules.failed()).select("row")
    good = good.join(blocked, F.col("row").getField(host_col).eqNullSafe(F.col("blocked_host")), "left_anti")
    return good.select("row.*")


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts for all documents, their `source` taken as the host."""
    return judge_documents(corpus_table(spark, tables_dir, "documents"))
