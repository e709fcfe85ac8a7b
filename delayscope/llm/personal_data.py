"""Personal data in texts: fixed formats by rules, everything else by a tagger.

Email and IP addresses, payment cards and phone numbers have exact rules. Keys and
passwords, bank accounts and identity numbers are found by a linear-chain
conditional random field over the shapes of words. A word's shape is its runs of
capitals, small letters, digits and signs with their rough lengths; text has few
different shapes, so each is scored once and whole batches of texts are decoded
together. Words that can't be anything but plain text in any best labelling cut the
chain, and only the short stretches between them go through Viterbi.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.llm.labelled_secrets import LABELLED
from delayscope.llm.tables import corpus_table
from delayscope.llm.text_arrays import IS_SPACE, text_bytes, text_slices, word_spans

RULE_KINDS = ("email", "ip", "card", "phone")
TAGGED_KINDS = ("secret", "account", "identity")
KINDS = RULE_KINDS + TAGGED_KINDS

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# An address starts where its digits do, so the look-behind only saves repeated attempts.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, str]


def emails(text: str) -> Iterator[Span]:
    """Email addresses, found from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done, "email"
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """What the rules find, by start and kind; positions count code points."""
    found = list(emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                found.append((*m.span(), "ip"))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# Byte classes of word shapes: capital, small letter (any beyond ASCII too), digit, and each sign by itself.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[65:91], _CLASS[97:123], _CLASS[128:], _CLASS[48:58] = ord("X"), ord("x"), ord("x"), ord("9")
_STEPS = np.array([1, 2, 4, 8, 16])  # run lengths told apart
_CODE = np.random.default_rng(11).integers(1, 1 << 63, 256 * 8, dtype=np.uint64)
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def shape_runs(word: bytes) -> list[str]:
    """The runs of a word, such as X4 95 for four to seven capitals and sixteen or more digits."""
    kinds, runs, start = _CLASS[np.frombuffer(word, np.uint8)], [], 0
    for end in [*(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]:
        runs.append(chr(kinds[start]) + str(np.searchsorted(_STEPS, end - start, side="right")))
        start = end
    return runs


def shape_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's runs."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    kinds = _CLASS[data]
    new = np.zeros(len(data) + 1, bool)
    new[1:-1] = kinds[1:] != kinds[:-1]
    new[starts] = new[ends] = True
    runs = np.flatnonzero(new)
    runs = runs[runs >= starts[0]]
    first = np.searchsorted(runs, starts)
    length = np.diff(runs, append=len(data))
    runs = np.minimum(runs, len(data) - 1)
    code = kinds[runs].astype(np.int64) * 8 + np.searchsorted(_STEPS, length, side="right")
    place = np.arange(len(runs)) - np.repeat(first, np.diff(first, append=len(runs)))
    inside = runs < np.repeat(ends, np.diff(first, append=len(runs)))
    powers = np.multiply.accumulate(np.full(place.max() + 1, _PLACE))
    return np.add.reduceat(np.where(inside, _CODE[code] * powers[place], 0).astype(np.uint64), first)


def features(runs: list[str]) -> list[str]:
    """What the field sees of a word, each once: its runs, each two neighbours, their number and kinds."""
    around, kinds = ["^", *runs, "$"], "".join(sorted({run[0] for run in runs}))
    pairs = (a + b for a, b in zip(around, around[1:], strict=False))
    return list(dict.fromkeys([*runs, *pairs, f"runs{min(len(runs), 8)}", f"kinds{kinds}", "any"]))


class ShapeTagger:
    """Linear-chain conditional random field; label 0 is plain text."""

    #: Transition weights stay within this, which lets clearly plain words cut the chain.
    most_transition = 1.5
    most_shapes = 500_000

    def __init__(self, kinds: tuple[str, ...] = TAGGED_KINDS):
        self.kinds = kinds
        self.column: dict[str, int] = {}
        self.known: dict[int, np.ndarray] = {}

    def fit(self, sentences: list[list[tuple[bytes, int]]], steps: int = 400, rate: float = 0.3, penalty: float = 0.002) -> ShapeTagger:
        """Maximise the likelihood of labelled sentences by AdaGrad over all of them at once."""
        size, longest = len(self.kinds) + 1, max(map(len, sentences))
        words = [[features(shape_runs(w)) for w, _ in s] for s in sentences]
        self.column = {f: i for i, f in enumerate(dict.fromkeys(f for s in words for w in s for f in w))}
        seen = np.zeros((len(sentences), longest, len(self.column)))
        truth, there = np.zeros((len(sentences), longest), int), np.zeros((len(sentences), longest), bool)
        for i, sentence in enumerate(sentences):
            for t, (_, label) in enumerate(sentence):
                seen[i, t, [self.column[f] for f in words[i][t]]] = 1
                truth[i, t], there[i, t] = label, True
        target = np.eye(size)[truth] * there[..., None]
        pairs = np.einsum("ita,itb->ab", target[:, :-1], target[:, 1:])
        self.weights, self.change = np.zeros((len(self.column), size)), np.zeros((size, size))
        past = [np.full_like(w, 1e-3) for w in (self.weights, self.change)]
        for _ in range(steps):
            score = seen @ self.weights
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, longest):
                step = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.change, axis=1)
                ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                step = np.logaddexp.reduce(self.change + (score[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
                behind[:, t] = np.where(there[:, t + 1, None], step, 0)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            single = np.exp(ahead + behind - total) * there[..., None]
            double = np.exp(ahead[:, :-1, :, None] + self.change + (score + behind)[:, 1:, None] - total[..., None])
            slopes = (
                np.einsum("itf,itk->fk", seen, target - single) - penalty * self.weights,
                pairs - (double * there[:, 1:, None, None]).sum((0, 1)),
            )
            for w, p, g in zip((self.weights, self.change), past, slopes, strict=True):
                p += g * g
                w += rate * g / np.sqrt(p)
            np.clip(self.change, -self.most_transition, self.most_transition, out=self.change)
        return self

    def score(self, word: bytes) -> np.ndarray:
        """Label scores of a word; features never seen in training count nothing."""
        return self.weights[[self.column[f] for f in features(shape_runs(word)) if f in self.column]].sum(0)

    def labels(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best label of every word; `first` as word_spans gives it."""
        shapes, where, back = np.unique(shape_keys(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > self.most_shapes:
            self.known.clear()
        for key, at in zip(shapes.tolist(), where.tolist(), strict=True):
            if key not in self.known:
                self.known[key] = self.score(data[starts[at] : ends[at]].tobytes())
        table = np.array([self.known[k] for k in shapes.tolist()]).reshape(len(shapes), len(self.kinds) + 1)
        # Making a word plain costs at most this much in its two transitions.
        plain = table[:, 0] - table[:, 1:].max(1) > 2 * (self.change.max() - self.change.min())
        out = np.zeros(len(starts), np.int8)
        open_words = np.flatnonzero(~plain[back])
        if not len(open_words):
            return out
        # A stretch runs from the plain word before it to the one after it, within its text.
        opens = np.zeros(len(starts) + 1, bool)
        opens[first] = True
        apart = np.ones(len(open_words), bool)
        apart[1:] = (np.diff(open_words) > 1) | opens[open_words[1:]]
        begin = open_words[apart]
        end = open_words[np.append(apart[1:], True)] + 1
        begin, end = begin - ~opens[begin], end + ~opens[end]
        self._decode(table, back, begin, end, out)
        return out

    def _decode(self, table: np.ndarray, back: np.ndarray, begin: np.ndarray, end: np.ndarray, out: np.ndarray) -> None:
        """Viterbi over all stretches at once, the longest first."""
        order = np.argsort(begin - end, kind="stable")
        begin, length = begin[order], (end - begin)[order]
        alive = np.searchsorted(-length, -np.arange(int(length[0])), side="left")
        best, came = table[back[begin]], []
        for t in range(1, len(alive)):
            n = alive[t]
            ways = best[:n, :, None] + self.change
            came.append(ways.argmax(1).astype(np.int8))
            best[:n] = ways.max(1) + table[back[begin[:n] + t]]
        label = best.argmax(1)
        for t in range(len(alive) - 1, -1, -1):
            n = alive[t]
            out[begin[:n] + t] = label[:n]
            if t:
                label[:n] = came[t - 1][np.arange(n), label[:n]]


#: Signs between the values of a record, such as a line of JSON; they part words as white space does.
_SIGNS = b",;()[]{}<>\"'"
_PARTING = np.isin(np.arange(256), list(_SIGNS))
_PARTS = re.compile(rb"[^\s" + re.escape(_SIGNS) + rb"]+")


def labelled_sentences(table: str = LABELLED, kinds: tuple[str, ...] = TAGGED_KINDS) -> list[list[tuple[bytes, int]]]:
    """Sentences of (word, label) from text with [kind|words] marks."""
    sentences = []
    for line in table.splitlines():
        words = []
        for kind, marked, plain in re.findall(rf"\[({'|'.join(kinds)})\|([^\]]*)\](?=\S*)|(\S+)", line):
            label = kinds.index(kind) + 1 if kind else 0
            words += [(part, label) for part in _PARTS.findall((marked or plain).encode())]
        sentences.append(words)
    return sentences


@functools.cache
def tagger() -> ShapeTagger:
    """The tagger trained on the labelled table of this package."""
    return ShapeTagger().fit(labelled_sentences())


_EDGES = b".:!?"
def tagged_spans(model: ShapeTagger, texts: pa.Array) -> dict[int, list[Span]]:
    """What the tagger finds, by text number; neighbouring words of a kind are one span."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, IS_SPACE | _PARTING)
    labels = model.labels(data, starts, ends, first)
    spans: dict[int, list[Span]] = {}
    at = np.flatnonzero(labels)
    row = np.searchsorted(first, at, side="right") - 1
    joined = np.zeros(len(at), bool)
    joined[1:] = (np.diff(at) == 1) & (row[1:] == row[:-1]) & (labels[at[1:]] == labels[at[:-1]]) & (labels[at[1:]] != 1)
    joined[1:] &= ~_PARTING[data[starts[at[1:]] - 1]]
    heads = np.flatnonzero(~joined)
    for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(at)] if len(heads) else [], strict=True):
        low, high, text = int(starts[at[a]]), int(ends[at[b - 1]]), int(row[a])
        found = data[low:high].tobytes()
        low += len(found) - len(found.lstrip(_EDGES))
        high -= len(found) - len(found.rstrip(_EDGES))
        if low < high:
            base = int(offsets[text])
            points = np.cumsum((data[base:high] & 0xC0) != 0x80)
            start = int(points[low - base - 1]) if low > base else 0
            spans.setdefault(text, []).append((start, int(points[-1]), model.kinds[labels[at[a]] - 1]))
    return spans


def find_spans(model: ShapeTagger, texts: pa.Array) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """For each text: the text, the rules' spans, and all spans. Tagged spans give way to rules'."""
    tagged = tagged_spans(model, texts)
    for i, text in enumerate(texts.to_pylist()):
        ruled = rule_spans(text or "")
        more = [s for s in tagged.get(i, []) if all(s[1] <= r[0] or s[0] >= r[1] for r in ruled)]
        yield text, ruled, sorted(ruled + more, key=lambda s: (s[0], KINDS.index(s[2]))) if more else ruled


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans count as one."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: (id, n_email, n_ip, n_card, n_phone, base_sha256, spans).

    The counts and the digest cover the rules' spans; `spans` lists all as
    kind:start:end. A null text counts as empty; repeated rows give repeated
    results; other columns are not carried."""
    model = tagger()

    def work(batches):
        for whole in batches:
            for batch in text_slices(whole, 1):
                rows = [
                    (*(sum(s[2] == k for s in ruled) for k in RULE_KINDS), hashlib.sha256(listed(ruled).encode()).hexdigest(), listed(spans))
                    for _, ruled, spans in find_spans(model, batch.column(1))
                ]
                columns = [pa.array(c, pa.int64() if i < 4 else pa.string()) for i, c in enumerate(zip(*rows, strict=True))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *(f"n_{k}" for k in RULE_KINDS), "base_sha256", "spans"])

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'n_{k} bigint' for k in RULE_KINDS)}, base_sha256 string, spans string"
    return documents.select(id_col, text_col).mapInArrow(work, schema).withColumnRenamed("id", id_col)


def redact_documents(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data in their texts replaced by its kind; null texts
    stay null and all other columns as they are."""
    model = tagger()
    names = documents.columns
    # The text travels by itself; a number takes its place among the other columns.
    rest = F.struct(*[F.lit(0).alias(c) if c == text_col else F.col(f"`{c}`") for c in names])
    packed = documents.select(rest.alias("rest"), F.col(f"`{text_col}`").alias("text"))

    def work(batches):
        for whole in batches:
            for batch in text_slices(whole, 1):
                texts = [redacted(text, spans) if spans else text for text, _, spans in find_spans(model, batch.column(1))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["rest", "text"])

    out = packed.mapInArrow(work, T.StructType([packed.schema["rest"], T.StructField("text", T.StringType())]))
    return out.select(*[(F.col("text") if c == text_col else F.col("rest").getField(c)).alias(c) for c in names])


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(corpus_table(spark, tables_dir, "documents"))
