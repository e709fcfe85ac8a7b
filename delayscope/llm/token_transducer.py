"""Token counts by compiled finite-state transducers.

A byte-level BPE tokenizer is compiled into two deterministic machines. The
splitter reads character classes and marks where each pre-token starts; texts are
cut into equal chunks, each chunk becomes a map from entry state to exit state,
and a parallel prefix scan composes the maps, so every chunk then knows its entry
state. The counter reads the bytes of a pre-token; each transition is annotated
with the change in the number of emitted tokens, so the sum over a pre-token is its
token count. Its states are made on first use and shared by all pre-tokens.

The counter rests on one property of BPE: a token sequence is the encoding of its
text exactly if every two neighbours encode to themselves. The last token of any
prefix is therefore fixed, and what follows depends only on the last tokens at
those earlier positions from which a longer token could still start.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from delayscope.llm.tables import corpus_table, tokenizer_file
from delayscope.llm.text_arrays import sums_by_text, text_slices

# Character symbols that the splitter reads. Two apostrophe symbols stand for one
# that opens a contraction of one or two letters; white space is told apart by
# whether it is the last of its run before a visible character.
LETTER, NUMBER, OTHER, SHORT, LONG, LAST_SPACE, LAST_WHITE, WHITE = range(8)
# Splitter states: what the current pre-token holds so far.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, ONE_LEFT, TWO_LEFT, IN_WHITE = range(8)
_FIRST = 8  # added to the symbol of a text's first character
_CHUNK = 64


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a pre-token starts here", by state * 16 + symbol."""
    table, starts = np.zeros((8, 16), np.uint8), np.ones((8, 16), bool)
    for symbol, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        table[:, symbol] = state
        starts[[state, AFTER_SPACE], symbol] = False
    for symbol, state in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        table[:, symbol] = state
        table[[IN_OTHERS, AFTER_SPACE], symbol] = IN_OTHERS
        starts[[IN_OTHERS, AFTER_SPACE], symbol] = False
    table[TWO_LEFT, LETTER], table[ONE_LEFT, LETTER] = ONE_LEFT, FREE
    starts[[ONE_LEFT, TWO_LEFT], LETTER] = False
    table[:, LAST_SPACE], table[:, LAST_WHITE], table[:, WHITE] = AFTER_SPACE, FREE, IN_WHITE
    starts[IN_WHITE, WHITE] = False
    table[:, _FIRST:] = table[FREE, :_FIRST]
    return table.ravel(), starts.ravel()


_NEXT, _STARTS = _splitter()


@functools.cache
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, WHITE or OTHER for every code point, as the tokenizer
    library's own regular expressions see it."""
    classes = np.full(0x110000, OTHER, np.uint8)
    # A letter, a digit or a space between all characters keeps each match to one of them.
    for pattern, symbol, apart in ((r"\p{L}+", LETTER, "0"), (r"\p{N}+", NUMBER, "a"), (r"\s+", WHITE, "a")):
        finder = Split(Regex(pattern), "removed", invert=True)
        for low in range(0, 0x110000, 1 << 11):
            if not 0xD800 <= low < 0xE000:
                text = apart.join(map(chr, range(low, low + (1 << 11))))
                classes[[low + start // 2 for _, (start, _) in finder.pre_tokenize_str(text)]] = symbol
    return classes


def entry_states(symbols: np.ndarray) -> np.ndarray:
    """The splitter's state on entry to each chunk (row). Every chunk is run from
    all states at once; a prefix scan by doubling composes the resulting maps."""
    maps = np.repeat(np.arange(8, dtype=np.uint8)[None], len(symbols), 0)
    for k in range(symbols.shape[1]):
        maps = _NEXT[(maps << 4) + symbols[:, k : k + 1]]
    reach = 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)
        reach *= 2
    return np.concatenate(([FREE], maps[:-1, FREE])).astype(np.uint8)


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each character, whether a pre-token starts there. `first`: the position
    of each text's first character and, at the end, the number of characters."""
    n = len(points)
    if not n:
        return np.zeros(0, bool)
    symbols = character_classes()[points]
    opens = np.zeros(n + 1, bool)
    opens[first] = True
    follows = np.zeros(n, bool)  # a visible character of the same text follows
    follows[:-1] = (symbols[1:] != WHITE) & ~opens[1:-1]
    white = symbols == WHITE
    symbols[white & follows] = LAST_WHITE
    symbols[white & follows & (points == 32)] = LAST_SPACE
    at = np.flatnonzero((points == 39) & follows)
    one = points[at + 1]
    short = np.isin(one, [ord(c) for c in "stmd"])
    inner = at + 2 < n
    two = np.where(inner, points[np.minimum(at + 2, n - 1)], 0) * ~opens[np.minimum(at + 2, n)]
    long = (np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    symbols[at[short]], symbols[at[long]] = SHORT, LONG
    symbols[first[:-1][first[:-1] < first[1:]]] += _FIRST

    rows = -(-n // _CHUNK)
    grid = np.full(rows * _CHUNK, WHITE, np.uint8)
    grid[:n] = symbols
    grid = grid.reshape(rows, _CHUNK)
    state, out = entry_states(grid), np.empty((rows, _CHUNK), bool)
    for k in range(_CHUNK):
        at = (state << 4) + grid[:, k]
        out[:, k] = _STARTS[at]
        state = _NEXT[at]
    return out.ravel()[:n]


def byte_of_character() -> dict[str, int]:
    """The printable stand-ins of byte-level vocabularies: a visible Latin-1
    character is itself, the other bytes follow from code point 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenCounter:
    """Counts the tokens of byte strings with a transducer whose states are built on demand."""

    #: Transitions kept; beyond this the machine starts afresh, which changes no result.
    most_transitions = 3 << 19

    def __init__(self, merges: list[tuple[bytes, bytes]], tokens: Iterable[bytes]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.tokens = list(tokens)
        self.child: dict[int, int] = {}
        ends: dict[int, int] = {}
        size = 1
        for number, token in enumerate(self.tokens):
            node = 0
            for byte in token:
                key = node << 8 | byte
                node = self.child.get(key, 0)
                if not node:
                    node = self.child[key] = size
                    size += 1
            ends[node] = number
        self.token_at = [ends.get(i, -1) for i in range(size)]
        self.grows = [False] * size
        for key in self.child:
            self.grows[key >> 8] = True
        self.fits: dict[tuple[int, int], bool] = {}
        self._clear()

    def _clear(self) -> None:
        self.states, self.number = [((0, -1, 0),)], {((0, -1, 0),): 0}
        self.slots = 1 << 22
        self.key = np.full(self.slots, -1, np.int64)
        self.target = np.zeros(self.slots, np.int32)
        self.emits = np.zeros(self.slots, np.int16)
        self.used = 0

    def merged(self, text: bytes) -> list[bytes]:
        """The plain merge loop; only vocabulary tokens and pairs of them come here."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get((parts[i], parts[i + 1]), len(self.rank)))
            pair = parts[best], parts[best + 1]
            if pair not in self.rank:
                break
            out, i = [], 0
            while i < len(parts):
                if i + 1 < len(parts) and (parts[i], parts[i + 1]) == pair:
                    out.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        return parts

    def neighbours(self, left: int, right: int) -> bool:
        """Whether the two tokens encode to themselves side by side (left -1: text start)."""
        known = self.fits.get((left, right))
        if known is None:
            pair = [self.tokens[i] for i in (left, right) if i >= 0]
            known = self.fits[left, right] = self.merged(b"".join(pair)) == pair
        return known

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from `state` on `byte`: next state and change in tokens."""
        kept, found = [], None
        for node, last, back in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token_at[node]
            if found is None and token >= 0 and self.neighbours(last, token):
                found = token, back + 1
            if self.grows[node]:
                kept.append((node, last, back))
        if found is None:
            raise ValueError(f"the vocabulary can't encode byte {byte} here")
        token, change = found
        after = (*((node, last, back - change) for node, last, back in kept), (0, token, 0))
        number = self.number.get(after)
        if number is None:
            number = self.number[after] = len(self.states)
            self.states.append(after)
        return number, change

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Table places of transitions (state * 256 + byte), made where new."""
        place = self._slot(keys)
        off = np.flatnonzero(self.key[place] != keys)
        while len(off):
            empty = off[self.key[place[off]] == -1]
            if len(empty):
                self._add(np.unique(keys[empty]))
            else:
                place[off] = (place[off] + 1) & (self.slots - 1)
            off = off[self.key[place[off]] != keys[off]]
        return place

    def _add(self, keys: np.ndarray) -> None:
        made = [self.step(key >> 8, key & 255) for key in keys.tolist()]
        target, emits = np.array(made, np.int64).T
        place, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self.key[place[left]] == -1]
            self.key[place[free]] = keys[free]  # where two want one place, the last has it
            done = self.key[place[left]] == keys[left]
            at = left[done]
            self.target[place[at]], self.emits[place[at]] = target[at], emits[at]
            left = left[~done]
            place[left] = (place[left] + 1) & (self.slots - 1)
        self.used += len(keys)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each byte string data[starts:ends]; all of them advance together."""
        if self.used > self.most_transitions:
            self._clear()
        order = np.argsort(starts - ends, kind="stable")  # the longest first
        start, length = starts[order], (ends - starts)[order]
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        alive = np.searchsorted(-length, -np.arange(int(length[0]) if len(length) else 0), side="left")
        for k, n in enumerate(alive.tolist()):
            at = self.look_up((state[:n] << 8) | data[start[:n] + k])
            state[:n] = self.target[at]
            total[:n] += self.emits[at]
        out = np.empty_like(total)
        out[order] = total
        return out


class CompiledTokenizer:
    """A byte-level BPE tokenizer file compiled for counting."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, model = spec["pre_tokenizer"], spec["model"]
        added = spec["added_tokens"]
        if (
            spec["normalizer"] or model["type"] != "BPE" or split["type"] != "ByteLevel" or not split["use_regex"]
            or split["add_prefix_space"] or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        ):
            raise ValueError(f"{path}: only plain byte-level BPE tokenizers can be compiled")
        byte = byte_of_character()
        raw = lambda token: bytes(byte[c] for c in token)
        names = {t["content"] for t in added}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.counter = TokenCounter([(raw(a), raw(b)) for a, b in merges], (raw(t) for t in model["vocab"] if t not in names))
        self.special = re.compile("|".join(re.escape(t) for t in sorted(names, key=len, reverse=True))) if names else None

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. A special token's string inside a text is one token
        and separates the text around it, as in the tokenizer library."""
        extra, parts, owner = np.zeros(len(texts), np.int64), texts, None
        if self.special and any(self.special.search(t) for t in texts):
            parts, owner = [], []
            for i, text in enumerate(texts):
                cut = self.special.split(text)
                extra[i] = len(cut) - 1
                parts += cut
                owner += [i] * len(cut)
        first = np.zeros(len(parts) + 1, np.int64)
        np.cumsum([len(p) for p in parts], out=first[1:])
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        place = np.zeros(len(points) + 1, np.int64)
        np.cumsum(width, out=place[1:])
        at = np.flatnonzero(piece_starts(points, first))
        starts = place[at]
        ends = np.append(starts[1:], place[-1]) if len(starts) else starts
        counts = self.counter.count(np.frombuffer(joined.encode(), np.uint8), starts, ends)
        counts = sums_by_text(counts, np.searchsorted(at, first))
        return extra + (counts if owner is None else np.bincount(owner, counts, len(texts)).astype(np.int64))


@functools.cache
def compiled(path: str) -> CompiledTokenizer:
    """The compiled tokenizer of a file, kept for the life of the process."""
    return CompiledTokenizer(path)


def count_tokens(
    documents: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every whole text: (id, n_bytes, n_tokens, over_limit).

    A null text counts as empty (0 tokens), repeated rows give repeated results, and
    other columns are not carried. `tokenizer`: a byte-level BPE file."""

    def work(batches):
        machine = compiled(tokenizer)
        for whole in batches:
            for batch in text_slices(whole, 1):
                texts = batch.column(1).fill_null("")
                tokens = machine.count(texts.to_pylist())
                size = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), size, pa.array(tokens), pa.array(tokens > limit)], ["id", "n_bytes", "n_tokens", "over_limit"]
                )

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return documents.select(id_col, text_col).mapInArrow(work, schema).withColumnRenamed("id", id_col)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, and which exceed a context of 1,024 tokens."""
    return count_tokens(corpus_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
