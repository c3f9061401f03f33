"""Token counts of byte-level BPE tokenizers by finite-state transducers.

Two deterministic transducers count without encoding:

* The *splitter* reads classes of characters and marks where the tokenizer's
  words begin.  Texts are cut into chunks that run side by side from every
  state; the chunks' state maps compose in a parallel prefix scan, which gives
  each chunk its true entry state.
* The *counter* reads the bytes of one word.  Each transition carries the
  number of tokens that it adds (or takes away, where tokens merge).  Its
  states are made when a text first needs them: the last token at each place
  from which a longer token could still grow.  That is enough, since a BPE
  encoding without its last token is the encoding of the shorter text.

Counts equal those of the tokenizers library without added special tokens;
special strings inside texts count as one token, its default.  Null and empty
texts have none.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.llm.batches import text_function

# The split pattern that the splitter's rules stand for:
# 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Input symbols.  SPACE and GAP are the last white space before other text, a
# plain space or another kind; WHITE is any earlier or final one.  SHORT and
# LONG are apostrophes that could begin a contraction of two or three characters.
LETTER, NUMBER, OTHER, WHITE, SPACE, GAP, SHORT, LONG, BREAK, NOTHING = range(10)
# States, named for what was read last.  At FRESH the next character begins a word.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, AFTER_SPACE, TWO_LEFT, ONE_LEFT = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next states and whether a word begins, by state and symbol."""
    state, begins = np.zeros((8, 10), np.uint8), np.ones((8, 10), bool)
    to = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, WHITE: IN_WHITE,
          SPACE: AFTER_SPACE, GAP: FRESH, SHORT: ONE_LEFT, LONG: TWO_LEFT, BREAK: FRESH}
    for s in range(8):
        for symbol, target in to.items():
            state[s, symbol] = target
        if s in (IN_OTHERS, AFTER_SPACE):  # there an apostrophe is like any other sign
            state[s, [SHORT, LONG]] = IN_OTHERS
            begins[s, [OTHER, SHORT, LONG]] = False
        state[s, NOTHING], begins[s, NOTHING] = s, False
    for s, symbol in ((IN_LETTERS, LETTER), (IN_NUMBERS, NUMBER), (IN_WHITE, WHITE),
                      (AFTER_SPACE, LETTER), (AFTER_SPACE, NUMBER)):
        begins[s, symbol] = False
    state[TWO_LEFT, LETTER], state[ONE_LEFT, LETTER] = ONE_LEFT, FRESH
    begins[[TWO_LEFT, ONE_LEFT], LETTER] = False
    return state, begins


NEXT_STATE, BEGINS = _splitter()


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, WHITE or OTHER for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", WHITE)):
        for run in regex.finditer(pattern, every):
            skip = 0x800  # code points reserved for surrogates
            a, b = (x + skip if x >= 0xD800 else x for x in run.span())
            kinds[a:b] = kind
    return kinds


def symbols(kinds: np.ndarray, text: str, breaks: np.ndarray) -> np.ndarray:
    """The splitter's input for texts that are joined by one character each,
    at the places ``breaks``."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    out = kinds[code]
    out[breaks] = BREAK
    white = np.flatnonzero((out[:-1] == WHITE) & (out[1:] != WHITE) & (out[1:] != BREAK))
    out[white] = np.where(code[white] == 32, SPACE, GAP)
    for contraction in CONTRACTIONS:
        at = np.flatnonzero(code == 39) if contraction == "'s" else at
        if not len(at):
            break
        fits = at[at + len(contraction) <= len(code)]
        for k, letter in enumerate(contraction[1:], 1):
            fits = fits[(code[fits + k] == ord(letter)) & (out[fits + k] == LETTER)]
        out[fits] = SHORT if len(contraction) == 2 else LONG
    return out


def word_starts(symbol: np.ndarray, chunk: int = 64) -> np.ndarray:
    """Where words begin, from chunks that run side by side."""
    n = -(-len(symbol) // chunk)
    grid = np.full(n * chunk, NOTHING, np.uint8)
    grid[:len(symbol)] = symbol
    steps = np.ascontiguousarray(grid.reshape(n, chunk).T)
    table = NEXT_STATE.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8), (n, 1))
    for step in steps:
        maps = table[maps * 10 + step[:, None]]
    # Prefix scan: after each pass a map covers twice as many chunks.
    reach = 1
    while reach < n:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.r_[np.uint8(FRESH), maps[:-1, FRESH]].astype(np.uint8)
    begins, flags = BEGINS.ravel(), np.empty((chunk, n), bool)
    for k, step in enumerate(steps):
        at = state * 10 + step
        flags[k], state = begins[at], table[at]
    return np.flatnonzero(flags.T.ravel()[:len(symbol)])


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes:
    printable Latin-1 for itself, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizer:
    """A byte-level BPE vocabulary from a tokenizers .json file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before, model = spec["pre_tokenizer"], spec["model"]
        if (model["type"], before["type"], before["use_regex"], before["add_prefix_space"],
                spec["normalizer"]) != ("BPE", "ByteLevel", True, False, None):
            raise ValueError("not a byte-level BPE tokenizer with the usual split pattern")
        letters = byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        as_bytes = lambda s: bytes(letters[c] for c in s)
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.kinds = character_classes()


class Counter(dict):
    """Token counts of words; a word that is new runs through the counting
    transducer.  Words and states are forgotten beyond a bound each."""

    WORDS, STATES = 1_200_000, 600_000
    ZERO = 1 << 10  # keeps the tokens that a move adds positive inside a packed number
    PLACE = struct.Struct("<BIh")

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.ranks = tokenizer.ranks
        self.token = [b"", *(bytes([b]) for b in range(256)), *(a + b for a, b in self.ranks)]
        self.token_number = {t: i for i, t in enumerate(self.token)}
        self.growing = {t[:k] for t in self.token for k in range(1, len(t))}
        self._clear_states()

    def _clear_states(self) -> None:
        # A state lists the places from which a token may still grow, longest
        # first: the number of bytes since, the last token before, and the
        # tokens up to there less the tokens up to here; then those bytes.
        # A move is the next state and the tokens that it adds.
        start = self.PLACE.pack(0, 0, 0)
        self.states, self.state_number = [start], {start: 0}
        self.moves: dict[int, int] = {}
        self.pairs: dict[int, bool] = {}

    def _encode(self, word: bytes) -> list[bytes]:
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i)
                          for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, token: int, last: int) -> bool:
        """Whether BPE leaves the two tokens as they are, side by side."""
        if (key := last << 32 | token) not in self.pairs:
            both = [self.token[t] for t in (last, token) if t]
            self.pairs[key] = self._encode(b"".join(both)) == both
        return self.pairs[key]

    def _move(self, key: int) -> int:
        state = self.states[key >> 8]
        places = len(state) - state[0]
        read = state[places:] + bytes([key & 255])
        still, newest, added = [], 0, 0
        for length, last, count in self.PLACE.iter_unpack(state[:places]):
            since = read[len(read) - length - 1:]
            token = self.token_number.get(since)
            if token and self._follows(token, last):
                newest, added = token, count + 1
            if since in self.growing:
                still.append((length + 1, last, count))
        packed = [self.PLACE.pack(length, last, count - added) for length, last, count in still]
        rest = read[len(read) - still[0][0]:] if still else b""
        state = b"".join([*packed, self.PLACE.pack(0, newest, 0), rest])
        number = self.state_number.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        self.moves[key] = move = number << 11 | added + self.ZERO
        return move

    def __missing__(self, word: str) -> int:
        state = count = 0
        for byte in (data := word.encode()):
            key = state << 8 | byte
            move = self.moves.get(key) or self._move(key)
            state = move >> 11
            count += move & 2047
        self[word] = count = count - self.ZERO * len(data)
        return count

    def trim(self) -> None:
        if len(self) > self.WORDS:
            self.clear()
        if len(self.states) > self.STATES:
            self._clear_states()


class TextCounter:
    """Counts the tokens of slices of texts."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.words = tokenizer, Counter(tokenizer)
        special = "|".join(map(regex.escape, tokenizer.special))
        self.special = regex.compile(special) if special else None

    def __call__(self, texts: pa.Array) -> pa.Array:
        self.words.trim()
        parts, owner = [], []
        for i, text in enumerate(texts.to_pylist()):
            own = [text or ""]
            if self.special and any(s in own[0] for s in self.tokenizer.special):
                own = self.special.split(own[0])
            parts += own
            owner += [i] * len(own)
        joined = "\n".join(parts) + "\n"
        breaks = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        starts = word_starts(symbols(self.tokenizer.kinds, joined, breaks))
        cuts = starts.tolist()
        counts = np.fromiter(map(self.words.__getitem__,
                                 map(joined.__getitem__, map(slice, cuts, [*cuts[1:], len(joined)]))),
                             np.int64, len(cuts))
        counts[np.searchsorted(starts, breaks)] = 0
        part = np.searchsorted(breaks, starts)
        owner = np.array(owner, np.int64)
        total = np.bincount(owner[part], weights=counts, minlength=len(texts)).astype(np.int64)
        return pa.array(total + np.bincount(owner, minlength=len(texts)) - 1)


def token_counts(spark: SparkSession, tokenizer_path: str) -> Callable[[Column | str], Column]:
    """A column function: the number of tokens of a text, 0 for null."""
    shared = spark.sparkContext.broadcast(Tokenizer(tokenizer_path))
    return text_function(lambda: TextCounter(shared.value), "bigint")


def counted(docs: DataFrame, tokenizer_path: str, limit: int, key: str = "doc_id",
            text: str = "text") -> DataFrame:
    """Per row: ``key``, UTF-8 bytes, tokens, and whether they exceed ``limit``.

    Other columns are left out, so their names can't clash.  Repeated rows
    give repeated results, an empty table an empty one.
    """
    count = token_counts(docs.sparkSession, tokenizer_path)
    return (docs.select(key, F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
                        count(text).alias("n_tokens"))
                .withColumn("over_limit", F.col("n_tokens") > limit))
