"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

All distinct words of a slice of texts lie in one flat array of symbols.  In
each round every word finds the best-ranked pair among its neighbours (a
segmented minimum) and merges it; words without a pair left go to the result
and the arrays are compacted.  A word is a run of space marks with the
characters up to the next mark: no piece of a model trained on words reaches
across that border, which ``Vocabulary`` checks.

Ids equal those of the sentencepiece library for BPE models with byte fallback
and an identity normalizer.  Null and empty texts give no ids but the end id.
"""

from __future__ import annotations

import codecs
import itertools
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.llm.batches import text_function

MARK = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
NO_RANK = np.iinfo(np.int32).max


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    """A replacement character for every byte that can't be decoded."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("each_byte", _each_byte)


class Vocabulary:
    """Pieces, ranks and the table of pairs that merge."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        probe = " Aﬁ  b\t"
        if model.normalize(probe) != MARK + probe.replace(" ", MARK):
            raise ValueError("the model changes texts before it splits them")
        self.size, self.end = model.vocab_size(), model.eos_id()
        names = [model.id_to_piece(i) for i in range(self.size)]
        self.hidden = np.array([model.is_control(i) for i in range(self.size)])
        is_byte = np.array([model.is_byte(i) for i in range(self.size)])
        normal = {s: i for i, s in enumerate(names)
                  if not (self.hidden[i] or is_byte[i] or model.is_unknown(i))}
        if is_byte.sum() != 256:
            raise ValueError("the model has no byte fallback")
        if any(re.search(f"[^{MARK}]{MARK}", s) for s in normal):
            raise ValueError("a piece reaches across a word border")
        self.byte_id = np.zeros(256, np.int32)
        for i in np.flatnonzero(is_byte):
            self.byte_id[int(names[i][1:-1], 16)] = i
        self.surface = pa.array(
            [b"" if self.hidden[i] else bytes([int(s[1:-1], 16)]) if is_byte[i]
             else " ⁇ ".encode() if model.is_unknown(i) else s.replace(MARK, " ").encode()
             for i, s in enumerate(names)], pa.binary())
        self.marked = np.array([s.startswith(MARK) for s in names])
        score = np.array([model.get_score(i) for i in range(self.size)])
        self.rank = np.unique(-score, return_inverse=True)[1].astype(np.int32)
        # A piece is settled if nothing that it is a part of ranks as well: all
        # its occurrences in a word can then merge in one round.
        self.settled = np.ones(self.size, bool)
        pairs = {}
        for s, i in normal.items():
            for cut in range(1, len(s)):
                left, right = self._symbol(normal, s[:cut]), self._symbol(normal, s[cut:])
                for part in (left, right):
                    if part is not None and part < self.size and self.rank[i] <= self.rank[part]:
                        self.settled[part] = False
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_piece = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        self.char_symbol = np.arange(0x110000, dtype=np.int32) + self.size
        for s, i in normal.items():
            if len(s) == 1:
                self.char_symbol[ord(s)] = i

    def _symbol(self, normal: dict[str, int], s: str) -> int | None:
        """A piece's id; a character outside the vocabulary has one above it."""
        return normal.get(s, self.size + ord(s) if len(s) == 1 else None)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols forms, or -1."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_piece[at], -1)


def merge_rounds(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and each word's number of ids."""
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    symbol = vocabulary.char_symbol[chars]
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    pair = np.full(len(symbol), -1, np.int32)  # the piece made with the next symbol
    near = np.flatnonzero(word[:-1] == word[1:])
    pair[near] = vocabulary.merged(symbol[near], symbol[near + 1])
    done_symbols, done_words = [], []
    while len(symbol):
        rank = np.where(pair >= 0, vocabulary.rank[pair], NO_RANK)
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        length = np.diff(np.r_[first, len(word)])
        least = np.minimum.reduceat(rank, first)
        if (over := least == NO_RANK).any():
            gone = np.repeat(over, length)
            done_symbols.append(symbol[gone])
            done_words.append(word[gone])
            symbol, word, pair, rank = (x[~gone] for x in (symbol, word, pair, rank))
            length, least = length[~over], least[~over]
            if not len(symbol):
                break
        at = np.flatnonzero(rank == np.repeat(least, length))
        # Leftmost first: all of a settled piece, every other one where they
        # overlap; only the first of any other piece.
        new_word = np.r_[True, word[at[1:]] != word[at[:-1]]]
        new_run = new_word | np.r_[True, np.diff(at) > 1]
        order = np.arange(len(at))
        in_run = order - np.maximum.accumulate(np.where(new_run, order, 0))
        lead = at[np.maximum.accumulate(np.where(new_word, order, 0))]
        at = at[new_word | (in_run % 2 == 0) & vocabulary.settled[pair[at]]
                & (pair[at] == pair[lead])]
        symbol[at] = pair[at]
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        touched = np.zeros(len(symbol) + 1, bool)
        touched[at] = touched[at - 1] = True  # -1 is the spare last place
        symbol, word, pair, touched = symbol[keep], word[keep], pair[keep], touched[:-1][keep]
        changed = np.flatnonzero(touched)
        after = np.minimum(changed + 1, len(symbol) - 1)
        pair[changed] = np.where((after > changed) & (word[after] == word[changed]),
                                 vocabulary.merged(symbol[changed], symbol[after]), -1)
    if not done_symbols:
        return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
    word, symbol = np.concatenate(done_words), np.concatenate(done_symbols)
    order = np.argsort(word, kind="stable")
    return _with_bytes(vocabulary, symbol[order], word[order], len(words))


def _with_bytes(vocabulary: Vocabulary, symbol: np.ndarray, word: np.ndarray,
                n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the ids of their UTF-8 bytes in place of unknown characters."""
    code = symbol - vocabulary.size
    width = np.where(code < 0, 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))
    ids = np.repeat(symbol, width)
    if len(unknown := np.flatnonzero(code >= 0)):
        data = np.frombuffer(code[unknown].astype("<u4").tobytes().decode("utf-32-le").encode(),
                             np.uint8)
        ids[np.repeat(code >= 0, width)] = vocabulary.byte_id[data]
    return ids, np.bincount(word, weights=width, minlength=n_words).astype(np.int64)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of runs with these starts and lengths, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Encoder:
    """Encodes slices of texts and remembers the ids of up to ``MEMORY`` words."""

    MEMORY = 300_000

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        # The end id is a word of its own, which follows each text's words.
        self.index: dict[str | None, int] = {None: 0}
        self.ids, self.sizes = np.array([self.vocabulary.end], np.int32), np.ones(1, np.int64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, the end id last."""
        if len(self.index) > self.MEMORY:
            self._forget()
        index, known = self.index, len(self.index)
        words: list[int] = []
        ends = [0]
        for text in texts.to_pylist():
            if text:
                words += [index.setdefault(w, len(index))
                          for w in WORD.findall(MARK + text.replace(" ", MARK))]
            words.append(0)
            ends.append(len(words))
        if len(index) > known:
            ids, sizes = merge_rounds(self.vocabulary, list(itertools.islice(index, known, None)))
            self.ids, self.sizes = np.r_[self.ids, ids], np.r_[self.sizes, sizes]
        used = np.array(words, np.int64)
        sizes = self.sizes[used]
        flat = self.ids[ragged((np.cumsum(self.sizes) - self.sizes)[used], sizes)]
        ends = np.r_[0, np.cumsum(sizes)][ends]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))


def decode_slice(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    """The text of each list of ids; null for a null list."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    ends = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    pieces = pa.ListArray.from_arrays(pa.array(ends), vocabulary.surface.take(pa.array(flat)))
    texts = pc.binary_join(pieces, b"").to_pylist()
    shown = np.flatnonzero(~vocabulary.hidden[flat])
    first = np.searchsorted(shown, ends[:-1])
    for i, (data, at) in enumerate(zip(texts, first.tolist())):
        if at < len(shown) and shown[at] < ends[i + 1] and vocabulary.marked[flat[shown[at]]]:
            data = data[1:]  # the space put in front of every text
        texts[i] = data.decode("utf-8", "each_byte") if lists[i].is_valid else None
    return pa.array(texts, pa.string())


class Pieces:
    """A model's column functions; its tables are built once and broadcast."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(model_path))

    def encode(self, text: Column | str) -> Column:
        """Ids of a text, end id last; for null and empty texts only that."""
        shared = self._vocabulary
        return text_function(lambda: Encoder(shared.value), "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that a list of ids stands for; null for null."""
        shared = self._vocabulary

        @F.arrow_udf("string")
        def run(lists: pa.Array) -> pa.Array:
            done = [decode_slice(shared.value, lists.slice(a, 500)) for a in range(0, len(lists), 500)]
            return pa.concat_arrays(done) if done else pa.array([], pa.string())

        return run(ids)

    def round_trip(self, text: Column | str) -> Column:
        """A struct of a text's ``ids`` and the text ``decoded`` from them, made
        in one Python process."""
        shared = self._vocabulary

        def start() -> Callable[[pa.Array], pa.Array]:
            encode = Encoder(shared.value)

            def both(part: pa.Array) -> pa.Array:
                ids = encode(part)
                return pa.StructArray.from_arrays([ids, decode_slice(shared.value, ids)], ["ids", "decoded"])

            return both

        return text_function(start, "struct<ids array<int>, decoded string>")(text)


def encoded(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` and the text ``decoded`` from them again, for every row.

    Other columns are left out, so their names can't clash.  Repeated rows
    give repeated results, an empty table an empty one.
    """
    pieces = Pieces(docs.sparkSession, model_path)
    return docs.select(key, pieces.round_trip(text).alias("_both")).select(key, "_both.*")
