"""Token ids in binary files from which any single token can be read.

Ids are stored as directly addressable codes.  The lowest eight bits of every
id form the first level; a bitmap marks the ids that continue, and only these
have an entry in the next level.  A directory counts the marks before every
512th bit, so the place of an entry is found by counting marks in one short run
and no block has to be decoded.  Small ids, which are the frequent ones, take
nine bits.

A file holds whole documents, in ascending order of their keys:

====================  =======================================================
``DACIDS1\\n``         mark of the format
int64                 documents, ids, levels
int64 per level       entries in the level
int64 per document    key (0 if null)
uint8 per document    1 if the key is null
int64 per document    ids up to the document's end
per level             uint32 directory, bitmap, entries of one byte
====================  =======================================================

Numbers are little-endian, and every array starts at a multiple of eight bytes.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propsales.llm.batches import slices
from propsales.llm.tokencount import byte_letters
from propsales.session import shared_root

MARK = b"DACIDS1\n"
RUN = 512  # bits between two entries of a directory

# How byte-level vocabularies of this kind split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizers .json file, whose ids are
    in the order of its merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(map(letters.__getitem__, token)): number
             for token, number in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def packed(keys: list[int | None], texts: list[np.ndarray]) -> bytes:
    """A file's content: for each key, the ids of its text."""
    ids = np.concatenate([np.zeros(0, np.uint32), *texts]).astype(np.uint32)
    levels, rest = [], ids
    while len(rest) or not levels:
        more = rest >> 8
        marks = np.packbits(more > 0, bitorder="little")
        before = np.cumsum(np.r_[0, np.bitwise_count(marks)], dtype=np.int64)[::RUN // 8]
        levels.append((before[:len(rest) // RUN + 1].astype("<u4"), marks, rest.astype(np.uint8)))
        rest = more[more > 0]
    ends = np.cumsum([len(t) for t in texts])
    arrays = [np.array([len(keys), len(ids), len(levels), *(len(entries) for *_, entries in levels)], "<i8"),
              np.array([k or 0 for k in keys], "<i8"), np.array([k is None for k in keys], np.uint8),
              ends.astype("<i8"), *(part for level in levels for part in level)]
    return MARK + b"".join(data + bytes(-len(data) % 8) for data in map(np.ndarray.tobytes, arrays))


class TokenFile:
    """The ids of a file's content, which may be a memory map."""

    def __init__(self, content):
        self.content, self.at = content, len(MARK)
        if bytes(content[:self.at]) != MARK:
            raise ValueError("not a file of token ids")
        n_docs, self.n_ids, n_levels = self._array("<i8", 3, pad=False).tolist()
        sizes = self._array("<i8", n_levels).tolist()
        self.keys, self.null, self.ends = (self._array(kind, n_docs) for kind in ("<i8", np.uint8, "<i8"))
        self.levels = [(self._array("<u4", size // RUN + 1), self._array(np.uint8, -(-size // 8)),
                        self._array(np.uint8, size)) for size in sizes]

    def _array(self, kind, size: int, pad: bool = True) -> np.ndarray:
        out = np.frombuffer(self.content, kind, size, self.at)
        self.at += out.nbytes + (-out.nbytes % 8 if pad else 0)
        return out

    @staticmethod
    def _marked(runs: np.ndarray, marks: np.ndarray, place: int) -> int:
        """Marks before a place."""
        run = place // RUN
        whole = marks[run * RUN // 8:place >> 3]
        part = int(marks[place >> 3]) & (1 << (place & 7)) - 1 if place & 7 else 0
        return int(runs[run]) + int(np.bitwise_count(whole).sum()) + part.bit_count()

    def __getitem__(self, place: int) -> int:
        """The id at one place, from one entry of each level that it has."""
        if not 0 <= place < self.n_ids:
            raise IndexError(place)
        value = 0
        for k, (runs, marks, entries) in enumerate(self.levels):
            value |= int(entries[place]) << 8 * k
            if not int(marks[place >> 3]) >> (place & 7) & 1:
                break
            place = self._marked(runs, marks, place)
        return value

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        out = np.zeros(stop - start, np.uint32)
        owner = np.arange(stop - start)
        for k, (runs, marks, entries) in enumerate(self.levels):
            if stop == start:
                break
            out[owner] |= entries[start:stop].astype(np.uint32) << np.uint32(8 * k)
            bits = np.unpackbits(marks[start >> 3:(stop + 7) >> 3], bitorder="little")
            bits = bits[start & 7:(start & 7) + stop - start].astype(bool)
            owner = owner[bits]
            start = self._marked(runs, marks, start)
            stop = start + len(owner)
        return out

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, first place and ids of each document."""
        start = 0
        for key, null, end in zip(self.keys.tolist(), self.null.tolist(), self.ends.tolist()):
            yield None if null else key, start, self.ids(start, end)
            start = end


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, file_ids: int = 4_000_000,
          key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write them to new files below ``path``.

    A file gets whole documents until it has ``file_ids`` ids; a longer document
    has a file of its own.  ``end_id`` follows each document.  Null texts are
    written as empty ones.  Rows are ordered by their integer key, null first;
    rows with equal keys all count.  Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoding(tokenizer_path))

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode_to_numpy
        keys, texts, size = [], [], 0
        for batch in batches:
            for name, value in zip(batch["key"].to_pylist(), (t for part in slices(batch["text"]) for t in part)):
                ids = np.r_[encode(value.as_py(), allowed_special="all"), np.uint32(end_id)].astype(np.uint32)
                if keys and size + len(ids) > file_ids:
                    yield pa.record_batch({"content": pa.array([packed(keys, texts)], pa.binary())})
                    keys, texts, size = [], [], 0
                keys.append(name)
                texts.append(ids)
                size += len(ids)
        if keys:
            yield pa.record_batch({"content": pa.array([packed(keys, texts)], pa.binary())})

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    order = "key", F.xxhash64("text")  # so that a key of many rows can be dealt to several tasks
    content = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(files, "content binary")
    # The text writer puts a string's bytes in the file as they are, and a line break after them.
    (content.select(F.col("content").cast("string")).write.mode("errorifexists")
            .option("maxRecordsPerFile", 1).option("compression", "none").text(path))


def read(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """What the files below ``path`` hold: for each document ``key``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, the checksum
    of its ids as little-endian 32-bit numbers."""
    shared_root(spark)  # sets a checkpoint folder in a local session
    schema = "file bigint, key bigint, place bigint, n_tokens bigint, ids_crc32 bigint"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"]):
                rows = [(file, name, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for name, start, ids in TokenFile(content.as_buffer()).documents()]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                      ["file", "key", "place", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    found = files.select(F.xxhash64("path").alias("file"), "content").mapInArrow(documents, schema).checkpoint()
    # One row per file is left here.  Files are runs of the sorted keys.
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("size"), F.min(F.struct("key")).alias("first"),
                                      F.max(F.struct("key")).alias("last"))
    before = F.sum("size").over(Window.orderBy("first", "last", "file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(offsets, "file").select(F.col("key").alias(key), (F.col("before") + F.col("place")).alias("start"),
                                              "n_tokens", "ids_crc32")
