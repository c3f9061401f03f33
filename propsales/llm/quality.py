"""Text quality from raw bytes by a small convolutional network in numpy.

A text is cut into overlapping chunks that cover it from end to end.  Learned
filters slide over the bytes of each chunk; the largest response of each
filter describes the chunk, and the mean over all chunks describes the text.
One hidden layer turns that into a probability.

Null and empty texts are scored as a chunk without bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.llm.batches import labelled_sample, text_function
from propsales.operators.relational import sized_broadcast

CHUNK, STEP = 512, 448  # bytes in a chunk, and from one chunk to the next
WIDTH, STRIDE = 8, 2  # bytes under a filter, and from one place to the next
PLACES = (CHUNK - WIDTH) // STRIDE + 1
BATCH = 512  # chunks that are scored at a time


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of byte values plus one, 0 past a text's end, and each row's text."""
    counts = np.array([max(1, -(-(len(t) - CHUNK + STEP) // STEP)) for t in texts])
    rows = np.zeros((int(counts.sum()), CHUNK), np.int16)
    at = 0
    for text, count in zip(texts, counts.tolist()):
        data = np.zeros((count - 1) * STEP + CHUNK, np.int16)
        data[:len(text)] = np.frombuffer(text, np.uint8)
        data[:len(text)] += 1
        rows[at:at + count] = np.lib.stride_tricks.sliding_window_view(data, CHUNK)[::STEP]
        at += count
    return rows, np.repeat(np.arange(len(texts)), counts)


class ByteNetwork:
    """Byte embedding, filters, hidden layer and output, trained by Adam."""

    def __init__(self, filters: int = 32, embedding: int = 8, hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed).standard_normal
        self.parts = {"embed": draw((257, embedding)) * 0.5,
                      "filter": draw((WIDTH * embedding, filters)) * (WIDTH * embedding) ** -0.5,
                      "bias": np.zeros(filters), "hidden": draw((filters, hidden)) * filters ** -0.5,
                      "shift": np.zeros(hidden), "out": draw((hidden, 1)) * hidden ** -0.5,
                      "prior": np.zeros(1)}
        self.parts = {k: v.astype(np.float32) for k, v in self.parts.items()}
        self.parts["embed"][0] = 0

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the filters at each place of each row."""
        size = self.parts["embed"].shape[1]
        flat = self.parts["embed"][rows].reshape(len(rows), CHUNK * size)
        view = np.lib.stride_tricks.sliding_window_view(flat, WIDTH * size, axis=1)
        return view[:, ::STRIDE * size]

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in each chunk, and its place."""
        windows = self._windows(rows)
        response = windows.reshape(len(rows) * PLACES, -1) @ self.parts["filter"]
        response = response.reshape(len(rows), PLACES, -1)
        place = response.argmax(axis=1)
        most = np.take_along_axis(response, place[:, None], axis=1)[:, 0]
        return np.maximum(most + self.parts["bias"], 0), place

    def _probability(self, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(mean @ self.parts["hidden"] + self.parts["shift"], 0)
        logit = (hidden @ self.parts["out"])[:, 0] + self.parts["prior"]
        return hidden, 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        rows, owner = chunks(texts)
        most = np.concatenate([self.pooled(rows[a:a + BATCH])[0] for a in range(0, len(rows), BATCH)])
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        mean = np.add.reduceat(most, first) / np.bincount(owner)[:, None]
        return self._probability(mean.astype(np.float32))[1]

    def _gradient(self, texts: list[bytes], label: np.ndarray, weight: np.ndarray) -> dict:
        p, (rows, owner) = self.parts, chunks(texts)
        most, place = self.pooled(rows)
        counts = np.bincount(owner)[:, None].astype(np.float32)
        mean = np.add.reduceat(most, np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])) / counts
        hidden, chance = self._probability(mean)
        error = ((chance - label) * weight / len(texts)).astype(np.float32)[:, None]
        to_hidden = error @ p["out"].T * (hidden > 0)
        to_most = ((to_hidden @ p["hidden"].T) / counts)[owner] * (most > 0)
        # Only the bytes at each filter's largest response take part.
        at = place[:, :, None] * STRIDE + np.arange(WIDTH)
        under = rows[np.arange(len(rows))[:, None, None], at]
        seen = p["embed"][under].reshape(*place.shape, -1)
        to_embed = np.zeros_like(p["embed"])
        np.add.at(to_embed, under, (to_most[:, :, None] * p["filter"].T).reshape(*under.shape, -1))
        to_embed[0] = 0
        return {"embed": to_embed, "filter": np.einsum("cf,cfk->kf", to_most, seen),
                "bias": to_most.sum(axis=0), "hidden": mean.T @ to_hidden,
                "shift": to_hidden.sum(axis=0), "out": hidden.T @ error, "prior": error.sum(axis=0)}

    def fit(self, texts: list[bytes], label: np.ndarray, epochs: int, rate: float = 0.004,
            batch: int = 32, seed: int = 7) -> "ByteNetwork":
        """Both labels weigh alike, whatever their share."""
        order = np.random.default_rng(seed)
        share = np.bincount(label, minlength=2) / len(label)
        weight = 0.5 / np.maximum(share, 1e-9)[label]
        first = {k: np.zeros_like(v) for k, v in self.parts.items()}
        second = {k: np.zeros_like(v) for k, v in self.parts.items()}
        step, steps = 0, epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            for some in np.array_split(order.permutation(len(texts)), -(-len(texts) // batch)):
                step += 1
                slope = self._gradient([texts[i] for i in some], label[some], weight[some])
                for k, g in slope.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    size = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8
                    fall = rate * (1 - step / (steps + 1))
                    self.parts[k] -= (fall * first[k] / (1 - 0.9 ** step) / size).astype(np.float32)
        return self


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", per_label: int = 1500, sample_bytes: int = 12_000_000,
          epochs: int = 4) -> ByteNetwork | None:
    """Learn ``label`` (0 or 1) from whole texts of ``docs``.

    Fits on about ``per_label`` texts of each label, and on at most
    ``sample_bytes`` of text in all.  Repeated rows all count.  Returns None when
    no text has a label, as in an empty table.
    """
    chosen = labelled_sample(labels.select(key, label).where(f"{label} in (0, 1)"), key, label, per_label)
    size = F.octet_length(text)
    # The chosen keys are few: sent to every task, they leave the texts where they are.
    texts = docs.select(key, text).where(F.col(text).isNotNull()).join(sized_broadcast(chosen), key)
    share = min(1.0, sample_bytes / max(1, texts.agg(F.sum(size)).first()[0] or 0))
    place = F.pmod(F.xxhash64(F.lit("bytes"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = sorted((r[0], r[1], r[2]) for r in texts.where(place < share).select(key, text, label).collect())
    if not rows:
        return None
    return ByteNetwork().fit([r[1].encode() for r in rows], np.array([r[2] for r in rows]), epochs)


def quality_of(spark: SparkSession, model: ByteNetwork | None, text: Column | str) -> Column:
    """The probability of label 1; a half for every text without a model."""
    shared = spark.sparkContext.broadcast(model)

    def work(part: pa.Array) -> pa.Array:
        texts = [(t or "").encode() for t in part.to_pylist()]
        if shared.value is None or not texts:
            return pa.array([0.5] * len(texts), pa.float64())
        return pa.array(shared.value.scores(texts).astype(np.float64))

    return text_function(lambda: work, "double")(text)
