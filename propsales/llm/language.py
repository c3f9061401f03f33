"""Language identification with a string kernel.

The blended-spectrum presence kernel compares two texts by the character
n-grams of one to four bytes that both contain, however often.  N-grams are
hashed to ``BUCKETS`` places.  A bounded number of training texts serve as
Nyström landmarks; one ridge regression for each language is fitted in the
space that they span.  New texts are scored by two matrix products a batch.

Null texts and texts without a letter get ``und`` and score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from propsales.llm.batches import labelled_sample, text_function

BUCKETS = 1 << 14
ORDERS = (1, 2, 3, 4)
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def has_letter(text: Column | str) -> Column:
    """Whether a text has a letter, so that it is in some language; false for null."""
    return text_function(lambda: lambda part: pa.array(
        [bool(LETTER.search(t or "")) for t in part.to_pylist()], pa.bool_()), "boolean")(text)


def presence(texts: list[str]) -> np.ndarray:
    """A row for each text, with 1 at the bucket of every n-gram it contains."""
    data = [t.lower().encode() for t in texts]
    code = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    row = np.repeat(np.arange(len(data), dtype=np.int64) * BUCKETS, sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(code))  # bytes to the text's end
    found = np.zeros(len(data) * BUCKETS, np.float32)
    gram = np.zeros(len(code), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        gram = gram[:len(code) - order + 1] * np.uint32(257) + code[order - 1:] + np.uint32(1)
        if order in ORDERS and len(gram):
            bucket = (gram * np.uint32(2654435769)) >> np.uint32(18)
            whole = left[:len(gram)] >= order
            found[(row[:len(gram)] + bucket)[whole]] = 1
    return found.reshape(len(data), BUCKETS)


def _unit(found: np.ndarray) -> np.ndarray:
    """Rows scaled so that every text has kernel value 1 with itself."""
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # unit rows
    weights: np.ndarray  # from kernel values to a score for each language

    def scores(self, texts: list[str]) -> np.ndarray:
        return _unit(presence(texts)) @ self.landmarks.T @ self.weights


def fit(found: np.ndarray, language: np.ndarray, landmarks_each: int, ridge: float) -> LanguageModel:
    """One-versus-rest kernel ridge regression on the landmarks' span."""
    languages = sorted(set(language.tolist()))
    rows = _unit(found)
    chosen = np.concatenate([np.flatnonzero(language == name)[:landmarks_each] for name in languages])
    marks = rows[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])  # Nyström features: kernel values @ root
    features = (rows @ marks.T).astype(np.float64) @ root
    target = (language[:, None] == np.array(languages)).astype(np.float64)
    weight = 1 / target.sum(axis=0)[target.argmax(axis=1)][:, None]  # languages count alike
    weight *= len(rows) / len(languages)
    normal = (features * weight).T @ features + ridge * np.eye(features.shape[1])
    solution = np.linalg.solve(normal, (features * weight).T @ target)
    return LanguageModel(languages, marks, (root @ solution).astype(np.float32))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = 400, landmarks_each: int = 32, ridge: float = 0.1) -> LanguageModel | None:
    """Learn from about ``per_language`` texts of each language in ``docs``.

    Only their n-gram bits come to the driver, 2 KB a text.  Returns None when
    no row has both a language and a letter.
    """
    def packed(part: pa.Array) -> pa.Array:
        texts, out = [t or "" for t in part.to_pylist()], []
        for a in range(0, len(texts), 256):  # 64 KB each, however short they are
            some = texts[a:a + 256]
            out += [np.packbits(x.astype(bool)).tobytes() if LETTER.search(t) else None
                    for t, x in zip(some, presence(some))]
        return pa.array(out, pa.binary())

    bits = text_function(lambda: packed, "binary", 1 << 18)
    rows = labelled_sample(docs.select(key, text, lang), key, lang, per_language)
    rows = [r for r in rows.select(key, lang, bits(text).alias("bits")).collect() if r["bits"]]
    if not rows:
        return None
    rows.sort(key=lambda r: (r[key], r[lang]))
    packed = np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8).reshape(len(rows), -1)
    return fit(np.unpackbits(packed, axis=1).astype(np.float32), np.array([r[lang] for r in rows]),
               landmarks_each, ridge)


def language_of(spark: SparkSession, model: LanguageModel | None, text: Column | str) -> Column:
    """A struct of the likeliest language and its score from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    def work(part: pa.Array) -> pa.Array:
        texts, model = part.to_pylist(), shared.value
        known = [i for i, t in enumerate(texts) if model and t and LETTER.search(t)]
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for a in range(0, len(known), 256):
            some = known[a:a + 256]
            score = model.scores([texts[i] for i in some])
            scores[some] = np.clip(score.max(axis=1), 0, 1)
            for i, best in zip(some, score.argmax(axis=1)):
                names[i] = model.languages[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)],
                                          ["lang_pred", "score"])

    return text_function(lambda: work, "struct<lang_pred string, score double>", filtered=True)(text)


def identified(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` for every row of ``docs``.

    Other columns are left out, so their names can't clash.  Repeated rows
    give repeated results, an empty table an empty one.
    """
    found = docs.select(key, language_of(docs.sparkSession, model, text).alias("_found"))
    return found.select(key, "_found.lang_pred", "_found.score")
