"""A pipeline that turns raw documents into a clean training corpus.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps, with all their columns; the last one returns them encoded.  ``run``
writes what a stage returns as Parquet and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.llm import decontaminate, jaccard, language, pieces, private
from propsales.llm.queries import table, tokenizer
from propsales.session import fresh_dir


SURE = 0.6  # score from which a text's language counts against the stated one


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose language is known: those with letters, unless their
    text is plainly in another language than ``lang`` says.  Names the language
    of those that come without one.

    Where no document has a known language to learn from, ``lang`` stays null.
    """
    model = language.train(docs)
    if model is None:
        return docs.where(language.has_letter("text"))
    told = unused(docs, "told")
    docs = docs.withColumn(told, language.language_of(spark, model, "text"))
    name, score = docs[told]["lang_pred"], docs[told]["score"]
    fits = F.col("lang").isNull() | (F.col("lang") == name) | (score < SURE)
    return docs.where((name != language.UNDETERMINED) & fits).withColumn("lang", F.coalesce("lang", name)).drop(told)


def unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have, made from ``name``."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def one_of_each_id(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """Keeps the row with the longest text of each id."""
    if docs.groupBy(key).count().where("count > 1").isEmpty():
        return docs
    longest = F.max(F.struct(F.length("text"), F.struct("*").alias("doc"))).alias("longest")
    path = fresh_dir(spark, "corpus-ids")  # as the rows are read several times
    docs.groupBy(F.col(key).alias("key")).agg(longest).select("longest.doc.*").write.parquet(path)
    return spark.read.parquet(path)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Rows with the same id are one document, of which the longest text stays.
    Rows without an id are one document if their texts are equal; they come
    after all others, so of near copies one with an id stays.
    """
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    key = unused(docs, "key")
    docs = one_of_each_id(spark, docs.withColumn(key, F.coalesce("doc_id", by_text)), key)
    groups = jaccard.groups(docs, n=5, similar=0.8, key=key)
    copies = groups.where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(copies, key, "left_anti").drop(key)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a passage of a benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts the kind of data in place of personal data in the texts."""
    clean = private.redacted(spark, private.train(docs), "text")
    return docs.withColumn("text", clean).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the SentencePiece ids of each text, and the text decoded from them,
    as ``ids`` and ``decoded``, in place of columns with these names."""
    model = pieces.Pieces(spark, tokenizer("piece_bpe_32k.model"))
    both = unused(docs, "both")
    docs = docs.withColumn(both, model.round_trip("text"))
    return docs.withColumns({"ids": docs[both]["ids"], "decoded": docs[both]["decoded"]}).drop(both)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("encoding", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after another, over the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
