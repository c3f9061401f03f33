"""The corpus operators applied to whole stored tables, with digests of their
results that are easy to compare.

Each function takes a Spark session and the folder that holds the tables as
``<name>.parquet``.  Tokenizer files come from the folder in ``TOKENIZER_DIR``
unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.llm import (batches, decontaminate, jaccard, language, negatives, neighbours, phrases, pieces,
                           private, quality, repeats, tokencount, tokenfile, urls)
from propsales.session import fresh_dir

TOKEN_LIMIT = 1024  # of a training context
QUALITY_LIMIT = 0.7
SITE_RULES = {"com/": urls.ALLOW, "example.com/en/": urls.BLOCK, "www.example.com/en/": urls.ALLOW,
              "net/es/": urls.BLOCK, "net/fr/": urls.BLOCK}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded to SentencePiece ids and decoded again."""
    both = pieces.encoded(table(spark, tables_dir, "documents"), tokenizer("piece_bpe_32k.model"))
    return both.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                       sha256(F.col("decoded")).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's url judged by the site rules, or by what is learned from them."""
    return urls.judged(table(spark, tables_dir, "pages"), SITE_RULES)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = table(spark, tables_dir, "documents")
    found = private.found_in(docs, private.train(docs))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(private.KINDS)),
                        sha256(private.as_text(F.col("known"))).alias("base_sha256"),
                        private.as_text(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that have a passage of a benchmark item, and where."""
    return decontaminate.leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    model = language.train(docs.where(~batches.held_out()))
    return (language.identified(docs, model)
            .select("doc_id", batches.held_out().alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learned from three quarters of the labels."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = quality.train(docs, labels.where(~batches.held_out()))
    scored = docs.select("doc_id", quality.quality_of(spark, model, "text").alias("score"))
    return scored.select("doc_id", batches.held_out().alias("held_out"), "score",
                         (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context."""
    return tokencount.counted(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), TOKEN_LIMIT)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return jaccard.groups(table(spark, tables_dir, "documents"), n=4, similar=0.85)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    left = repeats.without_repeats(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the files written from all, and
    their checksum as read back."""
    path = fresh_dir(spark, "token-ids")
    tokenfile.write(table(spark, tables_dir, "documents"), path, tokenizer("byte_bpe_50k.json"))
    return tokenfile.read(spark, path)


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector and its nearest ones of the same
    label.  Every seventh vector gets the next label first, as labels of real
    vectors are partly wrong."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, tables_dir, "embeddings").withColumn("label", moved)
    return negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def set_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, tables_dir, "documents"))
