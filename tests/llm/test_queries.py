"""The corpus operators applied to whole stored tables, and the pipeline."""

from __future__ import annotations

import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from propsales.llm import private, queries
from tests.conftest import data_dir

DOCUMENTS = {
    "piece_ids": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "personal_data": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
                     "spans string",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "document_quality": "doc_id bigint, held_out boolean, score double, predicted int",
    "document_tokens": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "similar_documents": "doc_id bigint, n_shingles bigint, component_id bigint",
    "without_repeated_passages": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "stored_tokens": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in queries.table(spark, folder, "documents").collect()}


def columns(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", sorted(DOCUMENTS))
def test_one_row_for_each_document(spark, folder, texts, name):
    result = getattr(queries, name)(spark, folder)
    assert columns(result).startswith(DOCUMENTS[name])
    library = SentencePieceProcessor(model_file=queries.tokenizer("piece_bpe_32k.model"))
    rows = {r["doc_id"]: r for r in result.collect()}
    assert rows.keys() == texts.keys() and result.count() == len(texts)
    for key, row in rows.items():
        text = texts[key]
        if name == "piece_ids":
            ids = [*library.encode(text), library.eos_id()]
            assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), sha256(" ".join(map(str, ids))))
            assert row["decoded_sha256"] == sha256(library.decode(ids))
        if name == "personal_data":
            known = private.pattern_spans(text)
            named = ",".join(f"{private.KINDS[kind]}:{start}:{end}" for start, kind, end in known)
            assert row["base_sha256"] == sha256(named) and set(named.split(",")) - {""} <= set(row["spans"].split(","))
            assert [row[f"n_{kind}"] for kind in private.KINDS] == [[s[1] for s in known].count(k) for k in range(4)]
        if name == "document_quality":
            assert row["predicted"] == (row["score"] >= 0.7) and 0 <= row["score"] <= 1
        if name == "document_tokens":
            assert row["n_bytes"] == len(text.encode()) and row["over_limit"] == (row["n_tokens"] > 1024)
        if name == "without_repeated_passages" and not row["n_removed"]:
            assert row["kept_sha256"] == sha256(text)


def test_other_results(spark, folder):
    urls = queries.url_verdicts(spark, folder)
    assert columns(urls).startswith("page_id bigint, host string, path string, rule string, verdict string")
    assert {(r["rule"], r["verdict"]) for r in urls.where("rule is not null").collect()} <= set(queries.SITE_RULES.items())
    near = queries.nearest_vectors(spark, folder)
    assert columns(near) == "query_id bigint, rank int, vec_id bigint, score double"
    assert near.where("query_id % 20 <> 0 or query_id = vec_id").count() == 0
    hard = queries.hard_negatives(spark, folder)
    assert columns(hard) == ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
                             "negative_score bigint")
    assert hard.where("anchor_id % 50 <> 0 or 100 * negative_score > 95 * positive_score").count() == 0
    best = queries.set_phrases(spark, folder)
    assert columns(best) == "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"
    assert best.where("a < 30 or a > l or a > r or score <> 2000000 * a div (l + r)").count() == 0
    assert queries.benchmark_leaks(spark, folder).count() > 0


def test_the_pipeline_encodes_clean_documents(spark, folder, texts):
    result = corpus_pipeline.run(spark, folder)
    kept = {r["doc_id"]: r for r in result.collect()}
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "decoded"]
    assert len(texts) * 0.6 < len(kept) < len(texts)
    items = [r["text"] for r in queries.table(spark, folder, "benchmark").collect()]
    for row in kept.values():
        assert row["ids"][-1] == 2 and row["n_chars"] == len(row["text"])
        assert not private.pattern_spans(row["text"]) and not any(item in row["text"] for item in items)
    unchanged = [key for key, row in kept.items() if row["text"] == texts[key]]
    assert len(unchanged) > 0.8 * len(kept)
