"""Stages of the corpus pipeline on small tables.  All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, lang=None):
    return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t in rows], SCHEMA)


def test_texts_with_letters_stay_without_any_known_language(spark):
    rows = [*enumerate(["some words", "日本語", "12 !?", "", None, "7 é"])]
    for lang in (None, "en"):
        kept = corpus_pipeline.known_language(spark, documents(spark, rows, lang), "")
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 5]


def test_missing_languages_are_filled_in(spark):
    english, german = "the house and the garden with the old tree", "das Haus und der Garten mit dem alten Baum"
    known = documents(spark, [(i, f"{english} {i}") for i in range(20)], "en").union(
        documents(spark, [(i, f"{german} {i}") for i in range(20, 40)], "de"))
    rows = [(40, "the garden and the tree"), (41, "der Garten und das Haus"), (42, "12"), (43, None)]
    kept = corpus_pipeline.known_language(spark, known.union(documents(spark, rows)), "")
    lang = {r["doc_id"]: r["lang"] for r in kept.collect()}
    assert lang == {i: "en" for i in range(20)} | {i: "de" for i in range(20, 40)} | {40: "en", 41: "de"}


def test_texts_in_another_language_than_stated_go(spark):
    english, german = "the house and the garden with the old tree", "das Haus und der Garten mit dem alten Baum"
    known = documents(spark, [(i, f"{english} {i}") for i in range(40)], "en").union(
        documents(spark, [(i, f"{german} {i}") for i in range(40, 80)], "de"))
    wrong = documents(spark, [(80, english)], "de").union(documents(spark, [(81, german)], "en"))
    kept = corpus_pipeline.known_language(spark, known.union(wrong), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(80))


def test_one_row_stays_of_each_id_and_of_copies_without_one(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(30))
    rows = [(1, text("a")), (1, text("a")), (2, text("b")), (2, text("b") + " and more"), (3, text("a")),
            (None, text("c")), (None, text("c")), (None, text("d")), (None, text("b") + " and more"), (4, text("e"))]
    kept = corpus_pipeline.one_of_each_group(spark, documents(spark, rows), "")
    assert sorted(kept.columns) == sorted(documents(spark, rows).columns)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [
        (0, text("c")), (0, text("d")), (1, text("a")), (2, text("b") + " and more"), (4, text("e"))]


def test_other_columns_keep_their_values_whatever_their_names(spark):
    docs = documents(spark, [(1, "some words"), (1, "some more words"), (2, "others"), (None, "others")])
    docs = docs.selectExpr("*", "text key", "doc_id _id", "1 longest", "2 `a.b`", "3 component_id")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(kept.columns) == sorted(docs.columns)
    assert sorted((r["doc_id"], r["key"], r["_id"], r["longest"], r["a.b"], r["component_id"]) for r in kept.collect()) == [
        (1, "some more words", 1, 1, 2, 3), (2, "others", 2, 1, 2, 3)]


def test_each_task_reads_its_texts_in_one_python_process(spark, monkeypatch):
    docs = documents(spark, [(i, f"some words and the number {i}") for i in range(9)], "en")
    steps = lambda df: df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
    assert steps(corpus_pipeline.known_language(spark, docs, "")) == 1

    seen, checkpoint = [], type(docs).checkpoint
    monkeypatch.setattr(type(docs), "checkpoint", lambda df, *args: seen.append(steps(df)) or checkpoint(df, *args))
    corpus_pipeline.one_of_each_group(spark, docs, "")
    assert max(seen) == 1
