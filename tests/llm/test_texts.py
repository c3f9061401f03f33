"""Operators on single texts, against the public tokenizer libraries, plain
patterns, or held-out rows.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from propsales.llm import decontaminate, language, pieces, private, quality, tokencount, urls

SCHEMA = "doc_id long, text string, n_tokens string, size string"  # the last two clash with results
ODD = [None, "", " ", "   a  b", "\t\n x", "a" * 500, " " * 77 + "x     ", "日本語 𝒳 \x00 é", "▁▁a ▁", "<0x41> </s>",
       "x = 1\r\n\r\n    return x", "I'll 's 're a's '''s", "hi<|endoftext|> <|endoftext|>", "same", "same"]


def texts() -> list[str | None]:
    draw = random.Random(1)
    return ODD + ["".join(draw.choices("ab' sretvmld  \n\n1.!é ²", k=draw.randint(1, 60))) for _ in range(400)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "other", "column") for i, t in enumerate(rows)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_piece_ids_equal_the_library_and_decode_again(spark):
    from sentencepiece import SentencePieceProcessor
    path = tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    got = {r["doc_id"]: r for r in pieces.encoded(frame(spark, texts()), path).collect()}
    for i, text in enumerate(texts()):
        want = [*model.encode(text or ""), model.eos_id()]
        assert (got[i]["ids"], got[i]["decoded"]) == (want, model.decode(want))
    assert pieces.encoded(frame(spark, []), path).count() == 0


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in tokencount.counted(frame(spark, texts()), path, 20).collect()}
    for i, text in enumerate(texts()):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["over_limit"]) == (want, want > 20)
        assert got[i]["n_bytes"] == len((text or "").encode())


def plain_spans(text):
    """The four patterns as they are usually written."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [(m.start(), 0, m.end()) for m in
             re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 12 <= len(digits(m[0])) <= 19 and private.luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


def test_pattern_spans_equal_the_plain_patterns():
    draw = random.Random(4)
    parts = ["1", "2", ".", "@", "a", "+", "-", " ", "(", ")", "45", "4111111111111111", "_", "a@b.com", "10.0.0.1"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert private.pattern_spans(text) == plain_spans(text), text


def test_trees_add_a_card_with_a_wrong_digit(spark):
    # Made-up card numbers and addresses.
    draw, rows = random.Random(2), []
    while len(rows) < 300:
        number = "".join(draw.choices("0123456789", k=16))
        if private.luhn(number):
            if len(rows) % 2:  # in groups, of which parts are proposed too
                number = " ".join(re.findall("....", number))
            rows.append(f"please take {number} for it, or write to x{len(rows)}@mail.example about it")
    docs = frame(spark, [*rows, None, ""])
    model = private.train(docs, trees=3)
    asked = frame(spark, ["please take 4111111111111112 for it", "nothing here in 2024", None])
    got = {r["doc_id"]: r for r in private.found_in(asked, model).collect()}
    assert got[0]["known"] == [] and [tuple(s) for s in got[0]["spans"]] == [(12, private.CARD, 28)]
    assert got[1]["spans"] == [] and got[2]["spans"] == []
    clean = asked.orderBy("doc_id").select(private.redacted(spark, model, "text")).collect()
    assert [r[0] for r in clean] == ["please take [CARD] for it", "nothing here in 2024", None]
    assert private.train(frame(spark, [])) is None


def test_examples_for_the_trees_are_bounded_however_long_the_texts(spark):
    # Made-up addresses, and a card number that is only used for tests.
    texts = [" ".join(f"x{i}@mail.example 4111 1111 1111 1111," for i in range(200))] * 5
    docs = frame(spark, texts)
    rows = private.labelled(docs, "doc_id", "text").collect()
    assert sum(r["fit"] + r["kept"] for r in rows) == sum(len(private.examples(t)) for t in texts) > 5000
    assert len(rows) == len({tuple(r["x"]) for r in rows}) < 100  # equal ones are one row
    assert private.train(docs, trees=1) is not None


def test_passages_are_found_with_edits_and_nowhere_else(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghijk", k=draw.randint(2, 8))) for _ in range(500)]
    some = lambda n: " ".join(draw.choices(words, k=n))
    items = [some(40) for _ in range(6)]
    rows = [some(60), f"{some(9)} {items[0]} {some(9)}", items[1].upper().replace(" ", ",\n"), None, "",
            some(30) + items[2].replace("a", "x", 3) + some(5), items[3][:30]]
    bench = spark.createDataFrame([*enumerate(items), (9, items[0]), (10, None), (11, "short")],
                                  "item_id long, text string")
    found = decontaminate.leaks(frame(spark, rows), bench)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 0), (1, 9), (2, 1), (5, 2)}
    kept = decontaminate.without_leaks(frame(spark, rows), bench)
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == [0, 3, 4, 6]
    assert decontaminate.leaks(frame(spark, rows), bench.limit(0)).count() == 0


def test_excerpts_and_short_items_are_found(spark):
    draw = random.Random(5)
    some = lambda n: "".join(draw.choices("abcdefghijk", k=n))
    item, short = some(400), "Who wrote Hamlet?"
    excerpts = [some(50) + item[at:at + 79] + some(50) for at in range(100, 180, 5)]
    rows = [*excerpts, f"{some(50)} who wrote hamlet {some(50)}", "who wrote macbeth"]
    bench = spark.createDataFrame([(0, item), (1, short)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(frame(spark, rows), bench).collect()}
    assert found == {*((i, 0) for i in range(len(excerpts))), (len(excerpts), 1)}


def test_languages_of_held_out_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    from propsales.llm.batches import held_out
    model = language.train(docs.where(~held_out()))
    asked = docs.where(held_out() & (F.length("text") > 40))
    right = language.identified(asked, model).join(docs, "doc_id").where("lang_pred = lang").count()
    assert right >= 0.98 * asked.count()
    odd = language.identified(frame(spark, [None, "", "12 !?"]), model).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}
    assert language.train(docs.limit(0)) is None


def test_quality_of_held_out_documents(spark, tables_dir):
    from propsales.llm.batches import held_out
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.train(docs, labels.where(~held_out()), epochs=12)
    score = docs.where(held_out()).select("doc_id", quality.quality_of(spark, model, "text").alias("score"))
    rows = score.join(labels, "doc_id").where("quality is not null").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    pairs = [(a > b) + 0.5 * (a == b) for a in good for b in bad]
    assert sum(pairs) / len(pairs) > 0.85
    odd = frame(spark, [None, ""]).select(quality.quality_of(spark, model, "text")).collect()
    assert all(0 <= r[0] <= 1 for r in odd)


def test_url_verdicts(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/fr/": "block"}
    rows = ["HTTP://WWW.Example.com/en/x?y", "http://m.example.com/en/", "a://b.com/", "a://b.com?q", "a://b.net/fr/1#x",
            None, "nothing", "a://ads.b.org/fr/2", "a://ads.b.net/fr/2", "a://ads.b.net/fr/2"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(rows)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in urls.judged(pages, rules).collect()}
    assert (got[0]["host"], got[0]["path"]) == ("www.example.com", "/en/x")
    assert [got[i]["rule"] for i in range(10)] == [
        "www.example.com/en/", "example.com/en/", "com/", None, "net/fr/", None, None, None, "net/fr/", "net/fr/"]
    assert [got[i]["verdict"] for i in (0, 1, 2, 4)] == ["allow", "block", "allow", "block"]
    assert got[7]["verdict"] == "block"  # learned from the other urls with these tokens
    assert {r["verdict"] for r in got.values()} == {"allow", "block"}
    assert urls.judged(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("text, count", [("", 0), ("don't", 2), ("a  b", 3), ("\n\n", 1)])
def test_words_of_the_splitter(text, count):
    import numpy as np
    symbol = tokencount.symbols(tokencount.character_classes(), text + "\n", np.array([len(text)]))
    assert len(tokencount.word_starts(symbol)) == count + 1  # and the break


def test_url_rules_come_from_late_tokens_but_not_from_single_urls(spark):
    deep = "/".join("abcdefghijklmn")
    rows = [(f"site{i}.org", f"/{deep}/{i % 9}x{'spam' if i % 2 else 'news'}", "block" if i % 2 else "allow")
            for i in range(40)]
    rows = [(h, p.replace("x", "/"), v) for h, p, v in rows] + [("once.org", "/only/here", "block")]
    learned = urls.mine(spark.createDataFrame(rows, "host string, path string, verdict string"))
    assert learned.verdict(["path:spam"])[0] == "block" and learned.verdict(["path:news"])[0] == "allow"
    assert not any("path:only" in need for rules in learned.index.values() for need, *_ in rules)


def test_a_repeated_query_gets_distinct_neighbours(spark):
    from propsales.llm import neighbours
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], "vec_id long, embedding array<double>")
    asked = rows.where("vec_id = 3")
    got = neighbours.nearest(rows.unionByName(asked), asked.unionByName(asked)).collect()
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"])] == list(range(29, 9, -1))
