"""Phrases against counts of all word sequences.  All texts are made up for the
tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from propsales.llm import phrases

SCHEMA = "text string, lang string, phrase string, n string"  # the last two clash with results


def frame(spark, rows):
    return spark.createDataFrame([(text, lang, "other", "column") for text, lang in rows], SCHEMA)


def by_counting_all(rows, least, covered, most):
    known, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                known[lang or "und"].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in known.items():
        often = {tuple(p.split(" ")): a for p, a in f.items() if " " in p and a >= least}
        inner = {w[i:i + n] for w, a in often.items() for n in range(2, len(w)) for i in range(len(w) - n + 1)
                 if 100 * a >= covered * often[w[i:i + n]]}
        found = []
        for w in set(often) - inner:
            parts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, cut = min((2_000_000 * often[w] // (l + r), k) for k, (l, r) in enumerate(parts))
            found.append((-score, -often[w], " ".join(w).encode(), *parts[cut]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def test_same_as_counting_all(spark):
    draw = random.Random(5)
    words = ["the", "of", "New", "york", "éa", "ÉA", "x", "日本", "a\x00b", "no\xa0break", "city"]
    passage = " ".join(draw.choices(words, k=150))
    rows = [("".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! "])
                     for _ in range(draw.randint(1, 120))), draw.choice(["en", "fr", None, "language-en", "Language-en"]))
            for _ in range(300)]
    rows += [(passage, "en")] * 40 + [("word " * 5000, "fr"), ("z" * 9000, "fr"), ("a b c d e f " * 900, "en")]
    rows += [(None, "en"), ("", "fr"), (" \t\n.", "de"), ("one", None)]
    for least, covered, most in ((5, 80, 2000), (30, 50, 12)):
        got = phrases.collocations(frame(spark, rows), least, covered, most).collect()
        assert sorted(map(tuple, got)) == by_counting_all(rows, least, covered, most)


def test_each_phrase_counts_in_one_chunk_only():
    draw = random.Random(1)
    texts = [" ".join(draw.choices("abcdefgh", k=k)).encode() for k in (1, 2, 3, 400, 900)]
    chunks, starts, owner = phrases.parsed(texts, phrases.Powers())
    assert len(chunks) > 20
    for i, text in enumerate(texts):
        got = Counter()
        for chunk, n, own in zip(chunks, starts.tolist(), owner.tolist()):
            words = chunk.split()
            got.update(tuple(words[k:k + 4]) for k in range(n) if own == i)
        words = text.split()
        assert got == Counter(tuple(words[k:k + 4]) for k in range(len(words)))


def test_an_empty_table_gives_no_phrases(spark):
    assert phrases.collocations(frame(spark, [])).count() == 0
    assert phrases.collocations(frame(spark, [(None, None), ("", "en")])).count() == 0
