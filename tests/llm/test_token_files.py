"""Token ids read back from files, against the public tokenizer library.  All
texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from propsales.llm import tokenfile

SCHEMA = "doc_id long, text string, start string, key string"  # the last two clash with results


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("sizes", [[], [0], [1], [511, 0, 1], [512], [513, 1024], [4096, 3]])
def test_every_id_can_be_read_alone(sizes):
    draw = random.Random(sum(sizes))
    texts = [np.array([draw.choice([0, 255, 256, 50256, 65536, 2 ** 32 - 1]) for _ in range(n)], np.uint32)
             for n in sizes]
    keys = [None if i == 1 else i for i in range(len(sizes))]
    file = tokenfile.TokenFile(tokenfile.packed(keys, texts) + b"\n")
    assert [(k, ids.tolist()) for k, _, ids in file.documents()] == [(k, t.tolist()) for k, t in zip(keys, texts)]
    every = [i for t in texts for i in t.tolist()]
    assert [file[i] for i in range(len(every))] == every
    with pytest.raises(IndexError):
        file[len(every)]


def test_files_hold_what_the_library_encodes(spark, scratch):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer())
    draw = random.Random(3)
    letters = "ab' sretvmld  \n\n1.!é ²\x85 　\x1c日𝒳"
    rows = [(7, None), (3, ""), (5, "hi<|endoftext|> <|endoftext|>"), (5, "same"), (5, "same"), (None, "no id"),
            (90, "x" * 20_000)] + [(i, "".join(draw.choices(letters, k=40))) for i in range(100, 400)]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(k, t, "other", "column") for k, t in rows], SCHEMA)
    tokenfile.write(docs, f"{scratch}/ids", tokenizer(), file_ids=900)
    got = sorted(tokenfile.read(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((k for k, _ in rows), key=lambda k: -1 if k is None else k)
    start, sums = 0, {}
    for key, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        sums.setdefault(key, []).append((len(ids), zlib.crc32(ids.tobytes())))
    for row in got:
        assert row["start"] == start
        sums[row["doc_id"]].remove((row["n_tokens"], row["ids_crc32"]))
        start += row["n_tokens"]


def test_an_empty_table_gives_no_documents(spark, scratch):
    tokenfile.write(spark.createDataFrame([], SCHEMA), f"{scratch}/none", tokenizer())
    assert tokenfile.read(spark, f"{scratch}/none").count() == 0
