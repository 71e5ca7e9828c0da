"""Prefix counts against the tokenizer library, and packed rows read back."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fraudmart.llm import bpe
from fraudmart.llm.packing import best_fit, pack_tokens, unpack
from tests.llm.texts import ODD, documents, prose

PARTS = ["don't", "we'll", "  two", "\n\n x", "aaaaaaa", "é", "日本", "<|endoftext|>", "<|endof",
         "'ve", "1234", "!!?", "\t\t", "\n", "\u3000", "\x1c", "\x85", " ", "hello", " the", "-----", "'l", "ll"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary("byte_bpe_50k.json"))


def test_every_prefix_matches_the_library(library):
    counter = bpe.PrefixCounter(bpe.vocabulary("byte_bpe_50k.json"))
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    draw = random.Random(3)
    for _ in range(600):
        text = "".join(draw.choices(PARTS, k=draw.randint(1, 7)))
        want = [size(text[:i]) for i in range(len(text) + 1)]
        assert bpe.prefix_counts(counter.steps(text)).tolist() == want, text


def test_whole_texts_match_the_library(spark, library):
    texts = ODD + [prose(1, 500), "<|endoftext|> and more", "日本語の文章には空白がない" * 300, "-" * 3000]
    counted = bpe.count_tokens(documents(spark, texts), bpe.vocabulary("byte_bpe_50k.json"), 100)
    for limit, result in ((100, counted), (7, bpe.fit_tokens(counted, 7))):
        for r, text in zip(result.orderBy("doc_id").collect(), texts, strict=True):
            text = text or ""
            size = len(library.encode(text, add_special_tokens=False).ids)
            assert (r.n_tokens, r.n_bytes, r.over_limit) == (size, len(text.encode()), size > limit)
            counts = bpe.prefix_counts(r.token_steps)
            assert len(counts) == len(text) + 1 and counts[-1] == size
            assert r.fit_chars == max(i for i, n in enumerate(counts) if n <= limit)
    none = documents(spark, ["x"]).limit(0)
    assert bpe.count_tokens(none, bpe.vocabulary("byte_bpe_50k.json")).count() == 0


def test_best_fit_matches_a_plain_search():
    draw = random.Random(2)
    sizes = [draw.randint(1, 50) for _ in range(400)]
    rooms: list[int] = []
    for size in sorted(sizes, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= size
        else:
            rooms.append(50 - size)
    rows = best_fit(sizes, 50)
    assert sorted(i for row in rows for i in row) == list(range(400))
    assert sorted(50 - sum(sizes[i] for i in row) for row in rows) == sorted(rooms)


def test_packed_rows_give_the_documents_back(spark):
    texts = ODD + [prose(i, 20 * i) for i in range(40)]
    ranks = bpe.vocabulary("byte_bpe_50k.tiktoken")
    packed = pack_tokens(documents(spark, texts), ranks, width=128)
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == 128 and r.cu_seqlens[-1] == r.n_tokens
        assert (ids[r.n_tokens:] == 50256).all()
        assert r.position_resets == [x for x in r.cu_seqlens if x < 128]
    parts = sorted((r.key, r.start, bytes(r.text)) for r in unpack(packed, ranks).collect())
    for i, text in enumerate(texts):
        assert b"".join(p for key, _, p in parts if key == i) == (text or "").encode()
    assert pack_tokens(documents(spark, ["x"]).limit(0), ranks).count() == 0
