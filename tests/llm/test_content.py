"""Secrets, benchmark leaks, repeated lines, languages and mixing on invented texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from fraudmart.llm import bpe, language
from fraudmart.llm.credentials import scan_secrets
from fraudmart.llm.leaks import common_length, with_leaks
from fraudmart.llm.lines import drop_repeated_chunks
from fraudmart.llm.mixing import balance, mix, targets
from tests.llm.texts import ODD, documents, prose

# All credentials below are made up for these tests.
COPIED = "password = 'examplepassword1'"
OWN = "AKIA" + "Q7W2" * 4


def test_secrets_and_their_owners(spark):
    texts = [f"é {COPIED}"] * 6 + [f"key {OWN} and 0123456789abcdef01", "secret: short", *ODD]
    rows = scan_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    assert (rows[0].n_assign, rows[0].n_access, rows[0].n_hex) == (1, 0, 0)
    span = f"assign:2:{2 + len(COPIED) - 1}"
    assert rows[0].spans == rows[0].copied_spans == span and rows[0].live_spans == ""
    assert rows[0].base_sha256 == hashlib.sha256(span.encode()).hexdigest()
    assert rows[6].live_spans == "access:4:24,hex:29:47" and rows[6].copied_spans == ""
    assert rows[7].spans == "" and rows[7].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_a_mixed_string_is_a_secret_of_one_owner_only(spark):
    value = "xY3" * 9
    rows = scan_secrets(documents(spark, [f"use {value} now"])).collect()
    assert rows[0].spans == "mixed:4:31"
    assert {r.spans for r in scan_secrets(documents(spark, [value] * 3)).collect()} == {""}


def test_a_value_in_many_repositories_of_one_owner_is_copied(spark):
    docs = documents(spark, [f"{COPIED} {'xY3' * 9}"] * 12 + [f"key {OWN}"] * 2).withColumn(
        "source", F.lit("one"))
    rows = scan_secrets(docs).orderBy("doc_id").collect()
    assert all(r.live_spans == "" and r.copied_spans == r.spans == f"assign:0:{len(COPIED) - 1}"
               for r in rows[:12])
    assert all(r.live_spans == "access:4:24" and r.copied_spans == "" for r in rows[12:])


def test_longest_common_subsequence():
    assert common_length([1, 2, 3, 4, 5], [9, 1, 3, 9, 4, 2]) == 3
    assert common_length([1, 1, 1], [1, 1]) == 2 and common_length([1], []) == 0


def test_leaks_are_found_and_paraphrased_ones_too(spark):
    items = [prose(500 + i, 25 + i) for i in range(8)] + ["", None]
    changed = items[1].split()
    changed[::6] = ["other"] * len(changed[::6])
    texts = [prose(i, 150) for i in range(60)]
    texts[3] += "\n" + items[0].upper()
    texts[4] = " ".join(changed) + " " + texts[4]
    texts[5] = texts[5][:300] + " " + items[2] + ". " + items[3] + texts[5][300:]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = with_leaks(documents(spark, texts + ODD), benchmark, items_at_once=5).collect()
    found = {(r.doc_id, leak.item_id) for r in rows for leak in r.leaks}
    assert found == {(3, 0), (4, 1), (5, 2), (5, 3)}
    assert all(r.leaks == [] for r in with_leaks(documents(spark, texts[:5]),
                                                  benchmark.limit(0)).collect())


def test_a_leak_with_other_names_is_found(spark):
    words = prose(800, 24).split()
    item, told = list(words), list(words)
    for at, name in zip((20, 14, 8, 2), ("Anora", "Belwick", "Corvane", "Deltish")):
        item.insert(at, name)
        told.insert(at, "someone")
    texts = [prose(i, 150) for i in range(60)]
    texts[2] += " " + " ".join(told)
    texts[7] += " " + " ".join(reversed(words))
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    rows = with_leaks(documents(spark, texts), benchmark).collect()
    assert [r.doc_id for r in rows if r.leaks] == [2]


def test_a_passage_in_several_documents_stays_once(spark):
    passage = prose(77, 120)
    paragraph = " ".join(prose(78, 60).split())
    texts = [f"{prose(i, 60)}\n{passage}\n{paragraph}\n{prose(50 + i, 60)}" for i in range(5)] + ODD
    rows = drop_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and rows[0].n_dropped_lines == 0
    for i in range(1, 5):
        assert paragraph not in rows[i].text and rows[i].n_dropped_lines >= 3
        assert all(part in rows[i].text for part in (prose(i, 60)[:200], prose(50 + i, 60)[-200:]))
        kept = iter(rows[i].text.split("\n"))
        gone = {n for s in rows[i].dropped for n in range(s["first"], s["last"] + 1)}
        assert all(n in gone or line == next(kept) for n, line in enumerate(texts[i].split("\n")))
    assert [r.text for r in rows[5:]] == ODD


def test_short_passages_go_whole_whatever_surrounds_them(spark):
    passages = [prose(700 + n, 12 * n).replace("\n", "\n\n" if n == 4 else "\n") for n in range(2, 7)]
    texts = [f"{prose(i, 36)}\n{p}\n{prose(900 + i, 36)}" for i, p in enumerate(passages * 8)]
    alone = prose(690, 12)
    texts += [f"{prose(i, 24)}\n\n{alone}\n\n{prose(900 + i, 24)}" for i in range(100, 103)]
    rows = drop_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows[:5]] == texts[:5] and [r.text for r in rows[40:]] == texts[40:]
    for i in range(5, 40):
        assert rows[i].text == f"{prose(i, 36)}\n{prose(900 + i, 36)}"
        size = passages[i % 5].count("\n") + 1
        assert rows[i].n_dropped_lines == size
        assert [tuple(s) for s in rows[i].dropped] == [(3, 2 + size)]


def test_no_passage_is_lost(spark):
    # One letter a line. Each passage stands somewhere in the input, and so in the output.
    draw = random.Random(3)
    texts = ["Q\nR", "P\nQ\nR", "P\nQ"]
    texts += ["\n".join(draw.choices("ABCDEFGH", k=draw.randint(1, 9))) for _ in range(60)]
    rows = drop_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows[:3]] == ["Q\nR", "P\nQ", ""]
    pairs = lambda texts: Counter(p for t in texts for p in zip(t.split("\n"), t.split("\n")[1:]))
    repeated = {p for p, n in pairs(texts).items() if n > 1}
    assert repeated <= set(pairs(r.text for r in rows))
    assert sum(r.n_dropped_lines for r in rows) > 100


def test_copies_of_items_of_any_length_and_script_are_found(spark):
    # Made-up items: very long, very short, of one word only, and without blanks.
    items = [prose(900, 3000), "Quorbel Vantix", "zum " * 30, "".join(chr(0x4E00 + i * 37) for i in range(25)),
             prose(901, 70), "tavrosk"]
    texts = [prose(i, 150) for i in range(30)]
    for i, item in enumerate(items):
        texts[i] = texts[i][:200] + (item if i == 3 else f" {item} ") + texts[i][200:]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = with_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, leak.item_id) for r in rows for leak in r.leaks} == {(i, i) for i in range(6)}


def test_languages_without_blanks(spark):
    # Two made-up languages that share a script and write whole texts as one word.
    draw = random.Random(2)
    scripts = {"xx": [chr(0x4E00 + i) for i in range(0, 60)], "yy": [chr(0x4E00 + i) for i in range(40, 100)]}
    rows = [(i, "".join(draw.choices(scripts[lang], k=60)), lang) for i in range(40) for lang in scripts]
    docs = spark.createDataFrame([(2 * i + (lang == "yy"), t, lang) for i, t, lang in rows],
                                 "doc_id long, text string, lang string")
    path = bpe.vocabulary("byte_bpe_multi_50k.tiktoken")
    known, model = language.fit(docs.where("doc_id % 10 < 6"), path)
    found = language.identify(docs.where("doc_id % 10 >= 6"), known, model, path).collect()
    assert len(found) == 32 and all(r.lang_pred == r.lang for r in found)


def test_languages_held_out(spark):
    words = {"aa": ("the", "thing", "with", "other"), "bb": ("das", "nicht", "schon", "über"),
             "cc": ("où", "cette", "leçon", "deux")}
    texts = [(lang, " ".join(w[(i * k) % 4] + w[k % 4][:i % 3] for k in range(40)))
             for i in range(30) for lang, w in words.items()]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    path = bpe.vocabulary("byte_bpe_multi_50k.tiktoken")
    known, model = language.fit(docs.where("doc_id % 5 > 0"), path)
    assert known == ["aa", "bb", "cc"]
    rows = language.identify(docs.where("doc_id % 5 = 0"), known, model, path).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in rows)
    odd = language.identify(documents(spark, ODD), known, model, path).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [
        not any(map(str.isalpha, t or "")) for t in ODD]
    assert {r.lang_pred for r in language.identify(docs, *language.fit(docs.limit(0), path),
                                                   path).collect()} == {"und"}


def test_targets_stop_at_the_limit():
    assert targets([10, 100, 100], [1, 1, 1]) == [30, 90, 90]
    assert targets([0, 5], [1, 2]) == [0, 5] and targets([], []) == []


def test_the_draw_keeps_both_totals():
    sizes = [3 + (i * 7919) % 101 for i in range(500)] + [9000]
    after = balance([0.3] * 501, sizes, seed=1)
    assert set(after) == {0.0, 1.0}
    assert abs(sum(c * s for c, s in zip(after, sizes)) - 0.3 * sum(sizes)) <= 3
    even = balance([0.3] * 500, sizes[:500], seed=1)
    assert abs(sum(even) - 150) <= 3


def test_the_mix_meets_its_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr("fraudmart.llm.mixing.GROUP", 64)  # several groups a source
    # A text that is longer than all others of its group can't be balanced by them.
    odd = [t for t in ODD if len(t or "") < 10_000]
    docs = documents(spark, [prose(i, 5 + i % 90) for i in range(3000)] + odd).withColumn(
        "source", F.when(F.col("doc_id") % 2 == 0, F.lit(None)).otherwise(F.col("source")))
    take = lambda: sorted((r.source or "~", r.doc_id, r["size"], r.target, r.taken)
                          for r in mix(docs).collect())
    first = take()
    assert len(first) == 3000 + len(odd) and first == take()
    for _, rows in groupby(first, key=lambda r: r[0]):
        rows = list(rows)
        assert abs(sum(r[4] for r in rows) - rows[0][3]) < 100
        assert all(r[4] <= 3 * r[2] for r in rows)
    assert mix(docs.limit(0)).count() == 0
