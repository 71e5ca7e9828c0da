"""Text statistics against plain Python, and the verdicts on outliers."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from fraudmart.llm.quality import farthest, judge, with_statistics
from tests.llm.texts import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated,
            len(covered))


def test_counts_match_plain_python(spark):
    texts = ODD + [prose(1, 300), prose(1, 300) + "\n" + prose(1, 40), "a b a b a b a"]
    rows = with_statistics(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            for r in rows] == [plain(t) for t in texts]


def test_outliers_go_and_ordinary_texts_stay(spark):
    good = [prose(i, 60 + i % 200) for i in range(300)]
    junk = [" ".join(w + "$$$" for w in prose(900 + i, 90).split()) for i in range(6)]
    docs = documents(spark, good + junk + ODD).withColumn("source", F.lit(None).cast("string"))
    kept = {r.doc_id: r.kept for r in judge(docs).collect()}
    assert all(kept[i] for i in range(300))
    assert not any(kept[i] for i in range(300, len(kept)))


def test_small_sources_and_rare_languages_are_judged_too(spark):
    # Languages and sources here are made up: one large source, a small one, and a rare language.
    good = [prose(i, 60 + i % 200) for i in range(300)]
    junk = [" ".join(w + "$$$" for w in prose(900 + i, 90).split()) for i in range(4)]
    docs = documents(spark, good + junk).withColumns({
        "source": F.when(F.col("doc_id") % 100 == 0, "small").when(F.col("doc_id") > 301, "small")
        .otherwise("large"),
        "lang": F.when(F.col("doc_id").isin(5, 6, 300, 302), "rare").otherwise("en")})
    rows = judge(docs).collect()
    assert all(r.distance is not None for r in rows)
    assert all(r.kept == (r.doc_id < 300) for r in rows)


def test_slightly_symbol_filled_texts_are_outliers(spark):
    assert abs(farthest(0.999) - 26.12) < 0.3  # as in tables of the chi-square distribution
    good = [prose(i, 60 + i % 200) for i in range(300)]
    # Made-up junk: about one character in twenty is a symbol.
    junk = [" ".join(w + "$" * (k % 3 == 0) for k, w in enumerate(prose(900 + i, 150).split()))
            for i in range(4)]
    rows = judge(documents(spark, good + junk).withColumn("source", F.lit("s"))).collect()
    assert all(r.kept == (r.doc_id < 300) for r in rows)


def test_few_documents_are_judged_by_the_plain_rules(spark):
    rows = judge(documents(spark, [prose(1, 80), "short", None])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, False, False]
    assert all(r.distance is None for r in rows)
    assert judge(documents(spark, ["x"]).limit(0)).count() == 0
