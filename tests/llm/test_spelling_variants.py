"""Variants against plain Python: all pairs of words compared."""

import random
import re
import zlib
from collections import Counter

import pytest

from remitlake.llm import spelling_variants
from remitlake.llm.spelling_variants import group_variants, list_keys, word_counts


def counted(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(counts):
    letters, rows, forms = set("".join(counts)), {}, {}
    for word, n in counts.items():
        near = sorted((w for w in edits(word, letters) if w in counts), key=lambda w: (-counts[w], w))
        if near and counts[near[0]] >= 2 * n:
            forms[word] = near[0]
        rows[word] = (n, len(near))
    def root(word):
        return root(forms[word]) if word in forms else word
    return {w: (forms.get(w), root(w), *r, counts.get(forms.get(w))) for w, r in rows.items()}


def found(df):
    return {r.word: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("frequent", [8, 1 << 16])
def test_variants_of_made_up_words_equal_a_plain_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling_variants, "FREQUENT_GRAMS", frequent)
    rng = random.Random(frequent)
    counts = {"".join(rng.choice("abé") for _ in range(rng.choice([5, 5, 6, 7, 9]))): rng.choice([3, 4, 9, 20, 50, 200])
              for _ in range(900)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert found(group_variants(words)) == expected(counts)


def test_variants_of_texts_equal_a_plain_version(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    counts = counted(docs.select("doc_id", "text").collect())
    assert len(counts) > 1000
    assert found(spelling_variants.document_spellings(spark, sf01)) == expected(counts)


def test_odd_rows(spark):
    text = "Naïve NAÏVE ×÷×÷× mother's mother_ mothar" + "z" * 3000
    rows = [(1, None), (2, ""), (3, text), (3, text), (4, "naive moter " + text)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id int, text string, word string, n int")
    assert {r.word: r.n for r in word_counts(docs).collect()} == counted(rows)
    assert word_counts(docs.limit(0)).count() == 0 and group_variants(word_counts(docs.limit(0))).count() == 0


def test_frequent_grams_are_counted_at_all_places(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "FREQUENT_GRAMS", 10)
    words = spark.createDataFrame([(f"abab{x}z",) for x in "cdefghij"], "word string")
    expected = Counter(m[i:i + n] for m in (f"^abab{x}z$" for x in "cdefghij") for n in range(2, 6) for i in range(len(m) - n + 1))
    assert spelling_variants.frequent_grams(words) == {g: n for g, n in expected.items() if n > 64 // 10 + 1}


def test_words_one_edit_apart_share_a_list():
    frequent = {"^a": 9, "ab": 9, "aba": 9, "abab": 9, "ba": 9, "bab": 9, "baba": 9, "b$": 9}
    for word in ("ababa", "babab", "abcab", "aaaaaaa", "abababab"):
        for other in edits(word, "abc"):
            if len(other) >= 5:
                assert {*list_keys(word, frequent)} & {*list_keys(other, frequent)}, (word, other)
