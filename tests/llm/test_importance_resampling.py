"""Weights and draw against plain Python on small tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from remitlake.llm import importance_resampling
from remitlake.llm.importance_resampling import resample

WORDS = "The old river runs past a quiet mill où deux hommes réparent des filets 42 x7".split()


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def expected(docs, target):
    counts, wanted = Counter(), Counter()
    for _, text in docs:
        counts.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    n, m = sum(counts.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (n + 10000) / ((counts[b] + 1) * (m + 10000))))

    rows = {}
    for doc_id, text in docs:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [n_words, len(found), weight, score, None]
    eligible = sorted((d for d, r in rows.items() if r[0] >= 20), key=lambda d: (-rows[d][3], d))
    for rank, doc_id in enumerate(eligible[:5 * len(eligible) // 100], 1):
        rows[doc_id][4] = rank
    return {d: tuple(r[1:]) for d, r in rows.items()}


@pytest.mark.parametrize("block_words", [7, 1 << 18])
def test_weights_and_draw_equal_a_plain_version(spark, monkeypatch, block_words):
    monkeypatch.setattr(importance_resampling, "BLOCK_WORDS", block_words)
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "A-b_c", "\x00é　\U0001f600x", "z" * 70 + " " + "z" * 70 + "!" + "z" * 71]
    texts += [rng.choice(" -,").join(rng.choice(WORDS) for _ in range(rng.randrange(45))) for _ in range(150)]
    texts += [texts[20]] * 9 + [" ".join(rng.choice(WORDS) for _ in range(3000))]
    target = [" ".join(rng.choice(WORDS[:6]) for _ in range(30)) for _ in range(5)] + [None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, score string, rank int")
    found = {r.doc_id: tuple(r[1:]) for r in
             resample(docs.repartition(5), spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert found == expected(list(enumerate(texts)), target)
    assert sum(r[3] is not None for r in found.values()) > 3


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(WORDS * 3)
    docs = spark.createDataFrame([(1, text)] * 50 + [(None, text)] * 10, "doc_id bigint, text string")
    target = spark.createDataFrame([], "text string")
    rows = resample(docs, target).collect()
    assert len(rows) == 60 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert resample(docs.limit(0), docs).count() == 0
