"""Scores against a plain dictionary version of prediction by partial matching."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from remitlake.llm import partial_matching
from remitlake.llm.partial_matching import ORDER, score_texts

WORDS = "the old river Runs past a quiet mill où deux hommes réparent des filets".split()


def spelled(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, " ".join(words).encode() + b"\n"


def expected(texts, learnt):
    """(tokens, known tokens, word score, model score) of each text, one byte at a time."""
    followed = defaultdict(Counter)
    tokens = Counter()
    for text, learn in zip(texts, learnt):
        if learn:
            words, data = spelled(text)
            tokens.update([*words, None])
            data = b"\n" * ORDER + data
            for i in range(ORDER, len(data)):
                for order in range(ORDER + 1):
                    followed[data[i - order:i]][data[i]] += 1

    def chance(context, byte):
        share, excluded = 1.0, set()
        for order in range(ORDER, -1, -1):
            found = followed[context[ORDER - order:]]
            seen = {b: n for b, n in found.items() if b not in excluded}
            if byte in seen:
                return share * (2 * seen[byte] - 1) / (2 * sum(seen.values()))
            if seen:
                share *= len(seen) / (2 * sum(seen.values()))
            excluded |= set(seen)
        return share / (256 - len(excluded))

    bottom = math.log10(sum(tokens.values()) + len(tokens) + 1)
    for text in texts:
        words, data = spelled(text)
        padded = b"\n" * ORDER + data
        yield (len(words) + 1, sum(w in tokens for w in [*words, None]),
               sum(math.log10(tokens[w] + 1) - bottom for w in [*words, None]),
               sum(math.log10(chance(padded[i:i + ORDER], padded[i + ORDER])) for i in range(len(data))))


@pytest.mark.parametrize("part_bytes", [400, 8 << 20])
def test_scores_equal_a_plain_version(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(partial_matching, "PART_BYTES", part_bytes)
    monkeypatch.setattr(partial_matching, "PARTS_A_COPY", 3)
    rng = random.Random(2)
    texts = [None, "", " \n\t", "x", "The THE the", "\x00\x1c é ÀÉ \U0001f600"]
    texts += [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += [texts[10], " ".join(rng.choice(WORDS) for _ in range(5000))]
    rows = [(i, t, i % 7 != 2, "other", 1.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, learnt boolean, part string, score double")
    found = {r.doc_id: r for r in score_texts(docs, F.col("learnt")).collect()}
    assert len(found) == len(texts)
    for i, (n_tokens, n_known, base, score) in enumerate(expected(texts, [r[2] for r in rows])):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.held_out) == (n_tokens, n_known, i % 7 == 2)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score == pytest.approx(score, rel=1e-5)


def test_repeated_rows_empty_tables_and_no_training_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id bigint, text string")
    found = score_texts(docs, F.lit(True)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_tokens, r.train_tokens) for r in found] == [(None, 2, 8), (1, 3, 8), (1, 3, 8)]
    unlearnt = score_texts(docs, F.lit(False)).where("doc_id = 1").first()
    assert (unlearnt.n_known, unlearnt.train_tokens, unlearnt.base_score) == (0, 0, 0)
    assert unlearnt.score == pytest.approx(-4 * math.log10(256), rel=1e-6)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_texts_are_predicted_better_than_by_word_counts(spark, sf01):
    folder = f"{os.path.dirname(sf01)}/sf0.1"
    rows = partial_matching.document_log_probabilities(spark, folder).where("held_out")
    score, base = rows.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base
