"""Groups against a comparison of all pairs, with common passages and large groups of copies."""

import random
import re

from remitlake.llm import jaccard_join
from remitlake.llm.jaccard_join import link_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def made_up_texts():
    rng = random.Random(11)
    vocabulary = [f"w{i}É" for i in range(400)]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, texts = draw(60), []
    for _ in range(6):
        base = draw(rng.choice([30, 80, 150]))
        for _ in range(rng.choice([3, 70])):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
    texts += [draw(rng.randrange(2, 14)) + passage + draw(rng.randrange(2, 14)) for _ in range(90)]
    texts += [draw(n) for n in range(1, 9) for _ in range(4)]
    texts += [t[:k] for t in texts[:20] for k in (4, 5, 8, 9)]
    texts = [" ".join(t) for t in texts]
    return [*texts, None, "", " \n", "Same Words", "same\twords", "same words", texts[5].upper(), "x " * 40000]


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT", 8)
    texts = dict(enumerate(made_up_texts(), 100))
    docs = spark.createDataFrame([(i, t, "z") for i, t in texts.items()], "doc_id bigint, text string, size string")
    rows = link_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts) and len(rows) == len(texts)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (0, "A b c d e f")], "doc_id bigint, text string")
    rows = sorted(((r.doc_id is None, r.doc_id, r.component_id) for r in link_groups(docs).collect()), key=str)
    assert rows == [(False, 0, 0), (False, 1, 0), (False, 1, 0), (True, None, None)]
    assert link_groups(docs.limit(0)).count() == 0


def test_bitmap_keeps_every_wanted_document(spark):
    from remitlake.llm.jaccard_join import _likely_among
    docs = spark.range(-20_000, 20_000).selectExpr("id as doc_id", "string(id) as text")
    wanted = docs.where("doc_id % 7 = 0").select("doc_id")
    kept = {r["doc_id"] for r in _likely_among(docs, wanted).collect()}
    asked = {r["doc_id"] for r in wanted.collect()}
    assert asked <= kept
    assert len(kept) < len(asked) + 200
