"""Repeated passages go, everything else stays as it was."""

import random

from pyspark.sql import functions as F

from remitlake.llm.line_dedup import drop_repeated_chunks, line_chunks, line_parts, repeated_parts


def lines(rng, n):
    return [f"line {rng.random()} é" for _ in range(n)]


def test_chunks_tile_the_text_and_resist_shifts(spark):
    rng = random.Random(1)
    passage = lines(rng, 40)
    texts = ["\n".join(lines(rng, k) + passage + lines(rng, 5)) for k in range(8)] + ["", "\n", "a", "a\n\n\n\n\nb\n", "x\ny\nz\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", line_chunks(F.col("t")).alias("c")).collect()
    assert all("\n".join(r.c) == r.t for r in rows)
    shared = set.intersection(*(set(r.c) for r in rows[:8]))
    assert sum(c.count("\n") + 1 for c in shared) >= 30 and all("\n" in c for c in shared)


def test_later_copies_are_removed(spark):
    rng = random.Random(2)
    passage = lines(rng, 30)
    own = [lines(rng, 12) for _ in range(40)]
    texts = ["\n".join(o[:6] + passage + o[6:]) for o in own]
    more = [None, "", "one line", "\n\n\n\n", "\n\n\n\n", texts[0], "w\n" * 20000]
    rows = [(i, t, i, "x") for i, t in enumerate(texts + more)]
    docs = spark.createDataFrame(rows + [rows[1], (None, texts[3], 0, "x")], "doc_id bigint, text string, place int, removed string")
    result = drop_repeated_chunks(docs)
    assert result.columns == docs.columns and result.count() == len(rows) + 2
    got = {r.doc_id: r.text for r in result.collect()}
    assert got[None] == texts[3]
    for i in range(40):
        assert all(line in got[i] for line in own[i][:4] + own[i][-4:]) or i == 3
    holding = sum(passage[15] in (t or "") for t in got.values())
    assert holding == 1
    assert got[40] is None and got[41] == "" and got[42] == "one line" and got[43] == got[44] == "\n\n\n\n"
    assert drop_repeated_chunks(docs.limit(0)).count() == 0


def test_short_passages_go_whole_between_any_neighbours(spark):
    rng = random.Random(3)
    passages = [lines(rng, n) for n in (2, 3, 4, 5, 6) for _ in range(12)]
    passages += [[*lines(rng, 1), "", " ", "", *lines(rng, 1)]]
    own = [[lines(rng, 3) for _ in range(4)] for _ in passages]
    texts = ["\n".join(o[0] + p + o[1]) for o, p in zip(own, passages)]
    texts += ["\n".join(o[2] + p + o[3]) for o, p in zip(own, passages)]
    texts += ["again\n" * 9 + "end", "own\n\n\n\nwords", "other\n\n\n\nlines"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in drop_repeated_chunks(docs).collect()}
    n = len(passages)
    for i, o in enumerate(own):
        assert got[i] == texts[i] and got[n + i] == "\n".join(o[2] + o[3])
    assert got[2 * n] == "again\nagain\nend" and [got[2 * n + 1], got[2 * n + 2]] == texts[-2:]


def test_removes_what_a_search_of_all_pairs_of_lines_finds(spark):
    rng = random.Random(4)
    shared = lines(rng, 60)
    texts = []
    for _ in range(80):
        text = []
        for _ in range(rng.randrange(1, 5)):
            start = rng.randrange(60)
            text += lines(rng, rng.randrange(3)) + shared[start:start + rng.randrange(1, 25)]
        texts.append(text + text[-1:] * rng.randrange(4))
    first, expected = {}, []
    for i, text in enumerate(texts):
        gone = set()
        for k, pair in enumerate(zip(text, text[1:])):
            doc, place = first.setdefault(pair, (i, k))
            if doc != i or k >= place + 2:
                gone |= {k, k + 1}
        expected.append("\n".join(line for k, line in enumerate(text) if k not in gone))
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    assert [r.text for r in drop_repeated_chunks(docs).orderBy("doc_id").collect()] == expected


def test_pairs_are_looked_up_only_outside_repeated_chunks(spark):
    rng = random.Random(5)
    passage = lines(rng, 40)
    docs = spark.createDataFrame([(i, "\n".join(lines(rng, 4) + passage + lines(rng, 4))) for i in range(3)], "doc int, text string")
    found = repeated_parts(docs.select("doc", F.inline(line_parts(F.col("text"))))).collect()
    for doc in (1, 2):
        places = [set(range(r.place, r.place + r.size)) for r in found if r.doc == doc]
        chunks, pairs = [p for p in places if len(p) > 2], [p for p in places if len(p) == 2]
        assert len(set().union(*chunks)) > len(passage) / 2
        assert not any(pair <= chunk for pair in pairs for chunk in chunks)
        assert set().union(*places) == set(range(4, 44))
