"""Removed bytes against a table of all 200-byte strings."""

import random
from collections import Counter

import numpy as np
import pytest

from remitlake.llm import substring_dedup
from remitlake.llm.substring_dedup import LENGTH, remove_repeated
from remitlake.llm.suffix_arrays import common_prefixes, suffix_array


def expected(texts):
    data = {i: (t or "").encode() for i, t in texts}
    times = Counter(d[k:k + LENGTH] for d in data.values() for k in range(len(d) - LENGTH + 1))
    result = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - LENGTH + 1):
            if times[d[k:k + LENGTH]] > 1:
                gone[k:k + LENGTH] = True
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-1]])[:-1]).sum())
        result[i] = (len(d), int(gone.sum()), spans, bytes(b for b, g in zip(d, gone) if not g))
    return result


@pytest.mark.parametrize("shard", [20_000, 3])
def test_every_repeated_string_goes(spark, monkeypatch, shard):
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", shard)
    rng = random.Random(8)
    draw = lambda n: "".join(rng.choice("abcdefgh é\n\x00") for _ in range(n))
    shared = [draw(n) for n in (150, 199, 210, 400, 1500)]
    texts = [draw(rng.randrange(300)) + rng.choice(shared) + draw(rng.randrange(300)) for _ in range(60)]
    texts += [texts[0], texts[1], texts[2][:500], shared[4][100:900] + shared[3][50:], shared[3] * 3]
    texts += [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "d" * 1000, "ef" * 400, shared[2][:200]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id bigint, text string, low int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated(docs).collect()}
    assert got == expected(rows)


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text[:150])], "doc_id bigint, text string")
    rows = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated(docs).collect())
    assert rows == [(0, 0), (1, len(text)), (1, len(text)), (2, 0)]
    assert remove_repeated(docs.limit(0)).count() == 0


def test_suffixes_are_in_order():
    rng = random.Random(9)
    strings = [bytes(rng.choice(b"ab\x00") for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    data = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array(list(map(len, strings)))
    ends = np.cumsum(lengths)
    end_at = np.repeat(ends, lengths)
    order, rank = suffix_array(data, end_at)
    suffixes = [bytes(data[i:end_at[i]]) for i in range(len(data))]
    assert order.tolist() == sorted(range(len(data)), key=lambda i: (suffixes[i], i))
    shared = common_prefixes(data, ends - lengths, lengths, end_at, order, rank, 1000)
    for i in range(len(data)):
        a, b = suffixes[i], suffixes[order[rank[i] - 1]] if rank[i] else b""
        assert shared[i] == next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))
