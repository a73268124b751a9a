"""Fingerprints and neighbours against plain Python."""

import hashlib
import random

from remitlake.llm import fingerprints
from remitlake.llm.fingerprints import containment, fingerprint_edits, with_sketch


def likeness(a, b):
    """The share of the smaller fingerprint found in the other, from their hexadecimal digits."""
    a, b = ({text[i:i + 16] for i in range(0, len(text), 16)} for text in (a, b))
    return len(a & b) / min(len(a), len(b)) if a and b else float(a == b)


def test_edits_and_likeness(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RUN", 7)
    rng = random.Random(2)
    texts = {i * i - 50: " ".join(rng.choice(["é", "sea", "\U0001f600x", "net", "tide", "oar"]) for _ in range(rng.randrange(60, 400)))
             for i in range(120)}
    keys = sorted(texts)
    texts[keys[3]], texts[keys[4]], texts[keys[5]], texts[keys[6]] = None, "", "two words", " \n "
    texts[keys[8]] = texts[keys[7]]
    texts[keys[9]] = "long " * 30000
    docs = spark.createDataFrame([(k, t, "s") for k, t in texts.items()], "doc_id bigint, text string, sketch string")
    rows = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    assert sorted(rows) == keys
    for k, following in zip(keys, keys[1:] + keys[:1]):
        text, other, r = texts[k] or "", texts[following] or "", rows[k]
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.near_edited == likeness(r.fingerprint, r.edited_fingerprint)
        assert r.near_next == likeness(r.fingerprint, rows[following].fingerprint)
    assert rows[keys[7]].fingerprint == rows[keys[8]].fingerprint and rows[keys[7]].near_next == 1
    assert rows[keys[3]].fingerprint == rows[keys[4]].fingerprint == rows[keys[6]].fingerprint == ""
    wide = [rows[k] for k in keys[10:]]
    assert sum(r.near_edited > r.near_next for r in wide) > 0.95 * len(wide)
    assert fingerprint_edits(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (None, "c d"), (1, "e f"), (1, "e f")], "doc_id bigint, text string")
    assert fingerprint_edits(odd).count() == 4


def test_containment_of_unequal_texts(spark):
    rng = random.Random(5)
    long = [str(rng.random()) for _ in range(20000)]
    part = long[5000:5800] + [str(rng.random()) for _ in range(800)]
    rows = spark.createDataFrame([(" ".join(long), " ".join(part))], "a string, b string")
    rows = with_sketch(with_sketch(rows, "a", "x"), "b", "y")
    assert abs(rows.select(containment(rows.x, rows.y)).first()[0] - 0.5) < 0.12
