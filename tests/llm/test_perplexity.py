"""Quality rules against plain counting, and the model as a probability distribution."""

import random
import re
from collections import Counter

import numpy as np

from remitlake.llm.perplexity import add_counts, count_grams, document_quality, in_parts, judge, probabilities

WORDS = "the old river runs past a quiet mill where two men mend nets and talk of rain".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def expected(text):
    word = r"[^\x20\x09-\x0D]+"
    words = re.findall(word, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word, line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_and_verdicts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a b c a b c", "x\nx\n\nx \nx", "é #1 \x1c\xa0 <b>|&*\x0b$%\n" * 3, sentence(rng, 20000)]
    # made-up noise that no language produces
    texts += ["".join(rng.choice("qxzjkvw  0123456789;=+") for _ in range(900))]
    texts += [sentence(rng, 120) for _ in range(150)]
    rows = [(i, t, None if i == 12 else "en", 1.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[20]], "doc_id bigint, text string, lang string, surprise double")
    result = judge(docs).collect()
    assert len(result) == len(rows) + 1
    for r in result:
        assert expected(texts[r.doc_id]) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        if r.doc_id >= 8:
            assert r.kept == (not r.base_failed)
    noise = next(r for r in result if r.doc_id == 7)
    assert not noise.base_failed and not noise.kept and noise.surprise > noise.upper
    assert judge(docs.limit(0)).count() == 0


def test_probabilities_after_a_context_add_up(spark):
    docs = spark.createDataFrame([(i, "en", sentence(random.Random(i), 200)) for i in range(20)], "doc_id int, lang string, text string")
    counts = add_counts(count_grams(in_parts(docs)))
    contexts = [int.from_bytes(c, "big") << 8 for c in (b"the ", b" riv", b"zzzz", b"\n\n\n\n")]
    asked = spark.createDataFrame([(c + i, 0) for c in contexts for i in range(256)], "gram bigint, count bigint")
    found = {r.gram: r.probability for r in probabilities(counts.union(asked)).collect()}
    for c in contexts:
        assert abs(sum(found[c + i] for i in range(256)) - 1) < 1e-3


def test_every_sequence_counts_however_many_there_are(spark):
    # made-up text: 3 million random letters with 2.6 million different sequences, in two copies
    text = np.random.default_rng(1).integers(97, 123, 3_000_000, np.uint8).tobytes().decode()
    docs = spark.createDataFrame([(1, "en", text), (2, "en", text)], "doc_id int, lang string, text string")
    assert all(r.surprise < 2.5 for r in judge(docs).collect())


def test_bands_reject_bad_documents_and_few_good_ones(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality").distinct()
    rows = document_quality(spark, sf01).where("not base_failed").join(labels, "doc_id").collect()
    bad, good = ([r.kept for r in rows if r.quality == q] for q in (0, 1))
    assert len(bad) > 10 and bad.count(False) > 0.5 * len(bad)
    assert len(good) > 100 and good.count(False) < 0.05 * len(good)
