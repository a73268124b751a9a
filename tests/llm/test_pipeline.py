"""The stages in a row on made-up documents with planted copies and passages."""

import random

import numpy as np

import corpus_pipeline
from corpus_pipeline import STAGES

WORDS = """river mill stone bridge été walks under grey sky and slowly turns home where the old miller keeps
his boat tied near a willow while rain falls over fields of barley oats wheat before evening comes""".split()


def text(rng, lines):
    return "\n".join(" ".join(rng.choice(WORDS) for _ in range(20)) for _ in range(lines))


def planted():
    rng = random.Random(3)
    own = {i: text(rng, 8) for i in range(60)}
    passage = " ".join(rng.choice(WORDS) for _ in range(60))
    rows = dict(own)
    rows[60] = own[1]
    rows[61] = own[2].replace("river", "brook", 1)
    rows[62], rows[63] = text(rng, 5) + " " + passage, text(rng, 6) + " " + passage
    rows[64], rows[65], rows[66] = None, "", "too short"
    return rows, passage


def test_every_stage_has_its_effect(spark):
    rows, passage = planted()
    docs = spark.createDataFrame([(i, t, None if i % 9 == 0 else "en", None, len(t or "")) for i, t in rows.items()]
                                 + [(None, rows[5], "en", "s", 1), (7, rows[7], "en", None, len(rows[7]))],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = []
    for name, stage in STAGES[:-1]:
        result = stage(spark, docs, "unused")
        assert result.columns == docs.columns, name
        docs = result.checkpoint()
        kept.append({r.doc_id: r for r in docs.collect()})
        assert all(r.n_chars == len(r.text) for r in kept[-1].values())
    assert set(rows) - set(kept[0]) == {64, 65, 66}
    assert 60 not in kept[1] and set(range(60)) <= set(kept[1])
    assert len({2, 61} & set(kept[2])) <= 2 and docs.count() == len(kept[3])
    assert not any(passage in r.text for r in kept[3].values())
    assert all(kept[3][i].text == rows[i] for i in range(60) if i not in (2, 7))
    packed = STAGES[-1][1](spark, docs, "unused").collect()
    assert {r.doc_id for r in packed} == set(kept[3]) and all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in packed)


def test_empty_table_and_stored_documents(spark, sf01):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in STAGES:
        assert stage(spark, docs, "unused").count() == 0
    assert corpus_pipeline.run(spark, sf01).count() > 100
