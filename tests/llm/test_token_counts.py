"""Section token counts against the spans of single tokens."""

import pytest
import tiktoken

from remitlake.llm.byte_tokens import SPLIT_PATTERN, load_ranks
from remitlake.llm.token_counts import count_section_tokens, join_fields

TEXTS = ["one line\nand  \n\n  another é\U0001f600\nlast", None, "", "\n", "a\n", "\n\nb", "same\nrow", "same\nrow", "x y\n" * 5000]


@pytest.mark.parametrize("rule", ["first", "last"])
def test_counts_follow_token_spans(spark, rule):
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, section string")
    got = {}
    for r in count_section_tokens(docs, rule).orderBy("doc_id", "section").collect():
        got.setdefault(r.doc_id, []).append((r.section, r.start_char, r.n_chars, r.n_tokens))
    ranks = load_ranks()
    encoding = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, text in enumerate(TEXTS):
        text = text or ""
        lines = text.splitlines(keepends=True) or [""]
        owner = [k for k, line in enumerate(lines) for _ in line.encode()]
        counts, at = [0] * len(lines), 0
        for token in encoding.encode_ordinary(text):
            size = len(encoding.decode_single_token_bytes(token))
            counts[owner[at if rule == "first" else at + size - 1]] += 1
            at += size
        starts = [sum(map(len, lines[:k])) for k in range(len(lines))] if len(lines) < 50 else [4 * k for k in range(len(lines))]
        assert got[i] == [(k, starts[k], len(lines[k]), counts[k]) for k in range(len(lines))]


def test_fields_become_sections(spark):
    pages = spark.createDataFrame([(1, "a\nb", None, "c")], "doc_id bigint, title string, note string, body string")
    rows = count_section_tokens(join_fields(pages, ["title", "note", "body"])).orderBy("section").collect()
    assert [(r.section, r.n_chars) for r in rows] == [(0, 4), (1, 1), (2, 1)]
    assert count_section_tokens(pages.limit(0).withColumnRenamed("body", "text")).count() == 0
