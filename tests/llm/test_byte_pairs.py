"""Encoding by query against the tokenizer library, and an exact round trip."""

import hashlib
import random

import tiktoken

from remitlake.llm.byte_pairs import decode, encode
from remitlake.llm.byte_tokens import SPLIT_PATTERN, load_ranks

TEXTS = [None, "", " ", "Don't  stop\n\n here's 123 456x\t\t", "ÀÉ îñ 中文字符 \U0001f600\U0001f468‍\U0001f469 Ёж", "a\x1cb \x1f\x85\xa0   ​\x00", "same", "same",
         "z" * 5000 + " end", "x y " * 30000, "<|endoftext|>", "aaaa" * 50 + "!!" * 77]


def test_same_ids_as_the_library(spark):
    rng = random.Random(6)
    alphabet = "aeé ß'\n\t.,1٣２ıİ中́　­﻿\x0b\x1d"
    texts = TEXTS + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id bigint, text string, ids array<int>")
    library = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(), special_tokens={})
    encoded = encode(docs)
    for r in encoded.collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or ""), repr(texts[r.doc_id])
    for r in decode(encoded).collect():
        text = texts[r.doc_id] or ""
        assert bytes(r.decoded) == text.encode()
        ids = library.encode_ordinary(text)
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert decode(encode(docs.limit(0))).count() == 0
