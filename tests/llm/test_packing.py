"""Packing against the tokenizer run on whole texts."""

import os

import numpy as np
from tokenizers import Tokenizer

from remitlake.llm.packing import VOCABULARY, pack, write_buckets

TEXTS = ["The cat's  hat, don't... ＡＢＣ ß İstanbul é á\n\t#x1\x1cy z   1234", None, "", " \n ",
         "same text", "same text", "<|endoftext|> in a text", "word " * 9000, "x" * 3000, "de là Ёлка 中文字 \U0001f600\U0001f600!",
         "Y\u030a T\u0308 J\u030c W\u030a composed before they are lower-cased"]


def test_pieces_hold_every_id_once(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, length int")
    rows = pack(docs, max_length=4096).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(TEXTS):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        got = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces])
        assert got.tolist() == expected
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(expected)}
    assert all(r.length & (r.length - 1) == 0 and r.length <= 4096 and r.offset == 0 for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)
    write_buckets(pack(docs), str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets")).count() == len(rows)
    assert pack(docs.limit(0)).count() == 0
