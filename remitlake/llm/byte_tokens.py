"""Rank files of byte-level tokenizers and the encoding built from them."""

from __future__ import annotations

import base64
import os

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How these vocabularies split a text before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def load_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ranks; the folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
