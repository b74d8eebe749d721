"""Byte-level BPE ids, equal to those of the ``tokenizers`` library.

``TokenCodec`` reads the library's vocabulary file and encodes with ``tiktoken``,
several times as fast. Texts without white-space runs (nearly all prose) need no
look-ahead to be split into words, which saves a quarter more.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY_FILE = "byte_bpe_50k.json"

#: Byte-level pre-tokenisation; the second form equals the first where no two white-space characters meet.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPLIT_PATTERN_SINGLE_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
_SPACE_RUN = re.compile(r"\s\s")
#: The look-ahead over a white-space run takes stack room for each character. Longer runs
#: than this go to the slower library, which needs none.
LONGEST_RUN = 100_000
_LONG_RUN = re.compile(rf"\s{{{LONGEST_RUN}}}")


def vocabulary(path: str | None = None) -> str:
    """Content of the tokenizer file; by default the byte-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCodec:
    """Encodes and decodes texts of one vocabulary."""

    def __init__(self, vocabulary_json: str):
        self.vocabulary_json = vocabulary_json
        spec = json.loads(vocabulary_json)
        symbols = _byte_of_symbol()
        ids = spec["model"]["vocab"]
        ranks = {bytes(symbols[c] for c in token): i for token, i in ids.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        merged = [ids[a + b] for a, b in merges]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("the vocabulary's ids do not follow its merge order")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = tuple(special)
        self.size = max([*ranks.values(), *special.values()]) + 1
        self.any_spaces, self.single_spaces = (
            tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
            for pattern in (SPLIT_PATTERN, SPLIT_PATTERN_SINGLE_SPACES)
        )

    @cached_property
    def library(self) -> Tokenizer:
        """The same vocabulary in the ``tokenizers`` library."""
        tokenizer = Tokenizer.from_str(self.vocabulary_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> list[int]:
        """The ids of the whole text, without added special tokens."""
        if len(text) >= LONGEST_RUN and _LONG_RUN.search(text):
            return self.library.encode(text, add_special_tokens=False).ids
        ranks = self.any_spaces if _SPACE_RUN.search(text) else self.single_spaces
        if any(token in text for token in self.special):
            return ranks.encode(text, allowed_special="all")
        return ranks.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens included."""
        return self.any_spaces.decode(ids)


def packed(ids: list[int]) -> np.ndarray:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.frombuffer(array("I", ids), dtype=np.uint32).astype("<u4", copy=False)


@lru_cache(maxsize=2)
def codec(vocabulary_json: str) -> TokenCodec:
    """One codec per Python worker and vocabulary."""
    return TokenCodec(vocabulary_json)
