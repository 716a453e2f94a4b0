"""Token ids of a lower-casing word BPE vocabulary, computed quickly.

The vocabulary is a ``tokenizers`` JSON file.  Its merges are handed to
``tiktoken``, which applies them several times faster.  A word's end is part of
its last token there; here a line feed, which no word can hold, stands for it.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_END = b"\n"
SUFFIX = "</w>"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Characters on which both libraries certainly agree; other texts, and those
#: that may hold a special token, go to ``tokenizers`` itself.
OTHER_CHARACTERS = regex.compile(r"[^\t\n\r -~¡-ͯЀ-ԯ‘’“”–—…€]|<\|")


def _bytes_of_symbols() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others as the
    characters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        symbols = _bytes_of_symbols()

        def raw(token: str) -> bytes:
            word = token.removesuffix(SUFFIX)
            return bytes(symbols[c] for c in word) + (WORD_END if word != token else b"")

        singles = [bytes([b]) for b in range(256)]
        merged = [raw("".join(pair)) for pair in model["merges"]]
        in_order = dict.fromkeys([*singles, *(s + WORD_END for s in singles if s != WORD_END), *merged])
        ranks = {token: rank for rank, token in enumerate(in_order)}
        self.ids = np.zeros(len(ranks), np.uint32)
        for token, number in model["vocab"].items():
            if not token.startswith("<|") and raw(token) in ranks:
                self.ids[ranks[raw(token)]] = number
        self.quick = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as ``tokenizers`` gives them without special tokens."""
        if OTHER_CHARACTERS.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        words = WORDS.findall(unicodedata.normalize("NFC", text).lower())
        if not words:
            return np.zeros(0, np.uint32)
        return self.ids[self.quick.encode_ordinary("\n".join(words) + "\n")]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each vocabulary and Python process."""
    return WordTokenizer(path)
