"""Byte-pair token ids of texts, with one encoding per distinct word."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"


class WordCache(dict):
    """Ids of a space and a word as bytes, encoded when first asked for."""

    LIMIT = 400_000

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        ids = np.array(self.encode(" " + word), np.uint16).tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids


class Tokenizer:
    """Byte-level BPE with fewer than 65,536 ids, from a rank file in
    ``folder``.  Special tokens in a text are ordinary text."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.words = WordCache(self.encode)

    def ids(self, text: str) -> bytes:
        """The text's ids, two little-endian bytes each.

        A space before a character that isn't white space always starts a new
        piece for the tokenizer, so such texts are encoded word by word.
        """
        first, *rest = text.split(" ")
        if not text or "" in rest or any(word[0].isspace() for word in rest):
            return np.array(self.encode(text), np.uint16).tobytes()
        return np.array(self.encode(first), np.uint16).tobytes() + b"".join(map(self.words.__getitem__, rest))
