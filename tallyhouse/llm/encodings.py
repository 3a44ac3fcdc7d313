"""Token ids of stored vocabularies, for use inside tasks.

The vocabulary files are read where a job is planned and travel to the executors with its functions, so that
executors need no copy of them.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tallyhouse.llm.token_counts import PIECE, byte_alphabet

# The fast splitter runs out of stack on longer runs of white space; the vocabulary's own library does not.
LONG_WHITE = re.compile(r"\s{10000}")


class ByteEncoding:
    """A byte-level byte-pair encoding in the JSON form of ``tokenizers``.

    With ``special``, special tokens spelled out in a text get their own ids; otherwise they are plain text.
    """

    def __init__(self, stored: bytes, special: bool):
        parts = json.loads(stored)
        names = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        back = {c: b for b, c in byte_alphabet().items()}
        ranks = {bytes(map(back.__getitem__, t)): i for t, i in parts["model"]["vocab"].items() if t not in names}
        self.fast = tiktoken.Encoding("stored", pat_str=PIECE, mergeable_ranks=ranks, special_tokens=names)
        self.library = Tokenizer.from_buffer(stored)
        self.library.encode_special_tokens = not special
        self.allowed = {"allowed_special": "all"} if special else {"disallowed_special": ()}
        self.texts = [b""] * (max(*ranks.values(), *names.values()) + 1)
        for text, i in [*ranks.items(), *((n.encode(), i) for n, i in names.items())]:
            self.texts[i] = text
        self.lengths = np.array(list(map(len, self.texts)))

    def ids(self, text: str) -> np.ndarray:
        if LONG_WHITE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, **self.allowed)


class PieceEncoding:
    """A ``sentencepiece`` model; it puts a space before every text."""

    def __init__(self, stored: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=stored)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.texts = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = np.array(list(map(len, self.texts)))

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x, np.uint32) for x in self.model.encode(texts, num_threads=1)]


# Python workers outlive tasks, so each builds an encoding once.
@functools.lru_cache(4)
def byte_encoding(stored: bytes, special: bool) -> ByteEncoding:
    return ByteEncoding(stored, special)


@functools.lru_cache(4)
def piece_encoding(stored: bytes) -> PieceEncoding:
    return PieceEncoding(stored)


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()
