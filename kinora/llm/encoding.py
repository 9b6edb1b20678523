"""Encoding whole texts with a byte-level tokenizer, at the speed of a dictionary lookup."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Spark runs a task for each core already.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Different chunks whose ids a task remembers, at most.
REMEMBERED = 600_000


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition; ``path`` defaults to a file in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def id_bits(definition: str, *more_ids: int) -> int:
    """Bits that hold every id of the tokenizer, and ``more_ids``."""
    return max(Tokenizer.from_str(definition).get_vocab_size() - 1, *more_ids, 1).bit_length()


class Encoder:
    """Encodes texts without special tokens; null counts as an empty text.

    Byte-level tokenizers never join across a space between two other characters that are no white
    space. Texts are cut there, and the ids of a chunk, which is a word with the space before it, are
    remembered. Punctuation behind a word is cut off too, because it starts a token of its own.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._opens = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        for token, number in self._tokenizer.get_vocab().items():
            self._opens[number] = token.startswith("\u0120")
        self._known: dict[str, bytes] = {}
        self._endings = {end: self._plain(end) for end in (".", ",")}

    def _plain(self, text: str) -> bytes:
        ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, dtype=np.uint32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, dtype=np.uint32)
        first, *chunks = text.split(" ")
        ids = list(map(self._known.get, chunks))
        if None in ids:
            new = {chunk for chunk, known in zip(chunks, ids) if known is None}
            if not all(map(_is_plain, new)):
                return np.frombuffer(self._plain(text), dtype=np.uint32)
            own = self._encode_chunks(new)
            ids = [own[chunk] if known is None else known for chunk, known in zip(chunks, ids)]
            if len(self._known) < REMEMBERED:
                self._known.update(own)
        if not _is_plain(first):
            return np.frombuffer(self._plain(text), dtype=np.uint32)
        return np.frombuffer(self._plain(first) + b"".join(ids), dtype=np.uint32)

    def _encode_chunks(self, chunks: set[str]) -> dict[str, bytes]:
        known, endings = self._known, self._endings
        words = {c[:-1] if c[-1] in endings and c[-2:-1].isalpha() else c for c in chunks}
        own = {word: known[word] for word in words if word in known}
        words = [word for word in words if word not in own]
        if words:
            ids = np.frombuffer(self._plain(" " + " ".join(words)), dtype=np.uint32)
            cuts = (np.flatnonzero(self._opens[ids]) * 4).tolist() + [4 * len(ids)]
            ids = ids.tobytes()
            own.update((word, ids[a:b]) for word, a, b in zip(words, cuts, cuts[1:]))
        own.update([(c, own[c[:-1]] + endings[c[-1]]) for c in chunks if c not in own])
        return own


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later tasks find chunks remembered."""
    return Encoder(definition)


def _is_plain(chunk: str) -> bool:
    """Whether the spaces around a chunk are single ones between characters that are no white space."""
    return bool(chunk) and not chunk[0].isspace() and not chunk[-1].isspace() and "<|" not in chunk
