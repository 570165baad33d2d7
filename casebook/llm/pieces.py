"""Byte-level tokens of a text by way of its distinct pieces.

A byte-level tokenizer first splits a text into pieces (words with their
leading space, numbers, punctuation, white space) and then merges the bytes of
each piece on its own.  Equal pieces always get equal ids, so each task
encodes a distinct piece once and looks its ids up afterwards.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# The split pattern of byte-level vocabularies.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pieces, found faster: words are tried first, which start with no apostrophe.
WORDS_FIRST = r""" ?\p{L}++| ?\p{N}++|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""

#: Distinct pieces that one worker process remembers before it starts afresh.
REMEMBERED = 800_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class PieceIds(dict):
    """Ids of each piece as little-endian unsigned 32-bit integers, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.letters = {b: letter for b, letter in enumerate(byte_letters())}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        letters = piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
        ids = np.array([token.id for token in self.model.tokenize(letters)], dtype="<u4").tobytes()
        self[piece] = ids
        return ids


class ByteLevelTokenizer:
    """The tokenizer of a ``.json`` file, exact for byte-level models without a normalizer.

    Strings of special tokens inside a text become those tokens, as the
    tokenizers library does by default; none are added around it.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        split = config.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or config.get("normalizer"):
            raise ValueError(f"not a plain byte-level tokenizer: {path}")
        self.ids = PieceIds(Tokenizer.from_file(path))
        self.vocabulary = max(config["model"]["vocab"].values()) + 1
        self.special = {}
        for token in config.get("added_tokens", []):
            if token["lstrip"] or token["rstrip"] or token["single_word"]:
                raise ValueError(f"added token takes in its surroundings: {token['content']}")
            self.special[token["content"]] = np.array([token["id"]], dtype="<u4").tobytes()
            self.vocabulary = max(self.vocabulary, token["id"] + 1)
        strings = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, strings)) + ")") if strings else None
        self.pieces = regex.compile(WORDS_FIRST).findall

    def parts(self, text: str) -> list[tuple[str, bool]]:
        """``text`` cut at special tokens, each part with whether it is one."""
        if self.special_pattern is None or not any(string in text for string in self.special):
            return [(text, False)]
        return [(part, i % 2 == 1) for i, part in enumerate(self.special_pattern.split(text))]

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        ids = self.ids
        return b"".join(
            self.special[part] if special else b"".join(map(ids.__getitem__, self.pieces(part)))
            for part, special in self.parts(text)
        )


@lru_cache(maxsize=2)
def byte_level_tokenizer(path: str) -> ByteLevelTokenizer:
    """The tokenizer of ``path``, loaded once in each worker process."""
    return ByteLevelTokenizer(path)


def default_path(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
