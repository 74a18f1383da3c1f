"""Public tokenizer vocabularies, loaded once per worker from files that all workers can read."""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: How the byte-level vocabulary's training text was split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast library's pattern matcher overflows its stack on far longer runs of white space.
LONG_SPACE = re.compile(r"\s{100000}")


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE vocabulary; strings of special tokens inside texts are plain text."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {t["id"] for t in stored["added_tokens"]}
        byte = byte_of_character()
        vocabulary = {i: token for token, i in stored["model"]["vocab"].items()}
        #: The bytes of every token, by id.
        self.tokens = [
            vocabulary.get(i, "").encode() if i in special else bytes(byte[c] for c in vocabulary.get(i, ""))
            for i in range(max(vocabulary) + 1)
        ]
        ranks = {token: i for i, token in enumerate(self.tokens) if i not in special and token}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def steady(self) -> Tokenizer:
        """A slower library that takes white space of any length."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return self.steady.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class Pieces:
    """A SentencePiece vocabulary with byte fallback."""

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        size = self.processor.get_piece_size()
        names = self.processor.id_to_piece(list(range(size)))
        #: The bytes of every token, by id; the mark for a space is one.
        self.tokens = [
            bytes([int(name[3:-1], 16)]) if self.processor.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]

    def encode(self, text: str) -> list[int]:
        return self.processor.encode(text)


@lru_cache(maxsize=2)
def byte_level(path: str) -> ByteLevel:
    return ByteLevel(path)


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)
