"""Byte-pair encoders read from tokenizer files."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


@lru_cache(maxsize=2)
def read_encoder(path: str) -> tuple[tiktoken.Encoding, dict[bytes, int], dict[str, int]]:
    """Encoder, token ranks and special tokens of a byte-level BPE in JSON form.

    Its ids are those of the tokenizers library: the vocabulary must number its
    tokens in merge order, which is checked.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    vocab = spec["model"]["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or merged != sorted(merged):
        raise ValueError(f"{path} is not a plain byte-level BPE with ids in merge order")
    ranks = {bytes(letters[c] for c in token): rank for token, rank in vocab.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), ranks, special


class ByteEncoder:
    """Ids of any text under a byte-level BPE in JSON form.

    tiktoken is the faster of two libraries that give the same ids, but refuses
    texts with a million spaces in a row; these go to the other one.
    """

    def __init__(self, path: str):
        self.path = path
        self.fast, self.ranks, self.special = read_encoder(path)
        self.sizes = np.zeros(max([*self.ranks.values(), *self.special.values()]) + 1, np.int64)
        for token, rank in self.ranks.items():
            self.sizes[rank] = len(token)

    @cached_property
    def slow(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """Ids of a text; ``special`` tells whether special tokens inside it count
        as such or are plain text."""
        try:
            if special:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            return self.fast.encode_to_numpy(text, allowed_special=set(), disallowed_special=())
        except ValueError:
            self.slow.encode_special_tokens = not special
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
