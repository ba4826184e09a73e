"""Ids of a byte-level BPE tokenizer for whole texts.

The vocabulary comes from a tokenizer's JSON definition. Encoding runs in
tiktoken, which gives the same ids several times faster. Only texts that hold
the name of a special token, and vocabularies whose merges are not in the order
of their ids, need the original tokenizer.
"""

from __future__ import annotations

import json

import numpy as np

# How byte-level BPE splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[int, "ByteEncoder"] = {}


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if it is visible, else the next after 255."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


class ByteEncoder:
    """Encodes one text at a time, without special tokens at its ends."""

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.specials = [token["content"] for token in parts["added_tokens"]]
        alphabet, vocabulary = byte_alphabet(), parts["model"]["vocab"]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in parts["model"]["merges"]]
        merged = [vocabulary[a + b] for a, b in merges]
        before = parts["pre_tokenizer"]
        self.fast = None
        if (merged == sorted(merged) and parts["normalizer"] is None and before["type"] == "ByteLevel"
                and before["use_regex"] and not before["add_prefix_space"]):
            ranks = {bytes(alphabet[char] for char in token): number for token, number in vocabulary.items()
                     if token not in self.specials}
            self.fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if self.fast is None or any(special in text for special in self.specials):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


def encoder(definition: str) -> ByteEncoder:
    """This process's encoder for a tokenizer definition."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = ByteEncoder(definition)
    return _encoders[key]
