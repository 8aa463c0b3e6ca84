"""Token ids of a byte-level BPE vocabulary, kept in a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE cuts a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _bytes_of_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TextEncoder:
    """Ids as ``tokenizers`` gives them with ``add_special_tokens=False``.

    Where the file is a plain byte-level BPE whose ids follow the order of its
    merges, ``tiktoken`` computes the same ids several times faster.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # One of the two is loaded, as every Python worker keeps its own.
        self.fast = self._fast_encoding(spec) if self._is_plain(spec) else None
        self.tokenizer = None if self.fast else Tokenizer.from_file(path)

    @staticmethod
    def _is_plain(spec: dict) -> bool:
        splitter, model = spec["pre_tokenizer"] or {}, spec["model"]
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or spec["normalizer"]:
            return False
        if splitter["add_prefix_space"] or not splitter["use_regex"] or model["ignore_merges"] or model["dropout"]:
            return False
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in spec["added_tokens"]):
            return False
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        ids = [model["vocab"][left + right] for left, right in pairs]
        return ids == sorted(ids)

    @staticmethod
    def _fast_encoding(spec: dict) -> tiktoken.Encoding:
        letters = _bytes_of_letters()
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {
            bytes(letters[letter] for letter in token): number
            for token, number in spec["model"]["vocab"].items()
            if token not in special
        }
        return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        """Ids of ``text`` as unsigned, little-endian 32-bit numbers."""
        if self.fast is None:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.fast.encode(text, allowed_special="all"), dtype="<u4")


@cache
def encoder(path: str) -> TextEncoder:
    """The encoder of ``path``, loaded once in each Python process."""
    return TextEncoder(path)
