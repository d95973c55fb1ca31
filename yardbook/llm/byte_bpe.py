"""Byte-level BPE tokenizers from their JSON definition, loaded once in each Python process.

``tiktoken`` gives the same ids as the ``tokenizers`` library, several times faster and
without a Python object for each.
"""

from __future__ import annotations

import json
from functools import lru_cache

# How the tokenizers of this kind part a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a vocabulary stands for: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def entries(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of a vocabulary: of byte strings, and of special tokens."""
    parsed, letters = json.loads(definition), byte_letters()
    before = parsed["pre_tokenizer"] or {}
    if parsed["model"]["type"] != "BPE" or (before.get("type"), before.get("add_prefix_space")) != ("ByteLevel", False):
        raise ValueError("not a byte-level BPE tokenizer")
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    vocabulary = parsed["model"]["vocab"].items()
    return {bytes(letters[x] for x in entry): i for entry, i in vocabulary if entry not in special}, special


@lru_cache(maxsize=2)
def byte_tokenizer(definition: str):
    """The tokenizer that a JSON definition describes; ids rise in the order of merges."""
    import tiktoken

    ranks, special = entries(definition)
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
