"""Hashes of words and word sequences, computed for many texts at once.

Words are runs of characters other than ASCII white space, unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# UTF-8 bytes of text hashed in one go; a longer text is one batch of its own.
BATCH_BYTES = 1 << 19

_RANDOM = np.random.default_rng(20)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _each(texts: list[str | None] | pa.Array | pa.ChunkedArray) -> Iterator[str | None]:
    """The texts of a list or column one by one; few of a column's are Python strings at a time."""
    for start in range(0, len(texts), 64):
        part = texts[start : start + 64]
        yield from part if isinstance(part, list) else part.to_pylist()


def batches(texts: list[str | None] | pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a list or column of texts into runs of about ``BATCH_BYTES``, with the place of each run's first text."""
    start, size, run = 0, 0, []
    for at, text in enumerate(_each(texts)):
        data = (text or "").encode("utf-8", "replace")
        if run and size + len(data) > BATCH_BYTES:
            yield start, run
            start, size, run = at, 0, []
        run.append(data)
        size += len(data)
    if run:
        yield start, run


def slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cut a column of texts (no nulls) into runs of about ``size`` UTF-8 bytes; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + size
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each of ``starts`` on, as many as ``lengths`` says."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


# A byte that UTF-8 never uses, between the parts of a text.
BETWEEN = b"\xff"


def distinct_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct parts of binary texts that have ``BETWEEN`` between their parts.

    Returns the parts as strings, the numbers of all texts' parts in turn, and where each
    text's numbers start and end.
    """
    lists = pc.split_pattern(texts.cast(pa.large_binary()), BETWEEN)
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary.cast(pa.large_string()), coded.indices.to_numpy(), lists.offsets.to_numpy()


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a batch; text ``i`` has the hashes from ``bounds[i]`` to ``bounds[i + 1]``."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    length = 1 << max(20, (len(data)).bit_length())
    powers, inverse = _powers(length)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(_BYTES[data] * powers[: len(data)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends - 1] - before) * inverse[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, text_ends)])


def sequence_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hash ``length`` words from each of ``starts``, as far as the text's end in ``ends``."""
    total = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    for place in range(length):
        at = starts + place
        total += np.where(at < ends, padded[at], np.uint64(0)) * _PLACES[place]
    return mix(total)
