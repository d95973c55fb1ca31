"""Find numbers that several senders hold, by exchanging them compressed.

A sender's sorted distinct numbers go, Golomb-Rice coded, to the owners of their ranges.
An owner answers each sender with a bitmap of the numbers that another sender sent too.
However often a number occurs, an owner gets it once per sender.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Numbers that one owner compares.
OWNED = 4_000_000

SENT = "owner long, sender long, coded binary"
MARKED = "sender long, owner long, size long, bitmap binary"


def golomb_encode(values: np.ndarray) -> bytes:
    """Code sorted distinct 64-bit numbers: their gaps as a unary quotient and a fixed-width remainder."""
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(values[-1]) // len(values)).bit_length()
    width = max(1, width - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(width, dtype=np.uint64)
    rests = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    head = np.array([len(values), width, len(unary)], np.uint64).tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rests).tobytes()


def golomb_decode(data: bytes) -> np.ndarray:
    """The numbers that ``golomb_encode`` coded."""
    if not data:
        return np.zeros(0, np.uint64)
    count, width, length = (int(x) for x in np.frombuffer(data, np.uint64, 3))
    body = np.frombuffer(data, np.uint8, offset=24)
    split = (length + 7) // 8
    ends = np.flatnonzero(np.unpackbits(body[:split], count=length))
    quotients = (np.diff(ends, prepend=-1) - 1).astype(np.uint64)
    rests = np.unpackbits(body[split:], count=count * width).reshape(count, width)
    gaps = quotients << np.uint64(width)
    for bit in range(width):
        gaps |= rests[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def owner_bits(numbers: int) -> int:
    """How many leading bits name the owner, if there are so many numbers in all."""
    return max(0, math.ceil(math.log2(max(1, numbers / OWNED))))


def send(sender: int, numbers: np.ndarray, bits: int, width: int = 64) -> pa.Table:
    """Rows of ``SENT`` for the sorted distinct ``numbers`` of ``width`` bits that a sender holds."""
    low = np.uint64(width - bits)
    owners = numbers >> low if bits else np.zeros(len(numbers), np.uint64)
    ids, starts = np.unique(owners, return_index=True)
    parts = np.split(numbers - (owners << low if bits else owners), starts[1:]) if len(ids) else []
    return pa.table(
        {
            "owner": pa.array(ids.astype(np.int64)),
            "sender": pa.array([sender] * len(ids), pa.int64()),
            "coded": pa.array([golomb_encode(part) for part in parts], pa.binary()),
        }
    )


def _mark(table: pa.Table) -> pa.Table:
    sent = [golomb_decode(x) for x in table.column("coded").to_pylist()]
    numbers, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = numbers[counts > 1]
    marks = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in sent]
    sizes = pa.array([len(x) for x in sent], pa.int64())
    columns = [table.column("sender"), table.column("owner"), sizes, pa.array(marks, pa.binary())]
    return pa.table(columns, ["sender", "owner", "size", "bitmap"])


def mark_shared(sent: DataFrame) -> DataFrame:
    """The owners' answers, rows of ``MARKED``, to rows of ``SENT``."""
    return sent.groupBy("owner").applyInArrow(_mark, MARKED)


def shared_with_others(marked: pa.Table) -> np.ndarray:
    """Whether another sender holds each of a sender's sorted distinct numbers, from the answers it got."""
    rows = sorted(zip(*(marked.column(c).to_pylist() for c in ("owner", "size", "bitmap")), strict=True))
    bits = [np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size) for _, size, bitmap in rows]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)
