"""Pack tokenised documents into sequences of a fixed length, as few as possible.

How pieces fit together depends on their lengths only, so the packing is planned on the
number of pieces of each length, however many documents there are.  Pieces of over a
third of a sequence are matched greedily, two to a sequence at most; shorter ones then go
where they leave the smallest gap.  Each piece finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.llm.byte_bpe import byte_tokenizer
from yardbook.llm.tables import read_corpus
from yardbook.llm.words import slices
from yardbook.workspace import cut_lineage, run_dir

CAPACITY = 1024
END_OF_TEXT = 2
TOKENIZER = "byte_bpe_50k.json"
# UTF-8 bytes of text tokenised before its pieces are passed on.
SLICE_BYTES = 1 << 20


class Run(NamedTuple):
    """Pieces of one length, by rank, and where they go: ``per_bin`` in a row into each sequence from ``bin`` on."""

    length: int
    first_rank: int
    pieces: int
    per_bin: int
    bin: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Place ``counts[length]`` pieces of each length from 1 to ``capacity``.

    The plan has a few runs per length, whatever the counts are.
    """
    left = {length: n for length, n in counts.items() if n}
    ranks: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> sequences that have it: first and how many
    runs: list[Run] = []
    bins = 0

    def place(length: int, pieces: int, per_bin: int, first: int, gap: int) -> None:
        runs.append(Run(length, ranks[length], pieces, per_bin, first, capacity - gap))
        ranks[length] += pieces
        left[length] -= pieces

    for length in sorted((x for x in left if 3 * x > capacity), reverse=True):
        while left[length]:
            room = capacity - length
            partner = next((x for x in range(min(room, length), capacity // 3, -1) if left.get(x)), None)
            if partner == length:
                matched = left[length] // 2
                if matched:
                    place(length, 2 * matched, 2, bins, capacity)
                    gaps[room - length].append((bins, matched))
                    bins += matched
                    continue
                partner = next((x for x in range(length - 1, capacity // 3, -1) if left.get(x)), None)
            matched = min(left[length], left[partner]) if partner else left[length]
            place(length, matched, 1, bins, capacity)
            if partner:
                place(partner, matched, 1, bins, room)
            gaps[room - (partner or 0)].append((bins, matched))
            bins += matched

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            gap = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            if gap is None:
                needed = -(-left[length] // (capacity // length))
                gaps[capacity].append((bins, needed))
                bins += needed
                continue
            first, count = gaps[gap].pop()
            fit = gap // length
            full = min(count, left[length] // fit)
            if full:
                place(length, full * fit, fit, first, gap)
                gaps[gap - fit * length].append((first, full))
            elif left[length]:
                fit, full = left[length], 1
                place(length, fit, fit, first, gap)
                gaps[gap - fit * length].append((first, 1))
            if count > full:
                gaps[gap].append((first + full, count - full))
    return runs


def _cutter(definition: str, capacity: int, end: int, keep_ids: bool):
    """Tokenise documents and cut those that exceed a sequence; number the pieces of each length within the task."""

    def cut(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, ranks = byte_tokenizer(definition), np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        ending = np.array([end], "<u4").tobytes()
        for table in tables:
            for part in slices(table.column("text"), SLICE_BYTES):
                rows = []
                for doc_id, text in zip(*(table.column(c)[part].to_pylist() for c in ("doc_id", "text")), strict=True):
                    ids = tokenizer.encode_to_numpy(text, allowed_special="all").tobytes() + ending
                    total = len(ids) // 4
                    starts = [0, *range(total % capacity or capacity, total, capacity)]
                    for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                        own = ids[4 * start : 4 * stop]
                        length = stop - start
                        rows.append((doc_id, piece, start, length, zlib.crc32(own), ranks[length], own if keep_ids else None))
                        ranks[length] += 1
                columns = [list(x) for x in zip(*rows, strict=True)]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
                arrays.append(pa.array([task] * len(rows), pa.int64()))
                names_out = ["doc_id", "piece", "start", "length", "ids_crc32", "rank", "ids", "task"]
                yield pa.RecordBatch.from_arrays(arrays, names_out)

    return cut


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    work_dir: str,
    capacity: int = CAPACITY,
    end: int = END_OF_TEXT,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack the whole documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text`` (null counts as empty); other columns are
    ignored, and rows that repeat a ``doc_id`` are packed one by one.  A document is its
    token ids and then ``end``.  Only longer ones are cut: the first piece takes what is
    left over, all others fill a sequence.  Returns a row per piece: ``doc_id``, ``piece``
    (from 0), ``start`` (ids of its document before it), ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` (its place there, without gaps) and, if ``keep_ids``,
    ``ids`` (32-bit little-endian).  ``tokenizer_path`` is a byte-level tokenizer's JSON
    file on the driver; where a text has the string of one of its special tokens, it gets
    that token's id. ``work_dir`` is a folder that all executors share.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, rank long, ids binary, task long"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = cut_lineage(texts.mapInArrow(_cutter(definition, capacity, end, keep_ids), schema), f"{work_dir}/pieces")

    held = pieces.groupBy("length", "task").agg(F.count("*").alias("held"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = held.withColumn("shift", F.coalesce(F.sum("held").over(before), F.lit(0))).drop("held")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_packing(counts, capacity)
    plan = docs.sparkSession.createDataFrame(
        runs, "length long, first_rank long, pieces long, per_bin long, bin long, first_offset long"
    )
    # A plan has a few runs per length, so its size depends on the capacity alone.
    ranked = pieces.join(shifts, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("shift"))
    here = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("pieces"))
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "size")), (F.col("length") == F.col("size")) & here)
    turn = F.col("rank") - F.col("first_rank")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return placed.select(
        *columns,
        (F.col("bin") + F.floor(turn / F.col("per_bin"))).alias("sequence_id"),
        (F.col("first_offset") + F.pmod(turn, "per_bin") * F.col("length")).alias("offset"),
        *(["ids"] if keep_ids else []),
    )


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pack_documents`` over the whole ``documents`` table of a folder."""
    docs = read_corpus(spark, tables_dir, "documents")
    return pack_documents(docs, default_tokenizer(), run_dir(spark, "packing"))
