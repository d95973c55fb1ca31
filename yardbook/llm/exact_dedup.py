"""Exact duplicate texts, found by exchanging compressed fingerprints.

Every document gets a digest of its text without white space.  Each partition sends
its sorted fingerprints, Golomb-Rice coded, to the partitions that own their ranges;
the owners answer with bitmaps of the fingerprints that another partition has too.
Only the texts of documents marked that way are shuffled, to compare their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.fingerprints import SENT, mark_shared, owner_bits, send, shared_with_others
from yardbook.llm.tables import read_corpus
from yardbook.workspace import cut_lineage, run_dir

WHITE_SPACE = " \t\n\x0b\f\r"
# Size of the table that tells tasks which texts may have copies.  It is the same for any number
# of texts; the more are set, the more texts are compared in vain.
FILTER_BITS = 1 << 27


def _fingerprints(table: pa.Table) -> np.ndarray:
    return table.column("fingerprint").to_numpy().astype(np.int64).view(np.uint64)


def _suspects(rows: pa.Table, marked: pa.Table) -> pa.Table:
    """The digests of one partition whose fingerprint occurs more than once, here or elsewhere."""
    _, where, counts = np.unique(_fingerprints(rows), return_inverse=True, return_counts=True)
    twice = (counts > 1) | shared_with_others(marked)
    return pa.table({"text_sha256": rows.column("text_sha256").filter(pa.array(twice[where.reshape(-1)])).unique()})


def suspect_digests(digests: DataFrame, rows: int) -> DataFrame:
    """The distinct digests held by more than one row, by the fingerprint exchange.

    ``digests`` has ``sender`` (the partition that holds the row), ``fingerprint`` (a
    long) and ``text_sha256``; ``rows`` is its row count.  Other rows that happen to
    share a fingerprint may be among the result.
    """
    bits = owner_bits(rows)

    def sender(table: pa.Table) -> pa.Table:
        return send(table.column("sender")[0].as_py(), np.unique(_fingerprints(table)), bits)

    held = digests.groupBy("sender")
    marked = mark_shared(held.applyInArrow(sender, SENT))
    return held.cogroup(marked.groupBy("sender")).applyInArrow(_suspects, "text_sha256 string").distinct()


def digest_bits(digests: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits in which the place of each digest is set, whatever their number."""
    # Bitmap functions number places from 1.
    place = F.pmod(F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long"), F.lit(FILTER_BITS)) + 1
    parts = digests.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toLocalIterator():
        start = (row.part - 1) * len(row.bits)
        table[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table


def _likely(table: np.ndarray):
    """Pass on only the texts whose digest's place is set, without white space and with their digest."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, texts = [], []
            for text in batch.column("text"):
                packed = (text.as_py() or "").encode().translate(None, WHITE_SPACE.encode())
                digest = hashlib.sha256(packed).hexdigest()
                place = int(digest[:15], 16) % FILTER_BITS
                if table[place >> 3] >> (place & 7) & 1:
                    digests.append(digest)
                    texts.append(packed)
            columns = [pa.array(digests, pa.string()), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["text_sha256", "packed"])

    return likely


def exact_duplicates(docs: DataFrame, work_dir: str) -> DataFrame:
    """Group the documents whose texts are equal but for white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null texts count
    as empty, and all empty texts are one group.  Of each group the row with the longest
    original text (in code points) stays, then the smallest ``doc_id`` (null last), then
    one of the rows that repeat it.  Returns a row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256`` (of the text without white space) and
    ``text_hash`` (of the text as given, see ``kept_documents``).  ``work_dir`` is a folder
    that all executors share; digests are written there once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    packed = F.translate(text, WHITE_SPACE, "")
    digests = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.char_length(text).alias("points"),
            F.sha2(packed.cast("binary"), 256).alias("text_sha256"),
            F.xxhash64("text").alias("text_hash"),
        ),
        f"{work_dir}/digests",
    )
    keyed = digests.select(
        "text_sha256",
        F.shiftright("row", 33).alias("sender"),
        F.conv(F.substring("text_sha256", 1, 16), 16, -10).cast("long").alias("fingerprint"),
    )
    suspects = cut_lineage(suspect_digests(keyed, digests.count()), f"{work_dir}/suspects")
    texts = docs.select("text").mapInArrow(_likely(digest_bits(suspects)), "text_sha256 string, packed binary")
    # Copies are brought together before the joins, so that a large group is one row per task by then.
    same_bytes = (
        texts.groupBy("text_sha256")
        .agg(F.min("packed").alias("low"), F.max("packed").alias("high"))
        .join(suspects, "text_sha256")
        .select("text_sha256", F.assert_true(F.col("low") == F.col("high"), "unequal texts share a digest").alias("ok"))
        .where(F.col("ok").isNull())
        .select("text_sha256")
    )
    first = F.coalesce(-F.col("doc_id"), F.lit(-(2**63)))
    best = F.max(F.struct("points", first.alias("first"), (-F.col("row")).alias("earliest")))
    groups = (
        digests.groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), best.alias("best"))
        .join(same_bytes, "text_sha256")
        .select("text_sha256", "group_size", (-F.col("best.earliest")).alias("keep_row"), F.col("best.first").alias("first"))
    )
    alone = F.col("keep_row").isNull()
    kept_id = F.when(F.col("first") != -(2**63), -F.col("first"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(kept_id).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``exact_duplicates`` over the whole ``documents`` table of a folder."""
    return exact_duplicates(read_corpus(spark, tables_dir, "documents"), run_dir(spark, "exact-dedup"))
