"""Documents whose word n-gram sets are similar: MinHash banding, then exact verification.

Documents with the same set of n-grams are one class from the start.  Classes that share
a band of their MinHash signatures are candidates; candidates that hang together are
compared on their full n-gram sets, in blocks, so that a large group of near copies is
spread over many tasks and no list of pairs is ever made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.linking import comparable, connected_components, in_block_pairs, local_roots
from yardbook.llm.tables import read_corpus
from yardbook.llm.words import batches, mix, sequence_hashes, word_hashes
from yardbook.workspace import cut_lineage, run_dir

N = 5
THRESHOLD = 0.8
RECALL = 0.9999
ROWS_PER_BAND = 5
# What one comparing task may hold: bytes of text, each document counting as some at least.
BLOCK_BYTES = 8 * 1024 * 1024
LEAST_BYTES = 8 * 1024


def band_count(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` MinHash values needed to find a pair at the threshold with this probability."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(threshold, 1 - 1e-9) ** rows)))


def ngram_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text of fewer than n words has one, an empty one none."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    grams = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    firsts = np.cumsum(grams) - grams
    starts = np.arange(int(grams.sum())) + np.repeat(bounds[:-1] - firsts, grams)
    hashes = sequence_hashes(words, starts, np.repeat(bounds[1:], grams), n)
    return [np.unique(x) for x in np.split(hashes, firsts[1:])]


def _signer(n: int, bands: int, rows: int):
    """Map documents to the hash of their n-gram set and the hashes of their signature's bands."""
    random = np.random.default_rng(4)
    masks = random.integers(0, 2**63, bands * rows, dtype=np.uint64)
    factors = random.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    places = random.integers(0, 2**63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for at, run in batches(table.column("text")):
                sets = ngram_sets(run, n)
                sizes = np.array([len(s) for s in sets])
                full = sizes > 0
                whole = np.zeros(len(sets), np.uint64)
                keys = np.zeros((len(sets), bands), np.uint64)
                if full.any():
                    grams = np.concatenate(sets)
                    firsts = (np.cumsum(sizes) - sizes)[full]
                    whole[full] = np.add.reduceat(mix(grams), firsts)
                    signature = np.empty((bands * rows, int(full.sum())), np.uint64)
                    for k in range(bands * rows):
                        signature[k] = np.minimum.reduceat((grams ^ masks[k]) * factors[k], firsts)
                    for band in range(bands):
                        part = signature[band * rows : (band + 1) * rows]
                        keys[full, band] = mix((mix(part) * places[band][:, None]).sum(axis=0, dtype=np.uint64))
                offsets = np.arange(len(sets) + 1, dtype=np.int32) * bands
                yield pa.RecordBatch.from_arrays(
                    [
                        table.column("row").slice(at, len(run)),
                        table.column("doc_id").slice(at, len(run)),
                        table.column("text").slice(at, len(run)),
                        table.column("text_hash").slice(at, len(run)),
                        pa.array([len(t) for t in run], pa.int64()),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(whole.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64))),
                    ],
                    ["row", "doc_id", "text", "text_hash", "bytes", "grams", "set_hash", "bands"],
                )

    return sign


def _comparer(n: int, threshold: float):
    """Compare the documents of a block on their full n-gram sets."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        node, first = np.unique(table.column("node").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        texts, copies, part = (table.column(c) for c in ("text", "copies", "part"))
        sets = [s for _, run in batches(texts) for s in ngram_sets(run, n)]
        sizes = np.array([len(s) for s in sets])
        grams, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts > 1
        place = np.cumsum(shared) - 1
        owner = np.repeat(np.arange(len(sets)), sizes)
        keep = shared[column]
        owner, column = owner[keep], place[column[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        width = 4096
        for left in range(0, int(shared.sum()), width):
            lo, hi = np.searchsorted(column, [left, left + width])
            has = np.zeros((len(sets), width), np.float32)
            has[owner[lo:hi], column[lo:hi] - left] = 1
            common += has @ has.T
        near = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(near, False)
        pairs = comparable(part.to_numpy(), key[1].as_py(), key[2].as_py())
        if pairs is not None:
            near &= pairs
        links = near @ copies.to_numpy().astype(np.float64)
        return pa.table({"node": node, "root": node[local_roots(near)], "links": links.astype(np.int64)})

    return compare


def similar_documents(
    docs: DataFrame, work_dir: str, n: int = N, threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``threshold`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A pair at the
    threshold is found with probability ``recall``, closer pairs more surely; no pair
    below it is linked.  A text of fewer than n words counts as one n-gram; null, empty
    and white-space texts link with nothing.  Returns a row per input row: ``doc_id``,
    ``class_id`` (smallest ``doc_id`` reachable by links, itself included), ``n_links``
    (other documents linked directly, copies included), ``kept``, true for one document of
    each class, and ``text_hash`` (see ``kept_documents``).  Rows that repeat a ``doc_id`` count as documents of their own.
    ``work_dir`` is a folder that all executors share.
    """
    bands = band_count(threshold, recall, ROWS_PER_BAND)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    schema = (
        "row long, doc_id long, text string, text_hash long, bytes long, grams long, set_hash long, bands array<long>"
    )
    signed = cut_lineage(rows.mapInArrow(_signer(n, bands, ROWS_PER_BAND), schema), f"{work_dir}/signatures")

    same_set = ["set_hash", "grams"]
    classes = signed.where("grams > 0").groupBy(same_set).agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    members = signed.select("row", "doc_id", "bytes", "bands").join(
        classes.select(F.col("node").alias("row"), "copies"), "row"
    )
    keys = members.select(F.col("row").alias("node"), F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("held")).where("held > 1")
    touching = keys.join(buckets, "band").select(F.col("node").alias("a"), F.col("first").alias("b"))
    candidates = connected_components(touching, f"{work_dir}/candidates")

    chosen = members.select(F.col("row").alias("node"), "doc_id", "copies", "bytes").join(candidates, "node")
    chosen = chosen.withColumn("bytes", F.greatest("bytes", F.lit(LEAST_BYTES)))
    dealt = in_block_pairs(chosen.withColumnRenamed("root", "candidate"), "candidate", "node", "bytes", BLOCK_BYTES)
    texts = signed.select(F.col("row").alias("node"), "text")
    blocks = dealt.select("candidate", "low", "high", "node", "part", "copies").join(texts.hint("merge"), "node")
    compared = blocks.groupBy("candidate", "low", "high").applyInArrow(
        _comparer(n, threshold), "node long, root long, links long"
    )
    found = cut_lineage(compared, f"{work_dir}/links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), f"{work_dir}/groups")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = classes.join(links, "node", "left").join(groups, "node", "left")
    linked, root = F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root")
    labels = labels.select(*same_set, "copies", linked, root)
    placed = signed.select("row", "doc_id", "text_hash", *same_set).join(labels, same_set, "left")
    placed = placed.withColumn("root", F.coalesce("root", "row"))
    firsts = placed.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return placed.join(firsts, "root").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_hash",
    )


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``similar_documents`` over the whole ``documents`` table of a folder."""
    return similar_documents(read_corpus(spark, tables_dir, "documents"), run_dir(spark, "ngram-join"))
