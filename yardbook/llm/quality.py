"""Text quality by pairwise ranking (Bradley-Terry).

The probability that one document is better than another is the logistic function of the
difference of their scores.  Scores are linear in what a text looks like: how often each
kind of character follows each other kind, and how varied its words are.  The weights are
learned from pairs of a good and a bad document, in blocks of all labelled documents side by
side, and averaged; the score's cut is a quantile over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.tables import held_apart, read_corpus
from yardbook.llm.words import batches, word_hashes
from yardbook.operators.joins import broadcast_if_small
from yardbook.workspace import cut_lineage, run_dir

# Labelled documents that one task learns from together, and how many of each kind it needs.
BLOCK_ROWS = 20_000
LEAST_OF_A_KIND = 50
# Labels up to this number go to the texts; more than that meet them by shuffle.
LABELS_SENT = 2_000_000
STEPS = 400
PAIRS = 4096

_KINDS = ["\n\r\x0b\f", " \t", "0123456789", ".", ",;:", "!", "?", "'\"", "|", "#%&$*@^~+=<>\\/_`", "()[]{}", "-"]
KINDS = len(_KINDS) + 3
# Numbers that describe a text.
WIDTH = KINDS * KINDS + 4


def _kind_of_byte() -> np.ndarray:
    """The kind of each UTF-8 byte: those listed, upper case, other letters (all beyond ASCII too), the rest."""
    kinds = np.full(256, KINDS - 1, np.int32)
    for kind, members in enumerate(_KINDS):
        kinds[[ord(c) for c in members]] = kind
    kinds[ord("A") : ord("Z") + 1] = KINDS - 3
    kinds[ord("a") : ord("z") + 1] = kinds[128:] = KINDS - 2
    return kinds


def features(texts: list[bytes]) -> np.ndarray:
    """One row of numbers per text; an empty text has zeros."""
    lengths = np.array([len(t) for t in texts])
    kinds = _kind_of_byte()[np.frombuffer(b"".join(texts), np.uint8)]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    same = owner[1:] == owner[:-1]
    pairs = (owner[1:] * KINDS + kinds[:-1]) * KINDS + kinds[1:]
    counts = np.bincount(pairs[same], minlength=len(texts) * KINDS * KINDS).reshape(len(texts), -1)
    hashes, bounds = word_hashes(texts)
    words = np.diff(bounds)
    varied = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    extra = [np.log1p(lengths), np.log1p(words), varied / np.maximum(words, 1), lengths / np.maximum(words, 1) / 10]
    return np.column_stack([np.sqrt(counts / np.maximum(lengths, 1)[:, None]), *extra])


@dataclass
class QualityModel:
    """Weights of the features and the sum that parts good from bad."""

    weights: np.ndarray
    cut: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; 0.5 at the cut."""
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights - self.cut, -30, 30)))


def fit(rows: np.ndarray, good: np.ndarray, seed: int = 6) -> np.ndarray:
    """Learn the weights of features from documents of which some are good and some are not.

    Pairs of a good and a bad document are drawn anew for every step.
    """
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 0.01
    scaled, width = (rows - mean) / scale, rows.shape[1]
    best, worst = np.flatnonzero(good), np.flatnonzero(~good)
    random = np.random.default_rng(seed)
    weights, speed, size = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, STEPS + 1):
        gaps = scaled[random.choice(best, PAIRS)] - scaled[random.choice(worst, PAIRS)]
        wrong = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        slope = -(wrong @ gaps) / PAIRS + 1e-3 * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return weights / scale


def _unpacked(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, WIDTH).astype(np.float64)


def _mean_weights(marked: DataFrame, counts: dict[int, int]) -> np.ndarray:
    """The weights that blocks of the marked documents give, each counting by its documents.

    Hashes deal the documents to blocks.  If one kind is too rare for that, its documents go
    to every block, so that all others find their pairs.
    """
    blocks = -(-sum(counts.values()) // BLOCK_ROWS)
    rare = min(counts, key=counts.get)
    own = F.array(F.pmod("place", F.lit(blocks)))
    if counts[rare] < LEAST_OF_A_KIND * blocks:
        own = F.when(F.col("quality") == rare, F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).otherwise(own)

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        good = table.column("quality").to_numpy() == 1
        found = fit(_unpacked(table.column("features")), good) if good.any() and not good.all() else np.zeros(WIDTH)
        return pa.table({"weights": [found.tolist()], "documents": [len(good)]})

    dealt = marked.withColumn("block", F.explode(own)).groupBy("block")
    parts = dealt.applyInArrow(learn, "weights array<double>, documents long").orderBy("documents", "weights").collect()
    return np.average([r.weights for r in parts], axis=0, weights=[r.documents for r in parts])


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all documents that ``labels`` marks with ``quality`` 1 or 0.

    A document labelled both ways is used both ways.  The cut is the quantile of the sums at
    the share of bad documents.  With one kind only, every document counts as that kind; with
    none marked, as good.
    """

    def measure(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for at, run in batches(table.column("text")):
                values = pa.array([row.tobytes() for row in features(run).astype(np.float32)], pa.binary())
                columns = [table.column(name).slice(at, len(run)) for name in ("place", "quality")]
                yield pa.RecordBatch.from_arrays([*columns, values], ["place", "quality", "features"])

    marks = labels.where("quality is not null and doc_id is not null")
    marks = marks.select("doc_id", (F.col("quality") == 1).cast("int").alias("quality")).distinct()
    texts = docs.select("doc_id", "text").join(broadcast_if_small(marks, LABELS_SENT), "doc_id")
    texts = texts.select(F.xxhash64("doc_id").alias("place"), "quality", "text")
    folder = run_dir(docs.sparkSession, "quality")
    marked = cut_lineage(texts.mapInArrow(measure, "place long, quality int, features binary"), f"{folder}/features")
    counts = {r.quality: r["count"] for r in marked.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros(WIDTH), 1.0 if 0 in counts else -1.0)
    weights = _mean_weights(marked, counts)

    def rank(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            yield pa.RecordBatch.from_arrays([pa.array(_unpacked(table.column("features")) @ weights)], ["rank"])

    # The worst of the good and the best of the bad, if the sums part them.
    shares = [(counts[0] + side) / sum(counts.values()) for side in (-0.5, 0.5)]
    edges = marked.mapInArrow(rank, "rank double").agg(F.percentile_approx("rank", shares, 1_000_000)).first()[0]
    return QualityModel(weights, sum(edges) / 2)


def score_quality(docs: DataFrame, model: QualityModel, columns: list[str] | None = None) -> DataFrame:
    """The quality of each whole ``text``, ``quality_score`` from 0 to 1, beside ``columns`` of ``docs`` (all if None).

    Null texts count as empty.  A column named ``quality_score`` in ``docs`` is replaced.
    """
    names = [c for c in columns or docs.columns if c != "quality_score"]

    def score(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            runs = [model.score(features(run)) for _, run in batches(table.column("text"))]
            scores = np.concatenate(runs) if runs else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(table.column(c) for c in names), pa.array(scores)], [*names, "quality_score"])

    schema = docs.select(*names).schema.add("quality_score", "double")
    return docs.select(*dict.fromkeys([*names, "text"])).mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables_dir: str, folds: int = 3, fold: int = 1) -> DataFrame:
    """The quality of every document, learned without the labels of one fold.

    ``held_out`` marks the documents of that fold, on which accuracy can be measured;
    ``predicted`` is 1 from a score of 0.5.
    """
    docs, labels = (read_corpus(spark, tables_dir, name) for name in ("documents", "labels"))
    model = learn_quality(docs, labels.where(~held_apart("doc_id", folds, fold)))
    scored = score_quality(docs, model, ["doc_id"]).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality_score").alias("score")
    )
    held_out = held_apart("doc_id", folds, fold).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
