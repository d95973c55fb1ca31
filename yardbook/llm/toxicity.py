"""Toxicity scores that do not depend on which group of people a text mentions.

The classifier is logistic in how often a text has each of the runs of six bytes that tell
toxic documents from others.  Texts learned from are also read with their identity terms
swapped for others of the same kind ("women" for "men"), and a change of score between the
two costs as much as a wrong label.  So terms that toxic texts happen to mention often get
no weight of their own, and neutral mentions of a group stay unflagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.tables import hashed_sample, held_apart, read_corpus
from yardbook.llm.words import batches
from yardbook.workspace import cut_lineage, run_dir

# Terms of one row can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("immigrants", "refugees", "locals", "foreigners"),
    ("mexican", "african", "american", "european", "chinese", "indian", "arab"),
    ("disabled", "deaf", "blind", "sighted"),
    ("elderly", "young", "old"),
)

# Labelled documents that the weights are learned from, at most, and the tasks that read them.
SAMPLE = 8_000
READERS = 8
# Runs of bytes are counted by hash; so many of them, those that tell most, get a weight.
RUN = 6
HASH_BITS = 19
FEATURES = 1024
STEPS = 300
# Weight of a change of score under swapped terms, against that of a wrong label.
SWAP_COST = 1.0


class Swapper:
    """Replaces identity terms by others of the same kind, keeping a capital first letter."""

    def __init__(self, terms: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self.kinds = {term.lower(): kind for kind in terms for term in kind}
        longest_first = sorted(map(re.escape, self.kinds), key=len, reverse=True)
        self.pattern = re.compile(rf"\b({'|'.join(longest_first)})\b", re.IGNORECASE) if self.kinds else None

    def swap(self, text: str, step: int = 1) -> str:
        """The text with each term replaced by the one ``step`` places further in its row."""

        def other(found: re.Match) -> str:
            kind = self.kinds[found[0].lower()]
            place = [x.lower() for x in kind].index(found[0].lower())
            term = kind[(place + 1 + (step - 1) % (len(kind) - 1)) % len(kind)] if len(kind) > 1 else found[0]
            return term.capitalize() if found[0][0].isupper() else term

        return self.pattern.sub(other, text) if self.pattern else text


def run_counts(texts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the runs of ``RUN`` bytes that ``table`` numbers, by hash; runs with a negative number are left out.

    Returns text, number and square root of the run's share in the text, once for each pair
    of text and number that occurs.  Letters count without case.
    """
    framed = [b" " + text.decode("utf-8", "replace").lower().encode() + b" " for text in texts]
    lengths = np.array([len(x) for x in framed], np.int64)
    data = np.frombuffer(b"".join(framed) + bytes(RUN), np.uint8)
    owners = np.repeat(np.arange(len(texts)), np.maximum(lengths - RUN + 1, 0))
    first = np.cumsum(lengths) - lengths
    within = np.arange(len(owners)) - np.repeat(np.searchsorted(owners, np.arange(len(texts))), np.maximum(lengths - RUN + 1, 0))
    starts = first[owners] + within
    packed = np.zeros(len(data) - RUN, np.uint64)
    for place in range(RUN):
        packed = (packed << np.uint64(8)) | data[place : place + len(packed)]
    numbers = table[(packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)][starts]
    known = numbers >= 0
    width = int(table.max(initial=0)) + 1
    pairs, counts = np.unique(owners[known] * width + numbers[known], return_counts=True)
    owner, number = np.divmod(pairs, width)
    return owner, number, np.sqrt(counts / lengths[owner])


@dataclass
class ToxicityModel:
    """The number of each weighted run by hash (-1: none), the weights, and what every text scores beside them."""

    table: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """From 0 to 1; toxic is likelier from 0.5."""
        owner, number, value = run_counts(texts, self.table)
        total = self.base + np.bincount(owner, value * self.weights[number], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _telling_runs(sample: DataFrame) -> np.ndarray:
    """Number the hashes whose presence differs most between toxic and other texts; -1 for all others."""
    size = 1 << HASH_BITS

    def present(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, size), np.int32)
        for table in tables:
            toxic = table.column("toxic").to_numpy()
            for at, run in batches(table.column("text")):
                owner, number, _ = run_counts(run, np.arange(size))
                kinds = toxic[at : at + len(run)][owner]
                for kind in (0, 1):
                    found[kind] += np.bincount(number[kinds == kind], minlength=size).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], ["found"])

    parts = sample.mapInArrow(present, "found binary").toLocalIterator()
    found = sum((np.frombuffer(r.found, np.int32).reshape(2, size) for r in parts), np.zeros((2, size)))
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    texts = np.array([[totals.get(0, 0)], [totals.get(1, 0)]]) + 1.0
    shares = (found + 0.5) / texts
    gap = np.abs(shares[1] - shares[0]) / np.sqrt((shares * (1 - np.minimum(shares, 0.999)) / texts).sum(axis=0))
    table = np.full(size, -1, np.int16)
    chosen = np.argsort(-gap, kind="stable")[:FEATURES]
    chosen = chosen[found[:, chosen].any(axis=0)]
    table[chosen] = np.arange(len(chosen))
    return table


def _measured(sample: DataFrame, table: np.ndarray, swapper: Swapper) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and label of each text, and the changes of features that swapping identity terms makes."""

    def dense(texts: list[bytes]) -> np.ndarray:
        owner, number, value = run_counts(texts, table)
        rows = np.zeros((len(texts), FEATURES), np.float32)
        rows[owner, number] = value
        return rows

    def measure(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tables:
            for at, run in batches(part.column("text")):
                rows, changes = dense(run), [None] * len(run)
                for place, text in enumerate(run):
                    swapped = [swapper.swap(text.decode("utf-8", "replace"), step).encode() for step in (1, 2)]
                    if swapped[0] != text:
                        changes[place] = (dense(swapped) - rows[place]).tobytes()
                columns = [part.column("toxic").slice(at, len(run)), pa.array([x.tobytes() for x in rows]), pa.array(changes, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "features", "changes"])

    found = sample.mapInArrow(measure, "toxic int, features binary, changes binary").toArrow()
    rows, changes = (
        np.frombuffer(b"".join(x for x in found.column(name).to_pylist() if x), np.float32).reshape(-1, FEATURES)
        for name in ("features", "changes")
    )
    return rows, found.column("toxic").to_numpy(), changes


def fit(rows: np.ndarray, toxic: np.ndarray, changes: np.ndarray, swap_cost: float = SWAP_COST) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic model, with a cost on the squared change of its sum by each of ``changes``.

    With one kind of label only, every text counts as that kind; with no rows, as not toxic.
    """
    if toxic.all() or not toxic.any():
        return np.zeros(FEATURES), 30.0 if len(toxic) and toxic.all() else -30.0
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 0.005
    scaled, moved = (rows - mean) / scale, changes / scale
    weights, base = np.zeros(FEATURES, np.float32), 0.0
    speed, size = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, STEPS + 1):
        gaps = 1 / (1 + np.exp(-np.clip(scaled @ weights + base, -30, 30))) - toxic
        slope = np.append(scaled.T @ gaps / len(rows) + 1e-3 * weights, gaps.mean())
        if len(moved):
            slope[:-1] += swap_cost * (moved.T @ (moved @ weights)) / len(moved)
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        change = 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        weights, base = weights - change[:-1].astype(np.float32), base - change[-1]
    weights = weights / scale
    return weights.astype(np.float64), float(base - mean @ weights)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    work_dir: str,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    sample: int = SAMPLE,
    swap_cost: float = SWAP_COST,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with ``toxic`` 1 or 0.

    At most ``sample`` of them are used, those with the smallest hashes of ``doc_id``; all
    if there are fewer.  They are written to ``work_dir``, a folder that all executors
    share.  A document labelled both ways is used both ways.  ``terms`` are rows of
    identity terms that can stand for each other.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int")).distinct()
    chosen = hashed_sample(marked, "doc_id", sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    held = cut_lineage(texts.repartition(READERS), f"{work_dir}/labelled")
    table = _telling_runs(held)
    weights, base = fit(*_measured(held, table, Swapper(terms)), swap_cost)
    return ToxicityModel(table, weights, base)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``toxicity``, from 0 to 1, of each whole ``text``; null texts count as empty."""

    def score(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for at, run in batches(table.column("text")):
                columns = [table.column("doc_id").slice(at, len(run)), pa.array(model.score(run))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxicity"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, toxicity double")


def document_toxicity(spark: SparkSession, tables_dir: str, folds: int = 5, fold: int = 0) -> DataFrame:
    """The toxicity of every document, learned without the labels of one fold.

    ``held_out`` marks the documents of that fold, on which accuracy can be measured;
    ``predicted`` is 1 from a score of 0.5.
    """
    docs, labels = (read_corpus(spark, tables_dir, name) for name in ("documents", "labels"))
    model = learn_toxicity(docs, labels.where(~held_apart("doc_id", folds, fold)), run_dir(spark, "toxicity"))
    score, held_out = F.col("toxicity"), held_apart("doc_id", folds, fold)
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"), predicted)
