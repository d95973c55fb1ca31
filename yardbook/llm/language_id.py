"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of letters is bound into one
vector by multiplying its letters' vectors, each rotated by its place in the run; a text
is the bundle (sum) of its runs, and a language the bundle of its labelled texts.  A text
belongs to the language whose vector has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.tables import held_apart, read_corpus

UNKNOWN = "und"
N = 3
DIMENSIONS = 512
# Letters are hashed to this many codes; code 0 stands for everything between words.
LETTERS = 48
# Labelled documents per language that its prototype is built from, at most.
SAMPLE = 2_000
SOFTNESS = 0.05


def _code(point: int) -> int:
    """The code of a character: equal for both cases, 0 if it is no letter."""
    if not chr(point).isalpha():
        return 0
    low = ord(chr(point).lower()[0])
    return 1 + (low - ord("a") if ord("a") <= low <= ord("z") else 26 + low % (LETTERS - 27))


class Profiler:
    """Turns texts into hyperdimensional vectors; the same seed gives the same letter vectors anywhere."""

    def __init__(self, dimensions: int = DIMENSIONS, n: int = N, seed: int = 10):
        self.codes = np.array([_code(point) for point in range(1 << 16)], np.uint8)
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (LETTERS, dimensions))
        grams = np.ones((1, dimensions), np.int8)
        for place in range(n):
            turned = np.roll(letters, n - 1 - place, axis=1)
            grams = (grams[:, None, :] * turned[None, :, :]).reshape(-1, dimensions)
        self.grams, self.n = grams, n

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-letter runs of a text and how often each occurs; none if it has no letter."""
        points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
        codes = self.codes[np.minimum(points, (1 << 16) - 1)]
        for point in np.unique(points[points >= 1 << 16]):
            codes[points == point] = _code(int(point))
        if not codes.any():
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        # One 0 stands for all that lies between two words.
        codes = codes[(codes > 0) | np.append(codes[1:] > 0, False)].astype(np.int32)
        codes = np.concatenate([[0], codes, [0] * (self.n - 1)]).astype(np.int32)
        runs = np.zeros(len(codes) - self.n + 1, np.int32)
        for place in range(self.n):
            runs = runs * LETTERS + codes[place : place + len(runs)]
        return np.unique(runs, return_counts=True)

    def vector(self, text: str | None) -> np.ndarray | None:
        """The bundle of a text's runs, of length 1; None for a text without letters."""
        runs, counts = self.counts(text)
        if not len(runs):
            return None
        total = counts.astype(np.float32) @ self.grams[runs].astype(np.float32)
        return total / max(float(np.linalg.norm(total)), 1e-9)


@lru_cache(maxsize=1)
def _profiler() -> Profiler:
    """The letter vectors, made once in each Python process that needs them."""
    return Profiler()


def _bundle(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bundle the texts of one task by language."""
    sums: dict[str, np.ndarray] = {}
    for table in tables:
        for lang, text in zip(table.column("lang").to_pylist(), table.column("text").to_pylist(), strict=True):
            if (vector := _profiler().vector(text)) is not None:
                sums[lang] = sums.get(lang, 0) + vector
    totals = pa.array([total.tolist() for total in sums.values()], pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), totals], ["lang", "total"])


def learn_prototypes(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """A vector for each value of ``lang``, from about ``sample`` of its documents or all if it has fewer.

    The documents are chosen by a hash of ``doc_id``.  Each task bundles its own by
    language; only these sums reach the driver.
    """
    labelled = docs.where("lang is not null")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return [], np.zeros((0, DIMENSIONS))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, sample / r["count"]))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.where(place < share[F.col("lang")]).select("lang", "text")
    sums: dict[str, np.ndarray] = {}
    for row in chosen.mapInArrow(_bundle, "lang string, total array<double>").collect():
        sums[row.lang] = sums.get(row.lang, 0) + np.array(row.total)
    langs = sorted(sums)
    return langs, np.array([sums[x] / np.linalg.norm(sums[x]) for x in langs]).reshape(-1, DIMENSIONS)


def predict_language(docs: DataFrame, langs: list[str], prototypes: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``doc_id`` by the nearest prototype of each whole text.

    Null texts and texts without letters are ``und`` with score 0, and so is every text if
    there are no prototypes.  The score is the softmax of the cosines.
    """

    def predict(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            found, scores = [], []
            for text in table.column("text").to_pylist():
                vector = _profiler().vector(text) if langs else None
                if vector is None:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                cosines = prototypes @ vector
                best = int(np.argmax(cosines))
                found.append(langs[best])
                scores.append(float(1 / np.exp((cosines - cosines[best]) / SOFTNESS).sum()))
            columns = [table.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return whole.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str, folds: int = 4, fold: int = 2) -> DataFrame:
    """The language of every document, learned without the documents of one fold.

    ``held_out`` marks the documents of that fold, on which accuracy can be measured.
    """
    docs = read_corpus(spark, tables_dir, "documents")
    langs, prototypes = learn_prototypes(docs.where(~held_apart("doc_id", folds, fold)))
    found = predict_language(docs, langs, prototypes)
    return found.select("doc_id", held_apart("doc_id", folds, fold).alias("held_out"), "lang_pred", "score")
