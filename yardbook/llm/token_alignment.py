"""Align the tokens of two tokenizers over the same text, and count what is aligned corpus-wide.

Tokens of both that cover the same bytes form a group; within one, every token of the first
is linked with every token of the second.  For each pair of ids that is linked anywhere, the
corpus is asked how many documents hold it so.  The distinct pairs get a minimal perfect
hash, tasks add their counts up in dense vectors indexed by it, and the vectors are summed
in a tree.  A second pass aligns the documents again and looks the counts of their links up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.byte_bpe import byte_tokenizer, entries
from yardbook.llm.perfect_hash import PerfectHash, perfect_hash
from yardbook.llm.tables import read_corpus
from yardbook.llm.words import BETWEEN, distinct_parts, mix, slices, spread
from yardbook.workspace import cut_lineage, run_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MARK = "▁"

# UTF-8 bytes of text aligned in one go, and bytes tokenised in one call.
SLICE_BYTES = 8 << 20
CALL_BYTES = 1 << 14
# Distinct pairs that a task of the first pass holds before it passes them on.
HELD_PAIRS = 1 << 21
# Pairs hashed together, and pairs in one table of counts (17 bytes each).  More pairs make
# more tables, and the second pass takes one after the other.
HASHED_PAIRS = 1 << 18
TABLE_PAIRS = 1 << 23
# Vectors that one task sums.
FAN_IN = 16


class Aligned(NamedTuple):
    """Of each word: its numbers of tokens, groups and links, whether it has tokens, and its groups as text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    valid: np.ndarray
    links: np.ndarray  # of all words in turn: the id of the first tokenizer times the ids of the second, plus its id
    groups: list[str]


class Aligner:
    """Aligns words under a byte-level tokenizer (its JSON definition) and a SentencePiece model (its bytes).

    A word here is a space and what follows it up to the next space after another
    character than white space.  Neither tokenizer joins such words.
    """

    _START = re.compile(r"(?<=\S)(?= )")
    # All characters that any of the libraries may take for white space.
    _SPACE = r"[\s\v\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.bytes_bpe = byte_tokenizer(definition)
        lengths = {i: len(value) for value, i in entries(definition)[0].items()}
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.size_b = self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(i) for i in range(self.size_b)]
        self.values_b = [
            bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace(MARK, " ").encode()
            for i, name in enumerate(names)
        ]
        self.lengths_a = np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)])
        self.lengths_b = np.array([len(x) for x in self.values_b])
        self.names_a, self.names_b = (
            np.array([[f"{i}{end}" for i in range(size)] for end in ends], object)
            for size, ends in ((len(self.lengths_a), ",|"), (self.size_b, ",;"))
        )
        # A single space at the end of a text, which the library drops from an empty one.
        self.last_space = self.pieces.encode("a ")[len(self.pieces.encode("a")) :]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct words of texts without their first space, the words of all texts in turn, and each text's bounds there."""
        parted = pc.replace_substring(texts.cast(pa.binary()), b" ", BETWEEN)
        uneven = pc.match_substring_regex(texts, f"(^|{self._SPACE}) ")
        words = [BETWEEN.join(x[1:].encode() for x in self._START.split(" " + text)) for text in texts.filter(uneven).to_pylist()]
        return distinct_parts(pc.replace_with_mask(parted, uneven, pa.array(words, pa.binary())))

    def _tokens(self, text: str, words: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of joined words under both tokenizers, and bytes by word; words whose bytes don't come back have neither."""
        ids = self.pieces.encode(text) if text else self.last_space
        if b"".join(map(self.values_b.__getitem__, ids)) == (" " + text).encode():
            coded = self.bytes_bpe.encode_to_numpy(" " + text, disallowed_special=())
            return [(coded, np.array(ids, np.int64), pc.binary_length(words).to_numpy() + 1)]
        if len(words) == 1:
            return [(np.zeros(0, np.int64),) * 2 + (np.zeros(1, np.int64),)]
        half = len(words) // 2
        return [part for own in (words[:half], words[half:]) for part in self._tokens(" ".join(own.to_pylist()), own)]

    def align(self, words: pa.Array, written: bool = True) -> tuple[np.ndarray, Aligned]:
        """Align distinct words; returns the place of each in the results.  Groups are put in writing if ``written``."""
        # One that ends in white space is tokenised by itself.
        loose = pc.match_substring_regex(words, f"(^|{self._SPACE})$").to_numpy(zero_copy_only=False)
        order = np.argsort(loose, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        solid, rest = words.filter(pa.array(~loose)), words.filter(pa.array(loose))
        call = np.cumsum(pc.binary_length(solid).to_numpy()) // CALL_BYTES
        cuts = np.concatenate([np.flatnonzero(np.diff(call, prepend=-1)), [len(solid)]])
        runs = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(cuts, pa.int64()), solid), pa.scalar(" ", pa.large_string()))
        parts = [x for i, text in enumerate(runs.to_pylist()) for x in self._tokens(text, solid[cuts[i] : cuts[i + 1]])]
        parts += [x for i, text in enumerate(rest.to_pylist()) for x in self._tokens(text, rest[i : i + 1])]
        parts = parts or [(np.zeros(0, np.int64),) * 3]
        a, b, sizes = (np.concatenate(x).astype(np.int64) for x in zip(*parts, strict=True))
        ends_a, ends_b, ends = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]), np.cumsum(sizes)
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b, word = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b), np.searchsorted(ends, common)
        held_a, held_b = np.bincount(group_a, minlength=len(common)), np.bincount(group_b, minlength=len(common))
        stop_a, stop_b = np.cumsum(held_a), np.cumsum(held_b)

        def by_word(values: np.ndarray) -> np.ndarray:
            return np.bincount(word, values, minlength=len(sizes)).astype(np.int64)

        times = held_b[group_a]
        links = np.repeat(a, times) * self.size_b + b[spread((stop_b - held_b)[group_a], times)]
        n_a, n_b = by_word(held_a), by_word(held_b)
        groups = []
        if written:
            names = np.empty(len(a) + len(b), object)
            last_a, last_b = (np.diff(x, append=-1) != 0 for x in (group_a, group_b))
            names[np.arange(len(a)) + (stop_b - held_b)[group_a]] = self.names_a[last_a.astype(int), a]
            names[np.arange(len(b)) + stop_a[group_b]] = self.names_b[last_b.astype(int), b]
            stops, names = np.cumsum(n_a + n_b).tolist(), names.tolist()
            groups = ["".join(names[start:stop]) for start, stop in zip([0, *stops], stops, strict=False)]
        return place, Aligned(n_a, n_b, by_word(np.ones(len(common))), by_word(held_a * held_b), sizes > 0, links, groups)


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """The tokenizers, loaded once in each Python process."""
    return Aligner(definition, model)


class Slice:
    """Some texts (no nulls) as runs of words aligned once; those without tokens have none."""

    def __init__(self, aligner: Aligner, texts: pa.Array, written: bool):
        words, numbers, self.bounds = aligner.split(texts)
        place, self.words = aligner.align(words, written)
        self.flat = place[numbers]
        broken = self._totals(~self.words.valid) > 0
        self.whole = ~broken & (pc.binary_length(texts).to_numpy() > 0)

    def _totals(self, values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values[self.flat], dtype=np.int64)])[self.bounds])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum a value of each word over the words of each text."""
        return np.where(self.whole, self._totals(values), 0)

    def groups(self) -> pa.Array:
        each = pa.array(self.words.groups, pa.large_string()).take(pa.array(self.flat))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(self.bounds, pa.int64()), each), pa.scalar("", pa.large_string()))
        return pc.if_else(pa.array(self.whole), pc.utf8_rtrim(joined, ";"), "").cast(pa.string())

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs linked in these texts, and how many of the texts hold each."""
        starts = np.cumsum(self.words.n_links) - self.words.n_links
        each = [np.zeros(0, np.int64)]
        for text in np.flatnonzero(self.whole):
            own = np.unique(self.flat[self.bounds[text] : self.bounds[text + 1]])
            each.append(np.unique(self.words.links[spread(starts[own], self.words.n_links[own])]))
        return np.unique(np.concatenate(each), return_counts=True)


def _pair_counter(definition: str, model: bytes):
    """Count the documents of a task by linked pair."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, where = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
        return pairs, np.bincount(where, np.concatenate([x for _, x in parts]), len(pairs)).astype(np.int64)

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        waiting = 0
        for table in tables:
            for part in slices(texts := table.column("text"), SLICE_BYTES):
                parts.append(Slice(aligner, texts[part], written=False).pairs())
                waiting += len(parts[-1][0])
                if waiting > HELD_PAIRS:
                    parts = [merged(parts)]
                    waiting = len(parts[0][0])
                    if waiting > HELD_PAIRS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in parts[0]], ["pair", "docs"])
                        parts, waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged(parts)], ["pair", "docs"])

    return count


def _part(pairs: np.ndarray, parts: int) -> np.ndarray:
    """The hashed set that each pair belongs to."""
    return (mix(pairs.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _hash_part(table: pa.Table) -> pa.Table:
    """Hash the distinct pairs of a part, and put them in the order of their places."""
    pairs = table.column("pair").to_numpy()
    found = perfect_hash(pairs)
    ordered = np.empty_like(pairs)
    ordered[found.places(pairs)] = pairs
    binary = [pa.array([x.tobytes()], pa.binary()) for x in (ordered, found.words, found.levels)]
    return pa.table([table.column("part")[:1], *binary], ["part", "pairs", "words", "levels"])


def _hashes(rows: pa.Table) -> dict[int, PerfectHash]:
    """The hash of each part."""
    parts, words, levels = (rows.column(x).to_pylist() for x in ("part", "words", "levels"))
    return {p: PerfectHash(np.frombuffer(w, np.uint64), np.frombuffer(n, np.int64)) for p, w, n in zip(parts, words, levels, strict=True)}


def _by_part(pairs: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that holds some of ``pairs``, with the places of its pairs among them."""
    part = _part(pairs, parts)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    return zip(found.tolist(), np.split(order, starts[1:]), strict=True) if len(pairs) else iter(())


def _sum_vectors(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.int64) for x in table.column("counts"))
    return pa.table([table.column("part")[:1], table.column("source")[:1], pa.array([total.tobytes()], pa.binary())], ["part", "source", "counts"])


def count_pairs(held: DataFrame, work_dir: str) -> tuple[DataFrame, int]:
    """Add up rows of ``pair`` and ``docs``: the distinct pairs in hashed parts, and the number of parts.

    A part has its pairs in the order of their hash, the hash, and a dense vector of counts.
    """
    sized = held.agg(F.count("*").alias("rows"), F.approx_count_distinct("pair").alias("pairs")).first()
    parts = max(1, -(-sized.pairs // HASHED_PAIRS))

    def deal(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            part = pa.array(_part(table.column("pair").to_numpy(), parts))
            yield pa.RecordBatch.from_arrays([part, table.column("pair")], ["part", "pair"])

    dealt = held.select("pair").distinct().mapInArrow(deal, "part long, pair long")
    schema = "part long, pairs binary, words binary, levels binary"
    hashed = cut_lineage(dealt.groupBy("part").applyInArrow(_hash_part, schema), f"{work_dir}/hashes")
    # Some four bits a pair.
    hashes = held.sparkSession.sparkContext.broadcast(_hashes(hashed.select("part", "words", "levels").toArrow()))

    def add_up(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sums = {}
        for table in tables:
            pairs, docs = (table.column(x).to_numpy() for x in ("pair", "docs"))
            for part, at in _by_part(pairs, parts):
                own = hashes.value[part]
                if part not in sums:
                    sums[part] = np.zeros(int(np.bitwise_count(own.words).sum()), np.int64)
                np.add.at(sums[part], own.places(pairs[at]), docs[at])
        source = TaskContext.get().partitionId()
        for part, total in sums.items():
            columns = [pa.array([part]), pa.array([source]), pa.array([total.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "source", "counts"])

    # As many vectors as keep them together no larger than the rows that they sum.
    tasks = max(1, sized.rows // max(1, sized.pairs))
    vectors = held.coalesce(tasks).mapInArrow(add_up, "part long, source long, counts binary")
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        vectors = vectors.groupBy("part", (F.col("source") % tasks).alias("to")).applyInArrow(_sum_vectors, vectors.schema)
        vectors = vectors.withColumn("source", F.col("source") % tasks)
    return cut_lineage(hashed.join(vectors.drop("source").hint("merge"), "part"), f"{work_dir}/counts"), parts


def _highest(counted: DataFrame, size_b: int) -> np.ndarray:
    """The highest count of each id of the first tokenizer; at most as many as its vocabulary has."""

    def by_id(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for pairs, counts in zip(table.column("pairs"), table.column("counts"), strict=True):
                ids, where = np.unique(np.frombuffer(pairs.as_py(), np.int64) // size_b, return_inverse=True)
                top = np.zeros(len(ids), np.int64)
                np.maximum.at(top, where, np.frombuffer(counts.as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(top)], ["id", "top"])

    tops = counted.select("pairs", "counts").mapInArrow(by_id, "id long, top long").groupBy("id").agg(F.max("top").alias("top"))
    found = tops.toArrow()
    highest = np.zeros(1 + max(found.column("id").to_pylist(), default=0), np.int64)
    highest[found.column("id").to_numpy()] = found.column("top").to_numpy()
    return highest


class CountTable(NamedTuple):
    """Counts of the pairs of some parts: for each, its hash, its pairs, their counts, and whether these are their ids' highest."""

    parts: int
    held: dict[int, tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair and whether it is its first id's highest; 0 and False if the table hasn't got it."""
        counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        for part, at in _by_part(pairs, self.parts):
            if part in self.held:
                found, own, its_counts, its_best = self.held[part]
                places = found.places(pairs[at])
                same = (places >= 0) & (own[places] == pairs[at])
                counts[at[same]], best[at[same]] = its_counts[places[same]], its_best[places[same]]
        return counts, best


def _tables(counted: DataFrame, parts: int, size_b: int) -> Iterator[CountTable]:
    """The counts in tables of about ``TABLE_PAIRS`` pairs, one after the other."""
    highest = _highest(counted, size_b)
    step = max(1, TABLE_PAIRS // HASHED_PAIRS)
    for first in range(0, parts, step):
        rows = counted.where(F.col("part").between(first, first + step - 1)).toArrow()
        held = {}
        for part, found in _hashes(rows).items():
            row = rows.column("part").index(part).as_py()
            pairs, counts = (np.frombuffer(rows.column(x)[row].as_py(), np.int64) for x in ("pairs", "counts"))
            held[part] = found, pairs, counts, counts == highest[pairs // size_b]
        yield CountTable(parts, held)


_SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def align_documents(docs: DataFrame, definition: str, model: bytes, work_dir: str) -> DataFrame:
    """Align the tokens of each whole document under two tokenizers, and count its links corpus-wide.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``definition`` is a
    byte-level tokenizer's JSON, ``model`` a SentencePiece model's bytes; the text is read
    with a space before it and without special tokens.  Returns a row per row: ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose count is
    the highest that their first id has), ``count_sum`` and ``groups``, written as
    ``a1,a2|b1;a3|b2``.  The count of a pair is the number of rows that hold it linked, so
    rows that repeat a document count each.  Null and empty texts, and those that a
    tokenizer doesn't give back byte by byte, have no tokens.  ``work_dir`` is a folder
    that all executors share.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    held = cut_lineage(texts.select("text").mapInArrow(_pair_counter(definition, model), "pair long, docs long"), f"{work_dir}/pairs")
    size_b = _aligner(definition, model).size_b
    counted, parts = count_pairs(held, work_dir)
    zeros = [F.lit(0).cast("long").alias(x) for x in _SUMS]
    rows = texts.select("*", *zeros)
    step = max(1, TABLE_PAIRS // HASHED_PAIRS)
    for turn, table in enumerate(_tables(counted, parts, size_b)):
        shared, last = spark.sparkContext.broadcast(table), (turn + 1) * step >= parts

        def look_up(tables: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for table in tables:
                for part in slices(table.column("text"), SLICE_BYTES):
                    own = table.slice(part.start, part.stop - part.start)
                    found = Slice(_aligner(definition, model), own.column("text"), written=last)
                    words = found.words
                    counts, best = shared.value.look_up(words.links)
                    stops = np.concatenate([[0], np.cumsum(words.n_links)])
                    by_word = [np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[stops]) for x in (best, counts)]
                    sums = [found.totals(x) for x in words[:4]]
                    sums += [own.column(name).to_numpy() + found.totals(x) for name, x in zip(_SUMS[4:], by_word, strict=True)]
                    columns = [own.column("doc_id"), found.groups() if last else own.column("text"), *map(pa.array, sums)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", *_SUMS])

        rows = rows.mapInArrow(look_up, rows.schema)
        if not last:
            rows = cut_lineage(rows, f"{work_dir}/counted-{turn}")
    return rows.select("doc_id", *_SUMS, F.col("text").alias("groups"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``align_documents`` over the whole ``documents`` table, with a digest of each document's groups."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, PIECE_MODEL), "rb") as file:
        model = file.read()
    aligned = align_documents(read_corpus(spark, tables_dir, "documents"), definition, model, run_dir(spark, "alignment"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.select("doc_id", *_SUMS, digest.alias("groups_sha256"))
