"""Near-duplicate embeddings, found with a forest of random-projection trees.

Each tree splits the vectors at the median of a random projection, and again within each
half; vectors close to a cut go to both sides.  The first cuts are learned from a bounded
sample and deal all vectors to tasks; the tasks go on splitting what they hold, compare
the vectors within each leaf and join those that are similar enough.  The links inside
the groups found that way are then counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.linking import connected_components, in_block_pairs
from yardbook.llm.tables import hashed_sample, read_corpus
from yardbook.workspace import cut_lineage, run_dir

THRESHOLD = 0.9
RECALL = 0.999
# Vectors that the first cuts are learned from, at most; the cuts then apply to all vectors.
SAMPLE = 20_000
# Vectors of the sample that the number of trees is measured on, at most.
PROBES = 500
# Vectors that one task splits and compares; vectors that a leaf compares with each other.
TASK_VECTORS = 16_384
LEAF_VECTORS = 256
# Width of the overlap at a cut, as a share of the projections' spread.
OVERLAP = 0.2


def tree_count(threshold: float, recall: float, vectors: int) -> int:
    """Trees needed to bring a pair at the threshold into one leaf, if vectors spread evenly in all directions.

    A cut parts such a pair when its projections, whose difference has a spread of
    ``sqrt(2 - 2 * threshold)`` times that of the vectors, fall beyond the overlap on both sides.
    """
    spread = math.sqrt(2 - 2 * threshold)
    edge = 2 * OVERLAP / spread
    beyond = math.exp(-edge * edge / 2) / math.sqrt(2 * math.pi) - edge * math.erfc(edge / math.sqrt(2)) / 2
    parted = min(0.5, 2 * spread * beyond / math.sqrt(2 * math.pi))
    depth = max(1.0, math.log2(max(2, vectors / LEAF_VECTORS)))
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - (1 - parted) ** depth + 1e-12)))


def _direction(tree: int, path: int, width: int) -> np.ndarray:
    return np.random.default_rng([tree, path]).standard_normal(width)


def _halves(
    vectors: np.ndarray, direction: np.ndarray, cut: float | None = None
) -> tuple[float, np.ndarray, np.ndarray]:
    """Split at the median projection, or at ``cut``; rows near the cut are in both halves."""
    along = vectors @ direction
    cut = float(np.median(along)) if cut is None else cut
    # The overlap follows the spread of unit vectors in any direction, not that of this node's
    # vectors, so that a tight group is never torn apart.
    margin = OVERLAP * np.linalg.norm(direction) / math.sqrt(len(direction))
    return cut, np.flatnonzero(along <= cut + margin), np.flatnonzero(along >= cut - margin)


def _together(sample: np.ndarray, probes: np.ndarray, count: int, threshold: float, tree: int) -> np.ndarray:
    """For each probe, a row of the sample, the chance that a tree keeps it with a partner at the threshold.

    The tree is grown on the sample as it would be on all ``count`` vectors.  Half the
    difference of a pair may point anywhere; a cut parts the pair if that half reaches beyond
    the overlap from the pair's middle.  Where the sample runs out, the levels that are left
    are taken to be like the last one.
    """
    chance, scale = np.ones(len(probes)), count / len(sample)
    waiting = [(1, np.arange(len(sample)), np.arange(len(probes)), 0.5, 1.0)]
    while waiting:
        path, held, own, share, kept = waiting.pop()
        size = len(held) * scale
        if not len(own) or size <= LEAF_VECTORS:
            continue
        if scale > 1 and len(held) < 64:
            chance[own] *= kept ** (math.log(size / LEAF_VECTORS) / -math.log(share))
            continue
        direction = _direction(tree, path, sample.shape[1])
        cut, left, right = _halves(sample[held], direction)
        share = max(len(left), len(right)) / len(held)
        if share >= 0.9 and (size <= TASK_VECTORS or share == 1):
            continue
        unit = np.linalg.norm(direction) / math.sqrt(len(direction))
        half = unit * math.sqrt((1 - threshold) / 2)
        # The middles of pairs spread less than the vectors do.
        narrower = math.sqrt(max(0.0, 1 - half**2 / np.var(sample[held[:1000]] @ direction)))
        off = sample[probes[own]] @ direction - cut
        reach = (OVERLAP * unit + np.abs(off) * narrower) / half
        stays = np.array([1 - math.erfc(x / math.sqrt(2)) for x in reach])
        chance[own] *= stays
        waiting.append((2 * path, held[left], own[off <= 0], share, stays.mean()))
        waiting.append((2 * path + 1, held[right], own[off > 0], share, stays.mean()))
    return chance


def trees_needed(sample: np.ndarray, count: int, threshold: float, recall: float, first: int = 0) -> int:
    """Trees, numbered from ``first``, that bring a pair at the threshold into one leaf with probability ``recall``.

    Measured on vectors of the sample with one similar vector at most: those with more are
    found through any of them.
    """
    few = sample[:PROBES]
    lone = np.flatnonzero((few @ sample.T >= threshold).sum(axis=1) <= 2)
    trees, missed = 0, np.ones(len(lone))
    while len(lone) and missed.mean() > 1 - recall:
        missed *= 1 - _together(sample, lone, count, threshold, first + trees)
        trees += 1
    return max(trees, tree_count(threshold, recall, count))


def learn_cuts(sample: np.ndarray, trees: range, depth: int) -> dict[tuple[int, int], float]:
    """The first ``depth`` levels of cuts of each tree, keyed by tree and path from the root (1)."""
    cuts: dict[tuple[int, int], float] = {}

    def grow(tree: int, path: int, rows: np.ndarray) -> None:
        if path >= 1 << depth or not len(rows):
            return
        cut, left, right = _halves(sample[rows], _direction(tree, path, sample.shape[1]))
        cuts[tree, path] = cut
        grow(tree, 2 * path, rows[left])
        grow(tree, 2 * path + 1, rows[right])

    for tree in trees:
        grow(tree, 1, np.arange(len(sample)))
    return cuts


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = array.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(array), -1) if len(array) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _dealer(cuts: dict[tuple[int, int], float], forests: dict[int, tuple[range, int]]):
    """Send each vector down the first cuts of every tree for its length; nodes that no sample reached are cut at 0.

    ``forests`` has the trees for each length of vectors and the depth of their first cuts.
    """

    def deal(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            widths = pc.list_value_length(table.column("embedding")).to_numpy()
            for width in np.unique(widths):
                part = table.filter(pa.array(widths == width))
                vectors, (trees, depth) = _unit(_matrix(part.column("embedding"))), forests[int(width)]
                rows, leaves = [], []
                for tree in trees:
                    waiting = [(1, np.arange(len(vectors)))]
                    while waiting:
                        path, held = waiting.pop()
                        if path < 1 << depth and len(held):
                            direction = _direction(tree, path, vectors.shape[1])
                            _, left, right = _halves(vectors[held], direction, cuts.get((tree, path), 0.0))
                            waiting += [(2 * path, held[left]), (2 * path + 1, held[right])]
                        else:
                            rows.append(held)
                            leaves.append(np.full(len(held), (tree << 40) + path, np.int64))
                node = part.column("node").to_numpy()[np.concatenate(rows)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(leaves)), pa.array(node)], ["leaf", "node"])

    return deal


def _connected(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """For each vector, the first one it is connected with; similarities are held for 1024 rows at a time."""
    roots = np.arange(len(vectors))
    while True:
        new = roots.copy()
        for start in range(0, len(vectors), 1024):
            near = vectors[start : start + 1024] @ vectors.T >= threshold
            lowest = np.where(near, new[None, :], len(vectors)).min(axis=1)
            new[start : start + 1024] = np.minimum(new[start : start + 1024], lowest)
        new = new[new]
        if np.array_equal(new, roots):
            return roots
        roots = new


def _linker(threshold: float):
    """Go on splitting the vectors of a task, compare each leaf and link what is connected."""

    def link(key: tuple, table: pa.Table) -> pa.Table:
        leaf = key[0].as_py()
        node, vectors = table.column("node").to_numpy(), _unit(_matrix(table.column("embedding")))
        waiting, members, roots = [(leaf & ((1 << 40) - 1), np.arange(len(node)))], [], []
        while waiting:
            path, held = waiting.pop()
            if len(held) > LEAF_VECTORS:
                _, left, right = _halves(vectors[held], _direction(leaf >> 40, path, vectors.shape[1]))
                if max(len(left), len(right)) < 0.9 * len(held):
                    waiting += [(2 * path, held[left]), (2 * path + 1, held[right])]
                    continue
            first = _connected(vectors[held], threshold)
            linked = first != np.arange(len(held))
            members.append(held[linked])
            roots.append(held[first[linked]])
        return pa.table({"a": node[np.concatenate(members)], "b": node[np.concatenate(roots)]})

    return link


def _counter(threshold: float):
    """Count for each vector of a block the others that are similar enough."""

    def count(key: tuple, table: pa.Table) -> pa.Table:
        node, part = table.column("node").to_numpy(), table.column("part").to_numpy()
        vectors, copies = _unit(_matrix(table.column("embedding"))), table.column("copies").to_numpy()
        links = np.zeros(len(node), np.int64)
        for start in range(0, len(node), 1024):
            rows = slice(start, start + 1024)
            near = vectors[rows] @ vectors.T >= threshold
            near[np.arange(len(near)), np.arange(start, start + len(near))] = False
            if key[1].as_py() != key[2].as_py():
                near &= part[rows, None] != part[None, :]
            links[rows] = (near * copies).sum(axis=1)
        return pa.table({"node": node, "links": links})

    return count


def similar_vectors(
    vectors: DataFrame, work_dir: str, threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``threshold`` or more.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored.  A pair at the threshold meets in a leaf with probability ``recall``, closer
    pairs more surely; within the groups found, all links are counted.  Vectors link with
    others of their length only, and those that are null, empty, all zero or hold null or
    non-finite numbers with nothing.  Returns a row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable by links, itself
    included) and ``kept``, true for one row of each component.  ``work_dir`` is a folder
    that all executors share.
    """
    value, number = F.col("embedding"), lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    usable = F.forall(value, number) & F.exists(value, lambda x: x != 0)
    rows = cut_lineage(
        vectors.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.when(usable, value.cast("array<double>")).alias("embedding"),
        ),
        f"{work_dir}/vectors",
    )
    distinct = rows.where("embedding is not null").groupBy("embedding").agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    distinct = cut_lineage(distinct, f"{work_dir}/distinct")

    forests, cuts, planted = {}, {}, 0
    for width, count in distinct.groupBy(F.size("embedding")).count().collect():
        trees, depth = range(planted, planted + 1), max(0, math.ceil(math.log2(count / TASK_VECTORS)))
        if count > LEAF_VECTORS:
            alike = distinct.where(F.size("embedding") == width)
            sample = _unit(_matrix(hashed_sample(alike, "node", SAMPLE).select("embedding").toArrow().column(0)))
            trees = range(planted, planted + trees_needed(sample, count, threshold, recall, planted))
            if known := min(depth, int(math.log2(SAMPLE / 64))):
                cuts |= learn_cuts(sample, trees, known)
        forests[width], planted = (trees, depth), trees.stop
    leaves = distinct.select("node", "embedding").mapInArrow(_dealer(cuts, forests), "leaf long, node long")
    dealt = in_block_pairs(leaves.withColumn("size", F.lit(1)), "leaf", "node", "size", TASK_VECTORS)
    held = dealt.select("leaf", "low", "high", "node").join(distinct.select("node", "embedding"), "node")
    edges = held.groupBy("leaf", "low", "high").applyInArrow(_linker(threshold), "a long, b long")
    groups = connected_components(edges, f"{work_dir}/groups")

    members = in_block_pairs(groups.withColumn("size", F.lit(1)), "root", "node", "size", TASK_VECTORS)
    held = members.select("root", "low", "high", "node", "part").join(distinct, "node")
    links = held.groupBy("root", "low", "high").applyInArrow(_counter(threshold), "node long, links long")
    links = links.groupBy("node").agg(F.sum("links").alias("links"))

    labels = distinct.join(links, "node", "left").join(groups, "node", "left")
    others = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    labels = labels.select("embedding", others.alias("n_links"), F.coalesce("root", "node").alias("root"))
    placed = rows.join(labels, "embedding", "left")
    placed = placed.select("row", "vec_id", "n_links", F.coalesce("root", "row").alias("root"))
    firsts = placed.groupBy("root").agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", "row")).alias("first"))
    return placed.join(firsts, "root").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("first.vec_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``similar_vectors`` over the whole ``embeddings`` table of a folder."""
    return similar_vectors(read_corpus(spark, tables_dir, "embeddings"), run_dir(spark, "embedding-dedup"))
