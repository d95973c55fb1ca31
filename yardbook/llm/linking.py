"""Groups of linked rows: connected components, and comparison of large groups in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.workspace import cut_lineage


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """True if every node either is a centre or points to one centre."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("centre")).unionAll(
        edges.select("b", F.lit(0), F.lit(1))
    )
    seen = roles.groupBy("node").agg(F.sum("points").alias("points"), F.max("centre").alias("centre"))
    return seen.where((F.col("points") > 1) | ((F.col("points") == 1) & (F.col("centre") == 1))).isEmpty()


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """Label linked nodes with the smallest node they reach.

    ``edges`` has long columns ``a`` and ``b``.  Returns ``node``, ``root`` for every node
    with an edge to another one; roots map to themselves.  Alternates the large-star and
    small-star steps, which need a logarithmic number of rounds; each round's edges are
    written to ``work_dir``, so a lost executor costs one round at most.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    edges = cut_lineage(edges.where("a <> b").select(high, low).distinct(), f"{work_dir}/round-0")
    step = 0
    while not _is_forest_of_stars(edges):
        both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        joined = small.unionAll(nearest.select("a", F.col("m").alias("b"))).distinct()
        edges = cut_lineage(joined, f"{work_dir}/round-{step}")
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)


def in_block_pairs(rows: DataFrame, group: str, node: str, size: str, block_size: int) -> DataFrame:
    """Deal the rows of each group to blocks so that every pair of rows meets in one block.

    A group whose ``size`` adds up to no more than ``block_size`` is one block.  A larger
    one is cut into parts by a hash of ``node`` and each pair of parts is a block, so no
    task ever holds a whole large group.  Adds ``part``, ``low`` and ``high``; a block is
    (``group``, ``low``, ``high``), and two rows of one part are to be compared only where
    ``low`` equals ``high``.
    """
    parts = rows.groupBy(group).agg(F.ceil(F.sum(size) / block_size).cast("int").alias("parts"))
    parts = parts.withColumn("parts", F.greatest("parts", F.lit(1)))
    cut = rows.join(parts, group).withColumn("part", F.pmod(F.xxhash64(node), "parts").cast("int"))
    dealt = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select(
        *rows.columns, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )


def comparable(part: np.ndarray, low: int, high: int) -> np.ndarray | None:
    """Which pairs of a block's rows to compare: None for all, else those of different parts."""
    return None if low == high else part[:, None] != part[None, :]


def local_roots(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row it is connected with."""
    roots = np.arange(len(near))
    while True:
        new = np.where(near, roots[None, :], roots[:, None]).min(axis=1)
        new = new[new]
        if np.array_equal(new, roots):
            return roots
        roots = new
