"""Similar vectors against all cosines, on made-up rows."""

import numpy as np
import pyarrow as pa

from yardbook.llm import embedding_dedup
from yardbook.llm.embedding_dedup import similar_vectors

COLUMNS = "vec_id long, embedding array<float>, label int, row string"


def expected(rows):
    vectors = [np.array([np.nan if x is None else x for x in (r[1] or [])], np.float32).astype(float) for r in rows]
    good = [len(v) == 16 and np.isfinite(v).all() and v.any() for v in vectors]
    unit = np.array([v / np.linalg.norm(v) if ok else np.zeros(16) for v, ok in zip(vectors, good)])
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    reach = np.eye(len(rows), dtype=bool) | near
    while not np.array_equal(more := reach @ reach, reach):
        reach = more
    ids = [min((rows[j][0] for j in np.flatnonzero(r) if rows[j][0] is not None), default=None) for r in reach]
    return sorted(((r[0], int(near[i].sum()), ids[i]) for i, r in enumerate(rows)), key=str)


def test_matches_all_cosines(spark, tmp_path, monkeypatch):
    # Made-up vectors: clusters of several widths, copies, and every kind of unusable vector.
    rnd = np.random.default_rng(0)
    rows = []
    for size, noise in [(1, 0)] * 60 + [(2, 0.05)] * 20 + [(6, 0.08)] * 10 + [(90, 0.02)]:
        centre = rnd.standard_normal(16)
        centre /= np.linalg.norm(centre)
        rows += [centre * rnd.uniform(0.5, 9) + rnd.standard_normal(16) * noise for _ in range(size)]
    rows = [(i, [float(x) for x in v], 0, "clash") for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [1.0] * 15 + [float("inf")], [1.0] * 3]
    rows += [(1000 + i, v, None, None) for i, v in enumerate([*odd, [-1e30] * 16, [-1.0] * 16])]
    rows += [(2000 + i, rows[0][1], 1, "copy") for i in range(5)] + [(5, rows[5][1], 0, "again"), (None, rows[6][1], 0, "")]
    monkeypatch.setattr(embedding_dedup, "TASK_VECTORS", 60)
    monkeypatch.setattr(embedding_dedup, "LEAF_VECTORS", 20)
    got = similar_vectors(spark.createDataFrame(rows, COLUMNS).repartition(3), str(tmp_path)).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=str) == expected(rows)
    assert sorted(r.component_id for r in got if r.kept) == sorted({r.component_id for r in got if r.component_id is not None})


def test_vectors_of_every_length_link(spark, tmp_path, monkeypatch):
    # Made-up vectors of three lengths: pairs of neighbours, and a copy of each first vector.
    rnd = np.random.default_rng(1)
    rows = []
    for width, pairs in ((16, 60), (24, 40), (3, 1)):
        centres = rnd.standard_normal((pairs, width))
        near = centres + rnd.standard_normal((pairs, width)) * 0.01
        rows += [(v.tolist(), width) for v in [*centres, *near, centres[0]]]
    monkeypatch.setattr(embedding_dedup, "TASK_VECTORS", 60)
    monkeypatch.setattr(embedding_dedup, "LEAF_VECTORS", 20)
    df = spark.createDataFrame([(i, v, w, "") for i, (v, w) in enumerate(rows)], COLUMNS).repartition(3)
    got = {r.vec_id: r for r in similar_vectors(df, str(tmp_path)).collect()}
    first = 0
    for pairs in (60, 40, 1):
        members = [[first + i, first + pairs + i] for i in range(pairs)]
        members[0].append(first + 2 * pairs)
        for group in members:
            assert [(got[i].n_links, got[i].component_id) for i in group] == [(len(group) - 1, group[0])] * len(group)
        first += 2 * pairs + 1


def test_lone_pairs_among_vectors_that_share_a_direction(spark, tmp_path, monkeypatch):
    # Made-up pairs at a cosine of 0.905; vectors of different pairs have one of about 0.8.
    rnd = np.random.default_rng(2)
    one, other = rnd.standard_normal((2, 3000, 192))
    one[:, 0] = other[:, 0] = 0
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    vectors = np.concatenate([one, 0.525 * one + np.sqrt(1 - 0.525**2) * other]) * np.sqrt(0.2)
    vectors[:, 0] = np.sqrt(0.8)
    monkeypatch.setattr(embedding_dedup, "LEAF_VECTORS", 64)
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(6000), "embedding": vectors.tolist()}))
    got = {r.vec_id: r.component_id for r in similar_vectors(df, str(tmp_path)).collect()}
    assert sum(got[i] != got[i + 3000] for i in range(3000)) <= 3


def test_empty_table(spark, tmp_path):
    assert similar_vectors(spark.createDataFrame([], COLUMNS), str(tmp_path)).collect() == []
