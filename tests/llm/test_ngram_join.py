"""Similar documents against a comparison of all pairs, on made-up rows."""

import random

import numpy as np

from yardbook.llm import ngram_join
from yardbook.llm.linking import connected_components
from yardbook.llm.ngram_join import similar_documents
from yardbook.llm.words import batches, sequence_hashes, word_hashes

COLUMNS = "doc_id long, text string, row int, bands string"


def grams(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [grams(r[1]) for r in rows]
    near = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    ids = {}
    for start in range(len(rows)):
        seen, stack = {start}, [start]
        while stack:
            for j in near[stack.pop()]:
                if j not in seen:
                    seen.add(j)
                    stack.append(j)
        ids[start] = min((rows[i][0] for i in seen if rows[i][0] is not None), default=None)
    return sorted(((r[0], ids[i], len(near[i])) for i, r in enumerate(rows)), key=str)


def made_up_rows():
    """Made-up documents: near copies of a few bases, exact copies, short, empty and null texts."""
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("abcdefgh", k=4))
    rows = []
    for _ in range(6):
        base = [word() for _ in range(120)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = word()
            rows.append((len(rows), rnd.choice([" ", "\n"]).join(copy), 0, "clash"))
    odd = ["", None, " ", "one two", "one  two", "two one", "a b c d e", "a b c d e", "x " * 30000, "é x"]
    rows += [(1000 + i, t, None, None) for i, t in enumerate(odd)]
    return rows + [(3, rows[3][1], 0, "repeated"), (None, rows[9][1], 0, "no id"), (None, "alone here", 0, "no id")]


def test_matches_all_pairs(spark, tmp_path, monkeypatch):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, COLUMNS).repartition(3)
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", 3 * ngram_join.LEAST_BYTES)
    got = similar_documents(df, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.class_id, r.n_links) for r in got), key=str) == expected(rows)
    kept = [r for r in got if r.kept]
    assert all(r.doc_id == r.class_id for r in kept)
    assert {r.class_id for r in got} == {r.class_id for r in kept}


def test_empty_table(spark, tmp_path):
    assert similar_documents(spark.createDataFrame([], COLUMNS), str(tmp_path)).collect() == []


def test_components_of_a_long_chain(spark, tmp_path):
    order = random.Random(3).sample(range(60), 60)
    edges = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:])] + [(100, 101), (102, 102)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges, str(tmp_path)).collect()}
    assert got == {i: 0 for i in range(60)} | {100: 100, 101: 100}


def test_sequence_hashes_agree_with_words():
    texts = ["a b c a b c", "", " b  c ", None, "c a b\tc", "ab c"]
    (_, run), = batches(texts)
    words, bounds = word_hashes(run)
    split = [w for t in run for w in t.split()]
    assert np.array_equal(np.diff(bounds), [len(t.split()) for t in run])
    assert len(set(words)) == len(set(split)) and len(set(zip(split, words))) == len(set(split))
    pairs = sequence_hashes(words, np.arange(len(words)), np.repeat(bounds[1:], np.diff(bounds)), 2)
    text_of = np.repeat(np.arange(len(run)), np.diff(bounds))
    plain = [tuple(split[i : i + 2]) if i + 1 < len(split) and text_of[i] == text_of[i + 1] else (split[i],) for i in range(len(split))]
    assert len(set(zip(plain, pairs))) == len(set(plain)) == len(set(pairs))
