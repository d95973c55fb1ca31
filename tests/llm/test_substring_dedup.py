"""Removal of repeated passages against a dictionary of all windows, on made-up rows."""

import hashlib
import random
import re

from yardbook.llm import substring_dedup
from yardbook.llm.substring_dedup import SuffixAutomaton, remove_repeats

COLUMNS = "doc_id long, text string, block string, n_words string"


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def expected(rows, n=13):
    first = {}
    for doc_id, text, *_ in rows:
        words, order = split(text), float("inf") if doc_id is None else doc_id
        for i in range(len(words) - n + 1):
            window = tuple(words[i : i + n])
            first[window] = min(first.get(window, order), order)
    out = []
    for doc_id, text, *_ in rows:
        words, order = split(text), float("inf") if doc_id is None else doc_id
        gone = {i + k for i in range(len(words) - n + 1) if first[tuple(words[i : i + n])] < order for k in range(n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    """Made-up documents that share passages of many lengths with different neighbours; few distinct words."""
    rnd = random.Random(2)
    word = lambda: rnd.choice("a b c d é f gh i j".split(" ")) + rnd.choice("xyz")
    passages = [[word() for _ in range(rnd.randint(11, 60))] for _ in range(12)]
    rows = []
    for i in range(160):
        words = []
        for _ in range(rnd.randint(0, 4)):
            start = rnd.choice([0, 0, 3])
            words += [word() for _ in range(rnd.randint(0, 20))] + rnd.choice(passages)[start:]
        rows.append((i * 7 % 160, rnd.choice([" ", "\n", "  "]).join(words), "clash", None))
    odd = [None, "", " \n", "x " * 500, "x " * 400, "one two " * 300, passages[0][0]]
    rows += [(1000 + i, text, "clash", "") for i, text in enumerate(odd)]
    return rows + [(3, rows[5][1], "same id", ""), (None, rows[5][1], "no id", ""), (None, rows[5][1], "no id", "")]


def test_matches_a_dictionary_of_windows(spark, monkeypatch):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, COLUMNS).repartition(4)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 9000)
    got = remove_repeats(df).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got), key=str) == expected(rows)
    for row in got:
        assert hashlib.sha256(" ".join(split(row.text)).encode()).hexdigest() == row.kept_sha256
        assert row.n_removed or row.text in {r[1] or "" for r in rows}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], COLUMNS)).collect() == []


def test_automaton_knows_every_run():
    rnd = random.Random(0)
    for _ in range(60):
        added = [[rnd.choice([b"a", b"b", b"c"]) for _ in range(rnd.randint(1, 12))] for _ in range(rnd.randint(1, 5))]
        automaton = SuffixAutomaton()
        for words in added:
            automaton.add(words)
        runs = {tuple(w[i:j]) for w in added for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
        text = [rnd.choice([b"a", b"b", b"c", b"d"]) for _ in range(30)]
        longest = [max((k for k in range(1, i + 2) if tuple(text[i + 1 - k : i + 1]) in runs), default=0) for i in range(30)]
        assert automaton.matches(text) == longest
