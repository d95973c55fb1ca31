"""Exact duplicates against a dictionary of texts, on made-up rows."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from yardbook.llm.exact_dedup import exact_duplicates
from yardbook.llm.fingerprints import golomb_decode, golomb_encode

COLUMNS = "doc_id long, text string, text_sha256 string, row int"


def expected(rows):
    groups = defaultdict(list)
    for at, (doc_id, text, *_) in enumerate(rows):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, at))
    out = []
    for packed, members in groups.items():
        best = min(m[:3] for m in members)
        keep = None if best[1] else best[2]
        digest = hashlib.sha256(packed.encode()).hexdigest()
        out += [(None if m[1] else m[2], keep, len(members), digest) for m in members]
    return sorted(out, key=str)


@pytest.mark.parametrize("numbers", [[], [0], [2**64 - 1], [0, 1, 2, 2**63, 2**64 - 1], range(0, 9000, 7)])
def test_golomb_round_trip(numbers):
    values = np.array(numbers, np.uint64)
    assert np.array_equal(golomb_decode(golomb_encode(values)), values)


def test_matches_a_dictionary_of_texts(spark, tmp_path):
    # Made-up texts: copies that differ in white space, nulls, empty and repeated rows, a no-break space.
    texts = ["a b", "ab", "a b", "", None, " \n", "é x", "éx ", "long " * 5000, "one", "two", "two"]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)] + [(3, "", "x", 1), (None, "one", "x", 1), (None, None, None, None)]
    rows += [(100 + i, "same  text" if i % 2 else "same text", "x", 0) for i in range(300)]
    df = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = exact_duplicates(df, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(rows)
    kept = [r.text_sha256 for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len({r.text_sha256 for r in got})
    assert all(r.keep_id == r.doc_id for r in got if r.kept)


def test_empty_table(spark, tmp_path):
    assert exact_duplicates(spark.createDataFrame([], COLUMNS), str(tmp_path)).collect() == []
