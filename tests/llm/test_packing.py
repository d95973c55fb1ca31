"""Packing against the tokenizer itself, on made-up rows."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from yardbook.llm.packing import default_tokenizer, pack_documents, plan_packing

COLUMNS = "doc_id long, text string, length string, task int"


@pytest.mark.parametrize("counts", [{}, {1024: 3}, {600: 5, 400: 7, 30: 100, 1: 9}, {342: 9, 341: 9}, {n: 50 for n in range(1, 1025)}])
def test_plan_places_every_piece_once(counts):
    bins, placed = defaultdict(list), defaultdict(list)
    for run in plan_packing(counts, 1024):
        for i in range(run.pieces):
            placed[run.length].append(run.first_rank + i)
            bins[run.bin + i // run.per_bin].append((run.offset + i % run.per_bin * run.length, run.length))
    assert {k: sorted(v) for k, v in placed.items()} == {k: list(range(n)) for k, n in counts.items()}
    for held in bins.values():
        assert [at for at, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 1024
    assert len(bins) <= 1.05 * sum(k * n for k, n in counts.items()) / 1024 + 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_ids_are_the_tokenizers(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    # Made-up texts with white space of every kind, control strings, nulls and a very long word.
    texts = ["", None, " a  b \n c", "it's <|endoftext|> don't", "a  <|endoftext|>\n b", "é   x \x1c y", "word " * 3000, "x" * 5000, " ", "a\t b  "]
    texts += [f"text number {i} " * (i % 90) for i in range(300)]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(3, "again", "", 0), (None, "no id", "", 0)]
    df = spark.createDataFrame(rows, COLUMNS).repartition(4)
    got = pack_documents(df, default_tokenizer(), str(tmp_path), keep_ids=True).collect()
    expected = sorted((tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows))
    docs, bins = defaultdict(list), defaultdict(list)
    for r in got:
        docs[r.doc_id].append((r.piece, r.start, list(np.frombuffer(r.ids, "<u4"))))
        bins[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4 <= 1024 and r.ids_crc32 == zlib.crc32(r.ids)
        assert r.piece == 0 or r.length == 1024
    whole = [[i for _, _, ids in sorted(v) for i in ids] for k, v in docs.items() if k != 3]
    assert sorted(whole + [ids for _, _, ids in docs[3]]) == expected
    for held in bins.values():
        assert [at for at, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:i]) for i in range(len(held))]
    total = sum(len(x) for x in expected)
    assert len(bins) <= total / 1024 + 2


def test_empty_table(spark, tmp_path):
    if "TOKENIZER_DIR" in os.environ:
        assert pack_documents(spark.createDataFrame([], COLUMNS), default_tokenizer(), str(tmp_path)).collect() == []
