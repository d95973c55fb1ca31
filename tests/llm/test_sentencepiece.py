"""The shared-prefix search against the SentencePiece library and against all segmentations."""

import os
import random

import pytest
from pyspark.sql import functions as F

from yardbook.llm.sentencepiece import MODEL, Lattice, decode_documents, encode_documents

needs_model = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


@needs_model
def test_same_ids_and_texts_as_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library, rnd = SentencePieceProcessor(model_proto=model()), random.Random(0)
    # Made-up texts of frequent letters, marks, control strings and characters without a piece.
    texts = ["".join(rnd.choices(" \n\tabetinhor▁éß漢😀<|>", k=rnd.randint(0, 60))) for _ in range(400)]
    texts += ["", None, " ", "the  quick brown fox", "<s> </s> <0x0A> <unk>", "e" * 3000, "in the end " * 9000]
    rows = [(i % 300, text, "clash", 1) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded int").repartition(3)
    got = decode_documents(encode_documents(df, model()), model()).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids)
    checked = encode_documents(df.withColumn("restored", F.lit("clash")), model(), check=True).collect()
    assert sorted((r.text or "", r.restored) for r in checked) == sorted((r.text or "", r.decoded == (r.text or "")) for r in got)
    assert decode_documents(encode_documents(df.limit(0), model()), model()).collect() == []


def test_best_scores_of_all_segmentations():
    rnd = random.Random(1)
    scores = {"".join(rnd.choices("abc", k=rnd.randint(1, 4))): -rnd.random() * 9 for _ in range(40)}
    lattice = Lattice(scores, merges=False)

    def best(word):
        if not word:
            return 0.0
        ends = [i for i in range(1, len(word) + 1) if word[:i] in scores or i == 1]
        return max(scores.get(word[:i], lattice.unknown) + best(word[i:]) for i in ends)

    words = sorted({"".join(rnd.choices("abcd", k=rnd.randint(1, 9))) for _ in range(200)})
    for word, pieces in lattice.segment(words):
        assert "".join(pieces) == word
        assert sum(scores.get(p, lattice.unknown) for p in pieces) == pytest.approx(best(word))
