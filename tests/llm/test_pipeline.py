"""The corpus pipeline over made-up documents: what each stage keeps."""

import os
import random

import pytest

from corpus_pipeline import STAGES, run

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages_keep_clean_documents(spark, tmp_path):
    # Made-up prose, and junk that repeats symbols; copies, near copies, a shared passage, odd rows.
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abcdefghij", k=rnd.randint(2, 7)))
    texts = [" ".join(word() for _ in range(80)) + "." for _ in range(60)]
    junk = [" ".join(word().upper() + "!!###" for _ in range(80)) for _ in range(40)]
    shared = " ".join(word() for _ in range(55))
    docs = [(i, t, "en", "s", 1) for i, t in enumerate(texts)] + [(100 + i, t, "en", "s", None) for i, t in enumerate(junk)]
    docs += [(200, texts[0].replace(" ", "\n"), None, None, 1), (201, texts[1] + " end", "", "", 1), (1, texts[1], "en", "s", 1)]
    docs += [(300, f"{texts[2][:90]} {word()} {shared} {word()}.", "en", "s", 1), (301, f"{word()} {word()} {shared}", "en", "s", 1)]
    docs += [(400, None, None, None, None), (None, " ".join(word() for _ in range(70)), None, None, None)]
    labels = [(i, int(i < 100), 0) for i in [*range(60), *range(100, 140)]]
    columns = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(docs, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    given = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept, stage_docs = [], given
    for at, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, stage_docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage-{at}"))
        stage_docs = spark.read.parquet(str(tmp_path / f"stage-{at}"))
        assert stage_docs.columns == given.columns
        kept.append(sorted(r.doc_id for r in stage_docs.collect() if r.doc_id is not None and r.doc_id != 400))
    good = [*range(60), 200, 201, 300, 301]
    assert kept[0] == sorted([*good, 1])
    assert kept[1] in ([i for i in good if i != 200], [i for i in good if i != 0])
    assert kept[2] == [i for i in kept[1] if i != 201]
    assert kept[3] == kept[2]
    assert len({r.doc_id for r in run(spark, str(tmp_path)).collect()} - {None, 400}) == len(kept[3])
