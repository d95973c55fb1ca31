"""Quality and language classifiers: held-out accuracy on the corpus tables, odd rows made up here."""

import os

from pyspark.sql import functions as F

from yardbook.llm.language_id import document_languages, learn_prototypes, predict_language
from yardbook.llm.quality import document_quality, learn_quality, score_quality
from yardbook.llm.tables import read_corpus

ODD = [(1, None), (2, ""), (3, " \n"), (4, "123 !!"), (None, "the cat"), (6, "a" * 300000), (6, "\U00020000 x")]


def test_held_out_quality(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    found = document_quality(spark, tables).where("held_out")
    marked = found.join(read_corpus(spark, tables, "labels").where("quality is not null"), "doc_id")
    right = marked.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("share"))
    assert {r.quality: r.share > 0.9 for r in right.collect()} == {0: True, 1: True}


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(*r, "x", 1.0) for r in ODD], "doc_id long, text string, quality string, quality_score double")
    labels = spark.createDataFrame([(4, 0), (6, 1), (6, 1), (9, 1), (None, 1), (2, None)], "doc_id long, quality int")
    for marked in (labels, labels.where("quality = 1"), labels.limit(0)):
        scored = score_quality(docs, learn_quality(docs, marked)).collect()
        assert len(scored) == len(ODD) and all(0 <= r.quality_score <= 1 for r in scored)
    assert score_quality(docs.limit(0), learn_quality(docs, labels)).collect() == []


def test_quality_is_learned_from_every_label(spark):
    # Made-up texts; the bad ones are those whose ids have the largest hashes.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    docs = spark.range(22_000).select(F.col("id").alias("doc_id")).withColumn("bad", place > int(0.96 * (1 << 30)))
    docs = docs.withColumn("text", F.when(F.col("bad"), "## 404 || >> $$").otherwise(F.concat(F.lit("The sale went well on day "), "doc_id")))
    labels = docs.select("doc_id", (~F.col("bad")).cast("int").alias("quality"))
    scored = score_quality(docs, learn_quality(docs, labels))
    assert scored.where((F.col("quality_score") < 0.5) != F.col("bad")).count() == 0


def test_held_out_languages(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, tables).where("held_out").join(read_corpus(spark, tables, "documents"), "doc_id")
    right = found.where("lang is not null and lang_pred <> 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")))
    assert right.first()[0] > 0.97


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame([(*r, "en", "x") for r in ODD] + [(8, "der", None, "x")], "doc_id long, text string, lang string, score string")
    found = predict_language(docs, *learn_prototypes(docs)).collect()
    assert sorted(r.lang_pred for r in found) == ["en"] * 4 + ["und"] * 4
    unlearned = predict_language(docs, *learn_prototypes(docs.where("lang is null"))).collect()
    assert {(r.lang_pred, r.score) for r in unlearned} == {("und", 0.0)}
