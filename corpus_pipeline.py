"""Clean a text corpus and pack it for training.

Each stage reads all that the one before it kept.  The stages drop low-quality documents,
exact copies and near copies, cut passages that an earlier document has, and pack what is
left into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardbook.llm.exact_dedup import exact_duplicates
from yardbook.llm.ngram_join import similar_documents
from yardbook.llm.packing import default_tokenizer, pack_documents
from yardbook.llm.quality import learn_quality, score_quality
from yardbook.llm.substring_dedup import remove_repeats
from yardbook.llm.tables import kept_documents, read_corpus
from yardbook.workspace import cut_lineage, run_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    model = learn_quality(docs, read_corpus(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of documents that are equal but for white space."""
    return kept_documents(docs, exact_duplicates(docs, run_dir(spark, "pipeline-exact")))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of documents that share most of their word 5-grams."""
    return kept_documents(docs, similar_documents(docs, run_dir(spark, "pipeline-similar")))


def documents_without_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that an earlier one has; those with no word left are dropped."""
    return remove_repeats(docs).where("n_removed < n_words").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return pack_documents(docs, default_tokenizer(), run_dir(spark, "pipeline-packed"), keep_ids=True)


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("repeated passages", documents_without_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder; each stage's result is written and read again."""
    docs, work_dir = read_corpus(spark, sf_dir, "documents"), run_dir(spark, "pipeline")
    for step, (_, stage) in enumerate(STAGES):
        docs = cut_lineage(stage(spark, docs, sf_dir), f"{work_dir}/stage-{step}")
    return docs
