"""From raw documents to token ids for training.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written to shared storage and read again as the next stage's ``docs``. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.llm import bpe, decontaminate, lines, quality, simhash
from cornerman.llm.tables import read_corpus
from cornerman.operators.ordinal import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, accepts."""
    model = quality.learned_quality(docs, read_corpus(spark, tables_dir, "labels"))
    return quality.with_quality(docs, model, name="_quality").filter("_quality >= 0.5").select(*docs.columns)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    kept = lines.without_repeated_passages(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontaminate.with_passages(docs, read_corpus(spark, tables_dir, "benchmark"), name="_passages")
    return found.filter(F.size("_passages") == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids and the text that these decode to."""
    return bpe.with_tokens(docs, bpe.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", delete_repeated_passages),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_clear_of_benchmark),
    ("tokenization", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
