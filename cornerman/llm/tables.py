"""Reading the stored corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_fold(doc_id: Column | str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``
    (null for a null id)."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(col.cast("string").cast("binary")) % folds


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document is in ``fold``; a null id is in none."""
    return F.coalesce(id_fold(doc_id, folds) == fold, F.lit(False))
