"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(doc_id, text, label)`` for at most ``most`` labelled ids, chosen by
    hash. Rows with a null id, label or text are left out; an id labelled
    more than once keeps its largest label."""
    chosen = (
        labels.groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
        .filter("doc_id is not null and label is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    # At most ``most`` rows of two numbers, so it may be broadcast.
    return docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
