"""Dealing documents to shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, with
no table of ring positions. When a shard is added, the only documents that
move are those the new shard takes, about one in the new number of shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cornerman.llm.tables import read_corpus
from cornerman.operators.ordinal import materialize
from cornerman.session import ship_package

N_SHARDS = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key: follow the key's pseudo-random
    jumps to ever larger shard numbers, and stay at the last below ``shards``."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    going = np.arange(len(keys))
    while len(going):
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[going] >> np.uint64(33)).astype(np.float64) + 1
        landed = ((shard[going] + 1) * (2.0**31 / draw)).astype(np.int64)
        going, landed = going[landed < shards], landed[landed < shards]
        shard[going] = landed
    return shard


def shard_column(key: Column, shards: int) -> Column:
    """Shard number (from 0) of a long key column; a null key counts as 0."""

    @F.arrow_udf("int")
    def shard(keys: pa.Array) -> pa.Array:
        values = keys.fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array(jump_hash(values.astype(np.int64).view(np.uint64), shards), pa.int32())

    return shard(key)


def _numbered(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Add each row's place among the rows of its shard in this task."""
    seen = np.zeros(shards, np.int64)
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        place = np.zeros(len(shard), np.int64)
        for s in np.unique(shard):
            own = np.flatnonzero(shard == s)
            place[own] = seen[s] + np.arange(len(own))
            seen[s] += len(own)
        yield batch.append_column("place", pa.array(place))


def deal(docs: DataFrame, shards: int = N_SHARDS, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to a table of narrow rows.

    ``slot`` numbers each shard's rows from 0 without gaps, so that a row is
    found by shard and slot. ``grown_shard`` is where the row belongs once
    there is one shard more. Rows with equal or null keys share a shard, as
    the key decides; their slots differ. A row's place within its task is
    stored first, and each task's first slot follows from counts per task and
    shard, so no shard is ever gathered or sorted in one place.
    """
    ship_package(docs.sparkSession)
    extra = {"shard": shard_column(F.col(key), shards), "grown_shard": shard_column(F.col(key), shards + 1)}
    dealt = docs.drop("shard", "grown_shard", "slot", "place", "task").withColumns(extra)
    dealt = dealt.withColumn("task", F.spark_partition_id())
    kind = StructType([*dealt.schema.fields, StructField("place", LongType())])
    stored = materialize(dealt.mapInArrow(lambda b: _numbered(b, shards), kind), "shard-places")
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        stored.groupBy("task", "shard")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("task", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    return (
        stored.join(firsts, ["task", "shard"])
        .withColumn("slot", F.col("first") + F.col("place"))
        .drop("first", "place", "task")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document's shard and slot, with its size and checksum."""
    docs = read_corpus(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return deal(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
