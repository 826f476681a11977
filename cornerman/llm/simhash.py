"""Near-duplicate documents by SimHash fingerprints searched with BK-trees.

Every text gets a 64-bit fingerprint of its word shingles; two fingerprints
link when they differ in at most a few bits, and linked documents form groups.

Fingerprints are dealt to shards so that any linked pair meets in one: the 64
bits fall into ``radius + 4`` blocks, and at least four of these agree in a
linked pair, so each fingerprint goes to one shard for every choice of four
blocks. Within a shard a BK-tree holds the fingerprints, each child under the
Hamming distance to its parent, and a search only follows edges within the
radius. Shards hold distinct fingerprints alone, and those of one shard can
only differ in the bits outside its four blocks, so a shard stays bounded
however many copies the corpus holds. Trees are built where their shard lands
rather than broadcast, as nothing bounds the number of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.llm.tables import read_corpus
from cornerman.operators.graph import connected_components
from cornerman.operators.ordinal import materialize
from cornerman.session import ship_package

BLOCKS_AGREED = 4
#: Shingles hashed at a time, so that a very long text needs no more memory.
SLICE = 1 << 16


def fingerprint(text: bytes, size: int) -> int:
    """SimHash of the word shingles of ``text``: a bit is 1 if it is set in
    over half of the shingles' XXH64 hashes (seed 42). Without a word it is 0."""
    words = text.lower().split()  # bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[size - 1 :] or ends[-1:]
    digest, total, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(last)
    for k in range(0, n, SLICE):
        hashes = [digest(line[a:b], 42) for a, b in zip(starts[k : k + SLICE], last[k : k + SLICE])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > n).tobytes(), "big", signed=True)


def fingerprint_column(text: Column | str, size: int = 3) -> Column:
    """The fingerprint of a text column as a signed long; null texts give 0."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            raw = pc.fill_null(texts, "").cast(pa.large_binary())
            yield pa.array((fingerprint(t.as_py(), size) for t in raw), pa.int64())

    return fingerprints(text)


def block_masks(radius: int) -> list[int]:
    """One mask for every choice of blocks that a linked pair may agree in."""
    n = radius + BLOCKS_AGREED
    cuts = [64 * k // n for k in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [reduce(int.__or__, c) for c in combinations(blocks, BLOCKS_AGREED)]


def tree_links(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct ``prints``, the position of the smallest one
    that links to it, directly or through others among them.

    The BK-tree is walked while it is built, a node at a time: the first
    member is the node, the others go to its child at their distance, and the
    searches follow to the children within ``radius`` of theirs.
    """
    label = np.arange(len(prints))

    def top(i: np.ndarray) -> np.ndarray:
        while True:
            up = label[i]
            if (up == i).all():
                return i
            i = label[up]

    everyone = np.arange(len(prints))
    stack = [(everyone, everyone)]
    while stack:
        members, searches = stack.pop()
        node = members[0]
        away = np.bitwise_count(prints[searches] ^ prints[node])
        tops = np.unique(top(searches[away <= radius]))
        if len(tops) > 1:
            label[tops] = tops[0]
        if len(members) == 1:
            continue
        edge = np.bitwise_count(prints[members] ^ prints[node])
        for distance in np.unique(edge[1:]):
            child = members[1:][edge[1:] == distance]
            near = searches[np.abs(away.astype(np.int16) - int(distance)) <= radius]
            if len(near):
                stack.append((child, near))
    return top(everyone)


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each shard, from rows sorted by shard; a shard may go on
    in the next batch."""
    kept = np.zeros((2, 0), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        shard, prints = rows
        first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else []
        size = np.diff(np.r_[first, len(shard)]).astype(int)
        src, dst = [], []
        for a, n in zip(np.asarray(first)[size > 1], size[size > 1]):
            own = np.unique(prints[a : a + n])  # hashes of two shards may clash, which is harmless
            to = tree_links(own, radius)
            moved = to != np.arange(len(own))
            src.append(own[moved])
            dst.append(own[to[moved]])
        empty = [np.zeros(0, np.int64)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x or empty)) for x in (src, dst)], names=["src", "dst"]
        )

    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = np.hstack([kept, np.vstack([c.to_numpy() for c in batch.columns])])
        whole = int(np.searchsorted(rows[0], rows[0, -1], "left"))
        kept = rows[:, whole:]
        yield links(rows[:, :whole])
    yield links(kept)


def fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``prints(fingerprint)`` to ``(fingerprint, group)`` for each distinct
    fingerprint that links to another; ``group`` is one of its group."""
    ship_package(prints.sparkSession)
    distinct = prints.select("fingerprint").distinct()
    shards = F.array(
        *[
            F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))))
            for k, m in enumerate(block_masks(radius))
        ]
    )
    dealt = distinct.select(F.explode(shards).alias("shard"), "fingerprint")
    links = (
        dealt.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(lambda batches: _shard_links(batches, radius), "src long, dst long")
    )
    edges = materialize(links.distinct(), "simhash-links")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(ends, edges).select(
        F.col("id").alias("fingerprint"), F.col("comp").alias("group")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 3, radius: int = 2
) -> DataFrame:
    """``(id, fingerprint, component)`` for every row of ``docs``.

    ``component`` is the smallest id reachable through linked fingerprints.
    Null and blank texts have fingerprint 0 and link like any other. Rows with
    a null id keep it and take no part in the minimum; a group of null ids
    alone has a null component. Repeated rows are all returned.
    """
    ship_package(docs.sparkSession)
    prints = materialize(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text), size).alias("fingerprint")),
        "simhash-prints",
    )
    return components_of(prints, radius)


def components_of(prints: DataFrame, radius: int) -> DataFrame:
    """Adds ``component`` to a stored table with ``id`` and ``fingerprint``."""
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    grouped = smallest.join(fingerprint_groups(prints, radius), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("group", "fingerprint").alias("group")
    )
    grouped = materialize(grouped, "simhash-groups")
    least = grouped.groupBy("group").agg(F.min("smallest").alias("component"))
    return prints.join(grouped.join(least, "group").select("fingerprint", "component"), "fingerprint")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with a single row of each near-duplicate group: that of the
    smallest id, null first. Of fully repeated rows, one stays too."""
    ship_package(docs.sparkSession)
    # Stored with a row number, which then names the same row in every later read.
    rows = docs.withColumns(
        {"_print": fingerprint_column(F.col(text), size), "_row": F.monotonically_increasing_id()}
    )
    rows = materialize(rows, "simhash-rows")
    prints = rows.select(F.struct(id_col, "_row").alias("id"), F.col("_print").alias("fingerprint"))
    surplus = components_of(prints, radius).filter("id != component").select("id._row")
    return rows.join(materialize(surplus, "simhash-surplus"), "_row", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    found = near_duplicates(read_corpus(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
