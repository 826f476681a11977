"""Hard negatives for contrastive training, from one-bit codes.

A hard negative looks almost as much like an anchor as one of its positives,
but has another label. Vectors are turned by a fixed rotation and kept as the
signs of their components, one bit each, with their norm and how well they line
up with their own signs. Bit counts then estimate an inner product, and the
Cauchy-Schwarz inequality bounds what the estimate can miss. Only candidates
whose interval reaches the wanted scores are scored exactly, in whole numbers.

Anchors and candidates meet in cells of a bounded size, first to find each
anchor's positives, then its negatives within the bands that these set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornerman.llm.tables import read_corpus
from cornerman.llm.text import splitmix
from cornerman.llm.topk import EXACT, scaled
from cornerman.operators.ordinal import materialize
from cornerman.session import ship_package, shuffle_partitions

#: Most anchors and candidates in a cell, and candidates compared at once.
ANCHORS, CANDIDATES, BLOCK = 1 << 13, 1 << 15, 1 << 13
#: Bits in which a rotated anchor's components are counted.
PLANES = 8
LOWEST, HIGHEST = -(2**63), 2**63 - 1

CODED = "id long, label long, vector array<double>, code binary, norm double, alignment double"


def rotated(rows: np.ndarray) -> np.ndarray:
    """Rows turned by a fixed rotation: random signs and a Hadamard transform, three times."""
    n, size = rows.shape
    for turn in range(3):
        rows = rows * np.where(splitmix(size, turn) >> np.uint64(63), 1.0, -1.0)
        half = 1
        while half < size:
            pairs = rows.reshape(n, -1, 2, half)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            half *= 2
        rows = rows / np.sqrt(size)
    return rows


def padded(vectors: list[np.ndarray], size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return out


def encode(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Add the code, norm and alignment of vectors of up to ``size`` components."""
    for batch in batches:
        rows = padded([np.array(v, float) for v in batch.column("vector").to_pylist()], size)
        with np.errstate(over="ignore", invalid="ignore"):
            turned, norm = rotated(rows), np.sqrt((rows * rows).sum(axis=1))
            alignment = np.abs(turned).sum(axis=1) / (np.sqrt(size) * np.where(norm > 0, norm, 1))
        code = [x.tobytes() for x in np.packbits(turned > 0, axis=1)]
        columns = [batch.column(k) for k in ("id", "label", "vector")]
        columns += [pa.array(code, pa.binary()), pa.array(norm), pa.array(alignment)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "vector", "code", "norm", "alignment"])


def _words(codes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(codes), np.uint64).reshape(len(codes), -1)


def intervals(anchor: np.ndarray, codes: np.ndarray, norm: np.ndarray, alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds that an anchor's inner product with each coded vector keeps."""
    turned = rotated(anchor[None])[0]
    size, low = len(turned), turned.min()
    step = (turned.max() - low) / (2**PLANES - 1) or 1.0
    level = np.rint((turned - low) / step).astype(np.int64)
    near = low + step * level
    # The components under a vector's positive signs, added up by bit counts.
    positive = low * np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    for bit in range(PLANES):
        plane = np.packbits((level >> bit) & 1).view(np.uint64)
        positive = positive + step * 2.0**bit * np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64)
    along = (2 * positive - near.sum()) / np.sqrt(size)
    # What lies across the signs, in both, and what the levels round away.
    across = np.sqrt(np.maximum(0, 1 - alignment**2)) * np.sqrt(np.maximum(0, near @ near - along**2))
    room = norm * (across + np.linalg.norm(turned - near) + 1e-7 * np.linalg.norm(turned)) + 1e-6
    return norm * alignment * along - room, norm * alignment * along + room


def _exact(anchor: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Whole-number scores where doubles would round, held to the range of a long."""
    whole = [int(x) for x in anchor]
    return np.array([max(LOWEST, min(HIGHEST, sum(a * int(x) for a, x in zip(whole, row)))) for row in block], np.int64)


def search_cell(anchors: pd.DataFrame, candidates: pd.DataFrame, size: int, same: bool, k: int) -> pd.DataFrame:
    """The best ``k`` candidates of the cell within each band of each anchor,
    of the anchor's own label (``same``) or of any other."""
    best = {
        (i, band): (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for i, bands in enumerate(anchors["band"])
        for band in range(len(bands))
    }
    own = padded(list(anchors["vector"]), size)
    for start in range(0, len(candidates), BLOCK):
        part = candidates.iloc[start : start + BLOCK]
        ids, labels, block = part["id"].to_numpy(), part["label"].to_numpy(), padded(list(part["vector"]), size)
        codes, norm, alignment = _words(list(part["code"])), part["norm"].to_numpy(), part["alignment"].to_numpy()
        rounds = np.abs(own).max(initial=0) * np.abs(block).max(initial=0) * size >= EXACT
        for i, (anchor, label, lows, highs) in enumerate(zip(anchors["id"], anchors["label"], anchors["low"], anchors["high"])):
            fits = ((labels == label) == same) & (ids != anchor)
            if rounds:
                alive = np.flatnonzero(fits)
                score = _exact(own[i], block[alive])
            else:
                lower, upper = intervals(own[i], codes, norm, alignment)
                reach = np.zeros(len(ids), bool)
                for band, (low, high) in enumerate(zip(lows, highs)):
                    known = best[i, band][0]
                    bar = max(float(low), float(known[-1])) if len(known) == k else float(low)
                    sure = lower[fits & (lower >= low) & (upper <= high)]
                    if len(sure) > k:
                        bar = max(bar, np.partition(sure, len(sure) - k)[len(sure) - k])
                    reach |= (upper >= bar) & (lower <= high)
                alive = np.flatnonzero(fits & reach)
                score = (block[alive] @ own[i]).astype(np.int64)
            for band, (low, high) in enumerate(zip(lows, highs)):
                inside = (score >= low) & (score <= high)
                scores = np.concatenate([best[i, band][0], score[inside]])
                found = np.concatenate([best[i, band][1], ids[alive][inside]])
                # Negating the bits turns the order of whole numbers round.
                first = np.lexsort((found, ~scores))[:k]
                best[i, band] = scores[first], found[first]
    rows = [
        (anchors["id"].iloc[i], anchors["band"].iloc[i][band], found, score)
        for (i, band), (scores, ids) in best.items()
        for found, score in zip(ids, scores)
    ]
    return pd.DataFrame(rows, columns=["anchor", "band", "id", "score"]).astype("int64")


def best_in_bands(anchors: DataFrame, candidates: DataFrame, size: int, same: bool, k: int) -> DataFrame:
    """``(anchor, band, id, score, rank)``: the ``k`` highest scores within
    each of an anchor's bands ``(band, low, high)``, which are parallel arrays."""
    n_anchors = max(1, ceil(anchors.count() / ANCHORS))
    n = candidates.count()
    # Few candidates are spread too, so that no core waits for another.
    n_candidates = max(1, ceil(n / CANDIDATES), min(shuffle_partitions(candidates.sparkSession), n // 2048))
    part = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n))
    # Longs, as shares are: keys of two types would send a cell's sides to different tasks.
    grid = lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    # Every cell gets its share of each table, whatever the labels.
    left = anchors.withColumns({"a": part(1, n_anchors), "c": grid(n_candidates)})
    # New names keep apart what both sides take from one table.
    right = candidates.select(*[F.col(c).alias(c) for c in candidates.columns])
    right = right.withColumns({"c": part(2, n_candidates), "a": grid(n_anchors)})
    found = left.groupBy("a", "c").cogroup(right.groupBy("a", "c")).applyInPandas(
        lambda x, y: search_cell(x, y, size, same, k), "anchor long, band long, id long, score long"
    )
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(items: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``items(id, label, vector)`` have vectors of whole doubles; ``anchors(id)``
    names some of them. An anchor's positives are its best others of the same
    label. For each, the best items of other labels follow that score at least
    four fifths as much, and no more. Ties go to the smaller id.

    Items with a null in any column take no part. Rows that repeat an id count
    as one item, the one with the greatest label and vector. A vector goes on
    in zeros after its last component; extra columns are ignored.
    """
    ship_package(items.sparkSession)
    whole = items.select("id", F.struct("label", "vector").alias("item"))
    whole = whole.filter("id is not null and item.label is not null and item.vector is not null")
    whole = whole.groupBy("id").agg(F.max("item").alias("item")).select("id", "item.*")
    longest = items.agg(F.max(F.size("vector"))).first()[0] or 0
    size = 1 << max(6, (longest - 1).bit_length())
    coded = materialize(
        whole.select("id", F.col("label").cast("long"), "vector").mapInArrow(partial(encode, size=size), CODED), "coded"
    )
    chosen = coded.select("id", "label", "vector").join(anchors.select("id").distinct(), "id", "left_semi")

    one = lambda x: F.array(F.lit(x).cast("long"))
    everything = chosen.withColumns({"band": one(0), "low": one(LOWEST), "high": one(HIGHEST)})
    found = materialize(best_in_bands(everything, coded, size, True, positives), "positives")
    found = found.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))

    # Four fifths of a negative score are above it, so such bands are empty.
    bands = found.filter("positive_score >= 0").groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("of")
    )
    top = F.col("of.positive_score")
    bands = bands.select(
        F.col("anchor").alias("id"),
        F.col("of.positive_id").alias("band"),
        F.transform(top, lambda s: s - F.call_function("div", s, F.lit(5))).alias("low"),
        top.alias("high"),
    )
    near = best_in_bands(chosen.join(bands, "id"), coded, size, False, negatives)
    near = near.select("anchor", F.col("band").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(found, ["anchor", "positive_id"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth stored embedding. Every seventh one
    first takes the next label, so that mining meets labels that are wrong."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    items = read_corpus(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), scaled("embedding", 256).alias("vector")
    )
    return hard_negatives(items, items.filter("id % 100 = 0"))
