"""Exact top-k search over vectors by branch and bound on dimension blocks.

Candidates are stored column-wise in blocks. A query adds up its inner
products one block of dimensions at a time; after each, the norms of what is
left of the query and of each candidate bound the rest of the score, and the
candidates that can no longer reach the query's k-th best are dropped. The
survivors are compacted, so later dimensions touch few of them.

Queries and candidates meet in cells of one block of queries and a few blocks
of candidates. Each cell returns its best k, and the best of these are the
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornerman.llm.tables import read_corpus
from cornerman.operators.ordinal import materialize
from cornerman.session import ship_package

#: Vectors in a block, and dimensions added between two rounds of pruning.
QUERIES, CANDIDATES, DIMENSIONS = 2048, 8192, 16
#: Whole numbers up to this are exact as doubles.
EXACT = 2.0**53


def _matrix(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors as columns; shorter ones end in zeros."""
    out = np.zeros((max(map(len, vectors), default=0), len(vectors)))
    for k, v in enumerate(vectors):
        out[: len(v), k] = v
    return out


def _rest_norms(m: np.ndarray) -> np.ndarray:
    """Norms of what follows each dimension block, with room for rounding."""
    mass = np.add.reduceat(m * m, range(0, len(m), DIMENSIONS), axis=0)
    return np.sqrt(mass[::-1].cumsum(axis=0)[::-1] - mass) * (1 + 1e-9) + 1e-9


def best_in_block(
    query: np.ndarray, query_rest: np.ndarray, block: np.ndarray, rest: np.ndarray, own: np.ndarray, k: int, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the candidates that may be among the best
    ``k``: all that reach ``least`` and the block's own k-th best."""
    alive = np.flatnonzero(~own)
    score = np.zeros(len(alive))
    for b, d in enumerate(range(0, len(block), DIMENSIONS)):
        part = block[d : d + DIMENSIONS]
        score += query[d : d + DIMENSIONS] @ (part if len(alive) == block.shape[1] else part[:, alive])
        slack = query_rest[b] * rest[b, alive]
        if len(alive) > k:
            low = score - slack
            bar = max(least, np.partition(low, len(low) - k)[len(low) - k])
        else:
            bar = least
        stay = score + slack >= bar
        alive, score = alive[stay], score[stay]
    return alive, score


def _exact_scores(queries: np.ndarray, block: np.ndarray) -> np.ndarray | None:
    """Scores through Python integers where doubles would round, held to the
    range of a long; None if doubles are exact."""
    n = max(1, len(block))
    if np.abs(queries).max(initial=0) * np.abs(block).max(initial=0) * n < EXACT:
        return None
    whole = [[int(x) for x in row] for row in queries.T], [[int(x) for x in row] for row in block.T]
    top = 2**63 - 1
    return np.array(
        [[max(-top - 1, min(top, sum(map(int.__mul__, q, c)))) for c in whole[1]] for q in whole[0]], object
    )


def search_cell(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` of a cell's candidates for each of its queries."""
    out = []
    if len(queries) and len(candidates):
        q_ids, q = queries["id"].to_numpy(), _matrix(list(queries["vector"]))
        best: list[tuple[np.ndarray, list]] = [(np.zeros(0, np.int64), [])] * len(q_ids)
        for start in range(0, len(candidates), CANDIDATES):
            part = candidates.iloc[start : start + CANDIDATES]
            ids, block = part["id"].to_numpy(), _matrix(list(part["vector"]))
            size = max(len(q), len(block), 1)
            own_q, block = (np.vstack([m, np.zeros((size - len(m), m.shape[1]))]) for m in (q, block))
            exact = _exact_scores(own_q, block)
            q_rest, rest = (None, None) if exact is not None else (_rest_norms(own_q), _rest_norms(block))
            for i, query in enumerate(q_ids):
                kept, scores = best[i]
                if exact is None:
                    least = float(scores[-1]) if len(scores) == k else -np.inf
                    at, found = best_in_block(own_q[:, i], q_rest[:, i], block, rest, ids == query, k, least)
                    found = [int(x) for x in found]
                else:
                    at = np.flatnonzero(ids != query)
                    found = list(exact[i][at])
                merged = dict.fromkeys(zip([*scores, *found], [*kept.tolist(), *ids[at].tolist()]))
                top = sorted(merged, key=lambda x: (-x[0], x[1]))[:k]
                best[i] = (np.array([x[1] for x in top], np.int64), [x[0] for x in top])
        out = [(int(q), int(c), int(s)) for q, (ids, scores) in zip(q_ids, best) for c, s in zip(ids, scores)]
    return pd.DataFrame(out, columns=["query_id", "id", "score"]).astype("int64")


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, score)`` with the ``k`` highest inner products.

    Both tables have ``id`` (long) and ``vector`` (array of whole doubles,
    without nulls). Ties go to the smaller id, and a vector never meets
    those of its own id. Rows that repeat an id count as one item with its
    best score. A vector is taken to go on in zeros after its last component.
    """
    ship_package(queries.sparkSession)
    n_queries = max(1, ceil(queries.count() / QUERIES))
    n_candidates = max(1, ceil(candidates.count() / (2 * CANDIDATES)))
    part = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "id", "vector"), F.lit(n))
    grid = lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    # Every cell gets its share of each table, so no cell grows with either.
    left = queries.select("id", "vector", part(1, n_queries).alias("q"), grid(n_candidates).alias("c"))
    right = candidates.select("id", "vector", part(2, n_candidates).alias("c"), grid(n_queries).alias("q"))
    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(
        lambda a, b: search_cell(a, b, k), "query_id long, id long, score long"
    )
    scores = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scores.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)


def scaled(vector: Column | str, factor: int = 64) -> Column:
    """Components times ``factor``, rounded down, as whole doubles; null for
    a vector that is null or holds a null or non-finite component."""
    v = F.col(vector) if isinstance(vector, str) else vector
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    # From 2^53 on, every double is whole already, and floor() would overflow.
    down = lambda x: F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)
    doubles = v.cast("array<double>")
    return F.when(~F.exists(doubles, bad), F.transform(doubles, lambda x: down(x * factor)))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all the others."""
    vectors = read_corpus(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), scaled("embedding").alias("vector")
    )
    vectors = materialize(
        vectors.filter("id is not null and vector is not null").distinct(), "vectors"
    )
    return top_k(vectors.filter(F.col("id") % 20 == 0), vectors, 20).select(
        F.col("query_id"), "rank", F.col("id").alias("vec_id"), "score"
    )
