"""Fuzzy equi-join on edit distance without comparing all pairs.

Candidates come from an equi-join on signatures of the distinct key strings of
each side: hashes of parts that two edits leave whole. Where very many keys of
both sides share such a part, as all bouts of one fighter do, they are matched
by that part and parts of their rest instead. So the work grows with the number of
distinct keys, not with the product of the two sides, and one shared name (or
many copies of one row) never forms a block of all-pairs comparisons.
Candidates are pruned with Spark's JVM ``levenshtein`` and, for OSA, checked
exactly in an Arrow-batched pandas UDF. The surviving string pairs are then
joined back to the rows of both sides.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cornerman.functions.distance import osa_distance
from cornerman.functions.signatures import CUTS, signature_batches
from cornerman.session import ship_package, shuffle_partitions

METHODS = ("osa", "lv")


#: A signature is crowded if its keys have more partners than this on average.
#: Comparing the letters of so many takes about as long as hashing parts of
#: what the signature leaves of a key, and shuffles less.
CROWD = 3_000
#: Crowds are estimated from one key in so many. The estimate only decides
#: by which signatures keys are matched; either way all of them are.
SHARE = 16


def _expanded(keys: DataFrame, col: str, depth: int, own: bool, crowded: np.ndarray, rest_only: bool = False) -> DataFrame:
    """(kid, sig, letters) of ``keys(kid, col)``, as ``signature_batches`` has them."""
    ship_package(keys.sparkSession)
    expand = partial(signature_batches, depth=depth, own=own, crowded=crowded, rest_only=rest_only)
    return keys.select(F.col("kid"), F.col(col).alias("s")).mapInArrow(expand, "kid long, sig int, letters long")


NONE = np.empty(0, np.int32)


def key_signatures(keys: DataFrame, col: str, depth: int = 2) -> DataFrame:
    """(kid, sig, letters) rows: the signatures of each distinct key of
    ``keys(kid, col)`` as it stands, whose ``kid`` is ``xxhash64`` of the key.
    They can be stored, for ``matching_key_pairs`` to find the keys by."""
    return _expanded(keys, col, depth, True, NONE)


def _sharing(lsig: DataFrame, rsig: DataFrame, max_dist: int, once: bool) -> DataFrame:
    """(lkid, rkid) of different keys that share a signature and most letters."""
    left = lsig.select(F.col("kid").alias("lkid"), "sig", F.col("letters").alias("_l"))
    right = rsig.select(F.col("kid").alias("rkid"), "sig", F.col("letters").alias("_r"))
    # The signature tables grow with the data (many rows per key) while the
    # planner sizes them from their input, so the join is pinned to a
    # sort-merge join, which can spill, instead of a broadcast.
    different = F.col("lkid") < F.col("rkid") if once else F.col("lkid") != F.col("rkid")
    return (
        left.join(right.hint("merge"), "sig")
        .filter(different & (F.bit_count(F.col("_l").bitwiseXOR(F.col("_r"))) <= 2 * max_dist))
        .select("lkid", "rkid")
    )


def _crowded(lk: DataFrame, rk: DataFrame, left_own: bool) -> np.ndarray:
    """The signatures that very many keys of both sides share: at most a few
    for every ``CROWD`` keys. Those of the rest of crowded keys may be crowded too."""
    found = NONE
    some = F.col("kid") % SHARE == 0
    for _ in range(CUTS):
        n, m = (
            _expanded(keys.filter(some), col, 2, own, found).groupBy("sig").agg(F.count("kid").alias(name))
            for keys, col, own, name in ((lk, "l", left_own, "n"), (rk, "r", not left_own, "m"))
        )
        both = n.join(m, "sig").filter(F.col("n") * F.col("m") * SHARE > CROWD * (F.col("n") + F.col("m")))
        more = np.array([r.sig for r in both.select("sig").collect()], np.int32)
        if not len(more):
            break
        found = np.union1d(found, more)
    return found


def _single_swap(l: Column, r: Column) -> Column:
    """True when ``r`` is ``l`` with one pair of adjacent characters swapped."""
    return (F.length(l) == F.length(r)) & F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(l) - 1, F.lit(1))),
        lambda i: F.concat(
            F.substring(l, F.lit(1), i - 1),
            F.substring(l, i + 1, F.lit(1)),
            F.substring(l, i, F.lit(1)),
            F.substring(l, i + 2, F.lit(1 << 30)),
        )
        == r,
    )


def matching_key_pairs(
    left_keys: DataFrame,
    right_keys: DataFrame,
    max_dist: int = 2,
    method: str = "osa",
    exact: bool = True,
    signatures: DataFrame | None = None,
    signed: str = "r",
    once: bool = False,
) -> DataFrame:
    """Distinct (l, r) string pairs within ``max_dist``, with ``distance``.

    ``left_keys`` and ``right_keys`` each have one string column, ``l`` and
    ``r``. Candidates share a signature (an equi-join on 64-bit hashes,
    shuffled on the hash); only distinct keys are expanded, and only 64-bit
    ids and letter bits cross the shuffle.

    With ``exact=False`` and ``method='osa'``, the distance is decided in
    the JVM alone: pairs within Levenshtein distance ``max_dist`` are kept,
    and a pair that is one adjacent swap apart gets distance 1. That skips
    the Python hop but misses OSA pairs whose Levenshtein distance exceeds
    ``max_dist`` (a swap plus another edit); every returned pair is correct.

    ``signatures`` are the ``key_signatures`` of all keys of the ``signed``
    side, "l" or "r" (and maybe of others), if they are stored; only crowded
    keys of that side are then expanded here.

    With ``once``, for keys that are matched with themselves, two different
    keys come in one order only.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")
    if max_dist > 2:
        raise ValueError("signatures cover edit distances up to 2")
    spark = left_keys.sparkSession
    ship_package(spark)
    # Dealt by their ids, keys are told apart, hashed and later looked up where they are.
    lk, rk = (
        keys.filter(F.col(c).isNotNull()).withColumn("kid", F.xxhash64(c)).repartition("kid").distinct()
        for keys, c in ((left_keys, "l"), (right_keys, "r"))
    )

    # One side has its pieces as they stand, the other wherever edits may have moved them.
    left_own = signatures is None or signed == "l"
    crowded = _crowded(lk, rk, left_own)

    def expanded(keys: DataFrame, col: str, own: bool) -> DataFrame:
        if signatures is None or not own:
            return _expanded(keys, col, 2, own, crowded)
        stored = signatures.join(keys.select("kid"), "kid", "left_semi")
        if not len(crowded):
            return stored
        full = spark.createDataFrame([(int(c),) for c in crowded], "sig int")
        members = keys.join(stored.join(full, "sig", "left_semi"), "kid", "left_semi")
        rest = _expanded(members, col, 2, own, crowded, rest_only=True)
        return stored.join(full, "sig", "left_anti").select("kid", "sig", "letters").unionByName(rest)

    # Equal keys are matched by a plain equi-join on the key id and left out
    # of the signature join, which then only yields pairs of different keys.
    near = _sharing(expanded(lk, "l", left_own), expanded(rk, "r", not left_own), max_dist, once)
    same = lk.select(F.col("kid").alias("lkid")).join(
        rk.select(F.col("kid").alias("rkid")), F.col("lkid") == F.col("rkid")
    )
    # Dealt by one id, pairs are told apart and joined to its keys where they are. By the
    # other they are dealt over all tasks, so that the check below runs in every core.
    ids = near.unionByName(same).repartition("lkid").distinct()
    cand = (
        ids.join(lk.withColumnRenamed("kid", "lkid").hint("merge"), "lkid")
        .select("l", "rkid")
        .repartition(shuffle_partitions(spark), "rkid")
        .join(rk.withColumnRenamed("kid", "rkid").hint("merge"), "rkid")
        .select("l", "r")
        .filter(F.abs(F.length("l") - F.length("r")) <= max_dist)
    )
    if method == "lv":
        lv = F.levenshtein("l", "r", max_dist)
        return cand.withColumn("distance", lv).filter(F.col("distance") >= 0)
    if not exact:
        lv = F.levenshtein("l", "r", max_dist)
        near = cand.withColumn("_lv", lv).filter(F.col("_lv") >= 0)
        dist = F.when((F.col("_lv") == 2) & _single_swap(F.col("l"), F.col("r")), 1).otherwise(
            F.col("_lv")
        )
        return near.withColumn("distance", dist).drop("_lv")
    # An adjacent swap costs 2 in Levenshtein, so OSA <= k implies
    # Levenshtein <= 2k; the JVM check discards most candidates cheaply.
    pre = cand.filter(F.levenshtein("l", "r", 2 * max_dist) >= 0)
    return pre.withColumn("distance", osa_distance(F.col("l"), F.col("r"), max_dist)).filter(
        F.col("distance") <= max_dist
    )


def fuzzy_inner_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    max_dist: int = 2,
    method: str = "osa",
    distance_col: str = "distance",
    exact: bool = True,
    signatures: DataFrame | None = None,
    signed: str = "r",
) -> DataFrame:
    """Every (left row, right row) pair whose keys are within ``max_dist``."""
    pairs = matching_key_pairs(
        left.select(F.col(left_on).alias("l")),
        right.select(F.col(right_on).alias("r")),
        max_dist,
        method,
        exact,
        signatures,
        signed,
    ).withColumnRenamed("distance", distance_col)
    joined = left.join(pairs, left[left_on] == pairs["l"], "inner")
    joined = joined.join(right, joined["r"] == right[right_on], "inner")
    return joined.drop("l", "r")


def fuzzy_left_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    max_dist: int = 2,
    method: str = "osa",
    distance_col: str = "distance",
) -> DataFrame:
    """As ``fuzzy_inner_join``; left rows without a match stay, with nulls."""
    pairs = matching_key_pairs(
        left.select(F.col(left_on).alias("l")),
        right.select(F.col(right_on).alias("r")),
        max_dist,
        method,
    ).withColumnRenamed("distance", distance_col)
    joined = left.join(pairs, left[left_on] == pairs["l"], "left")
    joined = joined.join(right, joined["r"] == right[right_on], "left")
    return joined.drop("l", "r")
