"""Global ordinals and ordered lags that stay balanced under key skew.

A window partitioned by an entity (``Window.partitionBy(fighter)``) sends the
whole history of one key to one task. When one name holds a tenth or a third
of all rows that task dominates the job. The operators here instead sort with
a range exchange over the full ordering (so a hot key is split across many
partitions) and number rows with per-partition offsets. What crosses a
partition or chunk boundary comes from a side table with a row per partition,
or from a few rows copied across.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cornerman.session import scratch_path, shuffle_partitions

PID = "_pid"
#: Rows in a row that one window of ``ordered_lags`` covers.
CHUNK_ROWS = 4096


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table in the shared checkpoint folder and
    read it back, cutting the lineage. Recomputation after a lost executor
    then reads the same rows instead of re-running the plan."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sort_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_ordinal(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "_ord",
    num_partitions: int | None = None,
    keep_partition: bool = False,
) -> DataFrame:
    """Add a gap-free 0-based ordinal ``name`` following ``order``.

    Plan: one range exchange on the sort keys, a sort within each partition
    and a local row index; the tagged rows are written once as a table under
    the shared checkpoint folder, which cuts the lineage and pins the
    partition boundaries (the range sampler is seeded per plan instance, so
    two recomputations could draw different boundaries). Per-partition row
    counts are then summed into offsets and broadcast: one row per
    partition, so the broadcast is bounded by the partition count, not the
    data. Rows tied on every key take consecutive ordinals in any order.
    With ``keep_partition`` the partition id stays as column ``_pid``.
    """
    keys = [_sort_col(c) for c in order]
    # The partition count is the session's shuffle sizing: enough ranges for
    # every core to sort and scan its share in parallel.
    n = num_partitions or shuffle_partitions(df.sparkSession)
    spread = df.repartitionByRange(n, *keys)
    tagged = (
        spread.sortWithinPartitions(*keys)
        .withColumn(PID, F.spark_partition_id())
        .withColumn(
            "_local", F.monotonically_increasing_id() - F.shiftleft(F.col(PID).cast("long"), 33)
        )
    )
    ranked = materialize(tagged, "ordinal")
    counts = ranked.groupBy(PID).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        PID,
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    out = ranked.join(F.broadcast(offsets), PID, "inner").withColumn(
        name, F.col("_offset") + F.col("_local")
    )
    out = out.drop("_offset", "_local")
    if not keep_partition:
        out = out.drop(PID)
    return out


def ordered_lags(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    cols: Sequence[str],
    lags: Sequence[int] = (1, 2, 3),
    name_template: str = "{col}_lag{n}",
    num_partitions: int | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """For each row, the values of ``cols`` on the rows ``n`` places earlier
    within its ``by`` group, in ``order``; null when there is no such row.

    Equivalent to ``lag(c, n).over(Window.partitionBy(by).orderBy(order))``
    but balanced: rows are numbered over ``by + order`` and the window runs
    over chunks of ``chunk_rows`` rows, many and equal, so every task gets its
    share. The last ``max(lags)`` rows of a chunk are copied into the next one
    as context, and lags that would cross into another group are nulled.
    """
    max_lag = max(lags)
    size = max(chunk_rows, max_lag)
    keyed = df.withColumn("_grp", F.struct(*[F.col(b) for b in by]))
    ranked = global_ordinal(
        keyed, [*[F.col(b) for b in by], *order], "_ord", num_partitions
    )
    own = F.floor(F.col("_ord") / size)
    at_end = F.col("_ord") % size >= size - max_lag
    both = ranked.withColumn(
        "_chunk", F.explode(F.when(at_end, F.array(own, own + 1)).otherwise(F.array(own)))
    )
    w = Window.partitionBy("_chunk").orderBy("_ord")
    exprs = {}
    for k in lags:
        same = F.lag("_grp", k).over(w).eqNullSafe(F.col("_grp"))
        for c in cols:
            exprs[name_template.format(col=c, n=k)] = F.when(same, F.lag(c, k).over(w))
    return both.withColumns(exprs).filter(F.col("_chunk") == own).drop("_chunk", "_grp", "_ord")


def running_count(
    df: DataFrame,
    order: Sequence[str | Column],
    flag: Column,
    name: str,
    num_partitions: int | None = None,
    ordinal_name: str = "_ord",
) -> DataFrame:
    """Add the global ordinal and the running count of rows where ``flag``
    holds, both following ``order``, without a single-partition window.

    The running count is a per-partition running sum plus the total of all
    earlier partitions (a broadcast table with one row per partition).
    """
    ranked = global_ordinal(
        df.withColumn("_flag", flag.cast("long")), order, ordinal_name, num_partitions,
        keep_partition=True,
    )
    totals = ranked.groupBy(PID).agg(F.sum("_flag").alias("_tot"))
    prior = totals.select(
        PID,
        F.coalesce(
            F.sum("_tot").over(Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_prior"),
    )
    w = Window.partitionBy(PID).orderBy(ordinal_name).rowsBetween(Window.unboundedPreceding, 0)
    out = (
        ranked.withColumn("_run", F.sum("_flag").over(w))
        .join(F.broadcast(prior), PID, "left")
        .withColumn(name, F.col("_prior") + F.col("_run"))
    )
    return out.drop("_flag", "_tot", "_prior", "_run", PID)


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """0-based ``row_number() - 1`` within each ``by`` group, in ``order``.

    The rank is the global ordinal minus the group's first ordinal. Rows are
    already sorted by group, so that first ordinal is carried down within each
    partition, and a group that began in an earlier partition takes it from a
    broadcast table with one row per partition: a group holding most of the
    rows stays spread. With no ``by`` it is the global ordinal itself.
    """
    ranked = global_ordinal(
        df, [*[F.col(b) for b in by], *order], "_o", num_partitions, keep_partition=bool(by)
    )
    if not by:
        return ranked.withColumnRenamed("_o", name)
    w = Window.partitionBy(PID).orderBy("_o")
    ranked = ranked.withColumn("_rank_g", F.struct(*[F.col(b) for b in by]))
    ranked = ranked.withColumn("_rank_new", F.when(~F.lag("_rank_g").over(w).eqNullSafe(F.col("_rank_g")), F.col("_o")))
    edges = ranked.groupBy(PID).agg(
        F.min_by("_rank_g", "_o").alias("_rank_head"),
        F.max_by("_rank_g", "_o").alias("_rank_tail"),
        F.min("_o").alias("_rank_from"),
        F.max("_rank_new").alias("_rank_last"),
    )
    parts = Window.orderBy(PID)
    continues = F.coalesce(F.lag("_rank_tail").over(parts).eqNullSafe(F.col("_rank_head")), F.lit(False))
    edges = edges.withColumn("_rank_continues", continues & (F.col("_rank_from") > 0))
    # Where the partition's last group began, if it began there.
    began = F.when(F.col("_rank_last") > F.col("_rank_from"), F.col("_rank_last")).when(~F.col("_rank_continues"), F.col("_rank_from"))
    edges = edges.withColumn("_rank_began", began).select(
        PID,
        F.when(
            F.col("_rank_continues"),
            F.last("_rank_began", ignorenulls=True).over(parts.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .otherwise(F.col("_rank_from"))
        .alias("_rank_first"),
        "_rank_from",
    )
    start = F.max("_rank_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = ranked.withColumn("_rank_start", start).join(F.broadcast(edges), PID)
    first = F.when(F.col("_rank_start") > F.col("_rank_from"), F.col("_rank_start")).otherwise(F.col("_rank_first"))
    return out.withColumn(name, F.col("_o") - first).drop(
        "_o", "_rank_g", "_rank_new", "_rank_start", "_rank_first", "_rank_from", PID
    )
