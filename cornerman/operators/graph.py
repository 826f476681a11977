"""Connected components with DataFrame joins.

Minimum-label propagation with pointer jumping: every vertex takes the
smallest label among itself and its neighbours, then the label of its
label. Each round is two joins and an aggregate; the labels are written to
the shared checkpoint folder between rounds, so lineage stays short and a
lost executor only repeats the current round. The number of rounds grows
with the logarithm of the component diameter, and only a count of changed
labels reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerman.operators.ordinal import materialize


def _propagate(labels: DataFrame, e: DataFrame) -> DataFrame:
    """One step: the smallest label among a vertex and its neighbours, then
    the label of that label (pointer jumping)."""
    via = (
        e.join(labels.withColumnRenamed("id", "dst"), "dst")
        .groupBy("src")
        .agg(F.min("comp").alias("_nb"))
    )
    step = labels.join(via.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.least("comp", F.coalesce("_nb", "comp")).alias("comp")
    )
    return step.alias("a").join(step.alias("b"), F.col("a.comp") == F.col("b.id"), "left").select(
        F.col("a.id").alias("id"),
        F.least(F.col("a.comp"), F.coalesce(F.col("b.comp"), F.col("a.comp"))).alias("comp"),
    )


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)``, ``edges(src, dst)`` to ``(id, comp)`` where ``comp``
    is the smallest id of the component. Rounds go on until no label
    changes, however long the chains are."""
    e = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    e = materialize(e, "cc-edges")
    labels = materialize(vertices.select("id", F.col("id").alias("comp")).distinct(), "cc-labels")
    while True:
        # Two propagate-and-jump steps per written round: half the writes
        # and convergence checks, with lineage still bounded.
        step = _propagate(_propagate(labels, e), e)
        new = materialize(step, "cc-labels")
        changed = (
            new.alias("n")
            .join(labels.alias("o"), "id")
            .filter(F.col("n.comp") != F.col("o.comp"))
            .limit(1)
            .count()
        )
        if changed == 0:
            return new
        labels = new
