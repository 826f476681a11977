"""Reshaping operators: mirroring head-to-head rows, long form, pairing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mirror_sides(
    df: DataFrame,
    shared: Sequence[str],
    per_side: Mapping[str, tuple[Column, Column]],
    side_col: str = "side",
) -> DataFrame:
    """One head-to-head row to two own-perspective rows.

    ``per_side`` maps an output column to its (side 1, side 2) expressions.
    Both rows are generated from one scan with ``inline(array(struct, struct))``,
    so there is no shuffle and no second read of the input.
    """
    names = list(per_side)
    s1 = F.struct(F.lit(1).alias(side_col), *[per_side[n][0].alias(n) for n in names])
    s2 = F.struct(F.lit(2).alias(side_col), *[per_side[n][1].alias(n) for n in names])
    return df.select(*[F.col(c) for c in shared], F.inline(F.array(s1, s2)))


def to_long(
    df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str, cast: str
) -> DataFrame:
    """Columns to (name, value) rows, nulls kept (``DataFrame.unpivot``)."""
    casted = df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in cols])
    return casted.unpivot(list(ids), list(cols), name, value)
