"""String distances for fuzzy matching.

``osa_distance`` is the optimal string alignment distance over Unicode code
points: insert, delete, substitute or swap two adjacent characters, each
costing 1, with no substring edited twice. It runs as an Arrow-batched
pandas UDF and is only applied to candidate pairs that survived the
signature join and the JVM-side Levenshtein prefilter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def osa(a: str, b: str, cap: int | None = None) -> int:
    """Optimal string alignment distance; with ``cap``, any value above it
    is returned as ``cap + 1`` (the band keeps the work linear)."""
    la, lb = len(a), len(b)
    if cap is not None and abs(la - lb) > cap:
        return cap + 1
    if la == 0 or lb == 0:
        return la or lb
    big = la + lb + 1
    prev2 = None
    prev = list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [big] * (lb + 1)
        cur[0] = i
        lo, hi = 1, lb
        if cap is not None:
            lo, hi = max(1, i - cap), min(lb, i + cap)
            if lo > 1:
                cur[lo - 1] = big
        ai = a[i - 1]
        best = cur[0] if lo == 1 else big
        for j in range(lo, hi + 1):
            cost = 0 if ai == b[j - 1] else 1
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and ai == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = v
            if v < best:
                best = v
        if cap is not None and best > cap:
            return cap + 1
        prev2, prev = prev, cur
    d = prev[lb]
    if cap is not None and d > cap:
        return cap + 1
    return d


@pandas_udf(T.IntegerType())
def _osa_capped(a: pd.Series, b: pd.Series, cap: pd.Series) -> pd.Series:
    return pd.Series(
        [
            None if x is None or y is None else osa(x, y, int(k))
            for x, y, k in zip(a, b, cap)
        ],
        dtype="Int32",
    )


# Marked nondeterministic only so that Catalyst never pushes it below a
# de-duplication: it must run once per distinct candidate pair.
_osa_once = _osa_capped.asNondeterministic()


def osa_distance(a: Column, b: Column, cap: int) -> Column:
    """OSA distance, exact up to ``cap``; larger distances come back as
    ``cap + 1``."""
    return _osa_once(a, b, F.lit(cap))
