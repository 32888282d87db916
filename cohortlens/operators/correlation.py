"""Pairwise-complete Pearson correlation between many variables.

A self-join on participant would emit every pair of variables for every
participant.  Instead each participant is one row with a value per variable
(NULL when missing); every partition turns its rows into masked
sufficient-statistic matrices with NumPy (``M'M``, ``X'M``, ``(X^2)'M``,
``X'X`` over an Arrow batch), and Spark sums those small ``V x V`` partials.
Values are shifted by each variable's minimum first, which leaves r unchanged
and keeps the sums well conditioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTIAL_SCHEMA = T.StructType([
    T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
    T.StructField("n", T.DoubleType()), T.StructField("sa", T.DoubleType()), T.StructField("sb", T.DoubleType()),
    T.StructField("saa", T.DoubleType()), T.StructField("sbb", T.DoubleType()), T.StructField("sab", T.DoubleType()),
])


def _partials(n_vars: int):
    iu = np.triu_indices(n_vars, k=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan)
            m = (~np.isnan(x)).astype(float)
            x0 = np.where(m > 0, x, 0.0)
            parts = (m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0)
            acc = parts if acc is None else tuple(p + q for p, q in zip(acc, parts))
        if acc is None:
            return
        n, sa, saa, sab = acc
        yield pd.DataFrame({
            "a": iu[0].astype("int32"), "b": iu[1].astype("int32"),
            "n": n[iu], "sa": sa[iu], "sb": sa.T[iu], "saa": saa[iu], "sbb": saa.T[iu], "sab": sab[iu],
        })

    return run


def pairwise_pearson(wide: DataFrame, variables: Sequence[str], rel_tol: float = 1e-12) -> DataFrame:
    """``(var_a, var_b, n_pairs, r)`` for every unordered pair with ``var_a < var_b`` (text order).

    ``wide`` holds one row per participant and one double column per variable.
    r is NULL when fewer than two participants have both values or either
    variable has no variance on those participants.
    """
    names = sorted(variables)
    k = len(names)
    shifts = wide.agg(*[F.min(F.col(v)).alias(v) for v in names]).first()
    shifted = wide.select(*[(F.col(v) - F.lit(float(shifts[v] if shifts[v] is not None else 0.0))).cast("double").alias(f"v{i}")
                            for i, v in enumerate(names)])
    partial = shifted.mapInPandas(_partials(k), PARTIAL_SCHEMA)
    sums = partial.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    ok = (n >= 2) & (va > F.lit(rel_tol) * n * F.col("saa")) & (vb > F.lit(rel_tol) * n * F.col("sbb"))
    r = F.when(ok, F.least(F.greatest(cov / F.sqrt(va * vb), F.lit(-1.0)), F.lit(1.0)))
    name_of = F.element_at(F.array(*[F.lit(v) for v in names]), F.col("a") + 1)
    other = F.element_at(F.array(*[F.lit(v) for v in names]), F.col("b") + 1)
    return sums.select(name_of.alias("var_a"), other.alias("var_b"), n.cast("long").alias("n_pairs"), r.alias("r"))
