"""Exact, repeatable splits and resamples by hash rank.

Every draw is a rank of ``md5(salt:eid)`` within a class (see
``cumulative.hash_rank``), so counts are exact, results survive any
repartitioning or task retry, and no class is gathered into one task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash32, uniform01
from .cumulative import hash_rank


def class_counts(rows: DataFrame) -> dict[int, int]:
    """Rows per label (two numbers, so they are read on the driver)."""
    return {int(r.label): int(r.n) for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(rows: DataFrame, salt: str = "split") -> DataFrame:
    """Per class of n rows: first ``n - ceil(n/4)`` train, next ``ceil(2*ceil(n/4)/3)`` test, rest validation."""
    ranked = hash_rank(rows, ["label"], salt)
    n = F.col("group_n")
    holdout = F.ceil(n / 4)
    test = F.ceil(2 * holdout / 3)
    split = (F.when(F.col("rank") <= n - holdout, F.lit("train"))
             .when(F.col("rank") <= n - holdout + test, F.lit("test")).otherwise(F.lit("validation")))
    return ranked.withColumn("split", split).drop("rank", "group_n")


def quotas(counts: dict[int, int], n_sample: int) -> dict[int, int]:
    """Largest-remainder class quotas summing to ``n_sample`` (ties to the smaller label)."""
    total = sum(counts.values())
    if n_sample >= total:
        return dict(counts)
    base = {c: (n_sample * k) // total for c, k in counts.items()}
    left = n_sample - sum(base.values())
    order = sorted(counts, key=lambda c: (-((n_sample * counts[c]) % total), c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_sample(rows: DataFrame, n_sample: int, salt: str = "sample") -> DataFrame:
    """Exactly ``min(n_sample, rows)`` rows in class proportion, the smallest hash ranks of each class."""
    q = quotas(class_counts(rows), n_sample)
    quota = F.create_map(*[x for c, k in q.items() for x in (F.lit(c), F.lit(k))])
    return hash_rank(rows, ["label"], salt).where(F.col("rank") <= quota[F.col("label")]).drop("rank", "group_n")


def stratified_folds(rows: DataFrame, folds: int = 5, salt: str = "fold") -> DataFrame:
    """Fold ``(rank - 1) mod folds`` of each row's hash rank within its class."""
    return (hash_rank(rows, ["label"], salt)
            .withColumn("fold", ((F.col("rank") - 1) % folds).cast("int")).drop("rank", "group_n"))


def balanced_weights(rows: DataFrame) -> DataFrame:
    """Weight ``n / (2 * n_class)``: each class's weights sum to ``n / 2``."""
    counts = class_counts(rows)
    n = sum(counts.values())
    w = F.create_map(*[x for c, k in counts.items() for x in (F.lit(c), F.lit(n / (2.0 * k)))])
    return rows.withColumn("weight", w[F.col("label")])


def minority_label(counts: dict[int, int]) -> int:
    """The class with fewer rows; class 1 on a tie."""
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    return 1 if n1 <= n0 else 0


def undersample(rows: DataFrame, ratio: float = 1.0, salt: str = "under") -> tuple[DataFrame, dict[int, int]]:
    """All minority rows plus ``min(n_major, ratio * n_minor)`` majority rows of smallest hash rank.

    Returns the kept rows and the kept class counts.
    """
    counts = class_counts(rows)
    mino = minority_label(counts)
    majo = 1 - mino
    keep = min(counts.get(majo, 0), int(ratio * counts.get(mino, 0)))
    kept = (hash_rank(rows, ["label"], salt)
            .where((F.col("label") == mino) | (F.col("rank") <= keep)).drop("rank", "group_n"))
    return kept, {mino: counts.get(mino, 0), majo: keep}


def oversample(spark: SparkSession, rows: DataFrame, counts: dict[int, int] | None = None,
               row_salt: str = "row", draw_salt: str = "over") -> DataFrame:
    """Original rows with ``copy = 0`` plus minority draws with replacement up to parity.

    Draw ``j = 1 .. d`` takes the minority row of 0-based rank
    ``hash32('over', j) mod n_minority``.  Draws come from a distributed
    ``spark.range`` joined to the ranked minority on that rank.
    """
    counts = counts or class_counts(rows)
    mino = minority_label(counts)
    n_min, n_maj = counts.get(mino, 0), counts.get(1 - mino, 0)
    base = rows.withColumn("copy", F.lit(0))
    d = n_maj - n_min
    if d <= 0 or n_min == 0:
        return base
    ranked = (hash_rank(rows.where(F.col("label") == mino), [], row_salt)
              .withColumn("slot", F.col("rank") - 1).drop("rank", "group_n"))
    draws = (spark.range(1, d + 1).select(F.col("id").cast("int").alias("copy"))
             .withColumn("slot", F.pmod(hash32(draw_salt, F.col("copy")), F.lit(n_min))))
    extra = draws.join(ranked, "slot", "inner").drop("slot")
    return base.unionByName(extra.select(*base.columns))


def smote_nc(spark: SparkSession, rows: DataFrame, categorical: list[int], counts: dict[int, int] | None = None,
             k: int = 5) -> DataFrame:
    """Original rows with ``copy = 0`` plus synthetic minority rows up to parity (SMOTE-NC).

    ``rows`` holds ``(eid, label, features)``; ``categorical`` lists the vector
    positions holding category codes.  Each synthetic row starts from a minority
    row drawn as in ``oversample`` (its ``eid`` and ``copy`` say which draw),
    picks one of that row's ``k`` nearest minority neighbours by hash, moves the
    numeric values a hashed fraction in [0, 1) of the way towards it, and takes
    for each categorical position the most frequent code among all ``k``
    neighbours (the smallest code on a tie).

    Neighbours are exact under the SMOTE-NC distance: squared numeric
    differences plus ``m**2`` for each differing category, where ``m`` is the
    median of the minority's numeric (population) standard deviations.  That is
    the Euclidean distance once each category is one-hot encoded at height
    ``m / sqrt(2)``, so the search is ``neighbours.nearest_neighbours``.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    from ..session import materialize
    from .neighbours import nearest_neighbours

    counts = counts or class_counts(rows)
    mino = minority_label(counts)
    drawn = oversample(spark, rows.select("eid", "label", "features"), counts)
    if counts.get(1 - mino, 0) <= counts.get(mino, 0) or counts.get(mino, 0) == 0:
        return drawn
    minority = rows.where(F.col("label") == mino).select("eid", "features")
    summary = minority.select(Summarizer.metrics("variance", "count", "min", "max").summary(F.col("features")).alias("s")).first().s
    n_min = int(summary["count"])
    var = summary["variance"].toArray() * ((n_min - 1) / n_min if n_min > 1 else 0.0)
    lo, hi = summary["min"].toArray(), summary["max"].toArray()
    dim = len(var)
    cats = sorted(set(int(p) for p in categorical))
    nums = [p for p in range(dim) if p not in set(cats)]
    m = float(np.median(np.sqrt(var[nums]))) if nums else 1.0
    height = m / math.sqrt(2.0)

    x = F.col("x")
    empty = F.array().cast("array<double>")
    num_part = F.transform(F.array(*[F.lit(p) for p in nums]), lambda p: x[p]) if nums else empty

    def one_hot(p):
        return F.transform(F.sequence(F.lit(int(lo[p])), F.lit(int(hi[p]))),
                           lambda v: F.when(x[p] == v, F.lit(height)).otherwise(F.lit(0.0)))

    search = F.concat(num_part, *[one_hot(p) for p in cats])
    located = materialize(minority.select("eid", vector_to_array("features").alias("x")))
    space = located.select("eid", "x", search.alias("s"))
    found = nearest_neighbours(space.select(F.col("eid").alias("tid"), F.lit(0).alias("tlabel"), F.col("s").alias("features")),
                               space.select(F.col("eid").alias("qid"), F.col("s").alias("features")), k + 1)
    # A row is not its own neighbour; exact duplicates of it still are.
    w = Window.partitionBy("qid").orderBy("rank")
    near = (found.where(F.col("qid") != F.col("tid")).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).select("qid", "tid", "rank"))
    near = materialize(near.join(located.select(F.col("eid").alias("tid"), "x"), "tid"))
    catv = F.transform(F.array(*[F.lit(p) for p in cats]), lambda p: x[p]) if cats else empty
    pooled = near.groupBy("qid").agg(F.count(F.lit(1)).alias("n_near"), F.collect_list(catv).alias("near_cats"))

    def mode_at(j):
        vals = F.transform("near_cats", lambda a: a[j])
        def freq(v):
            return F.size(F.filter(vals, lambda u: u == v))
        top = F.array_max(F.transform(vals, freq))
        return F.array_min(F.filter(vals, lambda v: freq(v) == top))

    modes = pooled.select("qid", "n_near", F.transform(F.sequence(F.lit(0), F.lit(len(cats) - 1)), mode_at).alias("mode")
                          if cats else empty.alias("mode"))
    bases = (drawn.where(F.col("copy") > 0).select("eid", "copy", vector_to_array("features").alias("x"))
             .join(modes.withColumnRenamed("qid", "eid"), "eid", "left")
             .withColumn("rank", (F.pmod(hash32("near", "copy"), F.col("n_near")) + 1).cast("int"))
             .withColumn("step", uniform01("gap", "copy")))
    partner = near.select(F.col("qid").alias("eid"), "rank", F.col("x").alias("nx"))
    joined = bases.join(partner, ["eid", "rank"], "left")
    # slot[p] is the categorical slot of position p, or -1 for a numeric position.
    slot = F.array(*[F.lit(cats.index(p) if p in set(cats) else -1) for p in range(dim)])
    nx = F.coalesce(F.col("nx"), F.col("x"))
    values = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda p: F.when(
        slot[p] >= 0, F.coalesce(F.col("mode")[slot[p]], x[p])).otherwise(x[p] + F.col("step") * (nx[p] - x[p])))
    synthetic = joined.select("eid", F.lit(mino).cast(rows.schema["label"].dataType).alias("label"),
                              array_to_vector(values).alias("features"), "copy")
    return drawn.where(F.col("copy") == 0).unionByName(synthetic)
