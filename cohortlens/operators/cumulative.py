"""Exact ranks and running sums without a single-task window.

``Window.partitionBy(group).orderBy(x)`` moves a whole group into one task.
These helpers split each group into ordered buckets instead:

1. every row gets a bucket that is monotone in the sort order;
2. per-bucket totals (a small table) get a prefix sum over the buckets;
3. a window *inside* each bucket adds its own running sum to that offset.

Phase 3 is partitioned by ``(group, bucket)``, so a group holding a third of
all rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash32

HASH_BUCKET_BITS = 12


def _prefix_offsets(bucket_totals: DataFrame, by: Sequence[str], values: Sequence[str],
                    descending: bool) -> DataFrame:
    order = F.desc("bucket") if descending else F.asc("bucket")
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    out = bucket_totals
    for v in values:
        out = out.withColumn(f"off_{v}", F.coalesce(F.sum(f"tot_{v}").over(w), F.lit(0)))
    return out.select(*by, "bucket", *[f"off_{v}" for v in values])


def running_sums(df: DataFrame, by: Sequence[str], order_col: str, values: Sequence[str],
                 bucket: Column, descending: bool = True) -> DataFrame:
    """Add ``cum_<v>``: the inclusive running sum of each value column in ``order_col`` order.

    ``order_col`` must be unique within a group (aggregate ties first) and
    ``bucket`` monotone (non-decreasing) in it.
    """
    by = list(by)
    with_b = df.withColumn("bucket", bucket)
    totals = with_b.groupBy(*by, "bucket").agg(*[F.sum(v).alias(f"tot_{v}") for v in values])
    offsets = _prefix_offsets(totals, by, values, descending)
    order = F.desc(order_col) if descending else F.asc(order_col)
    w = Window.partitionBy(*by, "bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = with_b.join(offsets, by + ["bucket"], "inner")
    for v in values:
        out = out.withColumn(f"cum_{v}", F.col(f"off_{v}") + F.sum(v).over(w))
    return out.drop("bucket", *[f"off_{v}" for v in values])


def unit_interval_bucket(col: str, n_buckets: int = 4096) -> Column:
    """Monotone bucket of a value expected in [0, 1]; values outside fall in the end buckets."""
    x = F.col(col).cast("double") * F.lit(float(n_buckets))
    return F.floor(F.least(F.greatest(x, F.lit(0.0)), F.lit(float(n_buckets - 1)))).cast("int")


def hash_rank(df: DataFrame, by: Sequence[str], salt: str, key: str = "eid",
              rank_col: str = "rank") -> DataFrame:
    """Exact 1-based rank of each row within ``by`` ordered by ``(hash32(salt, key), key)``.

    Also adds ``group_n``, the number of rows in the row's group.  Buckets are
    the top bits of the hash, so they are uniform even for a very large group.
    """
    by = list(by)
    h = hash32(salt, key)
    with_h = df.withColumn("_h", h).withColumn("bucket", F.shiftright(F.col("_h"), 32 - HASH_BUCKET_BITS))
    totals = with_h.groupBy(*by, "bucket").agg(F.count(F.lit(1)).alias("tot_n"))
    w_off = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    offsets = (totals.withColumn("off_n", F.coalesce(F.sum("tot_n").over(w_off), F.lit(0)))
               .withColumn("group_n", F.sum("tot_n").over(w_all))
               .select(*by, "bucket", "off_n", "group_n"))
    w = Window.partitionBy(*by, "bucket").orderBy("_h", key)
    return (with_h.join(offsets, by + ["bucket"], "inner")
            .withColumn(rank_col, (F.col("off_n") + F.row_number().over(w)).cast("long"))
            .drop("_h", "bucket", "off_n"))
