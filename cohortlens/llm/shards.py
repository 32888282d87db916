"""Reproducible shuffle into shards by a permutation of global row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are numbered within this many hash parts, each a task's work of its own.
_PARTS = 4096
_ROUNDS = 6
_WALK = 64


def _feistel(number: Column, left: int, right: int, seed: int) -> Column:
    """A permutation of 0 .. left * right - 1: alternating keyed shifts of the two digits."""
    def mix(state: Column, k: Column) -> Column:
        a = F.pmod(state["a"] + F.pmod(F.xxhash64(state["b"], k, F.lit(seed)), F.lit(left)), F.lit(left))
        b = F.pmod(state["b"] + F.pmod(F.xxhash64(a, -k, F.lit(seed)), F.lit(right)), F.lit(right))
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    start = F.struct(F.floor(number / right).cast("long").alias("a"), (number % right).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, mix, lambda s: s["a"] * right + s["b"])


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """Where row ``number`` of ``n`` stands after a keyed shuffle of 0 .. n - 1.

    The Feistel network permutes the smallest rectangle of digits that holds n,
    which has fewer than sqrt(n) + 1 numbers too many.  A row that lands on one
    of those walks on along its cycle until it is back below n.
    """
    left = max(1, math.isqrt(max(0, n - 1)) + 1)
    right = max(1, -(-n // left))
    steps = min(left * right - n, _WALK)
    first = _feistel(number, left, right, seed)
    if not steps:
        return first
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), first,
                       lambda at, _: F.when(at < n, at).otherwise(_feistel(at, left, right, seed)))
    return F.when(first < n, first).otherwise(walk)


def assign_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by one row at most.  Rows are numbered in an order that
    depends on ``key`` alone, so any cluster gives the same result, and the
    place of row i follows from i, the row count and the seed.  ``key`` should
    be unique; rows that share a key, null included, all get places of their
    own, in no set order among themselves.  Existing columns shard and slot are
    replaced.
    """
    rows = rows.drop("shard", "slot")
    part = F.pmod(F.xxhash64(key), F.lit(_PARTS)).cast("int")
    sizes = rows.groupBy(part.alias("__part")).agg(F.count("*").alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__base"))
    n = rows.count()
    numbered = (rows.withColumn("__part", part)
                .withColumn("__row", F.row_number().over(Window.partitionBy("__part").orderBy(key)) - 1)
                .join(bases, "__part")
                .withColumn("__at", permuted(F.col("__base") + F.col("__row"), n, seed)))
    return (numbered.withColumn("shard", F.pmod("__at", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("__at") / shards).cast("long"))
            .drop("__part", "__row", "__base", "__at"))


def shard_documents(docs: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard and slot of every document.

    A null text has no bytes.  Texts are read once and not shuffled.
    """
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    slim = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(slim, "doc_id", shards, seed)
