"""Allowing and blocking web addresses by a list of host and path rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Largest Bloom filter, in blocks of 64 bits (8 MB).  A longer list only lets more through to the exact join.
MAX_BLOCKS = 1 << 20
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url and one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _URL, 1), UPPER, LOWER), F.regexp_extract(url, _URL, 2)


def _bits(key: Column) -> Column:
    """Four bits of a key within its 64-bit block."""
    mask = F.lit(0).cast("long")
    for k in range(4):
        bit = F.pmod(F.xxhash64(key, F.lit(k)), F.lit(64)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bloom(keys: DataFrame, blocks: int) -> DataFrame:
    """One row holding the filter: each key sets its bits in one block only."""
    empty = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("long").alias("bits"))
    filled = keys.select(_block(F.col("rule"), blocks).alias("block"), _bits(F.col("rule")).alias("bits"))
    merged = empty.unionByName(filled).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    return merged.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "bits"))), lambda x: x["bits"]).alias("bloom"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages`` (column ``url``).

    ``rules`` has host, path and verdict (such as allow and block).  A rule fits
    its host and all subdomains if the url's path starts with the rule's path;
    the longest fitting rule wins, and ``default`` stands where none fits.  Each
    distinct address yields the keys under which a rule for it could be listed;
    a blocked Bloom filter of the listed rules lets few others pass to the exact
    join, which removes its false positives.

    Null and malformed urls have an empty host and path.  Rules with a null host
    or path are ignored; of rules listed twice, the smaller verdict in text order
    holds.  Repeated pages are all kept; existing columns with the four names are
    replaced.
    """
    rules = (rules.where("host is not null and path is not null")
             .groupBy(F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"),
                      F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("reach"))
             .agg(F.min("verdict").alias("verdict")))
    shape = rules.agg(F.count("*").alias("n"), F.max("labels").alias("labels"), F.collect_set("reach").alias("reach")).first()
    blocks = min(MAX_BLOCKS, max(16, shape["n"] // 4))

    host, path = url_parts(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    labels = F.split("host", "[.]")
    tails = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(shape["labels"] or 1))),
                        lambda n: F.array_join(F.slice(labels, -n, n), "."))
    reach = F.filter(F.array(*(F.lit(x) for x in sorted(shape["reach"]))).cast("array<int>"), lambda x: x <= F.length("path"))
    keys = F.flatten(F.transform(tails, lambda tail: F.transform(reach, lambda x: F.concat(tail, F.substring(F.col("path"), F.lit(1), x)))))
    candidates = pages.select("host", "path").distinct().withColumn("rule", F.explode(keys))
    bits = _bits(F.col("rule"))
    possible = candidates.where(
        F.element_at(_bloom(rules, blocks).scalar(), _block(F.col("rule"), blocks) + 1).bitwiseAND(bits) == bits)
    found = (possible.join(rules.select("rule", "verdict"), "rule")
             .groupBy("host", "path")
             .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
             .select("host", "path", "best.rule", "best.verdict"))
    return (pages.join(found, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
