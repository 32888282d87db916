"""Exact copies among documents, by polynomial fingerprints and a comparison of the texts behind equal ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved

PRIME = (1 << 31) - 1
#: Two bases make a fingerprint.  The next pair is used if different texts should have the same one.
BASES = [(1_103_515_245, 362_437_069), (69_069, 1_812_433_253), (1_664_525, 1_566_083_941)]
#: Bytes hashed at once: 2^16 numbers of 16 bits, whose sum of products stays within 64 bits.
_CHUNK = 1 << 17
#: Longer texts are cut into pieces of this many bytes, which any tasks may hash.
PIECE = 1 << 23
#: Texts of a group that one task compares with the group's first text.
_COMPARED = 1000


class Fingerprints:
    """Polynomials over 16-bit numbers modulo a prime: the parts of a text may be hashed apart and added up."""

    def __init__(self, bases: tuple[int, int]):
        self.bases = bases
        powers = np.ones((2, _CHUNK // 2), np.int64)
        for row, base in zip(powers, bases):
            for i in range(1, len(row)):
                row[i] = int(row[i - 1]) * base % PRIME
        self.powers = powers[:, ::-1].copy()

    def of(self, raw: bytes, after: int = 0) -> tuple[int, int]:
        """The share of ``raw`` in the fingerprint of a text that has ``after`` more 16-bit numbers behind it."""
        numbers = np.frombuffer(raw + b"\0" if len(raw) % 2 else raw, "<u2").astype(np.int64)
        total = [0, 0]
        for at in range(0, len(numbers), _CHUNK // 2):
            chunk = numbers[at:at + _CHUNK // 2]
            sums = (self.powers[:, -len(chunk):] * chunk).sum(1)
            total = [(t * pow(b, len(chunk), PRIME) + int(s)) % PRIME for t, b, s in zip(total, self.bases, sums)]
        one, other = (t * pow(b, after, PRIME) % PRIME if after else t for t, b in zip(total, self.bases))
        return one, other


def _hashed(bases: tuple[int, int]):
    """Adds each piece's share in its text's fingerprint, in place of the piece."""
    def hashed(batches):
        prints = Fingerprints(bases)
        for batch in batches:
            shares = [prints.of(raw, (size + 1) // 2 - (at + len(raw) + 1) // 2) for raw, size, at in
                      zip(batch.column("piece").to_pylist(), batch.column("n_bytes").to_pylist(), batch.column("at").to_pylist())]
            one, other = zip(*shares) if shares else ((), ())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _ROW), batch.column("at"), pa.array(one, pa.int64()), pa.array(other, pa.int64())],
                                             [*_ROW, "at", "one", "other"])
    return hashed


_ROW = ["doc_id", "row", "n_bytes", "text_sha256"]
_GROUP = ["n_bytes", "one", "other"]


def _fingerprints(texts: DataFrame, bases: tuple[int, int], piece: int) -> DataFrame:
    """One row per distinct document (doc_id and text), with its fingerprint and how often it occurs."""
    short = texts.where(F.col("n_bytes") <= piece).select(*_ROW, F.lit(0).alias("at"), F.col("raw").alias("piece"))
    long = texts.where(F.col("n_bytes") > piece).select(*_ROW, "raw", F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(piece))).alias("at"))
    long = long.select(*_ROW, "at", F.substring("raw", F.col("at") + 1, F.lit(piece)).alias("piece")).repartition("row", "at")
    schema = "doc_id long, row long, n_bytes int, text_sha256 string, at int, one long, other long"
    shares = short.mapInArrow(_hashed(bases), schema).unionByName(long.mapInArrow(_hashed(bases), schema))
    pieces = shares.groupBy(*_ROW, "at").agg(F.first("one").alias("one"), F.first("other").alias("other"), F.count("*").alias("copies"))
    return pieces.groupBy(*_ROW).agg(*((F.sum(c) % PRIME).alias(c) for c in ("one", "other")), F.max("copies").alias("copies"))


def _unequal(batches):
    """Rows whose piece differs from the same piece of their group's first text, which comes before them."""
    at = first = None
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in [*_GROUP, "block", "at"])))
        wrong = []
        for i, (key, leads, piece) in enumerate(zip(keys, batch.column("leads").to_pylist(), batch.column("piece").to_pylist())):
            if leads and key != at:
                at, first = key, piece
            elif piece != first:
                wrong.append(i)
        yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(wrong, pa.int64()))], ["row"])


def _different(texts: DataFrame, prints: DataFrame, groups: DataFrame, piece: int) -> DataFrame:
    """Texts that differ from the first one of their fingerprint.

    Only texts whose fingerprint occurs again are read.  They pass a task sorted by
    group and piece, so it holds two pieces at a time; large groups are dealt out in
    blocks, each with a copy of the first text.
    """
    blocks = F.ceil(F.col("members") / _COMPARED).cast("int")
    members = (prints.join(groups.where("members > 1 and n_bytes > 0"), _GROUP)
               .withColumn("leads", F.struct("doc_id", "row").eqNullSafe(F.col("lead")))
               .withColumn("block", F.explode(F.when(F.col("leads"), F.sequence(F.lit(0), blocks - 1))
                                              .otherwise(F.array(F.pmod(F.xxhash64("doc_id", "row"), blocks).cast("int")))))
               .select(F.col("doc_id").alias("member"), F.col("row").alias("text"), "one", "other", "block", "leads"))
    read = texts.join(members, F.col("doc_id").eqNullSafe(F.col("member")) & (F.col("row") == F.col("text")))
    pieces = (read.select("row", *_GROUP, "block", "leads", "raw", F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(piece))).alias("at"))
              .select("row", *_GROUP, "block", "leads", "at", F.substring("raw", F.col("at") + 1, F.lit(piece)).alias("piece")))
    order = [*_GROUP, "block", "at"]
    return pieces.repartition(*_GROUP, "block").sortWithinPartitions(*order, F.desc("leads")).mapInArrow(_unequal, "row long")


def mark_copies(docs: DataFrame, bases: list[tuple[int, int]] | None = None, piece: int = PIECE) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document (doc_id, text).

    Of equal texts the one with the largest doc_id is kept.  A null text counts as
    empty.  Rows that share both doc_id and text are all returned, and at most one
    of them is kept; a missing doc_id is smaller than any other.

    Texts are grouped by length and fingerprint; within a group all are compared
    with one, byte by byte.  Should different texts have met in a group, everything
    is done again with the next of ``bases``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("row"), F.octet_length(text).alias("n_bytes"),
                        text.cast("binary").alias("raw"))
    for pair in bases or BASES:
        prints = saved(_fingerprints(texts.withColumn("text_sha256", F.sha2("raw", 256)), pair, piece), "fingerprints")
        groups = saved(prints.groupBy(*_GROUP).agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"), F.count("*").alias("members"),
                                                   F.max(F.struct("doc_id", "row")).alias("lead")).where("group_size > 1"), "groups")
        if saved(_different(texts, prints, groups, piece), "different").isEmpty():
            break
    else:
        raise RuntimeError("different texts share their fingerprints under all bases")
    one = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("nth")
    return (prints.join(groups.select(*_GROUP, "keep_id", "group_size"), _GROUP, "left").select("*", one)
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256"))
