"""Packing of documents into sequences of fixed length by exact complements."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved
from cohortlens.llm.tokens import TextEncoder, checksum, release_memory, slices

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Lengths are ranked within this many parts each, so that a very common length is no single task's work.
_PARTS = 512


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Encode every whole text, append ``end_id`` and cut what is longer than ``capacity``.

    Only the first piece of a longer document is shorter than ``capacity``, so
    that the cuts leave one piece to pack.  Returns doc_id, piece (from 0),
    start (the document's ids before it), length, and the ids' CRC-32.  A null
    text is empty: one piece holding the end id.
    """
    def cut(batches):
        encoder = TextEncoder(tokenizer_file)
        for whole in batches:
            for batch in slices(whole, "text"):
                ids, bounds = encoder.encode(batch.column("text"))
                rows = []
                for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                    own = np.append(ids[a:b], np.uint32(end_id))
                    first = len(own) % capacity or capacity
                    edges = [0, *range(first, len(own) + 1, capacity)]
                    rows += [(doc, k, s, e - s, checksum(own[s:e])) for k, (s, e) in enumerate(zip(edges, edges[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
        del encoder
        release_memory()
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(cut, _PIECES)


class _Lengths:
    """How many pieces of each length are left, with a search for sums that fill a gap exactly."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()

    def times(self, lengths: list[int]) -> int:
        """How often this combination can be taken."""
        values, uses = np.unique(lengths, return_counts=True)
        return int((self.left[values] // uses).min())

    def pair(self, total: int, most: int) -> list[int] | None:
        """Two lengths of at most ``most`` whose sum is ``total``, the most unequal first."""
        a = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        for x in a[(self.left[a] > 0) & (self.left[total - a] > 0)]:
            found = [int(x), int(total - x)]
            if self.times(found):
                return found
        return None

    def fill(self, longest: int, gap: int, size: int) -> list[int] | None:
        """``size`` lengths (one, two or three) that fill ``gap`` exactly beside ``longest``."""
        self.left[longest] -= 1
        try:
            if size == 1:
                return [gap] if self.left[gap] > 0 else None
            if size == 2:
                return self.pair(gap, gap - 1)
            for x in np.flatnonzero(self.left[:gap - 1])[::-1]:
                self.left[x] -= 1
                found = self.pair(gap - int(x), int(x)) if gap - x >= 2 else None
                self.left[x] += 1
                if found:
                    return [int(x), *found]
            return None
        finally:
            self.left[longest] += 1


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths, each with the number of sequences to build from it.

    ``counts[n]`` is the number of pieces of length n; its last index is the
    capacity.  Single sums that fill the gap beside a longer piece exactly are
    consumed first, as often as the counts allow, then pairs, then triples.
    What finds no exact complement is packed best-fit: each sequence takes the
    longest piece that still fits, until none does.  Larger sums can use up the
    short pieces that long ones need, so of the plans with sums of up to one,
    two and three pieces, the one with the fewest sequences is returned.
    """
    return min((_plan(counts, most) for most in (3, 2, 1)), key=lambda plan: sum(times for _, times in plan))


def _plan(counts: np.ndarray, most: int) -> list[tuple[list[int], int]]:
    capacity, pool, plan = len(counts) - 1, _Lengths(counts), []

    def take(lengths: list[int]) -> None:
        times = pool.times(lengths)
        plan.append((lengths, times))
        for n in lengths:
            pool.left[n] -= times

    if counts[capacity]:
        take([capacity])
    for size in range(1, most + 1):
        for longest in range(capacity - 1, 0, -1):
            while pool.left[longest] and (others := pool.fill(longest, capacity - longest, size)):
                take([longest, *others])
    for longest in range(capacity, 0, -1):
        while pool.left[longest]:
            lengths, gap = [longest], capacity - longest
            pool.left[longest] -= 1
            while gap and len(fits := np.flatnonzero(pool.left[:gap + 1])):
                uses = min(int(pool.left[fits[-1]]), gap // int(fits[-1]))
                lengths += [int(fits[-1])] * uses
                pool.left[fits[-1]] -= uses
                gap = capacity - sum(lengths)
            for n in lengths:
                pool.left[n] += 1
            take(lengths)
    return plan


def _slots(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Per combination and length: length, first rank, pieces per sequence, first sequence, first offset."""
    rows, taken, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for n in sorted(set(lengths), reverse=True):
            uses = lengths.count(n)
            rows.append((n, taken.get(n, 0), uses, sequence, offset))
            taken[n] = taken.get(n, 0) + uses * times
            offset += uses * n
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, gapless from 0.

    Only the number of pieces of each length (``capacity`` numbers) goes to the
    driver; the plan made from it has a few rows per length at any corpus size.
    Each piece finds its place from its rank among the pieces of its length.
    ``pieces`` needs doc_id, piece and length and keeps its other columns, but
    for any named sequence_id or offset; it is read more than once, so pass a
    stored table.  Lengths must lie in 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_PARTS)).cast("int")
    sizes = pieces.groupBy("length", part.alias("__part")).agg(F.count("*").alias("__n"))
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.withColumn("__base", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("__n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    slots = _slots(plan_sequences(counts))
    keys = slots[:, 0] * (1 << 44) + slots[:, 1]
    own = Window.partitionBy("length", "__part").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("__part", part).withColumn("__row", F.row_number().over(own) - 1)
              .join(bases.drop("__n"), ["length", "__part"])
              .withColumn("__rank", F.col("__base") + F.col("__row")).drop("__part", "__row", "__base"))

    def place(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("__rank").to_numpy()
            _, first, uses, sequence, offset = slots[np.searchsorted(keys, length * (1 << 44) + rank, "right") - 1].T
            nth = rank - first
            kept = [i for i, name in enumerate(batch.schema.names) if name != "__rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(sequence + nth // uses), pa.array(offset + nth % uses * length)],
                [*(batch.schema.names[i] for i in kept), "sequence_id", "offset"])

    schema = ranked.drop("__rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Cut, encode and pack documents into as few sequences of ``capacity`` ids as the lengths allow."""
    return pack(saved(token_pieces(docs, tokenizer_file, capacity, end_id), "pieces"), capacity)
