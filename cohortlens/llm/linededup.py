"""Removal of lines that a document shares with an earlier one."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved

#: Odd base of the sums that stand for several lines in a row, and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: The runs looked for in one document are dealt into this many parts.
_PARTS = 16


def _longest_rising(values: list[int]) -> list[int]:
    """Indexes of a longest strictly rising run of values, by patience sorting."""
    tops, piles, before = [], [], []
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        before.append(piles[k - 1] if k else -1)
        tops[k:k + 1], piles[k:k + 1] = [v], [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def _rising_pairs(pairs) -> list[tuple[int, int]]:
    """A longest choice of pairs that rise on both sides."""
    pairs = sorted(pairs, key=lambda m: (m[0], -m[1]))
    return [pairs[i] for i in _longest_rising([b for _, b in pairs])]


def _runs(lines) -> list[list[int]]:
    """Sorted line numbers, parted where they are not consecutive."""
    lines = np.array(sorted(lines), int)
    return [run.tolist() for run in np.split(lines, np.flatnonzero(np.diff(lines) != 1) + 1) if len(run)]


def _patience(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Equal lines of both documents that stand in the same order, found like a patience diff.

    Equal lines at both ends go together; between them, lines that occur once on
    both sides part the rest into smaller pieces, which are treated alike.  Pairs of
    repeated lines are never listed.
    """
    out, open_ = [], [(0, len(later), 0, len(earlier))]
    while open_:
        a, a_end, b, b_end = open_.pop()
        while a < a_end and b < b_end and later[a] == earlier[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and later[a_end - 1] == earlier[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        counts = Counter(later[a:a_end]), Counter(earlier[b:b_end])
        places = {line: i for i, line in enumerate(earlier[b:b_end], b) if counts[1][line] == 1}
        anchors = _rising_pairs([(i, places[line]) for i, line in enumerate(later[a:a_end], a) if counts[0][line] == 1 and line in places])
        if not anchors:  # only repeated lines are shared: the first one goes first
            i = next((i for i in range(a, a_end) if later[i] in counts[1]), None)
            anchors = [] if i is None else [(i, earlier.index(later[i], b))]
        out += anchors
        edges = [(a - 1, b - 1), *anchors, (a_end, b_end)] if anchors else []
        open_ += [(i + 1, k, j + 1, n) for (i, j), (k, n) in zip(edges, edges[1:])]
    return out


def aligned_lines(later: list[int], earlier: list[int], words: list[int] | None = None, min_words: int = 0) -> set[int]:
    """Lines of the later document in blocks of ``min_words`` or more that align with the earlier one.

    Both are lists of line hashes; ``words`` has the words of each line of the later
    one.  What an alignment leaves over is aligned again, so blocks that stand in
    another order are found too, but lines of different alignments never make up a block together.
    """
    aligned: set[int] = set()
    known = set(earlier)
    rest = [i for i, line in enumerate(later) if line in known]
    while rest:
        taken = {rest[i] for i, _ in _patience([later[i] for i in rest], earlier)}
        for lines in _runs(taken):
            if not min_words or sum(words[i] for i in lines) >= min_words:
                aligned.update(lines)
        rest = [i for i in rest if i not in taken]
    return aligned


def _spans(min_words: int):
    """Each line, and each shortest run of lines with enough words from or up to a line, with a hash of what it says.

    A block of enough words that two documents have in common is covered by such runs, and both documents have all of them.
    """
    def spans(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column("lines")).to_numpy(zero_copy_only=False).astype(np.int64)
            lines = batch.column("lines").flatten()
            line, hashes, words = (lines.field(c).to_numpy(zero_copy_only=False) for c in ("line", "hash", "words"))
            n, owner = len(lines), np.repeat(np.arange(len(sizes)), sizes)
            end = np.cumsum(sizes)[owner]
            begin = end - sizes[owner]
            total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
            power, inverse = (np.cumprod(np.array([1] + [b] * (n - 1), np.uint64)) for b in (_BASE, _INVERSE))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes.view(np.uint64) * power[:n])])
            each = np.arange(n)
            down = np.searchsorted(total, total[:-1] + min_words) - 1
            up = np.searchsorted(total, total[1:] - min_words, "right") - 1
            pairs = np.concatenate([each * n + each, (each * n + down)[down < end], (up * n + each)[up >= begin]])
            first, last = np.divmod(np.unique(pairs), max(n, 1))
            found = ((sums[last + 1] - sums[first]) * inverse[first]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), *(batch.column(c).take(pa.array(owner[first])) for c in ("doc_id", "row")),
                 *(pa.array(c, pa.int32()) for c in (first - begin[first], last - begin[first], total[last + 1] - total[first], line[first]))],
                ["hash", "doc_id", "row", "first", "last", "words", "line"])
    return spans


def _places(lines, place: dict[int, int]) -> list[int]:
    """Where the numbered lines stand in the text, with the empty lines between neighbours."""
    lines = sorted(lines)
    ends = [place[j] if j == i + 1 else place[i] + 1 for i, j in zip(lines, [*lines[1:], -1])]
    return [at for i, end in zip(lines, ends) for at in range(place[i], end)]


_FOUND = "doc_id long, row long, gone array<int>, runs array<struct<lines: array<long>, rarest: long, places: array<int>>>"
_RUN = pa.struct([("lines", pa.list_(pa.int64())), ("rarest", pa.int64()), ("places", pa.list_(pa.int32()))])


def _shortest(run: list[int], words: dict[int, int], min_words: int) -> set[tuple[int, int]]:
    """First and last line of each shortest part with enough words that begins or ends at some line of the run."""
    total = np.concatenate([[0], np.cumsum([words[i] for i in run])])
    down = np.searchsorted(total, total[:-1] + min_words) - 1
    up = np.searchsorted(total, total[1:] - min_words, "right") - 1
    return ({(run[i], run[j]) for i, j in enumerate(down) if j < len(run)} | {(run[i], run[j]) for j, i in enumerate(up) if i >= 0})


def _repeated(min_words: int):
    """Per document, the lines that one earlier document has just so, and the runs of shared lines to look for with gaps."""
    def find(batches):
        for batch in batches:
            out = []
            for shared in batch.column("shared").to_pylist():
                lines = {x["first"]: x for x in shared if x["first"] == x["last"]}
                gone = {i for x in shared if x["words"] >= min_words for i in range(x["first"], x["last"] + 1)}
                place, words, runs = {i: x["line"] for i, x in lines.items()}, {i: x["words"] for i, x in lines.items()}, []
                for a, b in sorted({part for run in _runs(lines) if not gone.issuperset(run) for part in _shortest(run, words, min_words)}):
                    own = range(a, b + 1)
                    if not gone.issuperset(own):
                        rarest = min((lines[i]["holders"], lines[i]["hash"]) for i in own)[1]
                        runs.append({"lines": [lines[i]["hash"] for i in own], "rarest": rarest, "places": _places(own, place)})
                out.append((_places(gone, place), runs))
            gone, runs = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array(gone, pa.list_(pa.int32())),
                                              pa.array(runs, pa.list_(_RUN))], ["doc_id", "row", "gone", "runs"])
    return find


def holds_in_order(lines: list[int], places: dict[int, list[int]]) -> bool:
    """Whether a document has these lines in this order, others between them or not; ``places`` says where each of its lines stands."""
    at = -1
    for line in lines:
        own = places.get(line, ())
        k = bisect_right(own, at)
        if k == len(own):
            return False
        at = own[k]
    return True


def _held(batches):
    """The runs that each document holds in order, of those asked for."""
    for batch in batches:
        runs, owners = [], []
        for doc, wanted, lines in zip(*(batch.column(c).to_pylist() for c in ("earlier", "wanted", "hashes"))):
            places: dict[int, list[int]] = {}
            for i, line in enumerate(lines):
                places.setdefault(line, []).append(i)
            held = [run for run in wanted if holds_in_order(run, places)]
            runs += held
            owners += [doc] * len(held)
        yield pa.RecordBatch.from_arrays([pa.array(runs, pa.list_(pa.int64())), pa.array(owners, pa.int64())], ["lines", "earlier"])


def delete_repeated_lines(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Remove from every document the blocks of lines that an earlier one (smaller doc_id) has too.

    A block is a run of lines of together ``min_words`` words or more that one
    earlier document has in the same order; shorter ones, such as a lone heading,
    stay.  Every block thus remains in its first document.

    Blocks that stand without a gap in an earlier document are found by hashes of
    several lines, whichever document that is.  Runs of shared lines that are left
    may have other lines in between there: every earlier document that has the
    rarest line of such a run is searched for all of them in their order.  Equal
    runs are looked for once, however many documents have them.

    Keeps all columns and adds ``deleted_lines`` (a count).  Lines are compared
    without white space at their ends; empty ones are never shared; they do
    not part a block and go with it.  Null texts stay null, documents without doc_id stay as they
    are, and rows sharing a doc_id never lose lines to each other.
    """
    docs = docs.drop("deleted_lines")
    row = F.xxhash64("text")
    trimmed = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.regexp_replace(x, r"^\s+|\s+$", "").alias("text")))
    lines = F.transform(F.filter(trimmed, lambda x: x["text"] != ""), lambda x: F.struct(
        x["line"].alias("line"), F.xxhash64(x["text"]).alias("hash"), F.size(F.split(x["text"], r"\s+")).alias("words")))
    lines = saved(docs.where("doc_id is not null and text is not null")
                  .select(F.col("doc_id").cast("long").alias("doc_id"), row.alias("row"), lines.alias("lines")).where(F.size("lines") > 0), "lines")
    spans = saved(lines.mapInArrow(_spans(min_words), "hash long, doc_id long, row long, first int, last int, words int, line int"), "spans")
    earliest = (spans.groupBy("hash").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("latest"), F.count("*").alias("holders"))
                .where("earlier < latest").select("hash", "earlier", "holders"))
    shared = (spans.join(earliest, "hash").where("earlier < doc_id").groupBy("doc_id", "row")
              .agg(F.collect_list(F.struct("first", "last", "words", "line", "hash", "holders")).alias("shared")))
    found = saved(shared.mapInArrow(_repeated(min_words), _FOUND).where("size(gone) > 0 or size(runs) > 0"), "repeated-lines")
    runs = found.select("doc_id", "row", F.inline("runs"))
    holders = spans.where("first = last").select(F.col("hash").alias("rarest"), F.col("doc_id").alias("earlier"))
    wanted = (runs.groupBy("lines", "rarest").agg(F.max("doc_id").alias("latest")).join(holders, "rarest").where("earlier < latest")
              .groupBy("earlier", F.pmod(F.xxhash64("lines"), F.lit(_PARTS)).alias("part")).agg(F.collect_set("lines").alias("wanted")))
    held = (wanted.join(lines.select(F.col("doc_id").alias("earlier"), F.col("lines.hash").alias("hashes")), "earlier")
            .select("earlier", "wanted", "hashes").mapInArrow(_held, "lines array<long>, earlier long").groupBy("lines").agg(F.min("earlier").alias("earlier")))
    aligned = runs.join(held, "lines").where("earlier < doc_id").select("doc_id", "row", F.col("places").alias("gone"))
    gone = saved(found.select("doc_id", "row", "gone").unionByName(aligned).groupBy("doc_id", F.col("row").alias("__row"))
                 .agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("__gone")).where(F.size("__gone") > 0), "deleted-lines")
    kept = F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size("__rows") - 1), F.col("__gone")),
                                    lambda i: F.get("__rows", i)), "\n")
    # Merged at every size: the deletions grow with the corpus, and texts pass in sorted runs however many there are.
    return (docs.withColumn("__row", row).join(gone.hint("merge"), ["doc_id", "__row"], "left").withColumn("__rows", F.split("text", "\n"))
            .withColumn("text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(kept))
            .withColumn("deleted_lines", F.coalesce(F.size("__gone"), F.lit(0)))
            .select(*docs.columns, "deleted_lines"))
