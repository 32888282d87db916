"""Near-duplicate documents by the Jaccard similarity of their word n-grams, joined by vertical partitioning."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.shingles import shingle_sets
from cohortlens.llm.storage import saved
from cohortlens.llm.tokens import release_memory, slices

#: Characters of text per fragment of the n-gram order, so that a fragment fits a task at any corpus size.
CHARS_PER_FRAGMENT = 1 << 23
#: Fragments in which the overlap of a candidate pair is counted.
OVERLAP_FRAGMENTS = 4
#: N-grams of a fragment that a task compares at once.
_CHUNK = 1 << 19


def _cut(size: int, fragments: int):
    """Batches of texts to one row per fragment of the n-gram order.

    Such a row holds n-grams and, for each, the place of its owner in ``class``.
    A class is a distinct n-gram set; a batch sends each set once.  Rows with a
    negative fragment list the documents with their class and set size.
    """
    def cut(batches):
        for whole in batches:
            for batch in slices(whole, "text", 1 << 22):
                # Hashing takes many times the memory of the text, so it gets smaller slices.
                sets = [s for part in slices(batch, "text", 1 << 20) for s in shingle_sets([t or "" for t in part.column("text").to_pylist()], size)]
                classes = np.array([int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
                                    for s in sets], np.int64)
                rows = [(-1 - int(classes[0]) % fragments, batch.column("doc_id").to_pylist(), [len(s) for s in sets], classes, None, None)]
                once = [i for i in np.unique(classes, return_index=True)[1] if len(sets[i])]
                if once:
                    grams = np.concatenate([sets[i] for i in once])
                    owners = np.repeat(np.arange(len(once)), [len(sets[i]) for i in once])
                    order = np.argsort(grams)
                    grams, owners = grams[order], owners[order]
                    where = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                    cuts = [0, *(np.flatnonzero(np.diff(where)) + 1), len(where)]
                    for a, b in zip(cuts, cuts[1:]):
                        own, local = np.unique(owners[a:b], return_inverse=True)
                        rows.append((int(where[a]), None, None, classes[np.take(once, own)], grams[a:b].tobytes(), local.astype(np.uint32).tobytes()))
                kinds = (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 ["fragment", "doc_id", "n", "class", "grams", "owners"])
        release_memory()
    return cut


class _Fragment:
    """The n-grams of one fragment so far, with the first owner of each until a second one turns up.

    Memory is bounded by the fragment's distinct n-grams, however many sets own one of them.
    """

    def __init__(self):
        self.grams, self.first = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.told = np.empty(0, bool)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, grams: np.ndarray, owners: np.ndarray):
        self.waiting.append((grams, owners))
        self.size += len(grams)
        if self.size >= _CHUNK:
            yield self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """N-gram and owner wherever an n-gram has several owners and this one has not been told yet."""
        grams = np.concatenate([self.grams, *(g for g, _ in self.waiting)])
        owners = np.concatenate([self.first, *(o for _, o in self.waiting)])
        told = np.concatenate([self.told, np.zeros(self.size, bool)])
        self.waiting, self.size = [], 0
        order = np.argsort(grams, kind="stable")
        grams, owners, told = grams[order], owners[order], told[order]
        starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.empty(0, int)
        group = np.cumsum(np.bincount(starts, minlength=len(grams))) - 1 if len(grams) else np.empty(0, int)
        # The same set from several batches is one owner.
        several = np.zeros(len(starts), bool)
        several[group[(owners != owners[starts][group])]] = True
        several |= told[starts]
        new = several[group] & ~told
        self.grams, self.first, self.told = grams[starts], owners[starts], several
        return grams[new].view(np.int64), owners[new]


def _shared(batches):
    """Fragments, each complete and in turn, to their shared n-grams; document lists to one row per document."""
    names = ["gram", "class", "doc_id", "n"]

    def shared_rows(grams, owners):
        none = pa.nulls(len(grams), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(owners), none, none.cast(pa.int32())], names)

    at, fragment = None, _Fragment()
    for batch in batches:
        for row in batch.to_pylist():
            if row["fragment"] < 0:
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(row["n"]), pa.int64()), pa.array(row["class"], pa.int64()), pa.array(row["doc_id"], pa.int64()),
                     pa.array(row["n"], pa.int32())], names)
                continue
            if row["fragment"] != at:
                yield shared_rows(*fragment.merge())
                at, fragment = row["fragment"], _Fragment()
                release_memory()
            owners = np.array(row["class"], np.int64)[np.frombuffer(row["owners"], np.uint32)]
            for found in fragment.add(np.frombuffer(row["grams"], np.uint64), owners):
                yield shared_rows(*found)
    yield shared_rows(*fragment.merge())
    del fragment
    release_memory()


def _overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, total size) that are similar enough: overlaps counted per fragment and summed."""
    one = sets.select(F.col("class").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    other = sets.select(F.col("class").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    partial = (pairs.join(one, "a").join(other, ["b", "fragment"])
               .select("a", "b", "total", F.size(F.array_intersect("grams_a", "grams_b")).alias("common")))
    return (partial.groupBy("a", "b", "total").agg(F.sum("common").alias("common"))
            .where((100 + percent) * F.col("common") >= percent * F.col("total")).select("a", "b"))


def _links(grams: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Links between classes that give all connected components.

    Pairs must share an n-gram among the rarest ones of both sets (prefix
    filter), with enough of both sets left behind it (positional filter).  First
    every n-gram's sets are tried against one of them, the one with the least of
    its own.  Then all pairs whose sets are not yet connected are tried.
    """
    # Sets of which too little is shared with any other can have no partner; without them fewer n-grams are shared.
    for _ in range(2):
        kept = (grams.groupBy("class").agg(F.count("*").alias("shared")).join(sizes, "class")
                .where(100 * F.col("shared") >= percent * F.col("n")).select("class", "n"))
        grams = grams.join(kept.select("class"), "class").distinct()
        common = grams.groupBy("gram").agg(F.count("*").alias("owners")).where("owners > 1")
        grams = saved(grams.join(common, "gram"), "shared-grams").drop("owners")
    owners = grams.groupBy("gram").agg(F.count("*").alias("owners"))
    shared = grams.groupBy("class").agg(F.count("*").alias("shared")).join(sizes, "class")
    order = Window.partitionBy("class").orderBy("owners", "gram")
    left = F.col("shared") - F.row_number().over(order) + 1
    prefix = saved(grams.join(owners, "gram").join(shared, "class").withColumn("left", left)
                   .where(100 * F.col("left") >= percent * F.col("n"))
                   .select("gram", "class", "n", "left", (F.col("shared") / F.col("n")).alias("known")), "prefixes")
    sets = saved(grams.groupBy("class", F.pmod("gram", F.lit(OVERLAP_FRAGMENTS)).alias("fragment"))
                 .agg(F.collect_list("gram").alias("grams")), "sets")

    total = F.col("n") + F.col("other.n")
    enough = (100 + percent) * F.least("left", "other.left") >= percent * total
    pair = [F.least("class", "other.class").alias("a"), F.greatest("class", "other.class").alias("b"), total.alias("total")]
    entry = F.struct("class", "n", "left")
    hubs = prefix.groupBy("gram").agg(F.max_by(entry, F.struct("known", "class")).alias("other"))
    tried = saved(prefix.join(hubs, "gram").where((F.col("class") != F.col("other.class")) & enough).select(*pair).distinct(), "pairs")
    links = saved(_overlapping(tried, sets, percent), "links")

    groups = components(links).withColumnRenamed("node", "class")
    grouped = prefix.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    open_grams = (grouped.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low < high").select("gram"))
    grouped = saved(grouped.join(open_grams, "gram"), "open-prefixes")
    others = grouped.select("gram", F.struct("class", "n", "left", "component").alias("other"))
    rest = (grouped.join(others, "gram")
            .where((F.col("class") < F.col("other.class")) & (F.col("component") != F.col("other.component")) & enough)
            .select(*pair).distinct().join(tried, ["a", "b"], "left_anti"))
    return links.unionByName(_overlapping(saved(rest, "pairs"), sets, percent))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link when their sets of ``size`` consecutive words (A-Z
    lower-cased) have a Jaccard similarity of ``percent`` or more; component_id
    is the smallest doc_id reachable by links.  A text of fewer words is one
    shingle.  Null texts and texts without words have no shingles and no links.

    The order of all n-gram hashes is cut into fragments.  Each finds the n-grams
    that several distinct sets share; only these are kept, and overlaps are
    counted per fragment and summed.  Equal sets count as one until the end.
    Rows sharing a doc_id are all returned; those without one take the
    component of their set.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chars = slim.agg(F.sum(F.length("text"))).first()[0] or 0
    fragments = max(8, chars // CHARS_PER_FRAGMENT)
    cut = slim.mapInArrow(_cut(size, fragments), "fragment int, doc_id array<long>, n array<int>, class array<long>, grams binary, owners binary")
    index = saved(cut.repartition("fragment").sortWithinPartitions("fragment")
                  .mapInArrow(_shared, "gram long, class long, doc_id long, n int"), "gram-index")
    members = index.where("n is not null").select("doc_id", "class", "n")
    sizes = members.where("n > 0").groupBy("class").agg(F.first("n").alias("n"))
    links = _links(index.where("gram is not null").select("gram", "class"), sizes, percent)

    groups = components(links).withColumnRenamed("node", "class")
    grouped = saved(members.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class")), "members")
    least = grouped.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return (grouped.join(least, "component", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))
