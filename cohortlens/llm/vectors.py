"""Approximate nearest neighbours by multiprobe p-stable hashing with exact reranking."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved

#: Queries and vectors of a bucket that one task compares at once; larger buckets are dealt out in blocks.
BLOCK = 8192


class Hashing:
    """``tables`` tables of ``width`` hashes floor((a.x + b) / step) over normalised vectors."""

    def __init__(self, tables: int = 4, width: int = 6, step: float = 2.5, probes: int = 20, seed: int = 7):
        self.tables, self.width, self.step, self.probes, self.seed = tables, width, step, probes, seed

    def project(self, unit: np.ndarray) -> np.ndarray:
        """Positions of vectors on the hash lines: (vector, table, hash), in steps."""
        draw = np.random.default_rng([self.seed, unit.shape[1]])
        lines = draw.standard_normal((unit.shape[1], self.tables * self.width))
        shifts = draw.uniform(0, 1, self.tables * self.width)
        return (unit @ lines / self.step + shifts).reshape(len(unit), self.tables, self.width)

    def perturbations(self, position: np.ndarray):
        """Buckets of one table in the order of their estimated success.

        Moving a hash to the neighbouring cell costs the squared distance to that
        cell's edge; sets of moves are visited from the cheapest on.
        """
        home = np.floor(position)
        rest = position - home
        cost = np.concatenate([rest ** 2, (1 - rest) ** 2])
        order = np.argsort(cost)
        cost = cost[order]
        yield home
        left, heap = self.probes - 1, [(cost[0], (0,))]
        while heap and left:
            total, moves = heapq.heappop(heap)
            hashes = order[list(moves)] % self.width
            if len(set(hashes.tolist())) == len(moves):
                probe = home.copy()
                probe[hashes] += np.where(order[list(moves)] < self.width, -1, 1)
                yield probe
                left -= 1
            last = moves[-1]
            if last + 1 < len(cost):
                step = cost[last + 1]
                heapq.heappush(heap, (total - cost[last] + step, (*moves[:-1], last + 1)))
                heapq.heappush(heap, (total + step, (*moves, last + 1)))


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _bucket_rows(hashing: Hashing, probing: bool):
    """Vectors to one row per table and bucket: their own, or for queries the probed ones."""
    def rows(batches):
        for batch in batches:
            for size, same in batch.groupby(batch["embedding"].map(len)):
                for row, tables in zip(same.itertuples(index=False), hashing.project(_unit(same["embedding"]))):
                    found = [(row.first_id, row.embedding, t, f"{size}:" + ",".join(map(str, bucket.astype(int))))
                             for t, position in enumerate(tables)
                             for bucket in (hashing.perturbations(position) if probing else [np.floor(position)])]
                    yield pd.DataFrame(found, columns=["first_id", "embedding", "table", "bucket"])
    return rows


def _nearest(k: int):
    """The k nearest vectors of a block for each query that reached it, by exact cosine in double precision."""
    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            ids, original = vectors["first_id"].to_numpy(), np.stack(vectors["embedding"].to_numpy()).astype(np.float64)
            unit, lengths = _unit(vectors["embedding"]), np.sqrt(np.einsum("ij,ij->i", original, original))
            for row, near in zip(queries.itertuples(index=False), _chunks(_unit(queries["embedding"]), unit)):
                least = np.partition(near, -k)[-k] if len(near) > k else -2.0
                best = np.flatnonzero(near >= least - 1e-12)
                own = np.asarray(row.embedding, np.float64)
                score = np.einsum("ij,j->i", original[best], own) / (lengths[best] * np.sqrt(np.einsum("i,i->", own, own)))
                order = np.lexsort((ids[best], -score))[:k]
                found += [(row.first_id, int(ids[best[i]]), float(score[i])) for i in order]
        return pd.DataFrame(found, columns=["query", "first_id", "score"])
    return compare


def _chunks(queries: np.ndarray, vectors: np.ndarray, size: int = 256):
    """Rows of the similarity matrix, computed ``size`` queries at a time."""
    for i in range(0, len(queries), size):
        yield from queries[i:i + size] @ vectors.T


#: What queries and vectors are grouped by: they meet once in every bucket that both have.
_MEETING = ["table", "bucket", "query_block", "block"]


def _dealt(probes: DataFrame, index: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Queries and vectors with their meetings, each of about ``size`` queries and ``size`` vectors at most."""
    def blocks(rows, name):
        return rows.groupBy("table", "bucket").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    counts = blocks(probes, "query_blocks").join(blocks(index, "blocks"), ["table", "bucket"])

    def deal(rows, own, owns, other, others):
        return (rows.join(counts, ["table", "bucket"]).withColumn(own, F.pmod(F.xxhash64("first_id"), owns).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1))).select(*_MEETING, "first_id", "embedding"))
    return deal(probes, "query_block", "query_blocks", "block", "blocks"), deal(index, "block", "blocks", "query_block", "query_blocks")


def _search(probes: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Compare queries and vectors that meet in a bucket (table, bucket), block by block."""
    asked, dealt = _dealt(probes, index, BLOCK)
    found = (asked.groupBy(_MEETING).cogroup(dealt.groupBy(_MEETING))
             .applyInPandas(_nearest(k), "query long, first_id long, score double"))
    return found.groupBy("query", "first_id").agg(F.max("score").alias("score"))


def nearest_vectors(vectors: DataFrame, is_query, k: int = 5, hashing: Hashing | None = None) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k nearest vectors by cosine to each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on its
    rows.  Every vector is indexed and every other row is a candidate; ties go to
    the smaller vec_id.  Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do rows without vec_id; vectors of different
    lengths are never compared.

    Equal vectors are hashed and compared once: of each, the k + 1 smallest ids
    are enough for any query.  Each query visits its own bucket of every table
    and the neighbouring ones in estimated success order.  A query that finds
    fewer than k candidates this way is compared with all vectors.
    """
    hashing = hashing or Hashing()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    few = (valid.select("vec_id", "embedding").withColumn("nth", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
           .where(F.col("nth") <= k + 1))
    distinct = saved(few.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    queries = saved(valid.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
                    .join(distinct.select("embedding", "first_id"), "embedding"), "queries")
    asked = queries.select("first_id", "embedding").dropDuplicates(["first_id"])

    schema = "first_id long, embedding array<double>, table int, bucket string"
    plain = [F.col("first_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    index = distinct.select(plain).mapInPandas(_bucket_rows(hashing, False), schema)
    probes = asked.select(plain).mapInPandas(_bucket_rows(hashing, True), schema)
    found = saved(_search(saved(probes, "probes"), saved(index, "buckets"), k + 1), "near")

    held = found.join(distinct.select("first_id", F.size("ids").alias("n")), "first_id").groupBy("query").agg(F.sum("n").alias("n"))
    short = asked.join(held.where(F.col("n") > k), asked["first_id"] == held["query"], "left_anti")
    if short.limit(1).count():
        same = [*plain, F.lit(0).alias("table"), F.size("embedding").cast("string").alias("bucket")]
        found = found.unionByName(_search(short.select(same), distinct.select(same), k + 1)).distinct()

    near = (found.join(distinct.select("first_id", "ids"), "first_id").select("query", "score", F.explode("ids").alias("vec_id")))
    best = (near.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")))
            .where(F.col("nth") <= k + 1))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.select("query_id", F.col("first_id").alias("query")).join(best, "query").where("query_id != vec_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
