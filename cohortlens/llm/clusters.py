"""K-means clustering of vectors on exact integers, with a progressive search in Walsh-Hadamard coefficients."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved

#: Coefficients compared at a time, and vectors searched at once.
_STEP, _ROWS = 8, 1024
#: Components up to this size keep every sum of squares within 64 bits; larger ones are computed as Python integers.
_SAFE = 1 << 21
#: Components are held to this size.
_LARGEST = float(1 << 62)


def integer_components(embeddings: np.ndarray, scale: int = 256) -> np.ndarray:
    """floor(scale * x) of every component, exactly."""
    scaled = np.clip(np.floor(embeddings.astype(np.float64) * scale), -_LARGEST, _LARGEST)
    if np.abs(scaled).max(initial=0) < _SAFE:
        return scaled.astype(np.int64)
    return np.array([[int(x) for x in row] for row in scaled], object)


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of integer vectors, from coarse to fine (by number of sign changes).

    Squared distances between coefficients are those between the vectors times their length, a power of two.
    """
    out, size, half = vectors, vectors.shape[1], 1
    while half < size:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2).reshape(len(out), size)
        half *= 2
    # A row's number of sign changes is the number whose Gray code is the row's index with its bits reversed.
    bits = size.bit_length() - 1
    changes = [int(f"{i:0{bits}b}"[::-1] or "0", 2) for i in range(size)]
    for shift in (1, 2, 4, 8, 16):
        changes = [c ^ (c >> shift) for c in changes]
    return out[:, np.argsort(changes)]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each integer vector (ties: the smaller), and the squared distance.

    Differences are summed from coarse coefficients to fine ones.  The centroid
    that leads after the first step is measured in full; whichever exceeds its
    distance on the way is worse and drops out.  The others are summed to the end.
    """
    size, places, distances = vectors.shape[1], [], []
    others = hadamard(centroids)
    for at in range(0, len(vectors), _ROWS):
        own = hadamard(vectors[at:at + _ROWS])
        row, which = np.divmod(np.arange(len(own) * len(others)), len(others))
        total, least = 0, None
        for step in range(0, size, _STEP):
            apart = own[row, step:step + _STEP] - others[which, step:step + _STEP]
            total = total + (apart * apart).sum(1)
            if least is None:
                rest = own - others[total.reshape(len(own), -1).argmin(1)]
                least = (rest * rest).sum(1)
            open_ = np.asarray(total <= least[row], bool)
            row, which, total = row[open_], which[open_], total[open_]
        order = np.lexsort((which, total, row))
        first = order[np.diff(row[order], prepend=-1) > 0]
        places.append(which[first])
        distances.append(total[first] // size)
    return np.concatenate(places or [np.empty(0, int)]), np.concatenate(distances or [np.empty(0, int)])


def _long(distances: np.ndarray) -> pa.Array:
    return pa.array([d if d < 1 << 63 else None for d in distances.tolist()], pa.int64())


def _integers(batch: pa.RecordBatch) -> np.ndarray:
    return integer_components(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))


def _moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the floor of its vectors' mean; centroids without vectors stay."""
    def sums(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                vectors = _integers(batch)
                nearest, _ = nearest_centroids(vectors, centroids)
                for k in np.unique(nearest).tolist():
                    own = vectors[nearest == k]
                    total[k] = total.get(k, 0) + np.append(own.sum(0), len(own)).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(
            [[Decimal(int(x)) for x in row] for row in total.values()], pa.list_(pa.decimal128(38, 0)))], ["cluster", "sums"])

    rows = (kept.select("embedding").mapInArrow(sums, "cluster int, sums array<decimal(38,0)>")
            .select("cluster", F.posexplode("sums").alias("at", "part"))
            .groupBy("cluster", "at").agg(F.sum("part").cast("decimal(38,0)").alias("total")).collect())
    found: dict[int, dict[int, int]] = {}
    for r in rows:
        found.setdefault(r["cluster"], {})[r["at"]] = int(r["total"])
    size = centroids.shape[1]
    after = [[found[k][i] // found[k][size] for i in range(size)] if k in found else list(c) for k, c in enumerate(centroids.tolist())]
    return _compact(after)


def _compact(rows: list[list[int]]) -> np.ndarray:
    large = any(abs(x) >= _SAFE for row in rows for x in row)
    return np.array(rows, object if large else np.int64)


def cluster_vectors(vectors: DataFrame, size: int = 64, clusters: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Group vectors (vec_id, embedding) around ``clusters`` centroids.

    Returns vec_id, cluster and distance (squared) of every vector, and cluster
    and centroid (an array) of every centroid.  Vectors become integers,
    floor(256 * x) per component, so results do not depend on the order of sums.
    The first centroids are the vectors whose vec_id has the smallest hash.

    Vectors that are null, of another length than ``size`` (a power of two), or
    hold null or non-finite components are left out.  Rows sharing a vec_id are
    all returned; those without one never start a cluster.  Fewer vectors than
    ``clusters`` give fewer centroids.  A distance beyond 64 bits is null.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = saved(vectors.where((F.size("embedding") == size) & whole).select("vec_id", "embedding"), "vectors")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id is not null").orderBy(start, "embedding").limit(clusters).collect()
    centroids = integer_components(np.array([r["embedding"] for r in first], float).reshape(-1, size))
    for _ in range(rounds if first else 0):
        centroids = _moved(kept, centroids)

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                nearest, distances = nearest_centroids(_integers(batch), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest, pa.int32()), _long(distances)], ["vec_id", "cluster", "distance"])
    table = kept.sparkSession.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    assigned = kept if first else kept.limit(0)
    return saved(assigned.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), table
