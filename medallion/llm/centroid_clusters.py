"""Clusters of vectors around centroids, found mostly without reading the vectors.

The vectors' components become integers.  A vector approximation file holds one
byte for each component: the number of the cell that it lies in, among cells of
about equal filling.  In each round, tables of distances from cells to centroids
give an interval for the distance of every vector to every centroid.  Full vectors
are fetched only where the intervals of two centroids overlap, and where a vector
changes its cluster, since the centroids' sums are kept up to date by the changes.
All sums and distances are exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.llm.graph import Steps

#: Cells of each dimension; a cell's number fits in one byte.
CELLS = 256

#: A component x becomes floor(SCALE * x).
SCALE = 1024

#: Vectors that a task compares with the centroids at once.
LOT = 4096

_RESULTS = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid_sha256": "string"}


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def whole_components(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and its components as integers, for vectors that have ``dimensions`` finite ones.

    Vectors whose squared distances could exceed 64 bits are left out as well.
    """
    largest = isqrt(2**62 // dimensions) // 2 / SCALE
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < largest))
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    return vectors.where(usable).select("vec_id", whole.alias("components"))


def cell_edges(components: DataFrame) -> np.ndarray:
    """For each dimension, the least value, the last value of each cell but the outermost, and the greatest value."""
    shares = [(i + 1) / CELLS for i in range(CELLS - 1)]
    values = components.select(F.posexplode("components").alias("dimension", "x")).groupBy("dimension")
    rows = values.agg(F.min("x"), F.percentile_approx("x", shares, 4 * CELLS), F.max("x")).orderBy("dimension").collect()
    return np.array([[least, *ends, most] for _, least, ends, most in rows], np.int64)


def distance_tables(edges: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance from each centroid to each cell, by dimension.

    The vector's own square is left out of each distance: it is the same for all
    centroids, and without it the intervals are much narrower.
    """
    low = np.concatenate([edges[:, :1], edges[:, 1:-1] + 1], axis=1)
    ends = [centroids[:, :, None] * (centroids[:, :, None] - 2 * end) for end in (low, edges[:, 1:])]
    return np.minimum(*ends), np.maximum(*ends)


def nearest_by_cells(cells: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, or -1 where the intervals of several overlap."""
    dimension = np.arange(cells.shape[1])
    low, high = (np.stack([table[dimension, cells].sum(axis=1) for table in tables], axis=1) for tables in (least, most))
    possible = low <= high.min(axis=1)[:, None]
    return np.where(possible.sum(axis=1) == 1, possible.argmax(axis=1), -1)


def nearest_exactly(components: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and its squared distance."""
    distances = np.stack([((components - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)
    return distances.argmin(axis=1), distances.min(axis=1)


def _approximated(components: DataFrame, edges: np.ndarray) -> DataFrame:
    """vec_id, row, vector (all components as bytes) and cells (one byte for each component)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                cells = np.stack([np.searchsorted(own[1:-1], x) for own, x in zip(edges, vectors.T, strict=True)], axis=1).astype(np.uint8)
                rows = [[row.tobytes() for row in part] for part in (vectors.astype("<i8"), cells)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(part, pa.binary()) for part in rows)], names=["vec_id", "row", "vector", "cells"])

    kind = components.schema["vec_id"].dataType.simpleString()
    return components.select("vec_id", "row", "components").mapInArrow(run, f"vec_id {kind}, row long, vector binary, cells binary")


def _by_cells(assigned: DataFrame, edges: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """Add found (the centroid that the cells alone tell, or -1)."""
    tables = distance_tables(edges, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, LOT):
                part = batch.slice(start, LOT)
                found = nearest_by_cells(_matrix(part.column("cells"), np.uint8), *tables)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.int32())], names=[*part.schema.names, "found"])

    return assigned.mapInArrow(run, "row long, cells binary, cluster int, found int")


def _by_vectors(fetched: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add nearest and its distance, by the full vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, LOT):
                part = batch.slice(start, LOT)
                found, distances = nearest_exactly(_matrix(part.column("vector"), "<i8"), centroids)
                columns = [*part.columns, pa.array(found, pa.int32()), pa.array(distances, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "nearest", "distance"])

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in fetched.schema)
    return fetched.mapInArrow(run, f"{kinds}, nearest int, distance long")


def _changes(moved: DataFrame) -> DataFrame:
    """cluster, place and total: what vectors that change their cluster add to its sums or take from them.

    The last place counts the vectors.  Tasks add up their own vectors first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, LOT):
                part = batch.slice(start, LOT)
                vectors = _matrix(part.column("vector"), "<i8")
                counted = np.concatenate([vectors, np.ones((len(vectors), 1), np.int64)], axis=1)
                for name, sign in (("nearest", 1), ("cluster", -1)):
                    clusters = part.column(name).to_numpy(zero_copy_only=False)
                    for cluster in np.unique(clusters[clusters >= 0]):
                        sums[cluster] = sums.get(cluster, 0) + sign * counted[clusters == cluster].sum(axis=0)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.int64()))], names=["cluster", "total"]
            )

    parts = moved.select("vector", "cluster", "nearest").mapInArrow(run, "cluster int, total array<bigint>")
    return parts.select("cluster", F.posexplode("total").alias("place", "total")).groupBy("cluster", "place").agg(F.sum("total").alias("total"))


def first_vectors(components: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The components of the vectors whose ids, hashed with ``seed``, come first."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = components.orderBy(order.asc_nulls_last(), "components").limit(clusters).collect()
    return np.array([row["components"] for row in rows], np.int64)


def digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components, as decimal integers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster_vectors(vectors: DataFrame, clusters: int = 8, dimensions: int = 64, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Assign each vector to one of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Takes vec_id and embedding; other columns are not read.  Returns vec_id, cluster,
    distance (squared, of the components as integers), cluster_inertia and inertia
    (distances summed over the cluster and over all vectors) and centroid_sha256.

    Vectors that are null or empty, have another number of components, or hold null,
    non-finite or extremely large ones have no row.  Repeated rows each count and have
    a row each.  With fewer vectors than ``clusters``, each starts as a centroid.  Of
    equally near centroids the one with the smaller number counts, and a centroid
    without vectors stays where it is.
    """
    steps = Steps(vectors.sparkSession, "clusters")
    components = steps.save(whole_components(vectors, dimensions).withColumn("row", F.monotonically_increasing_id()))
    centroids = first_vectors(components, clusters, seed)
    if not len(centroids):
        return components.selectExpr("vec_id", *(f"CAST(NULL AS {kind}) AS {name}" for name, kind in _RESULTS.items()))
    edges = cell_edges(components)
    stored = steps.save(_approximated(components, edges))
    full = stored.select("row", "vector")
    assigned = stored.select("row", "cells", F.lit(-1).alias("cluster"))
    totals = np.zeros((len(centroids), dimensions + 1), np.int64)
    for _ in range(rounds):
        judged = steps.save(_by_cells(assigned, edges, centroids))
        settled = (F.col("found") == F.col("cluster")) & (F.col("found") >= 0)
        fetched = steps.save(_by_vectors(judged.where(~settled).join(full, "row"), centroids))
        assigned = judged.where(settled).select("row", "cells", "cluster").union(fetched.select("row", "cells", "nearest"))
        changes = _changes(fetched.where("nearest <> cluster")).collect()  # a row for each component of the centroids
        if not changes:
            break
        for row in changes:
            totals[row["cluster"], row["place"]] += row["total"]
        filled = totals[:, -1] > 0
        centroids[filled] = totals[filled, :-1] // totals[filled, -1:]
    placed = steps.save(_by_vectors(stored.select("vec_id", "vector"), centroids).drop("vector"))
    sums = {row[0]: row[1] for row in placed.groupBy("nearest").agg(F.sum("distance")).collect()}
    known = placed.sparkSession.createDataFrame(
        [(i, own, sum(sums.values()), digest(centroids[i])) for i, own in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    joined = placed.withColumnRenamed("nearest", "cluster").join(F.broadcast(known), "cluster")  # a row for each centroid
    return joined.select("vec_id", *_RESULTS)
