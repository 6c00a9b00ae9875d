"""Nearest vectors by multi-probe hashing for Euclidean distance.

Each table of hashes cuts space into cells along random (2-stable) directions, so
that near vectors often share a cell.  A query also visits neighbouring cells, those
first whose borders are nearest to it.  Everything found is ranked by its exact
distance.  Queries that find too few vectors this way, as isolated ones do, are compared
with all of them.  How wide cells are and how many a query visits is fitted on a sample for
the recall asked for; the number of directions follows the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion.llm.graph import Steps

#: Vectors that the cells are fitted on, at most; all are indexed.
SAMPLE = 5_000

#: Vectors of a cell that are compared in one go; fuller cells are dealt into several lots.
LOT = 4_000

TABLES = 2

#: Cells that a query visits in each table, at most; wider cells make up for more.
PROBES = 1_000


@dataclass(frozen=True)
class Cells:
    """Directions (table, direction, dimension), offsets, cell width, and cells that a query visits in each table."""

    directions: np.ndarray
    offsets: np.ndarray
    width: float
    probes: int

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where vectors lie along each direction, in cell widths (table, vector, direction)."""
        return np.einsum("tkd,nd->tnk", self.directions, vectors) / self.width + self.offsets[:, None, :]

    def visits(self, places: np.ndarray) -> np.ndarray:
        """Cells around each place, those likeliest to hold near vectors first (table, vector, probe, direction)."""
        cell = np.floor(places)
        inside = places - cell
        # Squared distances to the borders crossed add up; the least sum is the best chance.
        # The best moves along some directions begin with the best ones along fewer.
        cost, moves = np.zeros((*places.shape[:2], 1)), np.zeros((*places.shape[:2], 1, 0), np.int8)
        for i in range(places.shape[2]):
            steps = np.stack([inside[..., i] ** 2, np.zeros(places.shape[:2]), (1 - inside[..., i]) ** 2], axis=-1)
            sums = (cost[..., None] + steps[..., None, :]).reshape(*places.shape[:2], -1)
            order = np.argsort(sums, axis=-1, kind="stable")[..., : self.probes]
            cost = np.take_along_axis(sums, order, axis=-1)
            before = np.take_along_axis(moves, order[..., None] // 3, axis=-2)
            moves = np.concatenate([before, (order[..., None] % 3 - 1).astype(np.int8)], axis=-1)
        return cell[..., None, :] + moves


def fit_cells(sample: np.ndarray, total: int, neighbours: int, recall: float, seed: int = 7) -> Cells:
    """Choose the cells that find the share ``recall`` of a sample's neighbours with the fewest comparisons."""
    random = np.random.default_rng(seed)
    count = max(int(np.ceil(np.log(max(total, 1) / LOT) / np.log(3))), 0)
    size = sample.shape[1] if len(sample) else 1
    directions, offsets = random.standard_normal((TABLES, count, size)), random.random((TABLES, count))
    if not count:
        return Cells(directions[:1], offsets[:1], 1.0, 1)
    queries = sample[:: max(len(sample) // 150, 1)]
    gaps = ((queries**2).sum(1)[:, None] + (sample**2).sum(1) - 2 * queries @ sample.T)
    near = np.argsort(gaps, axis=1)[:, 1 : neighbours + 1]
    spread = float(np.einsum("tkd,nd->tnk", directions, sample).std()) or 1.0
    factors = random.integers(1, 2**62, count) * 2 + 1
    most = min(3**count, PROBES)

    def numbers(cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) * factors).sum(axis=-1)

    best = None
    for width in (1.0, 1.5, 2.0, 3.0, 4.0, 6.0, 9.0, 14.0, 20.0):
        cells = Cells(directions, offsets, width * spread, most)
        places = numbers(np.floor(cells.places(sample)))
        visits = numbers(cells.visits(cells.places(queries)))
        hits = visits[..., None] == places[:, near][:, :, None]
        rank = np.where(hits.any(axis=2), hits.argmax(axis=2), most).min(axis=0)
        probes = int(np.quantile(rank, recall, method="higher")) + 1
        if probes > most:
            continue
        looked = 0
        for own, visited in zip(places, visits[:, :, :probes], strict=True):
            kinds, sizes = np.unique(own, return_counts=True)
            at = np.minimum(np.searchsorted(kinds, visited), len(kinds) - 1)
            looked += int(sizes[at][kinds[at] == visited].sum())
        if best is None or looked < best[0]:
            best = looked, Cells(directions, offsets, width * spread, probes)
    return best[1] if best else Cells(directions, offsets, 1e3 * spread, most)


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _keys(cells: np.ndarray) -> list[str]:
    return [",".join(map(str, row)) for row in cells.astype(int).tolist()]


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, recall: float = 0.97) -> DataFrame:
    """The ``neighbours`` nearest vectors found for each query, but for the query's own row.

    Both tables have vec_id and embedding.  Returns query_id, rank (from 1), vec_id and
    score (Euclidean distance in double precision), nearest first, ties to the smaller
    vec_id.  Vectors that are null, zero, or hold null or non-finite components take
    no part, nor do those of another length than most.  Rows that repeat a vec_id count once.
    """
    def ready(table: DataFrame) -> DataFrame:
        return table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(_usable("embedding") & F.col("vec_id").isNotNull())

    vectors, queries = ready(vectors), ready(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    vectors, queries = (table.where(F.size("embedding") == size) for table in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    cells = fit_cells(np.array([row["embedding"] for row in sample], float).reshape(len(sample), size), total, neighbours, recall)

    def in_cells(around: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data = np.array(batch.column(1).to_pylist(), float).reshape(-1, size)
                places = cells.places(data)
                visited = cells.visits(places) if around else np.floor(places)[:, :, None, :]
                for table, own in enumerate(visited):
                    which = np.repeat(np.arange(len(data)), own.shape[1])
                    keys = [f"{table}:{key}" for key in _keys(own.reshape(len(which), own.shape[2]))]
                    yield pa.RecordBatch.from_arrays([pa.array(keys), *(column.take(pa.array(which)) for column in batch.columns)], names=["cell", "vec_id", "embedding"])

        return run

    schema = "cell string, vec_id long, embedding array<double>"
    placed = vectors.mapInArrow(in_cells(False), schema)
    visits = queries.mapInArrow(in_cells(True), schema)
    lots = placed.groupBy("cell").agg(F.ceil(F.count("*") / LOT).cast("int").alias("lots"))
    steps = Steps(vectors.sparkSession, "neighbours")
    lots = steps.save(lots)
    dealt = placed.join(lots.toDF("cell", "many"), "cell").select("cell", F.pmod(F.xxhash64("vec_id"), "many").cast("int").alias("lot"), "vec_id", "embedding")
    asked = visits.join(lots.toDF("cell", "lots"), "cell").withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1))).drop("lots")

    def compare(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(candidates) and len(asking):
            ids, data = candidates.vec_id.to_numpy(), np.stack(candidates.embedding)
            for query, vector in zip(asking.vec_id, asking.embedding, strict=True):
                apart = data - vector
                score = np.sqrt((apart * apart).sum(axis=1))
                score[ids == query] = np.inf
                # A vector can be there twice, if its row is repeated.
                order = np.lexsort((ids, score))
                order = order[np.append(True, ids[order][1:] != ids[order][:-1])][:neighbours]
                rows += [(query, ids[i], score[i]) for i in order if score[i] < np.inf]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    def compared(dealt: DataFrame, asked: DataFrame) -> DataFrame:
        return dealt.groupBy("cell", "lot").cogroup(asked.groupBy("cell", "lot")).applyInPandas(compare, "query_id long, vec_id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        numbered = once.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
        return numbered.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")

    found = ranked(compared(dealt, asked))
    if not cells.directions.shape[1]:
        return found  # All vectors share one cell.
    found = steps.save(found)
    served = found.where(F.col("rank") == neighbours).select(F.col("query_id").alias("vec_id"))
    lonely = steps.save(queries.join(served, "vec_id", "left_anti"))
    number = lonely.count()
    if not number:
        return found
    # Every lot of vectors meets every group of these queries and gives its nearest.
    many, groups = -(-total // LOT), -(-number // LOT)

    def share(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    everything = vectors.select(each(groups).alias("cell"), share(many).alias("lot"), "vec_id", "embedding")
    asking = lonely.select(share(groups).alias("cell"), each(many).alias("lot"), "vec_id", "embedding")
    return ranked(found.drop("rank").unionByName(compared(everything, asking)))
