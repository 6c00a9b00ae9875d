"""Ranked search for whole documents by the terms that they share with queries.

Terms and documents span a grid that holds the impact of each term on each document.
A K2-treap stores it: the grid is halved both ways again and again, empty quarters are
left out, and each cell keeps the greatest impact below it.  The terms of a query are
rows of the grid.  Their paths descend together over ranges of documents, the range
that promises the highest score first, until no range left can better the best
documents found.  Each task builds the treaps of its own documents, so texts are never
shuffled, and only its best documents for each query leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallion.llm.graph import Steps
from medallion.llm.rows import map_texts

#: A treap holds so many documents, or fewer once it has so many impacts.
DOCUMENTS, IMPACTS = 1 << 14, 2_000_000

#: About so many queries are searched for at once; more of them go over the documents again.
QUERIES = 10_000

#: Ranges of documents that a search looks into at once.
AT_ONCE = 1024

#: Letters and digits of ASCII and everything beyond it make up terms; only A-Z are lower-cased.
TERMS = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in bytes(range(256)).lower())

#: For four bits that mark filled quarters: how many of them come before each quarter.
BEFORE = np.array([[(filled & ((1 << quarter) - 1)).bit_count() for quarter in range(4)] for filled in range(16)], np.int32)


def terms_of(text: str) -> list[bytes]:
    """All terms of a text, in order."""
    return text.encode().translate(TERMS).split()


@dataclass
class Treap:
    """A grid of impacts; cells are numbered level by level, and the last one is empty."""

    height: int
    filled: np.ndarray  # four bits for the quarters of each cell
    first: np.ndarray  # number of the first filled quarter
    most: np.ndarray  # greatest impact

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> Treap:
        """A treap of impacts above 0, at most one for each row and column."""
        height = int(max(rows.max(initial=1), columns.max(initial=1))).bit_length()
        codes = np.zeros(len(rows), np.int64)
        for bit in range(height):
            codes |= ((columns.astype(np.int64) >> bit & 1) | (rows.astype(np.int64) >> bit & 1) << 1) << 2 * bit
        order = np.argsort(codes)
        codes, most = codes[order], impacts[order].astype(np.int32)
        levels = [(np.zeros(len(codes), np.uint8), np.zeros(len(codes), np.int32), most)]
        for _ in range(height):
            starts = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            filled = np.bitwise_or.reduceat(np.uint8(1) << (codes & 3).astype(np.uint8), starts)
            codes, most = codes[starts] >> 2, np.maximum.reduceat(most, starts)
            levels.append((filled, starts.astype(np.int32), most))
        levels.reverse()
        below = np.cumsum([len(level[0]) for level in levels])
        parts = [(filled, first + after, most) for (filled, first, most), after in zip(levels, below, strict=True)]
        empty = np.zeros(1, np.uint8), np.zeros(1, np.int32), np.zeros(1, np.int32)
        return cls(height, *(np.concatenate(part) for part in zip(*parts, empty, strict=True)))

    def quarter(self, cells: np.ndarray, quarters: np.ndarray) -> np.ndarray:
        """The number of a quarter of each cell; that of the empty cell where it isn't filled."""
        filled = self.filled[cells]
        return np.where(filled >> quarters & 1, self.first[cells] + BEFORE[filled, quarters], len(self.filled) - 1)

    def best(self, rows: np.ndarray, weights: np.ndarray, count: int, floor: int = 1) -> list[tuple[int, int]]:
        """(score, column) of the ``count`` columns with the highest weighted sums of the rows' impacts.

        Only scores of ``floor`` or more count; equal ones come by rising column.
        """
        found: list[tuple[int, int]] = []
        bounds = np.array([self.most[0] * weights.sum()])
        starts, depths, cells = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64)
        while len(bounds):
            # A range whose bound only equals the last score found needs an earlier document.
            last = found[-1] if len(found) == count else (floor, 1 << self.height)
            open_ranges = (bounds > last[0]) | (bounds == last[0]) & (starts < last[1])
            bounds, starts, depths, cells = (part[open_ranges] for part in (bounds, starts, depths, cells))
            order = np.lexsort((starts, -bounds))
            now, later = order[:AT_ONCE], order[AT_ONCE:]
            single = now[depths[now] == self.height]
            found = sorted([*found, *zip(bounds[single].tolist(), starts[single].tolist())], key=lambda one: (-one[0], one[1]))[:count]
            now = now[depths[now] < self.height]
            shift = self.height - 1 - depths[now]
            upper = (rows >> shift[:, None] & 1) << 1
            halves = [self.quarter(cells[now], upper + half) for half in (0, 1)]
            bounds = np.concatenate([bounds[later], *(self.most[half] @ weights for half in halves)])
            starts = np.concatenate([starts[later], starts[now], starts[now] + (1 << shift)])
            depths = np.concatenate([depths[later], depths[now] + 1, depths[now] + 1])
            cells = np.concatenate([cells[later], *halves])
        return found


def _counted(docs: DataFrame, rows: dict[bytes, int]) -> DataFrame:
    """doc_id, length (all terms of a text), and the rows of its terms that are asked for, with how often each occurs."""

    def count(text: str) -> tuple[int, np.ndarray, np.ndarray]:
        terms = terms_of(text)
        own = np.fromiter((rows[term] for term in terms if term in rows), np.int32)
        return len(terms), *np.unique(own, return_counts=True)

    def work(texts: list[str]) -> dict:
        lengths, own, times = zip(*map(count, texts), strict=True)
        return {"length": lengths, "terms": own, "times": times}

    return map_texts(docs, {"length": "long", "terms": "array<int>", "times": "array<long>"}, lambda: work)


def _searched(counted: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], average: tuple[int, int], count: int) -> DataFrame:
    """item (its number), score and doc_id of the best documents of each task."""
    documents, total = average

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]

        def search(parts: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(parts).sort_by("doc_id").combine_chunks()
            ids = table["doc_id"].to_pylist()
            lists = table["terms"].combine_chunks()
            rows, times = (table[name].combine_chunks().flatten().to_numpy() for name in ("terms", "times"))
            sizes = np.diff(lists.offsets.to_numpy())
            burden = 10 + 90 * table["length"].to_numpy() * documents // total
            impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(burden, sizes))
            columns, useful = np.repeat(np.arange(len(ids)), sizes), impacts > 0
            if not useful.any():
                return
            treap = Treap.build(rows[useful], columns[useful], impacts[useful])
            for own, (terms, weights) in zip(best, items, strict=True):
                if len(terms):
                    found = treap.best(terms, weights, count, own[-1][0] if len(own) == count else 1)
                    own[:] = sorted([*own, *((score, ids[column]) for score, column in found)], key=_order)[:count]

        parts, size = [], 0
        for batch in batches:
            for part in _blocks(batch):
                parts.append(part)
                size += part.num_rows + len(part.column("terms").flatten()) * DOCUMENTS // IMPACTS
                if size >= DOCUMENTS:
                    search(parts)
                    parts, size = [], 0
        if parts:
            search(parts)
        rows = [(item, score, doc_id) for item, own in enumerate(best) for score, doc_id in own]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, kind) for part, kind in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.int64()), strict=True)],
                names=["item", "score", "doc_id"],
            )

    return counted.where("size(terms) > 0").mapInArrow(run, "item int, score long, doc_id long")


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, 1024):
        yield batch.slice(start, 1024)


def _order(one: tuple[int, int | None]) -> tuple:
    return -one[0], one[1] is None, one[1]


def search(docs: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` documents that score highest for each query, among all documents.

    Takes doc_id and text of ``docs``, item_id and text of ``queries``; other columns
    are not read.  Returns item_id, rank (from 1), doc_id and score.  The score of a
    document sums, over the different terms that it shares with the query, a weight that
    falls with the documents holding the term, times an impact that rises with its
    occurrences and falls with the document's length (all in whole numbers).

    Equal scores come by rising doc_id.  Documents that share no term have no row, so
    queries without terms (null or empty ones) have none.  Query rows with the same
    item_id are one query.  Repeated documents each count and may each be found.
    """
    steps = Steps(docs.sparkSession, "lexical-search")
    texts = queries.groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text"))
    asked = steps.save(texts)
    lots = max(1, math.ceil(asked.count() / QUERIES))
    lot = F.pmod(F.xxhash64("item_id"), F.lit(lots))
    found = [_search_lot(docs, asked.where(lot == number), count, steps) for number in range(lots)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _search_lot(docs: DataFrame, queries: DataFrame, count: int, steps: Steps) -> DataFrame:
    """``search`` for about ``QUERIES`` queries at most, which every task holds."""
    asked = queries.select("item_id", "text").collect()
    wanted = [sorted(set(terms_of(row["text"] or ""))) for row in asked]
    rows = {term: i for i, term in enumerate(sorted({term for own in wanted for term in own}))}
    counted = steps.save(_counted(docs, rows))
    documents, total = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    weights = np.zeros(len(rows), np.int64)
    for row in holders.collect():  # a row for each term asked for
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["n"] + 1)))
    items = []
    for own in wanted:
        terms = np.array([rows[term] for term in own], np.int64)
        terms = terms[weights[terms] > 0]
        items.append((terms, weights[terms]))
    best = _searched(counted, items, (documents, max(total, 1)), count)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    names = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(asked)], f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")  # about QUERIES rows at most
