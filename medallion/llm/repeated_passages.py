"""Removal of passages that occur more than once in a corpus, byte by byte.

Every stretch of ``LENGTH`` bytes has an anchor: the stretch of ``ANCHOR`` bytes in
it with the smallest hash.  Equal stretches have equal anchors at the same place,
so only the surroundings of equal anchors need comparing.  Most are equal as a whole
and are settled by counting.  The others, where copies begin or end, are lined up
by their anchors, and their sorted suffixes are built column by column as for a
collection of documents: each round puts one symbol before every text, which moves
the order and the common prefixes on (the Burrows-Wheeler transform's step).

A phrase too short to be cut can stand in very many texts.  The surroundings of its
anchor are split into groups that share more than the anchor, until each group is
small enough to be sorted by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.llm.graph import Steps
from medallion.llm.rows import map_texts
from medallion.llm.word_hashes import mix

LENGTH, ANCHOR = 400, 160
REACH = LENGTH - ANCHOR

#: Surroundings that are sorted at a time, at least; groups with more of them are split.
BLOCK = 8_000

BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, from the one with exponent 0."""
    if len(_powers[0]) < size:
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            _powers[i] = np.multiply.accumulate(np.append(np.uint64(1), np.full(2 * size, base, np.uint64)))
    return _powers[0][:size], _powers[1][:size]


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, their hashes, and the hashes of their surroundings."""
    size = len(data)
    if size < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    power, inverse = powers(size + 1)
    sums = np.append(np.uint64(0), np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * power[:-1]))
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: size - ANCHOR + 1])
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < REACH + 1:  # the smallest of REACH + 1 neighbours, by doubling
        step = min(span, REACH + 1 - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    places = (least[np.append(True, least[1:] != least[:-1])] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start, end = np.maximum(places - REACH, 0), np.minimum(places + LENGTH, size)
    around = mix((sums[end] - sums[start]) * inverse[start]) + ((places - start) * 1000 + end - places).astype(np.uint64)
    return places, hashes[places].view(np.int64), around.view(np.int64)


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode(), digest_size=16).digest()


def repeated_starts(rows: np.ndarray) -> np.ndarray:
    """For lined-up texts (a row each, 0 where there is none), where a stretch begins that another row has too."""
    count, width = rows.shape
    columns = np.ascontiguousarray(rows.T)
    order, common = np.arange(count), np.zeros(count, np.int16)
    found = np.zeros((width - LENGTH + 1, count), bool)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols, order = symbols[moved], order[moved]
        # New neighbours share one symbol more than the least of all between them before.
        low, high = moved[:-1] + 1, moved[1:]
        same = np.flatnonzero(symbols[1:] == symbols[:-1])
        shared = np.zeros(count, np.int16)
        if len(same):
            low, high = low[same], high[same]
            depth = np.frexp((high - low + 1).astype(float))[1] - 1
            tables = [common]
            for level in range(int(depth.max())):
                last = tables[-1]
                tables.append(np.append(np.minimum(last[: -(1 << level)], last[1 << level :]), last[-(1 << level) :]))
            table = np.concatenate(tables)
            shared[same + 1] = 1 + np.minimum(table[depth * count + low], table[depth * count + high + 1 - (1 << depth)])
        common = shared
        if column <= width - LENGTH:
            long = common >= LENGTH
            found[column][order] = long | np.append(long[1:], False)
    return found.T & (rows[:, : width - LENGTH + 1] > 0) & (rows[:, LENGTH - 1 :] > 0)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches among surroundings that come sorted by anchor."""

    def settle(block: list[tuple]) -> pa.RecordBatch:
        # Surroundings that are in several groups must not be compared with themselves.
        block = list({one[1:3]: one for one in block}.values())
        rows = np.zeros((len(block), REACH + LENGTH), np.uint16)
        for row, (_, _, place, first, data) in zip(rows, block, strict=True):
            at = REACH - (place - first)
            row[at : at + len(data)] = np.frombuffer(data, np.uint8) + np.uint16(1)
        edges = np.diff(np.pad(repeated_starts(rows), ((0, 0), (1, 1))).astype(np.int8), axis=1)
        which, start = np.nonzero(edges == 1)
        _, stop = np.nonzero(edges == -1)
        places = np.array([one[2] for one in block])[which] - REACH
        return pa.RecordBatch.from_arrays(
            [pa.array([block[i][1] for i in which], pa.binary()), pa.array(places + start), pa.array(places + stop - 1 + LENGTH)],
            names=["content", "start", "end"],
        )

    block: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if len(block) >= BLOCK and row[0] != block[-1][0]:
                yield settle(block)
                block = []
            block.append(row)
    if block:
        yield settle(block)


def split_groups(pieces: DataFrame, steps: Steps, most: int) -> tuple[DataFrame, DataFrame]:
    """Deal the surroundings of crowded anchors into groups of at most ``most``.

    A stretch begins between ``low`` and ``high`` bytes before its anchor.  That range
    is halved: all stretches that begin in one half have a longer middle part in
    common, so surroundings that share such a stretch meet again under that part.
    Surroundings that are equal throughout a half are repeated there, and one of them
    stands for all from then on.  After eight halvings nothing else is left.

    Returns the pieces with a new ``anchor`` for each group, and the content, start
    and end of what is known to be repeated.
    """
    left = pieces.withColumns({"low": F.lit(0), "high": F.lit(REACH)})
    groups, spans = pieces.limit(0), pieces.select("content", F.col("place").alias("start"), F.col("place").alias("end")).limit(0)
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))
    at, size = (F.col("place") - F.col("first")).cast("int"), F.octet_length("data")
    begin, stop = F.greatest(at - F.col("high"), F.lit(0)), F.least(at - F.col("low") + LENGTH, size)
    shared = F.substring("data", at - F.col("low") + 1, LENGTH + F.col("low") - F.col("high"))
    while not left.isEmpty():
        halved = left.withColumn("half", F.explode(halves)).select(*pieces.columns, "half.low", "half.high")
        # Without the whole middle part, no stretch of the text begins in this half.
        halved = halved.where((at >= F.col("low")) & (size - at >= LENGTH - F.col("high")))
        halved = steps.save(halved.select(
            F.xxhash64("anchor", "low", "high", shared).alias("anchor"), *pieces.columns[1:], "low", "high",
            F.xxhash64(at - begin, stop - at, F.substring("data", begin + 1, stop - begin)).alias("around"),
            (F.col("first") + begin).alias("start"), (F.col("first") + stop).alias("end"),
        ))
        different = steps.save(halved.groupBy("anchor", "around").agg(
            F.count("*").alias("n"), F.min(F.struct(*pieces.columns[1:], "low", "high")).alias("one")
        ))
        equal = different.where("n > 1").select("anchor", "around")
        spans = spans.union(halved.join(equal, ["anchor", "around"]).select("content", "start", "end"))
        kinds = different.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
        rest = different.join(kinds, "anchor").select("anchor", "one.*", "kinds")
        groups = groups.union(rest.where(F.col("kinds") <= most).select(pieces.columns))
        left = steps.save(rest.where(F.col("kinds") > most).drop("kinds"))
    return groups, spans


def repeated_spans(docs: DataFrame, steps: Steps) -> DataFrame:
    """content (a digest of the text) and spans (start and end in bytes) of all that is repeated."""

    def find_anchors():
        def work(texts: list[str]) -> dict:
            def own(text: str) -> list[dict]:
                found = zip(*(part.tolist() for part in anchors(text.encode())), strict=True)
                return [{"place": place, "anchor": anchor, "around": around} for place, anchor, around in found]

            return {"content": map(_digest, texts), "found": map(own, texts)}

        return work

    found = map_texts(docs, {"content": "binary", "found": "array<struct<place:bigint,anchor:bigint,around:bigint>>"}, find_anchors, keep=())
    found = found.select("content", F.inline("found"))
    # Written first: Spark splits a crowded anchor in a join of tables, but not over an aggregate.
    repeated = steps.save(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    found = steps.save(found.join(repeated, "anchor", "left_semi"))

    # Surroundings that occur twice are repeated as a whole.
    different = steps.save(
        found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("content", "place")).alias("first"))
    )
    whole = found.join(different.where("n > 1"), ["anchor", "around"]).select("content", "place").distinct()
    # Of the others, those whose anchor has several surroundings are compared by their bytes.
    several = steps.save(different.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    compared = different.join(several, "anchor", "left_semi").select("anchor", "first.content", "first.place")
    wanted = compared.groupBy("content").agg(F.collect_list(F.struct("anchor", "place")).alias("wanted"))

    def cut_out():
        def own(text: str, wanted: list[dict]) -> list[dict]:
            data = text.encode()
            firsts = [max(one["place"] - REACH, 0) for one in wanted]
            return [{**one, "first": first, "data": data[first : one["place"] + LENGTH]} for one, first in zip(wanted, firsts, strict=True)]

        return lambda texts, wanted: {"pieces": map(own, texts, wanted)}

    digests = map_texts(docs, {"content": "binary"}, lambda: lambda texts: {"content": map(_digest, texts)}, keep=("text",))
    kind = "array<struct<anchor:bigint,place:bigint,first:bigint,data:binary>>"
    pieces = map_texts(digests.join(wanted, "content"), {"pieces": kind}, cut_out, keep=("content",), given=("wanted",))
    pieces = pieces.select("content", F.inline("pieces")).select("anchor", "content", "place", "first", "data")
    # A text that has copies gives its pieces once for each.
    pieces = pieces.distinct()
    sized = whole.select("content", F.greatest(F.col("place") - REACH, F.lit(0)).alias("start"), (F.col("place") + LENGTH).alias("end"))
    crowded = several.where(F.col("kinds") > BLOCK).select("anchor")
    if not crowded.isEmpty():
        pieces = steps.save(pieces)
        groups, spans = split_groups(pieces.join(crowded, "anchor", "left_semi"), steps, BLOCK)
        pieces, sized = pieces.join(crowded, "anchor", "left_anti").union(groups), sized.union(spans)
    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor")
    partly = ordered.mapInArrow(_compare, "content binary, start long, end long")
    return sized.union(partly).groupBy("content").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a stretch of 400 bytes that also starts anywhere else.

    Stretches lie within one text, are compared as UTF-8 and judged on the texts as
    given; all copies go, the first one too.  Adds n_bytes, n_removed, n_spans (runs
    removed) and kept_bytes (what is left, which may end within a character) to the
    columns of ``docs``, in place of any of these names, with a row for each input row.
    A null or short text stays as it is.
    """
    kinds = {"n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_bytes": "binary"}
    docs = docs.drop(*kinds)
    steps = Steps(docs.sparkSession, "repeated-passages")
    spans = steps.save(repeated_spans(docs.select("text"), steps)).toDF("_content", "_spans")
    digests = map_texts(docs, {"_digest": "binary"}, lambda: lambda texts: {"_digest": map(_digest, texts)}, keep=docs.columns)
    joined = digests.join(spans, digests._digest == spans._content, "left")

    def cut():
        def own(text: str, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
            data, kept, done, removed = text.encode(), [], 0, []
            for start, end in sorted((span["start"], min(span["end"], len(data))) for span in spans or ()):
                if removed and start <= done:
                    removed[-1] += max(end - done, 0)
                else:
                    kept.append(data[done:start])
                    removed.append(end - start)
                done = max(done, end)
            return len(data), sum(removed), len(removed), b"".join([*kept, data[done:]])

        def work(texts: list[str], spans: list) -> dict:
            return dict(zip(("n_bytes", "n_removed", "n_spans", "kept_bytes"), zip(*map(own, texts, spans), strict=True), strict=True))

        return work

    return map_texts(joined, kinds, cut, keep=docs.columns, given=("_spans",))
