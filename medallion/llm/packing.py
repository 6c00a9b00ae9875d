"""Packing of documents into as few token sequences of a fixed length as possible."""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.llm.rows import map_texts, read_bytes
from medallion.llm.word_encoder import encode_whole, load_tokenizer, special_strings
from medallion.operators.joins import bounded_broadcast
from medallion.session import new_run_dir

#: Most counts (one for each task and length) that every task gets a copy of.
MOST_COUNTS = 4_000_000

#: How byte-level tokenizers of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Letters and signs about which all Unicode versions in use agree.
OTHER_SCRIPTS = re.compile("[^\x00-ԭ‐-‧€]")


class ByteEncoder:
    """Ids of whole texts by a byte-level BPE file of the ``tokenizers`` library.

    Texts in common scripts go through ``tiktoken`` with the same vocabulary and
    split pattern, which gives the same ids several times faster.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = load_tokenizer(definition)
        self.special = special_strings(definition)
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        self.fast = None
        if not parts["normalizer"] and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]:
            # Byte-level files write printable bytes as themselves, the others as the characters from 256 on.
            printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
            others = iter(range(256, 512))
            byte_of = {chr(byte if byte in printable else next(others)): byte for byte in range(256)}
            added = {token["content"] for token in parts["added_tokens"]}
            ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in parts["model"]["vocab"].items() if token not in added}
            self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self.fast is None or self.special.search(text) or OTHER_SCRIPTS.search(text):
            return np.frombuffer(encode_whole(self.tokenizer, [text])[0], "<u4")
        return self.fast.encode_to_numpy(text, disallowed_special=())


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode each text, end it with ``end_id``, and cut what is longer than ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before the piece),
    length, and ids (little-endian unsigned 32-bit integers).  Of a document's
    pieces, only the first may be shorter than ``capacity``.  A null or empty text
    is one piece that holds the end alone.  Other columns are not read.
    """
    definition = read_bytes(docs.sparkSession, tokenizer_path)

    def setup():
        encoder = ByteEncoder(definition)

        def pieces(text: str) -> list[dict]:
            ids = np.append(encoder.encode(text), end_id).astype("<u4")
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            starts = [0, *ends][:-1]
            return [{"start": a, "ids": ids[a:b].tobytes()} for a, b in zip(starts, ends, strict=True)]

        return lambda texts: {"pieces": [pieces(text) for text in texts]}

    cut = map_texts(docs, {"pieces": "array<struct<start:bigint,ids:binary>>"}, setup)
    return cut.select("doc_id", F.posexplode("pieces").alias("piece", "made")).select(
        "doc_id", "piece", "made.start", (F.octet_length("made.ids") / 4).cast("long").alias("length"), "made.ids"
    )


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fill sequences from the number of pieces of each length.

    Returns (number of sequences, [(length, pieces of it in each)]).  Pieces above
    a third of the capacity come first: at most two of them fit together, so the
    longest takes the longest partner that fits.  Shorter pieces, longest first,
    then go where the least room is left.  The work depends on the number of
    different lengths, not on the number of pieces.
    """
    left = {length: count for length, count in counts.items() if count}
    bins: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)  # by room left
    rooms: list[int] = []

    def put(number: int, content: list[tuple[int, int]], room: int) -> None:
        if number:
            if not bins[room]:
                insort(rooms, room)
            bins[room].append((number, content))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        first = large[-1]
        at = bisect_left(large, capacity - first + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner is None:
            put(left.pop(first), [(first, 1)], capacity - first)
            large.pop()
        elif partner == first:
            put(left[first] // 2, [(first, 2)], capacity - 2 * first)
            left[first] %= 2
            if left[first]:
                del large[-1]
                rest = large[-1] if large else None
                if rest is None:
                    put(1, [(first, 1)], capacity - first)
                else:
                    put(1, [(first, 1), (rest, 1)], capacity - first - rest)
                    left[rest] -= 1
                    if not left[rest]:
                        large.pop()
            else:
                large.pop()
        else:
            both = min(left[first], left[partner])
            put(both, [(first, 1), (partner, 1)], capacity - first - partner)
            for length in (partner, first):
                left[length] -= both
                if not left[length]:
                    large.remove(length)

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        count = left[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                put(-(-count // (capacity // length)), [], capacity)
                continue
            room = rooms[at]
            number, content = bins[room].pop()
            if not bins[room]:
                rooms.pop(at)
            each = min(room // length, count)
            used = min(number, count // each)
            put(number - used, content, room)
            put(used, [*content, (length, each)], room - each * length)
            count -= used * each
    return [(number, content) for room in rooms for number, content in bins[room]]


def _number_by_length(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add _part (the task) and _nth (how many earlier pieces of the task are as long); no piece is moved."""
    pieces = pieces.withColumn("_part", F.spark_partition_id().cast("long"))
    at = pieces.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column(at).to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            ordered, nth = lengths[order], np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nth)], names=[*batch.schema.names, "_nth"])

    return pieces.mapInArrow(run, T.StructType([*pieces.schema, T.StructField("_nth", T.LongType())]))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece a place in a sequence of at most ``capacity`` tokens.

    Adds sequence_id and offset to the columns of ``pieces``, which must have
    length (1 to ``capacity``); a sequence has no gaps.  The driver program sees
    the number of pieces of each length only.  Pieces are numbered within each
    length, and the plan says where the pieces of a range of numbers go.
    """
    spark = pieces.sparkSession
    path = new_run_dir(spark, "pieces")
    # Written once, as the numbering must not change when a lost task is run again.
    _number_by_length(pieces, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)

    per_part = pieces.groupBy("length", "_part").agg(F.count("*").alias("_number"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One number as the key, which takes the least memory where these counts are looked up.
    key = F.col("_part") * (capacity + 1) + F.col("length")
    before = per_part.select(key.alias("_key"), F.coalesce(F.sum("_number").over(earlier), F.lit(0)).alias("_before"))
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}

    ranges, taken, sequence = [], defaultdict(int), 0
    for number, content in plan_sequences(counts, capacity):
        offset = 0
        for length, each in content:
            ranges.append((length, taken[length], taken[length] + number * each, each, sequence, offset))
            taken[length] += number * each
            offset += length * each
        sequence += number
    places = spark.createDataFrame(
        ranges, "length long, _from long, _to long, _each long, _sequence long, _offset long"
    )
    before = bounded_broadcast(before, per_part.count(), MOST_COUNTS)
    numbered = pieces.join(before, key == F.col("_key")).withColumn("_nth", F.col("_nth") + F.col("_before"))
    # At most a few rows for each possible length, whatever the number of pieces.
    placed = numbered.join(F.broadcast(places), "length").where("_nth >= _from and _nth < _to")
    return placed.select(
        *(pieces[name] for name in pieces.columns if name not in ("_part", "_nth")),
        F.expr("_sequence + (_nth - _from) div _each").alias("sequence_id"),
        F.expr("_offset + (_nth - _from) % _each * length").alias("offset"),
    )
