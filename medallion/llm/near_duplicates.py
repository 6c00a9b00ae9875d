"""Near-duplicate documents by weighted MinHash over runs of five words.

A text is a bag of word runs, each with the number of times it occurs.  Signatures
follow BagMinHash: every run starts Poisson processes over its discretised
weight, arranged in levels that double, and each part of a signature is the first
arrival that hits it.  Two texts agree in a part with the probability of their
weighted Jaccard similarity.  Texts that agree in a band of parts are compared by
their whole bags.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from medallion.llm.graph import Steps, linked_groups
from medallion.llm.rows import bundled, map_texts, unbundled
from medallion.llm.word_hashes import hash_spans, mix, separators, word_spans

RUN = 5
BANDS, PARTS = 30, 7  # texts with a similarity of 0.8 share a band with a chance of 99.9 %, those with 0.5 in 21 %
#: Texts of buckets with more texts than this are told apart by longer bands.
CROWDED = 16
#: They share one with a chance of 99.9 % at a similarity of 0.8, of 5 % at 0.6 and of 0.2 % at 0.5.
LONG_BANDS, LONG_PARTS = 300, 17
#: Signatures with long bands are made for so many texts at a time.
AT_ONCE = 128
WORDS = separators(" \t\n\r\v\f")
STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of a text, which white space divides; ASCII case doesn't count."""
    data = text.encode().translate(WORDS)
    return hash_spans(data, *word_spans(data))


def word_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different runs of five words and how often each occurs; a shorter text is one run."""
    length = min(RUN, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        runs = mix(runs + words[i : len(words) - length + 1 + i] + STEP)
    return np.unique(runs, return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int = BANDS * PARTS) -> np.ndarray:
    """For each bag, the first arrival that hits each part of its signature, among the processes of all its runs.

    Level b stands for the weights 2**b to 2**(b+1)-1 and has arrivals at a rate of
    2**b.  An arrival belongs to one of these weights and counts if the run occurs
    that often, so that a run with n occurrences needs about log2(n) processes.
    The processes of all bags are followed at once, each until no part of its bag's
    signature can change.
    """
    owner = np.repeat(np.arange(len(bags)), [len(runs) for runs, _ in bags])
    runs, counts = (np.concatenate(parts) for parts in zip(*bags, strict=True))
    until = size * (np.log(size) + 2) / np.bincount(owner, counts)
    levels = np.floor(np.log2(counts)).astype(np.int64) + 1
    which = np.repeat(np.arange(len(runs)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    keys, most, owner = mix(runs[which] + level.astype(np.uint64) * STEP), counts[which] + 1, owner[which]
    rates = 2.0**level
    first = np.full((len(bags), size), np.inf)

    def wait(keys: np.ndarray, rates: np.ndarray) -> np.ndarray:
        return -np.log(((keys >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / rates

    now = wait(keys, rates)
    while len(keys):
        due = np.flatnonzero(now <= until[owner])
        while len(due):
            draws = mix(keys[due] ^ STEP)
            hits = rates[due] * (1 + (draws >> np.uint64(32)) * 2.0**-32) < most[due]
            part = ((draws & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(first.reshape(-1), (owner[due] * size + part)[hits], now[due[hits]])
            keys[due] = mix(keys[due] + STEP)
            now[due] += wait(keys[due], rates[due])
            due = due[now[due] <= until[owner[due]]]
        open_bags = ~np.isfinite(first).all(axis=1)
        until[open_bags] *= 2
        keys, rates, most, owner, now = (part[open_bags[owner]] for part in (keys, rates, most, owner, now))
    return first


def bands(first: np.ndarray, length: int = PARTS) -> np.ndarray:
    """One hash for each band of each signature."""
    parts = first.view(np.uint64).reshape(len(first), -1, length)
    found = np.arange(1, parts.shape[1] + 1, dtype=np.uint64) * STEP
    for i in range(length):
        found = mix(found + parts[:, :, i])
    return found.view(np.int64)


def bag(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A number for each occurrence of each run: equal bags give equal sets, in order."""
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.unique((mix(np.repeat(runs, counts) + nth.astype(np.uint64) * STEP) >> np.uint64(32)).astype(np.uint32)).view(np.int32)


def _signed():
    def work(texts: list[str]) -> dict:
        words = [word_hashes(text) for text in texts]
        contents = [hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None for own in words]
        bags = [word_runs(own) for own in words if len(own)]
        found = iter(bands(signatures(bags)) if bags else ())
        return {"content": contents, "bands": [next(found) if len(own) else None for own in words]}

    return work


def _bagged():
    return lambda texts: {"bag": [bag(*word_runs(word_hashes(text))) for text in texts]}


@F.pandas_udf(ArrayType(LongType()))
def long_bands(bags: pd.Series) -> pd.Series:
    """Hashes of the long bands of bags, whose numbers each occur once."""
    sets = [(own.view(np.uint32).astype(np.uint64), np.ones(len(own), np.int64)) for own in bags]
    lots = (sets[start : start + AT_ONCE] for start in range(0, len(sets), AT_ONCE))
    return pd.Series([own for lot in lots for own in bands(signatures(lot, LONG_BANDS * LONG_PARTS), LONG_PARTS)], dtype=object)


def similarity(one: str, other: str) -> Column:
    """Weighted Jaccard similarity of two columns of bags."""
    shared = F.size(F.array_intersect(one, other))
    return shared / (F.size(one) + F.size(other) - shared)


def _links(bands: DataFrame, texts: DataFrame, threshold: float, steps: Steps) -> DataFrame:
    """node and group of the texts that links join, among all similar texts that share a bucket.

    Most texts share none.  What is saved on the way to the others is small, so that
    Spark can often send it to the texts instead of moving them.

    First each text is compared with one other only: of all texts that lead one of its
    buckets, the one that shares most buckets with others.  That links most copies,
    however large their groups are.  From then on only buckets count that hold several
    groups.  Texts of crowded ones get new buckets from long bands, which they seldom
    share with texts below the threshold.  In each bucket, the leading text is compared
    with those of other groups, then the first 16, and so on, until each bucket holds one
    group or every text has been compared with all others.
    """
    buckets = bands.select("node", F.explode("bands").alias("bucket"))
    sizes = steps.save(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
    shared = steps.save(buckets.join(sizes, "bucket"))
    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    left = steps.replace(shared, shared.join(weights, "node").select("bucket", F.struct("weight", "node").alias("place")))
    nodes = steps.save(left.select("place.node").distinct())
    bags = steps.save(map_texts(texts.join(nodes, "node", "left_semi"), {"bag": "array<int>"}, _bagged, keep=("node",)))
    one, other = bags.toDF("a", "bag_a"), bags.toDF("b", "bag_b")

    context = texts.sparkSession.sparkContext

    def compared(pairs: DataFrame) -> DataFrame:
        # Pairs are small, but comparing them is work: they are spread over all cores.
        pairs = pairs.repartition(4 * context.defaultParallelism, "a", "b").distinct()
        return steps.save(pairs.join(one, "a").join(other, "b").where(similarity("bag_a", "bag_b") >= threshold).select("a", "b"))

    def of_several_groups(members: DataFrame) -> DataFrame:
        grouped = members.join(groups, F.col("place.node") == F.col("node"), "left").select("bucket", "place", F.coalesce("group", "place.node").alias("group"))
        mixed = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n")).where("low < high")
        return grouped.join(mixed.select("bucket", "n"), "bucket")

    leading = left.groupBy("bucket").agg(F.max("place").alias("first"))
    stars = left.join(leading, "bucket").where("place < first").groupBy("place.node").agg(F.max("first").alias("first"))
    links = compared(stars.select(F.col("node").alias("a"), F.col("first.node").alias("b")))
    groups, middles = linked_groups(links, steps), 1
    left = steps.replace(left, of_several_groups(left))
    crowded = left.where(F.col("n") > CROWDED).select("place").distinct().join(bags, F.col("place.node") == F.col("node"))
    spread = crowded.select("place", "bag").repartition(4 * context.defaultParallelism, "place")
    longer = steps.save(spread.select(F.explode(long_bands("bag")).alias("bucket"), "place"))
    left = steps.replace(left, of_several_groups(left.where(F.col("n") <= CROWDED).select("bucket", "place").union(longer)))
    steps.remove(longer)
    while not left.isEmpty():
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("place")))
        first = left.withColumn("rank", rank).where(F.col("rank") <= middles)
        middle = steps.save(first.select("bucket", F.col("place").alias("at"), F.col("group").alias("its")))
        pairs = left.join(middle, "bucket").where("group <> its and place < at").select(F.col("place.node").alias("a"), F.col("at.node").alias("b"))
        found = compared(pairs)
        if not found.isEmpty():
            links = links.union(found)
            groups = linked_groups(links, steps)
        last = middle.groupBy("bucket").agg(F.min("at").alias("last"))
        left = steps.replace(left, of_several_groups(left.join(last, "bucket").where("place < last").select("bucket", "place")))
        steps.remove(middle)
        middles *= 16
    steps.remove(bags)
    return groups


def _with_classes(docs: DataFrame, threshold: float) -> DataFrame:
    """doc, text, row (a number for the row) and class (the row of the class's first text) of every document.

    Texts are in one class if links of at least ``threshold`` lead from one to the
    other.  Texts with the same words are always in one class.  A text without words,
    or a null one, is a class of its own.  Repeated rows count as copies.
    """
    steps = Steps(docs.sparkSession, "near-duplicates")
    numbered = bundled(docs, F.monotonically_increasing_id().alias("row"))
    signed = steps.save(map_texts(numbered, {"content": "binary", "bands": "array<bigint>"}, _signed, keep=("doc", "text", "row")))
    contents = steps.save(signed.where("content is not null").groupBy("content").agg(F.min("row").alias("node")))
    first = signed.select("row", "bands").join(contents, F.col("row") == F.col("node")).select("node", "bands")
    groups = _links(first, signed.select(F.col("row").alias("node"), "text"), threshold, steps)
    classes = contents.join(groups, "node", "left").select("content", F.coalesce("group", "node").alias("class"))
    others = steps.save(signed.select("row", "content").join(classes, "content").where("row <> class").select("row", "class"))
    return signed.join(others, "row", "left").select("doc", "text", "row", F.coalesce("class", "row").alias("class"))


def find_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, class_id (the doc_id of the class's first text) and kept (whether it is that text)."""
    rows = _with_classes(docs.select("doc_id", "text"), threshold).select("doc.doc_id", "row", "class")
    firsts = rows.where("row = class").select("class", F.col("doc_id").alias("class_id"))
    return rows.join(firsts, "class").select("doc_id", "class_id", (F.col("row") == F.col("class")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` of which one of each class stays, with all their columns.

    Null texts and texts without words all stay; of repeated rows one stays.
    """
    return unbundled(_with_classes(docs, threshold).where("row = class"), docs.columns)
