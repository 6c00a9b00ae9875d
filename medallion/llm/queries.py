"""Jobs that apply one operator each to a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm import (
    centroid_clusters,
    chunked_bpe,
    lexical_search,
    near_duplicates,
    nearest_neighbours,
    packing,
    personal_data,
    quality_rules,
    repeated_passages,
    sentence_pieces,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of each document, and which document of it to keep."""
    return near_duplicates.find_near_duplicates(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of at most 2048."""
    pieces = packing.cut_into_pieces(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the corpus, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts by kind, all places, and a digest of those found by form."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "word")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the text they decode to."""
    found = chunked_bpe.encode_and_decode(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of the labels; the rest is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentence_start", "sentence_end"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of each document and whether the learnt rules keep it."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.fit(docs, _table(spark, folder, "labels"))
    return quality_rules.judge(docs.select("doc_id", "text"), rules).drop("text")


def pieces_and_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of each document by a vocabulary of merges, as a count and a digest, with one of the text they decode to."""
    found = sentence_pieces.encode_and_decode(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector after ten rounds with eight centroids."""
    return centroid_clusters.cluster_vectors(_table(spark, folder, "embeddings"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to trace where it may have leaked."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
