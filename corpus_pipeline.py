"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of input tables) and returns a DataFrame that
is written and read again as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm import near_duplicates, packing, personal_data, quality_rules, repeated_passages
from medallion.llm.rows import bundled, unbundled
from medallion.session import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learnt quality rules accept."""
    raw, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality_rules.judge(bundled(docs), quality_rules.fit(raw, labels))
    return unbundled(judged.where("kept"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once; emptied documents go."""
    cut = repeated_passages.remove_repeated_passages(bundled(docs))
    # A cut within a character leaves part of it, which goes too.
    text = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = cut.where("n_removed < n_bytes or n_bytes = 0").withColumn("text", F.when(F.col("n_removed") > 0, text).otherwise(F.col("text")))
    return unbundled(cut, docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.remove_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: token ids of each piece of a document, and where they lie."""
    pieces = packing.cut_into_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(pieces)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
