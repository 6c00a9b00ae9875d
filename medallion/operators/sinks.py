"""Parquet sinks: full rebuilds and whole-partition replacement.

Tables are folders of Parquet files partitioned by their unit of change (a
file for the landing table, a period for the incremental models).  Replacing
a partition uses Spark's dynamic partition overwrite: the job writes to a
staging folder and swaps in only the partitions it produced when it commits,
so a job that fails before its commit leaves the old rows in place and a
rerun of the same replacement yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


#: Half of a table's bytes are trip keys in hexadecimal digits, which Spark's default (snappy) can't shorten.
COMPRESSION = "zstd"


def gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring the rows of a partition together, so that it gets as many files as its size needs.

    Adaptive execution splits large partitions over several tasks.
    """
    return df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), gather: bool = True) -> None:
    """Rebuild a table whole (static overwrite).

    Without ``gather`` the rows are written where they are, for a source whose files
    hold few of the partitions each.
    """
    writer = (gathered(df, partition_by) if gather else df).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer = writer.option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], gather: bool = True) -> None:
    """Replace exactly the partitions ``df`` holds rows for; others stay."""
    (
        (gathered(df, partition_by) if gather else df).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def clear_partitions(spark: SparkSession, path: str, column: str, values: Sequence) -> None:
    """Empty the partitions of these values; a partition write alone leaves those without new rows as they are."""
    table = spark.read.option("basePath", path).parquet(path)
    for value in values:
        rows = table.where(F.col(column).cast("string") == str(value))
        file = rows.select("_metadata.file_path").first()
        if file:
            folder = unquote(file[0]).rpartition("/")[0]
            rows.drop(column).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by these sinks, columns in ``schema`` order.

    With an explicit schema, partition values keep their declared types (a
    period such as '2025-02' stays a string).
    """
    if schema is not None:
        df = spark.read.schema(schema).parquet(path)
        return df.select(*[f.name for f in schema.fields])
    return spark.read.parquet(path)
