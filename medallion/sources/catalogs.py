"""Small reference catalogs loaded with declared types.

A catalog is a lookup table such as zones or payment types.  Its declared
types are part of its definition: a value that does not fit fails the load
instead of becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def typed(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Select the declared columns in order, each cast strictly to its type."""
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"catalog lacks declared columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def load_catalog(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """A Parquet catalog with its declared types."""
    return typed(spark.read.parquet(path), declared)


def read_csv_catalog(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """A headered CSV catalog; a malformed value fails the read."""
    return spark.read.schema(declared).option("header", True).option("mode", "FAILFAST").csv(path)
