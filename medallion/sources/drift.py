"""Read files whose column names, types and sets drift into one fixed schema.

Monthly files from the same publisher change over time: names change case
(``VendorID`` versus ``vendorid``), counts switch between integer and floating
types, and columns appear or disappear.  Reading them with ``mergeSchema`` or
one explicit schema fails when a column is ``long`` in one file and ``double``
in another, so each file is scanned with its own footer schema and mapped by
name onto the target schema; the mapped scans are then unioned.  Each scan
still prunes columns and pushes filters down to its Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _match_by_name(file_schema: T.StructType, target: T.StructType) -> dict[str, T.StructField]:
    """Target column name -> file field whose name matches ignoring case."""
    by_lower: dict[str, T.StructField] = {}
    for field in file_schema.fields:
        key = field.name.lower()
        if key in by_lower:
            raise ValueError(f"file has two columns named {field.name!r} ignoring case")
        by_lower[key] = field
    return {t.name: by_lower[t.name.lower()] for t in target.fields if t.name.lower() in by_lower}


def conform_to_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Project ``df`` onto ``target``: match names ignoring case, cast, fill NULL.

    Casts are strict, so a value that cannot convert fails the query instead of
    silently becoming NULL.  Columns ``df`` has beyond the target are dropped.
    """
    matched = _match_by_name(df.schema, target)
    cols: list[Column] = []
    for field in target.fields:
        source = matched.get(field.name)
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif source.dataType == field.dataType:
            cols.append(F.col(f"`{source.name}`").alias(field.name))
        else:
            cols.append(F.col(f"`{source.name}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def scan_file_by_name(spark: SparkSession, path: str, target: T.StructType) -> DataFrame:
    """One file (or folder of same-schema files) read onto the target schema."""
    return conform_to_schema(spark.read.parquet(path), target)


def scan_by_name(
    spark: SparkSession,
    files: Mapping[str, str],
    target: T.StructType,
    source_column: str | None = "_source_file",
) -> DataFrame:
    """Scan several drifting files onto ``target`` and union them.

    ``files`` maps each file's name relative to the landing root (its lineage
    label) to the location it is read from.  With ``source_column`` set, each
    row carries its file's relative name.
    """
    if not files:
        raise ValueError("no files to scan")
    parts = []
    for name, location in files.items():
        part = scan_file_by_name(spark, location, target)
        if source_column:
            part = part.withColumn(source_column, F.lit(name))
        parts.append(part)
    return reduce(lambda a, b: a.unionByName(b), parts)


def type_name(data_type: T.DataType | None) -> str | None:
    """SQL-style type name, e.g. 'bigint', 'timestamp_ntz'."""
    return None if data_type is None else data_type.simpleString()


def drift_report(file_label: str, file_schema: T.StructType, target: T.StructType) -> list[tuple]:
    """How each column of one file maps onto the target schema.

    Returns ``(file, column, file_column, file_type, landing_type, action)``
    rows, where action is 'kept' (same type), 'converted' (cast),
    'missing' (NULL-filled) or 'dropped' (file column the target lacks).
    Works on schemas only, so it never reads data.
    """
    matched = _match_by_name(file_schema, target)
    rows = []
    for field in target.fields:
        source = matched.get(field.name)
        if source is None:
            rows.append((file_label, field.name, None, None, type_name(field.dataType), "missing"))
        else:
            action = "kept" if source.dataType == field.dataType else "converted"
            rows.append(
                (file_label, field.name, source.name, type_name(source.dataType), type_name(field.dataType), action)
            )
    targets = {t.name.lower() for t in target.fields}
    for field in file_schema.fields:
        if field.name.lower() not in targets:
            rows.append((file_label, field.name, field.name, type_name(field.dataType), None, "dropped"))
    return rows
