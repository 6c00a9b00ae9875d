"""Helpers shared by the operators that work on whole Arrow batches in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Texts of one Arrow batch are handed over in slices of about so many bytes.
SLICE_BYTES = 4 << 20


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Content of one small file, such as a tokenizer's vocabulary.

    A path with a scheme (``s3a://``, ``hdfs://``) is read by Spark, any other
    from the machine that runs the driver program.
    """
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


def map_texts(
    docs: DataFrame,
    schema: dict[str, str],
    setup: Callable[[], Callable[..., dict[str, Iterable]]],
    keep: Iterable[str] = ("doc_id",),
    given: Iterable[str] = (),
) -> DataFrame:
    """Apply a function of a list of texts to every document, in Arrow batches.

    ``setup`` runs once per task and returns the function, which gives a column
    of results (one per text) under each name in ``schema`` (name -> type).  ``keep`` names
    the columns carried along, and ``given`` those handed to the function as further
    lists.  A null text counts as an empty one.
    """
    keep = list(keep)
    carried = docs.select(*keep, docs["text"].alias("_text"), *given)

    kinds = {f.name: to_arrow_type(f.dataType) for f in StructType.fromDDL(", ".join(f"{n} {t}" for n, t in schema.items()))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = setup()
        for batch in batches:
            for part in slices(batch):
                texts = [value or "" for value in part.column(len(keep)).to_pylist()]
                made = work(texts, *(column.to_pylist() for column in part.columns[len(keep) + 1 :]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(keep)], *(pa.array(list(made[name]), kind) for name, kind in kinds.items())],
                    names=[*keep, *schema],
                )

    kept = [f"`{field.name}` {field.dataType.simpleString()}" for field in carried.schema[: len(keep)]]
    return carried.mapInArrow(run, ", ".join([*kept, *(f"{name} {kind}" for name, kind in schema.items())]))


def bundled(docs: DataFrame, *more: Column) -> DataFrame:
    """doc (all columns but the text, as one) and text, so that no column's name meets those of a computation."""
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text")).alias("doc"), "text", *more)


def unbundled(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The documents' own columns again, as they were named and ordered."""
    return rows.select(*(F.col("text" if name == "text" else f"doc.`{name}`") for name in columns))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice of long texts stays small in memory."""
    rows = batch.num_rows
    if rows:
        step = max(1, int(rows * SLICE_BYTES / max(batch.nbytes, 1)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)
