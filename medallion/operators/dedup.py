"""Skew-safe ranking of row copies.

Ranking copies with ``row_number() OVER (PARTITION BY key ORDER BY ...)``
sends every copy of a key to one task.  When a single key holds a large share
of the data, that task sorts it alone.  Rows that share the key and the
ordering columns are identical in every column that matters, so the operators
here first collapse identical rows into *copy groups* with a count.  That
aggregation combines map-side, so a hot key leaves each map task as one row.
Ranking then runs over the few groups per key, and rows are regenerated from
the counts; groups with very many copies are cut into chunks that are spread
over tasks before they are expanded.

Most rows have no copy at all.  :func:`split_repeated` finds them by a hash of a
few columns, so that only the others are moved whole.  Rows that know their place in
a stored table need no move at all: :func:`flag_later_copies` marks them where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES = "_copies"
# Rows one task generates for a single chunk of a copy group.
CHUNK_ROWS = 1 << 20
# Most hashes of repeated rows that are broadcast: about 200 MB once they are laid out for lookups.
REPEATED_MAX_HASHES = 4_000_000


def copy_groups(df: DataFrame, columns: Sequence[str] | None = None, count_col: str = COPIES) -> DataFrame:
    """Identical rows over ``columns`` (default: all) collapsed with their count."""
    cols = list(columns) if columns is not None else list(df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def _repeated_hashes(df: DataFrame, row_hash: Column) -> DataFrame:
    return df.groupBy(row_hash.alias("__repeated")).agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select("__repeated")


def split_repeated(
    df: DataFrame, columns: Sequence[str], max_hashes: int = REPEATED_MAX_HASHES
) -> tuple[DataFrame | None, DataFrame]:
    """Rows that differ from all others in ``columns``, and all rows that may not.

    Only hashes of ``columns`` are counted and moved.  Different rows that share a hash
    land among the repeated ones, so these still need an exact comparison.  Where more
    than ``max_hashes`` repeat, no row is set apart: the result is (None, ``df``).
    """
    row_hash = F.xxhash64(*columns)
    repeated = _repeated_hashes(df, row_hash)
    if repeated.count() > max_hashes:
        return None, df
    same = row_hash == F.col("__repeated")
    return df.join(F.broadcast(repeated), same, "left_anti"), df.join(F.broadcast(repeated), same, "left_semi")


def with_place(stored: DataFrame, place: str) -> DataFrame:
    """Rows of a Parquet table with a number for where each is stored."""
    return stored.withColumn(place, F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def flag_later_copies(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order: Sequence[Column],
    order_columns: Sequence[str],
    place: str,
    flag: str,
    max_hashes: int = REPEATED_MAX_HASHES,
) -> DataFrame | None:
    """Mark all rows of a key but the one that ranks first, and leave every row where it is.

    Copies are equal in ``columns``.  Hashes of these are counted, and only the keys, the
    ordering and the place of rows that may have copies are moved to rank them.  Rows
    tied on the ordering count as identical; the one with the smallest place is kept.
    Returns None where more than ``max_hashes`` hashes repeat.
    """
    row_hash = F.xxhash64(*columns)
    repeated = _repeated_hashes(df, row_hash)
    if repeated.count() > max_hashes:
        return None
    cols = list(dict.fromkeys(["__repeated", *keys, *order_columns]))
    groups = df.join(F.broadcast(repeated), row_hash == F.col("__repeated")).groupBy(*cols).agg(F.min(place).alias("__place"))
    firsts = flag_first_group(groups, keys, order, "__first").where("__first").groupBy("__repeated").agg(F.collect_list("__place").alias("__firsts"))
    later = F.col("__firsts").isNotNull() & ~F.array_contains("__firsts", F.col(place))
    return df.join(F.broadcast(firsts), row_hash == F.col("__repeated"), "left").select(*df.columns, F.coalesce(later, F.lit(False)).alias(flag))


def _window(keys: Sequence[str], order: Sequence[Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def flag_first_group(groups: DataFrame, keys: Sequence[str], order: Sequence[Column], flag: str) -> DataFrame:
    """Mark the copy group that ranks first within its key."""
    return groups.withColumn(flag, F.row_number().over(_window(keys, order)) == 1)


def with_rank_offsets(
    groups: DataFrame, keys: Sequence[str], order: Sequence[Column], count_col: str = COPIES, offset: str = "_offset"
) -> DataFrame:
    """Number of copies ranked before each group within its key."""
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    return groups.withColumn(offset, F.coalesce(F.sum(count_col).over(w), F.lit(0)).cast("long"))


def _explode_counts(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    # sequence(1, 0) would count down, so empty counts are filtered first.
    n = F.col(count_col)
    return df.where(n > 0).withColumn(index_col, F.explode(F.sequence(F.lit(1).cast("long"), n)))


def _explode_spread(df: DataFrame, count_col: str, index_col: str, chunk_rows: int) -> DataFrame:
    """Cut counts into chunks, hash-spread the chunks over tasks, then expand."""
    n, chunk = F.col(count_col), "__chunk"
    chunks = F.ceil(n / F.lit(chunk_rows)).cast("long")
    first = F.col(chunk) * chunk_rows + 1
    last = F.least((F.col(chunk) + 1) * chunk_rows, n)
    return (
        df.withColumn(chunk, F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
        .repartition(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], F.col(chunk)))
        .withColumn(index_col, F.explode(F.sequence(first, last)))
        .drop(chunk)
    )


def replicate_rows(
    df: DataFrame, count_col: str = COPIES, index_col: str = "_copy", chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Emit each row ``count_col`` times with ``index_col`` running 1..count.

    Rows whose count exceeds ``chunk_rows`` are split into chunk descriptors
    and redistributed by a hash of the row and chunk before expansion, so no
    task generates more than ``chunk_rows`` copies of one group.  Only those
    descriptors cross the extra exchange.  Rows with a count of 0 vanish.
    """
    n = F.col(count_col)
    small = _explode_counts(df.where(n <= chunk_rows), count_col, index_col)
    big = _explode_spread(df.where(n > chunk_rows), count_col, index_col, chunk_rows)
    return small.unionByName(big)


def expand_ranked_groups(
    groups: DataFrame,
    keys: Sequence[str],
    templates: Callable[[DataFrame], DataFrame],
    count_col: str,
    index_col: str = "_copy",
    chunk_rows: int = CHUNK_ROWS,
    group_count: str = COPIES,
) -> DataFrame:
    """Rank copy groups per key and expand the resulting row templates.

    ``templates`` ranks the groups (a window per key) and returns row
    templates with a row count in ``count_col``.  The common path ranks every
    group once and expands templates of at most ``chunk_rows`` rows in place.
    Keys owning a group of more than ``chunk_rows`` copies -- a handful, if
    any -- are ranked again on their own (a semi join against those keys) and
    their large templates are expanded chunk by chunk across tasks, so the
    full ranking is never repeated and no task expands an unbounded group.
    """
    common = templates(groups).where(F.col(count_col) <= chunk_rows)
    hot_keys = groups.where(F.col(group_count) > chunk_rows).select(*[F.col(k).alias(f"__hot_{k}") for k in keys]).distinct()
    # Keys match NULL-safely (a NULL key is one group).  The condition on the
    # group count keeps the semi join above the grouping, so the hot path
    # reuses the grouped rows instead of re-reading the input.
    match = [groups[k].eqNullSafe(hot_keys[f"__hot_{k}"]) for k in keys] + [groups[group_count] > 0]
    hot_groups = groups.join(hot_keys, reduce(lambda a, b: a & b, match), "left_semi")
    hot = templates(hot_groups).where(F.col(count_col) > chunk_rows)
    return _explode_counts(common, count_col, index_col).unionByName(
        _explode_spread(hot, count_col, index_col, chunk_rows)
    )


def rank_copies(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    order_columns: Sequence[str],
    rank_col: str = "dup_rank",
) -> DataFrame:
    """Every row of ``keys`` + ``order_columns`` with its rank 1..n within its key.

    Rows tied on the ordering are identical in these columns and take
    consecutive ranks.  Equivalent to ``row_number()`` over the key, without
    the single-task sort of a hot key.
    """
    cols = list(dict.fromkeys([*keys, *order_columns]))
    groups = copy_groups(df.select(*cols), cols)
    out = expand_ranked_groups(groups, keys, lambda g: with_rank_offsets(g, keys, order), COPIES)
    rank = (F.col("_offset") + F.col("_copy")).cast("int").alias(rank_col)
    return out.select(*keys, rank, *[c for c in cols if c not in keys])
