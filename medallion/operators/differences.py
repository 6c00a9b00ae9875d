"""Differences between two versions of a table, repeats counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_differences(before: DataFrame, after: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Groups of rows that the two versions don't hold alike.

    Returns the ``keys`` with change ('added' for groups of the new version only,
    'withdrawn' for those of the old one only, else 'corrected'), rows_before,
    rows_after, total_before and total_after (the sums of ``amount``; NULL for none).
    Groups count as alike when they hold equal rows equally often.  NULL equals NULL.

    Equal rows are counted where they are read, so a row that repeats very often is
    moved once for each task, and no join is needed.
    """
    sides = [df.withColumns({"__before": F.lit(int(old)), "__after": F.lit(int(not old))}) for df, old in ((before, True), (after, False))]
    rows = sides[0].unionByName(sides[1]).groupBy(*before.columns).agg(F.sum("__before").alias("__before"), F.sum("__after").alias("__after"))

    def total(side: str):
        n = F.col(f"__{side}")
        return F.sum(F.when(n > 0, F.col(amount) * n)).cast("decimal(20,2)").alias(f"total_{side}")

    groups = rows.groupBy(*keys).agg(
        F.max(F.col("__before") != F.col("__after")).alias("__differs"),
        F.sum("__before").cast("long").alias("rows_before"), F.sum("__after").cast("long").alias("rows_after"), total("before"), total("after"),
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "withdrawn").otherwise("corrected")
    return groups.where("__differs").select(*keys, change.alias("change"), "rows_before", "rows_after", "total_before", "total_after")
