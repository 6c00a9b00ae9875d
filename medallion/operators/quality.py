"""Data checks that return their violating rows; an empty result passes.

The single-check functions return the offending rows or values, for audit.
:func:`run_checks` evaluates a whole list of declared checks and reports one
row per check with its failure count.  It scans each table once for all of
its row-level checks (one aggregate of ``count_if`` columns) and adds one
aggregation per uniqueness or relationship check, so only the counts reach
the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.operators.joins import BROADCAST_MAX_ROWS, measure_rows


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, count_col: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, field_name: str, count_col: str = "violating_rows"
) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with their child row count.

    Children are counted per key before the anti join, so a hot key crosses
    the exchange as one partial count per task.
    """
    counts = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    parents = parent.select(F.col(field_name).alias("__parent")).where(F.col("__parent").isNotNull())
    return counts.join(parents, counts[column] == parents["__parent"], "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence, value_col: str = "value", count_col: str = "rows") -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias(value_col))
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def check_expression(df: DataFrame, expression: str | Column) -> DataFrame:
    """Rows where the boolean expression is false; NULL passes."""
    cond = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(cond == F.lit(False))


def check_row_conservation(
    before: DataFrame, after: DataFrame, key: str = "_source_period", left: str = "bronze_rows", right: str = "silver_rows"
) -> DataFrame:
    """Per ``key``, groups of ``before`` whose row count ``after`` does not match.

    One-sided: groups only in ``after`` are not reported.  Keys match on
    equality, so a NULL key never matches and is reported when present.
    """
    b = before.groupBy(key).agg(F.count(F.lit(1)).alias(left))
    a = after.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias(right))
    joined = b.join(a, b[key] == a["__k"], "left")
    return joined.where(~F.col(left).eqNullSafe(F.col(right))).select(key, left, right)


def check_reconciliation(
    left_df: DataFrame,
    right_df: DataFrame,
    measure: str,
    key: str = "_source_period",
    names: tuple[str, str] = ("silver", "gold"),
    count_name: str = "trips",
    sum_name: str = "revenue",
    sum_type: str = "decimal(20,2)",
) -> DataFrame:
    """Per ``key``, groups whose row count or ``sum(measure)`` differ between sides.

    A full outer join on equality: a group on one side only (a NULL key
    always) yields its own row with NULLs for the other side.
    """
    ln, rn = names
    lc, ls, rc, rs = f"{ln}_{count_name}", f"{ln}_{sum_name}", f"{rn}_{count_name}", f"{rn}_{sum_name}"
    a = left_df.groupBy(F.col(key).alias("__lk")).agg(
        F.count(F.lit(1)).alias(lc), F.sum(measure).cast(sum_type).alias(ls)
    )
    b = right_df.groupBy(F.col(key).alias("__rk")).agg(
        F.count(F.lit(1)).alias(rc), F.sum(measure).cast(sum_type).alias(rs)
    )
    joined = a.join(b, a["__lk"] == b["__rk"], "full")
    differs = ~F.col(lc).eqNullSafe(F.col(rc)) | ~F.col(ls).eqNullSafe(F.col(rs))
    return joined.where(differs).select(F.coalesce("__lk", "__rk").alias(key), lc, rc, ls, rs)


@dataclass(frozen=True)
class Check:
    """One declared check on one model.

    ``kind`` is not_null, unique, relationships, accepted_values, expression,
    custom, or rows, which reports the number of rows instead of failures.  ``target`` names the column, the expression slot, or the
    custom check.  Custom checks carry a function from the table mapping to
    their violation DataFrame.
    """

    model: str
    kind: str
    target: str
    column: str | None = None
    expression: str | None = None
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None
    custom: Callable[[Mapping[str, DataFrame]], DataFrame] | None = field(default=None, compare=False)


def _flag(check: Check) -> str:
    return f"__has_parent_{check.column}_{check.parent}_{check.parent_field}"


def _row_level(check: Check, bounded: frozenset = frozenset()) -> Column | None:
    """count_if condition for checks answerable by one pass over the model.

    A relationship check is row-level when its parent is bounded: the pass
    then carries a membership flag from a broadcast join with the parent.
    """
    if check.kind == "relationships" and (check.parent, check.parent_field) in bounded:
        return F.col(check.column).isNotNull() & ~F.col(_flag(check))
    if check.kind == "rows":
        return F.lit(True)
    if check.kind == "not_null":
        return F.col(check.column).isNull()
    if check.kind == "accepted_values":
        return F.col(check.column).isNotNull() & ~F.col(check.column).isin(list(check.values))
    if check.kind == "expression":
        return F.expr(check.expression) == F.lit(False)
    return None


def _label(check: Check) -> Column:
    return F.struct(F.lit(check.model).alias("model"), F.lit(check.kind).alias("kind"), F.lit(check.target).alias("target"))


def bounded_parents(tables: Mapping[str, DataFrame], checks: Sequence[Check], max_rows: int = BROADCAST_MAX_ROWS) -> frozenset:
    """Relationship parents measured within the broadcast bound (one small job)."""
    parents = sorted({(c.parent, c.parent_field) for c in checks if c.kind == "relationships"})
    if not parents:
        return frozenset()
    sizes = measure_rows({f"{p}.{f}": tables[p].select(f) for p, f in parents})
    return frozenset((p, f) for p, f in parents if sizes[f"{p}.{f}"][0] <= max_rows)


def failure_counts(tables: Mapping[str, DataFrame], checks: Sequence[Check], bounded: frozenset = frozenset()) -> DataFrame:
    """One row per check: model, kind, target, failures (a lazy DataFrame)."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        if _row_level(check, bounded) is not None:
            by_model.setdefault(check.model, []).append(check)
    for model, model_checks in by_model.items():
        rows = tables[model]
        for c in model_checks:
            if c.kind == "relationships":
                keys = F.broadcast(tables[c.parent].select(F.col(c.parent_field).alias("__k")).distinct())
                rows = rows.join(keys, rows[c.column] == keys["__k"], "left").withColumn(_flag(c), F.col("__k").isNotNull()).drop("__k")
        aggs = [F.count_if(_row_level(c, bounded)).alias(f"c{i}") for i, c in enumerate(model_checks)]
        wide = rows.agg(*aggs)
        stacked = F.explode(
            F.array(*[F.struct(_label(c).alias("l"), F.col(f"c{i}").alias("n")) for i, c in enumerate(model_checks)])
        )
        parts.append(
            wide.select(stacked.alias("s")).select(
                F.col("s.l.model").alias("model"),
                F.col("s.l.kind").alias("kind"),
                F.col("s.l.target").alias("target"),
                F.col("s.n").cast("long").alias("failures"),
            )
        )
    for check in checks:
        if _row_level(check, bounded) is not None:
            continue
        if check.kind == "unique":
            # One failure per value that repeats.
            counted = check_unique(tables[check.model], check.column).agg(F.count(F.lit(1)).alias("failures"))
        elif check.kind == "relationships":
            violations = check_relationships(tables[check.model], check.column, tables[check.parent], check.parent_field)
            counted = violations.agg(F.coalesce(F.sum("violating_rows"), F.lit(0)).alias("failures"))
        elif check.kind == "custom":
            counted = check.custom(tables).agg(F.count(F.lit(1)).alias("failures"))
        else:
            raise ValueError(f"unknown check kind {check.kind!r}")
        parts.append(
            counted.select(
                F.lit(check.model).alias("model"),
                F.lit(check.kind).alias("kind"),
                F.lit(check.target).alias("target"),
                F.col("failures").cast("long").alias("failures"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check], inline_small_parents: bool = True) -> DataFrame:
    """Checks with their failure count and ``passed`` flag.

    With ``inline_small_parents``, relationship checks whose parent is
    measured small (a dimension or catalog) join the model's single
    row-level pass through broadcast joins instead of needing their own
    aggregation and anti join.
    """
    bounded = bounded_parents(tables, checks) if inline_small_parents else frozenset()
    return failure_counts(tables, checks, bounded).withColumn("passed", F.col("failures") == 0)


class ChecksFailed(RuntimeError):
    """Raised by :func:`raise_on_failures` when a check has failures."""


def raise_on_failures(results: DataFrame) -> DataFrame:
    """Fail the run when any check in a :func:`run_checks` report failed.

    Only the failing checks' labels reach the driver.
    """
    failed = results.where(~F.col("passed")).select("model", "kind", "target", "failures").collect()
    if failed:
        listed = ", ".join(f"{r['model']}.{r['kind']}({r['target']})={r['failures']}" for r in failed)
        raise ChecksFailed(f"{len(failed)} checks failed: {listed}")
    return results
