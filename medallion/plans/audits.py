"""What a build changed: rows and amounts of each period in each layer, and effects of new catalogs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.plans.warehouse import Warehouse

MONEY = "decimal(20,2)"


def layer_totals(warehouse: Warehouse) -> DataFrame:
    """For each period: landing_rows, staged_rows, valid_rows, valid_total, fact_rows and fact_total.

    A period that a layer lacks has 0 there.  Totals sum total_amount.  A NULL period is
    one row.
    """
    nothing, amount = F.lit(0), F.coalesce("total_amount", F.lit(0))
    staged, valid = warehouse.staged(), F.col("rejection_reason").isNull()
    layers = [
        warehouse.bronze_trips().select("_source_period", F.lit(1).alias("landing_rows")),
        staged.select("_source_period", F.lit(1).alias("staged_rows"), valid.cast("int").alias("valid_rows"), F.when(valid, amount).otherwise(nothing).alias("valid_total")),
        warehouse.fact().select("_source_period", F.lit(1).alias("fact_rows"), amount.alias("fact_total")),
    ]
    counted = [layer.groupBy("_source_period").agg(*(F.sum(name).alias(name) for name in layer.columns[1:])) for layer in layers]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted)
    names = {name: MONEY if name.endswith("total") else "long" for layer in layers for name in layer.columns[1:]}
    return together.groupBy("_source_period").agg(*(F.coalesce(F.sum(name), nothing).cast(kind).alias(name) for name, kind in names.items()))


def side_by_side(one: DataFrame, other: DataFrame, first: str, second: str) -> DataFrame:
    """Two :func:`layer_totals` as one row for each period, their columns ending in the two labels."""
    names = [name for name in one.columns if name != "_source_period"]
    sides = [df.select("_source_period", *(F.col(name).alias(f"{name}_{label}") for name in names)) for df, label in ((one, first), (other, second))]
    together = sides[0].unionByName(sides[1], allowMissingColumns=True)
    kinds = {field.name: field.dataType for side in sides for field in side.schema if field.name != "_source_period"}
    return together.groupBy("_source_period").agg(*(F.coalesce(F.max(name), F.lit(0)).cast(kind).alias(name) for name, kind in kinds.items()))


def catalog_change_effect(before: DataFrame, fact: DataFrame) -> DataFrame:
    """For each period of the fact: its trips, those with another vendor than before, and those that it lacked.

    ``before`` holds trip_id and vendor_key of the former fact.  recovered_revenue sums
    the reliable fares' totals of trips that were lacking.
    """
    # A trip key is a number in 32 hexadecimal digits, which takes half the space as bytes.
    trip = F.unhex("trip_id").alias("trip")
    old = before.select(trip, F.col("vendor_key").alias("old_vendor"), F.lit(True).alias("held"))
    joined = fact.select(trip, "_source_period", "vendor_key", "is_fare_reliable", "total_amount").join(old, "trip", "left")
    recovered = F.col("held").isNull()
    revenue = F.sum(F.when(recovered & F.col("is_fare_reliable"), F.col("total_amount")))
    return joined.groupBy("_source_period").agg(
        F.count("*").alias("trips"), F.count_if(F.col("held") & (F.col("old_vendor") != F.col("vendor_key"))).alias("recoded_trips"),
        F.count_if(recovered).alias("recovered_trips"), F.coalesce(revenue, F.lit(0)).cast(MONEY).alias("recovered_revenue"),
    )
