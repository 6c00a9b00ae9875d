"""The warehouse inputs: the landing table and the five typed catalogs."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.operators.joins import bounded_broadcast, measure_rows
from medallion.plans.trip_schema import CATALOG_SCHEMAS, LANDING_COLUMNS
from medallion.session import prepare_session
from medallion.sources.catalogs import typed


@dataclass
class Catalogs:
    """Typed catalogs plus measured sizes: rows and distinct keys per catalog.

    The measurement is one small job; it decides which catalogs may be
    broadcast and whether their keys need de-duplicating before a lookup.
    """

    tables: dict[str, DataFrame]
    sizes: dict[str, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Catalogs":
        typed_tables = {name: typed(df, CATALOG_SCHEMAS[name]) for name, df in tables.items()}
        return cls(typed_tables, measure_rows(typed_tables))

    @staticmethod
    def typed_table(name: str, df: DataFrame) -> DataFrame:
        """A delivered catalog with its declared types."""
        return typed(df, CATALOG_SCHEMAS[name])

    @property
    def rows(self) -> dict[str, int]:
        return {name: size[0] for name, size in self.sizes.items()}

    def digest(self) -> str:
        """A digest of the keys that trips are conformed to; other labels may change without a rebuild."""
        parts = [
            df.select(F.lit(name).alias("name"), F.col(df.columns[0]).alias("key")).distinct()
            for name, df in self.tables.items() if name != "holiday_calendar"
        ]
        keys = reduce(lambda a, b: a.unionByName(b), parts)
        count, total = keys.agg(F.count("*"), F.sum(F.xxhash64("name", "key").cast("decimal(38,0)"))).first()
        return f"{count}:{total}"

    def unique_keys(self, name: str) -> bool:
        """Whether the catalog's key column was measured free of repeats."""
        rows, keys = self.sizes[name]
        return rows == keys

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def small(self, name: str) -> DataFrame:
        """The catalog, hinted for broadcast when its measured size allows."""
        return bounded_broadcast(self.tables[name], self.rows[name])

    def keys(self, name: str) -> DataFrame:
        """The catalog's key column alone, broadcast when small."""
        df = self.tables[name]
        return bounded_broadcast(df.select(df.columns[0]), self.rows[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_catalogs(spark: SparkSession, folder: str) -> Catalogs:
    """The five catalogs stored as ``<name>.parquet`` in ``folder``."""
    return Catalogs.from_tables({name: read_table(spark, folder, name) for name in CATALOG_SCHEMAS})


def read_landing(spark: SparkSession, folder: str, name: str = "trip_raw") -> DataFrame:
    """The landing table stored as ``<name>.parquet`` in ``folder``."""
    return read_table(spark, folder, name).select(*LANDING_COLUMNS)


@dataclass
class TripInputs:
    """Landing rows and catalogs read from one folder of Parquet tables."""

    spark: SparkSession
    folder: str
    landing: DataFrame
    catalogs: Catalogs

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "TripInputs":
        prepare_session(spark)
        return cls(spark, folder, read_landing(spark, folder), read_catalogs(spark, folder))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

