"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "trip_raw",
    "trip_drop_legacy",
    "trip_drop_current",
    "zone_catalog",
    "taxi_vendors",
    "rate_codes",
    "payment_types",
    "holiday_calendar",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("CREATE TABLE silver_zones (location_id INTEGER, borough VARCHAR, zone VARCHAR, service_zone VARCHAR)")
    zones = con.execute("SELECT location_id, borough, zone, service_zone FROM zone_catalog").fetchall()
    con.executemany("INSERT INTO silver_zones VALUES (?, ?, ?, ?)", [(i, *map(clean_label, labels)) for i, *labels in zones])
    return con


def clean_label(label: str | None) -> str:
    """What a zone label should read after cleaning."""
    label = (label or "").strip(" ")
    return label if label not in ("", "N/A") else "Unknown"


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = list((spark_rows - duck_rows).elements())[:limit]
    only_d = list((duck_rows - spark_rows).elements())[:limit]
    return f"spark-only {sum((spark_rows - duck_rows).values())}: {only_s}\nsql-only {sum((duck_rows - spark_rows).values())}: {only_d}"
