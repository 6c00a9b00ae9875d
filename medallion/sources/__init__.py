"""Sources: drift-tolerant Parquet scans, lineage stamps and typed catalogs."""

from medallion.sources.catalogs import load_catalog, read_csv_catalog
from medallion.sources.drift import drift_report, scan_by_name, scan_file_by_name
from medallion.sources.lineage import load_lineage

__all__ = [
    "drift_report",
    "load_catalog",
    "load_lineage",
    "read_csv_catalog",
    "scan_by_name",
    "scan_file_by_name",
]
