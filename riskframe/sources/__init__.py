"""Sources and sinks: Parquet and CSV tables, catalog party tables, model store."""

from riskframe.sources.tables import read_positional, read_table, table_path
from riskframe.sources.csv import csv_scan, csv_scan_typed, csv_sink
from riskframe.sources.catalog import register_table, write_table

__all__ = [
    "read_table", "read_positional", "table_path", "csv_scan", "csv_scan_typed", "csv_sink",
    "register_table", "write_table",
]
