"""Readers and writers: raw tables with declared schemas, text deliveries, CSV exports."""

from meritgrid.sources.files import write_csv, write_parquet
from meritgrid.sources.tables import RawTables, read_raw
from meritgrid.sources.text import read_deliveries, read_wide

__all__ = ["RawTables", "read_deliveries", "read_raw", "read_wide", "write_csv", "write_parquet"]
