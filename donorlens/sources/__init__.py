"""Readers and writers: declared schemas, Parquet and CSV scans, report outputs."""

from donorlens.sources.schemas import SCHEMAS, TABLE_NAMES
from donorlens.sources.tables import conform, read_stored, read_table, read_tables

__all__ = ["SCHEMAS", "TABLE_NAMES", "conform", "read_stored", "read_table", "read_tables"]
