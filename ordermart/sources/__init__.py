"""Readers of delivered source files and of raw tables."""
from .raw import RawTables, read_raw_tables, read_source

__all__ = ["RawTables", "read_raw_tables", "read_source"]
