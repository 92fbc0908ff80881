"""Readers and writers for landed tables and the native export layouts."""

from rollcall.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
