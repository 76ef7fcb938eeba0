"""Readers with declared schemas, and text writers."""

from panelcast.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
