"""Table readers, raw upload ingestion and dataset writers."""

from homescope.sources.tables import read_table

__all__ = ["read_table"]
