"""Readers for landed feeds: tables, JSON snapshots, CSV extracts, archives and file listings."""

from velomart.sources.tables import LandedTables

__all__ = ["LandedTables"]
