"""Readers for flow files, arriving CSV lines and stored tables."""
from flowlens.sources.tables import read_table

__all__ = [ "read_table"]
