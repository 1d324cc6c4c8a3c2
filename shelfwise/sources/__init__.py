"""Readers: named tables under a root folder, and raw report files."""

from shelfwise.sources.tables import read_table, stream_table, table_path

__all__ = ["read_table", "stream_table", "table_path"]
