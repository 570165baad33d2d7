"""Structured Streaming jobs that keep keyed tables up to date."""

from casebook.streaming.merge import LatestTable, table_stream

__all__ = ["LatestTable", "table_stream"]
