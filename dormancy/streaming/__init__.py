"""Incremental daily extraction with Structured Streaming."""

from dormancy.streaming.daily import (
    apply_batch,
    publish_open_days,
    read_daily_table,
    start_daily_stream,
)

__all__ = ["apply_batch", "publish_open_days", "read_daily_table", "start_daily_stream"]
