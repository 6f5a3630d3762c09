"""Readers and writers at the edges of the jobs."""

from dormancy.sources.raw_events import (
    FLAT_COLUMNS,
    RAW_EVENT_SCHEMA,
    flatten_events,
    read_raw_events,
)
from dormancy.sources.sinks import (
    path_exists,
    size_output,
    write_daily,
    write_report,
    write_table,
)
from dormancy.sources.tables import TableFolder, day_folder_paths, read_table, scan_day_range
from dormancy.sources.workspace import checkpoint_root, new_run_folder

__all__ = [
    "FLAT_COLUMNS",
    "RAW_EVENT_SCHEMA",
    "TableFolder",
    "checkpoint_root",
    "day_folder_paths",
    "flatten_events",
    "new_run_folder",
    "path_exists",
    "read_raw_events",
    "read_table",
    "scan_day_range",
    "size_output",
    "write_daily",
    "write_report",
    "write_table",
]
