"""Readers and writers for CRM exports, snapshot files and result tables."""

from pipecast.sources.delimited import read_by_header
from pipecast.sources.tables import (
    EXPORT_LINE_SCHEMA,
    EXPORT_STAGE_SCHEMA,
    SNAPSHOT_SCHEMA,
    STAGE_EVENT_SCHEMA,
    read_export_files,
    read_export_lines,
    read_export_stages,
    read_price_list,
    read_snapshots,
    read_stage_events,
    read_tier_rules,
    table_path,
)
from pipecast.sources.sinks import write_snapshots, write_table

__all__ = [
    "EXPORT_LINE_SCHEMA",
    "EXPORT_STAGE_SCHEMA",
    "SNAPSHOT_SCHEMA",
    "STAGE_EVENT_SCHEMA",
    "read_by_header",
    "read_export_files",
    "read_export_lines",
    "read_export_stages",
    "read_price_list",
    "read_snapshots",
    "read_stage_events",
    "read_tier_rules",
    "table_path",
    "write_snapshots",
    "write_table",
]
