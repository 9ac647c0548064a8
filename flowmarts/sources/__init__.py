"""Readers and writers at the edges of the jobs."""

from flowmarts.sources.readers import (
    read_bronze_json,
    read_calendar_json,
    read_hourly_documents,
    read_silver,
    read_table,
    unnest_results,
)
from flowmarts.sources.sinks import (
    append_json_batches,
    overwrite_parquet,
    publish_tables,
    replace_json_snapshot,
    write_named_mart,
    write_observed,
)

__all__ = [
    "append_json_batches", "overwrite_parquet", "publish_tables", "read_bronze_json",
    "read_calendar_json", "read_hourly_documents", "read_silver", "read_table",
    "replace_json_snapshot", "unnest_results", "write_named_mart", "write_observed",
]
