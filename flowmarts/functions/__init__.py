"""Column-level functions: pure Spark expressions, evaluated inside whole-stage codegen."""
from flowmarts.functions.nested import series_length, unnest_parallel_arrays
from flowmarts.functions.temporal import (
    day_of_week,
    floor_hour,
    format_local,
    hour_of_day,
    local_date,
    local_midnight,
    local_time,
    parse_bound,
    parse_instant,
    parse_wall_clock,
)
from flowmarts.functions.text import label_key_expr, with_label_key

__all__ = [
    "day_of_week", "floor_hour", "format_local", "hour_of_day", "label_key_expr",
    "local_date", "local_midnight", "local_time", "parse_bound", "parse_instant",
    "parse_wall_clock", "series_length", "unnest_parallel_arrays", "with_label_key",
]
