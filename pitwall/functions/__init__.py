"""Column-level functions: parsing, naming and geometry."""

from pitwall.functions.columns import (
    full_name,
    haversine_km,
    iso_date,
    lap_time_ms,
    name_part_key,
    race_time_kind,
    race_time_ms,
    race_timestamp,
    source_label,
    spelling_key,
)

__all__ = [
    "full_name",
    "haversine_km",
    "iso_date",
    "lap_time_ms",
    "name_part_key",
    "race_time_kind",
    "race_time_ms",
    "race_timestamp",
    "source_label",
    "spelling_key",
]
