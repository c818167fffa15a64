"""Sources: typed readers for landed data."""

from anemo.sources.tables import (
    READINGS_SCHEMA,
    read_table,
    reading_edits,
    reading_lines,
    readings,
    sites,
    turbine_models,
    turbines,
)

__all__ = [
    "READINGS_SCHEMA",
    "read_table",
    "reading_edits",
    "reading_lines",
    "readings",
    "sites",
    "turbine_models",
    "turbines",
]
