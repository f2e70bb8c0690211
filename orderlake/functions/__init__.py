"""Column expressions shared by the operators; all are built-in Spark functions."""

from orderlake.functions.dates import (
    chosen_format,
    format_fits,
    format_name,
    iso_fallback,
    parse_with_format,
    serial_to_text,
    serial_to_timestamp,
)
from orderlake.functions.status import map_status, normalize_status, pct_change, rate
from orderlake.functions.text import base_name, first_word, slug, title_case, unicode_trim

__all__ = [
    "base_name",
    "chosen_format",
    "first_word",
    "format_fits",
    "format_name",
    "iso_fallback",
    "map_status",
    "normalize_status",
    "parse_with_format",
    "pct_change",
    "rate",
    "serial_to_text",
    "serial_to_timestamp",
    "slug",
    "title_case",
    "unicode_trim",
]
