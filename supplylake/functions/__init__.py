"""Column expressions shared by batch and streaming jobs."""

from supplylake.functions.parse import (
    clean_code,
    clean_text,
    parse_date,
    parse_decimal,
    parse_int,
    parse_long,
    parse_utc_timestamp,
    safe_ratio,
)

__all__ = [
    "clean_code",
    "clean_text",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "parse_long",
    "parse_utc_timestamp",
    "safe_ratio",
]
