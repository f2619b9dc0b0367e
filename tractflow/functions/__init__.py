"""Column expressions shared by the queries."""

from tractflow.functions.hashing import keyed_hash, keyed_uniform, row_key
from tractflow.functions.parsing import (
    area_key, blank_to_null, parse_integer, parse_number, parse_us_date, relative_year,
    year_label,
)

__all__ = [
    "area_key", "blank_to_null", "keyed_hash", "keyed_uniform", "parse_integer",
    "parse_number", "parse_us_date", "relative_year", "row_key", "year_label",
]
