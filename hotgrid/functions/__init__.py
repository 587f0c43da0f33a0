"""Scalar column expressions: text decoding and the SQL spatial predicates."""

from hotgrid.functions.sql import register_sql_functions
from hotgrid.functions.text import (
    coordinate,
    coordinate_array,
    finite,
    parse_number,
    parse_pickup_time,
    strip_parentheses,
)

__all__ = [
    "coordinate",
    "coordinate_array",
    "finite",
    "parse_number",
    "parse_pickup_time",
    "register_sql_functions",
    "strip_parentheses",
]
