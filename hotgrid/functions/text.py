"""Column expressions that decode coordinate, rectangle and time text.

Every function here returns a native Spark expression, so decoding runs inside
whole-stage code generation and filters on the decoded values can still be
pushed below joins by Catalyst. Invalid text decodes to NULL; callers decide
whether to drop, quarantine or report such rows.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, optional blanks around it.
NUMBER_PATTERN = r"^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$"

# Date and time at the start of a pickup time text, after leading blanks:
# digits-digits-digits, one space, digits:digits:digits. Trailing text is ignored.
TIME_PATTERN = r"^[ \t]*([0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+)"

MAX_DOUBLE = sys.float_info.max


def finite(value: Column) -> Column:
    """True when a double is neither NULL, NaN nor infinite.

    Spark orders NaN above every number, so ``abs(NaN) <= MAX`` is false.
    """
    return F.abs(value) <= F.lit(MAX_DOUBLE)


def parse_number(text: Column) -> Column:
    """Decimal text to DOUBLE; NULL when the text is not a decimal number.

    A plain cast would accept ``NaN``, ``inf`` and Java suffixes such as ``1d``;
    the pattern admits decimal numbers only. A number too large for a double
    becomes infinite, so callers test validity with :func:`finite`. The
    expression has no conditional branches, which keeps it cheap to repeat when
    Catalyst copies it into pushed-down filters.
    """
    return F.regexp_extract(text, NUMBER_PATTERN, 1).try_cast("double")


def fields(text: Column, sep: str = ",") -> Column:
    """Split text on a literal separator, keeping empty fields."""
    return F.split(text, _regex_literal(sep), -1)


def coordinate(text: Column, index: int, sep: str = ",") -> Column:
    """The decoded number at position ``index`` of separated text, or NULL."""
    return parse_number(F.get(fields(text, sep), index))


def strip_parentheses(text: Column) -> Column:
    """Remove every '(' and ')' from pickup point text such as ``(-73.98,40.75)``."""
    return F.translate(text, "()", "")


def coordinate_array(text: Column, sep: str = ",") -> Column:
    """All numbers of a coordinate text as ARRAY<DOUBLE>, trailing empty fields dropped.

    An element that is not a finite decimal number is NULL; callers test the
    elements they use.
    """
    trimmed = F.regexp_replace(text, "(" + _regex_literal(sep) + ")+$", "")
    # An empty text is one empty field; a text of separators only has no fields.
    parts = (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(fields(trimmed, sep))
    )
    return F.transform(parts, lambda p: F.when(finite(parse_number(p)), parse_number(p)))


def parse_pickup_time(text: Column) -> Column:
    """Pickup time text to TIMESTAMP_NTZ, or NULL.

    The text must start (after blanks) with digits-digits-digits, one space and
    digits:digits:digits forming a real calendar date and a 24-hour time.
    Out-of-range fields such as 30 February, hour 24 or second 60 are invalid
    rather than rolled over, and trailing text such as `` EST`` or ``.000`` is
    ignored. The extracted prefix is cast without a time zone.
    """
    return F.regexp_extract(text, TIME_PATTERN, 1).try_cast("timestamp_ntz")


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
