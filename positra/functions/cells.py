"""Column expressions for free-form answer text, timestamps and lineage paths.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the feeds use for a missing value, matched exactly.
NULL_TOKENS = ("", "None", "nan")

# A decimal or exponent number with an optional sign, as a float parser reads it.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_number_text(c: Column) -> Column:
    """Remove every ',', '$' and '%' and trim outer white space."""
    return F.regexp_replace(F.translate(c, ",$%", ""), r"^\s+|\s+$", "")


def parse_number_text(c: Column) -> Column:
    """A free-form numeric text such as '$1,234.50' or ' 16.47% ' as a double; NULL if it
    is not a number (labels like 'ACC-0000007', 'N/A' or NULL)."""
    cleaned = clean_number_text(c)
    return F.when(cleaned.rlike(NUMBER_TEXT), cleaned.try_cast("double"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def path_segment(path: Column, index: int) -> Column:
    """The ``index``-th (0-based) '/'-separated segment of a path."""
    return F.get(F.split(path, "/"), index)


def date_offset(iso_text: Column, days: int | Column) -> Column:
    """An ISO date text moved back by ``days``, as ISO text (NULL for a bad date)."""
    n = days if isinstance(days, Column) else F.lit(days)
    return F.date_format(F.date_sub(F.try_to_date(iso_text, "yyyy-MM-dd"), n), "yyyy-MM-dd")
