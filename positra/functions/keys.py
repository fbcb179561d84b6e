"""Key building expressions: composite record ids, hashed surrogate keys, padded ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(prefix: str, *parts: Column) -> Column:
    """``prefix`` followed by the parts joined by '-'; NULL if any part is NULL
    (``concat``, unlike ``concat_ws``, does not skip NULLs)."""
    pieces = [F.lit(prefix)]
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(p)
    return F.concat(*pieces)


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '|' (dates as ISO text)."""
    return F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))


def padded_id(prefix: str, number: Column, width: int) -> Column:
    """``prefix`` + number zero-padded to ``width`` digits, wider when it needs more
    (``format_string``, unlike ``lpad``, never truncates)."""
    return F.format_string(f"{prefix}%0{width}d", number.cast("long"))


def trailing_number(c: Column) -> Column:
    """The number at the end of an id such as 'SEC-0001234'."""
    return F.regexp_extract(c, r"([0-9]+)$", 1).try_cast("long")
