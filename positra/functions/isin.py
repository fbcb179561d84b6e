"""The project's own ISIN derivation from a CUSIP.

Derived ISIN = 'US' + CUSIP + one digit, the digit being the sum of the base-36
values (0-9, then A-Z as 10-35, case-insensitive) of those eleven characters,
mod 10. It is not the real ISIN check digit; it is the rule the masters were
built with, so it audits them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTRY_PREFIX = "US"


def base36_digit_sum(text: Column) -> Column:
    """Sum of the base-36 values of the characters of an alphanumeric text."""
    chars = F.split(F.upper(text), "")
    values = F.transform(chars, lambda ch: F.conv(ch, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda acc, v: acc + v)


def derive_isin(cusip: Column) -> Column:
    """Derived ISIN for a CUSIP; NULL if the CUSIP is NULL or not alphanumeric."""
    body = F.concat(F.lit(COUNTRY_PREFIX), cusip)
    digit = F.pmod(base36_digit_sum(body), F.lit(10))
    return F.when(cusip.rlike("^[A-Za-z0-9]+$"), F.concat(body, digit.cast("string")))
