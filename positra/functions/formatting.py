"""Display formatting for scored answers: money, percents, row counts, signed variance.

Rules: a missing value shows as a dash; counts as '1,234 rows'; percentages with two
places ('16.47%', truths with four); other answers as money ('$1,234.50') when the truth
is at least 1,000 in size and as a plain four-place number otherwise; truths of other
answers always as money; variance signed, in '%' for scalars, 'pp' for percentages and
rows for counts, and a dash when the answer was not graded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "—"


def money_text(x: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(x, 2))


def rows_text(x: Column) -> Column:
    return F.concat(F.format_number(x.cast("long"), 0), F.lit(" rows"))


def value_text(value: Column, result_type: Column, truth: Column) -> Column:
    return (
        F.when(value.isNull(), F.lit(MISSING))
        .when(result_type == "row_count", rows_text(value))
        .when(result_type == "percentage", F.concat(F.format_string("%.2f", value), F.lit("%")))
        .when(F.abs(truth) >= 1000, money_text(value))
        .otherwise(F.format_number(value, 4))
    )


def truth_text(truth: Column, result_type: Column) -> Column:
    return (
        F.when(truth.isNull(), F.lit(MISSING))
        .when(result_type == "row_count", rows_text(truth))
        .when(result_type == "percentage", F.concat(F.format_string("%.4f", truth), F.lit("%")))
        .otherwise(money_text(truth))
    )


def variance_text(variance: Column, result_type: Column, status: Column) -> Column:
    sign = F.when(variance > 0, F.lit("+")).otherwise(F.lit(""))
    body = (
        F.when(result_type == "row_count", F.concat(F.format_number(variance.cast("long"), 0), F.lit(" rows")))
        .when(result_type == "percentage", F.concat(F.format_string("%.2f", variance), F.lit(" pp")))
        .otherwise(F.concat(F.format_string("%.2f", variance), F.lit("%")))
    )
    ungraded = variance.isNull() | status.isin("NO_DATA", "ERROR")
    return F.when(ungraded, F.lit(MISSING)).otherwise(F.concat(sign, body))


def codes_text(codes: Column) -> Column:
    return F.array_join(codes, ", ")
