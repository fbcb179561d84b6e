"""All-or-nothing feed loads: a feed is loaded only when every row is valid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from positra.sources.commit import commit_version
from positra.sources.feeds import FeedSpec, valid_row_sql, valid_rows


class FeedRejected(RuntimeError):
    """Raised when a strict load finds invalid rows; the previous table stays current."""


def gate_report(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row: feed, rows_read, rows_invalid, passed, rows_loaded (rows_read when passed)."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~F.expr(valid_row_sql(raw, spec))).alias("rows_invalid"),
    )
    passed = F.col("rows_invalid") == 0
    return counts.select(
        F.lit(spec.feed).alias("feed"),
        "rows_read",
        "rows_invalid",
        passed.alias("passed"),
        F.when(passed, F.col("rows_read")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
    )


def gate_reports(raws: dict[str, DataFrame], specs: tuple[FeedSpec, ...]) -> DataFrame:
    return reduce(DataFrame.unionByName, [gate_report(raws[s.feed], s) for s in specs])


def strict_load(spark: SparkSession, raw: DataFrame, spec: FeedSpec, table_root: str) -> str:
    """Validate the whole feed first; on success commit it as the table's new version in
    one step, on failure raise ``FeedRejected`` naming the feed and leave the table as it was."""
    report = gate_report(raw, spec).first()
    if not report["passed"]:
        raise FeedRejected(
            f"feed {spec.feed!r} rejected: {report['rows_invalid']} of {report['rows_read']} rows invalid"
        )
    return commit_version(spark, table_root, valid_rows(raw, spec))
