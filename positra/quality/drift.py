"""Drift of the integrated table: each snapshot's profile against the last good one.

The profile of a source and date is its row count and the NULL shares of some columns. It is stored with each
build, so later builds compare with what earlier ones really held instead of fixed targets. A date on which
every measure is within its limit becomes the next expectation; a drifted one never does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from positra.quality.checks import NULL_RATE_COLUMNS

MEASURES = ("rows", *NULL_RATE_COLUMNS)
PROFILE = "source_system string, position_date date, measures array<double>"
JUDGED = "array<struct<date: date, now: array<double>, good: array<double>, passed: array<boolean>>>"
ROWS_LIMIT = 0.05  # part of the expected rows
SHARE_LIMIT = 0.05


class ProfileDrift(RuntimeError):
    """Raised when the latest snapshot differs too much from the last good one."""


def profiles(silver: DataFrame, columns: tuple[str, ...] = NULL_RATE_COLUMNS) -> DataFrame:
    """Per source and date: the row count and the NULL share of each of ``columns``."""
    shares = [F.avg(F.col(c).isNull().cast("double")) for c in columns]
    measures = F.array(F.count("*").cast("double"), *shares).alias("measures")
    return silver.groupBy("source_system", "position_date").agg(measures)


def store_profiles(found: DataFrame, path: str) -> None:
    """Keep ``found`` for later builds. The dates that it has replace those stored before."""
    writer = found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("position_date").parquet(path)


def stored_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILE).parquet(path)


def drift(found: DataFrame, rows_limit: float = ROWS_LIMIT, share_limit: float = SHARE_LIMIT) -> DataFrame:
    """Each measure of ``found`` (profiles) beside that of the source's last good date, and whether it is within its limit. A source
    without rows on a date has zeros there. Profiles have one row per source and snapshot, so those of a source fit one task."""
    dates = found.agg(F.collect_set("position_date")).scalar()
    per_source = found.groupBy("source_system").agg(
        F.min("position_date").alias("first"),
        F.map_from_entries(F.collect_list(F.struct("position_date", "measures"))).alias("known"),
    )

    def day(date: Column) -> Column:
        none = F.array(*[F.lit(0.0) for _ in MEASURES])
        return F.struct(date.alias("date"), F.coalesce(F.try_element_at("known", date), none).alias("now"))

    def judged(state: Column, day: Column) -> Column:
        good = state["good"]

        def within(value: Column, i: Column) -> Column:
            limit = F.when(i == 0, good[0] * rows_limit).otherwise(share_limit)
            # A hair of slack lets a measure exactly at its limit pass despite binary rounding.
            return F.coalesce(F.abs(value - good[i]) <= limit + 1e-9, F.lit(True))

        passed = F.transform(day["now"], within)
        entry = F.struct(day["date"].alias("date"), day["now"].alias("now"), good.alias("good"), passed.alias("passed"))
        kept = F.when(F.forall(passed, lambda p: p), day["now"]).otherwise(good)
        return F.struct(kept.alias("good"), F.concat(state["out"], F.array(entry)).alias("out"))

    start = F.struct(F.lit(None).cast("array<double>").alias("good"), F.array().cast(JUDGED).alias("out"))
    later = F.filter(F.array_sort("dates"), lambda d: d >= F.col("first"))
    days = per_source.withColumn("dates", dates).select("source_system", F.transform(later, day).alias("days"))
    each = days.select("source_system", F.inline(F.aggregate("days", start, judged, lambda state: state["out"])))
    each = each.withColumn("good", F.coalesce("good", F.array(*[F.lit(None).cast("double") for _ in MEASURES])))
    names = F.array(*[F.lit(m) for m in MEASURES]).alias("measure")
    rows = each.withColumn("measure", names).select("source_system", "date", F.inline(F.arrays_zip("measure", "now", "good", "passed")))
    return rows.toDF("source_system", "position_date", "measure", "observed", "expected", "passed")


def profile_drift(silver: DataFrame, path: str, fail: bool = False) -> DataFrame:
    """Store the profiles of ``silver`` at ``path`` beside those of earlier builds, and judge all of them. With ``fail``, drift on the latest
    date raises; its profile stays stored, but is no expectation for later ones."""
    store_profiles(profiles(silver), path)
    report = drift(stored_profiles(silver.sparkSession, path))
    if fail:
        # A few rows per source.
        latest = report.filter(F.col("position_date") == report.agg(F.max("position_date")).scalar())
        drifted = [f"{r['source_system']} {r['measure']}" for r in latest.filter("NOT passed").collect()]
        if drifted:
            raise ProfileDrift(f"the latest snapshot drifted: {', '.join(sorted(drifted))}")
    return report
