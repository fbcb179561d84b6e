"""Delivery bookkeeping over the raw feeds' lineage columns.

Each feed row carries ``source_file`` (``<feed>/<snapshot date>/<name>.csv``)
and ``landed_at``. These reports aggregate per file first -- one small row per
delivered file -- and only then per date, so their cost is one partially
aggregated shuffle over the feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.functions.cells import path_segment, utc_date
from positra.sources import feeds

RESEND_SUFFIX = "_resend.csv"
LATE_AFTER_DAYS = 3


class MissingDelivery(RuntimeError):
    """Raised when a feed has no file for a snapshot date another feed delivered."""


def snapshot_date(source_file):
    return F.try_to_date(path_segment(source_file, 1), "yyyy-MM-dd")


def files_per_feed(raws: dict[str, DataFrame]) -> DataFrame:
    """One row per feed and delivered file: snapshot_date, rows, first_landed."""
    frames = [
        raws[spec.feed]
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first_landed"))
        .select(F.lit(spec.feed).alias("feed"), "source_file", "rows", "first_landed")
        for spec in feeds.FEEDS
    ]
    files = reduce(DataFrame.unionByName, frames)
    return files.withColumn("snapshot_date", snapshot_date(F.col("source_file")))


def manifest(raws: dict[str, DataFrame]) -> DataFrame:
    """Per feed and snapshot date (the union of dates over all feeds): files, rows and
    whether anything landed. A feed lacking a date gets 0 files and landed = false."""
    files = files_per_feed(raws)
    per_date = files.groupBy("snapshot_date").agg(
        *[F.count_if(F.col("feed") == s.feed).alias(f"files_{s.feed}") for s in feeds.FEEDS],
        *[F.sum(F.when(F.col("feed") == s.feed, F.col("rows")).otherwise(F.lit(0))).alias(f"rows_{s.feed}") for s in feeds.FEEDS],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(s.feed).alias("feed"),
                F.col(f"files_{s.feed}").cast("long").alias("files"),
                F.col(f"rows_{s.feed}").cast("long").alias("rows"),
            )
            for s in feeds.FEEDS
        ]
    )
    return per_date.select("snapshot_date", F.explode(entries).alias("e")).select(
        "e.feed", "snapshot_date", "e.files", "e.rows", (F.col("e.files") > 0).alias("landed")
    )


def assert_complete(manifest_df: DataFrame) -> DataFrame:
    """Fail the run when any expected delivery is missing; only the missing
    (feed, date) pairs reach the driver."""
    missing = manifest_df.filter(~F.col("landed")).select("feed", "snapshot_date").collect()
    if missing:
        listed = ", ".join(f"{r['feed']}@{r['snapshot_date']}" for r in missing)
        raise MissingDelivery(f"missing deliveries: {listed}")
    return manifest_df


def late_deliveries(raws: dict[str, DataFrame], limit_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Files that landed more than ``limit_days`` late (days from the snapshot to the UTC
    landing date, minus one) or that are resends."""
    files = files_per_feed(raws)
    days_late = (F.datediff(utc_date(F.col("first_landed")), F.col("snapshot_date")) - F.lit(1)).cast("int")
    resend = F.col("source_file").endswith(RESEND_SUFFIX)
    return (
        files.select(
            "feed",
            "source_file",
            "snapshot_date",
            "first_landed",
            "rows",
            days_late.alias("days_late"),
            resend.alias("resend"),
        )
        .filter((F.col("days_late") > limit_days) | F.col("resend"))
    )


def redelivery_dedup(raws: dict[str, DataFrame]) -> DataFrame:
    """Valid rows collapsed to one per feed and distinct cell content (resent files and
    repeated lines are copies): the MD5 of the cells joined by '|', the number of copies
    and the first landing time. Grouping is on the cell texts themselves, combined
    map-side, so a file resent many times costs one partial aggregate per task."""
    frames = []
    for spec in feeds.FEEDS:
        cells = feeds.valid_cell_texts(raws[spec.feed], spec)
        grouped = cells.groupBy(*spec.names).agg(
            F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed")
        )
        frames.append(
            grouped.select(
                F.lit(spec.feed).alias("feed"),
                F.md5(F.concat_ws("|", *[F.col(n) for n in spec.names])).alias("row_hash"),
                "copies",
                "first_landed",
            )
        )
    return reduce(DataFrame.unionByName, frames)


def load_errors(raws: dict[str, DataFrame]) -> DataFrame:
    """Every invalid cell of the three feeds with its reason."""
    return reduce(DataFrame.unionByName, [feeds.cell_errors(raws[s.feed], s) for s in feeds.FEEDS])
