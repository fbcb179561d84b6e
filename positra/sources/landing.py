"""Publishing raw feeds and masters as headed CSV under their landing prefixes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from positra.sources import feeds
from positra.sources.csv_io import CSV_OPTIONS, write_csv
from positra.sources.deliveries import snapshot_date

# Landing prefix of each feed, as the source systems deliver them.
FEED_PREFIXES = {"custodian": "topaz", "oms": "emerald", "fund": "ruby"}
REFERENCE_PREFIX = "reference"


def publish(spark: SparkSession, root: str, raws: dict[str, DataFrame], masters: dict[str, DataFrame]) -> DataFrame:
    """Write every feed under ``<root>/<prefix>/snapshot_date=<d>/`` and every master under
    ``<root>/reference/<name>/``, then read the CSV back and report rows per dataset and
    prefix -- a check that what landed is what was published."""
    published = []
    for spec in feeds.FEEDS:
        prefix = f"{root.rstrip('/')}/{FEED_PREFIXES[spec.feed]}"
        raw = raws[spec.feed]
        cells = raw.drop("landed_at", "source_file")
        dated = raw.drop("landed_at").withColumn("snapshot_date", snapshot_date(F.col("source_file")))
        write_csv(dated.drop("source_file"), prefix, partition_by=["snapshot_date"])
        published.append((spec.table, prefix, cells.columns))
    for name, df in masters.items():
        prefix = f"{root.rstrip('/')}/{REFERENCE_PREFIX}/{name}"
        write_csv(df, prefix)
        published.append((name, prefix, df.columns))
    # Read back with the written column names as the schema: an empty feed leaves no
    # data file to infer one from.
    counts = [
        spark.read.options(**CSV_OPTIONS)
        .schema(StructType([StructField(c, StringType()) for c in columns]))
        .option("recursiveFileLookup", "true")
        .csv(prefix)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("dataset"), F.lit(prefix).alias("prefix"), "rows")
        for name, prefix, columns in published
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_feed(rows: DataFrame, root: str, feed: str, date_column: str) -> DataFrame:
    """Write ``rows`` under the feed's landing prefix, one folder for each date, and return them as they landed."""
    prefix = f"{root.rstrip('/')}/{FEED_PREFIXES[feed]}"
    write_csv(rows.withColumn("snapshot_date", F.col(date_column)), prefix, partition_by=["snapshot_date"])
    landed = rows.sparkSession.read.options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
    return landed.schema(rows.schema).csv(prefix)


# Times keep their microseconds and zone.
LINEAGE_CSV = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class RowsLost(RuntimeError):
    """Raised when the landed files don't hold as many rows as were landed."""


def land_feed(raw: DataFrame, root: str, spec: feeds.FeedSpec) -> int:
    """Write a feed with its lineage under its landing prefix and return the number of rows. Every cell is quoted, so its
    text comes back as it is; only an empty one can't be told from NULL."""
    landed = Observation(f"landed_{spec.feed}")
    rows = raw.observe(landed, F.count("*").alias("rows")).withColumn("snapshot_date", snapshot_date(F.col("source_file")))
    prefix = f"{root.rstrip('/')}/{FEED_PREFIXES[spec.feed]}"
    write_csv(rows, prefix, ["snapshot_date"], quoteAll="true", **LINEAGE_CSV)
    return landed.get["rows"]


def read_landed_feed(spark: SparkSession, root: str, spec: feeds.FeedSpec) -> DataFrame:
    """What :func:`land_feed` wrote, from the files alone."""
    cells = ", ".join(f"`{name}` string" for name in spec.names)
    reader = spark.read.options(**CSV_OPTIONS, **LINEAGE_CSV).option("recursiveFileLookup", "true")
    reader = reader.schema(f"{cells}, source_file string, landed_at timestamp")
    return reader.csv(f"{root.rstrip('/')}/{FEED_PREFIXES[spec.feed]}")


def load_landed_feed(spark: SparkSession, root: str, spec: feeds.FeedSpec, table_path: str, rows_landed: int) -> DataFrame:
    """Replace the raw table at ``table_path`` with the valid rows of the landed files. Raises if the files hold fewer or more
    rows than were landed. Returns what each source file delivered and what was loaded of it."""
    result = feeds.load_feed(read_landed_feed(spark, root, spec), spec, table_path)
    found = result.rows_loaded + result.rows_quarantined
    if found != rows_landed:
        raise RowsLost(f"feed {spec.feed!r}: {rows_landed} rows landed, but the files hold {found}")
    quantity, value = (next(c.name for c in spec.columns if c.scale == scale) for scale in (4, 2))
    return feeds.stored_feed(spark, table_path, spec).groupBy(F.lit(spec.feed).alias("feed"), "source_file").agg(
        F.count("*").alias("rows_landed"),
        F.count_if(F.col("status") == feeds.LOADED).alias("rows_loaded"),
        F.sum(quantity).cast("decimal(28,4)").alias("quantity"),
        F.sum(value).cast("decimal(28,2)").alias("market_value"),
    )


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (path, size, modification time). The file contents are
    never read: only the listing columns are selected."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )


def check_landed(spark: SparkSession, root: str, raws: dict[str, DataFrame]) -> DataFrame:
    """For every feed and snapshot date the raw deliveries name, how many data files are
    present under ``<root>/<prefix>/snapshot_date=<d>/``; landed when at least one is."""
    expected = reduce(
        DataFrame.unionByName,
        [
            raws[s.feed].select(
                F.lit(s.feed).alias("feed"),
                F.lit(FEED_PREFIXES[s.feed]).alias("prefix"),
                snapshot_date(F.col("source_file")).cast("string").alias("snapshot_date"),
            ).distinct()
            for s in feeds.FEEDS
        ],
    )
    files = landed_files(spark, root).filter(~F.col("path").rlike(r"/[._][^/]*$"))
    found = files.select(
        F.regexp_extract("path", r"/([^/]+)/snapshot_date=([^/]+)/[^/]+$", 1).alias("prefix"),
        F.regexp_extract("path", r"/snapshot_date=([^/]+)/[^/]+$", 1).alias("snapshot_date"),
    ).groupBy("prefix", "snapshot_date").agg(F.count(F.lit(1)).alias("files"))
    return expected.join(found, ["prefix", "snapshot_date"], "left").select(
        "feed",
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        (F.coalesce(F.col("files"), F.lit(0)) > 0).alias("landed"),
    )
