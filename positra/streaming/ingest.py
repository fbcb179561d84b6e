"""Restartable ingest of landed feed files as a Structured Streaming query.

Each feed folder is read as a file stream; a file is one delivery and is never
split across micro-batches. Every micro-batch is validated with the batch load
rules and written three ways -- valid rows to the raw table, invalid rows to
quarantine, per-file counts to a progress table -- each into a ``batch_id``
partition with dynamic partition overwrite. The stream's checkpoint records
which files each batch id covers, so a batch replayed after a failure rewrites
exactly the same partitions: every landed file is counted once, however often
the job is stopped and restarted. Late files are picked up whenever they land.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from positra.sources import feeds


FILE_COUNTS = "source_file string, valid_rows long, invalid_rows long, feed string, batch_id long"


@dataclass(frozen=True)
class IngestPaths:
    """Where one feed's stream keeps its outputs and progress."""

    raw_table: str
    quarantine: str
    file_counts: str
    checkpoint: str


def ingest_paths(root: str, feed: str) -> IngestPaths:
    base = f"{root.rstrip('/')}/{feed}"
    return IngestPaths(f"{base}/raw", f"{base}/quarantine", f"{base}/file_counts", f"{base}/_checkpoint")


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _process_batch(spec: feeds.FeedSpec, paths: IngestPaths):
    def run(batch: DataFrame, batch_id: int) -> None:
        # Validate once: the three outputs read the persisted checked rows.
        checked = feeds.validate(batch, spec).persist()
        try:
            _write_partition(feeds.accepted(checked, spec), paths.raw_table, batch_id)
            _write_partition(feeds.quarantined(checked, spec, batch.columns), paths.quarantine, batch_id)
            counts = checked.groupBy("source_file").agg(
                F.count_if(F.col("_valid")).alias("valid_rows"),
                F.count_if(~F.col("_valid")).alias("invalid_rows"),
            )
            _write_partition(counts.withColumn("feed", F.lit(spec.feed)), paths.file_counts, batch_id)
        finally:
            checked.unpersist()

    return run


def start_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    spec: feeds.FeedSpec,
    paths: IngestPaths,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream for one feed. ``source_dir`` is the landing folder of Parquet
    files (``path_glob`` narrows it to matching names)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(_process_batch(spec, paths)).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.queryName(f"ingest_{spec.feed}").start()


def ingest_summary(spark: SparkSession, counts_paths: list[str]) -> DataFrame:
    """One row per feed and source_file: valid_rows, invalid_rows, over all batches."""
    frames = [spark.read.schema(FILE_COUNTS).parquet(p) for p in counts_paths]
    counts = reduce(DataFrame.unionByName, frames)
    return counts.groupBy("feed", "source_file").agg(
        F.sum("valid_rows").cast("long").alias("valid_rows"), F.sum("invalid_rows").cast("long").alias("invalid_rows")
    )
