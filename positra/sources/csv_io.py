"""Headed CSV in and out.

Feeds are read with every column as text and bound by position (the header
row is skipped, never trusted), so the strict load rules decide validity. Quoted
cells may hold commas, doubled quotes and line breaks; ``.csv.gz`` files are
decompressed by extension. Since a line break need not end a row, one task reads a
whole file: files are written with a limited number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from positra.sources import feeds

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE", "multiLine": "true"}
ROWS_PER_FILE = 1_000_000


def read_feed_csv(spark: SparkSession, path: str, spec: feeds.FeedSpec, raw_names: list[str] | None = None) -> DataFrame:
    """A feed folder of headed CSV as raw text cells plus lineage: ``source_file`` is the
    path below ``path`` and ``landed_at`` the file's modification time. ``raw_names``
    names the columns as the raw table does (by default the warehouse names)."""
    names = raw_names or spec.names
    schema = StructType([StructField(n, StringType()) for n in names])
    # With a schema and header=true Spark skips the header line and binds by position;
    # deliveries sit in per-date sub-folders, so the folder is listed recursively.
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "true")
        .option("nullValue", "\u0000")
        .option("recursiveFileLookup", "true")
        .schema(schema)
        .csv(path)
    )
    root = path.rstrip("/") + "/"
    file_path = F.col("_metadata.file_path")
    relative = F.when(F.instr(file_path, root) > 0, F.substring_index(file_path, root, -1)).otherwise(file_path)
    return df.select(
        *names,
        relative.alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def read_master_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A master or truth CSV by header name, with a declared schema (booleans as true/false)."""
    return spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, **options: str) -> None:
    """Headed CSV with no index column, cells as they are. ``path`` has to be new."""
    spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    writer = df.write.options(header="true", escape='"', quote='"', nullValue="", maxRecordsPerFile=ROWS_PER_FILE, **spaces, **options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
