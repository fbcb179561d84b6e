"""Named tables stored as one Parquet dataset each under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from positra.sources.commit import filesystem


class TableSet:
    """Reads ``<root>/<name>.parquet`` lazily; every read is a plain Parquet scan,
    so filters and column selections reach the files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stream_source(self, name: str) -> tuple[str, str]:
        """The folder that a stream of the table watches, and the pattern of its files there: the
        table's own folder if it has part files, else the one that holds its single file."""
        fs, path = filesystem(self.spark, self.path(name))
        return (self.path(name), "*.parquet") if fs.getFileStatus(path).isDirectory() else (self.root, f"{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
