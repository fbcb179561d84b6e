"""Intermediate results that more than one later step reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared checkpoint folder and read back.

    Cuts the lineage, so that later steps neither repeat the work nor lose it with an
    executor. The known size of the files also lets Spark decide on broadcasts.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df``, a table of a few numbers a row, marked for a broadcast if it has at most
    ``max_rows`` rows. Spark joins a larger one by a shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df
