"""Gap-free 1-based row numbers in key order, without a single-partition window.

A global ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned on the sort key and sorted within
each partition; a row's number is its position inside its partition plus the
number of rows in all earlier partitions. Only the per-partition counts -- one
row per partition -- are combined globally, and they are broadcast back.

Rows that share their key are told apart by a hash of the row, so a key with many
rows is cut into several partitions, and a rerun numbers them alike.

The numbered rows are checkpointed to the session's checkpoint folder before
the offsets are taken, so the per-partition counts and the positions come from
one materialisation of the range partitioning, and lineage is cut for reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from positra.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the in-partition row index in its low 33 bits


def _placed(df: DataFrame, order: list[Column], partitions: int) -> DataFrame:
    """``df`` in ``order`` over ``partitions`` ranges, with the place of each row as ``_mid``."""
    # Maps have no hash; rows that differ in nothing else stay together.
    row_hash = F.xxhash64(*[F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind])
    ranges = df.withColumn("_tie", row_hash).repartitionByRange(partitions, *order, "_tie")
    return ranges.sortWithinPartitions(*order, "_tie").drop("_tie").withColumn("_mid", F.monotonically_increasing_id())


def sequence_numbers(df: DataFrame, order: list[str | Column], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """``df`` plus a column ``name``: the 1-based rank of each row in ``order`` (ascending).
    Ranks are unique and gap-free, also for rows that tie."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = _placed(df, [F.col(c) if isinstance(c, str) else c for c in order], n).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    index = F.col("_mid") - F.shiftleft(part, _ROW_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a cumulative sum over it is tiny whatever the data size.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + index + F.lit(1)).drop("_mid", "_part", "_offset")
