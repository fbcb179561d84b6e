"""The row before each row of the same key, for keys of any size.

A window over a key sorts all its rows in one task. Here the rows are first cut into ranges of key and
order, so a key with many rows fills several of them. The row before comes from the same range, or else is
the last one of the key's range before, of which there are only as many as ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from positra.session import checkpoint_root


def with_previous(rows: DataFrame, keys: list[str], order: str, columns: dict[str, str], partitions: int | None = None) -> DataFrame:
    """``rows`` with the values that ``columns`` (source column to new name) have in the key's row before, by ``order``; NULL for the
    first one. Keys may not be NULL, and rows of a key may not share their place in the order."""
    checkpoint_root(rows.sparkSession)
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges depend on a sample, so they are settled once for both uses below.
    ranges = rows.repartitionByRange(n, *keys, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    values = F.struct(*[F.col(c).alias(new) for c, new in columns.items()])
    inside = ranges.withColumn("_inside", F.lag(values).over(Window.partitionBy(*keys, "_range").orderBy(order)))
    last = ranges.groupBy(*keys, "_range").agg(F.max_by(values, F.col(order)).alias("_last"))
    before = last.select(*keys, "_range", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_range")).alias("_before"))
    found = inside.join(before, [*keys, "_range"]).withColumn("_found", F.coalesce("_inside", "_before"))
    return found.select(*rows.columns, *[F.col("_found")[new].alias(new) for new in columns.values()])
