"""Groups of ids that are tied together directly or through others, for any number of ties.

Each round ties every id to the smallest one in its neighbourhood, first the greater neighbours, then the
smaller ones. A chain of any shape so turns into a star around its smallest id, in a number of
rounds that grows with the logarithm of its length. Sums are taken before each shuffle, so an id
with very many ties is no burden for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.session import checkpoint_root


def _tied_to_least(ties: DataFrame) -> DataFrame:
    """``ties`` (a, b) with ``least``, the smallest of each ``a`` and all its ``b``."""
    least = ties.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return ties.join(least, "a")


def _greater_first(ties: DataFrame) -> DataFrame:
    both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _tied_to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_then(ties: DataFrame) -> DataFrame:
    down = _tied_to_least(ties.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    others = down.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(down.select("a", F.col("least").alias("b"))).distinct()


def pools(ties: DataFrame, one: str, other: str) -> DataFrame:
    """The pool of every id on either side of ``ties``: ``id`` and ``pool_id``, the smallest id of its pool. Ids may not be NULL."""
    checkpoint_root(ties.sparkSession)
    given = ties.select(F.col(one).alias("a"), F.col(other).alias("b"))
    ids = given.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    star, before = given.filter("a <> b").distinct().checkpoint(), None
    while True:
        # The sum of the hashes tells whether a round changed anything.
        now = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, star = now, _smaller_then(_greater_first(star)).checkpoint()
    return ids.join(star.select(F.col("a").alias("id"), F.col("b").alias("pool_id")), "id", "left").select("id", F.coalesce("pool_id", "id").alias("pool_id"))
