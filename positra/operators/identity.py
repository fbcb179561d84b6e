"""Identifier resolution: crosswalks from source keys to canonical ids.

A master with one column per source key is unpivoted to ``(key_type,
key_value) -> id`` so that a typed lookup is a single equi-join on two columns.
Written as an ``OR`` of three key matches, the same lookup plans as a nested
loop join; the unpivoted form plans as a hash join (broadcast when the master is
small, sort-merge with AQE skew splitting when it is not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_keys(master: DataFrame, id_column: str, keys: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per master row and non-NULL key: key_type, key_value, the id and ``keep``
    columns. ``keys`` maps key_type -> master column. A value shared by two ids gives two rows."""
    entries = F.array(
        *[F.struct(F.lit(k).alias("key_type"), F.col(c).alias("key_value")) for k, c in keys.items()]
    )
    return (
        master.select(F.explode(entries).alias("k"), F.col(id_column), *[F.col(c) for c in keep])
        .select("k.key_type", "k.key_value", id_column, *keep)
        .filter(F.col("key_value").isNotNull())
    )


def resolve_typed(
    rows: DataFrame,
    lookup: DataFrame,
    type_column: str,
    value_column: str,
    take: dict[str, str],
    how: str = "left",
) -> DataFrame:
    """Join each row to every lookup entry of its own key type with an equal key value.
    ``take`` maps lookup column -> output name. A left join keeps misses with NULLs;
    duplicate lookup entries multiply rows, as a lookup on a non-unique key does."""
    right = lookup.select(
        F.col("key_type").alias("_kt"),
        F.col("key_value").alias("_kv"),
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    cond = (F.col(type_column) == F.col("_kt")) & (F.col(value_column) == F.col("_kv"))
    return rows.join(right, cond, how).drop("_kt", "_kv")


def resolve_key(
    rows: DataFrame,
    master: DataFrame,
    row_key: str,
    master_key: str,
    take: dict[str, str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join rows to a master on one exact text key, adding the ``take`` columns
    (master column -> output name). Inner drops unknown keys; left keeps them."""
    right = master.select(F.col(master_key).alias("_mk"), *[F.col(s).alias(d) for s, d in take.items()])
    return rows.join(right, F.col(row_key) == F.col("_mk"), how).drop("_mk")
