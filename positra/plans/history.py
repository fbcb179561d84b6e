"""Holdings over time: how each governed position moved between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGE_STATUSES = ("opened", "changed", "unchanged")


def position_changes(positions: DataFrame) -> DataFrame:
    """One row per holding (account, security) and snapshot date with the holding's
    quantity and value, the same figures at its previous snapshot, the changes, and a
    status: ``opened`` (no earlier snapshot holds it), ``changed`` or ``unchanged``
    (quantity and value both equal to the previous snapshot's).

    A source may report one holding more than once on a date; such rows are summed, as
    the position reports sum them, and ``report_rows`` says how many there were.

    The roll-up combines map-side before its shuffle, and the window is partitioned by
    account and security, so each group holds one holding's snapshots only: an account
    with a third of all positions still spreads over as many groups as it has
    securities."""
    snapshots = positions.groupBy("account_id", "security_id", "position_date").agg(
        F.sum("quantity").cast("decimal(28,4)").alias("quantity"),
        F.sum("market_value").cast("decimal(28,2)").alias("market_value"),
        F.count(F.lit(1)).alias("report_rows"),
    )
    history = Window.partitionBy("account_id", "security_id").orderBy("position_date")
    rows = snapshots.select(
        "*",
        F.lag("position_date").over(history).alias("previous_date"),
        F.lag("quantity").over(history).alias("previous_quantity"),
        F.lag("market_value").over(history).alias("previous_market_value"),
    )
    status = (
        F.when(F.col("previous_date").isNull(), F.lit("opened"))
        .when(
            (F.col("quantity") == F.col("previous_quantity"))
            & (F.col("market_value") == F.col("previous_market_value")),
            F.lit("unchanged"),
        )
        .otherwise(F.lit("changed"))
    )
    return rows.select(
        "account_id",
        "security_id",
        "position_date",
        "previous_date",
        "report_rows",
        "quantity",
        "previous_quantity",
        (F.col("quantity") - F.col("previous_quantity")).cast("decimal(29,4)").alias("quantity_change"),
        "market_value",
        "previous_market_value",
        (F.col("market_value") - F.col("previous_market_value")).cast("decimal(29,2)").alias("value_change"),
        status.alias("status"),
    )
