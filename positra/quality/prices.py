"""Closes that are missing or haven't moved, and their completion into one price per security and snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def closes_with_previous(closes: DataFrame, securities: DataFrame) -> DataFrame:
    """Every security of either table on every snapshot date: its close, the one before with its date, and ``status``: 'missing',
    'unchanged' or NULL. There is one date for each snapshot, so the dates are few."""
    dates = [r[0] for r in closes.select("price_date").distinct().orderBy("price_date").collect() if r[0]]
    if not dates:
        dates_column = F.array().cast("array<date>")
    else:
        dates_column = F.array(*[F.lit(d) for d in dates])
    ids = closes.select("security_id").unionByName(securities.select("security_id")).distinct()
    known = closes.groupBy("security_id", "price_date").agg(F.max("close_price").alias("close_price"))
    every = ids.withColumn("price_date", F.explode(dates_column)).join(known, ["security_id", "price_date"], "left")
    earlier = Window.partitionBy("security_id").orderBy("price_date").rowsBetween(Window.unboundedPreceding, -1)
    dated = F.when(F.col("close_price").isNotNull(), F.col("price_date"))
    every = every.withColumns(
        {
            "previous_close": F.last("close_price", ignorenulls=True).over(earlier),
            "previous_date": F.last(dated, ignorenulls=True).over(earlier),
        }
    )
    status = F.when(F.col("close_price").isNull(), "missing").when(F.col("close_price") == F.col("previous_close"), "unchanged")
    return every.withColumn("status", status)


def stale_prices(closes: DataFrame, securities: DataFrame) -> DataFrame:
    """One row for each security and snapshot date whose close is missing or equals the one before."""
    return closes_with_previous(closes, securities).filter("status IS NOT NULL").select(
        "security_id", "price_date", "status", "close_price", "previous_close", "previous_date"
    )


def custodian_prices(custodian_load: DataFrame, securities: DataFrame) -> DataFrame:
    """The custodian's price per security and date: the one on most rows, then the highest."""
    counted = custodian_load.groupBy("SEC_CUSIP", "AS_OF_DT", "MKT_PRC").agg(F.count("*").alias("n"))
    usual = counted.groupBy("SEC_CUSIP", "AS_OF_DT").agg(F.max_by("MKT_PRC", F.struct("n", "MKT_PRC")).alias("custodian_price"))
    cusips = securities.select("security_id", F.col("cusip").alias("SEC_CUSIP"))
    return usual.join(cusips, "SEC_CUSIP").select("security_id", F.col("AS_OF_DT").alias("price_date"), "custodian_price")


def complete_closes(closes: DataFrame, securities: DataFrame, custodian_load: DataFrame) -> DataFrame:
    """One price per security and snapshot date, and its ``origin``. A stale close gives way to the custodian's price. Without one, an unchanged
    close stands, and a missing one is carried over from the snapshot before. Later prices never fill earlier dates."""
    every = closes_with_previous(closes, securities)
    every = every.join(custodian_prices(custodian_load, securities), ["security_id", "price_date"], "left")
    replaced = F.col("status").isNotNull() & F.col("custodian_price").isNotNull()
    priced = every.withColumn("price", F.when(replaced, F.col("custodian_price")).otherwise(F.col("close_price")))
    so_far = Window.partitionBy("security_id").orderBy("price_date")
    carried = F.last("price", ignorenulls=True).over(so_far)
    origin = F.when(replaced, "custodian").when(F.col("price").isNotNull(), "vendor").when(F.col("filled").isNotNull(), "carried").otherwise("none")
    return priced.withColumn("filled", carried).select(
        "security_id", "price_date", F.col("filled").cast("decimal(18,4)").alias("close_price"), origin.alias("origin")
    )
