"""Reconciliations of the feeds against the books of record.

* ``lot_reconciliation`` sets each order-system lot beside the book lot of the same
  id on every snapshot date, to find lots the order system mis-reports or misses.
* ``price_reconciliation`` sets each source's prices for a security and snapshot
  beside that date's close, in basis points, to size each feed's price noise.

Both are joins and grouped aggregates. Prices are aggregated per source, security
and date before they meet the closes, so a security holding a third of all rows
costs one map-side combined group, and the deviation statistics are exact because
the mean and the extremes of ``price - close`` follow from those of ``price``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.operators.harmonize import harmonize
from positra.operators.identity import resolve_typed, unpivot_keys
from positra.plans.tiers import CUSTODIAN_HARMONIZE, FUND_HARMONIZE, OMS_HARMONIZE

# Key type -> full security master column, for resolving any feed's security key.
MASTER_KEYS = {"CUSIP": "cusip", "TICKER": "ticker", "ISIN": "isin"}

LOT_STATUSES = ("matched", "mismatch", "not_in_book", "not_reported")


def _closes(security_prices: DataFrame) -> DataFrame:
    """One close per (security, date); equal rows of a (security, date) are copies."""
    return security_prices.select("security_id", "price_date", "close_price").dropDuplicates(
        ["security_id", "price_date"]
    )


def lot_reconciliation(
    oms_load: DataFrame,
    book_lots: DataFrame,
    account_master: DataFrame,
    security_master: DataFrame,
    security_prices: DataFrame,
) -> DataFrame:
    """One row per (lot_id, position_date) reported by the order system or held in the
    books on a date the order system delivered.

    A book lot counts as held on a delivered date when it was acquired on or before
    that date and its security has a close then (the rule of the canonical
    positions). The order system's portfolio code and ticker are compared with the
    book lot's account and security as the masters key them, so a ticker shared by
    two securities never multiplies a lot. Repeated order-system rows collapse;
    differing rows of one lot and date stay apart and are each reconciled.

    status: ``matched`` (keys, quantity and cost agree), ``mismatch``,
    ``not_in_book`` (no book lot of that id is held on that date) or ``not_reported``
    (a held book lot the order system left out of that date's delivery)."""
    oms = (
        harmonize(oms_load, OMS_HARMONIZE)
        .select(
            F.col("record_id").alias("lot_id"),
            "position_date",
            F.col("account_ref").alias("oms_portfolio_code"),
            F.col("security_ref").alias("oms_ticker"),
            F.col("quantity").alias("oms_quantity"),
            F.col("cost_basis").alias("oms_cost_basis"),
        )
        .distinct()
    )
    delivered = oms.select("position_date").distinct()
    closes = _closes(security_prices)
    lots = book_lots.select(
        "lot_id",
        "account_id",
        "security_id",
        "acquisition_date",
        F.col("remaining_quantity").alias("book_quantity"),
        F.col("cost_basis").alias("book_cost_basis"),
    )
    held = (
        lots.join(
            closes,
            (lots["security_id"] == closes["security_id"]) & (lots["acquisition_date"] <= closes["price_date"]),
        )
        .drop(closes["security_id"])
        .join(delivered, F.col("price_date") == delivered["position_date"], "left_semi")
        .withColumnRenamed("price_date", "position_date")
    )
    book = (
        held.join(
            account_master.select("account_id", F.col("portfolio_code").alias("book_portfolio_code")),
            "account_id",
            "left",
        )
        .join(security_master.select("security_id", F.col("ticker").alias("book_ticker")), "security_id", "left")
        .select(
            "lot_id",
            "position_date",
            F.col("account_id").alias("book_account_id"),
            F.col("security_id").alias("book_security_id"),
            "book_portfolio_code",
            "book_ticker",
            "book_quantity",
            "book_cost_basis",
        )
    )
    both = oms.withColumn("_in_oms", F.lit(True)).join(
        book.withColumn("_in_book", F.lit(True)), ["lot_id", "position_date"], "full_outer"
    )
    quantity_gap = (F.col("oms_quantity") - F.col("book_quantity")).cast("decimal(19,4)")
    cost_gap = (F.col("oms_cost_basis") - F.col("book_cost_basis")).cast("decimal(19,2)")
    agrees = (
        F.col("oms_portfolio_code").eqNullSafe(F.col("book_portfolio_code"))
        & F.col("oms_ticker").eqNullSafe(F.col("book_ticker"))
        & F.col("oms_quantity").eqNullSafe(F.col("book_quantity"))
        & F.col("oms_cost_basis").eqNullSafe(F.col("book_cost_basis"))
    )
    status = (
        F.when(F.col("_in_book").isNull(), F.lit("not_in_book"))
        .when(F.col("_in_oms").isNull(), F.lit("not_reported"))
        .when(agrees, F.lit("matched"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "lot_id",
        "position_date",
        "book_account_id",
        "book_security_id",
        "oms_portfolio_code",
        "book_portfolio_code",
        "oms_ticker",
        "book_ticker",
        "oms_quantity",
        "book_quantity",
        quantity_gap.alias("quantity_gap"),
        "oms_cost_basis",
        "book_cost_basis",
        cost_gap.alias("cost_gap"),
        status.alias("status"),
    )


def price_reconciliation(
    custodian_load: DataFrame,
    oms_load: DataFrame,
    fund_load: DataFrame,
    security_master: DataFrame,
    security_prices: DataFrame,
) -> DataFrame:
    """One row per (source_system, security_id, price_date) for every feed row with a
    price whose security key the full master knows: the row count, the mean, lowest and
    highest reported price, the close (NULL when there is none that day), and the mean
    and largest absolute gap to the close in basis points.

    Each feed's key is looked up by its own type (custodian CUSIP, order-system ticker,
    fund ISIN); a key two securities share is compared with each of their closes.
    Repeated feed rows count as delivered.

    Rows are first combined per raw key and date (count, sum, min, max, map-side),
    so the key lookup joins one row per (source, key, date) whatever the feed size,
    and a hot security never crowds one join partition."""
    rows = reduce(
        DataFrame.unionByName,
        [
            harmonize(custodian_load, CUSTODIAN_HARMONIZE),
            harmonize(oms_load, OMS_HARMONIZE),
            harmonize(fund_load, FUND_HARMONIZE),
        ],
    ).select("source_system", "security_ref_type", "security_ref", "position_date", "price")
    per_key = (
        rows.filter(F.col("price").isNotNull())
        .groupBy("source_system", "security_ref_type", "security_ref", "position_date")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("price").alias("_sum"),
            F.min("price").alias("_min"),
            F.max("price").alias("_max"),
        )
    )
    lookup = unpivot_keys(security_master, "security_id", MASTER_KEYS)
    resolved = resolve_typed(
        per_key, lookup, "security_ref_type", "security_ref", {"security_id": "security_id"}, how="inner"
    )
    per = (
        resolved.groupBy("source_system", "security_id", F.col("position_date").alias("price_date"))
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
            F.sum("_sum").alias("_total"),
            F.min("_min").alias("min_price"),
            F.max("_max").alias("max_price"),
        )
        # The sum at decimal(28,4), as an average of decimal(18,4) keeps it, leaves the
        # division 14 decimal places; at decimal(38,4) Spark would keep only 6.
        .withColumn("_avg", F.col("_total").cast("decimal(28,4)") / F.col("rows"))
    )
    joined = per.join(_closes(security_prices), ["security_id", "price_date"], "left")
    close = F.col("close_price").cast("double")

    def bps(price):
        return F.try_divide((price.cast("double") - close) * F.lit(10000.0), close)

    return joined.select(
        "source_system",
        "security_id",
        "price_date",
        "rows",
        F.col("_avg").cast("decimal(18,4)").alias("avg_price"),
        "min_price",
        "max_price",
        "close_price",
        F.round(bps(F.col("_avg")), 4).alias("avg_gap_bps"),
        F.round(F.greatest(F.abs(bps(F.col("min_price"))), F.abs(bps(F.col("max_price")))), 4).alias(
            "max_abs_gap_bps"
        ),
    )
