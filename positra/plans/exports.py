"""Rendering canonical data in each source system's feed form, and published extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from positra.functions.keys import padded_id, trailing_number
from positra.functions.money import market_value, reprice
from positra.operators.sequence import sequence_numbers

# Default ids left out of the stub master: those whose number mod 20 is one of these.
STUB_LEFT_OUT_REMAINDERS = (3, 11, 18)
# Price noise bands, in basis points: order-system lots +-30, fund positions +-50.
OMS_NOISE_BP = 30
FUND_NOISE_BP = 50


def _with_keys(positions: DataFrame, account_master: DataFrame, security_master: DataFrame) -> DataFrame:
    acc = account_master.select("account_id", "custodian_account_num", "portfolio_code", "fund_code")
    sec = security_master.select("security_id", "cusip", "isin", "ticker", F.col("currency").alias("sec_currency"))
    return positions.join(acc, "account_id").join(sec, "security_id")


def noise_bp(key: Column, band: int) -> Column:
    """A deterministic noise in basis points in [-band, band], from a hash of ``key``."""
    return (F.pmod(F.xxhash64(key), F.lit(2 * band + 1)) - F.lit(band)).cast("decimal(4,0)")


def reprice_bp(price: Column, bp: Column) -> Column:
    """price x (1 + bp / 10000), rounded to 4 places."""
    return reprice(price, bp * F.lit(0.0001).cast("decimal(5,4)"))


def export_custodian_feed(positions: DataFrame, account_master: DataFrame, security_master: DataFrame) -> DataFrame:
    """Canonical positions with custodian keys and column names; currency from the master."""
    rows = _with_keys(positions, account_master, security_master)
    return rows.select(
        F.col("custodian_account_num").alias("ACCT_NUM"),
        F.col("cusip").alias("SEC_CUSIP"),
        F.col("position_date").alias("AS_OF_DT"),
        F.col("quantity").alias("UNITS"),
        F.col("market_price").alias("MKT_PRC"),
        F.col("market_value").alias("MKT_VAL"),
        F.col("cost_basis").alias("COST_BASIS"),
        F.col("unrealized_gain_loss").alias("UNRLZD_GL"),
        F.col("sec_currency").alias("CCY"),
    )


def export_fund_feed(positions: DataFrame, account_master: DataFrame, security_master: DataFrame) -> DataFrame:
    """Canonical positions in fund-accounting form, each repriced with its own noise
    within +-0.5% of the close, without gain/loss."""
    rows = _with_keys(positions, account_master, security_master)
    price = reprice_bp(F.col("market_price"), noise_bp(F.concat_ws("|", "account_id", "security_id"), FUND_NOISE_BP))
    return rows.select(
        F.col("fund_code"),
        F.col("isin").alias("isin_identifier"),
        F.col("position_date").alias("nav_date"),
        F.col("quantity").alias("shares_held"),
        price.alias("nav_per_share"),
        market_value(F.col("quantity"), price).alias("total_nav_value"),
        F.col("cost_basis").alias("book_cost"),
        F.col("sec_currency").alias("currency_code"),
    )


def export_oms_feed(
    book_lots: DataFrame, positions: DataFrame, account_master: DataFrame, security_master: DataFrame
) -> DataFrame:
    """Book lots in order-system form, one row per lot and snapshot it counts towards,
    priced at its position's close with per-lot noise within +-0.3%. Lots with no
    position on a snapshot are dropped (an inner two-key join to the positions)."""
    lots = book_lots.select("lot_id", "account_id", "security_id", "acquisition_date", "remaining_quantity", "cost_basis")
    prices = positions.select("account_id", "security_id", "position_date", "market_price")
    priced = lots.join(prices, ["account_id", "security_id"]).filter(F.col("acquisition_date") <= F.col("position_date"))
    rows = _with_keys(priced, account_master, security_master)
    price = reprice_bp(F.col("market_price"), noise_bp(F.concat_ws("|", "lot_id", F.col("position_date").cast("string")), OMS_NOISE_BP))
    value = market_value(F.col("remaining_quantity"), price)
    return rows.select(
        F.col("lot_id").alias("lotId"),
        F.col("portfolio_code").alias("portfolioId"),
        F.col("ticker").alias("securityTicker"),
        F.col("position_date").alias("positionDate"),
        F.col("remaining_quantity").alias("quantity"),
        price.alias("unitPrice"),
        value.alias("marketValue"),
        F.col("cost_basis").alias("lotCostBasis"),
        (value - F.col("cost_basis")).cast("decimal(18,2)").alias("unrealizedPnL"),
        F.col("sec_currency").alias("ccy"),
    )


def sequence_position_ids(positions: DataFrame, prefix: str = "POS-", width: int = 7) -> DataFrame:
    """Gap-free sequential ids in (position_date, account_id, security_id) order."""
    keys = positions.select("account_id", "security_id", "position_date")
    numbered = sequence_numbers(keys, ["position_date", "account_id", "security_id"], "_rank")
    return numbered.select("account_id", "security_id", "position_date", padded_id(prefix, F.col("_rank"), width).alias("seq_id"))


def stub_master_build(security_master: DataFrame, left_out: DataFrame | list[str] | None = None) -> DataFrame:
    """The partial master in the stub's five-column form, without the ``left_out`` ids
    (a list, a DataFrame with a security_id column, or by default every id whose number
    mod 20 is 3, 11 or 18)."""
    if left_out is None:
        listed = F.pmod(trailing_number(F.col("security_id")), F.lit(20)).isin(*STUB_LEFT_OUT_REMAINDERS)
        kept = security_master.filter(~F.coalesce(listed, F.lit(False)))
    elif isinstance(left_out, DataFrame):
        kept = security_master.join(left_out.select("security_id"), "security_id", "left_anti")
    else:
        kept = security_master.filter(~F.col("security_id").isin(*left_out))
    return kept.select("cusip", "isin", "ticker", F.col("security_id").alias("security_master_id"), "asset_class")
