"""The declared semantic models of the positions warehouse, one per tier.

Field names are the published names; synonyms include the source systems'
own column names, so a user can ask for 'MKT_VAL' or 'market value' and get
the governed column. Prices default to an average, everything else to a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from positra.metrics.model import Field, LogicalTable, Metric, NamedFilter, Relationship, SemanticModel, State
from positra.sources import feeds


def dim(name, expr=None, synonyms=()):
    return Field(name, expr or name, "dimension", synonyms=tuple(synonyms))


def time(name, expr=None, synonyms=()):
    return Field(name, expr or name, "time", synonyms=tuple(synonyms))


def fact(name, expr=None, default_agg="sum", synonyms=()):
    return Field(name, expr or name, "fact", default_agg, tuple(synonyms))


ACCOUNTS = LogicalTable(
    "accounts",
    fields=(
        dim("account_id", synonyms=("account", "account number")),
        dim("account_name", synonyms=("account name",)),
        dim("account_type"),
        dim("base_currency"),
        dim("custodian_account_num", synonyms=("ACCT_NUM",)),
        dim("portfolio_code", synonyms=("PORTFOLIO_ID",)),
        dim("fund_code", synonyms=("FUND_CODE",)),
        dim("is_active"),
    ),
    filters=(NamedFilter("focus_account", "account_id = 'ACC-0000007'"),),
    primary_key=("account_id",),
)

SECURITIES = LogicalTable(
    "securities",
    fields=(
        dim("security_id", synonyms=("security",)),
        dim("security_name", synonyms=("security name",)),
        dim("cusip", synonyms=("SEC_CUSIP",)),
        dim("isin", synonyms=("ISIN_IDENTIFIER",)),
        dim("ticker", synonyms=("SECURITY_TICKER", "symbol")),
        dim("asset_class", synonyms=("asset class", "sleeve")),
        dim("security_type"),
        dim("currency", "currency", synonyms=("security currency",)),
    ),
    filters=(NamedFilter("fixed_income", "asset_class = 'Fixed Income'"),),
    primary_key=("security_id",),
)

VALUE = {"value": State("SUM(market_value)")}
POSITION_METRICS = (
    Metric("market_value_sum", "SUM(market_value)", synonyms=("total market value",)),
    Metric("total_cost_basis", "SUM(cost_basis)"),
    Metric("total_quantity", "SUM(quantity)"),
    Metric("total_aum", "{value}", grand_total=True, synonyms=("aum",), states=VALUE),
    Metric("portfolio_allocation_percentage", "{value}", share_of_total=True, synonyms=("allocation",), states=VALUE),
    Metric("total_portfolio_value", "SUM(market_value)"),
    Metric("position_count", "COUNT(*)"),
)

GOLD_POSITIONS = LogicalTable(
    "positions",
    fields=(
        dim("position_id"),
        dim("account_id"),
        dim("security_id"),
        time("position_date", synonyms=("as of date", "AS_OF_DT", "date")),
        fact("quantity", synonyms=("UNITS", "units", "shares")),
        fact("market_price", default_agg="avg", synonyms=("MKT_PRC", "price")),
        fact("market_value", synonyms=("MKT_VAL", "value")),
        fact("cost_basis", synonyms=("COST_BASIS", "cost")),
        fact("unrealized_gain_loss", synonyms=("UNRLZD_GL", "gain loss", "pnl")),
        dim("position_currency", "currency"),
    ),
    metrics=POSITION_METRICS,
    filters=(NamedFilter("large_losses", "unrealized_gain_loss < -10000"),),
    primary_key=("position_id",),
    grain="position",
)

GOLD_LOTS = LogicalTable(
    "trade_lots",
    fields=(
        dim("lot_id"),
        dim("account_id"),
        dim("security_id"),
        time("acquisition_date"),
        fact("acquisition_price", default_agg="avg"),
        fact("remaining_quantity"),
        fact("lot_cost_basis", "cost_basis"),
        dim("lot_currency", "currency"),
        dim("source_system"),
    ),
    metrics=(
        Metric("lot_count", "COUNT(*)"),
        Metric("total_remaining_quantity", "SUM(remaining_quantity)"),
        Metric("total_lot_cost", "SUM(cost_basis)"),
    ),
    primary_key=("lot_id", "security_id", "acquisition_date"),
    grain="lot",
)

GOLD = SemanticModel(
    "gold",
    (GOLD_POSITIONS, GOLD_LOTS, ACCOUNTS, SECURITIES),
    (
        Relationship("positions", "accounts", (("account_id", "account_id"),)),
        Relationship("positions", "securities", (("security_id", "security_id"),)),
        Relationship("trade_lots", "accounts", (("account_id", "account_id"),)),
        Relationship("trade_lots", "securities", (("security_id", "security_id"),)),
    ),
)

NAIVE_POSITIONS = LogicalTable(
    "positions",
    fields=(
        dim("account_id"),
        dim("security_master_id", synonyms=("security_id",)),
        time("position_date", synonyms=("NAV_DATE", "date")),
        dim("asset_class", synonyms=("asset class",)),
        dim("position_currency", "currency"),
        fact("avg_price", default_agg="avg", synonyms=("price",)),
        fact("quantity", "total_quantity", synonyms=("SHARES_HELD", "units")),
        fact("market_value", "total_market_value", synonyms=("TOTAL_NAV_VALUE", "value")),
        fact("unrealized_gain_loss", "total_unrealized_gl", synonyms=("gain loss",)),
        fact("cost_basis", "total_cost_basis", synonyms=("BOOK_COST", "cost")),
        fact("source_row_count"),
    ),
    metrics=(
        Metric("market_value_sum", "SUM(total_market_value)"),
        Metric("total_cost_basis", "SUM(total_cost_basis)"),
        Metric("total_quantity", "SUM(total_quantity)"),
        Metric("position_count", "COUNT(*)"),
    ),
    filters=(NamedFilter("fixed_income", "asset_class = 'Fixed Income'"),),
    grain="position",
)

NAIVE = SemanticModel(
    "gold_naive",
    (NAIVE_POSITIONS, ACCOUNTS, SECURITIES),
    (
        Relationship("positions", "accounts", (("account_id", "account_id"),)),
        Relationship("positions", "securities", (("security_master_id", "security_id"),)),
    ),
)

SILVER_POSITIONS = LogicalTable(
    "positions",
    fields=(
        dim("record_id"),
        dim("source_system", synonyms=("source",)),
        dim("account_ref", synonyms=("account_id", "account")),
        dim("security_ref", synonyms=("security",)),
        dim("security_ref_type"),
        dim("security_master_id", synonyms=("security_id",)),
        time("position_date", synonyms=("date",)),
        fact("quantity", synonyms=("units",)),
        fact("price", default_agg="avg"),
        fact("market_value", synonyms=("value",)),
        fact("cost_basis", synonyms=("cost",)),
        fact("unrealized_gl", synonyms=("unrealized_gain_loss", "gain loss")),
        dim("asset_class", synonyms=("asset class",)),
        dim("currency"),
    ),
    metrics=(
        Metric("market_value_sum", "SUM(market_value)"),
        Metric("total_cost_basis", "SUM(cost_basis)"),
        Metric("total_quantity", "SUM(quantity)"),
        Metric("row_count", "COUNT(*)"),
    ),
    filters=(
        NamedFilter("ruby_rows", "source_system = 'RUBY'"),
        NamedFilter("fixed_income", "asset_class = 'Fixed Income'"),
    ),
    grain="mixed",
)

SILVER = SemanticModel("silver", (SILVER_POSITIONS,))


# Per-unit price columns of the raw feeds; they average by default.
FEED_PRICE_COLUMNS = ("MKT_PRC", "UNIT_PRICE", "NAV_PER_SHARE")


def bronze_model(spec: feeds.FeedSpec) -> SemanticModel:
    """One raw feed as a model of its own; no relationships exist in bronze."""
    fields = []
    for c in spec.columns:
        if c.kind == "decimal":
            fields.append(fact(c.name, default_agg="avg" if c.name in FEED_PRICE_COLUMNS else "sum"))
        elif c.kind == "date":
            fields.append(time(c.name))
        else:
            fields.append(dim(c.name))
    table = LogicalTable(spec.feed, fields=tuple(fields), metrics=(Metric("row_count", "COUNT(*)"),), grain="raw")
    return SemanticModel(f"bronze_{spec.feed}", (table,))


def gold_frames(positions: DataFrame, trade_lots: DataFrame, dim_account: DataFrame, dim_security: DataFrame) -> dict:
    return {"positions": positions, "trade_lots": trade_lots, "accounts": dim_account, "securities": dim_security}


def naive_frames(positions: DataFrame, dim_account: DataFrame, dim_security: DataFrame) -> dict:
    return {"positions": positions, "accounts": dim_account, "securities": dim_security}
