"""The tier builds: integrated (silver), naive gold and governed gold.

* Silver unions the three harmonised feeds and looks securities up in the
  partial stub master. It keeps the known defects on purpose -- unmastered
  rows, NULL gain/loss, lots mixed with positions -- because the tiers are
  compared against each other.
* Naive gold trusts fund-accounting rows only and does no roll-up.
* Governed gold takes one authoritative source (a parameter, by default the
  custodian), re-resolves its raw keys against the full masters and fills
  gain/loss.

All builds are joins to dimensions plus projections; the only aggregations are
de-duplications of copies (map-side combined) and the lot roll-up.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.functions.keys import surrogate_key
from positra.operators.harmonize import HarmonizeSpec, harmonize
from positra.operators.identity import resolve_key, resolve_typed, unpivot_keys

CUSTODIAN_HARMONIZE = HarmonizeSpec(
    source_system="TOPAZ",
    record_prefix="POS-",
    record_column=None,
    account_ref="ACCT_NUM",
    security_ref="SEC_CUSIP",
    security_ref_type="CUSIP",
    position_date="AS_OF_DT",
    quantity="UNITS",
    price="MKT_PRC",
    market_value="MKT_VAL",
    cost_basis="COST_BASIS",
    unrealized_gl="UNRLZD_GL",
    currency="CCY",
    loaded_at="2025-01-02 06:00:00",
)

OMS_HARMONIZE = HarmonizeSpec(
    source_system="EMERALD",
    record_prefix=None,
    record_column="LOT_ID",
    account_ref="PORTFOLIO_ID",
    security_ref="SECURITY_TICKER",
    security_ref_type="TICKER",
    position_date="POSITION_DATE",
    quantity="QUANTITY",
    price="UNIT_PRICE",
    market_value="MARKET_VALUE",
    cost_basis="LOT_COST_BASIS",
    unrealized_gl="UNREALIZED_PNL",
    currency="CCY",
    loaded_at="2025-01-02 08:00:00",
)

FUND_HARMONIZE = HarmonizeSpec(
    source_system="RUBY",
    record_prefix="NAV-",
    record_column=None,
    account_ref="FUND_CODE",
    security_ref="ISIN_IDENTIFIER",
    security_ref_type="ISIN",
    position_date="NAV_DATE",
    quantity="SHARES_HELD",
    price="NAV_PER_SHARE",
    market_value="TOTAL_NAV_VALUE",
    cost_basis="BOOK_COST",
    unrealized_gl=None,
    currency="CURRENCY_CODE",
    loaded_at="2025-01-02 10:00:00",
)

SILVER_COLUMNS = (
    "record_id",
    "source_system",
    "account_ref",
    "security_ref",
    "security_ref_type",
    "security_master_id",
    "position_date",
    "quantity",
    "price",
    "market_value",
    "cost_basis",
    "unrealized_gl",
    "asset_class",
    "currency",
    "etl_loaded_at",
)

# Key type -> stub master column, for the typed security lookup.
STUB_KEYS = {"CUSIP": "cusip", "TICKER": "ticker", "ISIN": "isin"}


def stub_lookup(stub: DataFrame) -> DataFrame:
    """The stub master as (key_type, key_value, security_master_id, asset_class)."""
    return unpivot_keys(stub, "security_master_id", STUB_KEYS, keep=("asset_class",))


def harmonized_feeds(custodian: DataFrame, oms: DataFrame, fund: DataFrame) -> DataFrame:
    """The three typed raw loads in one layout, before any lookup. The governed facts start
    here: they resolve keys against the full masters and use nothing from the stub."""
    return reduce(
        DataFrame.unionByName,
        [
            harmonize(custodian, CUSTODIAN_HARMONIZE),
            harmonize(oms, OMS_HARMONIZE),
            harmonize(fund, FUND_HARMONIZE),
        ],
    )


def silver_positions(custodian: DataFrame, oms: DataFrame, fund: DataFrame, stub: DataFrame) -> DataFrame:
    """The 15-column integrated table from the three typed raw loads.

    Each stub row whose key of the row's type equals its security_ref exactly
    yields one output row; a miss yields one row with NULL id and class.
    Repeated feed rows are kept.
    """
    resolved = resolve_typed(
        harmonized_feeds(custodian, oms, fund),
        stub_lookup(stub),
        "security_ref_type",
        "security_ref",
        {"security_master_id": "security_master_id", "asset_class": "asset_class"},
        how="left",
    )
    return resolved.select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- dimensions

DIM_ACCOUNT_COLUMNS = (
    "account_id",
    "account_name",
    "account_type",
    "base_currency",
    "custodian_account_num",
    "portfolio_code",
    "fund_code",
    "is_active",
)

DIM_SECURITY_COLUMNS = (
    "security_id",
    "security_name",
    "cusip",
    "isin",
    "ticker",
    "asset_class",
    "security_type",
    "currency",
)


def dim_account(account_master: DataFrame) -> DataFrame:
    """Account dimension of both gold tiers: the published columns, inactive accounts
    included, values unchanged."""
    return account_master.select(*DIM_ACCOUNT_COLUMNS)


def dim_security(security_master: DataFrame) -> DataFrame:
    """Security dimension of both gold tiers: every master row and column unchanged."""
    return security_master.select(*DIM_SECURITY_COLUMNS)


# ---------------------------------------------------------------- governed gold


@dataclass(frozen=True)
class Authority:
    """Which source a governed fact trusts, and which master columns hold its keys."""

    source_system: str
    account_key: str
    security_key: str


CUSTODIAN_AUTHORITY = Authority("TOPAZ", "custodian_account_num", "cusip")
OMS_AUTHORITY = Authority("EMERALD", "portfolio_code", "ticker")
FUND_AUTHORITY = Authority("RUBY", "fund_code", "isin")


def resolve_source(
    silver: DataFrame, account_master: DataFrame, security_master: DataFrame, authority: Authority
) -> DataFrame:
    """Silver rows of the authoritative source with canonical account_id and security_id,
    resolved from the raw keys against the full masters by exact text. Unknown keys drop."""
    rows = silver.filter(F.col("source_system") == authority.source_system)
    rows = resolve_key(rows, account_master, "account_ref", authority.account_key, {"account_id": "account_id"})
    return resolve_key(rows, security_master, "security_ref", authority.security_key, {"security_id": "security_id"})


GOLD_POSITION_COLUMNS = (
    "position_id",
    "account_id",
    "security_id",
    "position_date",
    "quantity",
    "market_price",
    "market_value",
    "cost_basis",
    "unrealized_gain_loss",
    "currency",
)


def gold_positions(
    silver: DataFrame,
    account_master: DataFrame,
    security_master: DataFrame,
    authority: Authority = CUSTODIAN_AUTHORITY,
) -> DataFrame:
    """Governed position fact: one row per (account_id, security_id, position_date) of the
    authoritative source. Gain/loss is the reported figure, or value minus cost when it is
    NULL; position_id is the MD5 of account, security and ISO date. Holdings the source
    does not report are absent -- there is no fallback to another source."""
    rows = resolve_source(silver, account_master, security_master, authority)
    gl = F.coalesce(F.col("unrealized_gl"), F.col("market_value") - F.col("cost_basis")).cast("decimal(18,2)")
    fact = rows.select(
        "account_id",
        "security_id",
        "position_date",
        "quantity",
        F.col("price").alias("market_price"),
        "market_value",
        "cost_basis",
        gl.alias("unrealized_gain_loss"),
        "currency",
    ).distinct()
    position_id = surrogate_key(F.col("account_id"), F.col("security_id"), F.date_format("position_date", "yyyy-MM-dd"))
    return fact.select(position_id.alias("position_id"), *GOLD_POSITION_COLUMNS[1:])


def gold_positions_fund(silver: DataFrame, account_master: DataFrame, security_master: DataFrame) -> DataFrame:
    """Alternative governed fact trusting fund accounting; gain/loss = value - cost."""
    rows = resolve_source(silver, account_master, security_master, FUND_AUTHORITY)
    return rows.select(
        "account_id",
        "security_id",
        "position_date",
        "quantity",
        F.col("price").alias("market_price"),
        "market_value",
        "cost_basis",
        (F.col("market_value") - F.col("cost_basis")).cast("decimal(18,2)").alias("unrealized_gain_loss"),
        "currency",
        F.lit("RUBY").alias("source_system"),
    ).distinct()


def gold_trade_lots(silver: DataFrame, account_master: DataFrame, security_master: DataFrame) -> DataFrame:
    """Governed lot fact from order-system rows, kept apart from positions. A ticker
    shared by two securities gives two rows. acquisition_date carries the snapshot date
    and acquisition_price the snapshot price, as the order system reports them."""
    rows = resolve_source(silver, account_master, security_master, OMS_AUTHORITY)
    return rows.select(
        F.col("record_id").alias("lot_id"),
        "account_id",
        "security_id",
        F.col("position_date").alias("acquisition_date"),
        F.col("price").alias("acquisition_price"),
        F.col("quantity").alias("remaining_quantity"),
        "cost_basis",
        "currency",
        F.lit("EMERALD").alias("source_system"),
    ).distinct()


def feed_lot_rollup(trade_lots: DataFrame) -> DataFrame:
    """Lots rolled up to position grain per (account, security, date, currency): summed
    quantity, value (each lot valued at its own price) and cost, the highest lot price,
    and the lot count. Value need not equal quantity x price."""
    lot_value = F.round(F.col("remaining_quantity") * F.col("acquisition_price"), 2)
    return trade_lots.groupBy(
        "account_id", "security_id", F.col("acquisition_date").alias("position_date"), "currency"
    ).agg(
        F.sum("remaining_quantity").cast("decimal(18,4)").alias("quantity"),
        F.max("acquisition_price").alias("market_price"),
        F.sum(lot_value).cast("decimal(18,2)").alias("market_value"),
        F.sum("cost_basis").cast("decimal(18,2)").alias("cost_basis"),
        F.count(F.lit(1)).alias("lot_count"),
    )


# ---------------------------------------------------------------- naive gold

NAIVE_POSITION_COLUMNS = (
    "account_id",
    "security_master_id",
    "position_date",
    "asset_class",
    "currency",
    "avg_price",
    "total_quantity",
    "total_market_value",
    "total_unrealized_gl",
    "total_cost_basis",
    "source_row_count",
)


def naive_gold_positions(silver: DataFrame, account_master: DataFrame, security_master: DataFrame) -> DataFrame:
    """Naive position fact: fund-accounting rows only, inner to accounts on fund_code,
    left to the full security master on ISIN. No roll-up, no de-duplication, gain/loss
    left NULL -- the tier's defects are kept on purpose."""
    rows = silver.filter(F.col("source_system") == FUND_AUTHORITY.source_system).drop(
        "security_master_id", "asset_class"
    )
    rows = resolve_key(rows, account_master, "account_ref", "fund_code", {"account_id": "account_id"})
    rows = resolve_key(
        rows,
        security_master,
        "security_ref",
        "isin",
        {"security_id": "security_master_id", "asset_class": "master_asset_class"},
        how="left",
    )
    return rows.select(
        "account_id",
        "security_master_id",
        "position_date",
        F.col("master_asset_class").alias("asset_class"),
        "currency",
        F.col("price").alias("avg_price"),
        F.col("quantity").alias("total_quantity"),
        F.col("market_value").alias("total_market_value"),
        F.lit(None).cast("decimal(18,2)").alias("total_unrealized_gl"),
        F.col("cost_basis").alias("total_cost_basis"),
        F.lit(1).cast("int").alias("source_row_count"),
    )
