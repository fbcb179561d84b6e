"""Declared data-quality checks.

Every check returns rows of ``(check_id, table_name, observed, expected,
passed)``. Checks that count or add up rows of one table only declare what they measure
(``Declared``); ``measured`` answers any number of them in one scan. The others are an
anti join or a grouping of their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from positra.sources import feeds

CHECK_COLUMNS = ("check_id", "table_name", "observed", "expected", "passed")

# Accepted values of the coded master columns (exact, case-sensitive).
ASSET_CLASSES = ("Equity", "Fixed Income", "Alternatives", "Cash", "Real Estate", "Commodities")
ACCOUNT_TYPES = ("Individual", "Institutional", "Trust", "Endowment", "Fund")
STRATEGY_TYPES = ("Equities", "Fixed Income", "Derivatives", "Cash")
CLIENT_TYPES = ("Individual", "Family Office", "Institutional", "Endowment")

SOURCES = ("TOPAZ", "EMERALD", "RUBY")
# Record id prefix each source's integrated rows must carry.
RECORD_PREFIXES = {"TOPAZ": "POS-", "EMERALD": "LT", "RUBY": "NAV-"}


def check_row(check_id: Column | str, table: str, observed: Column, expected: Column | float, passed: Column | None = None) -> list[Column]:
    obs = observed.cast("double")
    exp = (expected if isinstance(expected, Column) else F.lit(expected)).cast("double")
    ok = passed if passed is not None else obs == exp
    cid = check_id if isinstance(check_id, Column) else F.lit(check_id)
    return [cid.alias("check_id"), F.lit(table).alias("table_name"), obs.alias("observed"), exp.alias("expected"), ok.alias("passed")]


def union_checks(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


@dataclass(frozen=True)
class Declared:
    """A check that aggregates over one table can answer: their names and expressions, and its row made from them."""

    measures: dict[str, Column]
    row: list[Column]


def counted(check_id: str, table: str, rows: Column, expected: Column | float = 0) -> Declared:
    """The number of ``rows`` (a condition) beside the expected one."""
    return Declared({check_id: F.count_if(rows)}, check_row(check_id, table, F.col(f"`{check_id}`"), expected))


def measured(df: DataFrame, checks: list[Declared]) -> DataFrame:
    """One row for each of ``checks``, all from one aggregate over ``df``."""
    agg = df.agg(*[m.alias(name) for c in checks for name, m in c.measures.items()])
    each = agg.select(F.inline(F.array(*[F.struct(*c.row) for c in checks])))
    return each.select(*CHECK_COLUMNS)


# ------------------------------------------------------------------ columns


def not_null(table: str, columns: list[str]) -> list[Declared]:
    return [counted(f"not_null:{table}.{c}", table, F.col(c).isNull()) for c in columns]


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    return measured(df, not_null(table, columns))


def accepted_values(table: str, domains: dict[str, tuple[str, ...]]) -> list[Declared]:
    """Non-NULL values outside the accepted list, per column; NULL passes."""
    return [
        counted(f"accepted:{table}.{c}", table, F.col(c).isNotNull() & ~F.col(c).isin(*values)) for c, values in domains.items()
    ]


def check_accepted_values(df: DataFrame, table: str, domains: dict[str, tuple[str, ...]]) -> DataFrame:
    return measured(df, accepted_values(table, domains))


def check_exact_domain(df: DataFrame, table: str, column: str, values: tuple[str, ...]) -> DataFrame:
    """The distinct non-NULL values of ``column`` are exactly ``values``. Observed is the
    number of listed values that never occur plus the number of other values that do.
    Distinct values come from a grouped aggregate, combined map-side before the shuffle."""
    distinct = df.select(F.col(column).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    agg = distinct.agg(
        F.count_if(~F.col("_v").isin(*values)).alias("extra"),
        F.count_if(F.col("_v").isin(*values)).alias("known"),
    )
    missing = F.lit(len(set(values))) - F.col("known")
    return agg.select(*check_row(f"domain:{table}.{column}", table, F.col("extra") + missing, 0))


def conditional_null(table: str, condition: str, column: str) -> Declared:
    """Every row matching the SQL ``condition`` has a NULL ``column``; observed counts the
    matching rows that carry a value."""
    return counted(f"conditional_null:{table}.{column}", table, F.expr(condition) & F.col(column).isNotNull())


def check_conditional_null(df: DataFrame, table: str, condition: str, column: str) -> DataFrame:
    return measured(df, [conditional_null(table, condition, column)])


def row_count(table: str, expected: int) -> Declared:
    """The table holds exactly ``expected`` rows (for tables whose size is known in advance)."""
    return counted(f"row_count:{table}", table, F.lit(True), expected)


def check_row_count(df: DataFrame, table: str, expected: int) -> DataFrame:
    return measured(df, [row_count(table, expected)])


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL rows minus distinct non-NULL values; NULLs are ignored. Counted as a
    two-level aggregate so a hot value is combined map-side."""
    per_value = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    agg = per_value.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("values"))
    return agg.select(*check_row(f"unique:{table}.{column}", table, F.col("rows") - F.col("values"), 0))


def check_foreign_key(child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose key is NULL or absent from the parent (an anti join keeps NULL keys)."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    orphans = child.select(column).join(keys, F.col(column) == F.col("_pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("n")).select(*check_row(f"fk:{table}.{column}", table, F.col("n"), 0))


def check_key_subset(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str, check_id: str
) -> DataFrame:
    """Distinct non-NULL child keys that the parent does not know (exact text)."""
    keys = child.select(F.col(column).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    known = parent.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    unknown = keys.join(known, F.col("_k") == F.col("_pk"), "left_anti")
    return unknown.agg(F.count(F.lit(1)).alias("n")).select(*check_row(check_id, table, F.col("n"), 0))


# ------------------------------------------------------------------ feeds

FEED_KEY_CHECKS = (
    # (feed, feed key column, key kind, master, master column)
    (feeds.CUSTODIAN, "ACCT_NUM", "account", "account_master", "custodian_account_num"),
    (feeds.CUSTODIAN, "SEC_CUSIP", "security", "security_master", "cusip"),
    (feeds.OMS, "PORTFOLIO_ID", "account", "account_master", "portfolio_code"),
    (feeds.OMS, "SECURITY_TICKER", "security", "security_master", "ticker"),
    (feeds.FUND, "FUND_CODE", "account", "account_master", "fund_code"),
    (feeds.FUND, "ISIN_IDENTIFIER", "security", "security_master", "isin"),
)

# (quantity, price, value) columns of each feed, for the value formula check.
FEED_FORMULAS = {
    "custodian": ("UNITS", "MKT_PRC", "MKT_VAL"),
    "oms": ("QUANTITY", "UNIT_PRICE", "MARKET_VALUE"),
    "fund": ("SHARES_HELD", "NAV_PER_SHARE", "TOTAL_NAV_VALUE"),
}


def check_feed_keys(loads: dict[str, DataFrame], masters: dict[str, DataFrame]) -> DataFrame:
    return union_checks(
        [
            check_key_subset(loads[spec.feed], spec.table, col, masters[master], mcol, f"subset:{spec.feed}.{kind}")
            for spec, col, kind, master, mcol in FEED_KEY_CHECKS
        ]
    )


def check_row_formula(loads: dict[str, DataFrame], tolerance: float = 0.02) -> DataFrame:
    """Rows whose value differs from quantity x price by more than ``tolerance`` (inclusive)."""
    frames = []
    for spec in feeds.FEEDS:
        q, p, v = FEED_FORMULAS[spec.feed]
        off = F.abs(F.col(v) - F.col(q) * F.col(p)) > F.lit(tolerance)
        frames.append(
            loads[spec.feed]
            .agg(F.count_if(off).alias("n"))
            .select(*check_row(f"formula:{spec.feed}", spec.table, F.col("n"), 0))
        )
    return union_checks(frames)


# ------------------------------------------------------------------ silver


def id_prefix() -> list[Declared]:
    wrong = {s: (F.col("source_system") == s) & ~F.col("record_id").startswith(p) for s, p in RECORD_PREFIXES.items()}
    return [counted(f"prefix:{s}", "silver_positions", rows) for s, rows in wrong.items()]


def check_id_prefix(silver: DataFrame) -> DataFrame:
    return measured(silver, id_prefix())


NULL_RATE_COLUMNS = ("security_master_id", "asset_class", "unrealized_gl")
NULL_RATE_TOLERANCE = 0.05


def null_rate_target(source: str, column: str) -> float:
    if column == "unrealized_gl":
        return 1.0 if source == "RUBY" else 0.0
    return 0.15


def null_rates(tolerance: float = NULL_RATE_TOLERANCE) -> list[Declared]:
    """NULL share of key integrated columns per source against its target, within
    ``tolerance`` (inclusive). A source with no rows has share 0."""
    checks = []
    for s in SOURCES:
        for c in NULL_RATE_COLUMNS:
            name, target = f"null:{s}.{c}", null_rate_target(s, c)
            rate = F.coalesce(F.avg(F.when(F.col("source_system") == s, F.col(c).isNull().cast("double"))), F.lit(0.0))
            # A hair of slack so that a share exactly at the bound passes despite binary rounding.
            ok = F.abs(F.col(f"`{name}`") - F.lit(target)) <= F.lit(tolerance + 1e-12)
            checks.append(Declared({name: rate}, check_row(name, "silver_positions", F.col(f"`{name}`"), target, ok)))
    return checks


def check_null_rates(silver: DataFrame, tolerance: float = NULL_RATE_TOLERANCE) -> DataFrame:
    return measured(silver, null_rates(tolerance))


def null_parity() -> Declared:
    name = "parity:security_master_id=asset_class"
    measures = {f"{name}.{c}": F.count_if(F.col(c).isNull()) for c in ("security_master_id", "asset_class")}
    return Declared(measures, check_row(name, "silver_positions", *[F.col(f"`{m}`") for m in measures]))


def check_null_parity(silver: DataFrame) -> DataFrame:
    return measured(silver, [null_parity()])


def _fanout_counts(load: DataFrame, ref_column: str, ref_type: str, lookup: DataFrame) -> DataFrame:
    """Per source key: rows in the load x max(1, matching stub entries)."""
    per_key = load.groupBy(F.col(ref_column).alias("_ref")).agg(F.count(F.lit(1)).alias("rows"))
    matches = (
        lookup.filter(F.col("key_type") == ref_type)
        .groupBy(F.col("key_value").alias("_kv"))
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    joined = per_key.join(matches, F.col("_ref") == F.col("_kv"), "left")
    return joined.agg(
        F.coalesce(F.sum(F.col("rows") * F.greatest(F.lit(1), F.coalesce(F.col("matches"), F.lit(0)))), F.lit(0)).alias("n")
    )


FEED_REFS = {"TOPAZ": ("custodian", "SEC_CUSIP", "CUSIP"), "EMERALD": ("oms", "SECURITY_TICKER", "TICKER"), "RUBY": ("fund", "ISIN_IDENTIFIER", "ISIN")}


def expected_silver_rows(loads: dict[str, DataFrame], lookup: DataFrame) -> dict[str, DataFrame]:
    """Per source: one-row frame with the silver row count implied by the raw loads and the
    stub fan-out, computed independently of the silver build."""
    return {s: _fanout_counts(loads[f], col, t, lookup) for s, (f, col, t) in FEED_REFS.items()}


def group_counts(loads: dict[str, DataFrame], lookup: DataFrame) -> list[Declared]:
    """Rows per source against those that its load and the lookup's repeated keys imply."""
    expected = expected_silver_rows(loads, lookup)
    return [
        counted(f"group:{s}", "silver_positions", F.col("source_system") == s, expected[s].agg(F.sum("n")).scalar()) for s in SOURCES
    ]


def check_group_counts(silver: DataFrame, loads: dict[str, DataFrame], lookup: DataFrame) -> DataFrame:
    return measured(silver, group_counts(loads, lookup))


def silver_balance(loads: dict[str, DataFrame], lookup: DataFrame) -> Declared:
    """All integrated rows against those that the three loads imply."""
    expected = reduce(DataFrame.unionByName, expected_silver_rows(loads, lookup).values())
    return counted("balance:silver_vs_feeds", "silver_positions", F.lit(True), expected.agg(F.sum("n")).scalar())


def gold_balance(custodian_load: DataFrame, account_master: DataFrame, security_master: DataFrame) -> Declared:
    """Governed positions against the custodian's distinct holdings that both masters know."""
    holdings = custodian_load.select("ACCT_NUM", "SEC_CUSIP", "AS_OF_DT").distinct()
    accounts = account_master.select(F.col("custodian_account_num").alias("ACCT_NUM")).distinct()
    securities = security_master.select(F.col("cusip").alias("SEC_CUSIP")).distinct()
    resolvable = holdings.join(accounts, "ACCT_NUM", "left_semi").join(securities, "SEC_CUSIP", "left_semi")
    return counted("balance:gold_vs_custodian", "gold_positions", F.lit(True), resolvable.agg(F.count(F.lit(1))).scalar())


def check_count_balance(
    silver: DataFrame,
    gold: DataFrame,
    loads: dict[str, DataFrame],
    lookup: DataFrame,
    account_master: DataFrame,
    security_master: DataFrame,
) -> DataFrame:
    gold_check = gold_balance(loads["custodian"], account_master, security_master)
    return measured(silver, [silver_balance(loads, lookup)]).unionByName(measured(gold, [gold_check]))


# ------------------------------------------------------------------ coverage and roll-up


def check_parent_coverage(
    client_master: DataFrame,
    account_master: DataFrame,
    account_links: DataFrame,
    stub: DataFrame,
    silver: DataFrame,
) -> DataFrame:
    clients = client_master.select("client_id").join(account_master.select("client_id"), "client_id", "left_anti")
    stub_ids = stub.select("security_master_id").filter(F.col("security_master_id").isNotNull()).distinct()
    unused = stub_ids.join(silver.select("security_master_id").distinct(), "security_master_id", "left_anti")
    derivatives = account_master.filter(F.col("strategy_type") == "Derivatives").select("account_id")
    links = account_links.filter(F.col("link_type") == "otc_collateral").select("account_id")
    unlinked = derivatives.join(links, "account_id", "left_anti")

    def count(df, cid, table):
        return df.agg(F.count(F.lit(1)).alias("n")).select(*check_row(cid, table, F.col("n"), 0))

    return union_checks(
        [
            count(clients, "coverage:client_accounts", "client_master"),
            count(unused, "coverage:stub_used", "security_stub"),
            count(unlinked, "coverage:derivatives_links", "account_master"),
        ]
    )


def check_rollup(gold: DataFrame, trade_lots: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Per gold position: its quantity beside the sum of its lots on the same date; passes
    within ``tolerance`` (inclusive) or when it has no lots."""
    lots = trade_lots.groupBy(
        "account_id", "security_id", F.col("acquisition_date").alias("position_date")
    ).agg(F.sum("remaining_quantity").alias("lot_quantity"))
    joined = gold.select("account_id", "security_id", "position_date", F.col("quantity").alias("position_quantity")).join(
        lots, ["account_id", "security_id", "position_date"], "left"
    )
    ok = F.col("lot_quantity").isNull() | (F.abs(F.col("position_quantity") - F.col("lot_quantity")) <= F.lit(tolerance))
    return joined.select(
        "account_id", "security_id", "position_date", "position_quantity", "lot_quantity", ok.alias("passed")
    )


def load_profile(silver: DataFrame) -> DataFrame:
    """Four labelled counts of the integrated table, sorted by label."""
    agg = silver.agg(
        F.count_if(F.col("asset_class").isNull()).alias("null_asset_class"),
        F.count_if((F.col("source_system") == "RUBY") & F.col("unrealized_gl").isNull()).alias("ruby_null_gl"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("security_master_id").isNull()).alias("unmastered"),
    )
    return agg.unpivot([], agg.columns, "metric", "value").select("metric", F.col("value").cast("long")).orderBy("metric")
