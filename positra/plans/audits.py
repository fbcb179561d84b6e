"""Audit and reconciliation reports across sources and tiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.functions.isin import derive_isin
from positra.operators.identity import unpivot_keys

DEFAULT_DATE = "2024-12-31"


def source_reconciliation(custodian: DataFrame, oms_rollup: DataFrame, fund: DataFrame) -> DataFrame:
    """Per (account, date) present in any source: each source's total value and the gaps
    to the custodian. One union and one grouped aggregate -- no outer joins."""
    tagged = reduce(
        DataFrame.unionByName,
        [
            df.select("account_id", "position_date", "market_value", F.lit(tag).alias("_src"))
            for tag, df in (("custodian", custodian), ("oms", oms_rollup), ("fund", fund))
        ],
    )
    per = tagged.groupBy("account_id", "position_date").agg(
        *[F.sum(F.when(F.col("_src") == t, F.col("market_value"))).alias(f"{t}_value") for t in ("custodian", "oms", "fund")]
    )
    return per.select(
        "account_id",
        "position_date",
        "custodian_value",
        "oms_value",
        "fund_value",
        (F.col("oms_value") - F.col("custodian_value")).cast("decimal(28,2)").alias("oms_gap"),
        (F.col("fund_value") - F.col("custodian_value")).cast("decimal(28,2)").alias("fund_gap"),
    )


def grain_audit(silver: DataFrame) -> DataFrame:
    """Per source and date: rows against distinct accounts and holdings. Counted in three
    partially aggregated levels instead of two distinct counts over the raw rows."""
    holdings = silver.groupBy("source_system", "position_date", "account_ref", "security_ref").agg(
        F.count(F.lit(1)).alias("n")
    )
    accounts = holdings.groupBy("source_system", "position_date", "account_ref").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("h")
    )
    per = accounts.groupBy("source_system", "position_date").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_accounts"),
        F.sum("h").cast("long").alias("distinct_holdings"),
    )
    return per.select(
        "source_system",
        "position_date",
        "rows",
        "distinct_accounts",
        "distinct_holdings",
        F.try_divide(F.col("rows").cast("double"), F.col("distinct_holdings").cast("double")).alias("rows_per_holding"),
    )


def household_rollup(
    gold: DataFrame,
    account_master: DataFrame,
    client_master: DataFrame,
    account_links: DataFrame,
    position_date: str = DEFAULT_DATE,
) -> DataFrame:
    """Value and position counts rolled up client -> account, with per-client subtotals and
    a grand total; links counts the link rows of the accounts in each group. Positions are
    pre-aggregated per account before the rollup, so the rollup input is one row per account."""
    per_account = (
        gold.filter(F.col("position_date") == F.lit(position_date).cast("date"))
        .groupBy("account_id")
        .agg(F.sum("market_value").alias("market_value"), F.count(F.lit(1)).alias("positions"))
    )
    links = account_links.groupBy("account_id").agg(F.count(F.lit(1)).alias("links"))
    owners = account_master.select("account_id", "client_id")
    rows = per_account.join(owners, "account_id", "left").join(links, "account_id", "left")
    rolled = rows.rollup("client_id", "account_id").agg(
        F.sum("market_value").cast("decimal(28,2)").alias("market_value"),
        F.sum("positions").cast("long").alias("positions"),
        F.coalesce(F.sum("links"), F.lit(0)).cast("long").alias("links"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "account").when(F.col("_g") == 1, "client").otherwise("total")
    names = client_master.select("client_id", "client_name").dropDuplicates(["client_id"])
    return rolled.join(names, "client_id", "left").select(
        level.alias("level"), "client_id", "client_name", "account_id", "market_value", "positions", "links"
    )


def row_count_audit(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """One labelled row count per (tier, table name, DataFrame)."""
    return reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("tier"), F.lit(n).alias("table_name"), "row_count") for t, n, df in tables],
    )


# ------------------------------------------------------------------ crosswalks

ACCOUNT_KEYS = {"CUSTODIAN": "custodian_account_num", "OMS": "portfolio_code", "FUND": "fund_code"}
SECURITY_KEYS = {"CUSIP": "cusip", "TICKER": "ticker", "ISIN": "isin"}


def identifier_crosswalk(account_master: DataFrame, security_master: DataFrame) -> DataFrame:
    """(entity, key_type, key_value) -> canonical_id for every non-NULL source key."""
    acc = unpivot_keys(account_master, "account_id", ACCOUNT_KEYS).select(
        F.lit("account").alias("entity"), "key_type", "key_value", F.col("account_id").alias("canonical_id")
    )
    sec = unpivot_keys(security_master, "security_id", SECURITY_KEYS).select(
        F.lit("security").alias("entity"), "key_type", "key_value", F.col("security_id").alias("canonical_id")
    )
    return acc.unionByName(sec)


def reverse_crosswalk(pairs: DataFrame, account_master: DataFrame, security_master: DataFrame) -> DataFrame:
    """Each distinct (account_id, security_id) pair with every source system's keys;
    NULL where an id is unknown."""
    distinct_pairs = pairs.select("account_id", "security_id").distinct()
    acc = account_master.select("account_id", "custodian_account_num", "portfolio_code", "fund_code")
    sec = security_master.select("security_id", "cusip", "ticker", "isin")
    return distinct_pairs.join(acc, "account_id", "left").join(sec, "security_id", "left").select(
        "account_id", "security_id", "custodian_account_num", "portfolio_code", "fund_code", "cusip", "ticker", "isin"
    )


def isin_check_audit(security_master: DataFrame) -> DataFrame:
    """Securities whose ISIN differs from the one derived from their CUSIP (or whose CUSIP
    is NULL)."""
    derived = derive_isin(F.col("cusip"))
    return security_master.select("security_id", "cusip", "isin", derived.alias("derived_isin")).filter(
        F.col("cusip").isNull() | ~F.col("isin").eqNullSafe(F.col("derived_isin"))
    )


def key_set_compare(a: DataFrame, a_column: str, b: DataFrame, b_column: str) -> DataFrame:
    """Each distinct value of set A or B with its side: 'a_only', 'b_only' or 'both'.
    A tagged union and one grouped aggregate, rather than a full outer join."""
    tagged = a.select(F.col(a_column).alias("key_value"), F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(F.col(b_column).alias("key_value"), F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    per = tagged.filter(F.col("key_value").isNotNull()).groupBy("key_value").agg(
        F.max("_a").alias("in_a"), F.max("_b").alias("in_b")
    )
    side = F.when((F.col("in_a") == 1) & (F.col("in_b") == 1), "both").when(F.col("in_a") == 1, "a_only").otherwise("b_only")
    return per.select("key_value", side.alias("side"))
