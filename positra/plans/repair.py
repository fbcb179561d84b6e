"""Recovery of delivered holdings that were rejected, or not recognised, only for the format of a cell.

Each kind of cell has one rule (``REPAIRS``). A repaired row has to pass the same strict load
rules as any other, and its keys have to be known to the masters. Rows that were usable as they came are left alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.operators.harmonize import HarmonizeSpec
from positra.operators.identity import resolve_key
from positra.plans import tiers
from positra.sources import feeds

# What is mended in a cell, by the kind of its column, after outer spaces are gone.
REPAIRS = {
    "text": "translate({c}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')",
    "decimal": "replace({c}, ',', '')",
    "date": r"regexp_replace({c}, '^([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})\\z', '$1-$2-$3')",
}
FEED_KEYS = {
    "custodian": (tiers.CUSTODIAN_HARMONIZE, tiers.CUSTODIAN_AUTHORITY),
    "oms": (tiers.OMS_HARMONIZE, tiers.OMS_AUTHORITY),
    "fund": (tiers.FUND_HARMONIZE, tiers.FUND_AUTHORITY),
}


def repaired_cell(cell: str, kind: str) -> str:
    """SQL for the mended text of a cell; missing values stay as they are."""
    mended = REPAIRS[kind].format(c=f"trim(BOTH ' ' FROM {cell})")
    return f"CASE WHEN {cell} NOT IN ({feeds.NULL_TOKEN_SQL}) THEN {mended} ELSE {cell} END"


def mended_rows(raw: DataFrame, spec: feeds.FeedSpec, accounts: DataFrame, securities: DataFrame, roles: HarmonizeSpec) -> DataFrame:
    """Rows of ``raw`` that a repair changes, with the changed cells, unless they were usable before: valid, with an account key in
    ``accounts`` and a security key in ``securities`` (one column ``key`` each)."""
    names = raw.columns[: len(spec.columns)]
    mended = raw.selectExpr(
        f"{feeds.valid_row_sql(raw, spec)} AS _valid",
        *[f"`{n}` AS _was_{i}" for i, n in enumerate(names)],
        *[f"{repaired_cell(f'`{n}`', c.kind)} AS `{n}`" for n, c in zip(names, spec.columns)],
        *feeds.LINEAGE_COLUMNS,
    )
    # Most rows are as they should be, and end here.
    changed = mended.filter(" OR ".join(f"_was_{i} <> `{n}`" for i, n in enumerate(names)))
    for role, keys in ((roles.account_ref, accounts), (roles.security_ref, securities)):
        known = keys.select(F.col("key").alias("_key"), F.lit(True).alias("_known")).distinct()
        changed = changed.join(known, F.col(f"_was_{spec.names.index(role)}") == F.col("_key"), "left")
        changed = changed.withColumn("_valid", F.col("_valid") & F.col("_known").isNotNull()).drop("_key", "_known")
    return changed.filter("NOT _valid").select(*[F.col(f"`{n}`") for n in names], *feeds.LINEAGE_COLUMNS)


def repaired_holdings(raw: DataFrame, spec: feeds.FeedSpec, account_master: DataFrame, security_master: DataFrame) -> DataFrame:
    """The holdings of one feed that a repair makes usable, with canonical ids; one row for each delivered row and master match."""
    roles, authority = FEED_KEYS[spec.feed]
    accounts = account_master.select(F.col(authority.account_key).alias("key"))
    securities = security_master.select(F.col(authority.security_key).alias("key"))
    rows = feeds.valid_rows(mended_rows(raw, spec, accounts, securities, roles), spec)
    rows = resolve_key(rows, account_master, roles.account_ref, authority.account_key, {"account_id": "account_id"})
    rows = resolve_key(rows, security_master, roles.security_ref, authority.security_key, {"security_id": "security_id"})
    figures = ("position_date", "quantity", "price", "market_value", "cost_basis")
    return rows.select(
        F.lit(spec.feed).alias("feed"), "source_file", "account_id", "security_id", *[F.col(getattr(roles, f)).alias(f) for f in figures]
    )


def feed_repair(raws: dict[str, DataFrame], account_master: DataFrame, security_master: DataFrame) -> DataFrame:
    found = [repaired_holdings(raws[s.feed], s, account_master, security_master) for s in feeds.FEEDS]
    return reduce(DataFrame.unionByName, found)
