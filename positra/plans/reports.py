"""Saved report queries over the governed star schema and the integrated table.

Each is a join of the position fact to the dimensions it needs, a filter and a
grouped sum. Filters are applied to the fact before the joins (Catalyst pushes
them to the scan either way). Grand totals for shares add up the grouped rows, one
for each asset class, so the fact is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCOUNT = "ACC-0000007"
DEFAULT_DATE = "2024-12-31"
DEFAULT_SLEEVE = "Fixed Income"
DEFAULT_LOSS_THRESHOLD = -10000


def star(fact: DataFrame, dim_account: DataFrame, dim_security: DataFrame) -> DataFrame:
    """The position fact with its account and security attributes (inner, one match each)."""
    accounts = dim_account.select("account_id", "account_name")
    securities = dim_security.select("security_id", "security_name", "ticker", "asset_class")
    return fact.join(accounts, "account_id").join(securities, "security_id")


def on_date(df: DataFrame, position_date: str | None, column: str = "position_date") -> DataFrame:
    return df if position_date is None else df.filter(F.col(column) == F.lit(position_date).cast("date"))


def account_market_value(
    gold: DataFrame,
    dim_account: DataFrame,
    dim_security: DataFrame,
    account_id: str = DEFAULT_ACCOUNT,
    position_date: str | None = None,
) -> DataFrame:
    """Id, name and total market value of one account; NULL value when it holds nothing,
    no row when the account is unknown."""
    fact = on_date(gold.filter(F.col("account_id") == account_id), position_date)
    held = fact.join(dim_security.select("security_id"), "security_id").groupBy("account_id").agg(
        F.sum("market_value").alias("market_value")
    )
    account = dim_account.filter(F.col("account_id") == account_id).select("account_id", "account_name")
    return account.join(held, "account_id", "left").select("account_id", "account_name", "market_value")


def quantity_by_security(
    gold: DataFrame, dim_account: DataFrame, dim_security: DataFrame, position_date: str | None = DEFAULT_DATE
) -> DataFrame:
    """Total quantity per security held that day, largest first."""
    rows = star(on_date(gold, position_date), dim_account, dim_security)
    return (
        rows.groupBy("security_id", "security_name", "ticker")
        .agg(F.sum("quantity").alias("quantity"))
        .orderBy(F.col("quantity").desc(), F.col("security_id").asc())
    )


def loss_positions(
    gold: DataFrame,
    dim_account: DataFrame,
    dim_security: DataFrame,
    threshold: float = DEFAULT_LOSS_THRESHOLD,
    position_date: str | None = None,
) -> DataFrame:
    """Positions whose gain/loss is strictly below ``threshold``, worst first."""
    fact = on_date(gold, position_date).filter(F.col("unrealized_gain_loss") < F.lit(threshold))
    rows = star(fact, dim_account, dim_security)
    return rows.select(
        "account_id",
        "account_name",
        "security_name",
        "asset_class",
        "position_date",
        "market_value",
        "cost_basis",
        "unrealized_gain_loss",
    ).orderBy(
        F.col("unrealized_gain_loss").asc(),
        F.col("account_id").asc(),
        F.col("security_name").asc(),
        F.col("position_date").asc(),
    )


def total_of_groups(value: Column) -> Column:
    """The sum of ``value`` over all rows, for grouped rows that are few, such as one per asset class."""
    return F.sum(value).over(Window.partitionBy()).cast("decimal(28,2)")


def asset_allocation(
    gold: DataFrame, dim_account: DataFrame, dim_security: DataFrame, position_date: str | None = DEFAULT_DATE
) -> DataFrame:
    """Value, total assets and share (a fraction) per asset class, largest first."""
    rows = star(on_date(gold, position_date), dim_account, dim_security)
    grouped = rows.groupBy("asset_class").agg(F.sum("market_value").alias("market_value"))
    return (
        grouped.withColumn("total_aum", total_of_groups(F.col("market_value")))
        .withColumn("share", F.try_divide(F.col("market_value").cast("double"), F.col("total_aum").cast("double")))
        .select("asset_class", "market_value", "total_aum", "share")
        .orderBy(F.col("market_value").desc_nulls_last(), F.col("asset_class").asc_nulls_last())
    )


def sleeve_cost_basis(
    gold: DataFrame,
    dim_account: DataFrame,
    dim_security: DataFrame,
    asset_class: str = DEFAULT_SLEEVE,
    position_date: str | None = DEFAULT_DATE,
) -> DataFrame:
    """Total cost basis of one asset-class sleeve; NULL when it holds nothing."""
    rows = star(on_date(gold, position_date), dim_account, dim_security).filter(F.col("asset_class") == asset_class)
    return rows.agg(F.sum("cost_basis").alias("total_cost_basis"))


def sleeve_pct_of_aum(
    gold: DataFrame,
    dim_account: DataFrame,
    dim_security: DataFrame,
    asset_class: str = DEFAULT_SLEEVE,
    position_date: str | None = DEFAULT_DATE,
) -> DataFrame:
    """One sleeve's value as a percent (0-100) of all assets that day."""
    rows = star(on_date(gold, position_date), dim_account, dim_security)
    sleeve = F.sum(F.when(F.col("asset_class") == asset_class, F.col("market_value")).otherwise(F.lit(0)))
    totals = rows.agg(sleeve.alias("sleeve"), F.sum("market_value").alias("total"))
    pct = F.try_divide(F.col("sleeve").cast("double"), F.col("total").cast("double")) * F.lit(100.0)
    return totals.select(F.when(F.col("total") != 0, pct).alias("pct"))


def positions_on_date(
    gold: DataFrame, dim_account: DataFrame, dim_security: DataFrame, position_date: str = DEFAULT_DATE
) -> DataFrame:
    """Every holding on one date, by account and then by descending value."""
    rows = star(on_date(gold, position_date), dim_account, dim_security)
    return rows.select(
        "account_id",
        "account_name",
        "security_id",
        "security_name",
        "quantity",
        "market_value",
        "unrealized_gain_loss",
    ).orderBy(F.col("account_id").asc(), F.col("market_value").desc(), F.col("security_id").asc())


def missing_gain_loss(silver: DataFrame) -> DataFrame:
    """A label and, as text, the count of fund-accounting rows with NULL gain/loss."""
    missing = (F.col("source_system") == "RUBY") & F.col("unrealized_gl").isNull()
    return silver.agg(F.count_if(missing).alias("n")).select(
        F.lit("Ruby positions with NULL unrealized G/L").alias("label"), F.col("n").cast("string").alias("count")
    )


def classified_share(silver: DataFrame, position_date: str = DEFAULT_DATE) -> DataFrame:
    """Per asset class: value, share of all rows (unclassified included) and share of
    classified rows only, showing how unclassified holdings dilute the allocation."""
    rows = on_date(silver, position_date)
    grouped = rows.groupBy("asset_class").agg(F.sum("market_value").alias("market_value"))
    total_all = total_of_groups(F.col("market_value"))
    total_classified = total_of_groups(F.when(F.col("asset_class").isNotNull(), F.col("market_value")))
    return (
        grouped.select(
            "asset_class",
            "market_value",
            F.try_divide(F.col("market_value").cast("double"), total_all.cast("double")).alias("share_all"),
            F.try_divide(F.col("market_value").cast("double"), total_classified.cast("double")).alias(
                "share_classified"
            ),
        )
        .filter(F.col("asset_class").isNotNull())
        .orderBy(F.col("market_value").desc(), F.col("asset_class"))
    )
