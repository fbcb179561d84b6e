"""Pools of accounts that stand in for each other's obligations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from positra.operators.pools import pools
from positra.plans.truth import SNAPSHOT


def collateral_pools(account_links: DataFrame, account_master: DataFrame, positions: DataFrame, position_date: str = SNAPSHOT) -> DataFrame:
    """Every linked account with its pool, its own value on ``position_date``, and the value of the pool's derivatives and cash accounts."""
    members = pools(account_links, "account_id", "linked_account_id").withColumnRenamed("id", "account_id")
    day = positions.filter(F.col("position_date") == F.lit(position_date).cast("date"))
    values = day.groupBy("account_id").agg(F.sum("market_value").cast("decimal(28,2)").alias("market_value"))
    zero = F.lit(0).cast("decimal(28,2)")
    members = members.join(values, "account_id", "left").join(account_master.select("account_id", "strategy_type"), "account_id", "left")
    members = members.withColumn("market_value", F.coalesce("market_value", zero))

    def total(strategy: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("strategy_type") == strategy, F.col("market_value"))), zero).cast("decimal(28,2)")

    sums = members.groupBy("pool_id").agg(
        F.count("*").alias("pool_accounts"), total("Derivatives").alias("derivatives_value"), total("Cash").alias("cash_value")
    )
    coverage = F.try_divide(F.col("cash_value").cast("double"), F.col("derivatives_value").cast("double"))
    return members.join(sums, "pool_id").select(
        "account_id", "pool_id", "pool_accounts", "market_value", "derivatives_value", "cash_value", coverage.alias("coverage")
    )
