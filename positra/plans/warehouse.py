"""Every tier of one data set as lazily built DataFrames.

``Warehouse`` wires the source tables to the tier builds once, so that reports,
checks and scoring all read the same logical plans. Nothing is computed until
an action runs; each property only builds a plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from positra.plans import tiers, truth
from positra.sources import feeds
from positra.sources.tables import TableSet


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, authority: tiers.Authority = tiers.CUSTODIAN_AUTHORITY):
        self.spark = spark
        self.tables = TableSet(spark, root)
        self.authority = authority

    def raw(self, spec: feeds.FeedSpec) -> DataFrame:
        return self.tables.read(spec.table)

    # bronze: typed raw loads of valid rows
    @cached_property
    def custodian_load(self) -> DataFrame:
        return feeds.valid_rows(self.raw(feeds.CUSTODIAN), feeds.CUSTODIAN)

    @cached_property
    def oms_load(self) -> DataFrame:
        return feeds.valid_rows(self.raw(feeds.OMS), feeds.OMS)

    @cached_property
    def fund_load(self) -> DataFrame:
        return feeds.valid_rows(self.raw(feeds.FUND), feeds.FUND)

    def load(self, spec: feeds.FeedSpec) -> DataFrame:
        return {"custodian": self.custodian_load, "oms": self.oms_load, "fund": self.fund_load}[spec.feed]

    # masters
    @cached_property
    def account_master(self) -> DataFrame:
        return self.tables.read("account_master")

    @cached_property
    def security_master(self) -> DataFrame:
        return self.tables.read("security_master")

    @cached_property
    def security_stub(self) -> DataFrame:
        return self.tables.read("security_stub")

    @cached_property
    def harmonized(self) -> DataFrame:
        return tiers.harmonized_feeds(self.custodian_load, self.oms_load, self.fund_load)

    # silver
    @cached_property
    def silver(self) -> DataFrame:
        return tiers.silver_positions(self.custodian_load, self.oms_load, self.fund_load, self.security_stub)

    # gold
    @cached_property
    def dim_account(self) -> DataFrame:
        return tiers.dim_account(self.account_master)

    @cached_property
    def dim_security(self) -> DataFrame:
        return tiers.dim_security(self.security_master)

    @cached_property
    def gold_positions(self) -> DataFrame:
        return tiers.gold_positions(self.harmonized, self.account_master, self.security_master, self.authority)

    @cached_property
    def gold_trade_lots(self) -> DataFrame:
        return tiers.gold_trade_lots(self.harmonized, self.account_master, self.security_master)

    @cached_property
    def gold_positions_fund(self) -> DataFrame:
        return tiers.gold_positions_fund(self.harmonized, self.account_master, self.security_master)

    @cached_property
    def feed_lot_rollup(self) -> DataFrame:
        return tiers.feed_lot_rollup(self.gold_trade_lots)

    @cached_property
    def naive_gold_positions(self) -> DataFrame:
        return tiers.naive_gold_positions(self.silver, self.account_master, self.security_master)

    # truth
    @cached_property
    def canonical_positions(self) -> DataFrame:
        return truth.canonical_positions(self.tables.read("book_lots"), self.tables.read("security_prices"))

    @cached_property
    def questions(self) -> DataFrame:
        return self.tables.read("questions")

    @cached_property
    def ground_truth(self) -> DataFrame:
        return truth.ground_truth_answers(self.canonical_positions, self.security_master, self.questions)
