"""Canonical positions rendered as feeds and loaded back give the canonical positions again."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff_multisets
from positra.plans import exports, tiers
from positra.plans.warehouse import Warehouse
from positra.sources import feeds

def as_delivered(df):
    """Typed export columns as the text cells a feed would deliver, with lineage."""
    lineage = (F.lit("export/2024-12-31/x.csv").alias("source_file"), F.current_timestamp().alias("landed_at"))
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns], *lineage)


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, data_dir("sf0.001"))


def test_custodian_round_trip_reproduces_canonical_positions(spark, wh):
    canonical = wh.canonical_positions
    feed = as_delivered(exports.export_custodian_feed(canonical, wh.account_master, wh.security_master))
    custodian = feeds.valid_rows(feed, feeds.CUSTODIAN)
    assert custodian.count() == feed.count()
    empty_oms = feeds.valid_rows(as_delivered(exports.export_oms_feed(wh.tables.read("book_lots"), canonical, wh.account_master, wh.security_master)).limit(0), feeds.OMS)
    empty_fund = feeds.valid_rows(as_delivered(exports.export_fund_feed(canonical, wh.account_master, wh.security_master)).limit(0), feeds.FUND)
    silver = tiers.silver_positions(custodian, empty_oms, empty_fund, wh.security_stub)
    gold = tiers.gold_positions(silver, wh.account_master, wh.security_master).drop("position_id", "currency")
    assert diff_multisets(gold.collect(), canonical.collect()) == []


def test_fund_and_oms_round_trip_keep_quantities(spark, wh):
    canonical = wh.canonical_positions
    fund = feeds.valid_rows(as_delivered(exports.export_fund_feed(canonical, wh.account_master, wh.security_master)), feeds.FUND)
    oms = feeds.valid_rows(
        as_delivered(exports.export_oms_feed(wh.tables.read("book_lots"), canonical, wh.account_master, wh.security_master)),
        feeds.OMS,
    )
    empty_cust = feeds.valid_rows(as_delivered(exports.export_custodian_feed(canonical, wh.account_master, wh.security_master)).limit(0), feeds.CUSTODIAN)
    silver = tiers.silver_positions(empty_cust, oms, fund, wh.security_stub)
    by_fund = tiers.gold_positions_fund(silver, wh.account_master, wh.security_master).select("account_id", "security_id", "position_date", "quantity")
    assert diff_multisets(by_fund.collect(), canonical.select("account_id", "security_id", "position_date", "quantity").collect()) == []
    # every lot appears once per snapshot on or after its acquisition, priced within 0.3% of the close
    lots = tiers.gold_trade_lots(silver, wh.account_master, wh.security_master)
    priced = lots.join(canonical, (lots.account_id == canonical.account_id) & (lots.security_id == canonical.security_id) & (lots.acquisition_date == canonical.position_date))
    ratio = priced.select((F.col("acquisition_price") / F.col("market_price") - 1).alias("r"))
    assert ratio.agg(F.max(F.abs("r"))).first()[0] <= 0.0031
    rolled = lots.groupBy("account_id", "security_id", "acquisition_date").agg(F.sum("remaining_quantity").alias("q"))
    raw = wh.tables.read("book_lots").join(wh.tables.read("security_prices"), "security_id").filter(F.col("acquisition_date") <= F.col("price_date"))
    raw_q = raw.groupBy("account_id", "security_id", F.col("price_date").alias("acquisition_date")).agg(F.sum("remaining_quantity").alias("q"))
    assert diff_multisets(rolled.collect(), raw_q.collect()) == []
