"""Each repair rule alone, and the rows that a repair must leave out. All cells are made up for the tests."""

import pytest

from builders import accounts, custodian_row, fund_row, oms_row, raw_feed, securities
from positra.plans.repair import feed_repair
from positra.sources import feeds


def repaired(spark, custodian=(), oms=(), fund=()):
    raws = {s.feed: raw_feed(spark, s, rows) for s, rows in zip(feeds.FEEDS, (custodian, oms, fund))}
    account_master = accounts(spark, [("A1", "C1", "P1", "F1"), ("A2", "C2", "P1", "F2")])
    security_master = securities(spark, [("S1", "U1", "I1", "T1", "Cash")])
    return feed_repair(raws, account_master, security_master).collect()


@pytest.mark.parametrize(
    "column, cell",
    [("ACCT_NUM", " C1"), ("ACCT_NUM", "c1"), ("SEC_CUSIP", "u1  "), ("AS_OF_DT", "2024/12/31"), ("AS_OF_DT", " 2024-12-31"), ("UNITS", "10,00.0"), ("MKT_VAL", " 20.00 "), ("CCY", "usd  ")],
)
def test_each_rule_alone(spark, column, cell):
    row = custodian_row("C1", "U1")
    row[feeds.CUSTODIAN.names.index(column)] = cell
    found = repaired(spark, custodian=[row, row])
    assert [(r["feed"], r["account_id"], r["security_id"], str(r["position_date"])) for r in found] == [("custodian", "A1", "S1", "2024-12-31")] * 2


@pytest.mark.parametrize(
    "column, cell",
    [("ACCT_NUM", "C1"), ("ACCT_NUM", "C1\t"), ("ACCT_NUM", "c9"), ("AS_OF_DT", "2024/13/31"), ("AS_OF_DT", "2024/1/31"), ("AS_OF_DT", "2024/12/31\n"), ("UNITS", "N/A"), ("UNITS", ","), ("COST_BASIS", None), ("COST_BASIS", "nan"), ("CCY", "  "), ("CCY", "usd")],
)
def test_usable_rows_and_hopeless_ones_give_none(spark, column, cell):
    row = custodian_row("C1", "U1")
    row[feeds.CUSTODIAN.names.index(column)] = cell
    assert repaired(spark, custodian=[row]) == []


def test_other_feeds_and_shared_keys(spark):
    found = repaired(spark, oms=[oms_row("L1", "p1", "t1")], fund=[fund_row("F2 ", "I1", shares="1,000")])
    assert sorted((r["feed"], r["account_id"], int(r["quantity"])) for r in found) == [("fund", "A2", 1000), ("oms", "A1", 10), ("oms", "A2", 10)]
