"""Tier builds on hand-built inputs: lookups, fan-out, authority and roll-ups."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import accounts, custodian_row, empty_load, fund_row, load, oms_row, securities, stub
from positra.plans import tiers, truth
from positra.sources import feeds


@pytest.fixture()
def masters(spark):
    acc = accounts(spark, [("ACC-1", "C1", "P1", "F1"), ("ACC-2", "C2", "P2", "F2")])
    sec = securities(
        spark,
        [
            ("SEC-1", "CUS000001", "US0000000011", "AAA", "Equity"),
            ("SEC-2", "CUS000002", "US0000000022", "BBB", "Fixed Income"),
            # a ticker equal to another security's CUSIP
            ("SEC-3", "CUS000003", "US0000000033", "CUS000001", "Cash"),
        ],
    )
    return acc, sec


def silver_of(spark, cust=(), oms=(), fund=(), stub_rows=()):
    st = stub(spark, list(stub_rows)) if stub_rows else stub(spark, [("X", "X", "X", "SEC-X", None)])
    return tiers.silver_positions(
        load(spark, feeds.CUSTODIAN, list(cust)) if cust else empty_load(spark, feeds.CUSTODIAN),
        load(spark, feeds.OMS, list(oms)) if oms else empty_load(spark, feeds.OMS),
        load(spark, feeds.FUND, list(fund)) if fund else empty_load(spark, feeds.FUND),
        st,
    )


def test_silver_lookup_matches_own_key_type_only(spark):
    stub_rows = [("CUS000001", "US0000000011", "AAA", "SEC-1", "Equity"), ("CUS000003", "US0000000033", "CUS000001", "SEC-3", "Cash")]
    silver = silver_of(spark, cust=[custodian_row("C1", "CUS000001")], oms=[oms_row("LT1", "P1", "CUS000001")], stub_rows=stub_rows)
    got = {(r["source_system"], r["security_master_id"]) for r in silver.collect()}
    assert got == {("TOPAZ", "SEC-1"), ("EMERALD", "SEC-3")}


def test_silver_unknown_key_gives_null_and_duplicate_stub_key_multiplies(spark):
    stub_rows = [("CUS000001", "I1", "AAA", "SEC-1", "Equity"), ("CUS000001", "I1", "AAA", "SEC-1", "Equity")]
    silver = silver_of(spark, cust=[custodian_row("C1", "CUS000001"), custodian_row("C1", "UNKNOWN")], stub_rows=stub_rows)
    rows = silver.collect()
    assert len(rows) == 3
    unknown = [r for r in rows if r["security_ref"] == "UNKNOWN"]
    assert len(unknown) == 1 and unknown[0]["security_master_id"] is None and unknown[0]["asset_class"] is None


def test_silver_record_ids_stamps_and_fund_gain_loss(spark):
    silver = silver_of(spark, cust=[custodian_row("C1", "CUS000001")], oms=[oms_row("LT9", "P1", "AAA")], fund=[fund_row("F1", "US0000000011")])
    rows = {r["source_system"]: r for r in silver.collect()}
    assert rows["TOPAZ"]["record_id"] == "POS-C1-CUS000001"
    assert rows["EMERALD"]["record_id"] == "LT9"
    assert rows["RUBY"]["record_id"] == "NAV-F1-US0000000011"
    assert rows["RUBY"]["unrealized_gl"] is None
    assert [rows[s]["etl_loaded_at"].hour for s in ("TOPAZ", "EMERALD", "RUBY")] == [6, 8, 10]
    assert silver.schema["etl_loaded_at"].dataType.simpleString() == "timestamp_ntz"
    assert tuple(silver.columns) == tiers.SILVER_COLUMNS


def test_silver_lookup_plans_a_hash_join_not_a_nested_loop(spark):
    silver = silver_of(spark, cust=[custodian_row("C1", "CUS000001")])
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_gold_drops_unknown_security_naive_keeps_it(spark, masters):
    acc, sec = masters
    silver = silver_of(
        spark,
        cust=[custodian_row("C1", "CUS000001"), custodian_row("C1", "NOPE00000")],
        fund=[fund_row("F1", "US0000000011"), fund_row("F1", "US9999999999")],
    )
    gold = tiers.gold_positions(silver, acc, sec).collect()
    assert [r["security_id"] for r in gold] == ["SEC-1"]
    naive = tiers.naive_gold_positions(silver, acc, sec).collect()
    assert sorted((r["security_master_id"] or "-") for r in naive) == ["-", "SEC-1"]
    assert all(r["total_unrealized_gl"] is None and r["source_row_count"] == 1 for r in naive)


def test_gold_fills_null_gain_loss_and_ignores_fund_only_holdings(spark, masters):
    acc, sec = masters
    silver = silver_of(
        spark,
        cust=[custodian_row("C1", "CUS000001")],
        fund=[fund_row("F2", "US0000000022")],
    )
    assert tiers.gold_positions(silver, acc, sec).count() == 1
    # A NULL token cannot pass the strict load, so a NULL gain/loss reaches gold only from
    # an integrated table built elsewhere; value minus cost fills it.
    patched = silver.unionByName(
        silver.filter(F.col("source_system") == "TOPAZ")
        .withColumn("security_ref", F.lit("CUS000002"))
        .withColumn("market_value", F.lit(Decimal("100.00")).cast("decimal(18,2)"))
        .withColumn("cost_basis", F.lit(Decimal("60.00")).cast("decimal(18,2)"))
        .withColumn("unrealized_gl", F.lit(None).cast("decimal(18,2)"))
    )
    filled = {r["security_id"]: r["unrealized_gain_loss"] for r in tiers.gold_positions(patched, acc, sec).collect()}
    assert filled["SEC-2"] == Decimal("40.00")


def test_gold_one_row_per_key_and_hashed_id(spark, masters):
    acc, sec = masters
    row = custodian_row("C1", "CUS000001")
    silver = silver_of(spark, cust=[row, row, row])
    gold = tiers.gold_positions(silver, acc, sec).collect()
    assert len(gold) == 1
    import hashlib

    assert gold[0]["position_id"] == hashlib.md5(b"ACC-1|SEC-1|2024-12-31").hexdigest()


def test_gold_authority_is_a_parameter(spark, masters):
    acc, sec = masters
    silver = silver_of(spark, cust=[custodian_row("C1", "CUS000001")], fund=[fund_row("F2", "US0000000022")])
    fund_gold = tiers.gold_positions(silver, acc, sec, tiers.FUND_AUTHORITY).collect()
    assert [(r["account_id"], r["security_id"]) for r in fund_gold] == [("ACC-2", "SEC-2")]
    assert fund_gold[0]["unrealized_gain_loss"] == Decimal("5.00")


def test_shared_ticker_yields_two_lot_rows(spark, masters):
    acc, _ = masters
    sec = securities(spark, [("SEC-1", "C1", "I1", "DUP", "Equity"), ("SEC-2", "C2", "I2", "DUP", "Cash")])
    silver = silver_of(spark, oms=[oms_row("LT1", "P1", "DUP")])
    lots = tiers.gold_trade_lots(silver, acc, sec).collect()
    assert sorted(r["security_id"] for r in lots) == ["SEC-1", "SEC-2"]


def test_lot_rollup_takes_highest_price_and_splits_currencies(spark, masters):
    acc, sec = masters
    silver = silver_of(
        spark,
        oms=[
            oms_row("LT1", "P1", "AAA", qty="1.0000", price="10.0000", value="10.00", cost="5.00"),
            oms_row("LT2", "P1", "AAA", qty="2.0000", price="11.0000", value="22.00", cost="6.00"),
            oms_row("LT3", "P1", "AAA", qty="3.0000", price="12.0000", value="36.00", cost="7.00", ccy="EUR"),
        ],
    )
    rolled = {r["currency"]: r for r in tiers.feed_lot_rollup(tiers.gold_trade_lots(silver, acc, sec)).collect()}
    usd = rolled["USD"]
    assert (usd["quantity"], usd["market_price"], usd["market_value"], usd["lot_count"]) == (
        Decimal("3.0000"), Decimal("11.0000"), Decimal("32.00"), 2)
    assert rolled["EUR"]["lot_count"] == 1


def test_loss_threshold_is_strict_and_null_never_qualifies(spark, masters):
    from positra.plans import reports

    acc, sec = masters
    gold = spark.createDataFrame(
        [
            ("a", "ACC-1", "SEC-1", Decimal("-10000.00")),
            ("b", "ACC-1", "SEC-2", Decimal("-10000.01")),
            ("c", "ACC-2", "SEC-1", None),
        ],
        "position_id string, account_id string, security_id string, unrealized_gain_loss decimal(18,2)",
    ).select(
        "*",
        F.lit("2024-12-31").cast("date").alias("position_date"),
        F.lit(Decimal("1")).cast("decimal(18,2)").alias("market_value"),
        F.lit(Decimal("1")).cast("decimal(18,2)").alias("cost_basis"),
    )
    out = reports.loss_positions(gold, tiers.dim_account(acc), tiers.dim_security(sec)).collect()
    assert [r["unrealized_gain_loss"] for r in out] == [Decimal("-10000.01")]


def test_a_share_of_no_rows_is_null(spark):
    held = [("A", "S1", dt.date(2024, 12, 31), Decimal(1), Decimal(10), Decimal(5), Decimal(5))]
    names = "account_id string, security_id string, position_date date, quantity decimal(18,4), market_value decimal(18,2), cost_basis decimal(18,2), unrealized_gain_loss decimal(18,2)"
    values = truth.truth_values(spark.createDataFrame(held, names), securities(spark, [("S1", "C", "I", "T", "Equity")]))
    found = {r["question_id"]: r["ground_truth"] for r in values.collect()}
    assert found["Q07"] is None and found["Q09"] is None and found["Q03"] == 10 and found["Q10"] == 0
