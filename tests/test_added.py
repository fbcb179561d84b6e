"""Money helpers, display formatting, stored-run re-scoring and the landed-files check."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import custodian_row, raw_feed
from positra.functions.cells import date_offset
from positra.functions.formatting import truth_text, value_text, variance_text
from positra.functions.money import average_cost_total, lot_cost_basis, mark_to_market
from positra.scoring import results
from positra.sources import feeds, landing


def test_money_helpers(spark):
    df = spark.createDataFrame(
        [(Decimal("3.0000"), Decimal("2.6750"), Decimal("5.00"), Decimal("0.0010"))],
        "q decimal(18,4), p decimal(18,4), c decimal(18,2), f decimal(5,4)",
    )
    m = mark_to_market(F.col("q"), F.col("p"), F.col("c"), F.col("f"))
    row = df.select(m["price"], m["market_value"], m["unrealized_gain_loss"], lot_cost_basis(F.col("q"), F.col("p")),
                    average_cost_total(F.col("p"), F.col("q"))).first()
    assert row[0] == Decimal("2.6777")  # 2.675 x 1.001 = 2.677675, half away from zero
    assert row[1] == Decimal("8.03") and row[2] == Decimal("3.03")
    assert row[3] == Decimal("8.03") and row[4] == Decimal("8.03")  # 8.025 rounds up


def test_date_offset(spark):
    got = spark.range(1).select(date_offset(F.lit("2024-03-01"), 1), date_offset(F.lit("2024-13-01"), 1)).first()
    assert tuple(got) == ("2024-02-29", None)


def test_display_rules(spark):
    rows = [
        (1234.5, "scalar", 5000.0, 0.0123, "CORRECT"),
        (12.34567, "scalar", 10.0, -1.5, "WRONG"),
        (16.4712, "percentage", 16.47, 0.0012, "CORRECT"),
        (3.0, "row_count", 2.0, 1.0, "WRONG"),
        (None, "scalar", 5000.0, None, "ERROR"),
    ]
    df = spark.createDataFrame(rows, "v double, t string, g double, var double, s string")
    out = df.select(
        value_text(F.col("v"), F.col("t"), F.col("g")),
        truth_text(F.col("g"), F.col("t")),
        variance_text(F.col("var"), F.col("t"), F.col("s")),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("$1,234.50", "$5,000.00", "+0.01%"),
        ("12.3457", "$10.00", "-1.50%"),
        ("16.47%", "16.4700%", "+0.00 pp"),
        ("3 rows", "2 rows", "+1 rows"),
        ("—", "$5,000.00", "—"),
    ]


def test_rescore_keeps_unknown_questions(spark):
    cell = [[{"name": "v", "value": "10"}]]
    runs = spark.createDataFrame(
        [(1, "r", "gold", "Q1", "scalar", 9.0, cell, None, "WRONG", 11.1, 10.0),
         (2, "r", "gold", "Q9", "scalar", 3.0, cell, None, "WRONG", 233.3, 10.0)],
        "answer_id bigint, run_id string, tier string, question_id string, result_type string, ground_truth double, "
        "rows array<array<struct<name:string,value:string>>>, error string, status string, variance double, value double",
    )
    truth = spark.createDataFrame([("Q1", 10.0)], "question_id string, ground_truth double")
    got = {r["question_id"]: r for r in results.rescore_stored(runs, truth).collect()}
    assert (got["Q1"]["status"], got["Q1"]["ground_truth"], got["Q1"]["variance"]) == ("CORRECT", 10.0, 0.0)
    assert (got["Q9"]["status"], got["Q9"]["ground_truth"]) == ("WRONG", 3.0)


def test_landed_files_flags_a_missing_delivery(spark, scratch):
    raws = {
        "custodian": raw_feed(spark, feeds.CUSTODIAN, [custodian_row("C1", "X")], "topaz/2024-12-31/a.csv"),
        "oms": raw_feed(spark, feeds.OMS, [], "emerald/2024-12-31/a.csv"),
        "fund": raw_feed(spark, feeds.FUND, [], "ruby/2024-12-31/a.csv"),
    }
    landing.publish(spark, scratch, raws, {})
    more = dict(raws, custodian=raws["custodian"].unionByName(
        raw_feed(spark, feeds.CUSTODIAN, [custodian_row("C1", "X")], "topaz/2024-11-30/b.csv", dt.datetime(2024, 12, 1))))
    got = {(r["feed"], str(r["snapshot_date"])): r["landed"] for r in landing.check_landed(spark, scratch, more).collect()}
    assert got == {("custodian", "2024-12-31"): True, ("custodian", "2024-11-30"): False}
