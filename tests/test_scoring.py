"""Answer extraction and scoring rules, summaries and shares. Answers are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from positra.plans import reports
from positra.scoring import answers

ANSWER_SCHEMA = (
    "answer_id bigint, run_id string, run_at timestamp, tier string, question_id string, sql_text string, "
    "answer_rows array<array<struct<name:string,value:string>>>, error string"
)
QUESTION_SCHEMA = (
    "question_id string, question_text string, result_type string, defect_codes array<string>, "
    "failure_notes array<struct<tier:string,note:string>>"
)
AT = dt.datetime(2025, 6, 1, 12, 0)


def cells(*values):
    return [[{"name": f"c{i}", "value": v} for i, v in enumerate(values)]]


def frames(spark, rows, truth, qtype="scalar"):
    ans = spark.createDataFrame(
        [(i, "run_1", AT, "gold", "Q1", "SELECT 1", r, e) for i, (r, e) in enumerate(rows)], ANSWER_SCHEMA
    )
    qs = spark.createDataFrame([("Q1", "q?", qtype, ["A1"], [])], QUESTION_SCHEMA)
    tr = spark.createDataFrame([("Q1", truth)], "question_id string, ground_truth double")
    return ans, qs, tr


def score(spark, rows, truth, qtype="scalar"):
    out = answers.score_answers(*frames(spark, rows, truth, qtype)).orderBy("answer_id").collect()
    return [(r["status"], r["value"], r["variance"]) for r in out]


def test_extract_skips_labels_and_nulls_and_strips_money_text(spark):
    ans, qs, _ = frames(spark, [(cells("ACC-0042", None, "$1,234.50"), None)], 0.0)
    assert answers.extract_answers(ans, qs).first()["value"] == 1234.5


@pytest.mark.parametrize(
    "text,value",
    [(" 12.5 ", 12.5), ("16.47%", 16.47), ("-3e2", -300.0), ("+.5", 0.5), ("1_000", None), ("N/A", None), ("NaN", None)],
)
def test_number_text(spark, text, value):
    ans, qs, _ = frames(spark, [(cells(text), None)], 0.0)
    assert answers.extract_answers(ans, qs).first()["value"] == value


def test_scalar_tolerance_is_relative_and_inclusive(spark):
    got = score(spark, [(cells("10001"), None), (cells("10002"), None)], 10000.0)
    assert [g[0] for g in got] == ["CORRECT", "WRONG"]
    assert got[0][2] == 0.01 and got[1][2] == 0.02


def test_zero_truth(spark):
    got = score(spark, [(cells("0"), None), (cells("1"), None)], 0.0)
    assert got == [("CORRECT", 0.0, 0.0), ("WRONG", 1.0, None)]


def test_percentage_rescales_fractions_only_when_truth_above_one(spark):
    assert score(spark, [(cells("0.1647"), None)], 16.47, "percentage")[0][0] == "CORRECT"
    status, value, _ = score(spark, [(cells("0.005"), None)], 0.5, "percentage")[0]
    assert (status, value) == ("WRONG", 0.005)


def test_row_count_is_exact(spark):
    two_rows = cells("a") + cells("b")
    got = score(spark, [(two_rows, None), (cells("a"), None)], 2.0, "row_count")
    assert [g[0] for g in got] == ["CORRECT", "WRONG"] and got[1][2] == -1.0


def test_status_order(spark):
    got = score(
        spark,
        [
            ([], None),  # no rows
            (cells(None), None),  # one all-NULL row
            (cells("5"), "HTTP 503 from SQL service"),  # an error together with rows
            (None, None),  # no answer at all
            (cells("5"), ""),  # an empty error is no error
        ],
        5.0,
    )
    assert [g[0] for g in got] == ["NO_DATA", "ERROR", "ERROR", "NO_DATA", "CORRECT"]
    assert all(v is None and var is None for s, v, var in got if s in ("ERROR", "NO_DATA"))


def test_empty_row_count_answer_is_no_data(spark):
    assert score(spark, [([], None)], 0.0, "row_count")[0][0] == "NO_DATA"


def test_scalar_count_is_not_scored_by_row_count(spark):
    # A COUNT(*) answer is one row holding the count; scored as a scalar it reads the cell.
    got = score(spark, [(cells("42"), None)], 42.0, "scalar")
    assert got[0][0] == "CORRECT"


def test_accuracy_breakdown_and_failure_report(spark):
    ans = spark.createDataFrame(
        [
            (1, "run_1", AT, "gold", "Q1", "s", cells("5"), None),
            (2, "run_1", AT, "silver", "Q1", "s", cells("6"), None),
            (3, "run_2", AT, "gold", "Q1", "s", [], None),
        ],
        ANSWER_SCHEMA,
    )
    qs = spark.createDataFrame(
        [("Q1", "q?", "scalar", ["A4"], [{"tier": "silver", "note": "first"}, {"tier": "silver", "note": "second"}]),
         ("Q2", "q2?", "scalar", ["A5"], [])],
        QUESTION_SCHEMA,
    )
    tr = spark.createDataFrame([("Q1", 5.0), ("Q2", 1.0)], "question_id string, ground_truth double")
    scored = answers.score_answers(ans, qs, tr)
    acc = {(r["run_id"], r["tier"]): r for r in answers.tier_accuracy(scored, qs).collect()}
    assert len(acc) == 8
    assert (acc[("run_1", "gold")]["correct"], acc[("run_1", "gold")]["pct"]) == (1, 50.0)
    assert acc[("run_1", "bronze")]["tier_run"] is False and acc[("run_1", "bronze")]["correct"] is None
    assert acc[("run_2", "gold")]["correct"] == 0 and acc[("run_2", "gold")]["questions"] == 2
    breakdown = {(r["run_id"], r["tier"], r["status"]): r["answers"] for r in answers.status_breakdown(scored).collect()}
    assert len(breakdown) == 12 and breakdown[("run_2", "gold", "NO_DATA")] == 1 and breakdown[("run_1", "gold", "WRONG")] == 0
    latest = answers.latest_run(ans)
    assert {r["run_id"] for r in latest.collect()} == {"run_2"}
    report = {r["question_id"]: r for r in answers.failure_report(scored, qs).collect()}
    assert report["Q1"]["statuses"] == {"gold": "CORRECT", "silver": "WRONG"}
    assert report["Q1"]["notes"] == {"silver": "first"}
    assert report["Q2"]["statuses"] == {} and report["Q2"]["defect_codes"] == ["A5"]


def star_inputs(spark, rows):
    gold = spark.createDataFrame(
        [(f"p{i}", a, s, v) for i, (a, s, v) in enumerate(rows)],
        "position_id string, account_id string, security_id string, market_value decimal(18,2)",
    ).select(
        "*",
        F.lit("2024-12-31").cast("date").alias("position_date"),
        F.lit(1).cast("decimal(18,4)").alias("quantity"),
        F.col("market_value").alias("cost_basis"),
    )
    acc = spark.createDataFrame([("A", "acct")], "account_id string, account_name string")
    sec = spark.createDataFrame(
        [("S1", "one", "T1", "Fixed Income"), ("S2", "two", "T2", "Equity")],
        "security_id string, security_name string, ticker string, asset_class string",
    )
    return gold, acc, sec


def test_share_of_filtered_rows_and_percent_of_all(spark):
    from decimal import Decimal

    gold, acc, sec = star_inputs(spark, [("A", "S1", Decimal("25")), ("A", "S2", Decimal("75"))])
    alloc = {r["asset_class"]: r["share"] for r in reports.asset_allocation(gold, acc, sec).collect()}
    assert alloc == {"Fixed Income": 0.25, "Equity": 0.75}
    assert reports.sleeve_pct_of_aum(gold, acc, sec).first()["pct"] == 25.0
    only_fi = gold.filter(F.col("security_id") == "S1")
    assert reports.asset_allocation(only_fi, acc, sec).first()["share"] == 1.0


def test_zero_total_gives_null_share(spark):
    from decimal import Decimal

    gold, acc, sec = star_inputs(spark, [("A", "S1", Decimal("0")), ("A", "S2", Decimal("0"))])
    assert {r["share"] for r in reports.asset_allocation(gold, acc, sec).collect()} == {None}
    assert reports.sleeve_pct_of_aum(gold, acc, sec).first()["pct"] is None
    empty = gold.filter(F.lit(False))
    assert reports.sleeve_cost_basis(empty, acc, sec).first()["total_cost_basis"] is None
    assert reports.account_market_value(empty, acc, sec, "A").first()["market_value"] is None
    assert reports.account_market_value(gold, acc, sec, "UNKNOWN").count() == 0
