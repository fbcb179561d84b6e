"""Breaks against the books, ambiguity counts, the saved benchmark run, and builds with an empty
feed. All values are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

from compare import copy_tables, data_dir
from positra import jobs
from positra.plans import build, holdings
from positra.plans.warehouse import Warehouse
from positra.scoring import answers, matrix, results

DAY = dt.date(2024, 12, 31)


def positions(spark, rows):
    rows = [(a, s, DAY, Decimal(q), Decimal(v)) for a, s, q, v in rows]
    return spark.createDataFrame(
        rows, "account_id string, security_id string, position_date date, quantity decimal(18,4), market_value decimal(18,2)"
    )


def test_breaks_name_the_side_that_differs(spark):
    book = positions(spark, [("A", "S1", "10", "20"), ("A", "S2", "5", "5"), ("A", "S3", "8", "8")])
    custodian = positions(spark, [("A", "S1", "11", "99"), ("A", "S2", "3", "3"), ("B", "S1", "1", "1")])
    oms = positions(spark, [("A", "S1", "6", "12"), ("A", "S1", "4", "8"), ("A", "S2", "5", "5"), ("A", "S3", "8", "8")])
    got = holdings.position_breaks(book, {"custodian": custodian, "oms": oms}).collect()
    assert sorted((r["source"], r["account_id"], r["security_id"], r["status"]) for r in got) == [
        ("custodian", "A", "S2", "quantity"), ("custodian", "A", "S3", "missing"), ("custodian", "B", "S1", "not_in_book"),
    ]
    missing = next(r for r in got if r["status"] == "missing")
    assert (missing["book_quantity"], missing["source_quantity"], missing["source_value"]) == (Decimal(8), None, None)


def test_an_answer_counts_under_each_code(spark):
    questions = spark.createDataFrame(
        [("Q1", ["a", "b", "a", None]), ("Q2", ["b"]), ("Q3", None)], "question_id string, defect_codes array<string>"
    )
    scored = spark.createDataFrame(
        [("gold", "Q1", "CORRECT"), ("gold", "Q1", None), ("gold", "Q2", "WRONG"), ("gold", "Q3", "CORRECT"), ("gold", "Q9", "WRONG")],
        "tier string, question_id string, status string",
    )
    got = sorted(tuple(r) for r in answers.ambiguity_analysis(scored, questions).collect())
    assert got == [("gold", "a", 2, 1, 0, 1, 0, 50.0, 50.0), ("gold", "b", 3, 1, 1, 1, 0, 200 / 3, 50.0)]


def test_a_failing_statement_costs_one_answer(spark, scratch):
    wh = Warehouse(spark, data_dir("sf0.001"))
    statements = {
        "Q01": "SELECT COUNT(*) AS n FROM {t}",
        "Q02": "SELECT raise_error('stopped while running') AS n FROM {t}",
        "Q03": "SELECT no_such_column FROM {t}",
    }
    answered = matrix.answer_matrix(wh, scratch + "/out", tiers=["gold"], question_ids=["Q01", "Q02", "Q03", "Q99"], statements=statements)
    headers = {r["question_id"]: r for r in answered.filter("row_order IS NULL").collect()}
    assert headers["Q01"]["error"] is None and headers["Q01"]["row_count"] == 1
    assert "stopped while running" in headers["Q02"]["error"]
    assert "no_such_column" in headers["Q03"]["error"] and "Q99" in headers["Q99"]["error"]


def test_benchmark_runs_are_kept_side_by_side(spark, scratch):
    path = scratch + "/runs"
    root = data_dir("sf0.001")
    first = jobs.benchmark_run(spark, root, path, "001").collect()
    jobs.benchmark_run(spark, root, path, "002")
    n_questions = Warehouse(spark, root).questions.count()
    assert len(first) == 4 * n_questions and {r["run_id"] for r in first} == {"001"}
    assert all(r["status"] for r in first)
    assert results.read_runs(spark, path).count() == 2 * len(first)


def test_build_and_ingest_survive_an_empty_feed(spark, scratch):
    root = scratch + "/tables"
    copy_tables(data_dir("sf0.001"), root, without="fund_positions")
    spark.read.parquet(data_dir("sf0.001") + "/fund_positions.parquet").limit(0).write.parquet(os.path.join(root, "fund_positions.parquet"))
    stored, report = build.build_all_tiers(spark, root, scratch + "/out")
    assert stored.naive_gold_positions.count() == 0 and stored.gold_positions.count() > 0 and report.count() > 0
    assert {r["feed"] for r in jobs.incremental_feed_ingest(spark, root).collect()} == {"custodian", "oms"}
