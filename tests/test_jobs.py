"""Jobs that write: reruns on one folder, failures that leave the last good tables, and exports."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from builders import custodian_row, oms_row, raw_feed
from compare import copy_tables, data_dir, diff_multisets
from positra import jobs
from positra.plans import build, exports, tags
from positra.plans.warehouse import Warehouse
from positra.quality.report import QualityFailure
from positra.scoring import results
from positra.sources import feeds
from positra.sources.commit import read_current
from positra.sources.deliveries import MissingDelivery
from positra.sources.gate import FeedRejected


def feed_folder(spark, folder, custodian, oms_date="2024-12-31"):
    """The three feeds, made up for the tests; the fund feed is empty."""
    rows = {feeds.CUSTODIAN: custodian, feeds.OMS: [oms_row("L1", "P1", "T1")], feeds.FUND: []}
    for spec, cells in rows.items():
        date = oms_date if spec is feeds.OMS else "2024-12-31"
        raw_feed(spark, spec, cells, f"feed/{date}/f.csv").write.parquet(f"{folder}/{spec.table}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.incremental_feed_ingest, jobs.streaming_answer_scoring, jobs.scored_run_write])
def test_a_second_run_on_the_same_folder_adds_nothing(spark, scratch, job):
    root, out = data_dir("sf0.001"), scratch + "/out"
    first = job(spark, root, out).collect()
    assert first and diff_multisets(job(spark, root, out).collect(), first) == []


def test_a_rerun_replaces_the_rows_of_its_own_run(spark, scratch):
    path = scratch + "/runs"
    runs = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "run_id string, answer_id int")
    results.write_scored_run(runs, path)
    results.write_scored_run(spark.createDataFrame([("a", 4)], runs.schema), path)
    assert sorted((r["run_id"], r["answer_id"]) for r in results.read_runs(spark, path).collect()) == [("a", 4), ("b", 3)]


def test_each_stored_run_has_one_file(spark, scratch):
    """However many tasks score the answers. The rows are made up for the test."""
    runs = spark.range(400, numPartitions=8).selectExpr("concat('run_', id % 20) run_id", "id answer_id")
    results.write_scored_run(runs, scratch + "/runs")
    stored = results.read_runs(spark, scratch + "/runs", runs.schema)
    assert stored.count() == 400 and len(stored.inputFiles()) == 20


def test_a_failed_build_leaves_the_last_good_tiers(spark, scratch):
    root, out = scratch + "/tables", scratch + "/out"
    copy_tables(data_dir("sf0.001"), root)
    build.build_all_tiers(spark, root, out)
    before = build.current_build(spark, root, out).gold_positions.collect()
    with pytest.raises(QualityFailure):
        jobs.quality_report(spark, root, out, fail=True)
    os.rename(f"{root}/security_master.parquet", f"{root}/elsewhere.parquet")
    with pytest.raises(PySparkException):
        build.build_all_tiers(spark, root, out)
    os.rename(f"{root}/elsewhere.parquet", f"{root}/security_master.parquet")
    stored = build.current_build(spark, root, out)
    assert before and diff_multisets(stored.gold_positions.collect(), before) == []
    labels = tags.column_tags(spark.read.parquet(stored.layout.path("gold", "gold_positions")))
    assert labels["cost_basis"] == {"sensitivity": "restricted", "personal_data": "none"}


def test_a_missing_delivery_fails_the_run_when_asked(spark, scratch):
    root = feed_folder(spark, scratch, [custodian_row("C1", "X")], oms_date="2024-11-30")
    assert jobs.feed_manifest_check(spark, root).filter("NOT landed").count() == 4
    with pytest.raises(MissingDelivery, match="oms@2024-12-31"):
        jobs.feed_manifest_check(spark, root, require_all=True)


def test_a_rejected_feed_leaves_its_table(spark, scratch):
    tables = scratch + "/loaded"
    good = feed_folder(spark, scratch + "/good", [custodian_row("C1", "X")])
    bad = feed_folder(spark, scratch + "/bad", [custodian_row("C2", "X", units="many")])
    assert {r["passed"] for r in jobs.strict_feed_gate(spark, good, tables).collect()} == {True}
    with pytest.raises(FeedRejected, match="custodian"):
        jobs.strict_feed_gate(spark, bad, tables)
    assert [r[0] for r in read_current(spark, f"{tables}/{feeds.CUSTODIAN.table}").collect()] == ["C1"]


def test_custodian_export_lands_as_headed_csv(spark, scratch):
    wh = Warehouse(spark, data_dir("odd"))
    got = jobs.export_custodian_feed(spark, data_dir("odd"), scratch)
    rows = exports.export_custodian_feed(wh.canonical_positions, wh.account_master, wh.security_master)
    assert got.schema == rows.schema and diff_multisets(got.collect(), rows.collect()) == []
    lines = spark.read.text(scratch + "/topaz").filter(F.col("value").startswith("ACCT_NUM,SEC_CUSIP,AS_OF_DT"))
    assert lines.count() >= 1


def test_labels_count_the_values_that_they_protect(spark):
    people = spark.createDataFrame([("A1", None, 1), ("A2", "n", 2)], "account_id string, account_name string, other int")
    values = spark.createDataFrame([(5,)], "cost_basis int")
    got = {tuple(r) for r in tags.labelled_values({"people": people, "values": values}).collect()}
    assert got == {
        ("people", "account_id", None, "direct_identifier", 2),
        ("people", "account_name", None, "direct_identifier", 1),
        ("values", "cost_basis", "restricted", "none", 1),
    }
    every = jobs.column_tags(spark, data_dir("sf0.001"))
    assert every.select("table_name").distinct().count() == 5 and every.filter("n_values = 0").count() == 0
