"""Plan properties of every read-only job: no Python in the hot path, no nested-loop or
Cartesian joins, and filters and column pruning reaching the Parquet scan."""

import pytest

from compare import data_dir
from positra import jobs
from positra.plans.warehouse import Warehouse

# Jobs that write or stream as part of running; their plans are checked through their parts.
SIDE_EFFECTS = {
    "landing_publish", "incremental_feed_ingest", "build_all_tiers", "scored_run_write",
    "streaming_answer_scoring", "export_custodian_feed", "answer_matrix", "benchmark_run", "collateral_links", "sequence_position_ids",
}
READ_ONLY = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
    and n not in SIDE_EFFECTS
)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_and_no_nested_loop_join(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name} plans {bad}"


def test_account_filter_and_pruning_reach_the_scan(spark):
    df = jobs.account_market_value(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(account_id), EqualTo(account_id,ACC-0000007)]" in plan
    # the account master scan reads only the columns the report needs
    assert "ReadSchema: struct<account_id:string,account_name:string>" in plan


def test_governed_facts_do_not_read_the_stub_master(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    for fact in (wh.gold_positions, wh.gold_trade_lots, wh.gold_positions_fund):
        assert "security_master_id" not in plan_text(fact)


def test_tables_that_jobs_write_are_built_without_nested_loops(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    for table in (wh.custodian_load, wh.silver, wh.naive_gold_positions, wh.gold_positions, wh.gold_trade_lots):
        plan = plan_text(table)
        assert not any(bad in plan for bad in ("EvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"))


def test_shares_read_each_feed_once(spark):
    for job in (jobs.classified_share, jobs.asset_allocation):
        plan = plan_text(job(spark, data_dir("sf0.001")))
        assert plan.count("FileScan parquet [ACCT_NUM") == 1
