"""Runnable jobs: one function per published query, each taking (spark, root).

``root`` is a folder holding the source tables as ``<name>.parquet``. Every job
returns a lazy DataFrame over those tables; nothing is collected.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from positra.metrics import model
from positra.metrics import positions as positions_model
from positra.operators import links
from positra.plans import audits, bridge, build, collateral, consolidate, exports, extracts, history, holders, holdings, reconcile, repair, reports, tags, upkeep
from positra.plans.warehouse import Warehouse
from positra.quality import checks, drift, prices
from positra.quality import report as qreport
from positra.scoring import answers, matrix, results
from positra.session import work_dir
from positra.sources import deliveries, feeds, gate, landing
from positra.streaming import ingest
from positra.streaming import scoring as stream_scoring


log = logging.getLogger(__name__)
LAST_BUILD = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# ------------------------------------------------------------------ bronze


def _loaded(spark: SparkSession, root: str, spec: feeds.FeedSpec, out: str | None) -> DataFrame:
    """Replace the raw table in ``out`` (a new folder if not given) with the valid rows of a feed, keep the others beside them with
    their reasons, log both counts, and return the table."""
    result = feeds.load_feed(_wh(spark, root).raw(spec), spec, out or work_dir(spark, spec.table))
    log.info("%s: %d rows loaded, %d quarantined in %s", result.feed, result.rows_loaded, result.rows_quarantined, result.table_path)
    return feeds.loaded_rows(spark, result.table_path, spec)


def custodian_feed_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _loaded(spark, root, feeds.CUSTODIAN, out)


def oms_feed_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _loaded(spark, root, feeds.OMS, out)


def fund_feed_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _loaded(spark, root, feeds.FUND, out)


# ------------------------------------------------------------------ tiers


def _written(df: DataFrame, name: str, out: str | None, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written to ``out`` (a new folder if not given) and read back."""
    path = out or work_dir(df.sparkSession, name)
    build.write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def silver_positions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(_wh(spark, root).silver, "silver_positions", out, ["position_date", "source_system"])


def naive_gold_positions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(_wh(spark, root).naive_gold_positions, "naive_gold_positions", out, ["position_date"])


def dim_account(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(_wh(spark, root).dim_account, "dim_account", out)


def dim_security(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(_wh(spark, root).dim_security, "dim_security", out)


def gold_positions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(_wh(spark, root).gold_positions, "gold_positions", out, ["position_date"])


def gold_trade_lots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(_wh(spark, root).gold_trade_lots, "gold_trade_lots", out)


def gold_positions_fund(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).gold_positions_fund


def consolidated_positions(
    spark: SparkSession, root: str, out: str | None = None, trust: tuple[str, ...] = consolidate.TRUST
) -> DataFrame:
    """One position per holding from the first source in ``trust`` that has it, written to ``out`` (a new folder if not given)."""
    wh = _wh(spark, root)
    lots = consolidate.lot_positions(wh.gold_trade_lots)
    sources = {"custodian": wh.gold_positions, "fund": wh.gold_positions_fund, "oms": lots}
    held = _written(consolidate.held_positions(sources, trust), "held", None)
    return _written(consolidate.consolidated_positions(held), "consolidated_positions", out, ["position_date"])


def deidentified_positions(
    spark: SparkSession, root: str, out: str | None = None, clearance: str = "internal", secret: bytes | None = None
) -> DataFrame:
    """The governed positions with tokens for accounts and without figures above ``clearance``, written to ``out`` (a new folder if not given)."""
    wh = _wh(spark, root)
    return _written(extracts.deidentified_positions(wh.gold_positions, wh.dim_security, clearance, secret), "extract", out)


def feed_lot_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).feed_lot_rollup


def canonical_positions(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).canonical_positions


def ground_truth_answers(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).ground_truth


# ------------------------------------------------------------------ reports


def _star_args(spark: SparkSession, root: str):
    wh = _wh(spark, root)
    return wh, (wh.gold_positions, wh.dim_account, wh.dim_security)


def account_market_value(spark: SparkSession, root: str) -> DataFrame:
    _, args = _star_args(spark, root)
    return reports.account_market_value(*args)


def quantity_by_security(spark: SparkSession, root: str) -> DataFrame:
    _, args = _star_args(spark, root)
    return reports.quantity_by_security(*args)


def loss_positions(spark: SparkSession, root: str) -> DataFrame:
    _, args = _star_args(spark, root)
    return reports.loss_positions(*args)


def asset_allocation(spark: SparkSession, root: str) -> DataFrame:
    _, args = _star_args(spark, root)
    return reports.asset_allocation(*args)


def sleeve_cost_basis(spark: SparkSession, root: str) -> DataFrame:
    _, args = _star_args(spark, root)
    return reports.sleeve_cost_basis(*args)


def sleeve_pct_of_aum(spark: SparkSession, root: str) -> DataFrame:
    _, args = _star_args(spark, root)
    return reports.sleeve_pct_of_aum(*args)


def positions_on_date(spark: SparkSession, root: str) -> DataFrame:
    _, args = _star_args(spark, root)
    return reports.positions_on_date(*args)


def missing_gain_loss(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_gain_loss(_wh(spark, root).silver)


def classified_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.classified_share(_wh(spark, root).silver)


# ------------------------------------------------------------------ deliveries and loads


def _raws(wh: Warehouse) -> dict[str, DataFrame]:
    return {s.feed: wh.raw(s) for s in feeds.FEEDS}


def feed_load_errors(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.load_errors(_raws(_wh(spark, root)))


def strict_feed_gate(spark: SparkSession, root: str, tables_root: str | None = None) -> DataFrame:
    """Whether each feed is valid as a whole. With ``tables_root`` the feeds are loaded into
    tables there as well; the first one that isn't valid raises, and its table stays as it was."""
    raws = _raws(_wh(spark, root))
    if tables_root:
        for spec in feeds.FEEDS:
            gate.strict_load(spark, raws[spec.feed], spec, f"{tables_root}/{spec.table}")
    return gate.gate_reports(raws, feeds.FEEDS)


def feed_manifest_check(spark: SparkSession, root: str, require_all: bool = False) -> DataFrame:
    """What landed for each feed and date. With ``require_all`` a missing delivery raises."""
    found = deliveries.manifest(_raws(_wh(spark, root)))
    return deliveries.assert_complete(found) if require_all else found


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.late_deliveries(_raws(_wh(spark, root)))


def feed_redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.redelivery_dedup(_raws(_wh(spark, root)))


def landing_publish(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    masters = {
        "account_master": wh.account_master,
        "security_master": wh.security_master,
        "security_stub": wh.security_stub,
    }
    return landing.publish(spark, work_dir(spark, "landing"), _raws(wh), masters)


def landed_feed_load(spark: SparkSession, root: str, landing_root: str | None = None, tables_root: str | None = None) -> DataFrame:
    """Land the feeds as CSV files and load the raw tables from these alone; a lost row fails the run."""
    wh = _wh(spark, root)
    landing_root, tables_root = landing_root or work_dir(spark, "landing"), tables_root or work_dir(spark, "raw-tables")
    loads = []
    for spec in feeds.FEEDS:
        rows = landing.land_feed(wh.raw(spec), landing_root, spec)
        loads.append(landing.load_landed_feed(spark, landing_root, spec, f"{tables_root}/{spec.table}", rows))
    return reduce(DataFrame.unionByName, loads)


def late_snapshot_rebuild(spark: SparkSession, root: str, cutoff: datetime = LAST_BUILD, out: str | None = None) -> DataFrame:
    """Bring the position fact in ``out`` (a new folder if not given) up to date with the custodian files that landed since
    ``cutoff``, the time of the last build. Only the snapshot dates that they change are rewritten."""
    wh = _wh(spark, root)
    out = out or work_dir(spark, "positions")
    return upkeep.rebuild_late_snapshots(spark, out, wh.custodian_load, wh.account_master, wh.security_master, F.lit(cutoff))


def feed_repair(spark: SparkSession, root: str) -> DataFrame:
    """Delivered holdings that become usable when badly formatted cells are mended."""
    wh = _wh(spark, root)
    return repair.feed_repair(_raws(wh), wh.account_master, wh.security_master)


def stale_prices(spark: SparkSession, root: str) -> DataFrame:
    """Closes that are missing or unchanged since the security's previous snapshot."""
    tables = _wh(spark, root).tables
    return prices.stale_prices(tables.read("vendor_closes"), tables.read("security_master"))


def close_price_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One price per security and snapshot from the vendor's closes, completed and written to ``out`` (a new folder if not given)."""
    wh = _wh(spark, root)
    completed = prices.complete_closes(wh.tables.read("vendor_closes"), wh.security_master, wh.custodian_load)
    return _written(completed, "closes", out, ["price_date"])


def incremental_feed_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the feed files that ``out`` (a new folder if not given) doesn't have yet."""
    wh = _wh(spark, root)
    out = out or work_dir(spark, "ingest")
    counts, running = [], []
    for spec in feeds.FEEDS:
        paths = ingest.ingest_paths(out, spec.feed)
        schema = wh.raw(spec).schema
        source, files = wh.tables.stream_source(spec.table)
        running.append(ingest.start_feed_ingest(spark, source, schema, spec, paths, path_glob=files))
        counts.append(paths.file_counts)
    # The three feed streams run side by side; the summary waits for all of them.
    for query in running:
        query.awaitTermination()
    return ingest.ingest_summary(spark, counts)


# ------------------------------------------------------------------ build


def build_all_tiers(spark: SparkSession, root: str) -> DataFrame:
    stored, _ = build.build_all_tiers(spark, root, work_dir(spark, "warehouse"))
    return build.stored_row_counts(stored)


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return audits.row_count_audit(
        [
            ("bronze", "custodian_feed_load", wh.custodian_load),
            ("bronze", "oms_feed_load", wh.oms_load),
            ("bronze", "fund_feed_load", wh.fund_load),
            ("silver", "silver_positions", wh.silver),
            ("gold_naive", "naive_gold_positions", wh.naive_gold_positions),
            ("gold", "dim_account", wh.dim_account),
            ("gold", "dim_security", wh.dim_security),
            ("gold", "gold_positions", wh.gold_positions),
            ("gold", "gold_trade_lots", wh.gold_trade_lots),
        ]
    )


# ------------------------------------------------------------------ scoring


def extract_answer(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return answers.extract_answers(wh.tables.read("tier_answers"), wh.questions)


def score_answers(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return answers.score_answers(wh.tables.read("tier_answers"), wh.questions, wh.ground_truth)


def tier_accuracy(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return answers.tier_accuracy(score_answers(spark, root), wh.questions)


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return answers.status_breakdown(score_answers(spark, root))


def answer_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Answers whose status changed since the tier last answered the question."""
    return answers.answer_regressions(score_answers(spark, root), _wh(spark, root).questions)


def failure_report(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    latest = answers.latest_run(wh.tables.read("tier_answers"))
    scored = answers.score_answers(latest, wh.questions, wh.ground_truth)
    return answers.failure_report(scored, wh.questions)


def rescore_latest_run(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    wh = _wh(spark, root)
    latest = answers.latest_run(wh.tables.read("tier_answers"), run_id)
    return answers.score_answers(latest, wh.questions, wh.ground_truth)


def scored_run_write(spark: SparkSession, root: str, runs_path: str | None = None) -> DataFrame:
    """Add the scored runs to the table at ``runs_path`` (a new one if not given). A run that it
    has already is replaced."""
    wh = _wh(spark, root)
    scored = answers.scored_run(wh.tables.read("tier_answers"), wh.questions, wh.ground_truth)
    path = runs_path or work_dir(spark, "scored_runs")
    results.write_scored_run(scored, path)
    return results.read_runs(spark, path, scored.schema).select(*scored.columns)


def answer_matrix(spark: SparkSession, root: str) -> DataFrame:
    return matrix.answer_matrix(_wh(spark, root), work_dir(spark, "answers"))


def benchmark_run(spark: SparkSession, root: str, runs_path: str | None = None, run_id: str | None = None) -> DataFrame:
    """Answer every question on every tier, score the answers and save the run.

    The run is added to the table at ``runs_path`` (a new one if not given) with its time, and its
    accuracy per tier to ``<runs_path>_accuracy``. A repeated ``run_id`` replaces its own rows only.
    """
    wh = _wh(spark, root)
    now = datetime.now(timezone.utc)
    run_id = run_id or now.strftime("%Y%m%dT%H%M%S%f")
    path = runs_path or work_dir(spark, "benchmark_runs")
    answered = matrix.answer_matrix(wh, work_dir(spark, "answers"))
    scored = matrix.benchmark_run(answered, wh.questions, wh.ground_truth, run_id)
    results.write_scored_run(scored.withColumn("run_timestamp", F.lit(now)), path)
    saved = results.read_runs(spark, path).filter(F.col("run_id") == run_id).select(*scored.columns)
    results.write_scored_run(answers.tier_accuracy(saved, wh.questions), f"{path}_accuracy")
    return saved


def ambiguity_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Which kinds of ambiguity make answers fail, by tier, over all stored runs."""
    return answers.ambiguity_analysis(score_answers(spark, root), _wh(spark, root).questions)


def streaming_answer_scoring(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accuracy per run and tier. Counts go on from those in ``out`` (a new folder if not given)."""
    wh = _wh(spark, root)
    out = out or work_dir(spark, "answer_stream")
    truth_path = work_dir(spark, "truth")
    wh.ground_truth.write.parquet(truth_path)
    truth = spark.read.parquet(truth_path)
    schema = wh.tables.read("tier_answers").schema
    source, files = wh.tables.stream_source("tier_answers")
    query = stream_scoring.start_answer_scoring(
        spark, source, schema, wh.questions, truth, f"{out}/counts", f"{out}/_checkpoint", path_glob=files
    )
    query.awaitTermination()
    return stream_scoring.running_accuracy(spark, f"{out}/counts", wh.questions)


# ------------------------------------------------------------------ metrics


def metric_query(spark: SparkSession, root: str) -> DataFrame:
    """Market value, allocation share and position count per asset class on the latest
    snapshot, served by name from the governed model."""
    wh = _wh(spark, root)
    frames = positions_model.gold_frames(wh.gold_positions, wh.gold_trade_lots, wh.dim_account, wh.dim_security)
    return model.metric_query(
        positions_model.GOLD,
        frames,
        "positions",
        measures=["market_value_sum", "portfolio_allocation_percentage", "position_count", "market_price"],
        by=["asset class"],
        where={"as of date": reports.DEFAULT_DATE},
        order_by=["-market_value_sum", "asset class"],
    )


# ------------------------------------------------------------------ quality


def quality_report(spark: SparkSession, root: str, out: str | None = None, fail: bool = False) -> DataFrame:
    """Every declared check over every tier. The tiers are built and written first, to ``out`` or
    a new folder, and the checks read the written tables, so no tier is rebuilt once per
    check. With ``fail``, a failed check raises and the build before stays the current one."""
    _, report = build.build_all_tiers(spark, root, out or work_dir(spark, "warehouse"), fail_on_quality=fail)
    return report


def profile_drift(spark: SparkSession, root: str, profiles: str | None = None, fail: bool = False) -> DataFrame:
    """Row counts and NULL shares of each snapshot against the source's last good one. Profiles are kept in ``profiles`` (a new
    folder if not given) for later builds; with ``fail``, drift on the latest snapshot raises."""
    return drift.profile_drift(_wh(spark, root).silver, profiles or work_dir(spark, "profiles"), fail)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return qreport.foreign_keys(_wh(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return qreport.unique_keys(_wh(spark, root))


def check_key_subset(spark: SparkSession, root: str) -> DataFrame:
    return qreport.key_subset(_wh(spark, root))


def check_rollup(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return checks.check_rollup(wh.gold_positions, wh.gold_trade_lots)


def check_row_formula(spark: SparkSession, root: str) -> DataFrame:
    return qreport.row_formula(_wh(spark, root))


def check_id_prefix(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_id_prefix(_wh(spark, root).silver)


def check_null_rates(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_null_rates(_wh(spark, root).silver)


def load_profile(spark: SparkSession, root: str) -> DataFrame:
    return checks.load_profile(_wh(spark, root).silver)


def check_parent_coverage(spark: SparkSession, root: str) -> DataFrame:
    return qreport.parent_coverage(_wh(spark, root))


def check_count_balance(spark: SparkSession, root: str) -> DataFrame:
    return qreport.count_balance(_wh(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return qreport.accepted_values(_wh(spark, root))


def check_null_parity(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_null_parity(_wh(spark, root).silver)


def check_group_counts(spark: SparkSession, root: str) -> DataFrame:
    return qreport.group_counts(_wh(spark, root))


# ------------------------------------------------------------------ audits


def source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return audits.source_reconciliation(wh.gold_positions, wh.feed_lot_rollup, wh.gold_positions_fund)


def lot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reconcile.lot_reconciliation(
        wh.oms_load, wh.tables.read("book_lots"), wh.account_master, wh.security_master,
        wh.tables.read("security_prices"),
    )


def price_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reconcile.price_reconciliation(
        wh.custodian_load, wh.oms_load, wh.fund_load, wh.security_master, wh.tables.read("security_prices")
    )


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.position_changes(_wh(spark, root).gold_positions)


def position_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Holdings on which a source system disagrees with the books."""
    wh = _wh(spark, root)
    sources = {"custodian": wh.gold_positions, "oms": wh.feed_lot_rollup, "fund": wh.gold_positions_fund}
    return holdings.position_breaks(wh.canonical_positions, sources)


def value_change_attribution(spark: SparkSession, root: str) -> DataFrame:
    """How much of each account's change in value came from prices, trades and new or closed holdings."""
    tables = _wh(spark, root).tables
    return holdings.value_change_attribution(tables.read("book_lots"), tables.read("security_prices"))


def tax_loss_harvest(spark: SparkSession, root: str, position_date: str = holdings.SNAPSHOT) -> DataFrame:
    """Lots held at a loss, and whether a recent purchase stands in the way of selling them."""
    tables = _wh(spark, root).tables
    return holdings.tax_loss_harvest(tables.read("book_lots"), tables.read("security_prices"), position_date)


def value_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Why the integrated table's value differs from the true one, step by step."""
    wh = _wh(spark, root)
    return bridge.value_bridge(wh.silver, wh.canonical_positions, wh.account_master, wh.security_master)


def collateral_pools(spark: SparkSession, root: str, position_date: str = holdings.SNAPSHOT) -> DataFrame:
    """Accounts tied together by collateral links, with the derivatives and the cash of each pool."""
    wh = _wh(spark, root)
    return collateral.collateral_pools(wh.tables.read("account_links"), wh.account_master, wh.canonical_positions, position_date)


def grain_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.grain_audit(_wh(spark, root).silver)


def household_rollup(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return audits.household_rollup(
        wh.gold_positions, wh.account_master, wh.tables.read("client_master"), wh.tables.read("account_links")
    )


def approx_security_holders(spark: SparkSession, root: str, states: str | None = None) -> DataFrame:
    """Accounts per security and snapshot date over all feeds, estimated from 100 on. The states that they come from are kept by date in
    ``states`` (a new folder if not given), where ``holders.holders`` can merge them over any dates."""
    wh = _wh(spark, root)
    lots = wh.gold_trade_lots.withColumnRenamed("acquisition_date", "position_date")
    path = states or work_dir(spark, "holder-states")
    holders.store_states([wh.gold_positions, lots, wh.gold_positions_fund], path, work_dir(spark, "holdings"))
    return holders.holders(holders.stored_states(spark, path))


def column_tags(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the governed columns, and how many values each one protects."""
    wh = _wh(spark, root)
    return tags.labelled_values(
        {
            "dim_account": wh.dim_account,
            "dim_security": wh.dim_security,
            "gold_positions": wh.gold_positions,
            "gold_positions_fund": wh.gold_positions_fund,
            "gold_trade_lots": wh.gold_trade_lots,
        }
    )


def identifier_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return audits.identifier_crosswalk(wh.account_master, wh.security_master)


def reverse_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return audits.reverse_crosswalk(wh.tables.read("book_lots"), wh.account_master, wh.security_master)


def isin_check_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.isin_check_audit(_wh(spark, root).security_master)


def key_set_compare(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return audits.key_set_compare(wh.custodian_load, "SEC_CUSIP", wh.security_master, "cusip")


# ------------------------------------------------------------------ exports


def collateral_links(spark: SparkSession, root: str) -> DataFrame:
    return links.round_robin_links(_wh(spark, root).account_master)


def stub_master_build(spark: SparkSession, root: str) -> DataFrame:
    return exports.stub_master_build(_wh(spark, root).security_master)


def export_custodian_feed(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """The books as a custodian feed, written as CSV to a landing folder (a new one if not given)."""
    wh = _wh(spark, root)
    rows = exports.export_custodian_feed(wh.canonical_positions, wh.account_master, wh.security_master)
    return landing.publish_feed(rows, landing_root or work_dir(spark, "landing"), "custodian", "AS_OF_DT")


def export_oms_feed(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return exports.export_oms_feed(wh.tables.read("book_lots"), wh.canonical_positions, wh.account_master, wh.security_master)


def export_fund_feed(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return exports.export_fund_feed(wh.canonical_positions, wh.account_master, wh.security_master)


def sequence_position_ids(spark: SparkSession, root: str) -> DataFrame:
    return exports.sequence_position_ids(_wh(spark, root).canonical_positions)


# ------------------------------------------------------------------ added jobs


def rescore_stored_runs(spark: SparkSession, root: str) -> DataFrame:
    """Score the stored results table again against the truth of the current tables."""
    wh = _wh(spark, root)
    path = work_dir(spark, "scored_runs")
    truth_path = f"{path}_truth"
    wh.ground_truth.write.parquet(truth_path)
    truth = spark.read.parquet(truth_path)
    scored = answers.scored_run(wh.tables.read("tier_answers"), wh.questions, truth)
    results.write_scored_run(scored, path)
    return results.rescore_stored(results.read_runs(spark, path, scored.schema), truth)


def check_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Publish the feeds to a landing folder, then confirm from the storage listing that a
    data file is present for every feed and snapshot date the deliveries name."""
    wh = _wh(spark, root)
    landing_root = work_dir(spark, "landing")
    landing.publish(spark, landing_root, _raws(wh), {}).count()
    return landing.check_landed(spark, landing_root, _raws(wh))


def score_display(spark: SparkSession, root: str) -> DataFrame:
    """Scored answers with value, truth and variance formatted for a report."""
    wh = _wh(spark, root)
    scored = answers.score_answers(wh.tables.read("tier_answers"), wh.questions, wh.ground_truth)
    return answers.display(scored, wh.questions)
