"""Named check suites over a warehouse, and the all-checks quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.plans import tiers
from positra.plans.warehouse import Warehouse
from positra.quality import checks as C


class QualityFailure(RuntimeError):
    """Raised by ``enforce`` when any check fails."""


def loads(wh: Warehouse) -> dict[str, DataFrame]:
    return {"custodian": wh.custodian_load, "oms": wh.oms_load, "fund": wh.fund_load}


def masters(wh: Warehouse) -> dict[str, DataFrame]:
    return {"account_master": wh.account_master, "security_master": wh.security_master}


def foreign_keys(wh: Warehouse) -> DataFrame:
    return C.union_checks(
        [
            C.check_foreign_key(wh.gold_positions, "gold_positions", "account_id", wh.dim_account, "account_id"),
            C.check_foreign_key(wh.gold_positions, "gold_positions", "security_id", wh.dim_security, "security_id"),
            C.check_foreign_key(wh.gold_trade_lots, "gold_trade_lots", "account_id", wh.dim_account, "account_id"),
            C.check_foreign_key(wh.gold_trade_lots, "gold_trade_lots", "security_id", wh.dim_security, "security_id"),
            C.check_foreign_key(
                wh.naive_gold_positions, "naive_gold_positions", "account_id", wh.dim_account, "account_id"
            ),
        ]
    )


def unique_keys(wh: Warehouse) -> DataFrame:
    return C.union_checks(
        [
            C.check_unique(wh.tables.read("client_master"), "client_master", "client_id"),
            C.check_unique(wh.account_master, "account_master", "account_id"),
            C.check_unique(wh.security_master, "security_master", "security_id"),
            C.check_unique(wh.security_master, "security_master", "ticker"),
            C.check_unique(wh.security_stub, "security_stub", "security_master_id"),
            C.check_unique(wh.gold_positions, "gold_positions", "position_id"),
        ]
    )


def accepted_values(wh: Warehouse) -> DataFrame:
    return C.union_checks(
        [
            C.check_accepted_values(wh.security_master, "security_master", {"asset_class": C.ASSET_CLASSES}),
            C.check_accepted_values(
                wh.account_master,
                "account_master",
                {"account_type": C.ACCOUNT_TYPES, "strategy_type": C.STRATEGY_TYPES},
            ),
            C.check_accepted_values(wh.tables.read("client_master"), "client_master", {"client_type": C.CLIENT_TYPES}),
        ]
    )


def key_subset(wh: Warehouse) -> DataFrame:
    return C.check_feed_keys(loads(wh), masters(wh))


def row_formula(wh: Warehouse) -> DataFrame:
    return C.check_row_formula(loads(wh))


def count_balance(wh: Warehouse) -> DataFrame:
    return C.check_count_balance(
        wh.silver, wh.gold_positions, loads(wh), tiers.stub_lookup(wh.security_stub), wh.account_master, wh.security_master
    )


def group_counts(wh: Warehouse) -> DataFrame:
    return C.check_group_counts(wh.silver, loads(wh), tiers.stub_lookup(wh.security_stub))


def parent_coverage(wh: Warehouse) -> DataFrame:
    return C.check_parent_coverage(
        wh.tables.read("client_master"),
        wh.account_master,
        wh.tables.read("account_links"),
        wh.security_stub,
        wh.silver,
    )


def rollup_summary(wh: Warehouse) -> DataFrame:
    detail = C.check_rollup(wh.gold_positions, wh.gold_trade_lots)
    return detail.agg(F.count_if(~F.col("passed")).alias("n")).select(
        *C.check_row("rollup:gold_positions.quantity", "gold_positions", F.col("n"), 0)
    )


def single_table_checks(wh: Warehouse) -> DataFrame:
    """All checks that need nothing but the rows of one table, in one scan of each."""
    lookup = tiers.stub_lookup(wh.security_stub)
    silver = "silver_positions"
    declared = [
        (
            wh.silver,
            [
                *C.not_null(silver, ["record_id", "source_system", "account_ref", "security_ref"]),
                *C.id_prefix(),
                *C.null_rates(),
                C.null_parity(),
                C.conditional_null(silver, "source_system = 'RUBY'", "unrealized_gl"),
                *C.group_counts(loads(wh), lookup),
                C.silver_balance(loads(wh), lookup),
            ],
        ),
        (
            wh.gold_positions,
            [
                *C.not_null("gold_positions", list(tiers.GOLD_POSITION_COLUMNS)),
                C.gold_balance(wh.custodian_load, wh.account_master, wh.security_master),
            ],
        ),
        (wh.dim_account, C.not_null("dim_account", ["account_id", "custodian_account_num", "portfolio_code", "fund_code"])),
        (wh.dim_security, C.not_null("dim_security", ["security_id", "cusip", "isin", "ticker"])),
    ]
    return C.union_checks([C.measured(table, checks) for table, checks in declared])


def quality_report(wh: Warehouse) -> DataFrame:
    """Every declared check over every tier, as one table of check rows."""
    return C.union_checks(
        [
            single_table_checks(wh),
            unique_keys(wh),
            accepted_values(wh),
            foreign_keys(wh),
            key_subset(wh),
            row_formula(wh),
            C.check_exact_domain(wh.silver, "silver_positions", "source_system", C.SOURCES),
            parent_coverage(wh),
            rollup_summary(wh),
        ]
    )


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``QualityFailure`` listing the failed checks, if any; else return the report.
    Only the failing rows -- at most one per declared check -- reach the driver."""
    failed = [r["check_id"] for r in report.filter(~F.col("passed")).select("check_id").collect()]
    if failed:
        raise QualityFailure(f"{len(failed)} data-quality checks failed: {', '.join(sorted(failed))}")
    return report
