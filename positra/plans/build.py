"""The full build: bronze loads, silver, naive gold, governed gold, then quality.

Each tier is written once and the next tier reads the written table, so every
stage starts from storage (lineage is cut at each tier, and a lost executor
costs at most one stage's recomputation). Silver is partitioned by date and
source, gold by date, so date and source filters prune files.

A build writes to a folder of its own and becomes current only when it is complete, so
readers keep the last good one while the next is made, and also if that one fails.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from positra.plans import audits, tiers
from positra.plans.tags import tag_columns
from positra.plans.warehouse import Warehouse
from positra.quality.report import enforce, quality_report
from positra.sources import deliveries, feeds
from positra.sources.commit import current_version, make_current, new_version_id, version_path


@dataclass(frozen=True)
class TierLayout:
    root: str

    def path(self, tier: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{tier}/{name}"


class StoredWarehouse(Warehouse):
    """A warehouse whose tiers are read back from a ``TierLayout`` instead of rebuilt.

    Each is read with the schema of its build, since a tier without rows may have no files."""

    def __init__(self, spark: SparkSession, source_root: str, layout: TierLayout):
        super().__init__(spark, source_root)
        self.layout = layout
        self._built = Warehouse(spark, source_root)

    def _read(self, tier: str, name: str, built: DataFrame) -> DataFrame:
        return self.spark.read.schema(built.schema).parquet(self.layout.path(tier, name))

    def _loaded(self, spec: feeds.FeedSpec) -> DataFrame:
        return feeds.loaded_rows(self.spark, self.layout.path("bronze", spec.table), spec)

    @cached_property
    def harmonized(self) -> DataFrame:
        return self.silver

    @cached_property
    def custodian_load(self) -> DataFrame:
        return self._loaded(feeds.CUSTODIAN)

    @cached_property
    def oms_load(self) -> DataFrame:
        return self._loaded(feeds.OMS)

    @cached_property
    def fund_load(self) -> DataFrame:
        return self._loaded(feeds.FUND)

    @cached_property
    def silver(self) -> DataFrame:
        return self._read("silver", "silver_positions", self._built.silver).select(*tiers.SILVER_COLUMNS)

    @cached_property
    def naive_gold_positions(self) -> DataFrame:
        return self._read("gold_naive", "naive_gold_positions", self._built.naive_gold_positions).select(*tiers.NAIVE_POSITION_COLUMNS)

    @cached_property
    def dim_account(self) -> DataFrame:
        return self._read("gold", "dim_account", self._built.dim_account)

    @cached_property
    def dim_security(self) -> DataFrame:
        return self._read("gold", "dim_security", self._built.dim_security)

    @cached_property
    def gold_positions(self) -> DataFrame:
        return self._read("gold", "gold_positions", self._built.gold_positions).select(*tiers.GOLD_POSITION_COLUMNS)

    @cached_property
    def gold_trade_lots(self) -> DataFrame:
        return self._read("gold", "gold_trade_lots", self._built.gold_trade_lots)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    if partition_by:
        # Rows of one partition come together first, or every task would add a small file to each;
        # Spark splits a partition that is too large for one task.
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)


def current_build(spark: SparkSession, source_root: str, out_root: str) -> StoredWarehouse:
    """The tiers of the last complete build under ``out_root``."""
    path = current_version(spark, out_root)
    if path is None:
        raise FileNotFoundError(f"no complete build under {out_root}")
    return StoredWarehouse(spark, source_root, TierLayout(path))


def build_all_tiers(
    spark: SparkSession,
    source_root: str,
    out_root: str,
    require_all_deliveries: bool = False,
    fail_on_quality: bool = False,
    authority: tiers.Authority = tiers.CUSTODIAN_AUTHORITY,
) -> tuple[StoredWarehouse, DataFrame]:
    """Build every tier under ``out_root`` and return the stored warehouse and its
    quality report. If asked to, a missing delivery or a failed check raises, and the
    build before stays the current one; the report is then kept beside the tiers."""
    src = Warehouse(spark, source_root, authority)
    version = new_version_id()
    layout = TierLayout(version_path(out_root, version))
    raws = {s.feed: src.raw(s) for s in feeds.FEEDS}
    if require_all_deliveries:
        deliveries.assert_complete(deliveries.manifest(raws))

    for spec in feeds.FEEDS:
        feeds.load_feed(raws[spec.feed], spec, layout.path("bronze", spec.table))

    stored = StoredWarehouse(spark, source_root, layout)
    silver = tiers.silver_positions(stored.custodian_load, stored.oms_load, stored.fund_load, src.security_stub)
    write_table(silver, layout.path("silver", "silver_positions"), ["position_date", "source_system"])

    dims = {"dim_account": src.dim_account, "dim_security": src.dim_security}
    for tier in ("gold_naive", "gold"):
        for name, df in dims.items():
            write_table(tag_columns(df) if tier == "gold" else df, layout.path(tier, name))
    write_table(
        tiers.naive_gold_positions(stored.silver, src.account_master, src.security_master),
        layout.path("gold_naive", "naive_gold_positions"),
        ["position_date"],
    )
    write_table(
        tag_columns(tiers.gold_positions(stored.silver, src.account_master, src.security_master, authority)),
        layout.path("gold", "gold_positions"),
        ["position_date"],
    )
    write_table(
        tag_columns(tiers.gold_trade_lots(stored.silver, src.account_master, src.security_master)),
        layout.path("gold", "gold_trade_lots"),
    )
    report = quality_report(stored)
    if fail_on_quality:
        path = layout.path("quality", "report")
        write_table(report, path)
        report = enforce(spark.read.schema(report.schema).parquet(path))
    make_current(spark, out_root, version)
    return stored, report


def stored_row_counts(stored: StoredWarehouse) -> DataFrame:
    """Row counts of every written table, for the run log."""
    return audits.row_count_audit(
        [
            ("bronze", "custodian_feed_load", stored.custodian_load),
            ("bronze", "oms_feed_load", stored.oms_load),
            ("bronze", "fund_feed_load", stored.fund_load),
            ("silver", "silver_positions", stored.silver),
            ("gold_naive", "naive_gold_positions", stored.naive_gold_positions),
            ("gold", "dim_account", stored.dim_account),
            ("gold", "dim_security", stored.dim_security),
            ("gold", "gold_positions", stored.gold_positions),
            ("gold", "gold_trade_lots", stored.gold_trade_lots),
        ]
    )
