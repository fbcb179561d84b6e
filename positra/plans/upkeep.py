"""Upkeep of the stored position fact as custodian files land, late ones included.

The fact holds one position per account, security and date: of all rows that report it, the one that landed
last counts, then the one with the greatest value. That choice gives the same result in any order, so
new rows are compared with the stored ones of their dates only, and the fact ends up as if built from all
rows at once.

Each snapshot date is a versioned table of its own. A date is rewritten only if the new rows change it,
and becomes current in one step; all other files stay as they are. So a run that failed halfway
is repeated as it is, and a run without news writes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from positra.functions.keys import surrogate_key
from positra.operators.identity import resolve_key
from positra.plans.holdings import HOLDING
from positra.plans.tiers import CUSTODIAN_AUTHORITY
from positra.session import work_dir
from positra.sources.commit import commit_version, current_version, filesystem

# What decides between rows of one position, most important first; the rest only settles ties.
RANK = ["landed_at", "market_value", "quantity", "market_price", "cost_basis", "unrealized_gain_loss", "currency"]
FACT = (
    "position_id string, account_id string, security_id string, position_date date, landed_at timestamp, "
    "market_value decimal(18,2), quantity decimal(18,4), market_price decimal(18,4), cost_basis decimal(18,2), "
    "unrealized_gain_loss decimal(18,2), currency string"
)


def resolved_rows(custodian_load: DataFrame, account_master: DataFrame, security_master: DataFrame) -> DataFrame:
    """Valid custodian rows with their canonical ids and the time they landed. Rows with unknown keys drop."""
    rows = resolve_key(custodian_load, account_master, "ACCT_NUM", CUSTODIAN_AUTHORITY.account_key, {"account_id": "account_id"})
    rows = resolve_key(rows, security_master, "SEC_CUSIP", CUSTODIAN_AUTHORITY.security_key, {"security_id": "security_id"})
    return rows.select(
        "account_id",
        "security_id",
        F.col("AS_OF_DT").alias("position_date"),
        "landed_at",
        F.col("MKT_VAL").alias("market_value"),
        F.col("UNITS").alias("quantity"),
        F.col("MKT_PRC").alias("market_price"),
        F.col("COST_BASIS").alias("cost_basis"),
        F.col("UNRLZD_GL").alias("unrealized_gain_loss"),
        F.col("CCY").alias("currency"),
    )


def current_positions(rows: DataFrame) -> DataFrame:
    """One row per position: the one that counts."""
    best = rows.groupBy(*HOLDING).agg(F.max(F.struct(*RANK)).alias("best")).select(*HOLDING, "best.*")
    position_id = surrogate_key(F.col("account_id"), F.col("security_id"), F.date_format("position_date", "yyyy-MM-dd"))
    return best.select(position_id.alias("position_id"), *HOLDING, *RANK)


def _date_root(root: str, day: date) -> str:
    return f"{root.rstrip('/')}/position_date={day.isoformat()}"


def stored_dates(spark: SparkSession, root: str) -> list[date]:
    """The snapshot dates that the fact under ``root`` holds."""
    fs, path = filesystem(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(date.fromisoformat(n.partition("=")[2]) for n in names if n.startswith("position_date="))


def read_fact(spark: SparkSession, root: str, dates: list[date] | None = None) -> DataFrame:
    """The fact under ``root``, or its part for some ``dates``, as it is now: later changes don't show."""
    wanted = set(stored_dates(spark, root)).intersection(dates) if dates is not None else stored_dates(spark, root)
    paths = [p for day in sorted(wanted) if (p := current_version(spark, _date_root(root, day)))]
    return spark.read.schema(FACT).parquet(*paths) if paths else spark.createDataFrame([], FACT)


def apply_rows(spark: SparkSession, root: str, rows: DataFrame) -> list[date]:
    """Bring the fact under ``root`` up to date with ``rows`` (as from :func:`resolved_rows`), and return the dates that
    were rewritten. Rows that the fact knows, or that lose against it, change nothing."""
    staged = work_dir(spark, "changes")
    found = current_positions(rows)
    found.withColumn("day", F.col("position_date")).hint("rebalance", "day").write.partitionBy("day").parquet(staged)
    new = spark.read.schema(f"{FACT}, day date").parquet(staged)
    days = [r["day"] for r in new.select("day").distinct().collect()]
    stored = read_fact(spark, root, days).select(*HOLDING, F.struct(*RANK).alias("stored"))
    better = F.col("stored").isNull() | (F.struct(*RANK) > F.col("stored"))
    changed = new.join(stored, HOLDING, "left").filter(better).select("day").distinct()
    touched = sorted(r["day"] for r in changed.collect())
    for day in touched:
        news = new.filter(F.col("day") == F.lit(day)).drop("day")
        merged = current_positions(news.unionByName(read_fact(spark, root, [day])))
        commit_version(spark, _date_root(root, day), merged)
    return touched


def daily_totals(positions: DataFrame, suffix: str) -> DataFrame:
    count, value = F.count("*").alias(f"positions_{suffix}"), F.sum("market_value").cast("decimal(28,2)").alias(f"value_{suffix}")
    return positions.groupBy("position_date").agg(count, value)


def rebuild_late_snapshots(
    spark: SparkSession, root: str, custodian_load: DataFrame, account_master: DataFrame, security_master: DataFrame, cutoff: Column
) -> DataFrame:
    """Apply the rows that landed at or after ``cutoff`` to the fact under ``root``, which is built from the earlier ones if there is
    none yet. Per snapshot date: positions and value before and after, and how many new rows it had."""
    landed_late = F.col("landed_at") >= cutoff
    if not stored_dates(spark, root):
        apply_rows(spark, root, resolved_rows(custodian_load.filter(~landed_late), account_master, security_master))
    before = read_fact(spark, root)
    late = custodian_load.filter(landed_late)
    apply_rows(spark, root, resolved_rows(late, account_master, security_master))
    # Semi joins count each delivered row once, however many master rows share its key.
    known = late.join(account_master, F.col("ACCT_NUM") == F.col(CUSTODIAN_AUTHORITY.account_key), "left_semi")
    known = known.join(security_master, F.col("SEC_CUSIP") == F.col(CUSTODIAN_AUTHORITY.security_key), "left_semi")
    new_rows = known.groupBy(F.col("AS_OF_DT").alias("position_date")).agg(F.count("*").alias("new_rows"))
    totals = daily_totals(read_fact(spark, root), "after").join(daily_totals(before, "before"), "position_date", "left")
    zero = F.lit(0)
    return totals.join(new_rows, "position_date", "left").select(
        "position_date",
        F.coalesce("positions_before", zero).alias("positions_before"),
        "positions_after",
        F.coalesce("value_before", zero.cast("decimal(28,2)")).alias("value_before"),
        "value_after",
        F.coalesce("new_rows", zero).alias("new_rows"),
    )
