"""Step by step from the value of the integrated table to the true one, per snapshot date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.operators.identity import resolve_key
from positra.plans.holdings import HOLDING
from positra.plans.tiers import CUSTODIAN_AUTHORITY, Authority

STEPS = ("integrated_value", "other_sources", "unresolved", "repeated", "missing", "not_in_book", "difference", "true_value")


def value_bridge(
    silver: DataFrame, truth: DataFrame, account_master: DataFrame, security_master: DataFrame, authority: Authority = CUSTODIAN_AUTHORITY
) -> DataFrame:
    """Per date: the integrated value, what the other sources, unknown keys and repeated rows add to it, what is missing from it, not
    in the books or valued differently there, and the true value. The steps add up exactly."""
    trusted = F.col("source_system") == authority.source_system
    value = F.col("market_value")
    totals = silver.groupBy("position_date").agg(
        F.sum(value).alias("integrated_value"), F.sum(F.when(~trusted, value)).alias("other_sources"), F.sum(F.when(trusted, value)).alias("trusted")
    )
    # Rows of one raw key and date are added up first, so the lookups see each key once.
    keys = silver.filter(trusted).groupBy("account_ref", "security_ref", "position_date").agg(F.sum(value).alias("total"), F.max(value).alias("top"))
    known = keys.join(account_master, F.col("account_ref") == F.col(authority.account_key), "left_semi")
    known = known.join(security_master, F.col("security_ref") == F.col(authority.security_key), "left_semi")
    resolved = known.groupBy("position_date").agg(F.sum("total").alias("resolved"))
    rows = resolve_key(keys, account_master, "account_ref", authority.account_key, {"account_id": "account_id"})
    rows = resolve_key(rows, security_master, "security_ref", authority.security_key, {"security_id": "security_id"})

    sides = rows.select(*HOLDING, F.col("top").alias("kept"), F.lit(None).cast(truth.schema["market_value"].dataType).alias("true"))
    sides = sides.unionByName(truth.select(*HOLDING, F.lit(None).cast("decimal(18,2)").alias("kept"), F.col("market_value").alias("true")))
    held = sides.groupBy(*HOLDING).agg(F.max("kept").alias("kept"), F.sum("true").alias("true"))
    compared = held.groupBy("position_date").agg(
        F.sum("kept").alias("kept"),
        F.sum(F.when(F.col("kept").isNull(), F.col("true"))).alias("missing"),
        F.sum(F.when(F.col("true").isNull(), F.col("kept"))).alias("not_in_book"),
        F.sum(F.col("true") - F.col("kept")).alias("difference"),
        F.sum("true").alias("true_value"),
    )
    # One row per date and part, so this last grouping is small.
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [totals, resolved, compared])
    names = [c for c in parts.columns if c != "position_date"]
    zero = F.lit(0).cast("decimal(28,2)")
    sums = parts.groupBy("position_date").agg(*[F.coalesce(F.sum(c).cast("decimal(28,2)"), zero).alias(c) for c in names])
    steps = {"unresolved": F.col("trusted") - F.col("resolved"), "repeated": F.col("resolved") - F.col("kept")}
    return sums.select("position_date", *[(steps[c] if c in steps else F.col(c)).cast("decimal(28,2)").alias(c) for c in STEPS])
