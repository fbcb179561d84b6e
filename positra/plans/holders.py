"""How many accounts hold each security, from states that can be merged.

Each snapshot date keeps one small state per security: a HyperLogLog sketch of the accounts and, for
securities with few of them, the accounts themselves. New dates only add their own states, and the
holders over several dates come from merging states, without the positions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_BITS = 12  # a standard error of 1.6 %, so 95 % of the counts are within 3.3 %
LISTED = 200  # an estimate up to this keeps the accounts; the true count is then far beyond 100 for all others
STATE = "security_id string, sketch binary, accounts array<string>, position_date date"
GROUP = ["security_id", "position_date"]


def holder_states(holdings: DataFrame) -> DataFrame:
    """The state of each security and date of ``holdings`` (security_id, position_date, account_id; repeats change nothing).
    ``holdings`` is read twice: only those of securities with few accounts are told apart account by account."""
    sketches = holdings.groupBy(*GROUP).agg(F.hll_sketch_agg("account_id", F.lit(SKETCH_BITS)).alias("sketch"))
    few = sketches.filter(F.hll_sketch_estimate("sketch") <= LISTED).select(*GROUP)
    listed = holdings.join(few, GROUP, "left_semi").groupBy(*GROUP).agg(F.collect_set("account_id").alias("accounts"))
    return sketches.join(listed, GROUP, "left").select("security_id", "sketch", "accounts", "position_date")


def store_states(facts: list[DataFrame], path: str, scratch: str) -> None:
    """Store the states of all ``facts`` at ``path``, in place of those that their dates had before. The holdings are written to
    ``scratch``, a new folder, so that the facts are computed once."""
    reduce(DataFrame.unionByName, [f.select(*GROUP, "account_id") for f in facts]).write.parquet(scratch)
    holdings = facts[0].sparkSession.read.schema("security_id string, position_date date, account_id string").parquet(scratch)
    states = holder_states(holdings).hint("rebalance", "position_date")
    states.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("position_date").parquet(path)


def stored_states(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE).parquet(path)


def holders(states: DataFrame, by: tuple[str, ...] = ("security_id", "position_date")) -> DataFrame:
    """Distinct accounts per group, merged from ``states``: exact where all of them list their accounts, else estimated."""
    merged = states.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
        F.bool_and(F.col("accounts").isNotNull()).alias("listed"),
        F.size(F.array_distinct(F.flatten(F.collect_list("accounts")))).cast("long").alias("exact"),
    )
    return merged.select(*by, F.when(F.col("listed"), F.col("exact")).otherwise(F.col("estimate")).alias("holders"))
