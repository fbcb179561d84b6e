"""Round-robin pairing of two account groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.operators.sequence import sequence_numbers


class NoPartnerAccounts(ValueError):
    """Raised when there are accounts to link but no accounts to link them to."""


def round_robin_links(
    accounts: DataFrame,
    from_strategy: str = "Derivatives",
    to_strategy: str = "Cash",
    link_type: str = "otc_collateral",
) -> DataFrame:
    """Pair the i-th ``from_strategy`` account (by account_id, 0-based) with the
    (i mod n)-th ``to_strategy`` account, n being how many there are. An equi-join on
    the computed partner index -- no pairs beyond the one per account."""
    src = accounts.filter(F.col("strategy_type") == from_strategy).select("account_id")
    dst = accounts.filter(F.col("strategy_type") == to_strategy).select(F.col("account_id").alias("linked_account_id"))
    n_dst = dst.count()
    if n_dst == 0:
        if src.limit(1).count():
            raise NoPartnerAccounts(
                f"{from_strategy} accounts exist but there is no {to_strategy} account to link them to"
            )
        return src.select("account_id", F.lit(None).cast("string").alias("linked_account_id"), F.lit(link_type).alias("link_type")).limit(0)
    src_n = sequence_numbers(src, ["account_id"], "i").withColumn("j", F.pmod(F.col("i") - 1, F.lit(n_dst)))
    dst_n = sequence_numbers(dst, ["linked_account_id"], "j1").withColumn("j", F.col("j1") - 1)
    return src_n.join(dst_n, "j").select("account_id", "linked_account_id", F.lit(link_type).alias("link_type"))
