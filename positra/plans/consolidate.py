"""One governed position per holding, from the most trusted source that delivered it.

A gap in one source loses no holding, as long as another has it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from positra.functions.money import market_value
from positra.plans.holdings import HOLDING

TRUST = ("custodian", "fund", "oms")
FIGURES = ("quantity", "market_price", "market_value", "cost_basis", "unrealized_gain_loss")


def lot_positions(trade_lots: DataFrame) -> DataFrame:
    """The order system's lots added up to positions, at the highest lot price. A lot that its ticker gives to several
    securities on one date is left out."""
    clear = trade_lots.groupBy("lot_id", "acquisition_date").agg(F.min("security_id").alias("_first"), F.max("security_id").alias("_last"))
    lots = trade_lots.join(clear.filter("_first = _last").drop("_first", "_last"), ["lot_id", "acquisition_date"], "left_semi")
    return lots.groupBy("account_id", "security_id", F.col("acquisition_date").alias("position_date")).agg(
        F.sum("remaining_quantity").cast("decimal(18,4)").alias("quantity"),
        F.max("acquisition_price").alias("market_price"),
        F.sum("cost_basis").cast("decimal(18,2)").alias("cost_basis"),
    )


def held_positions(sources: dict[str, DataFrame], trust: tuple[str, ...] = TRUST) -> DataFrame:
    """Per holding the row of the first source in ``trust`` that has it, with the greatest quantity if it has several, and ``close``: the
    highest price that the custodian has for the holding."""
    rows = [
        sources[name].select(*HOLDING, F.lit(-k).alias("trust"), F.lit(name).alias("source"), *[c for c in FIGURES if c in sources[name].columns])
        for k, name in enumerate(trust)
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    # All sources meet in one grouping, which keeps one row a holding on each side of the shuffle.
    best = F.max(F.struct("trust", *FIGURES, "source")).alias("best")
    close = F.max(F.when(F.col("source") == "custodian", F.col("market_price"))).alias("close")
    return every.groupBy(*HOLDING).agg(best, close).select(*HOLDING, "best.source", *[f"best.{c}" for c in FIGURES], "close")


def consolidated_positions(held: DataFrame) -> DataFrame:
    """``held`` (as from :func:`held_positions`, stored, since it is read twice) valued at the custodian's price for the security, or else at
    the source's own. The custodian's rows keep their figures."""
    closes = held.groupBy("security_id", "position_date").agg(F.max("close").alias("_close")).filter("_close IS NOT NULL")
    priced = held.join(closes, ["security_id", "position_date"], "left")
    own = F.col("source") == "custodian"
    priced = priced.withColumn("market_price", F.when(own, F.col("market_price")).otherwise(F.coalesce("_close", "market_price")))
    priced = priced.withColumn("market_value", F.when(own, F.col("market_value")).otherwise(market_value(F.col("quantity"), F.col("market_price"))))
    gain = (F.col("market_value") - F.col("cost_basis")).cast("decimal(18,2)")
    priced = priced.withColumn("unrealized_gain_loss", F.when(own, F.col("unrealized_gain_loss")).otherwise(gain))
    return priced.select(*HOLDING, "source", *FIGURES)
