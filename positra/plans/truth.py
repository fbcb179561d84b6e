"""Independent ground truth: canonical positions from book lots and closing prices,
and the true answer to every benchmark question.

Truth never reads a tier. Lots are joined to the closes of every snapshot on or
after their acquisition (an equi-join on the security plus a date condition),
then rolled up per account, security and snapshot with map-side partial sums,
so a hot account costs one pre-aggregated partition, not one giant group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT = "2024-12-31"
FOCUS_ACCOUNT = "ACC-0000007"
LOSS_THRESHOLD = -10000

CANONICAL_COLUMNS = (
    "account_id",
    "security_id",
    "position_date",
    "quantity",
    "market_price",
    "market_value",
    "cost_basis",
    "unrealized_gain_loss",
)


def held_lots(book_lots: DataFrame, security_prices: DataFrame) -> DataFrame:
    """Lots summed per (account, security, snapshot date): raw_quantity, market_price, cost_sum."""
    closes = security_prices.select("security_id", "price_date", "close_price").dropDuplicates(
        ["security_id", "price_date"]
    )
    lots = book_lots.select("account_id", "security_id", "acquisition_date", "remaining_quantity", "cost_basis")
    held = lots.join(
        closes,
        (lots["security_id"] == closes["security_id"]) & (lots["acquisition_date"] <= closes["price_date"]),
        "inner",
    ).drop(closes["security_id"])
    return held.groupBy("account_id", "security_id", F.col("price_date").alias("position_date")).agg(
        F.sum("remaining_quantity").alias("raw_quantity"),
        F.first("close_price").alias("market_price"),
        F.sum("cost_basis").alias("cost_sum"),
    )


def canonical_positions(book_lots: DataFrame, security_prices: DataFrame) -> DataFrame:
    """One row per (account, security, snapshot date d) for lots acquired on or before d
    whose security has a close on d. Quantity is rounded to whole units (halves to even);
    value is the unrounded quantity times the close, rounded half away from zero."""
    rolled = held_lots(book_lots, security_prices)
    # decimal(19,4) x decimal(18,4) is an exact decimal(38,8), so the one rounding
    # to cents is the only rounding.
    value = F.round(F.col("raw_quantity").cast("decimal(19,4)") * F.col("market_price"), 2).cast("decimal(18,2)")
    cost = F.col("cost_sum").cast("decimal(18,2)")
    return rolled.select(
        "account_id",
        "security_id",
        "position_date",
        F.bround("raw_quantity", 0).cast("decimal(18,4)").alias("quantity"),
        F.col("market_price").cast("decimal(18,4)").alias("market_price"),
        value.alias("market_value"),
        cost.alias("cost_basis"),
        (value - cost).cast("decimal(18,2)").alias("unrealized_gain_loss"),
    )


def truth_values(positions: DataFrame, security_master: DataFrame, snapshot: str = SNAPSHOT) -> DataFrame:
    """The twelve true answers as (question_id, ground_truth) rows, from canonical positions
    on ``snapshot`` with the asset class of the full master. Sums over no rows are NULL,
    counts over none are 0."""
    classes = security_master.select("security_id", "asset_class")
    day = positions.filter(F.col("position_date") == F.lit(snapshot).cast("date")).join(
        classes, "security_id", "left"
    )
    fi = F.col("asset_class") == "Fixed Income"
    eq = F.col("asset_class") == "Equity"
    loss = F.col("unrealized_gain_loss") < F.lit(LOSS_THRESHOLD)
    acct = F.col("account_id") == FOCUS_ACCOUNT
    totals = day.agg(
        F.sum(F.when(acct, F.col("market_value"))).alias("Q01"),
        F.sum("market_value").alias("Q03"),
        F.sum(F.when(loss, F.col("unrealized_gain_loss"))).alias("Q04"),
        F.sum(F.when(fi, F.col("quantity"))).alias("Q05"),
        F.count(F.lit(1)).alias("Q06"),
        F.sum(F.when(fi, F.col("market_value"))).alias("Q07"),
        F.sum(F.when(eq, F.col("unrealized_gain_loss"))).alias("Q08"),
        F.count_if(loss).alias("Q10"),
        F.sum(F.when(fi, F.col("cost_basis"))).alias("Q11"),
        F.count_if(acct).alias("Q12"),
    )
    # Q02: quantity of the security held by the most distinct accounts (ties: smallest id).
    per_security = day.groupBy("security_id").agg(
        F.count_distinct("account_id").alias("holders"), F.sum("quantity").alias("qty")
    )
    top = per_security.agg(
        F.min_by("qty", F.struct((-F.col("holders")).alias("h"), F.col("security_id"))).alias("Q02")
    )
    q09 = F.try_divide(F.col("Q07").cast("double"), F.col("Q03").cast("double")) * F.lit(100.0)
    scalars = totals.select(
        *[F.col(q).cast("double").alias(q) for q in ("Q01", "Q03", "Q04", "Q05", "Q06", "Q07", "Q08")],
        q09.alias("Q09"),
        *[F.col(q).cast("double").alias(q) for q in ("Q10", "Q11", "Q12")],
    )
    long = scalars.unpivot([], scalars.columns, "question_id", "ground_truth")
    q02 = top.select(F.lit("Q02").alias("question_id"), F.col("Q02").cast("double").alias("ground_truth"))
    return long.unionByName(q02)


def ground_truth_answers(positions: DataFrame, security_master: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per question in ``questions``: question_id, result_type, ground_truth."""
    long = truth_values(positions, security_master)
    return questions.select("question_id", "result_type").join(long, "question_id", "left").select(
        "question_id", "result_type", F.col("ground_truth").cast("double")
    )
