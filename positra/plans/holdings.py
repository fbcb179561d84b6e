"""Reports on the books: breaks against the sources, reasons of value changes, lots held at a loss."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from positra.functions.money import market_value
from positra.plans.truth import SNAPSHOT, held_lots

HOLDING = ["account_id", "security_id", "position_date"]
WASH_SALE_DAYS = 30


def position_breaks(book: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Holdings on which a source and ``book`` disagree: one is missing on either side, or the
    quantities are more than one unit apart. Rows of one holding are added up.

    All sides are summed in one grouping with map-side partial sums, so no holding is joined
    and the books are read once for all sources.
    """
    sides = {"book": book, **sources}
    rows = [df.select(*HOLDING, F.lit(s).alias("side"), "quantity", "market_value") for s, df in sides.items()]
    held = reduce(DataFrame.unionByName, rows).groupBy(*HOLDING).agg(
        *[
            F.struct(
                F.count_if(F.col("side") == s).alias("n"),
                F.sum(F.when(F.col("side") == s, F.col("quantity"))).alias("quantity"),
                F.sum(F.when(F.col("side") == s, F.col("market_value"))).alias("value"),
            ).alias(s)
            for s in sides
        ]
    )
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("source"), F.col(s).alias("held")) for s in sources]))
    pairs = held.select(*HOLDING, "book", each.alias("other")).select(*HOLDING, "book", "other.source", "other.held")
    status = (
        F.when((F.col("book.n") > 0) & (F.col("held.n") == 0), "missing")
        .when((F.col("book.n") == 0) & (F.col("held.n") > 0), "not_in_book")
        .when(F.abs(F.col("book.quantity") - F.col("held.quantity")) > 1, "quantity")
    )
    return pairs.withColumn("status", status).filter("status IS NOT NULL").select(
        "source",
        *HOLDING,
        "status",
        F.col("book.quantity").alias("book_quantity"),
        F.col("held.quantity").alias("source_quantity"),
        F.col("book.value").alias("book_value"),
        F.col("held.value").alias("source_value"),
    )


def value_change_attribution(book_lots: DataFrame, security_prices: DataFrame) -> DataFrame:
    """Per account and snapshot date, how its value changed since the snapshot before: through
    holdings opened and closed, through trades in those kept, and the rest through prices."""
    dates = security_prices.select("price_date").filter("price_date IS NOT NULL").distinct()
    # One row per snapshot date, so one task can put them in order.
    calendar = dates.select("price_date", F.lead("price_date").over(Window.orderBy("price_date")).alias("next_date"))
    first = dates.agg(F.min("price_date")).scalar()
    value = F.round(F.col("raw_quantity").cast("decimal(19,4)") * F.col("market_price"), 2).cast("decimal(18,2)")
    held = held_lots(book_lots, security_prices).withColumn("value", value)
    held = held.join(calendar, F.col("position_date") == F.col("price_date"))
    # Each holding is the later side on its own date and the earlier one on the next.
    sides = F.array(
        F.struct(F.col("position_date").alias("on"), F.lit(True).alias("later")),
        F.struct(F.col("next_date").alias("on"), F.lit(False).alias("later")),
    )
    both = held.select("account_id", "security_id", "raw_quantity", "market_price", "value", F.inline(sides))
    both = both.filter(F.col("on") > first)

    def side(column: str, later: bool):
        return F.max(F.when(F.col("later") == later, F.col(column)))

    pairs = both.groupBy("account_id", "security_id", F.col("on").alias("position_date")).agg(
        side("value", False).alias("start"),
        side("value", True).alias("end"),
        (side("raw_quantity", True) - side("raw_quantity", False)).cast("decimal(19,4)").alias("traded"),
        side("market_price", True).alias("close"),
    )
    zero = F.lit(0).cast("decimal(28,2)")

    def total(column):
        return F.coalesce(F.sum(column), zero).cast("decimal(28,2)")

    sums = pairs.groupBy("account_id", "position_date").agg(
        total(F.col("start")).alias("start_value"),
        total(F.col("end")).alias("end_value"),
        total(F.when(F.col("start").isNull(), F.col("end"))).alias("opened_value"),
        total(F.when(F.col("end").isNull(), F.col("start"))).alias("closed_value"),
        total(F.round(F.col("traded") * F.col("close"), 2).cast("decimal(18,2)")).alias("trade_effect"),
    )
    rest = F.expr("end_value - start_value - opened_value + closed_value - trade_effect").cast("decimal(28,2)")
    return sums.withColumn("price_effect", rest)


def tax_loss_harvest(book_lots: DataFrame, security_prices: DataFrame, position_date: str = SNAPSHOT) -> DataFrame:
    """Lots worth less than they cost on ``position_date``, with their holding period and whether
    the account bought the same security in another lot in the 30 days up to then."""
    day = F.lit(position_date).cast("date")
    closes = security_prices.filter(F.col("price_date") == day).select("security_id", "close_price").dropDuplicates(["security_id"])
    lots = book_lots.filter(F.col("acquisition_date") <= day)
    # The smallest and greatest id tell whether there is a lot other than the one at hand.
    recent = lots.filter(F.col("acquisition_date") >= F.date_sub(day, WASH_SALE_DAYS)).groupBy("account_id", "security_id")
    recent = recent.agg(F.min("lot_id").alias("_least"), F.max("lot_id").alias("_greatest"))
    other = (F.col("_least") != F.col("lot_id")) | (F.col("_greatest") != F.col("lot_id"))
    valued = lots.filter("remaining_quantity > 0").join(closes, "security_id")
    valued = valued.withColumn("market_value", market_value(F.col("remaining_quantity"), F.col("close_price")))
    valued = valued.withColumn("unrealized_gain_loss", (F.col("market_value") - F.col("cost_basis")).cast("decimal(18,2)"))
    return valued.filter("unrealized_gain_loss < 0").join(recent, ["account_id", "security_id"], "left").select(
        "lot_id",
        "account_id",
        "security_id",
        "acquisition_date",
        F.when(day > F.add_months("acquisition_date", 12), "long").otherwise("short").alias("term"),
        "market_value",
        "cost_basis",
        "unrealized_gain_loss",
        F.coalesce(other, F.lit(False)).alias("recent_purchase"),
    )
