"""Mixes documents of many sources to target weights.

Every source gets words in proportion to its weight, but at most ``max_epochs`` times
its own size: sources above that are clamped and their excess goes to the others by
weight until none is above (water-filling). A source's documents are then repeated as
whole epochs, plus one part of an epoch: the documents that come first in a seeded
random order, of which the last one may be taken in part. So the words taken meet the
target, and reruns agree.

Defined results: documents without words weigh nothing and are never taken; rows without a source form
a source of their own; repeated rows count each time and share their place in the
random order; an empty table gives an empty result; other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from positra.llm.storage import stored

SPACE = r"\x20\x09-\x0D"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
_BUCKET_BITS = 12  # the random order is summed in 4,096 ranges for each source


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    return F.array_join(F.slice(F.split(text, f"(?<=[^{SPACE}])(?=[{SPACE}])"), F.lit(1), n), "")


def measured(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` plus ``size`` in words and ``_place``, its place in the seeded random order."""
    return docs.withColumns(
        {"size": word_count(F.col("text")), "_place": F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))}
    )


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size) plus ``target``, the words to take from each source.

    ``weights`` repeat over the sources by code point, null last. The windows run over one
    row for each source. In the order of cap by weight, sources clamp one after another;
    the first one that doesn't gives the words for each unit of weight of all that follow.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    clamping = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = clamping.rowsBetween(Window.unboundedPreceding, -1)
    onwards = clamping.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = clamping.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    return (
        sizes.withColumn("_weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("_cap", F.col("source_size") * F.lit(max_epochs))
        .withColumn("_level", left / F.sum("_weight").over(onwards))
        .withColumn("_fits", F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level")))
        .withColumn("_fits", F.first("_fits", ignorenulls=True).over(everything))
        .withColumn("target", F.coalesce(F.least("_cap", F.col("_fits") * F.col("_weight")), F.col("_cap")))
        .select("source", "source_size", "target")
    )


def mixing_plan(rows: DataFrame, weights=WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row for each source of ``rows`` (source, size, _place): its size and target, the
    whole epochs, and the place in the random order up to which documents are taken once more.

    The place is found in two steps, from sums over ranges of the order and then within one
    range, so no task gets all rows of a source.
    """
    rows = rows.withColumn("_range", F.shiftright("_place", 64 - _BUCKET_BITS))
    ranges = rows.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes, weights, share, max_epochs).withColumn("epochs", epochs)
    targets = stored(
        targets.withColumn("_part", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "targets"
    )

    def reached(steps: DataFrame, order: str) -> DataFrame:
        """The step of each source at which the running words, after ``_before``, reach ``_part``."""
        running = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        steps = steps.withColumn("_upto", F.col("_before") + F.sum("_words").over(running))
        return steps.filter((F.col("_upto") >= F.col("_part")) & (F.col("_upto") - F.col("_words") < F.col("_part"))).withColumn(
            "_before", F.col("_upto") - F.col("_words")
        )

    parts = targets.filter("_part > 0").select(F.col("source").alias("_of"), "_part")
    ranges = ranges.join(parts, F.col("source").eqNullSafe(F.col("_of"))).withColumn("_before", F.lit(0))
    edge = stored(reached(ranges, "_range").select("_of", F.col("_range").alias("_at"), "_part", "_before"), "ranges")
    places = (
        rows.join(edge, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_at")))
        .groupBy("source", "_place", "_part", "_before")
        .agg(F.sum("size").alias("_words"))
    )
    last = reached(places, "_place").select(
        F.col("source").alias("_of"),
        F.col("_place").alias("last_place"),
        ((F.col("_part") - F.col("_before")) / F.col("_words")).alias("last_share"),
    )
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("_of")), "left")
    return stored(plan.select("source", "source_size", "target", "epochs", "last_place", "last_share"), "plan")


def mixed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` plus source_size, target, ``copies`` (whole repetitions) and ``part_words``
    (words of one more repetition that is taken in part)."""
    names = [c for c in rows.columns if c not in ("source_size", "target", "copies", "part_words")]
    once_more = F.coalesce(F.col("r._place") < F.col("p.last_place"), F.lit(False)).cast("int")
    part = F.when(F.col("r._place") == F.col("p.last_place"), F.floor(F.col("r.size") * F.col("p.last_share") + 1e-6))
    return rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))).select(
        *[F.col(f"r.`{c}`") for c in names],
        "p.source_size",
        "p.target",
        F.when(F.col("r.size") > 0, F.col("p.epochs") + once_more).otherwise(0).cast("int").alias("copies"),
        F.coalesce(part, F.lit(0)).cast("long").alias("part_words"),
    )


def repeated(rows: DataFrame) -> DataFrame:
    """The rows of :func:`mixed` as often as the mix takes them, the text cut where a part is taken."""
    whole = F.array_repeat(F.lit(-1).cast("long"), F.col("copies"))
    part = F.when(F.col("part_words") > 0, F.array(F.col("part_words"))).otherwise(F.array().cast("array<bigint>"))
    return rows.withColumn("_words", F.explode(F.concat(whole, part))).withColumn(
        "text", F.when(F.col("_words") < 0, F.col("text")).otherwise(first_words(F.col("text"), F.col("_words").cast("int")))
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = stored(measured(docs).select("doc_id", "source", "size", "_place"), "sizes")
    taken = F.col("copies") * F.col("size") + F.col("part_words")
    return mixed(rows, mixing_plan(rows)).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies", "part_words"
    )
