"""Deletes passages of whole lines that an earlier place has already, in any document.

A passage counts from ``min_words`` words on. From every line, the lines that just reach that many
words are one run, onwards and backwards. A line lies in a repeated passage exactly if one of the
runs around it has an earlier place, so equal runs are all that has to be found: the first place
of each stays, and what the others cover is deleted. Places are ordered by document id and line.

All steps are joins, windows and aggregates over small rows of hashes; texts are read once to
hash them and once to take the lines out.

Defined results: null texts stay null; a text of which every line goes becomes empty; blank lines
don't count as lines of a passage, and those between deleted lines go with them; rows that repeat both id and text are
one document and come out equal; rows without an id come first; other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from positra.llm.mixing import word_count
from positra.llm.storage import stored

MIN_WORDS = 50


def document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """The lines with words: doc, pos (in the text), before (pos of the line before, or -1), hash,
    and the number of the document's words up to the line's start and end."""
    lines = docs.select(document_key().alias("doc"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.select("doc", "pos", F.xxhash64("line").alias("hash"), word_count(F.col("line")).alias("words"))
    in_order = Window.partitionBy("doc").orderBy("pos")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lines.filter("words > 0")
        .withColumn("before", F.coalesce(F.lag("pos").over(in_order), F.lit(-1)))
        .filter("before <> pos")
        .withColumn("end", F.sum("words").over(upto))
        .withColumn("start", F.col("end") - F.col("words"))
        .drop("words")
    )


def shortest_runs(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, before, first, last, hash) of the lines that just reach ``min_words`` words from each line on,
    and of those that do so backwards, where these are others."""
    by_doc = Window.partitionBy("doc")
    onwards = by_doc.orderBy("start").rangeBetween(0, min_words - 1)
    backwards = by_doc.orderBy("end").rangeBetween(1 - min_words, 0)

    def run(frame: WindowSpec, found: Column) -> Column:
        ends = [F.min("before").over(frame).alias("before"), F.min("pos").over(frame).alias("first"), F.max("pos").over(frame).alias("last")]
        return F.struct(*ends, F.xxhash64(F.collect_list("hash").over(frame)).alias("hash"), found.alias("found"))

    reaches = F.max("end").over(onwards) - F.col("start") >= min_words
    longer = F.col("start") - F.min("start").over(backwards) >= min_words  # else it is the run onwards from its first line
    runs = lines.select("doc", F.array(run(onwards, reaches), run(backwards, longer)).alias("runs"))
    return runs.select("doc", F.inline(F.filter("runs", lambda r: r["found"]))).drop("found")


def repeated_runs(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, first, last): the lines of ``doc`` that an earlier place has as well."""
    runs = stored(shortest_runs(lines, min_words), "runs")
    place = F.struct("doc", "first")
    earliest = runs.groupBy("hash").agg(F.min(place).alias("origin"), F.count("*").alias("n")).filter("n > 1")
    later = runs.join(earliest, "hash").filter(place != F.col("origin")).select("doc", "before", "first", "last")
    # Runs that overlap or follow one another become one.
    in_order = Window.partitionBy("doc").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    later = later.withColumn("apart", F.coalesce(F.col("before") > reached, F.lit(True)).cast("int"))
    later = later.withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return later.groupBy("doc", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeated passages taken out of ``text``, and ``removed_lines``, their number."""
    runs = repeated_runs(hashed_lines(docs), min_words).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("_runs"))
    runs = stored(runs, "repeats").withColumnRenamed("doc", "_doc")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "removed_lines")]
    text_lines = F.split("text", "\n")
    left = F.filter(
        text_lines, lambda _, at: ~F.exists("_runs", lambda run: (at >= run["first"]) & (at <= run["last"]))
    )
    # The small side is hashed, so texts are shuffled but not sorted.
    found = docs.withColumn("_doc", document_key()).join(runs.hint("shuffle_hash"), "_doc", "left")
    found = found.withColumn("_left", F.when(F.col("_runs").isNotNull(), left))
    return found.select(
        *kept,
        F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join("_left", "\n")).alias("text"),
        F.when(F.col("_runs").isNull(), 0).otherwise(F.size(text_lines) - F.size("_left")).alias("removed_lines"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
