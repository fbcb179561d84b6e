"""Turns a table of documents into token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes it as Parquet
and hands it, read back, to the next stage, so a failure repeats one stage at most. All stages but the
last keep the columns of the documents table.

1. quality rules: documents that fail them go.
2. line dedup: passages that an earlier document has are deleted; documents with nothing left go.
3. n-gram join: of each group of near duplicates, the one with the smallest id stays. Different texts with
   the same id are documents of their own; of rows that repeat both, one stays.
4. mixing: documents are left out or repeated so that sources meet their target weights.
5. pieces: every text gets its piece ids, and is decoded again to compare.

Null and empty texts fail the first stage. An empty table passes through all stages. All other columns of the
documents stay with their rows, whatever their names and types.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from positra.llm import line_dedup, mixing, ngram_join, pieces, quality
from positra.llm.storage import broadcast_if_small, stored


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """``stage`` with all columns but ``COLUMNS`` packed into one that none of its own is named like."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, folder)
        known = [c for c in docs.columns if c in COLUMNS]
        # Numbered, since names may have dots or differ only in case.
        packed = F.struct(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(others)]).alias("_others")
        out = stage(spark, docs.select(*known, packed), folder)
        # A column that the stage makes takes the place of one named like it.
        unpacked = {c: F.col("_others")[f"c{k}"].alias(c) for k, c in enumerate(others) if c not in out.columns}
        made = [c for c in out.columns if c not in docs.columns and c != "_others"]
        return out.select(*[unpacked.get(c, F.col(f"`{c}`")) for c in (*docs.columns, *made)])

    return run_stage


@keeps_columns
def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.judged(docs, labels).filter("kept").select(docs.columns)


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


@keeps_columns
def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    left = line_dedup.without_repeats(docs).filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return _with_length(left, docs.columns)


@keeps_columns
def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    rows = stored(keyed.groupBy("_key").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("n")), "keys")
    classes = ngram_join.similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text")).filter("n_links > 0")
    classes = stored(classes.select(F.col("doc_id").alias("_key"), "class_id").distinct().join(rows, "_key"), "classes")
    first = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "_key")).alias("first"))
    others = stored(classes.join(first, "class_id").filter("_key <> first._key").select("_key"), "duplicates")
    left = keyed.join(broadcast_if_small(others), "_key", "left_anti")
    repeated = broadcast_if_small(rows.filter("n > 1").select("_key"))
    once = left.join(repeated, "_key", "left_anti").select(docs.columns)
    one_each = left.join(repeated, "_key", "left_semi").groupBy("_key").agg(
        F.min_by(F.struct(*docs.columns), F.struct(*[c for c in docs.columns if c in COLUMNS])).alias("row")
    )
    return once.unionByName(one_each.select("row.*"))


@keeps_columns
def target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    rows = mixing.measured(docs)
    plan = mixing.mixing_plan(stored(rows.select("source", "size", "_place"), "sizes"))
    return _with_length(mixing.repeated(mixing.mixed(rows, plan)), docs.columns)


@keeps_columns
def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pieces.encoded(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("n-gram Jaccard join", near_duplicates),
    ("mixing to target weights", target_mix),
    ("SentencePiece encoding", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
