"""Stored scored runs: a long table partitioned by run_id.

Writing uses dynamic partition overwrite, so appending a run adds its
partition and re-scoring a run replaces exactly that run's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_scored_run(scored: DataFrame, path: str) -> None:
    """Replaces the runs in ``scored`` in the table at ``path``. The rows of one run come together first, or every
    task would add a small file to each run; Spark splits a run that is too large for one task."""
    (
        scored.hint("rebalance", "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        # Tasks move their own files to the staging folder, from which the finished runs are then taken.
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy("run_id")
        .parquet(path)
    )


def read_runs(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All stored runs. run_id stays text, also where the folder names look like numbers or dates.
    A known ``schema`` saves a look through all folders."""
    found = schema or spark.read.parquet(path).schema
    schema = StructType([StructField("run_id", StringType()) if f.name == "run_id" else f for f in found])
    return spark.read.schema(schema).parquet(path)


def latest_stored_run(runs: DataFrame) -> DataFrame:
    """The rows of the greatest run_id (partition pruning keeps the scan to that run)."""
    return runs.filter(F.col("run_id") == runs.agg(F.max("run_id")).scalar())


def rescore_stored(runs: DataFrame, truth: DataFrame) -> DataFrame:
    """Stored result rows scored again against current ``truth``. Rows whose question has
    no current truth keep their stored status, value and variance."""
    from positra.scoring.answers import answer_value, score_columns

    current = truth.select("question_id", F.col("ground_truth").alias("_truth"))
    joined = runs.join(current, "question_id", "left")
    known = F.col("_truth").isNotNull()
    value = F.when(F.col("rows").isNotNull(), answer_value(F.col("rows"), F.col("result_type")))
    status, graded, variance = score_columns(value, F.col("_truth"), F.col("result_type"), F.col("error"), F.col("rows"))
    return joined.select(
        *[c for c in runs.columns if c not in ("ground_truth", "status", "variance", "value")],
        F.when(known, F.col("_truth")).otherwise(F.col("ground_truth")).alias("ground_truth"),
        F.when(known, status).otherwise(F.col("status")).alias("status"),
        F.when(known, variance).otherwise(F.col("variance")).alias("variance"),
        F.when(known, graded).otherwise(F.col("value")).alias("value"),
    ).select(*runs.columns)
