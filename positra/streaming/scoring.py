"""Streaming answer scoring with running per-run, per-tier accuracy.

Answers arrive as a file stream; truth is static and small. Each answer is
scored with the batch rules (a stream-static join), and a stateful streaming
aggregation keeps (answered, correct) per run and tier in the checkpointed
state store, so a restart resumes without recounting. Every epoch's complete
counts are written to their own ``epoch`` partition; the latest epoch is the
current state. Accuracy is derived from those counts exactly as the batch
report derives it, so the final result does not depend on arrival order,
batch size or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from positra.scoring.answers import score_answers, tier_accuracy_from_counts


def _write_epoch(path: str):
    def run(counts: DataFrame, epoch_id: int) -> None:
        (
            counts.withColumn("epoch", F.lit(epoch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(path)
        )

    return run


def start_answer_scoring(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    questions: DataFrame,
    truth: DataFrame,
    counts_path: str,
    checkpoint: str,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    answers = reader.parquet(source_dir)
    scored = score_answers(answers, questions, truth)
    counts = scored.groupBy("run_id", "tier").agg(
        F.count(F.lit(1)).alias("answered"), F.count_if(F.col("status") == "CORRECT").alias("correct")
    )
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_write_epoch(counts_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName("answer_scoring")
        .start()
    )


def latest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    counts = spark.read.parquet(counts_path)
    latest = counts.agg(F.max("epoch")).scalar()
    return counts.filter(F.col("epoch") == latest).drop("epoch")


def running_accuracy(spark: SparkSession, counts_path: str, questions: DataFrame) -> DataFrame:
    n_questions = questions.agg(F.count(F.lit(1))).scalar()
    return tier_accuracy_from_counts(latest_counts(spark, counts_path), n_questions)
