"""Streaming jobs give the batch results however the input arrives and across restarts."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import data_dir, diff_multisets
from positra.plans.warehouse import Warehouse
from positra.scoring import answers
from positra.sources import feeds
from positra.streaming import ingest
from positra.streaming import scoring as stream_scoring


def split_by_file(table, folder, files):
    """Write one Parquet file per delivered source_file, as a landing folder would hold them."""
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(files):
        part = table.filter(pc.equal(table["source_file"], name))
        pq.write_table(part, os.path.join(folder, f"delivery_{i:03d}.parquet"))


def test_feed_ingest_counts_each_file_once_across_restarts(spark, scratch):
    source = os.path.join(data_dir("odd"), "custodian_positions.parquet")
    table = pq.read_table(source)
    files = sorted(set(table["source_file"].to_pylist()))
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    paths = ingest.ingest_paths(out, "custodian")
    schema = spark.read.parquet(source).schema

    split_by_file(table, landing, files[:1])
    ingest.start_feed_ingest(spark, landing, schema, feeds.CUSTODIAN, paths, max_files_per_trigger=1).awaitTermination()
    # more files land (one of them late), and the job restarts from its checkpoint
    split_by_file(table, landing, files)
    ingest.start_feed_ingest(spark, landing, schema, feeds.CUSTODIAN, paths, max_files_per_trigger=1).awaitTermination()
    # a restart with nothing new changes nothing
    ingest.start_feed_ingest(spark, landing, schema, feeds.CUSTODIAN, paths).awaitTermination()

    got = ingest.ingest_summary(spark, [paths.file_counts]).select("source_file", "valid_rows", "invalid_rows")
    raw = spark.read.parquet(source)
    checked = feeds.validate(raw, feeds.CUSTODIAN)
    expected = checked.groupBy("source_file").agg(
        F.count_if(F.col("_valid")).alias("v"), F.count_if(~F.col("_valid")).alias("i")
    )
    assert diff_multisets(got.collect(), expected.collect()) == []
    loaded = spark.read.parquet(paths.raw_table).drop("batch_id")
    assert diff_multisets(loaded.collect(), feeds.valid_rows(raw, feeds.CUSTODIAN).collect()) == []
    assert spark.read.parquet(paths.quarantine).count() == checked.filter(~F.col("_valid")).count()


def test_streaming_scoring_equals_batch_accuracy(spark, scratch):
    root = data_dir("odd")
    wh = Warehouse(spark, root)
    table = pq.read_table(os.path.join(root, "tier_answers.parquet"))
    landing = os.path.join(scratch, "answers")
    os.makedirs(landing)
    truth_path = os.path.join(scratch, "truth")
    wh.ground_truth.write.parquet(truth_path)
    truth = spark.read.parquet(truth_path)
    schema = spark.read.parquet(os.path.join(root, "tier_answers.parquet")).schema
    counts, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")

    # answers arrive one file per run, newest runs first, in two waves with a restart between
    runs = sorted(set(table["run_id"].to_pylist()), reverse=True)
    half = len(runs) // 2
    for wave, chunk in enumerate((runs[:half], runs[half:])):
        for i, run in enumerate(chunk):
            name = os.path.join(landing, f"a_{wave}_{i:03d}.parquet")
            pq.write_table(table.filter(pc.equal(table["run_id"], run)), name)
        stream_scoring.start_answer_scoring(
            spark, landing, schema, wh.questions, truth, counts, ckpt, max_files_per_trigger=2 + wave
        ).awaitTermination()

    got = stream_scoring.running_accuracy(spark, counts, wh.questions)
    batch = answers.tier_accuracy(answers.score_answers(wh.tables.read("tier_answers"), wh.questions, truth), wh.questions)
    assert diff_multisets(got.collect(), batch.collect()) == []
