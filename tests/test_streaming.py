"""The file-arrival stream agrees with its batch form and resumes without re-running runs."""

import os
import tempfile

from marginlens.plans.pipeline import Pipeline
from marginlens.streaming.arrival import file_arrival_outcomes, run_arrival_stream


def test_stream_matches_batch_and_restarts(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    state = tempfile.mkdtemp(prefix="arrival-state-")
    p = Pipeline.from_dir(spark, data)
    streamed = run_arrival_stream(p, data, state)
    batch = file_arrival_outcomes(p)
    assert streamed.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    again = run_arrival_stream(p, data, state)
    assert again.exceptAll(streamed).count() == 0 and streamed.exceptAll(again).count() == 0


def test_listed_files_may_come_in_a_folder(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    p = Pipeline.from_dir(spark, data)
    folder = tempfile.mkdtemp(prefix="arrival-data-")
    spark.read.parquet(f"{data}/pl_files.parquet").repartition(3).write.parquet(f"{folder}/pl_files.parquet")
    streamed = run_arrival_stream(p, folder, tempfile.mkdtemp(prefix="arrival-state-"))
    batch = file_arrival_outcomes(p)
    assert streamed.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
