"""Continuous scoring of newly arrived visit lines with saved visit models.

New Parquet files of raw visit lines landing in ``input_dir`` are picked up by a file
stream; each micro-batch is cleaned and lagged together with the saved history, scored
with the saved segments, training scaler and segment networks, and appended to
``output_dir``. The stream's checkpoint records which files were done, so a restarted job
(or one that lost executors) resumes without scoring a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktake.plans.pipelines import VisitModels, score_new_visits


def start_scoring_stream(spark: SparkSession, models_dir: str, history_dir: str, lookups_dir: str,
                         input_dir: str, output_dir: str, checkpoint_location: str,
                         available_now: bool = True):
    """Start the scoring stream; returns the ``StreamingQuery``.

    ``history_dir`` holds earlier raw visit lines (Parquet) that new lines' lags may reach
    back into; ``lookups_dir`` holds the zip lookups. With ``available_now`` the stream
    processes the files present and stops, which suits scheduled runs.
    """
    models = VisitModels.load(spark, models_dir)
    history = spark.read.parquet(history_dir)
    stream = spark.readStream.schema(history.schema).parquet(input_dir)

    def score_batch(batch: DataFrame, _epoch_id: int) -> None:
        scored = score_new_visits(spark, models, batch, spark.read.parquet(history_dir), lookups_dir)
        scored.write.mode("append").parquet(output_dir)

    writer = stream.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
