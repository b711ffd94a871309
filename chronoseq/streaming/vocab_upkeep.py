"""Keep a code vocabulary up to date as new event files arrive.

Each micro-batch's rows are counted per code and merged into the current vocabulary with the same
upsert as the batch job: known codes keep their ids and add the batch's counts, new codes get ids
after the largest one. Every micro-batch writes a complete new version of the vocabulary to
``<vocab_path>/batch=<id>``; a retried micro-batch rewrites the same version, so the result does
not depend on failures, and readers take the highest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronoseq.operators import vocab as vc

VOCAB_SCHEMA = "id int, code string, event_count bigint, subjects_count bigint"


def latest_vocab(spark: SparkSession, vocab_path: str) -> DataFrame:
    """The newest written version, or an empty vocabulary before the first batch."""
    try:
        all_versions = spark.read.parquet(vocab_path)
    except Exception as err:  # no version written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], VOCAB_SCHEMA)
        raise
    top = all_versions.agg(F.max("batch")).first()[0]
    return all_versions.where(F.col("batch") == top).drop("batch")


def _merge_batch(vocab_path: str, code: str, entity: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = _version_before(spark, vocab_path, batch_id)
        delta = vc.code_vocab(batch, code, entity)
        merged = vc.merge_vocab(current, delta, keys=["code"], counts=["event_count", "subjects_count"])
        merged.write.mode("overwrite").parquet(f"{vocab_path.rstrip('/')}/batch={batch_id}")
    return run


def _version_before(spark: SparkSession, vocab_path: str, batch_id: int) -> DataFrame:
    """The version written by the latest earlier micro-batch, so a replayed batch merges onto the
    same base it used the first time."""
    if batch_id == 0:
        return spark.createDataFrame([], VOCAB_SCHEMA)
    versions = spark.read.parquet(vocab_path).where(F.col("batch") < batch_id)
    top = versions.agg(F.max("batch")).first()[0]
    if top is None:
        return spark.createDataFrame([], VOCAB_SCHEMA)
    return versions.where(F.col("batch") == top).drop("batch")


def upkeep_code_vocab(events: DataFrame, vocab_path: str, checkpoint: str, *, code: str, entity: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the upkeep query over a streaming frame of events (``spark.readStream...``)."""
    writer = (events.select(code, entity).writeStream
              .foreachBatch(_merge_batch(vocab_path, code, entity))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
