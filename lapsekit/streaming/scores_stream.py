"""Streaming model monitoring: daily accuracy of each churn model from arriving score files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions import utc_date
from lapsekit.schemas import MODEL_SCORES
from lapsekit.streaming.store import VersionedTable


def run_daily_accuracy(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per model and UTC day of scoring: labelled rows, correct predictions and accuracy.

    A stateful ``groupBy`` in update mode: each micro-batch writes only the
    (model, day) cells it changed; restarts resume from the checkpoint.
    """
    table = VersionedTable(spark, f"{state_dir}/table", ["model_name", "day"])
    stream = spark.readStream.schema(MODEL_SCORES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    daily = (
        stream.filter(F.col("label").isNotNull())
        .groupBy("model_name", utc_date("scored_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct"),
        )
    )
    query = (
        daily.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: table.write_batch(df, batch_id))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read_latest().withColumn("accuracy", F.col("correct") / F.col("rows"))
