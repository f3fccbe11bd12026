"""Live roll-up of a timing log folder that batch runs append Parquet files to.

Benchmark and batch runs append one row per timed step (see
:mod:`tessera.plans.batch`). This stream folds new files into per
(experiment, step, label) totals as they land, so a long benchmark can be
watched while it runs. Lines logged twice are dropped within the watermark
on ``logged_at``; state older than the watermark is released.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.batch import TIMING_SCHEMA


def merged_lines_stream(spark: SparkSession, log_dir: str, lateness: str = "1 hour") -> DataFrame:
    """Streaming (experiment, step, label, elapsed_time, lines) totals of the log folder."""
    rows = (spark.readStream.schema(T.StructType.fromDDL(TIMING_SCHEMA)).parquet(log_dir)
            .withColumn("__ts", F.col("logged_at").cast("timestamp"))
            .withWatermark("__ts", lateness)
            .dropDuplicatesWithinWatermark())
    return (rows.groupBy("experiment", "step", "label")
            .agg(F.sum("elapsed_time").alias("elapsed_time"), F.count(F.lit(1)).alias("lines")))
