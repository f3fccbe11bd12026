"""Result sinks: whole-replacement writes, completion markers, read-back.

Each output is one folder written by Spark's commit protocol; a folder with
its ``_SUCCESS`` marker is complete. Jobs that resume after a stop skip
outputs that are complete and rewrite the others whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


LONE_NULL = "NULL"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark output."""
    fs, p = _fs_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header in each file; the files in order of name hold the rows in the frame's order.

    In a single column a null is written as NULL, because readers skip empty lines.
    """
    null = LONE_NULL if len(df.columns) == 1 else ""
    df.write.mode("overwrite").option("header", True).option("nullValue", null).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The text columns that :func:`write_csv` wrote."""
    rows = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    return rows.option("nullValue", LONE_NULL).csv(path) if len(rows.csv(path).columns) == 1 else rows.csv(path)


def write_csv_per_value(df: DataFrame, path: str, column: str, order: list[str] = ()) -> None:
    """CSV with a header, one folder ``column=value`` per value of ``column``, rows sorted by ``order``."""
    (df.repartition(column).sortWithinPartitions(column, *order)
     .write.mode("overwrite").partitionBy(column).option("header", True).csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines; arrays stay arrays."""
    df.write.mode("overwrite").json(path)


def write_tsv(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").option("header", True).option("sep", "\t").csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
