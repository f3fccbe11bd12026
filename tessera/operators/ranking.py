"""Positions of all rows of a table in an order, worked out in parallel."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir
from tessera.sources.results import read_parquet, write_parquet

_ROW_BITS = 33


def ranked(rows: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """``rows`` with their 1-based position in the order of the given columns, in front.

    Rows are sorted in ranges, each range numbers its own rows, and the counts of the ranges
    before it are added. The sorted rows are written once, so that the ranges can't change in between.
    Rows that are equal in all these columns are numbered in any order.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/tessera/ranked/{uuid4().hex}"
    # the number holds the partition in its upper bits and the row's place in it in the lower ones
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    write_parquet(numbered, path)
    numbered = read_parquet(rows.sparkSession, path).withColumn("__range", F.shiftright("__at", _ROW_BITS))
    before = F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))  # one row for each range
    ranges = numbered.groupBy("__range").agg(F.count("*").alias("__n")).select("__range", F.coalesce(before, F.lit(0)).alias("__before"))
    place = F.col("__before") + F.col("__at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return numbered.join(F.broadcast(ranges), "__range").select(place.alias(name), *rows.columns)
