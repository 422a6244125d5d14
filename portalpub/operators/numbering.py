"""Gapless numbers for new rows of a log, given without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# monotonically_increasing_id holds the partition above this bit and the row's place below it.
_PLACE_BITS = 33


def number_rows(spark: SparkSession, rows: DataFrame, column: str, after: int, path: str) -> DataFrame:
    """``rows`` with ``column`` counting on from ``after`` without gaps; the order is open.

    The rows are stored at ``path`` first, so that each keeps its number however often
    the result is read.
    """
    rows.withColumn("_place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path).withColumn("_part", F.shiftright("_place", _PLACE_BITS))
    # One row per partition, so this window stays small whatever the number of rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    place = F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    numbered = stored.join(starts, "_part").withColumn(column, F.lit(after + 1) + F.col("_start") + place)
    return numbered.drop("_place", "_part", "_start")
