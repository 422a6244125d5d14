"""Prefix sums over a table of any size, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portalpub.session import work_root


def running_totals(rows: DataFrame, order: list[str], values: list[str], keys: list[str] = []) -> DataFrame:
    """``rows`` plus ``before_<value>``: the sum of ``value`` over the earlier rows of the same key.

    The rows are laid out in ranges of (keys, order) once, each range is summed,
    and a row's total is what the ranges before it hold plus what its own range
    holds before it. Equal rows are told apart by a random number, so that a key
    or an order value with most of the rows still spreads over many ranges.

    ``keys`` must not be NULL. ``rows`` should be cheap to read twice and must have
    no columns named ``range_no``, ``tie`` or ``offset_*``. An empty table stays empty.
    """
    work_root(rows.sparkSession)
    by = [*keys, *order, "tie"]
    laid = (
        rows.withColumn("tie", F.rand(17))
        .repartitionByRange(*by)
        .withColumn("range_no", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.partitionBy(*keys).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        laid.groupBy("range_no", *keys)
        .agg(*[F.sum(v).alias(f"sum_{v}") for v in values])
        .select("range_no", *keys, *[F.coalesce(F.sum(f"sum_{v}").over(earlier), F.lit(0)).alias(f"offset_{v}") for v in values])
    )
    inside = Window.partitionBy("range_no", *keys).orderBy(*order, "tie").rowsBetween(Window.unboundedPreceding, -1)
    return (
        laid.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"inside_{v}") for v in values])
        .join(offsets, ["range_no", *keys])
        .select(*rows.columns, *[(F.col(f"inside_{v}") + F.col(f"offset_{v}")).alias(f"before_{v}") for v in values])
    )
