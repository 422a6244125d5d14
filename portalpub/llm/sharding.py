"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalpub.llm.prefix_sums import running_totals


def balanced_shards(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Cut ``rows``, taken in ``order``, into ``shards`` runs of nearly equal total ``size``.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard,
    from 0). A row goes where its middle lies when the sum of all sizes is cut at
    equal targets, so a shard is off its target by half a row at each end; a row
    larger than a target leaves shards beside it empty.

    ``size`` must be a positive BIGINT. NULLs in ``order`` come first, rows equal in
    ``order`` stand side by side in any order, and an empty table stays empty.
    """
    placed = running_totals(rows.withColumn("one", F.lit(1).cast("bigint")), order, [size, "one"])
    total = rows.agg(F.sum(size)).first()[0] or 1
    middle = 2 * F.col(f"before_{size}") + F.col(size)
    placed = placed.withColumn("middle", middle * shards).withColumn("shard", F.expr(f"middle div {2 * total}").cast("int"))
    # One row per shard, so never more than ``shards`` rows to broadcast.
    starts = placed.groupBy("shard").agg(F.min("before_one").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        *rows.columns, "shard", (F.col("before_one") - F.col("start")).alias("slot")
    )
