"""Joining whole texts to small or large lists without shuffling the texts needlessly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalpub.session import work_root

BROADCAST_BYTES = 32 << 20


def broadcast_if_small(table: DataFrame, bytes_per_row: Column | int) -> DataFrame:
    """``table``, marked to be broadcast if its rows take less than 32 MB; if not, Spark shuffles both sides."""
    size = F.sum(F.lit(bytes_per_row) if isinstance(bytes_per_row, int) else bytes_per_row)
    return F.broadcast(table) if (table.agg(size).first()[0] or 0) <= BROADCAST_BYTES else table


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``ids``. NULL is in no list."""
    return docs.join(broadcast_if_small(ids.select("doc_id").distinct(), 16), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def numbered(docs: DataFrame, name: str = "row_no") -> DataFrame:
    """``docs`` with a number of its own (``name``) for every row.

    That is ``doc_id`` where no two rows share it and none is NULL. If not, rows are numbered and stored, so that
    they keep their numbers when they are read again.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(name, F.col("doc_id").cast("bigint"))
    work_root(docs.sparkSession)
    return docs.withColumn(name, F.monotonically_increasing_id()).checkpoint()
