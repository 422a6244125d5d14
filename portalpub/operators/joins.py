"""Joins on keys that many rows lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_present(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``values`` on ``key``; rows without a key stay out of the shuffle.

    They match nothing, and a plain join would send all of them to one task.
    """
    present = F.col(key).isNotNull()
    return rows.where(present).join(values, key, "left").unionByName(rows.where(~present), allowMissingColumns=True)
