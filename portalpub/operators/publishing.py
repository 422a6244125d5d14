"""Creating packages and resources and pointing resources at new links.

Each step sends one call per distinct target (package name, package id or
row), stores the replies once, and joins the ids back to every row it serves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.functions.json_fields import package_body, resource_body, update_body
from portalpub.functions.names import package_name
from portalpub.operators.portal import PACKAGE_CREATE, RESOURCE_CREATE, RESOURCE_UPDATE, Transport, call_portal

REPLY_COLUMNS = ["id", "error", "http_status", "reply"]


def create_packages(
    spark: SparkSession,
    rows: DataFrame,
    transport: Transport,
    store_path: str,
    partitions: int | None = None,
    attempts: DataFrame | None = None,
) -> DataFrame:
    """One package per distinct package name; returns ``rows`` plus
    ``package_name`` and the call outcome (``id``, ``error``, ``http_status``, ``reply``).

    ``attempts`` (``package_name``, ``attempt``) numbers repeated calls.
    """
    named = rows.withColumn("package_name", package_name())
    calls = (
        named.where(F.col("package_name").isNotNull())
        .groupBy("package_name")
        .agg(F.min(package_body()).alias("body"))
    )
    attempt_col = None
    if attempts is not None:
        calls = calls.join(attempts, on="package_name", how="left").withColumn(
            "attempt", F.coalesce(F.col("attempt"), F.lit(1))
        )
        attempt_col = "attempt"
    replies = call_portal(spark, calls, PACKAGE_CREATE, transport, store_path, attempt_col=attempt_col, partitions=partitions)
    return named.join(replies.select("package_name", *REPLY_COLUMNS), on="package_name", how="left")


def create_resources(
    spark: SparkSession,
    rows: DataFrame,
    transport: Transport,
    store_path: str,
    partitions: int | None = None,
    attempts: DataFrame | None = None,
) -> DataFrame:
    """One CSV resource per distinct ``package_id``.

    ``rows`` carry ``package_id``, ``resource_name``, ``notes`` (the
    description) and ``url``. Returns ``rows`` plus the call outcome.
    """
    chosen = F.min(F.struct("resource_name", "notes", "url"))
    calls = (
        rows.where(F.col("package_id").isNotNull())
        .groupBy("package_id")
        .agg(chosen.alias("_r"))
        .select(
            "package_id",
            resource_body(F.col("package_id"), F.col("_r.resource_name"), F.col("_r.notes"), F.col("_r.url")).alias("body"),
        )
    )
    attempt_col = None
    if attempts is not None:
        calls = calls.join(attempts, on="package_id", how="left").withColumn(
            "attempt", F.coalesce(F.col("attempt"), F.lit(1))
        )
        attempt_col = "attempt"
    replies = call_portal(spark, calls, RESOURCE_CREATE, transport, store_path, attempt_col=attempt_col, partitions=partitions)
    return rows.join(replies.select("package_id", *REPLY_COLUMNS), on="package_id", how="left")


def update_resources(
    spark: SparkSession,
    rows: DataFrame,
    transport: Transport,
    store_path: str,
    partitions: int | None = None,
) -> DataFrame:
    """One update per row, pointing ``resource_id`` at ``url``; safe to repeat."""
    calls = rows.withColumn("body", update_body(F.col("resource_id"), F.col("url")))
    return call_portal(spark, calls, RESOURCE_UPDATE, transport, store_path, partitions=partitions).drop("body")
