"""Publishing a partner provider's tables (a *spoke*) with the provider's own links.

The provider keeps a registry of tables and download links; the publisher
keeps a ledger of the portal ids it made for them. The provider's registry
is read from its version log (latest write per table key).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portalpub.functions.names import package_name
from portalpub.operators.audit import error_rows, published_rows
from portalpub.operators.changes import current_state, dedup_writes, with_previous_write
from portalpub.operators.joins import left_join_present
from portalpub.operators.publishing import create_packages, create_resources
from portalpub.schemas import (
    KEY,
    LEDGER_COLUMNS,
    PACKAGE_CREATED,
    PENDING,
    PROVIDER_COLUMNS,
    PROVIDER_VALUE_COLUMNS,
    PUBLISHED,
)


def provider_state(provider_log: DataFrame, columns: list[str] = PROVIDER_VALUE_COLUMNS) -> DataFrame:
    """The provider's current registry: per key the latest write, deletes dropped.

    Naming the ``columns`` needed keeps the others from being read and shuffled.
    """
    return current_state(provider_log, KEY, columns)


def _ts(now: datetime):
    return F.lit(now).cast("timestamp")


def spoke_pending_resources(ledger: DataFrame, state: DataFrame) -> DataFrame:
    """Ledger rows awaiting a resource, paired with the provider's current notes and link."""
    waiting = ledger.where(F.col("status") == PACKAGE_CREATED).select("package_id", *KEY)
    return waiting.join(state.select(*KEY, "notes", "presigned_url"), on=KEY, how="inner").select(
        "package_id", *KEY, F.lower("table_name").alias("resource_name"), "notes", "presigned_url"
    )


def spoke_mark_published(ledger: DataFrame, created: DataFrame, now: datetime) -> DataFrame:
    """Record created resources (``package_id``, ``id``) on their own package's
    ``PACKAGE CREATED`` rows only, with PUBLISHED and the update time."""
    ids = created.where(F.col("id").isNotNull()).select("package_id", F.col("id").alias("_rid")).distinct()
    joined = left_join_present(ledger, ids, "package_id")
    hit = F.col("_rid").isNotNull() & (F.col("status") == PACKAGE_CREATED)
    return joined.select(
        "package_id", *KEY,
        F.when(hit, F.lit(PUBLISHED)).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_rid")).otherwise(F.col("resource_id")).alias("resource_id"),
        F.when(hit, _ts(now)).otherwise(F.col("last_updated_date")).alias("last_updated_date"),
    )


def spoke_register_packages(
    spark: SparkSession, ledger: DataFrame, state: DataFrame, transport, store_path: str, now: datetime,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Create a package for each provider key the ledger lacks and book it as
    ``PACKAGE CREATED`` (``PENDING`` with no id when the call failed).

    Returns the next ledger and the ERROR rows of failed calls.
    """
    fresh = state.join(ledger.select(*KEY).distinct(), on=KEY, how="left_anti")
    made = create_packages(spark, fresh, transport, store_path, partitions)
    new_rows = made.select(
        F.col("id").alias("package_id"), *KEY,
        F.when(F.col("id").isNotNull(), F.lit(PACKAGE_CREATED)).otherwise(F.lit(PENDING)).alias("status"),
        F.lit(None).cast("string").alias("resource_id"),
        _ts(now).alias("last_updated_date"),
    )
    errors = error_rows(made.where(F.col("id").isNull()), now)
    return ledger.select(*LEDGER_COLUMNS).unionByName(new_rows), errors


@dataclass
class SpokeRun:
    ledger: DataFrame
    published: DataFrame
    errors: DataFrame


def publish_spoke(
    spark: SparkSession, ledger: DataFrame, state: DataFrame, transport, store_dir: str, now: datetime,
    partitions: int | None = None,
) -> SpokeRun:
    """Publish provider keys the ledger lacks and finish half-done ledger rows.

    New keys get a package and then a resource pointing at the provider's
    latest link. ``PENDING`` and ``PACKAGE CREATED`` rows whose key is live get
    the ids they miss. Every other ledger row is returned unchanged; a row
    finished earlier makes no call, so a rerun calls nothing.
    """
    live_keys = state.select(*KEY, F.lit(True).alias("_live"))
    flagged = ledger.select(*LEDGER_COLUMNS).join(live_keys, on=KEY, how="left")
    open_row = F.col("status").isin(PENDING, PACKAGE_CREATED) & F.col("_live").isNotNull()
    untouched = flagged.where(~F.coalesce(open_row, F.lit(False))).select(*LEDGER_COLUMNS)

    provider = state.select(*PROVIDER_COLUMNS)
    pending = flagged.where(open_row).select(*LEDGER_COLUMNS, F.lit(False).alias("_new")).join(provider, on=KEY, how="inner")
    fresh = provider.join(ledger.select(*KEY).distinct(), on=KEY, how="left_anti").select(
        F.lit(None).cast("string").alias("package_id"), *KEY,
        F.lit(PENDING).alias("status"), F.lit(None).cast("string").alias("resource_id"),
        F.lit(None).cast("timestamp").alias("last_updated_date"), F.lit(True).alias("_new"),
        *PROVIDER_VALUE_COLUMNS,
    )
    # Written once: every later step (calls, ledger, log) reads this instead of
    # recomputing the provider state and the ledger joins.
    pending.unionByName(fresh).write.mode("overwrite").parquet(f"{store_dir}/work")
    work = spark.read.parquet(f"{store_dir}/work")

    need_pkg = work.where(F.col("package_id").isNull())
    made = create_packages(spark, need_pkg, transport, f"{store_dir}/package_replies", partitions)
    pkg_ids = made.where(F.col("id").isNotNull()).select("package_name", F.col("id").alias("_pkg")).distinct()
    pkg_errors = made.where(F.col("id").isNull() & F.col("package_name").isNotNull()).select(
        "package_name", "http_status", "reply"
    ).distinct()

    work = work.withColumn("package_name", package_name()).join(pkg_ids, on="package_name", how="left")
    work = work.withColumn("package_id", F.coalesce(F.col("package_id"), F.col("_pkg"))).drop("package_name")

    need_res = work.where(F.col("package_id").isNotNull() & F.col("resource_id").isNull()).select(
        "package_id", F.lower("table_name").alias("resource_name"), "notes", F.col("presigned_url").alias("url")
    )
    res = create_resources(spark, need_res, transport, f"{store_dir}/resource_replies", partitions)
    res_ids = res.where(F.col("id").isNotNull()).select("package_id", F.col("id").alias("_res")).distinct()
    res_errors = res.where(F.col("id").isNull()).select("package_id", "http_status", "reply").distinct()

    work = work.join(res_ids, on="package_id", how="left").withColumn(
        "resource_id", F.coalesce(F.col("resource_id"), F.col("_res"))
    )
    done = F.col("package_id").isNotNull() & F.col("resource_id").isNotNull()
    status = (
        F.when(done, F.lit(PUBLISHED))
        .when(F.col("package_id").isNotNull(), F.lit(PACKAGE_CREATED))
        .otherwise(F.col("status"))
    )
    touched = F.col("_new") | F.col("_pkg").isNotNull() | F.col("_res").isNotNull() | (status != F.col("status"))
    finished = work.select(
        "package_id", *KEY, status.alias("status"), "resource_id",
        F.when(touched, _ts(now)).otherwise(F.col("last_updated_date")).alias("last_updated_date"),
        ((status == PUBLISHED) & (F.col("status") != PUBLISHED)).alias("_published_now"),
    )
    finished.write.mode("overwrite").parquet(f"{store_dir}/finished")
    finished = spark.read.parquet(f"{store_dir}/finished")
    next_ledger = untouched.unionByName(finished.drop("_published_now"))
    published = published_rows(finished.where("_published_now"), now)
    errors = error_rows(pkg_errors, now).unionByName(error_rows(res_errors, now))
    return SpokeRun(next_ledger, published, errors)


def provider_updates(provider_log: DataFrame) -> DataFrame:
    """Updates of the provider registry, taken in ``seq`` order with replays once.

    An update is a live write whose key's previous write exists, is live and
    differs in some provider column (NULL equals NULL).
    """
    writes = dedup_writes(provider_log.select(*PROVIDER_COLUMNS, "seq", "deleted"))
    with_prev = with_previous_write(writes, KEY, ["deleted", *PROVIDER_VALUE_COLUMNS])
    prev = F.col("prev")
    now_img = F.struct(*[F.col(c).alias(c) for c in PROVIDER_VALUE_COLUMNS])
    prev_img = F.struct(*[prev[c].alias(c) for c in PROVIDER_VALUE_COLUMNS])
    is_update = ~F.col("deleted") & prev.isNotNull() & ~prev["deleted"] & ~now_img.eqNullSafe(prev_img)
    return with_prev.where(is_update).drop("prev")


def spoke_changed_links(updates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pair each provider update with the ledger rows of its key that hold a resource id."""
    booked = ledger.where(F.col("resource_id").isNotNull()).select(
        *KEY, "resource_id", F.col("table_name").alias("_ledger_table")
    )
    return updates.select(*KEY, "seq", "presigned_url").join(booked, on=KEY, how="inner").select(
        "seq", "resource_id", "presigned_url", F.col("_ledger_table").alias("table_name")
    )


def listed_rows(snapshots: DataFrame) -> DataFrame:
    """The rows of a provider's full listings, one per table key and ``snapshot_id``.

    Exact repeats count once; a key with two different rows in a listing is left out of it.
    """
    image = F.struct(*[F.col(c).alias(c) for c in PROVIDER_VALUE_COLUMNS])
    rows = snapshots.groupBy(*KEY, "snapshot_id").agg(F.min(image).alias("_low"), F.max(image).alias("_high"))
    return rows.where(F.col("_low").eqNullSafe(F.col("_high"))).select(*KEY, "snapshot_id", "_low.*")


def first_listed(listed: DataFrame) -> DataFrame:
    """Each table key as the first listing that holds it gives it."""
    first = F.min(F.struct("snapshot_id", *PROVIDER_VALUE_COLUMNS)).alias("_first")
    return listed.groupBy(*KEY).agg(first).select(*KEY, *[F.col("_first")[c].alias(c) for c in PROVIDER_VALUE_COLUMNS])


def listing_updates(listed: DataFrame) -> DataFrame:
    """Rows that differ from the last earlier listing holding their key; ``seq`` is the listing's id."""
    image = F.struct(*[F.col(c).alias(c) for c in PROVIDER_VALUE_COLUMNS])
    # One row per listing and key, so no window group grows with the data.
    before = F.lag(image).over(Window.partitionBy(*KEY).orderBy("snapshot_id"))
    compared = listed.withColumn("_before", before).where(F.col("_before").isNotNull() & ~image.eqNullSafe(F.col("_before")))
    return compared.drop("_before").withColumnRenamed("snapshot_id", "seq")
