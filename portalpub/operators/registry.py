"""Registry updates as joins: each returns the next state of the table.

Parquet tables take no UPDATE or DELETE, so every write is expressed as a
join against the rows that changed and the result is written to a new place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalpub.functions.json_fields import package_edit_body, reply_id
from portalpub.functions.names import any_null, package_name
from portalpub.operators.changes import current_state
from portalpub.operators.joins import left_join_present
from portalpub.operators.portal import PACKAGE_CREATE, RESOURCE_CREATE
from portalpub.schemas import (
    EDITABLE_COLUMNS,
    KEY,
    LEDGER_COLUMNS,
    METADATA_COLUMNS,
    PENDING,
    PUBLISHED,
    REGISTRY_COLUMNS,
    REQUIRED_COLUMNS,
)


def rows_with_status(df: DataFrame, status: str) -> DataFrame:
    """Rows whose status equals ``status`` exactly."""
    return df.where(F.col("status") == status)


def conform_rows(
    df: DataFrame,
    columns: list[str] = REGISTRY_COLUMNS,
    required: list[str] = REQUIRED_COLUMNS,
    defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Apply declared defaults and list each row's NOT NULL violations.

    A Parquet table accepts but does not enforce NOT NULL, so the check is a
    column: ``violations`` names the required columns that are NULL after the
    defaults, in declared order (empty when the row conforms). The registry
    defaults ``status`` to PENDING; the ledger also defaults its update time.
    """
    defaults = {"status": F.lit(PENDING)} if defaults is None else defaults
    filled = df.select(
        *[F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c) for c in columns]
    )
    violations = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return filled.select(*columns, violations.alias("violations"))


def conform_ledger(ledger: DataFrame, now: datetime) -> DataFrame:
    """The ledger's NOT NULL check: table key and status required; status defaults
    to PENDING and the update time to ``now``."""
    return conform_rows(
        ledger,
        LEDGER_COLUMNS,
        ["database_name", "schema_name", "table_name", "status"],
        {"status": F.lit(PENDING), "last_updated_date": F.lit(now).cast("timestamp")},
    )


def needs_package(df: DataFrame) -> DataFrame:
    """Rows waiting for a package: PENDING with no package id."""
    return df.where(F.col("package_id").isNull() & (F.col("status") == PENDING))


def publishable(df: DataFrame, unsafe: Column) -> DataFrame:
    """Rows whose key may reach a path and whose required columns are all set."""
    return df.where(~unsafe & ~any_null(REQUIRED_COLUMNS))


def attach_package_ids(registry: DataFrame, created: DataFrame) -> DataFrame:
    """Set ``package_id`` from ``created`` (table key, ``id``) where it is missing.

    ``created`` must hold at most one row per key; rows that have an id keep it.
    """
    ids = created.select(*KEY, F.col("id").alias("_created_id"))
    joined = registry.join(ids, on=KEY, how="left")
    return joined.select(
        *[
            F.coalesce(F.col("package_id"), F.col("_created_id")).alias("package_id") if c == "package_id" else F.col(c)
            for c in REGISTRY_COLUMNS
        ]
    )


def mark_published(registry: DataFrame, created: DataFrame) -> DataFrame:
    """Set ``resource_id`` and PUBLISHED on rows of a package that just got a resource.

    ``created`` holds (``package_id``, ``id``), one row per package; only rows
    whose ``resource_id`` is NULL change.
    """
    ids = created.where(F.col("id").isNotNull()).select("package_id", F.col("id").alias("_created_id"))
    joined = left_join_present(registry, ids, "package_id")
    hit = F.col("_created_id").isNotNull() & F.col("resource_id").isNull()
    out = []
    for c in REGISTRY_COLUMNS:
        if c == "resource_id":
            out.append(F.when(hit, F.col("_created_id")).otherwise(F.col("resource_id")).alias(c))
        elif c == "status":
            out.append(F.when(hit, F.lit(PUBLISHED)).otherwise(F.col("status")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def deregister_by_id(registry: DataFrame, selected: DataFrame) -> DataFrame:
    """Remove every row carrying a selected non-empty package id."""
    ids = selected.where(F.col("package_id").isNotNull() & (F.col("package_id") != "")).select("package_id").distinct()
    return registry.join(ids, on="package_id", how="left_anti")


def deregister_by_fingerprint(registry: DataFrame, selected: DataFrame) -> DataFrame:
    """Remove rows equal to a selected id-less row in all twelve metadata columns.

    The delete screen matches such rows by an MD5 fingerprint of the columns
    joined without a separator, which lets ``ab``,``c`` collide with ``a``,``bc``.
    Matching the columns themselves gives the same selection without that
    collision; a NULL column matches nothing, as its fingerprint is NULL.
    """
    rows = (
        selected.where(F.col("package_id").isNull() | (F.col("package_id") == ""))
        .select(*METADATA_COLUMNS)
        .distinct()
    )
    return registry.join(rows, on=METADATA_COLUMNS, how="left_anti").select(*REGISTRY_COLUMNS)


def deregister(registry: DataFrame, selected: DataFrame) -> DataFrame:
    """Remove each selected row by its package id, or by its metadata when it has none.

    Removal only stops link refreshes; portal entries and extracts stay.
    """
    return deregister_by_fingerprint(deregister_by_id(registry, selected), selected).select(*REGISTRY_COLUMNS)


def restore_portal_ids(registry: DataFrame, replies: DataFrame) -> DataFrame:
    """Registry rows with ids and status taken from the portal's replies alone.

    A row gets the id of the latest package created under its name and of the latest resource
    created in that package, and is PUBLISHED if it has both. Of replies sent at the same time
    the one with the higher ``reply_id`` counts; replies without an id count for nothing.
    """
    created = (
        replies.select("action", "target", F.struct("sent_at", "reply_id", reply_id("body").alias("id")).alias("_made"))
        .where(F.col("_made.id").isNotNull())
        .groupBy("action", "target")
        .agg(F.max("_made")["id"].alias("_id"))
    )
    packages = created.where(F.col("action") == PACKAGE_CREATE).select(F.col("target").alias("_name"), F.col("_id").alias("package_id"))
    resources = created.where(F.col("action") == RESOURCE_CREATE).select(F.col("target").alias("package_id"), F.col("_id").alias("resource_id"))
    rows = registry.drop("package_id", "resource_id", "status").withColumn("_name", package_name())
    restored = left_join_present(rows.join(packages, "_name", "left"), resources, "package_id")
    status = F.when(F.col("resource_id").isNotNull(), PUBLISHED).otherwise(PENDING)
    return restored.withColumn("status", status).select(*REGISTRY_COLUMNS)


def edited_packages(log: DataFrame, sent: DataFrame | None = None) -> DataFrame:
    """Packages whose metadata in the registry's version ``log`` differs from what the portal shows.

    The portal shows what was sent last, or else the values at the first write with the package's
    id. ``sent`` holds earlier edits (key, ``package_id``, metadata, ``sent_at``). Returns the
    present values, the names of the ``changed`` columns and the ``body`` of the call to send.
    """
    image = F.struct(*EDITABLE_COLUMNS)
    has_package = F.col("package_id") != ""
    present = current_state(log, KEY, ["package_id", *EDITABLE_COLUMNS], with_seq=False).where(has_package)
    of_package = [*KEY, "package_id"]
    first = log.where(has_package & ~F.col("deleted")).groupBy(*of_package).agg(F.min(F.struct("seq", image.alias("v")))["v"].alias("_shown"))
    pairs = present.join(first, of_package)
    if sent is not None:
        last = sent.groupBy(*of_package).agg(F.max(F.struct("sent_at", image.alias("v")))["v"].alias("_sent"))
        pairs = pairs.join(last, of_package, "left").withColumn("_shown", F.coalesce("_sent", "_shown"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_shown")[c]), F.lit(c)) for c in EDITABLE_COLUMNS]))
    edited = pairs.withColumn("changed", changed).where(F.size("changed") > 0)
    return edited.select("package_id", *KEY, *EDITABLE_COLUMNS, "changed", package_edit_body().alias("body"))
