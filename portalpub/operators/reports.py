"""Health reports over the registry, ledger, version logs and portal replies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalpub.functions.json_fields import reply_id
from portalpub.operators.audit import day_of
from portalpub.functions.names import key_unsafe, package_name
from portalpub.operators.changes import current_state, dedup_writes, with_previous_write
from portalpub.operators.portal import PACKAGE_CREATE
from portalpub.schemas import (
    KEY,
    PERIOD_MONTHS,
    PERIOD_SECONDS,
    PUBLISHED,
    REFRESH_PREFIX,
    REGISTRY_COLUMNS,
)


def duplicate_registrations(registry: DataFrame) -> DataFrame:
    """Table keys registered more than once, with their row and distinct-row counts."""
    return (
        registry.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*REGISTRY_COLUMNS)).alias("distinct_rows"),
        )
        .where(F.col("rows") >= 2)
    )


def package_name_clashes(registry: DataFrame) -> DataFrame:
    """Package names that several distinct table keys map to."""
    named = registry.select(package_name().alias("package_name"), *KEY).where(F.col("package_name").isNotNull())
    return (
        named.groupBy("package_name")
        .agg(F.count_distinct(F.struct(*KEY)).alias("keys"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("keys") >= 2)
    )


def unsafe_table_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """Unsafe keys per source table with their row counts."""
    parts = [df.select(F.lit(name).alias("source"), *KEY) for name, df in sources.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.where(key_unsafe()).groupBy("source", *KEY).agg(F.count(F.lit(1)).alias("rows"))


def registry_missing_sources(registry: DataFrame, inventory: DataFrame) -> DataFrame:
    """Registry rows whose table or view is no longer in the catalog, by key and status."""
    listed = inventory.select("database_name", "schema_name", F.col("name").alias("table_name")).distinct()
    return (
        registry.join(listed, on=KEY, how="left_anti")
        .groupBy(*KEY, "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def publish_status_summary(registry: DataFrame) -> DataFrame:
    """Rows and distinct tables per owner organisation and publication state."""
    state = (
        F.when((F.col("status") == PUBLISHED) & F.col("resource_id").isNotNull(), "published")
        .when(F.col("package_id").isNotNull() & F.col("resource_id").isNull(), "package only")
        .when(F.col("package_id").isNull(), "new")
        .otherwise("inconsistent")
    )
    return (
        registry.withColumn("state", state)
        .groupBy("owner_org", "state")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*KEY)).alias("tables"))
    )


def last_signed(registry: DataFrame, audit: DataFrame) -> DataFrame:
    """Per published resource id: the smallest package id of its rows and when its link
    was last signed (its latest REFRESH row, else the latest log row of its package).

    The log is reduced to one row per id first, so its hot markers never meet
    the registry; each resource then looks up its own id and its package's id
    in one join, so the log is scanned once.
    """
    last = audit.where(F.col("packageid").isNotNull()).groupBy("packageid").agg(
        F.max(F.when(F.col("table_name").startswith(REFRESH_PREFIX), F.col("dt"))).alias("last_refresh"),
        F.max("dt").alias("last_any"),
    )
    rows = registry.where((F.col("status") == PUBLISHED) & F.col("resource_id").isNotNull())
    lookups = rows.select(
        "resource_id",
        "package_id",
        F.explode(
            F.array(
                F.struct(F.col("resource_id").alias("id"), F.lit(True).alias("own")),
                F.struct(F.col("package_id").alias("id"), F.lit(False).alias("own")),
            )
        ).alias("_l"),
    ).select("resource_id", "package_id", F.col("_l.id").alias("packageid"), F.col("_l.own").alias("own"))
    joined = lookups.join(last, on="packageid", how="left")
    return joined.groupBy("resource_id").agg(
        F.min("package_id").alias("package_id"),
        F.coalesce(
            F.max(F.when(F.col("own"), F.col("last_refresh"))),
            F.max(F.when(~F.col("own"), F.col("last_any"))),
        ).alias("last_signed_at"),
    )


def expiring_links(registry: DataFrame, audit: DataFrame, now: datetime, ttl: int, horizon: int) -> DataFrame:
    """Published resources whose last signed link is still valid at ``now`` but
    expires within ``horizon`` seconds."""
    expires = F.col("last_signed_at") + F.make_dt_interval(secs=F.lit(ttl))
    at = F.lit(now).cast("timestamp")
    return (
        last_signed(registry, audit)
        .withColumn("expires_at", expires)
        .where((F.col("expires_at") > at) & (F.col("expires_at") <= at + F.make_dt_interval(secs=F.lit(horizon))))
    )


def expired_links(registry: DataFrame, audit: DataFrame, now: datetime, ttl: int) -> DataFrame:
    """Published resources whose last signed link is older than ``ttl`` seconds, or unknown."""
    per_resource = last_signed(registry, audit)
    limit = F.lit(now).cast("timestamp") - F.make_dt_interval(secs=F.lit(ttl))
    return per_resource.where(F.col("last_signed_at").isNull() | (F.col("last_signed_at") <= limit))


def portal_call_outcomes(replies: DataFrame) -> DataFrame:
    """Calls per action and day with how many returned an id, failed or timed out."""
    has_id = reply_id("body").isNotNull()
    return (
        replies.groupBy(day_of("sent_at").alias("day"), "action")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(has_id, 1)).alias("succeeded"),
            F.count(F.when(F.col("http_status").isNull(), 1)).alias("timeouts"),
        )
        .select("day", "action", "calls", "succeeded", (F.col("calls") - F.col("succeeded")).alias("failed"), "timeouts")
    )


def reply_id_conflicts(replies: DataFrame) -> DataFrame:
    """Targets that got different ids in successful replies: a sign of double creation."""
    ids = replies.select("action", "target", reply_id("body").alias("id")).where(F.col("id").isNotNull())
    return (
        ids.groupBy("action", "target")
        .agg(F.array_sort(F.collect_set("id")).alias("ids"))
        .where(F.size("ids") >= 2)
    )


def retry_queue(replies: DataFrame) -> DataFrame:
    """Targets whose latest call (by send time, then reply id) returned no id."""
    last = F.struct(
        F.col("sent_at").alias("sent_at"),
        F.col("reply_id").alias("reply_id"),
        F.col("http_status").alias("http_status"),
        reply_id("body").alias("id"),
    )
    return (
        replies.groupBy("action", "target")
        .agg(F.count(F.lit(1)).alias("attempts"), F.max(last).alias("_last"))
        .where(F.col("_last.id").isNull())
        .select(
            "action", "target", "attempts",
            F.col("_last.http_status").alias("last_status"),
            F.col("_last.sent_at").alias("last_sent_at"),
        )
    )


def shared_resource_ids(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose resource id also sits on a row of another package.

    Two distinct package ids exist exactly when the smallest and largest differ,
    which needs constant state per resource id.
    """
    shared = (
        ledger.where(F.col("resource_id").isNotNull())
        .groupBy("resource_id")
        .agg(F.min("package_id").alias("_lo"), F.max("package_id").alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select("resource_id")
    )
    return ledger.join(shared, on="resource_id", how="left_semi").select(
        "resource_id", "package_id", *KEY, "status"
    )


def ledger_provider_drift(ledger: DataFrame, provider_log: DataFrame) -> DataFrame:
    """Table keys where the ledger and the provider's current registry disagree."""
    state = current_state(provider_log, KEY, [], with_seq=False).select(
        *KEY, F.lit(True).alias("_in_state")
    )
    booked = ledger.groupBy(*KEY).agg(
        F.max((F.col("status") == PUBLISHED) & F.col("resource_id").isNotNull()).alias("_done")
    )
    both = state.join(booked, on=KEY, how="full_outer")
    drift = (
        F.when(F.col("_in_state").isNotNull() & F.col("_done").isNull(), "not published")
        .when(F.col("_in_state").isNull() & F.col("_done").isNotNull(), "removed at provider")
        .when(~F.coalesce(F.col("_done"), F.lit(False)), "incomplete")
    )
    return both.select(*KEY, drift.alias("drift")).where(F.col("drift").isNotNull())


def snapshot_duplicate_keys(snapshots: DataFrame, columns: list[str]) -> DataFrame:
    """Keys listed with two or more different rows within one snapshot."""
    return (
        snapshots.groupBy("snapshot_id", *KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*columns)).alias("distinct_rows"))
        .where(F.col("distinct_rows") >= 2)
    )


def heavy_keys(log: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts are exact: a grouped count is combined map-side, so it costs one
    small shuffle of partial counts and no row of a hot key moves twice.
    """
    total = log.count()
    counts = log.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("rows"))
    return counts.where(F.col("rows") >= F.lit(total * share))


def link_expiry(url_col: str = "presigned_url") -> Column:
    """Epoch seconds of the ``expires`` query parameter; NULL if absent or not a number."""
    raw = F.regexp_extract(F.col(url_col), r"[?&]expires=([^&#]*)", 1)
    return F.when(raw.rlike(r"^[0-9]+$"), raw.cast("bigint"))


def expired_provider_links(resource_log: DataFrame, now: datetime) -> DataFrame:
    """Live resources whose current link expired at or before ``now``."""
    state = current_state(resource_log, ["resource_id"], ["presigned_url", "table_name"])
    epoch = int(now.timestamp())
    return (
        state.withColumn("_expires", link_expiry())
        .where(F.col("_expires") <= epoch)
        .select("resource_id", "table_name", F.timestamp_seconds("_expires").alias("expires_at"), "seq")
    )


def link_age_quantiles(resource_log: DataFrame, now: datetime, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of the age at ``now`` of each live resource's link.

    ``percentile_approx`` keeps a mergeable sketch, so the estimate is built
    map-side; rank error is about ``1 / accuracy``.
    """
    image_cols = ["written_at"]
    state = current_state(resource_log, ["resource_id"], image_cols)
    age = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros(F.col("written_at"))) / F.lit(1_000_000.0)
    q = F.percentile_approx(age, [0.5, 0.9, 0.99], accuracy)
    return state.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def oversized_sources(registry: DataFrame, tables: DataFrame, max_bytes: int) -> DataFrame:
    """Registered tables whose catalog size already exceeds the single-extract cap.

    A CSV extract is never smaller than the stored table's data in practice, so
    these cannot be exported as one file and need part files instead.
    """
    keys = registry.select(*KEY).distinct()
    listed = tables.select(
        "database_name", "schema_name", F.col("name").alias("table_name"), "bytes", "rows"
    ).where(F.col("bytes") > max_bytes)
    return keys.join(listed, on=KEY, how="inner")


def key_history(log: DataFrame, key: list[str], value_cols: list[str], link_col: str = "presigned_url") -> DataFrame:
    """Per key of a version log: writes, deletes, re-adds, link changes, first and
    last source time, and whether the key is present now. Replays count once."""
    writes = dedup_writes(log.select(*key, *value_cols, "seq", "deleted", "written_at"))
    scanned = with_previous_write(writes, key, ["deleted", link_col])
    prev = F.col("prev")
    readd = ~F.col("deleted") & prev.isNotNull() & prev["deleted"]
    link_change = ~F.col("deleted") & prev.isNotNull() & ~prev["deleted"] & ~F.col(link_col).eqNullSafe(prev[link_col])
    return scanned.groupBy(*key).agg(
        F.count(F.lit(1)).alias("writes"),
        F.count(F.when(F.col("deleted"), 1)).alias("deletes"),
        F.count(F.when(readd, 1)).alias("re_adds"),
        F.count(F.when(link_change, 1)).alias("link_changes"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
        (~F.max(F.struct("seq", "deleted"))["deleted"]).alias("present"),
    )


def last_extracts(extracts: DataFrame) -> DataFrame:
    """Per table key, when its last complete extract was written."""
    return extracts.where(F.col("error").isNull()).groupBy(*KEY).agg(F.max("written_at").alias("last_written_at"))


def outdated_tables(tables: DataFrame, extracts: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Those of ``tables`` without a complete extract, or of which a row was written or removed since the last one.

    Adds ``last_written_at``. Tables are matched by their exact key.
    """
    changed = source_rows.groupBy(*KEY).agg(F.max("changed_at").alias("_changed"))
    dated = tables.join(last_extracts(extracts), KEY, "left").join(changed, KEY, "left")
    written = F.col("last_written_at")
    return dated.where(written.isNull() | (F.col("_changed") > written)).drop("_changed")


def overdue_datasets(registry: DataFrame, extracts: DataFrame, now: datetime) -> DataFrame:
    """Published tables whose last extract is older than their update frequency allows, or that have none.

    Calendar periods keep the day and time, or take the last day of a shorter month. Codes
    without a period are never overdue.
    """
    code = F.col("accrualperiodicity")
    months = F.create_map(*[F.lit(x) for item in PERIOD_MONTHS.items() for x in item])
    seconds = F.create_map(*[F.lit(x) for item in PERIOD_SECONDS.items() for x in item])
    published = registry.where((F.col("status") == PUBLISHED) & code.isin(*PERIOD_MONTHS, *PERIOD_SECONDS))
    written, day = F.col("last_written_at"), day_of("last_written_at")
    # Counted in UTC days and seconds, so that the session's time zone has no part in it.
    days = F.datediff(F.add_months(day, F.coalesce(months[code], F.lit(0))), day)
    period = days * F.lit(86400) + F.coalesce(seconds[code], F.lit(0))
    due = F.timestamp_micros(F.unix_micros(written) + period.cast("bigint") * F.lit(1_000_000))
    dated = published.select(*KEY, code).distinct().join(last_extracts(extracts), KEY, "left").select(
        *KEY, code, written, due.alias("due_at")
    )
    return dated.where(F.col("due_at").isNull() | (F.col("due_at") <= F.lit(now).cast("timestamp")))


def orphaned_packages(replies: DataFrame, registry_log: DataFrame, registry: DataFrame, ledger: DataFrame) -> DataFrame:
    """Packages that were once created or registered and that neither the registry nor the ledger holds now.

    One row per package id with all names it was known by, sorted.
    """
    created = replies.where(F.col("action") == PACKAGE_CREATE).select(reply_id().alias("package_id"), F.col("target").alias("name"))
    known = created.unionByName(registry_log.select("package_id", package_name().alias("name")))
    tracked = registry.select("package_id").unionByName(ledger.select("package_id")).distinct()
    return (
        known.where(F.col("package_id") != "").distinct().join(tracked, "package_id", "left_anti")
        .groupBy("package_id").agg(F.sort_array(F.collect_set("name")).alias("names"))
    )
