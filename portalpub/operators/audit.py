"""The append-only audit log: rows the jobs write and reports over it.

Row shapes (``dt``, ``packageid``, ``table_name``):

* published      - package id, table name
* link refreshed - resource id, ``REFRESH: `` + table name
* run completed  - ``SCHEDULED ...`` marker, ``COMPLETE``
* failure        - ``ERROR``, JSON error record
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.functions.json_fields import error_record
from portalpub.schemas import AUDIT_COLUMNS, AUDIT_SCHEMA, COMPLETE, ERROR, PUBLISHED, REFRESH_PREFIX


def _now(now: datetime) -> Column:
    return F.lit(now).cast("timestamp")


def refresh_rows(df: DataFrame, now: datetime, id_col: str = "id", table_col: str = "table_name") -> DataFrame:
    """``REFRESH`` rows: the id the portal returned and the refreshed table's name."""
    return df.select(
        _now(now).alias("dt"),
        F.col(id_col).alias("packageid"),
        F.concat(F.lit(REFRESH_PREFIX), F.col(table_col)).alias("table_name"),
    )


def published_rows(df: DataFrame, now: datetime, id_col: str = "package_id", table_col: str = "table_name") -> DataFrame:
    """Published rows: the package id and the published table's name."""
    return df.select(_now(now).alias("dt"), F.col(id_col).alias("packageid"), F.col(table_col).alias("table_name"))


def error_rows(failures: DataFrame, now: datetime, status_col: str = "http_status", reply_col: str = "reply") -> DataFrame:
    """One ERROR row per failed call, carrying its status and reply as a JSON record."""
    return failures.select(
        _now(now).alias("dt"),
        F.lit(ERROR).alias("packageid"),
        error_record(F.col(status_col), F.col(reply_col)).alias("table_name"),
    )


def completion_row(spark: SparkSession, marker: str, now: datetime) -> DataFrame:
    """The single row that marks a run as complete."""
    return spark.createDataFrame([(now, marker, COMPLETE)], AUDIT_SCHEMA)


def day_of(col: str = "dt") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / F.lit(86400)).cast("int"))


def is_refresh() -> Column:
    """True for link-refresh rows of the log."""
    return F.col("table_name").startswith(REFRESH_PREFIX)


def refresh_counts_daily(audit: DataFrame) -> DataFrame:
    """Per day: refresh rows, distinct resources refreshed, refreshes with no id."""
    return (
        audit.where(is_refresh())
        .groupBy(day_of().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("refreshes"),
            F.count_distinct("packageid").alias("resources"),
            F.count(F.when(F.col("packageid").isNull(), 1)).alias("missing_ids"),
        )
    )


def refresh_coverage_daily(audit: DataFrame, registry: DataFrame) -> DataFrame:
    """Per day: distinct published resources refreshed, resources published now, and
    the share refreshed. Only refreshes of currently published resources count."""
    published = (
        registry.where((F.col("status") == PUBLISHED) & F.col("resource_id").isNotNull())
        .select(F.col("resource_id").alias("packageid"))
        .distinct()
    )
    total = published.count()
    refreshed = (
        audit.where(is_refresh() & F.col("packageid").isNotNull())
        .join(published, on="packageid", how="left_semi")
        .groupBy(day_of().alias("day"))
        .agg(F.count_distinct("packageid").alias("refreshed"))
    )
    return refreshed.select(
        "day", "refreshed", F.lit(total).cast("bigint").alias("published"),
        (F.col("refreshed") / F.lit(total)).cast("double").alias("share"),
    )


def approx_refreshed_resources_daily(audit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of distinct resources refreshed.

    The sketch is merged map-side, so a day with many refreshes costs no more
    shuffle than a small one.
    """
    return (
        audit.where(is_refresh() & F.col("packageid").isNotNull())
        .groupBy(day_of().alias("day"))
        .agg(F.approx_count_distinct("packageid", rsd).cast("double").alias("resources"))
    )


def error_summary(audit: DataFrame) -> DataFrame:
    """Logged failures per day, error code and state, read from the JSON records."""
    parsed = F.try_parse_json(F.col("table_name"))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    code = F.when(is_object, F.try_variant_get(parsed, "$.SQLCODE", "bigint"))
    state = F.when(is_object, F.try_variant_get(parsed, "$.SQLSTATE", "string"))
    return (
        audit.where(F.col("packageid") == ERROR)
        .select(day_of().alias("day"), code.alias("sqlcode"), state.alias("sqlstate"))
        .groupBy("day", "sqlcode", "sqlstate")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def refresh_run_gaps(spark: SparkSession, audit: DataFrame, first: date, last: date, marker: str) -> DataFrame:
    """Days in ``[first, last]`` with no completion row of ``marker``, with that day's
    ERROR and REFRESH row counts."""
    start = datetime(first.year, first.month, first.day, tzinfo=timezone.utc)
    end = datetime(last.year, last.month, last.day, tzinfo=timezone.utc) + timedelta(days=1)
    window = (F.col("dt") >= F.lit(start).cast("timestamp")) & (F.col("dt") < F.lit(end).cast("timestamp"))
    per_day = audit.where(window).groupBy(day_of().alias("day")).agg(
        F.max((F.col("packageid") == marker) & (F.col("table_name") == COMPLETE)).alias("_done"),
        F.count(F.when(F.col("packageid") == ERROR, 1)).alias("errors"),
        F.count(F.when(is_refresh(), 1)).alias("refreshes"),
    )
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    joined = days.join(per_day, on="day", how="left")
    return joined.where(~F.coalesce(F.col("_done"), F.lit(False))).select(
        "day",
        F.coalesce(F.col("errors"), F.lit(0)).alias("errors"),
        F.coalesce(F.col("refreshes"), F.lit(0)).alias("refreshes"),
    )


def missing_published_rows(registry: DataFrame, audit: DataFrame, now: datetime) -> DataFrame:
    """Published rows the log lacks: one per published package id with no log row of
    that id, named by the smallest table name among the package's registry rows."""
    packages = (
        registry.where(F.col("package_id").isNotNull())
        .groupBy("package_id")
        .agg(F.max(F.col("status") == PUBLISHED).alias("_published"), F.min("table_name").alias("table_name"))
        .where("_published")
    )
    logged = audit.where(F.col("packageid").isNotNull()).select(F.col("packageid").alias("package_id")).distinct()
    return published_rows(packages.join(logged, on="package_id", how="left_anti"), now)


def with_day(audit: DataFrame) -> DataFrame:
    """Log rows with their UTC ``day``."""
    return audit.select(*AUDIT_COLUMNS, day_of().alias("day"))


def write_audit_partitioned(audit: DataFrame, path: str, mode: str = "append") -> None:
    """Write log rows partitioned by day; appends add files and rewrite no earlier day.

    Rows are sorted by day within each task, so a task writes one file per
    day it holds and no single task receives a whole day.
    """
    with_day(audit).sortWithinPartitions("day").write.mode(mode).partitionBy("day").parquet(path)


def read_audit_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """A day-partitioned log read back with ``day`` as a date column."""
    schema = "dt timestamp, packageid string, table_name string, day date"
    return spark.read.schema(schema).parquet(path)


def append_audit(rows: DataFrame, path: str, run: str | None = None) -> None:
    """Append rows to an audit log kept as plain Parquet files.

    Naming the ``run`` keeps its rows in a folder of their own, which the same run replaces when
    it is taken up again. All writers of one log must then name theirs.
    """
    if run is None:
        rows.select(*AUDIT_COLUMNS).write.mode("append").parquet(path)
    else:
        rows.select(*AUDIT_COLUMNS).write.mode("overwrite").parquet(f"{path}/run={run}")
