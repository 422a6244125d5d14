"""Streaming jobs over the provider's version logs.

Each job runs a :class:`~portalpub.streaming.consumer.VersionLogConsumer`
with its own checkpoint under a run folder and, in the ``(spark, tables_dir)``
form, processes everything available and returns what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portalpub.functions.json_fields import update_body
from portalpub.operators import audit, spoke
from portalpub.operators.changes import with_previous_write
from portalpub.operators.portal import RESOURCE_UPDATE, call_portal
from portalpub.schemas import (
    AUDIT_SCHEMA,
    ERROR,
    KEY,
    LEDGER_COLUMNS,
    PROVIDER_VALUE_COLUMNS,
    SCHEDULED_RESOURCE_REFRESH,
    SCHEDULED_SPOKE_REFRESH,
)
from portalpub.session import new_run_dir
from portalpub.settings import SAMPLE_SETTINGS, RunSettings
from portalpub.sources.tables import table_path
from portalpub.streaming.consumer import Batch, VersionLogConsumer, committed_batches

RESOURCE_KEY = ["resource_id"]
RESOURCE_VALUES = ["presigned_url", "table_name"]


def _schema(spark: SparkSession, path: str):
    return spark.read.parquet(path).schema


def newly_due(batch: Batch, key: list[str], value_cols: list[str], is_due: Callable[[Column], Column]) -> DataFrame:
    """Writes that are due now and were not in earlier batches.

    ``is_due`` judges a write by ``prev``, the write to the same key before it by ``seq`` (NULL if there
    is none). A late write can make the write after it due as well, so the touched keys' writes are judged
    with and without the batch. Writes with equal values stand for one another.
    """
    columns = [*key, *value_cols]

    def due(writes: DataFrame) -> DataFrame:
        judged = with_previous_write(writes, key, ["deleted", *value_cols])
        return judged.where(~F.col("deleted") & is_due(F.col("prev"))).select(*columns, "seq")

    def counted(writes: DataFrame) -> DataFrame:
        return due(writes).withColumn("_time", F.row_number().over(Window.partitionBy(*columns).orderBy("seq")))

    written = [*columns, "seq", "deleted"]
    if batch.earlier.isEmpty():
        found = due(batch.fresh.select(written))
    else:
        now, before = counted(batch.earlier.select(written).unionByName(batch.fresh.select(written))).alias("now"), counted(batch.earlier.select(written)).alias("before")
        same = [F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")) for c in [*columns, "_time"]]
        found = now.join(before, reduce(and_, same), "left_anti").drop("_time")
    # Stored, since what is sent depends on these rows in several ways.
    found.write.mode("overwrite").parquet(f"{batch.scratch_dir}/due")
    return batch.spark.read.parquet(f"{batch.scratch_dir}/due")


def newest_links(batch: Batch, key: list[str], columns: list[str]) -> DataFrame:
    """The present link of every touched key that is not deleted."""
    image = F.col("a_image")
    return batch.after.where(~image["deleted"]).select(*key, *[image[c].alias(c) for c in columns], image["seq"].alias("seq"))


SEND_SCHEMA = "resource_id string, presigned_url string, table_name string, seq bigint"


def _send_updates(batch: Batch, rows: DataFrame, newest: DataFrame, settings: RunSettings, marker: str) -> None:
    """Send one update per row (``resource_id``, ``presigned_url``) and log each and the batch.

    A resource's updates are sent by one task in ``seq`` order, so its
    newest link is applied last. When a resource's newest update fails it is
    handed to the next batch and sent again there, unless that batch sends a
    newer link; a portal error delays a refresh but does not lose it.

    When late writes are sent after a newer link went out in an earlier batch, that link, found in
    ``newest``, is sent once more at the end, without a log row of its own.
    """
    columns = ["resource_id", "presigned_url", "table_name", "seq"]
    rows = rows.select(columns)
    retry = batch.carried(SEND_SCHEMA).join(rows.select("resource_id"), on="resource_id", how="left_anti")
    last = rows.groupBy("resource_id").agg(F.max(F.struct("seq", "presigned_url")).alias("_last"))
    overtaken = (F.col("seq") > F.col("_last.seq")) & ~F.col("presigned_url").eqNullSafe(F.col("_last.presigned_url"))
    again = newest.select(columns).join(last, on="resource_id").where(overtaken).select(columns)
    sent = rows.unionByName(retry).withColumn("again", F.lit(False)).unionByName(again.withColumn("again", F.lit(True)))
    calls = sent.withColumn("body", update_body(F.col("resource_id"), F.col("presigned_url")))
    done = call_portal(batch.spark, calls, RESOURCE_UPDATE, settings.transport, f"{batch.scratch_dir}/replies",
                       partitions=settings.call_partitions, ordered_by=("resource_id", "seq"))
    newest = done.groupBy("resource_id").agg(
        F.max(F.struct("seq", F.col("id").isNull().alias("failed"), "presigned_url", "table_name")).alias("_n")
    )
    batch.carry(newest.where("_n.failed").select(
        "resource_id", "_n.presigned_url", "_n.table_name", "_n.seq"
    ))
    log_rows = (
        audit.refresh_rows(done.where(F.col("id").isNotNull() & ~F.col("again")), batch.run_time, "id", "table_name")
        .unionByName(audit.error_rows(done.where(F.col("id").isNull()), batch.run_time))
        .unionByName(audit.completion_row(batch.spark, marker, batch.run_time))
    )
    log_rows.write.mode("overwrite").parquet(batch.out_dir)


def _refresh_output(consumer: VersionLogConsumer, marker: str) -> DataFrame:
    """The refresh rows the consumer logged (its completion and ERROR rows left out)."""
    return consumer.outputs(AUDIT_SCHEMA).where(~F.coalesce(F.col("packageid").isin(marker, ERROR), F.lit(False)))


# ------------------------------------------------------------------ consumers


def consume_changes(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Consume the resource version log with a checkpoint, handing each batch's net
    changes to a handler that stores them; returns the latest live state."""
    source = table_path(tables_dir, "resource_versions")

    def store_changes(batch: Batch) -> None:
        batch.changes(RESOURCE_KEY, RESOURCE_VALUES).write.mode("overwrite").parquet(batch.out_dir)

    consumer = VersionLogConsumer(
        spark, source, _schema(spark, source), RESOURCE_KEY, RESOURCE_VALUES,
        new_run_dir(spark, "consume_changes"), store_changes, clock=settings.batch_time,
    )
    consumer.run_available()
    return consumer.live_rows()


def resource_refresh_consumer(spark: SparkSession, source: str, base_dir: str, settings: RunSettings = SAMPLE_SETTINGS,
                              max_files_per_trigger: int | None = None) -> VersionLogConsumer:
    """A consumer of a resource version log that refreshes each new or changed link."""

    def refresh(batch: Batch) -> None:
        def new_or_changed(prev: Column) -> Column:
            changed = ~F.col("presigned_url").eqNullSafe(prev["presigned_url"]) | ~F.col("table_name").eqNullSafe(prev["table_name"])
            return prev.isNull() | prev["deleted"] | changed

        due = newly_due(batch, RESOURCE_KEY, RESOURCE_VALUES, new_or_changed)
        _send_updates(batch, due, newest_links(batch, RESOURCE_KEY, RESOURCE_VALUES), settings, SCHEDULED_RESOURCE_REFRESH)

    return VersionLogConsumer(
        spark, source, _schema(spark, source), RESOURCE_KEY, RESOURCE_VALUES, base_dir, refresh,
        max_files_per_trigger, settings.batch_time, keep_writes=True,
    )


def refresh_resource_links(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Stream: send each new or changed provider resource link to the portal and log it."""
    consumer = resource_refresh_consumer(
        spark, table_path(tables_dir, "resource_versions"), new_run_dir(spark, "refresh_resource_links"), settings
    )
    consumer.run_available()
    return _refresh_output(consumer, SCHEDULED_RESOURCE_REFRESH)


def spoke_refresh_consumer(spark: SparkSession, source: str, ledger_path: str, base_dir: str,
                           settings: RunSettings = SAMPLE_SETTINGS, max_files_per_trigger: int | None = None) -> VersionLogConsumer:
    """A consumer of the provider's version log that sends the new link of each
    update of a table the ledger has published; it re-reads the ledger each batch."""

    def refresh(batch: Batch) -> None:
        def updated(prev: Column) -> Column:
            now_img = F.struct(*[F.col(c).alias(c) for c in PROVIDER_VALUE_COLUMNS])
            prev_img = F.struct(*[prev[c].alias(c) for c in PROVIDER_VALUE_COLUMNS])
            return prev.isNotNull() & ~prev["deleted"] & ~now_img.eqNullSafe(prev_img)

        ledger = batch.spark.read.parquet(ledger_path)
        due = newly_due(batch, KEY, PROVIDER_VALUE_COLUMNS, updated)
        newest = newest_links(batch, KEY, ["presigned_url"])
        _send_updates(batch, spoke.spoke_changed_links(due, ledger), spoke.spoke_changed_links(newest, ledger), settings,
                      SCHEDULED_SPOKE_REFRESH)

    return VersionLogConsumer(
        spark, source, _schema(spark, source), KEY, PROVIDER_VALUE_COLUMNS, base_dir, refresh,
        max_files_per_trigger, settings.batch_time, keep_writes=True,
    )


def refresh_spoke_links(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Stream: for each update of a provider table that the ledger has published, send
    the provider's new link to the portal and log it. The ledger is not changed."""
    consumer = spoke_refresh_consumer(
        spark, table_path(tables_dir, "provider_versions"), table_path(tables_dir, "spoke_ledger"),
        new_run_dir(spark, "refresh_spoke_links"), settings,
    )
    consumer.run_available()
    return _refresh_output(consumer, SCHEDULED_SPOKE_REFRESH)


class SpokePublisher:
    """Provider publishing over the provider's version log read as a stream.

    Each batch publishes against the whole current provider state and the
    ledger left by the previous batch, and writes the next ledger to a folder
    named by its id; the first batch starts from ``initial_ledger``.
    """

    def __init__(self, spark: SparkSession, source: str, initial_ledger: str, base_dir: str,
                 settings: RunSettings = SAMPLE_SETTINGS, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.ledgers = f"{base_dir}/ledger"
        self.initial = initial_ledger
        self.settings = settings
        self.consumer = VersionLogConsumer(
            spark, source, _schema(spark, source), KEY, PROVIDER_VALUE_COLUMNS, base_dir, self._publish,
            max_files_per_trigger, settings.batch_time,
        )

    def ledger(self, before: int | None = None) -> DataFrame:
        done = [b for b in committed_batches(self.ledgers) if before is None or b < before]
        path = f"{self.ledgers}/batch={done[-1]}" if done else self.initial
        return self.spark.read.parquet(path).select(*LEDGER_COLUMNS)

    def _publish(self, batch: Batch) -> None:
        state = batch.state.where(~F.col("image.deleted")).select(
            *KEY, *[F.col("image")[c].alias(c) for c in PROVIDER_VALUE_COLUMNS]
        )
        result = spoke.publish_spoke(batch.spark, self.ledger(batch.batch_id), state, self.settings.transport,
                                     batch.scratch_dir, batch.run_time, self.settings.call_partitions)
        result.published.unionByName(result.errors).write.mode("overwrite").parquet(batch.out_dir)
        result.ledger.write.mode("overwrite").parquet(f"{self.ledgers}/batch={batch.batch_id}")

    def run_available(self) -> DataFrame:
        self.consumer.run_available()
        return self.ledger()


def publish_spoke_stream(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Run provider publishing continuously over the provider change log; each batch
    writes the next ledger to a folder named by its id. Returns the final ledger."""
    publisher = SpokePublisher(
        spark, table_path(tables_dir, "provider_versions"), table_path(tables_dir, "spoke_ledger"),
        new_run_dir(spark, "publish_spoke_stream"), settings,
    )
    return publisher.run_available()


# ------------------------------------------------------------ reference SQL
# Results when the whole log arrives in one batch, with the rehearsal clock.

CONSUME_CHANGES_SQL = """
SELECT resource_id, presigned_url, table_name, seq FROM (SELECT DISTINCT * FROM resource_versions)
QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY seq DESC) = 1 AND NOT deleted
"""

REFRESH_RESOURCE_LINKS_SQL = """
SELECT TIMESTAMPTZ '2024-02-01 00:00:00+00' AS dt, resource_id AS packageid, 'REFRESH: ' || table_name AS table_name
FROM (
  SELECT *, lag(seq) OVER w AS p_seq, lag(deleted) OVER w AS p_deleted,
    lag(presigned_url) OVER w AS p_url, lag(table_name) OVER w AS p_table
  FROM (SELECT DISTINCT resource_id, presigned_url, table_name, seq, deleted FROM resource_versions)
  WINDOW w AS (PARTITION BY resource_id ORDER BY seq))
WHERE NOT deleted AND (p_seq IS NULL OR p_deleted OR presigned_url IS DISTINCT FROM p_url
                       OR table_name IS DISTINCT FROM p_table)
"""


def _spoke_refresh_sql() -> str:
    from portalpub.plans.spoke_jobs import PROVIDER_UPDATES_SQL

    same = " AND ".join(f"s.{k} = l.{k}" for k in KEY)
    return f"""
SELECT TIMESTAMPTZ '2024-02-01 00:00:00+00' AS dt, l.resource_id AS packageid, 'REFRESH: ' || l.table_name AS table_name
FROM {PROVIDER_UPDATES_SQL} s JOIN spoke_ledger l ON {same}
WHERE l.resource_id IS NOT NULL
"""


REFRESH_SPOKE_LINKS_SQL = _spoke_refresh_sql()


def _spoke_stream_sql() -> str:
    from portalpub.plans.spoke_jobs import PUBLISH_SPOKE_SQL

    return PUBLISH_SPOKE_SQL


PUBLISH_SPOKE_STREAM_SQL = _spoke_stream_sql()
