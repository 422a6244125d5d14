"""Publishing datasets continuously from the registry's version log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.functions import links, names
from portalpub.operators import audit, publishing
from portalpub.plans.common import NOT_PUBLISHABLE_SQL, PACKAGE_NAME_SQL, latest_sql
from portalpub.schemas import KEY, PUBLISHED, REGISTRY_COLUMNS
from portalpub.session import new_run_dir
from portalpub.settings import SAMPLE_SETTINGS, RunSettings
from portalpub.sources.table_extracts import export_contents, table_contents
from portalpub.sources.tables import read_table, table_path
from portalpub.streaming.consumer import Batch, VersionLogConsumer, committed_batches

VALUES = [c for c in REGISTRY_COLUMNS if c not in KEY]
KEY_SCHEMA = ", ".join(f"{k} string" for k in KEY)


class DatasetPublisher:
    """Publishes what the registry's version log adds, batch by batch.

    The ids that the portal gave are kept by what they were made for (packages by their name, resources
    by their package), so nothing is created twice, whatever later writes say. Each batch looks at the
    keys it touches and at those that an earlier batch could not finish.
    """

    def __init__(self, spark: SparkSession, source: str, contents: DataFrame, base_dir: str,
                 settings: RunSettings = SAMPLE_SETTINGS, max_files_per_trigger: int | None = None):
        self.spark, self.contents, self.base_dir, self.settings = spark, contents, base_dir, settings
        self.consumer = VersionLogConsumer(
            spark, source, spark.read.parquet(source).schema, KEY, VALUES, base_dir, self._publish,
            max_files_per_trigger, settings.batch_time,
        )

    def _stored(self, name: str, schema: str, before: int | None) -> DataFrame:
        """Rows that the batches below ``before`` (all if None) stored under ``name``."""
        folder = f"{self.base_dir}/{name}"
        done = [b for b in committed_batches(folder) if before is None or b < before]
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{folder}/batch={b}" for b in done])

    def with_ids(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Registry rows completed by the ids made so far; rows that may not be published stay as they are."""
        packages = self._stored("packages", "package_name string, made_package string", before)
        resources = self._stored("resources", "package_id string, made_resource string", before)
        may = names.publishable_row()
        made = may & F.col("resource_id").isNull() & F.col("made_resource").isNotNull()
        completed = {
            "status": F.when(made, F.lit(PUBLISHED)).otherwise(F.col("status")).alias("status"),
            "resource_id": F.when(made, F.col("made_resource")).otherwise(F.col("resource_id")).alias("resource_id"),
        }
        return (
            rows.withColumn("package_name", F.when(may & F.col("package_id").isNull(), names.package_name()))
            .join(packages, "package_name", "left")
            .withColumn("package_id", F.coalesce("package_id", "made_package"))
            .join(resources, "package_id", "left")
            .select(*[completed.get(c, F.col(c)) for c in REGISTRY_COLUMNS])
        )

    def _publish(self, batch: Batch) -> None:
        spark, settings, number, scratch = self.spark, self.settings, batch.batch_id, batch.scratch_dir
        keys = batch.after.select(*KEY).unionByName(batch.carried(KEY_SCHEMA)).distinct()
        present = batch.state.where(~F.col("image.deleted")).join(keys, KEY, "left_semi")
        rows = present.select(*KEY, *[F.col("image")[c].alias(c) for c in VALUES]).where(names.publishable_row())
        rows.write.mode("overwrite").parquet(f"{scratch}/rows")
        rows = spark.read.parquet(f"{scratch}/rows")

        unnamed = self.with_ids(rows, number).where(F.col("package_id").isNull())
        packages = publishing.create_packages(spark, unnamed, settings.transport, f"{scratch}/package_replies", settings.call_partitions)
        packages.where(F.col("id").isNotNull()).select("package_name", F.col("id").alias("made_package")).distinct().write.mode(
            "overwrite").parquet(f"{self.base_dir}/packages/batch={number}")

        waiting = self.with_ids(rows, number + 1).where(F.col("package_id").isNotNull() & F.col("resource_id").isNull())
        files = export_contents(spark, waiting, self.contents, f"{self.base_dir}/extracts", scratch, settings.max_extract_bytes)
        link = links.signed_link(settings.files_base_url, settings.signer, batch.run_time, settings.link_ttl)
        ready = waiting.join(files.where(F.col("error").isNull()).select(*KEY), KEY, "left_semi").select(
            "package_id", F.lower("table_name").alias("resource_name"), "notes", link.alias("url")
        )
        resources = publishing.create_resources(spark, ready, settings.transport, f"{scratch}/resource_replies", settings.call_partitions)
        resources.where(F.col("id").isNotNull()).select("package_id", F.col("id").alias("made_resource")).distinct().write.mode(
            "overwrite").parquet(f"{self.base_dir}/resources/batch={number}")

        now = self.with_ids(rows, number + 1)
        batch.carry(now.where(F.col("package_id").isNull() | F.col("resource_id").isNull()).select(*KEY))
        lacking = rows.where(F.col("resource_id").isNull()).select(*KEY)
        new = now.where(F.col("resource_id").isNotNull()).join(lacking, KEY, "left_semi").join(
            self._stored("published", KEY_SCHEMA, number), KEY, "left_anti"
        )
        new.select(*KEY, "package_id").write.mode("overwrite").parquet(f"{self.base_dir}/published/batch={number}")
        new = spark.read.parquet(f"{self.base_dir}/published/batch={number}")
        failed = (
            packages.where(F.col("id").isNull()).dropDuplicates(["package_name"]).select("http_status", "reply")
            .unionByName(resources.where(F.col("id").isNull()).dropDuplicates(["package_id"]).select("http_status", "reply"))
            .unionByName(files.where(F.col("error").isNotNull()).select(
                F.lit(None).cast("int").alias("http_status"), F.concat("error", F.lit(": "), names.qualified_name()).alias("reply")))
        )
        audit.published_rows(new, batch.run_time).unionByName(audit.error_rows(failed, batch.run_time)).write.mode(
            "overwrite").parquet(batch.out_dir)

    def run_available(self) -> DataFrame:
        """Publish all that the log holds now; returns the present registry with its ids."""
        self.consumer.run_available()
        return self.with_ids(self.consumer.live_rows().select(*REGISTRY_COLUMNS))


def publish_datasets_stream(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Stream: export and publish each table that the registry's version log adds; returns the present registry."""
    publisher = DatasetPublisher(
        spark, table_path(tables_dir, "registry_versions"), table_contents(read_table(spark, tables_dir, "source_rows")),
        new_run_dir(spark, "publish_datasets_stream"), settings,
    )
    return publisher.run_available()


PUBLISH_DATASETS_STREAM_SQL = f"""
WITH present AS (
  SELECT *, NOT ({NOT_PUBLISHABLE_SQL}) AS may, coalesce(package_id, 'pkg-' || md5({PACKAGE_NAME_SQL})) AS package
  FROM {latest_sql('registry_versions', ', '.join(KEY))} WHERE NOT deleted)
SELECT CASE WHEN may THEN package ELSE package_id END AS package_id,
  notes, accesslevel, contact_name, contact_email, rights, accrualperiodicity, tag_string, owner_org,
  database_name, schema_name, table_name,
  CASE WHEN may AND resource_id IS NULL THEN 'PUBLISHED' ELSE status END AS status,
  CASE WHEN may AND resource_id IS NULL THEN 'res-' || md5(package) ELSE resource_id END AS resource_id
FROM present
"""
