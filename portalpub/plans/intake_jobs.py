"""Batch intake of publish requests: validation, normalization and registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.functions import validation
from portalpub.operators import intake
from portalpub.plans.common import FREQUENCY_CASE_SQL, PACKAGE_NAME_SQL, load
from portalpub.plans.registry_jobs import REGISTRY_COLS_SQL, registry
from portalpub.schemas import ACCESS_LEVELS, EMAIL_PREFIX_PATTERN, FREQUENCY_CODES, REGISTRY_COLUMNS
from portalpub.session import new_run_dir


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "publish_requests")


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered validation messages of every publish request."""
    return validation.validate_requests(requests(spark, tables_dir))


EMAIL_OK_SQL = f"coalesce(regexp_matches(contact_email, '^{EMAIL_PREFIX_PATTERN}'), false)"


def _empty(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


_LEVELS_SQL = ", ".join(f"'{v}'" for v in ACCESS_LEVELS)
_LABELS_SQL = ", ".join(f"'{v}'" for v in FREQUENCY_CODES)

ERRORS_SQL = f"""list_filter([
  CASE WHEN {_empty('notes')} THEN 'Description field is empty' END,
  CASE WHEN {_empty('accesslevel')} THEN 'Access Level is empty' END,
  CASE WHEN {_empty('contact_name')} THEN 'Name is empty' END,
  CASE WHEN {_empty('contact_email')} THEN 'Email is empty'
       WHEN NOT {EMAIL_OK_SQL} THEN 'Not a valid email: ' || contact_email END,
  CASE WHEN {_empty('rights')} THEN 'Rights is empty' END,
  CASE WHEN {_empty('frequency')} THEN 'Frequency is empty' END,
  CASE WHEN {_empty('tag_string')} THEN 'Tags is empty' END,
  CASE WHEN {_empty('owner_org')} THEN 'Owner Org is empty' END,
  CASE WHEN {_empty('database_name')} THEN 'Database is empty' END,
  CASE WHEN {_empty('schema_name')} THEN 'Schema is empty' END,
  CASE WHEN {_empty('table_name')} THEN 'Table is empty' END,
  CASE WHEN NOT {_empty('accesslevel')} AND accesslevel NOT IN ({_LEVELS_SQL})
       THEN 'Unknown access level: ' || accesslevel END,
  CASE WHEN NOT {_empty('frequency')} AND frequency NOT IN ({_LABELS_SQL})
       THEN 'Unknown frequency: ' || frequency END
], lambda x: x IS NOT NULL)"""

VALIDATE_REQUESTS_SQL = f"SELECT request_id, {ERRORS_SQL} AS errors FROM publish_requests"


def validate_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each request's contact email starts with a valid address."""
    return validation.validate_email(requests(spark, tables_dir)).select("request_id", "contact_email", "email_ok")


VALIDATE_EMAIL_SQL = f"SELECT request_id, contact_email, {EMAIL_OK_SQL} AS email_ok FROM publish_requests"


def map_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurrence code of each request's frequency label."""
    return validation.map_frequency(requests(spark, tables_dir)).select("request_id", "frequency", "accrualperiodicity")


MAP_FREQUENCY_SQL = f"SELECT request_id, frequency, {FREQUENCY_CASE_SQL} AS accrualperiodicity FROM publish_requests"


def normalize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request as a PENDING registry-shaped row."""
    return intake.normalize_requests(requests(spark, tables_dir))


NORMALIZED_SQL = f"""
SELECT request_id, CAST(NULL AS VARCHAR) AS package_id, lower(notes) AS notes, lower(accesslevel) AS accesslevel,
  lower(contact_name) AS contact_name, contact_email, rights, {FREQUENCY_CASE_SQL} AS accrualperiodicity,
  tag_string, owner_org, database_name, schema_name, table_name, 'PENDING' AS status,
  CAST(NULL AS VARCHAR) AS resource_id
FROM publish_requests
"""

NORMALIZE_REQUESTS_SQL = NORMALIZED_SQL

_PATH_CHARS_SQL = " OR ".join(
    f"coalesce(contains({c}, '/') OR contains({c}, '\\') OR contains({c}, '..'), false)"
    for c in ("database_name", "schema_name", "table_name")
)

INTAKE_SQL = f"""
WITH v AS (
  SELECT request_id, {ERRORS_SQL} AS invalid, ({_PATH_CHARS_SQL}) AS unsafe, {PACKAGE_NAME_SQL} AS pname
  FROM publish_requests),
reg AS (SELECT DISTINCT {PACKAGE_NAME_SQL} AS pname FROM registry WHERE {PACKAGE_NAME_SQL} IS NOT NULL),
firsts AS (SELECT pname, min(request_id) AS first_id FROM v
           WHERE len(invalid) = 0 AND NOT unsafe AND pname IS NOT NULL GROUP BY pname),
decided AS (
  SELECT v.request_id, list_concat(v.invalid, list_filter([
      CASE WHEN v.unsafe THEN 'Unsafe table key' END,
      CASE WHEN reg.pname IS NOT NULL OR firsts.first_id < v.request_id THEN 'Already registered: ' || v.pname END
    ], lambda x: x IS NOT NULL)) AS errors
  FROM v LEFT JOIN reg ON reg.pname = v.pname LEFT JOIN firsts ON firsts.pname = v.pname)
"""


def request_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every request. Rejected ones go to a quarantine table with
    their messages; accepted ones are appended to the registry as PENDING rows."""
    table = registry(spark, tables_dir)
    run = new_run_dir(spark, "request_intake")
    # The decisions are written once; quarantine, registry and result all read them.
    intake.request_intake(requests(spark, tables_dir), table).write.parquet(f"{run}/decided")
    decided = spark.read.parquet(f"{run}/decided")
    decided.where(~F.col("accepted")).write.parquet(f"{run}/quarantine")
    accepted = intake.normalize_requests(decided.where("accepted")).select(*REGISTRY_COLUMNS)
    table.select(*REGISTRY_COLUMNS).unionByName(accepted).write.parquet(f"{run}/registry")
    return decided.select("request_id", "accepted", "errors")


REQUEST_INTAKE_SQL = INTAKE_SQL + "SELECT request_id, len(errors) = 0 AS accepted, errors FROM decided"


def register_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry after appending accepted requests; rejected ones are quarantined."""
    nxt, rejects = intake.register_requests(registry(spark, tables_dir), requests(spark, tables_dir))
    run = new_run_dir(spark, "register_requests")
    rejects.write.mode("overwrite").parquet(f"{run}/quarantine")
    return nxt.select(*REGISTRY_COLUMNS)


REGISTER_REQUESTS_SQL = (
    INTAKE_SQL
    + f""", normalized AS ({NORMALIZED_SQL})
SELECT {REGISTRY_COLS_SQL} FROM registry
UNION ALL
SELECT {REGISTRY_COLS_SQL} FROM normalized n JOIN decided d ON d.request_id = n.request_id WHERE len(d.errors) = 0
"""
)
