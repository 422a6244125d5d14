"""Shared pieces of the batch jobs: table loading and SQL fragments for their reference SQL."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from portalpub.schemas import FREQUENCY_CODES, LINK_TTL_SECONDS, PROVIDER_VALUE_COLUMNS
from portalpub.settings import SAMPLE_NOW
from portalpub.sources.tables import read_table


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- fragments of reference SQL (DuckDB dialect, tables as views by name) ---

NOW_SQL = "TIMESTAMPTZ '2024-02-01 00:00:00+00'"
EXPIRES_EPOCH = int(SAMPLE_NOW.timestamp()) + LINK_TTL_SECONDS

PACKAGE_NAME_SQL = "lower(database_name || '_' || schema_name || '_' || table_name)"

FREQUENCY_CASE_SQL = (
    "CASE frequency "
    + " ".join(f"WHEN '{label}' THEN '{code}'" for label, code in FREQUENCY_CODES.items())
    + " END"
)

UNSAFE_KEY_SQL = " OR ".join(
    f"{c} IS NULL OR {c} = '' OR contains({c}, '/') OR contains({c}, '\\') OR contains({c}, '..')"
    for c in ("database_name", "schema_name", "table_name")
)

REQUIRED_NOT_NULL_SQL = " AND ".join(
    f"{c} IS NOT NULL"
    for c in (
        "notes", "accesslevel", "contact_name", "contact_email", "rights", "accrualperiodicity",
        "tag_string", "owner_org", "database_name", "schema_name", "table_name", "status",
    )
)

NOT_PUBLISHABLE_SQL = f"{UNSAFE_KEY_SQL} OR NOT ({REQUIRED_NOT_NULL_SQL})"


def _hmac_pads(key: str) -> tuple[str, str]:
    raw = key.encode("utf-8").ljust(64, b"\0")
    return bytes(b ^ 0x36 for b in raw).hex(), bytes(b ^ 0x5C for b in raw).hex()


_IPAD, _OPAD = _hmac_pads("test-key")

# Path of a key's extract with each segment percent-encoded.
EXTRACT_PATH_SQL = "(url_encode(database_name) || '/' || url_encode(schema_name) || '/' || url_encode(table_name || '.csv'))"

# The signed sample link of a key: HMAC-SHA256 under the sample key.
SIGNED_LINK_SQL = (
    f"('https://files.example/' || {EXTRACT_PATH_SQL} || '?expires={EXPIRES_EPOCH}&sig=' || "
    f"sha256(from_hex('{_OPAD}') || from_hex(sha256(from_hex('{_IPAD}') || encode({EXTRACT_PATH_SQL} || ':{EXPIRES_EPOCH}')))))"
)


def distinct_sql(a: str, b: str, cols: list[str]) -> str:
    """SQL that is true when rows ``a`` and ``b`` differ in any column, NULL equal to NULL."""
    return "(" + " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in cols) + ")"


def latest_sql(table: str, key: str, where: str = "TRUE") -> str:
    """Per key, the highest-seq row of a version log among rows matching ``where``."""
    return (
        f"(SELECT * FROM (SELECT DISTINCT * FROM {table} WHERE {where}) "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1)"
    )


def change_rows_sql(old: str, new: str, key: list[str], cols: list[str]) -> str:
    """Change rows between two relations with one row per key (as in snapshot comparison)."""
    on = " AND ".join(f"o.{k} = n.{k}" for k in key)
    o_cols = ", ".join(f"o.{c}" for c in key + cols)
    n_cols = ", ".join(f"n.{c}" for c in key + cols)
    diff = distinct_sql("o", "n", cols)
    return f"""
SELECT {n_cols}, 'INSERT' AS _action, false AS _is_update FROM {new} n WHERE NOT EXISTS (SELECT 1 FROM {old} o WHERE {on})
UNION ALL
SELECT {o_cols}, 'DELETE', false FROM {old} o WHERE NOT EXISTS (SELECT 1 FROM {new} n WHERE {on})
UNION ALL
SELECT {o_cols}, 'DELETE', true FROM {old} o JOIN {new} n ON {on} WHERE {diff}
UNION ALL
SELECT {n_cols}, 'INSERT', true FROM {old} o JOIN {new} n ON {on} WHERE {diff}
"""


