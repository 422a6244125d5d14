"""Names derived from a table key, key safety and the registry row fingerprint."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalpub.schemas import KEY, METADATA_COLUMNS, REQUIRED_COLUMNS


def package_name(database: str = "database_name", schema: str = "schema_name", table: str = "table_name") -> Column:
    """Lower-cased ``db_schema_table``; NULL when a part is NULL.

    ``concat`` (not ``concat_ws``) keeps a NULL part from being skipped.
    """
    return F.lower(F.concat(F.col(database), F.lit("_"), F.col(schema), F.lit("_"), F.col(table)))


def qualified_name() -> Column:
    """``database.schema.table``; NULL when a part is NULL."""
    return F.concat(F.col("database_name"), F.lit("."), F.col("schema_name"), F.lit("."), F.col("table_name"))


def derive_names(df: DataFrame) -> DataFrame:
    """Add the qualified, package, resource and file names of each row's table key."""
    return df.select(
        *KEY,
        qualified_name().alias("qualified_name"),
        package_name().alias("package_name"),
        F.lower(F.col("table_name")).alias("resource_name"),
        F.concat(F.col("table_name"), F.lit(".csv")).alias("file_name"),
    )


def _part_unsafe(c: Column) -> Column:
    return c.isNull() | (c == "") | c.contains("/") | c.contains("\\") | c.contains("..")


def key_unsafe(cols: list[str] = KEY) -> Column:
    """True when a key part is NULL or empty or holds a path separator or ``..``.

    Such a key must never reach a file path or query text.
    """
    return reduce(lambda a, b: a | b, [_part_unsafe(F.col(c)) for c in cols])


def key_has_path_chars(cols: list[str] = KEY) -> Column:
    """True when a key part holds ``/``, a backslash or ``..`` (NULL parts are not counted)."""
    checks = [F.coalesce(F.col(c).contains("/") | F.col(c).contains("\\") | F.col(c).contains(".."), F.lit(False)) for c in cols]
    return reduce(lambda a, b: a | b, checks)


def any_null(cols: list[str]) -> Column:
    """True when any of ``cols`` is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def publishable_row() -> Column:
    """Whether a registry row may be published: a safe key and every required column."""
    return ~key_unsafe() & ~any_null(REQUIRED_COLUMNS)


def fingerprint() -> Column:
    """Hex MD5 of the twelve metadata columns joined with no separator; NULL if one is NULL."""
    return F.md5(F.concat(*[F.col(c) for c in METADATA_COLUMNS]))


def row_fingerprint(registry: DataFrame) -> DataFrame:
    """Every registry row with its ``fingerprint``."""
    return registry.withColumn("fingerprint", fingerprint())
