"""Reading the publishing tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from portalpub.schemas import REGISTRY_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name))


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``path`` with ``schema``, nothing inferred.

    Spark fills a missing column with NULLs when a schema is given, so the
    stored schema (from file footers only) is checked first and a missing
    column or another type fails the read.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def registry_scan(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the registry with its fourteen declared string columns."""
    return read_declared(spark, path, REGISTRY_SCHEMA)
