"""JSON request bodies, ids read from portal replies, error records, JSON lists."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalpub.functions.names import package_name
from portalpub.schemas import ERROR

_KEEP_NULLS = {"ignoreNullFields": "false"}


def to_json_keep_nulls(*fields: Column) -> Column:
    """A JSON object of the given aliased columns; a NULL value is written as ``null``."""
    return F.to_json(F.struct(*fields), _KEEP_NULLS)


def _package_fields() -> list[Column]:
    return [
        package_name().alias("name"),
        F.col("notes").alias("notes"),
        F.col("accesslevel").alias("accessLevel"),
        F.col("contact_name").alias("contact_name"),
        F.col("contact_email").alias("contact_email"),
        F.col("rights").alias("rights"),
        F.col("accrualperiodicity").alias("accrualPeriodicity"),
        F.col("tag_string").alias("tag_string"),
        F.col("owner_org").alias("owner_org"),
    ]


def package_body() -> Column:
    """Body of a package-creation call for a registry-shaped row. Tags stay one string."""
    return to_json_keep_nulls(*_package_fields())


def package_edit_body() -> Column:
    """Body of a call that gives an existing package the metadata of its registry-shaped row."""
    return to_json_keep_nulls(F.col("package_id").alias("id"), *_package_fields())


def resource_body(package_id: Column, name: Column, description: Column, url: Column) -> Column:
    """Body of a resource-creation call; the format is always CSV."""
    return to_json_keep_nulls(
        package_id.alias("package_id"),
        name.alias("name"),
        description.alias("description"),
        F.lit("CSV").alias("format"),
        url.alias("url"),
    )


def update_body(resource_id: Column, url: Column) -> Column:
    """Body of a resource-update call that points a resource at a new link."""
    return to_json_keep_nulls(resource_id.alias("id"), F.lit("CSV").alias("format"), url.alias("url"))


def request_bodies(registry: DataFrame) -> DataFrame:
    """Package-creation body of every registry row that has no package yet."""
    return registry.where(F.col("package_id").isNull()).select(
        "database_name", "schema_name", "table_name", package_body().alias("body")
    )


def reply_id(body: str | Column = "body") -> Column:
    """The string at ``result.id`` of a reply body; NULL when the body is not one JSON
    value, is truncated, lacks ``result`` or holds a non-string id.

    The parser accepts text after a complete value, so the body is read as the first of
    two elements of a list, where nothing may stand between them.
    """
    text = F.col(body) if isinstance(body, str) else body
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    alone = F.try_variant_get(pair, "$[1]", "string").eqNullSafe("end") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    value = F.try_variant_get(pair, "$[0].result.id", "variant")
    return F.when(alone & (F.schema_of_variant(value) == "STRING"), F.try_variant_get(value, "$", "string"))


def response_ids(replies: DataFrame) -> DataFrame:
    """``reply_id``, ``action`` and the id read from each reply body."""
    return replies.select("reply_id", "action", reply_id("body").alias("id"))


def error_record(code: Column, message: Column, state: Column | None = None) -> Column:
    """JSON error record with the keys the audit log uses for failures."""
    return to_json_keep_nulls(
        F.lit("Other error").alias("Error type"),
        code.alias("SQLCODE"),
        message.alias("SQLERRM"),
        (state if state is not None else F.lit(None).cast("string")).alias("SQLSTATE"),
    )


def error_records(replies: DataFrame, now: datetime) -> DataFrame:
    """One audit ERROR row per reply that carries no id."""
    return replies.where(reply_id("body").isNull()).select(
        "reply_id",
        F.lit(now).cast("timestamp").alias("dt"),
        F.lit(ERROR).alias("packageid"),
        error_record(F.col("http_status"), F.col("body")).alias("table_name"),
    )


def flatten_json_array(df: DataFrame, col: str, id_col: str, value_name: str = "label") -> DataFrame:
    """One row per element of a JSON array of strings, with its 0-based position."""
    items = F.from_json(F.col(col), "array<string>")
    return df.select(F.col(id_col), F.posexplode(items).alias("pos", value_name))
