"""Bulk intake of publish requests: validate, normalize, and register them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalpub.functions.names import key_has_path_chars, key_unsafe, package_name
from portalpub.functions.validation import frequency_code, request_errors
from portalpub.schemas import PENDING, REGISTRY_COLUMNS


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Registry-shaped rows: notes, access level and contact name lower-cased,
    the frequency label mapped to its code, PENDING and no ids."""
    return requests.select(
        "request_id",
        F.lit(None).cast("string").alias("package_id"),
        F.lower("notes").alias("notes"),
        F.lower("accesslevel").alias("accesslevel"),
        F.lower("contact_name").alias("contact_name"),
        "contact_email",
        "rights",
        frequency_code("frequency").alias("accrualperiodicity"),
        "tag_string",
        "owner_org",
        "database_name",
        "schema_name",
        "table_name",
        F.lit(PENDING).alias("status"),
        F.lit(None).cast("string").alias("resource_id"),
    )


def request_intake(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Decide every request: ``request_id``, ``accepted``, ordered ``errors``, and the
    request's columns plus ``package_name``.

    Messages: validation failures, then ``Unsafe table key``, then
    ``Already registered: <package name>`` when the name belongs to a registry
    row or to an earlier request (lower id) that passed both checks. So of
    identical double submits only the first can be accepted.

    The claim on each name is one aggregate over registry names and candidate
    requests, joined back on the name; adaptive execution splits a name that
    many requests share.
    """
    checked = requests.select(
        *requests.columns,
        package_name().alias("package_name"),
        request_errors().alias("_invalid"),
        key_has_path_chars().alias("_unsafe"),
    )
    candidate = (F.size("_invalid") == 0) & ~F.col("_unsafe")
    claims = (
        checked.where(candidate & F.col("package_name").isNotNull())
        .select("package_name", F.col("request_id").alias("_claim_id"), F.lit(False).alias("_registered"))
        .unionByName(
            registry.select(
                package_name().alias("package_name"),
                F.lit(None).cast("bigint").alias("_claim_id"),
                F.lit(True).alias("_registered"),
            ).where(F.col("package_name").isNotNull())
        )
        .groupBy("package_name")
        .agg(F.max("_registered").alias("_registered"), F.min("_claim_id").alias("_first_claim"))
    )
    joined = checked.join(claims, on="package_name", how="left")
    taken = F.coalesce(F.col("_registered"), F.lit(False)) | (
        F.col("_first_claim").isNotNull() & (F.col("_first_claim") < F.col("request_id"))
    )
    errors = F.array_compact(
        F.concat(
            F.col("_invalid"),
            F.array(
                F.when(F.col("_unsafe"), F.lit("Unsafe table key")),
                F.when(taken, F.concat(F.lit("Already registered: "), F.col("package_name"))),
            ),
        )
    )
    return joined.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0).drop(
        "_invalid", "_unsafe", "_registered", "_first_claim"
    )


def register_requests(registry: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append accepted requests to the registry as PENDING rows.

    Returns the next registry (existing rows unchanged, then accepted rows)
    and the rejected requests with their messages, for quarantine.
    """
    decided = request_intake(requests, registry)
    accepted = normalize_requests(decided.where("accepted")).select(*REGISTRY_COLUMNS)
    rejects = decided.where(~F.col("accepted"))
    return registry.select(*REGISTRY_COLUMNS).unionByName(accepted), rejects


def propose_relations(tables: DataFrame, views: DataFrame, registry: DataFrame, database: str, metadata: dict[str, str]) -> DataFrame:
    """A PENDING registry row for each table and view of ``database`` whose package name the registry lacks.

    ``metadata`` gives the columns that all rows share. The description is the relation's comment,
    or its name without one. Unsafe keys are left out. Of relations with one package name, the first by
    schema and name stays, and a table goes before a view.
    """
    def listed(listing: DataFrame, is_view: bool) -> DataFrame:
        return listing.where(F.col("database_name") == database).select(
            "database_name", "schema_name", F.col("name").alias("table_name"), F.lit(is_view).alias("is_view"), "comment"
        )

    first = F.min(F.struct("schema_name", "table_name", "is_view", "comment"))
    chosen = (
        listed(tables, False).unionByName(listed(views, True)).where(~key_unsafe())
        .groupBy(package_name().alias("_name")).agg(first.alias("_r"))
        .join(registry.select(package_name().alias("_name")), "_name", "left_anti")
    )
    comment = F.when(F.col("_r.comment") != "", F.col("_r.comment"))
    values = {
        **{column: F.lit(value) for column, value in metadata.items()},
        "notes": F.lower(F.coalesce(comment, F.col("_r.table_name"))),
        "database_name": F.lit(database),
        "schema_name": F.col("_r.schema_name"),
        "table_name": F.col("_r.table_name"),
        "status": F.lit(PENDING),
    }
    return chosen.select(*[values.get(c, F.lit(None).cast("string")).alias(c) for c in REGISTRY_COLUMNS])
