"""Web archives (WARC 1.1) in which repeated payloads are revisit records.

An archive is a folder of gzip files, each a series of records. Spark writes
and reads them as text whose separator is the boundary between two records:
every record id of an archive starts with a token made for that archive, so
no payload can hold the boundary, and a file is read as a stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.llm.joins import broadcast_if_small
from portalpub.session import work_root

END = "\r\n\r\n"
VERSION = "WARC/1.1\r\nWARC-Record-ID: <urn:capture:"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
# Memory that one repeated digest takes in a broadcast table.
DIGEST_BYTES = 128


def resolve_revisits(headers: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Decide which captures keep their payload.

    ``headers`` has ``page_id``, ``payload_digest`` and ``payload_bytes``. Of captures with
    equal payloads of at least ``least_bytes`` the one with the largest ``page_id`` is the
    ``response``, the others are ``revisit`` records with ``refers_to`` naming it. Repeats of
    the response's own row stay responses; a NULL ``page_id`` is less than any other.
    Digests are reduced before they are shuffled. If the repeated ones are few enough to be
    broadcast, the rows of ``headers`` stay where they are, with any payloads they carry.
    """
    work_root(headers.sparkSession)
    repeated = (
        headers.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("captures"))
        .where("captures > 1")
        .checkpoint()
    )
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return headers.join(broadcast_if_small(repeated, DIGEST_BYTES), "payload_digest", "left").select(
        *headers.columns,
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("original")).alias("refers_to"),
    )


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for NULL; line breaks in a value can't start another header."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", "%0A")), F.lit(""))


def write_archive(pages: DataFrame, path: str) -> str:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as a deduplicated archive at ``path``.

    Every row gives one record with fresh headers. A NULL ``html`` is an empty payload, a NULL
    ``url`` leaves its header out. Returns the archive's token, which reading needs.
    """
    token = uuid.uuid4().hex
    payload = F.coalesce(F.col("html"), F.lit(""))
    captures = pages.select(
        "page_id", "url", payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("payload_digest"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"),
    )
    records = resolve_revisits(captures)
    kept = F.when(F.col("record_type") == "response", F.col("payload")).otherwise("")
    http = F.concat(F.lit(HTTP_HEADER), _header("Content-Length", F.col("payload_bytes")), F.lit(END))
    record = F.concat(
        F.lit(f"{VERSION}{token}:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Refers-To", F.concat(F.lit(f"<urn:capture:{token}:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _header("WARC-Profile", F.when(
            F.col("record_type") == "revisit", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(http) + F.octet_length(kept)),
        F.lit(END), http, kept,
    )
    records.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)
    return token


def read_archive(spark: SparkSession, path: str, token: str) -> DataFrame:
    """The records of an archive: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` (from the header) and ``payload`` (binary, NULL for revisits)."""
    boundary = f"{VERSION}{token}:"
    text = spark.read.option("lineSep", END + boundary).text(path)
    record = F.when(F.startswith("value", F.lit(boundary)), F.substring("value", len(boundary) + 1, 2**31 - 1)).otherwise(F.col("value"))
    parts = text.select(record.alias("record")).select("record", F.substring_index("record", END, 1).alias("head"))

    def field(name: str) -> Column:
        value = F.regexp_extract("head", rf"\r\n{name}: ([^\r\n]*)", 1)
        return F.when(value != "", value)

    block = F.expr("substring(cast(record as binary), octet_length(head) + 5, length)")
    body = parts.select(
        F.substring_index("head", ">", 1).alias("id"), field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        F.regexp_extract("head", r"\r\nWARC-Refers-To: <[^>]*:([^:>]*)>", 1).alias("refers_to"),
        F.substring(field("WARC-Payload-Digest"), 6, 40).alias("payload_digest"),
        field("Content-Length").cast("int").alias("length"), "record", "head",
    ).withColumn("block", block)
    http_bytes = F.octet_length(F.substring_index(F.col("block").cast("string"), END, 1)) + len(END)
    return body.select(
        F.expr("try_cast(id as bigint)").alias("page_id"), "url", "record_type",
        F.expr("try_cast(refers_to as bigint)").alias("refers_to"), "payload_digest",
        F.when(F.col("record_type") == "response", F.substring(F.col("block"), http_bytes + 1, F.col("length"))).alias("payload"),
    )


def describe_captures(records: DataFrame) -> DataFrame:
    """Every capture of an archive with its full payload's size and digest.

    A response is measured as read; a revisit is joined to the response it refers to.
    """
    measured = records.select(
        "page_id", "record_type", "refers_to",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
    )
    own = measured.where("record_type = 'response'")
    originals = own.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").where("refers_to is not null")
    revisited = measured.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return own.select(columns).unionByName(revisited.join(originals.dropDuplicates(["refers_to"]), "refers_to", "left").select(columns))
