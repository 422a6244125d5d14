"""Signed, expiring download links for CSV extracts.

A link is ``<base_url><path>?expires=<epoch>&sig=<hex>`` where ``path`` is
``<database>/<schema>/<table>.csv`` with each segment percent-encoded and the
signature is HMAC-SHA256 (RFC 2104) of ``<path>:<epoch>``.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portalpub.schemas import LINK_TTL_SECONDS

_BLOCK = 64  # SHA-256 block size in bytes

Signer = Callable[[Column], Column]


def percent_encode(c: Column) -> Column:
    """RFC 3986 percent-encoding of one path segment; unreserved characters are kept.

    ``url_encode`` follows HTML form rules (space as ``+``, ``*`` kept, ``~``
    escaped), so those three are put right afterwards; a literal ``+`` was
    already escaped as ``%2B``.
    """
    encoded = F.url_encode(c)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def extract_path(database: str = "database_name", schema: str = "schema_name", table: str = "table_name") -> Column:
    """``<database>/<schema>/<table>.csv`` with each segment encoded; NULL if a part is NULL."""
    return F.concat(
        percent_encode(F.col(database)), F.lit("/"),
        percent_encode(F.col(schema)), F.lit("/"),
        percent_encode(F.concat(F.col(table), F.lit(".csv"))),
    )


def sql_hmac_signer(key: str) -> Signer:
    """HMAC-SHA256 built from ``sha2`` so it stays in generated code.

    The padded key is a literal of the plan, so use this only with keys that
    may be seen (tests, rehearsals); use :func:`pandas_hmac_signer` otherwise.
    """
    raw = key.encode("utf-8")
    if len(raw) > _BLOCK:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(_BLOCK, b"\0")
    ipad = bytearray(b ^ 0x36 for b in raw)
    opad = bytearray(b ^ 0x5C for b in raw)

    def sign(message: Column) -> Column:
        inner = F.unhex(F.sha2(F.concat(F.lit(ipad), message.cast("binary")), 256))
        return F.sha2(F.concat(F.lit(opad), inner), 256)

    return sign


def pandas_hmac_signer(load_key: Callable[[], str]) -> Signer:
    """HMAC-SHA256 computed on executors with a key loaded there, never shown in a plan."""

    @F.pandas_udf(T.StringType())
    def _sign(messages: pd.Series) -> pd.Series:
        key = load_key().encode("utf-8")
        return messages.map(
            lambda m: None if m is None else hmac.new(key, m.encode("utf-8"), hashlib.sha256).hexdigest()
        )

    return _sign


def expiry_epoch(now: datetime, ttl: int = LINK_TTL_SECONDS) -> int:
    """Epoch second at which a link signed at ``now`` expires."""
    return int(now.timestamp()) + ttl


def signed_link(base_url: str, signer: Signer, now: datetime, ttl: int = LINK_TTL_SECONDS) -> Column:
    """The signed link of each row's table key, expiring ``ttl`` seconds after ``now``."""
    epoch = str(expiry_epoch(now, ttl))
    path = extract_path()
    signature = signer(F.concat(path, F.lit(":" + epoch)))
    return F.concat(F.lit(base_url), path, F.lit("?expires=" + epoch + "&sig="), signature)


def sign_links(df: DataFrame, base_url: str, signer: Signer, now: datetime, ttl: int = LINK_TTL_SECONDS) -> DataFrame:
    """Add ``url`` and ``expires_at`` to every row."""
    expires = F.timestamp_seconds(F.lit(expiry_epoch(now, ttl)))
    return df.withColumn("url", signed_link(base_url, signer, now, ttl)).withColumn("expires_at", expires)
