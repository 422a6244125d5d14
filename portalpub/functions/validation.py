"""Checks of publish requests: required fields, email shape, known choices."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalpub.schemas import ACCESS_LEVELS, EMAIL_PREFIX_PATTERN, FREQUENCY_CODES

# Required form fields and the message shown when one is empty, in display order.
REQUIRED_FIELD_MESSAGES = [
    ("notes", "Description field is empty"),
    ("accesslevel", "Access Level is empty"),
    ("contact_name", "Name is empty"),
    ("contact_email", "Email is empty"),
    ("rights", "Rights is empty"),
    ("frequency", "Frequency is empty"),
    ("tag_string", "Tags is empty"),
    ("owner_org", "Owner Org is empty"),
    ("database_name", "Database is empty"),
    ("schema_name", "Schema is empty"),
    ("table_name", "Table is empty"),
]


def is_empty(c: Column) -> Column:
    """NULL or the empty string; blanks such as ``' '`` are not empty."""
    return c.isNull() | (c == "")


def email_ok(col: str = "contact_email") -> Column:
    """True when the text starts with a valid address; anything may follow it."""
    c = F.col(col)
    return F.coalesce(c.rlike("^" + EMAIL_PREFIX_PATTERN), F.lit(False))


def validate_email(df: DataFrame, col: str = "contact_email") -> DataFrame:
    """Add ``email_ok``."""
    return df.withColumn("email_ok", email_ok(col))


def frequency_code(col: str = "frequency", codes: dict[str, str] = FREQUENCY_CODES) -> Column:
    """Recurrence code of a frequency label: exact, case-sensitive, NULL if unknown."""
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in codes.items()))
    c = F.col(col)
    return F.when(c.isNotNull(), F.try_element_at(mapping, c))


def map_frequency(df: DataFrame, col: str = "frequency") -> DataFrame:
    """Add ``accrualperiodicity``, the code of each frequency label."""
    return df.withColumn("accrualperiodicity", frequency_code(col))


def request_errors(access_levels: list[str] = ACCESS_LEVELS, codes: dict[str, str] = FREQUENCY_CODES) -> Column:
    """Ordered list of validation messages of a request row; empty when it is valid."""
    checks = []
    for col, message in REQUIRED_FIELD_MESSAGES:
        c = F.col(col)
        if col == "contact_email":
            checks.append(
                F.when(is_empty(c), F.lit(message)).when(
                    ~email_ok(col), F.concat(F.lit("Not a valid email: "), c)
                )
            )
        else:
            checks.append(F.when(is_empty(c), F.lit(message)))
    level = F.col("accesslevel")
    checks.append(
        F.when(~is_empty(level) & ~level.isin(*access_levels), F.concat(F.lit("Unknown access level: "), level))
    )
    freq = F.col("frequency")
    checks.append(
        F.when(~is_empty(freq) & ~freq.isin(*codes.keys()), F.concat(F.lit("Unknown frequency: "), freq))
    )
    return F.array_compact(F.array(*checks))


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id`` and the ordered ``errors`` of every request."""
    return requests.select("request_id", request_errors().alias("errors"))
