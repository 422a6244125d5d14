"""Column lists, declared schemas and fixed vocabularies of the publishing data."""

from __future__ import annotations

from pyspark.sql import types as T

# A table key names one relation in the warehouse.
KEY = ["database_name", "schema_name", "table_name"]

# The registry (control table), in declared order.
REGISTRY_COLUMNS = [
    "package_id", "notes", "accesslevel", "contact_name", "contact_email", "rights",
    "accrualperiodicity", "tag_string", "owner_org", "database_name", "schema_name",
    "table_name", "status", "resource_id",
]

# Registry columns declared NOT NULL, in declared order; also the columns that
# the delete screen fingerprints for rows without a package id.
REQUIRED_COLUMNS = [
    "notes", "accesslevel", "contact_name", "contact_email", "rights", "accrualperiodicity",
    "tag_string", "owner_org", "database_name", "schema_name", "table_name", "status",
]
METADATA_COLUMNS = REQUIRED_COLUMNS

# Registry columns that describe a package at the portal and can be edited there.
EDITABLE_COLUMNS = REQUIRED_COLUMNS[:8]

REGISTRY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REGISTRY_COLUMNS])

# Columns of the tables whose rows are kept together in one table of contents.
CONTENT_COLUMNS = ["row_id", "recorded_at", "description", "amount"]

# The provider's registry: a table key, metadata and the provider's own link.
PROVIDER_COLUMNS = [
    "database_name", "schema_name", "table_name", "notes", "accesslevel", "contact_name",
    "contact_email", "rights", "accrualperiodicity", "tag_string", "owner_org", "presigned_url",
]
PROVIDER_VALUE_COLUMNS = [c for c in PROVIDER_COLUMNS if c not in KEY]

# The publisher's ledger of provider tables.
LEDGER_COLUMNS = [
    "package_id", "database_name", "schema_name", "table_name", "status", "resource_id",
    "last_updated_date",
]
LEDGER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LEDGER_COLUMNS[:-1]]
    + [T.StructField("last_updated_date", T.TimestampType(), True)]
)

# Provider resources that already carry a portal resource id and a link.
RESOURCE_COLUMNS = ["resource_id", "presigned_url", "table_name"]

AUDIT_COLUMNS = ["dt", "packageid", "table_name"]
AUDIT_SCHEMA = T.StructType([
    T.StructField("dt", T.TimestampType(), True),
    T.StructField("packageid", T.StringType(), True),
    T.StructField("table_name", T.StringType(), True),
])

# Request form fields, in form order, plus the request id we add.
REQUEST_COLUMNS = [
    "request_id", "notes", "accesslevel", "contact_name", "contact_email", "rights", "frequency",
    "tag_string", "owner_org", "database_name", "schema_name", "table_name",
]

# Change rows carry the row image plus these two columns.
ACTION = "_action"
IS_UPDATE = "_is_update"

# Registry and ledger statuses.
PENDING = "PENDING"
PUBLISHED = "PUBLISHED"
PACKAGE_CREATED = "PACKAGE CREATED"

# Access levels offered by the publish form.
ACCESS_LEVELS = ["Public", "Restricted", "Non-public"]

# Frequency labels of the publish form and the recurrence codes stored for them.
FREQUENCY_CODES = {
    "Irregular": "irregular",
    "Continuously updated": "R/PT1S",
    "Hourly": "R/P1H",
    "Daily": "R/P1D",
    "Twice a week": "R/P0.5W",
    "Semiweekly": "R/P3.5D",
    "Biweekly": "R/P1W",
    "Semimonthly": "R/P2W",
    "Monthly": "R/P1M",
    "Every Two Months": "R/P2M",
    "Quarterly": "R/P3M",
    "Semiannual": "R/P6M",
    "Biennial": "R/P2Y",
    "Decennial": "R/P10Y",
}

# How long data may stay unchanged under each recurrence code that has a period: calendar
# months, or seconds.
PERIOD_MONTHS = {"R/P1M": 1, "R/P2M": 2, "R/P3M": 3, "R/P6M": 6, "R/P2Y": 24, "R/P10Y": 120}
PERIOD_SECONDS = {
    "R/PT1S": 1,
    "R/P1H": 3600,
    "R/P1D": 86400,
    "R/P0.5W": 302400,
    "R/P3.5D": 302400,
    "R/P1W": 604800,
    "R/P2W": 1209600,
}

# Pattern a contact email must start with; text after the match is allowed.
EMAIL_PREFIX_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# Audit log markers.
REFRESH_PREFIX = "REFRESH: "
COMPLETE = "COMPLETE"
ERROR = "ERROR"
SCHEDULED_REFRESH = "SCHEDULED REFRESH"
SCHEDULED_SPOKE_REFRESH = "SCHEDULED SPOKE REFRESH"
SCHEDULED_RESOURCE_REFRESH = "SCHEDULED SPOKE RESOURCE REFRESH"

# Lifetime of a signed download link, in seconds (seven days).
LINK_TTL_SECONDS = 604800

# Largest single extract file, in bytes (5 GiB).
MAX_EXTRACT_BYTES = 5368709120
