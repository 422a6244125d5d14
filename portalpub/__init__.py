"""Publish warehouse tables to an open-data portal with Spark.

The package keeps a registry of tables to publish, validates publish
requests in bulk, exports tables as CSV extracts, derives change rows from
snapshots and version logs, calls the portal from executors, renews expiring
download links and records every outcome in an append-only audit log.

Subpackages:

* ``sources``   - reading the registry and listings, CSV extracts.
* ``functions`` - column expressions (names, links, JSON bodies, validation).
* ``operators`` - DataFrame-to-DataFrame steps (changes, registry updates,
  intake, portal calls, provider ledger, audit reports).
* ``plans``     - end-to-end batch jobs over a folder of tables.
* ``streaming`` - Structured Streaming consumers of version logs.
"""

import sys

from pyspark import cloudpickle

# Functions and classes of this package that run in Python workers (portal
# transports, per-partition callers, signers) are pickled by value, so the
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
