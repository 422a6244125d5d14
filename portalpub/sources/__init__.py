"""Sources and sinks: declared-schema table reads, catalog listings and CSV extracts."""
