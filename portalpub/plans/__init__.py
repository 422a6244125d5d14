"""End-to-end jobs over a folder of tables, each returning a DataFrame.

Every job takes ``(spark, tables_dir)`` and reads the tables it needs from
``<tables_dir>/<name>.parquet``; run settings (clock, signer, portal
transport) default to the rehearsal settings in :mod:`portalpub.settings`.
"""
