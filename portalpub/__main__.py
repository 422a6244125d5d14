"""Run one job over a folder of tables and write its result as Parquet.

    python -m portalpub portalpub.plans.publish_jobs:refresh_links /data/tables /data/out/refresh

The job is named by its import path and must take ``(spark, tables_dir)``.
On a cluster, submit the same module with ``spark-submit``; the session comes
from the submit configuration and ``spark.checkpoint.dir`` must name shared
storage.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(spec: str):
    module_name, _, name = spec.partition(":")
    if not name:
        raise SystemExit(f"job must look like package.module:function, got {spec!r}")
    return getattr(importlib.import_module(module_name), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="portalpub", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="package.module:function taking (spark, tables_dir)")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the job's result to (Parquet)")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"portalpub {args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = resolve(args.job)(spark, args.tables_dir)
    result.write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
