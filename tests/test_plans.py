"""Physical plan properties: pushdown, pruning, bounded windows and single scans."""

from __future__ import annotations

import contextlib
import io
import re

from portalpub.operators.joins import left_join_present
from portalpub.plans import audit_jobs, catalog_jobs, change_jobs, registry_jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(catalog_jobs.catalog_select(spark, sf001))
    assert plan.count("EqualTo(database_name,CITY_OPEN_DATA)") == 2
    assert "ReadSchema: struct<created_on:timestamp,name:string,database_name:string,schema_name:string>" in plan


def test_registry_scan_is_pruned_for_a_narrow_job(spark, sf001):
    plan = plan_of(registry_jobs.rows_with_status(spark, sf001).select("resource_id"))
    assert "EqualTo(status,PUBLISHED)" in plan
    assert re.search(r"ReadSchema: struct<status:string,resource_id:string>", plan)


def test_ordered_scans_window_over_key_and_chunk(spark, sf001):
    plan = plan_of(change_jobs.late_writes(spark, sf001))
    windows = re.findall(r"\(\d+\) Window\nInput \[\d+\]: \[([^\n]*)\]\nArguments: .*\], \[([^\]]*)\], \[[^\]]*\]\n", plan)
    assert windows, plan
    for inputs, partition in windows:
        if "seq#" in inputs:
            # Windows over single writes are bounded by (key, chunk).
            assert "resource_id" in partition and "_chunk" in partition, partition
        else:
            # Only the per-chunk summaries are windowed by the key alone.
            assert "_chunk_max" in inputs


def test_expiry_report_scans_the_log_once(spark, sf001):
    plan = plan_of(audit_jobs.expired_links(spark, sf001))
    reads = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert sum("packageid" in r for r in reads) == 1


def test_latest_rows_are_aggregated_not_windowed(spark, sf001):
    plan = plan_of(change_jobs.provider_current_state(spark, sf001))
    assert "Window" not in plan
    assert "SortAggregate" in plan or "HashAggregate" in plan or "ObjectHashAggregate" in plan


def test_rows_without_a_key_stay_out_of_the_join(spark):
    rows = spark.range(100).selectExpr("id", "if(id % 4 = 0, cast(id as string), null) k")
    values = spark.createDataFrame([("4", "four"), ("8", "eight")], "k string, v string")
    joined = left_join_present(rows, values, "k")
    assert {(r["id"], r["v"]) for r in joined.collect() if r["v"]} == {(4, "four"), (8, "eight")}
    assert joined.count() == 100
    assert "Union" in plan_of(joined)
