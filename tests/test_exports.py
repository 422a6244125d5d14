"""CSV extracts: round trips, the size cap, part files and per-key exports."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from portalpub.plans import publish_jobs
from portalpub.sources import csv_export

ODD_TEXTS = [
    "plain", "comma, inside", 'a "quoted" word', "line\nbreak", "crlf\r\nbreak", "  padded  ", "", None,
    "\\N", "ünïcödé ✓", "x" * 30000, '"', ",", "\r",
]


def _odd_table(spark):
    # Made-up rows for the test: every text that is hard to round-trip through CSV.
    rows = [(i, t, [t] if t is not None else None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "id bigint, text string, items array<string>").withColumn(
        "at", F.lit("2024-01-02 03:04:05.123456").cast("timestamp")
    )


def test_round_trip_of_odd_texts(spark):
    df = _odd_table(spark)
    target = os.path.join(tempfile.mkdtemp(), "odd.csv")
    manifest = csv_export.export_csv(spark, df, target).collect()[0]
    assert manifest["rows"] == len(ODD_TEXTS) and manifest["error"] is None
    assert manifest["bytes"] == os.path.getsize(target)
    back = {r["id"]: r for r in csv_export.read_csv_extract(spark, target, df.schema).collect()}
    for i, text in enumerate(ODD_TEXTS):
        expected = None if text == "\\N" else text
        assert back[i]["text"] == expected, (i, text)
        assert str(back[i]["at"]) == "2024-01-02 03:04:05.123456"
    assert back[7]["items"] is None
    assert back[4]["items"] == '["crlf\\r\\nbreak"]'


def test_sample_table_round_trip(spark, sf001):
    source = spark.read.parquet(os.path.join(sf001, "service_requests.parquet"))
    expected = source.withColumn("photo_urls", F.to_json("photo_urls")).withColumn(
        "description", F.when(F.col("description") != "\\N", F.col("description"))
    )
    back = publish_jobs.export_round_trip(spark, sf001)
    assert back.columns == expected.columns
    assert spark_rows(back)[1] == spark_rows(expected)[1]


def test_cap_keeps_the_earlier_file(spark):
    df = _odd_table(spark)
    target = os.path.join(tempfile.mkdtemp(), "capped.csv")
    csv_export.export_csv(spark, df, target)
    before = open(target, "rb").read()
    row = csv_export.export_csv(spark, df.union(df), target, max_bytes=100).collect()[0]
    assert row["error"] == "too large" and row["rows"] is None and row["bytes"] is None
    assert open(target, "rb").read() == before


def test_empty_table_gives_empty_file(spark):
    df = spark.createDataFrame([], "id bigint, text string")
    target = os.path.join(tempfile.mkdtemp(), "empty.csv")
    row = csv_export.export_csv(spark, df, target).collect()[0]
    assert row["rows"] == 0 and os.path.getsize(target) == 0


def test_parts_cover_the_table(spark, sf001):
    source = spark.read.parquet(os.path.join(sf001, "service_requests.parquet")).repartition(4)
    folder = os.path.join(tempfile.mkdtemp(), "parts")
    manifest = csv_export.export_csv_parts(spark, source, folder).collect()
    assert sum(r["rows"] for r in manifest) == source.count()
    assert all(os.path.getsize(r["path"]) == r["bytes"] for r in manifest)
    joined = os.path.join(tempfile.mkdtemp(), "joined.csv")
    with open(joined, "wb") as out:
        for r in sorted(manifest, key=lambda r: r["path"]):
            out.write(open(r["path"], "rb").read())
    whole = csv_export.read_csv_extract(spark, joined, source.schema)
    assert whole.count() == source.count()


def test_changed_tables_export_once_per_key(spark, odd):
    result = publish_jobs.export_changed_tables(spark, odd).collect()
    keys = [(r["database_name"], r["schema_name"], r["table_name"]) for r in result]
    assert len(keys) == len(set(keys))
    written = [r for r in result if r["error"] is None]
    assert written, "some pending keys resolve"
    for r in written:
        assert r["path"].endswith(f"/{r['database_name']}/{r['schema_name']}/{r['table_name']}.csv")
        assert os.path.exists(r["path"]) and r["rows"] > 0
    assert len({r["path"] for r in written}) == len(written)
    for r in result:
        parts = (r["database_name"], r["schema_name"], r["table_name"])
        unsafe = any(p is None or p == "" or "/" in p or "\\" in p or ".." in p for p in parts)
        if unsafe:
            assert r["error"] == "unsafe name" and r["path"] is None


def test_changed_tables_skips_published_and_removed_keys(spark, sf001):
    result = publish_jobs.export_changed_tables(spark, sf001)
    registry = spark.read.parquet(os.path.join(sf001, "registry.parquet"))
    pending = registry.where((F.col("status") == "PENDING") & F.col("resource_id").isNull()).select(
        "database_name", "schema_name", "table_name"
    ).distinct()
    assert result.count() == pending.count()


@pytest.mark.parametrize("folder", ["sf001"])
def test_export_manifest_counts_rows(spark, folder, request):
    path = request.getfixturevalue(folder)
    row = publish_jobs.export_csv(spark, path).collect()[0]
    assert row["rows"] == spark.read.parquet(os.path.join(path, "service_requests.parquet")).count()
    assert os.path.getsize(row["path"]) == row["bytes"]


def test_header_line_when_asked(spark, tmp_path):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    target = str(tmp_path / "h.csv")
    csv_export.export_csv(spark, df, target, header=True)
    lines = open(target).read().splitlines()
    assert lines[0] == "id,name" and sorted(lines[1:]) == ["1,a", "2,b"]


def test_many_parts_join_into_one_exact_file(spark, sf001, tmp_path):
    source = spark.read.parquet(os.path.join(sf001, "service_requests.parquet")).repartition(5)
    staging = str(tmp_path / "parts")
    target = str(tmp_path / "joined.csv")
    row = csv_export.export_csv(spark, source, target, staging=staging).collect()[0]
    parts = csv_export.list_parts(staging)
    assert len(parts) == 5
    assert row["bytes"] == os.path.getsize(target) == sum(size for _, size in parts)
    joined = b"".join(open(p, "rb").read() for p, _ in parts)
    assert open(target, "rb").read() == joined
    back = csv_export.read_csv_extract(spark, target, source.schema)
    expected = source.withColumn("photo_urls", F.to_json("photo_urls")).withColumn(
        "description", F.when(F.col("description") != "\\N", F.col("description"))
    )
    assert spark_rows(back)[1] == spark_rows(expected)[1]


def test_one_file_never_gets_more_names_than_file_systems_allow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_export, "NAMES_PER_FILE", 5, raising=False)
    (tmp_path / "source.csv").write_text("1,a\n")
    targets = [(str(tmp_path / "source.csv"), str(tmp_path / "out" / f"{i}.csv")) for i in range(40)]
    done = csv_export.copy_files(spark.createDataFrame(targets, "source string, target string"), 3).collect()
    assert {(r["target"], r["bytes"]) for r in done} == {(target, 4) for _, target in targets}
    assert all(Path(target).read_text() == "1,a\n" for _, target in targets)
    assert max(Path(target).stat().st_nlink for _, target in targets) < 20


def test_a_file_with_very_many_names_is_stored_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_export, "NAMES_PER_FILE", 5)
    run = tmp_path / "run"
    run.mkdir()
    (run / "source.csv").write_text("1,a\n")
    targets = [(str(run / "source.csv"), str(run / "out" / f"{i}.csv")) for i in range(40)]
    csv_export.copy_files(spark.createDataFrame(targets, "source string, target string"), 3).collect()
    assert len({Path(target).stat().st_ino for _, target in targets}) == 1
    moved = run.rename(tmp_path / "moved")
    assert [(moved / "out" / f"{i}.csv").read_text() for i in range(40)] == ["1,a\n"] * 40


def test_a_large_extract_is_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_export, "RANGE_BYTES", 5000, raising=False)
    df = _odd_table(spark).crossJoin(spark.range(20).withColumnRenamed("id", "copy"))
    target = str(tmp_path / "large.csv")
    csv_export.export_csv(spark, df, target)
    back = csv_export.read_csv_extract(spark, target, df.schema)
    assert back.schema.simpleString() == csv_export.extract_schema(df.schema).simpleString()
    assert back.select(F.spark_partition_id()).distinct().count() > 5
    expected = df.select("id", F.when(F.col("text") != "\\N", F.col("text")).alias("text"), F.to_json("items").alias("items"), "at", "copy")
    assert sorted(back.collect(), key=str) == sorted(expected.collect(), key=str)
