"""Publishing from the registry's version log, in one batch and in many."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import pytest

from conftest import assert_same_rows
from portalpub.operators.portal import DryRunPortal
from portalpub.settings import SAMPLE_SETTINGS
from portalpub.sources.table_extracts import table_contents
from portalpub.streaming.datasets import PUBLISH_DATASETS_STREAM_SQL, DatasetPublisher, publish_datasets_stream


@dataclass(frozen=True)
class NotingPortal(DryRunPortal):
    """Notes each call in a file and refuses each target whose note is new and ends in ``a``."""

    notes: str = ""

    def __call__(self, action, body, attempt=1):
        note = f"{action} {self.id_for(action, body)}"
        with open(self.notes, "a+") as seen:
            seen.seek(0)
            known = note in seen.read().splitlines()
            seen.write(f"{note}\n")
        return (503, "down") if note.endswith("a") and not known else super().__call__(action, body, attempt)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_matches_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(publish_datasets_stream(spark, path), PUBLISH_DATASETS_STREAM_SQL, path)


def test_batches_retries_and_late_writes_give_the_same_registry(spark, odd, tmp_path):
    log = spark.read.parquet(f"{odd}/registry_versions.parquet")
    source = str(tmp_path / "log")
    contents = table_contents(spark.read.parquet(f"{odd}/source_rows.parquet"))
    settings = replace(SAMPLE_SETTINGS, transport=NotingPortal(notes=str(tmp_path / "notes")), call_partitions=1)
    # The later half arrives first; the last files only repeat rows, and what failed is tried again.
    middle = log.approxQuantile("seq", [0.5], 0)[0]
    parts = [log.where(f"seq > {middle}"), log.where(f"seq <= {middle}")]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
        # A new publisher on the same folder goes on where the last one stopped.
        publisher = DatasetPublisher(spark, source, contents, f"file:{tmp_path}/run", settings)
        publisher.run_available()
    last = log.selectExpr("max(seq)").first()[0]
    extra = log.where(f"seq = {last}").limit(1)
    for step in (1, 2, 3):
        extra.withColumn("seq", extra["seq"] + step).coalesce(1).write.mode("append").parquet(source)
        result = publisher.run_available()
    assert_same_rows(result, PUBLISH_DATASETS_STREAM_SQL, odd)
    calls = Counter((tmp_path / "notes").read_text().splitlines())
    assert all(count == (2 if note.endswith("a") else 1) for note, count in calls.items())
