"""What happens when the portal or its replies are at fault. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from dataclasses import dataclass, replace

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from portalpub.functions.json_fields import response_ids
from portalpub.operators.portal import PACKAGE_CREATE, RESOURCE_CREATE, DryRunPortal, HttpPortal, call_portal
from portalpub.operators.spoke import publish_spoke
from portalpub.plans import publish_jobs
from portalpub.schemas import LEDGER_COLUMNS, PROVIDER_COLUMNS
from portalpub.sources.csv_export import export_csv_parts
from portalpub.settings import SAMPLE_SETTINGS
from portalpub.sources.files import open_filesystem, qualified

NOW = dt.datetime(2024, 2, 1)


@dataclass(frozen=True)
class BrokenPortal(DryRunPortal):
    """Drops the connection for one package and notes every call in a file."""

    notes: str = ""

    def __call__(self, action, body, attempt=1):
        with open(self.notes, "a") as out:
            out.write(f"{body['name']}\n")
        if body["name"] == "b":
            raise ConnectionResetError("closed by the portal")
        return super().__call__(action, body, attempt)


@dataclass(frozen=True)
class RefusingPortal(DryRunPortal):
    def __call__(self, action, body, attempt=1):
        return 503, "down"


def test_only_a_whole_json_reply_has_an_id(spark):
    good = '{"result": {"id": "x"}}'
    bodies = [good, f" {good}\n", f"{good} junk", f"{good}]", f"{good}, 1", f'{good},"end"', '{"result": {"id": 7}}', "", None]
    rows = spark.createDataFrame([(i, "package_create", b) for i, b in enumerate(bodies)], "reply_id int, action string, body string")
    assert [r["id"] for r in response_ids(rows).orderBy("reply_id").collect()] == ["x", "x"] + [None] * 7


def test_a_failing_call_leaves_the_others_and_a_rerun_sends_nothing(spark):
    folder = tempfile.mkdtemp(prefix="calls-")
    portal = BrokenPortal(notes=os.path.join(folder, "notes"))
    calls = spark.createDataFrame([(n, json.dumps({"name": n})) for n in "abc"], "name string, body string")
    for _ in range(2):
        done = {r["name"]: r for r in call_portal(spark, calls, PACKAGE_CREATE, portal, f"{folder}/replies").collect()}
        assert done["a"]["id"] and done["c"]["id"]
        assert done["b"]["id"] is None and done["b"]["error"] == "no reply" and "closed" in done["b"]["reply"]
    with open(portal.notes) as notes:
        assert sorted(notes.read().split()) == ["a", "b", "c"]


def test_a_repeated_resource_creation_finds_the_resource(monkeypatch):
    package = {"success": True, "result": {"resources": [{"id": "r1", "name": "other"}, {"id": "r2", "name": "t"}]}}
    sent = []

    def post(self, action, body):
        sent.append(action)
        return 200, json.dumps(package)

    monkeypatch.setattr(HttpPortal, "_post", post)
    status, text = HttpPortal("https://portal.example", lambda: "key")(RESOURCE_CREATE, {"package_id": "p", "name": "t"}, 2)
    assert status == 200 and json.loads(text)["result"]["id"] == "r2" and sent == ["package_show"]


def test_only_published_provider_tables_are_logged(spark):
    ledger = spark.createDataFrame([], ", ".join(f"{c} {'timestamp' if c == 'last_updated_date' else 'string'}" for c in LEDGER_COLUMNS))
    state = spark.createDataFrame([tuple(f"{c}{i}" for c in PROVIDER_COLUMNS) for i in (1, 2)], ", ".join(f"{c} string" for c in PROVIDER_COLUMNS))
    refused = publish_spoke(spark, ledger, state, RefusingPortal(), tempfile.mkdtemp(prefix="s1-"), NOW)
    assert refused.published.count() == 0 and refused.errors.count() == 2
    done = publish_spoke(spark, refused.ledger, state, DryRunPortal(), tempfile.mkdtemp(prefix="s2-"), NOW)
    assert done.published.count() == 2 and done.errors.count() == 0
    assert publish_spoke(spark, done.ledger, state, DryRunPortal(), tempfile.mkdtemp(prefix="s3-"), NOW).published.count() == 0


def test_part_counts_in_a_folder_with_a_space(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="parts-"), "with space")
    manifest = export_csv_parts(spark, spark.range(150).repartition(3), folder).collect()
    assert sum(r["rows"] for r in manifest) == 150


@pytest.mark.parametrize("path", ["/tmp/x", "file:/tmp/x", "file:///tmp/x"])
def test_local_paths(path):
    assert open_filesystem(path)[1] == "/tmp/x"


def test_object_store_and_unnamed_paths(spark):
    filesystem, inner = open_filesystem("s3a://bucket/key?region=us-east-1")
    assert filesystem.type_name == "s3" and inner == "bucket/key"
    assert qualified(spark, "/tmp/x") == "file:/tmp/x"


@dataclass(frozen=True)
class NotingPortal(DryRunPortal):
    """Notes the action of every call in a file."""

    notes: str = ""

    def __call__(self, action, body, attempt=1):
        with open(self.notes, "a") as out:
            out.write(f"{action}\n")
        return super().__call__(action, body, attempt)


def test_a_stopped_publication_resumes_without_repeating_calls(spark, monkeypatch):
    tables, run = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tempfile.mkdtemp(prefix="run-")
    settings = replace(SAMPLE_SETTINGS, transport=NotingPortal(notes=os.path.join(run, "notes")))

    def stop(*_args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(publish_jobs.publishing, "create_resources", stop)
        with pytest.raises(KeyboardInterrupt):
            publish_jobs.publish_datasets(spark, tables, settings, run)
    with open(settings.transport.notes) as notes:
        packages = notes.read().split()
    assert packages and set(packages) == {PACKAGE_CREATE}
    resumed = publish_jobs.publish_datasets(spark, tables, settings, run)
    with open(settings.transport.notes) as notes:
        assert notes.read().split().count(PACKAGE_CREATE) == len(packages)
    assert spark_rows(resumed)[1] == spark_rows(publish_jobs.publish_datasets(spark, tables))[1]


@dataclass(frozen=True)
class StoppingPortal(DryRunPortal):
    """Notes every call with its attempt; the worker process ends at the call ``last`` while the file ``armed`` exists."""

    folder: str = ""
    last: str = "c"
    hard: bool = False

    def __call__(self, action, body, attempt=1):
        if body["name"] == self.last and os.path.exists(f"{self.folder}/armed"):
            if self.hard:
                os._exit(1)
            raise KeyboardInterrupt
        with open(f"{self.folder}/calls", "a") as out:
            out.write(f"{body['name']}{attempt}\n")
        return super().__call__(action, body, attempt)


@pytest.mark.parametrize("hard", [False, True])
def test_a_step_stopped_at_its_third_call_goes_on_there(spark, hard):
    folder = tempfile.mkdtemp(prefix="stopped-")
    open(f"{folder}/armed", "w").close()
    portal = StoppingPortal(folder=folder, hard=hard)
    calls = spark.createDataFrame([(n, i, json.dumps({"name": n})) for i, n in enumerate("abcdefghij")], "name string, place int, body string")
    calls = calls.withColumn("one", F.lit(1))

    def send():
        return call_portal(spark, calls, PACKAGE_CREATE, portal, f"{folder}/replies", partitions=1, ordered_by=("one", "place"))

    with pytest.raises(Exception):
        send()
    with open(f"{folder}/calls") as sent:
        assert sent.read().split() == ["a1", "b1"]
    os.rename(f"{folder}/armed", f"{folder}/disarmed")
    done = send().collect()
    assert {r["name"]: r["id"] for r in done} == {n: portal.id_for(PACKAGE_CREATE, {"name": n}) for n in "abcdefghij"} and len(done) == 10
    with open(f"{folder}/calls") as sent:
        again = sent.read().split()[2:]
    # Replies that were noted are not asked for again; a process that dies at once may lose the last second's, which then count as repeats.
    assert again == [f"{n}2" for n in ("abcdefghij" if hard else "cdefghij")]
