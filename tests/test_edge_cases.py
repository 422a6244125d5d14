"""Edge cases of validation, naming, changes, ledger updates and portal replies on small made-up rows."""

from __future__ import annotations

import hashlib
import hmac
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import spark_rows
from portalpub.functions import links, names, validation
from portalpub.functions.json_fields import reply_id
from portalpub.operators import changes, intake, registry, spoke
from portalpub.operators.audit import completion_row
from portalpub.operators.portal import DryRunPortal
from portalpub.schemas import KEY, REGISTRY_COLUMNS, REQUEST_COLUMNS

REQUEST_SCHEMA = ", ".join(f"{c} {'bigint' if c == 'request_id' else 'string'}" for c in REQUEST_COLUMNS)
REGISTRY_SCHEMA = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)


def request(i, **over):
    """A made-up publish request for the tests (names and addresses are invented)."""
    base = dict(
        request_id=i, notes="Notes", accesslevel="Public", contact_name="Ann", contact_email="ann@example.org",
        rights="Public Use", frequency="Monthly", tag_string="a,b", owner_org="org", database_name="DB",
        schema_name="S", table_name=f"T{i}",
    )
    base.update(over)
    return tuple(base[c] for c in REQUEST_COLUMNS)


def reg_row(**over):
    """A made-up registry row for the tests."""
    base = dict(
        package_id=None, notes="n", accesslevel="public", contact_name="c", contact_email="c@x.org", rights="r",
        accrualperiodicity="R/P1M", tag_string="t", owner_org="o", database_name="D", schema_name="S",
        table_name="T", status="PENDING", resource_id=None,
    )
    base.update(over)
    return tuple(base[c] for c in REGISTRY_COLUMNS)


def errors_of(spark, rows):
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    return {r["request_id"]: r["errors"] for r in validation.validate_requests(df).collect()}


def test_required_field_blank_passes(spark):
    got = errors_of(spark, [request(1, notes=None), request(2, notes=""), request(3, notes=" ")])
    assert got[1] == ["Description field is empty"]
    assert got[2] == ["Description field is empty"]
    assert got[3] == []


def test_email_prefix_rule(spark):
    emails = ["a@b.co", "a@b.co junk", " a@b.co", "a@b.c", "é@b.co", None, ""]
    df = spark.createDataFrame([(i, e) for i, e in enumerate(emails)], "request_id bigint, contact_email string")
    got = [r["email_ok"] for r in validation.validate_email(df).orderBy("request_id").collect()]
    assert got == [True, True, False, False, False, False, False]


def test_frequency_labels_are_exact(spark):
    df = spark.createDataFrame([("Hourly",), ("daily",), ("Weekly",), (" Daily",), (None,)], "frequency string")
    got = [r["accrualperiodicity"] for r in validation.map_frequency(df).collect()]
    assert got == ["R/P1H", None, None, None, None]


def test_messages_keep_their_order(spark):
    got = errors_of(spark, [request(1, notes="", contact_email="bad", accesslevel="public", frequency="Weekly",
                                    table_name="")])
    assert got[1] == [
        "Description field is empty", "Not a valid email: bad", "Table is empty",
        "Unknown access level: public", "Unknown frequency: Weekly",
    ]


def test_derived_names(spark):
    df = spark.createDataFrame([("Db", "Sch", "Tbl"), ("Db", None, "Tbl")], "database_name string, schema_name string, table_name string")
    rows = names.derive_names(df).collect()
    assert tuple(rows[0])[3:] == ("Db.Sch.Tbl", "db_sch_tbl", "tbl", "Tbl.csv")
    assert rows[1]["qualified_name"] is None and rows[1]["package_name"] is None and rows[1]["file_name"] == "Tbl.csv"


def test_name_clash_rejects_the_later_request(spark):
    reqs = spark.createDataFrame(
        [request(1, database_name="A_B", schema_name="C", table_name="D"),
         request(2, database_name="A", schema_name="B_C", table_name="D"),
         request(3, table_name="../x")], REQUEST_SCHEMA)
    empty = spark.createDataFrame([], REGISTRY_SCHEMA)
    got = {r["request_id"]: r["errors"] for r in intake.request_intake(reqs, empty).collect()}
    assert got[1] == [] and got[2] == ["Already registered: a_b_c_d"] and got[3] == ["Unsafe table key"]


def test_double_submit_keeps_only_the_first(spark):
    reqs = spark.createDataFrame([request(5, table_name="T"), request(9, table_name="T")], REQUEST_SCHEMA)
    existing = spark.createDataFrame([reg_row(table_name="U")], REGISTRY_SCHEMA)
    nxt, rejects = intake.register_requests(existing, reqs)
    assert nxt.count() == 2 and [r["request_id"] for r in rejects.collect()] == [9]


def test_fingerprint_collision_deletes_only_the_selected_row(spark):
    a = reg_row(notes="ab", accesslevel="c")
    b = reg_row(notes="a", accesslevel="bc")
    df = spark.createDataFrame([a, b], REGISTRY_SCHEMA)
    fps = [r["fingerprint"] for r in names.row_fingerprint(df).collect()]
    assert fps[0] == fps[1]
    selected = spark.createDataFrame([a], REGISTRY_SCHEMA)
    left = registry.deregister_by_fingerprint(df, selected).collect()
    assert [r["notes"] for r in left] == ["a"]


def test_deregister_by_id_keeps_rows_without_id(spark):
    df = spark.createDataFrame([reg_row(package_id="p1"), reg_row(package_id="p1", notes="x"), reg_row()], REGISTRY_SCHEMA)
    selected = spark.createDataFrame([reg_row(package_id="p1")], REGISTRY_SCHEMA)
    assert registry.deregister_by_id(df, selected).count() == 1


def test_net_changes_cases(spark):
    from datetime import datetime, timezone

    cut = datetime(2024, 1, 2, tzinfo=timezone.utc)
    early, late = "2024-01-01 00:00:00", "2024-01-03 00:00:00"
    rows = [
        ("gone", "a", 1, False, late), ("gone", "a", 2, True, late),            # insert then delete: nothing
        ("new", "a", 3, False, late), ("new", "b", 4, False, late),             # insert then update: one insert
        ("aba", "A", 5, False, early), ("aba", "B", 6, False, late), ("aba", "A", 7, False, late),  # A to B to A
        ("nul", None, 8, False, early), ("nul", "x", 9, False, late),           # NULL to a value: update pair
    ]
    log = spark.createDataFrame(rows, "k string, v string, seq bigint, deleted boolean, t string").withColumn(
        "written_at", F.col("t").cast("timestamp"))
    got = sorted(((r["k"], r["v"], r["_action"], r["_is_update"]) for r in changes.net_changes(log, ["k"], ["v"], cut).collect()), key=repr)
    assert got == sorted([("new", "b", "INSERT", False), ("nul", None, "DELETE", True), ("nul", "x", "INSERT", True)], key=repr)


def test_snapshot_changes_apply_to_old_gives_new(spark, sf001):
    snaps = spark.read.parquet(f"{sf001}/provider_snapshots.parquet")
    from portalpub.schemas import PROVIDER_COLUMNS, PROVIDER_VALUE_COLUMNS

    ch = changes.snapshot_changes(snaps, KEY, PROVIDER_VALUE_COLUMNS)
    dup = snaps.groupBy("snapshot_id", *KEY).agg(F.count_distinct(F.struct(*PROVIDER_COLUMNS)).alias("n")).where("n > 1").select(*KEY)
    old = snaps.where("snapshot_id = 1").select(*PROVIDER_COLUMNS).distinct().join(dup, KEY, "left_anti")
    new = snaps.where("snapshot_id = 2").select(*PROVIDER_COLUMNS).distinct().join(dup, KEY, "left_anti")
    deleted = ch.where("_action = 'DELETE'").select(*PROVIDER_COLUMNS)
    inserted = ch.where("_action = 'INSERT'").select(*PROVIDER_COLUMNS)
    applied = old.exceptAll(deleted).unionByName(inserted)
    assert spark_rows(applied)[1] == spark_rows(new)[1]


def test_net_changes_equal_snapshot_changes_of_the_two_states(spark, sf001):
    from datetime import datetime, timezone

    cut = datetime(2024, 1, 16, tzinfo=timezone.utc)
    log = spark.read.parquet(f"{sf001}/resource_versions.parquet")
    cols = ["presigned_url", "table_name"]
    old = changes.state_at(log, ["resource_id"], cols, cut).drop("seq").withColumn("snapshot_id", F.lit(1))
    new = changes.current_state(log, ["resource_id"], cols).drop("seq").withColumn("snapshot_id", F.lit(2))
    via_snapshots = changes.snapshot_changes(old.unionByName(new), ["resource_id"], cols)
    assert spark_rows(changes.net_changes(log, ["resource_id"], cols, cut))[1] == spark_rows(via_snapshots)[1]


def test_chunked_scans_match_a_plain_window(spark, sf001):
    from pyspark.sql import Window

    log = changes.dedup_writes(spark.read.parquet(f"{sf001}/resource_versions.parquet"))
    chunked = changes.with_previous_write(log, ["resource_id"], ["presigned_url"], chunk=37)
    w = Window.partitionBy("resource_id").orderBy("seq")
    plain = log.withColumn("prev", F.lag(F.struct(F.col("seq").alias("seq"), F.col("presigned_url").alias("presigned_url"))).over(w))
    pick = lambda df: df.select("seq", F.col("prev.seq").alias("ps"), F.col("prev.presigned_url").alias("pu"))
    assert spark_rows(pick(chunked))[1] == spark_rows(pick(plain))[1]
    run = changes.with_running_max_before(log, ["resource_id"], "written_at", "lead", chunk=53)
    plain_max = log.withColumn("lead", F.max("written_at").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    assert spark_rows(run.select("seq", "lead"))[1] == spark_rows(plain_max.select("seq", "lead"))[1]


def test_ledger_update_touches_only_its_own_package(spark):
    from datetime import datetime, timezone

    now = datetime(2024, 2, 1, tzinfo=timezone.utc)
    schema = "package_id string, database_name string, schema_name string, table_name string, status string, resource_id string, last_updated_date timestamp"
    ledger = spark.createDataFrame(
        [("p1", "D", "S", "A", "PUBLISHED", "r1", None), ("p2", "D", "S", "B", "PACKAGE CREATED", None, None),
         ("p3", "D", "S", "C", "PACKAGE CREATED", None, None)], schema)
    created = spark.createDataFrame([("p2", "r2"), ("p3", "r3")], "package_id string, id string")
    got = {r["package_id"]: r["resource_id"] for r in spoke.spoke_mark_published(ledger, created, now).collect()}
    assert got == {"p1": "r1", "p2": "r2", "p3": "r3"}


def test_reply_ids(spark):
    # Made-up portal replies for the test.
    bodies = ['{"success": true, "result": {"id": "abc"}}', '{"success": true}', "<html>oops</html>",
              '{"result": {"id": "x", "na', None, '{"result": {"id": 5}}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(reply_id("body")).collect()] == ["abc", None, None, None, None, None]


def test_idle_refresh_logs_only_completion(spark):
    from datetime import datetime, timezone

    rows = completion_row(spark, "SCHEDULED REFRESH", datetime(2024, 2, 1, tzinfo=timezone.utc)).collect()
    assert [(r["packageid"], r["table_name"]) for r in rows] == [("SCHEDULED REFRESH", "COMPLETE")]


def test_dry_run_portal_ids():
    portal = DryRunPortal()
    status, text = portal("package_create", {"name": "db_s_t"}, 1)
    assert status == 200 and hashlib.md5(b"db_s_t").hexdigest() in text
    assert portal("package_create", {"name": None}, 1)[0] == 400


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=5))
def test_signing_matches_python_hmac(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    sign = links.sql_hmac_signer("test-key")
    got = [r[0] for r in df.select(sign(F.col("m"))).collect()]
    assert got == [hmac.new(b"test-key", t.encode("utf-8"), hashlib.sha256).hexdigest() for t in texts]
    enc = [r[0] for r in df.select(links.percent_encode(F.col("m"))).collect()]
    assert enc == [urllib.parse.quote(t, safe="") for t in texts]


def test_ledger_conformance_applies_defaults(spark):
    from datetime import datetime, timezone

    schema = ("package_id string, database_name string, schema_name string, table_name string, status string, "
              "resource_id string, last_updated_date timestamp")
    ledger = spark.createDataFrame([("p", "D", "S", "T", None, None, None), ("q", None, "S", "T", "PUBLISHED", "r", None)], schema)
    rows = registry.conform_ledger(ledger, datetime(2024, 2, 1, tzinfo=timezone.utc)).orderBy("package_id").collect()
    assert rows[0]["status"] == "PENDING" and rows[0]["last_updated_date"] is not None and rows[0]["violations"] == []
    assert rows[1]["violations"] == ["database_name"]
