"""Change operators on random small inputs against plain-Python versions of the same rules."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from portalpub.operators import changes
from portalpub.sources import csv_export

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
CUT = T0 + timedelta(hours=10)

# A write: (key, value, deleted, hour written); seq is its position in the list.
writes = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y", None]), st.booleans(), st.integers(0, 20)),
    min_size=0,
    max_size=25,
)


def _state(log, cut=None):
    latest = {}
    for seq, (k, v, deleted, hour) in enumerate(log):
        if cut is not None and T0 + timedelta(hours=hour) >= cut:
            continue
        latest[k] = (v, deleted, seq)
    return {k: v for k, (v, deleted, _) in latest.items() if not deleted}


def _diff(old, new):
    out = Counter()
    for k in set(old) | set(new):
        if k not in old:
            out[(k, new[k], "INSERT", False)] += 1
        elif k not in new:
            out[(k, old[k], "DELETE", False)] += 1
        elif old[k] != new[k]:
            out[(k, old[k], "DELETE", True)] += 1
            out[(k, new[k], "INSERT", True)] += 1
    return out


def _log_df(spark, log):
    rows = [(k, v, seq, d, (T0 + timedelta(hours=h)).replace(tzinfo=None)) for seq, (k, v, d, h) in enumerate(log)]
    # Every write is stored twice, as replays are.
    return spark.createDataFrame(rows + rows, "k string, v string, seq bigint, deleted boolean, written_at timestamp")


@settings(max_examples=20, deadline=None)
@given(writes)
def test_net_changes_match_brute_force(spark, log):
    got = Counter(
        (r["k"], r["v"], r["_action"], r["_is_update"])
        for r in changes.net_changes(_log_df(spark, log), ["k"], ["v"], CUT).collect()
    )
    assert got == _diff(_state(log, CUT), _state(log))


@settings(max_examples=20, deadline=None)
@given(writes)
def test_previous_write_and_running_max_match_brute_force(spark, log):
    df = changes.dedup_writes(_log_df(spark, log))
    prev = {r["seq"]: (r["prev"]["seq"] if r["prev"] else None)
            for r in changes.with_previous_write(df, ["k"], ["v"], chunk=3).collect()}
    lead = {r["seq"]: r["lead"] for r in changes.with_running_max_before(df, ["k"], "written_at", "lead", chunk=4).collect()}
    last, best = {}, {}
    for seq, (k, _, _, hour) in enumerate(log):
        assert prev[seq] == last.get(k)
        expected = best.get(k)
        assert (lead[seq] is None and expected is None) or lead[seq] == (T0 + timedelta(hours=expected)).replace(tzinfo=None)
        last[k] = seq
        best[k] = hour if expected is None else max(expected, hour)


snapshot_rows = st.lists(
    st.tuples(st.sampled_from([1, 2]), st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["x", "y", None])),
    max_size=14,
)


@settings(max_examples=20, deadline=None)
@given(snapshot_rows)
def test_snapshot_changes_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "snapshot_id int, k string, v string") if rows else spark.createDataFrame(
        [], "snapshot_id int, k string, v string")
    got = Counter((r["k"], r["v"], r["_action"], r["_is_update"]) for r in changes.snapshot_changes(df, ["k"], ["v"]).collect())
    distinct = {(s, k, v) for s, k, v in rows}
    per = Counter((s, k) for s, k, _ in distinct)
    bad = {k for (s, k), n in per.items() if n > 1}
    old = {k: v for s, k, v in distinct if s == 1 and k not in bad}
    new = {k: v for s, k, v in distinct if s == 2 and k not in bad}
    assert got == _diff(old, new)


def test_export_replaces_an_earlier_file(spark):
    target = os.path.join(tempfile.mkdtemp(), "t.csv")
    csv_export.export_csv(spark, spark.createDataFrame([(1,)], "id int"), target)
    csv_export.export_csv(spark, spark.createDataFrame([(2,), (3,)], "id int"), target)
    assert sorted(open(target).read().split()) == ["2", "3"]
