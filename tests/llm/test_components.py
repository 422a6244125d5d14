"""Connected components against plain union of sets."""

import random

import pytest

from portalpub.llm import components


def merged(edges):
    """Least node of the component of every node, by walking from each least node."""
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    named = {}
    for least in sorted(near):
        ahead = [] if least in named else [least]
        while ahead:
            node = ahead.pop()
            if node not in named:
                named[node] = least
                ahead.extend(near[node])
    return named


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_components(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(components, "BROADCAST_BYTES", broadcast_bytes)
    pick = random.Random(3)
    chain = [(k + 1, k) for k in range(100, 140)]
    star = [(500, k) for k in range(600, 700)]
    loose = [(pick.randrange(1000, 1200), pick.randrange(1000, 1200)) for _ in range(90)]
    edges = chain + star + loose + star[:5] + [(b, a) for a, b in loose[:9]] + [(7, 7), (-3, 140)]
    found = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == merged(edges)


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([(1, 1)], "a bigint, b bigint")).collect() == []
