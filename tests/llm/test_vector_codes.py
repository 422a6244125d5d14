"""Vector codes against plain Python integers, on small invented vectors."""

from __future__ import annotations

import math

import numpy as np

from portalpub.llm import vector_codes


def brute_force(table: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    """All distances in every round; ``table`` has usable vectors of one length."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v, *_ in table}
    width = len(table[0][1]) // parts
    cut = {i: [v[k * width : (k + 1) * width] for k in range(parts)] for i, v in whole.items()}
    books = [[cut[i][k] for i in sorted(cut)[:entries]] for k in range(parts)]

    def nearest(k: int, part: list[int]) -> tuple[int, int]:
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(books[k]))

    for _ in range(rounds):
        for k in range(parts):
            members = [[] for _ in books[k]]
            for v in cut.values():
                members[nearest(k, v[k])[1]].append(v[k])
            books[k] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, books[k])]
    found = {i: [nearest(k, v[k]) for k in range(parts)] for i, v in cut.items()}
    return {i: (bytes(e for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes(spark):
    # Few different components, so that many distances are equal.
    vectors = np.random.default_rng(5).integers(-3, 4, (300, 16)) / 7
    table = [(i * 3 % 901, v.tolist(), "ab"[i % 2] if i % 5 else None) for i, v in enumerate(vectors)]
    odd = [(0, None, "a"), (1, [None] + [1.0] * 15, "a"), (2, [float("inf")] * 16, "a"), (4, [float("nan")] * 16, None)]
    frame = spark.createDataFrame(table + odd, "vec_id bigint, embedding array<float>, label string").repartition(4)
    single = [(i, np.float32(v).tolist()) for i, v, _ in table]
    for rounds in (0, 1, 6):
        encoded, books = vector_codes.encode_vectors(frame, parts=4, entries=7, rounds=rounds)
        expected, entries = brute_force(single, 4, 7, rounds)
        assert {r.vec_id: (bytes(r.codes), r.error) for r in encoded.collect()} == expected
        assert [b.tolist() for b in books[16]] == entries


def test_few_repeated_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 5), (1, [0.5, 2.0], 5), (1, [0.5, 2.0], 5), (None, [1.0], 6), (7, [], None)], "vec_id bigint, embedding array<double>, label int")
    encoded, books = vector_codes.encode_vectors(frame, parts=2)
    assert sorted((r.vec_id or 0, r.length, bytes(r.codes).hex(), r.error) for r in encoded.collect()) == [
        (0, 1, "0000", 0), (1, 2, "0000", 0), (1, 2, "0000", 0), (1, 2, "0200", 0), (7, 0, "0000", 0)]
    assert set(books) == {0, 1, 2}
    assert vector_codes.encode_vectors(frame.limit(0))[0].count() == 0
