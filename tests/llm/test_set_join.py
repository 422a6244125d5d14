"""The lossless join of similar documents against plain Python, on invented texts."""

from __future__ import annotations

import random

import pytest

from portalpub.llm import linking, set_join
from test_corpus_operators import LOWER, SPACE_WORD, docs, empty, invented, rows


def brute_force(texts: list, percent: int) -> list[tuple[int, int]]:
    """Size of each set and the least position that each text reaches."""
    sets = []
    for text in texts:
        words = SPACE_WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    least = list(range(len(sets)))
    links = [(a, b) for a in least for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = list(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return [(len(s), low) for s, low in zip(sets, least)]


def edited(words: list[str], edits: int, seed: int) -> str:
    """``words`` with so many of them replaced by new ones."""
    draw, words = random.Random(seed), list(words)
    for place in draw.sample(range(len(words)), edits):
        words[place] = f"new{seed}x{place}"
    return " ".join(words)


def family_texts() -> list[str]:
    """Copies of a few texts with 0 to 12 edits, around the threshold; all share one long passage, and some are short."""
    texts, shared = [], invented(50, 40)
    for family in range(12):
        words = (invented(100 + family, 20 * family + 6) + " " + shared).split()
        texts += [edited(words, min(k, len(words)), 1000 * family + k) for k in (0, 0, 1, 2, 3, 4, 6, 12)]
    return texts + ["a b c d", "A b c\td", "a b c", "a b c d e f g", "a b c d e f"]


@pytest.mark.parametrize("percent", [80, 60])
@pytest.mark.parametrize("block", [3, 1024])
def test_all_links_are_found(spark, monkeypatch, percent, block):
    monkeypatch.setattr(linking, "BLOCK_SETS", block)
    texts = family_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_documents(frame, percent).collect()}
    assert found == dict(enumerate(brute_force(texts, percent)))


def test_odd_rows(docs, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_documents(docs).collect()}
    assert found == dict(enumerate(brute_force([r[1] for r in rows()], 80)))
    assert set_join.similar_documents(empty).count() == 0


def test_rows_without_an_id_of_their_own(spark):
    base, other = invented(1, 50), invented(2, 50)
    table = [(4, base), (4, other), (2, other + " more"), (None, base), (None, invented(3, 9)), (9, base)]
    found = set_join.similar_documents(spark.createDataFrame(table, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (-1, 4), (2, 2), (4, 2), (4, 4), (9, 4)]
