"""Phrases of several words against plain Python, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from portalpub.llm import phrases
from portalpub.session import new_run_dir

LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(table: list[tuple], least: int, longest: int, most: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in table:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for k in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[k : k + size])] += 1
    out = set()
    for lang, f in counts.items():
        n, found = totals[lang], []
        covered = {part for p, a in f.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if (part := p[i:j]) != p and f[part] == a}
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and phrase not in covered:
                score, _, l, r = min((1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out |= {(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)}
    return out


def invented_table() -> list[tuple]:
    """Texts of few words, so that phrases repeat and overlap themselves, and texts with odd characters."""
    draw = random.Random(4)
    table = []
    for i in range(160):
        words = draw.choices(["A", "a", "b", "ça", "Dd", "x y", "日本", "the old town hall", "\x00"], k=draw.randint(0, 60))
        table.append((i, "".join(w + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\r\n", "!? "]) for w in words), draw.choice(["en", "en", None, "und", "fr"])))
    return table + [(900, None, "en"), (901, "", None), (902, " \t", "xx"), (903, "solo", "yy"), (904, "a " * 3000, "en")]


@pytest.mark.parametrize("shard_bytes,least,longest,most", [(300, 5, 5, 2000), (16 << 20, 3, 3, 7)])
def test_collocations(spark, monkeypatch, shard_bytes, least, longest, most):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    table = invented_table()
    frame = spark.createDataFrame(table, "doc_id bigint, text string, lang string").repartition(3)
    assert {tuple(r) for r in phrases.collocations(frame, least, longest, most).collect()} == brute_force(table, least, longest, most)
    assert phrases.collocations(frame.limit(0), least).count() == 0


def test_extension_of_intervals():
    _, sequence = phrases.word_sequence([b"a b a b, b a b"])
    bwt = phrases.transform(sequence, 3)
    # a b occurs three times; b stands before it twice, a break once.
    counts = np.bincount(sequence)
    _, before, start, n = phrases.extend(bwt, np.array([counts[0] + counts[1]]), counts[2:])
    at = start[before == 1]
    _, before, _, n = phrases.extend(bwt, at, n[before == 1])
    assert dict(zip(before.tolist(), n.tolist())) == {0: 1, 2: 2}


def test_rare_phrases_are_not_stored(spark, monkeypatch):
    """Here every word is frequent, but only one phrase is."""
    paths = {}
    monkeypatch.setattr(phrases, "new_run_dir", lambda spark, name: paths.setdefault(name, new_run_dir(spark, name)))
    draw = random.Random(5)
    texts = [(" ".join(f"w{draw.randrange(300)}" for _ in range(400)) + ". the old mill", "en") for _ in range(50)]
    found = phrases.collocations(spark.createDataFrame(texts, "text string, lang string").repartition(3), least=20)
    assert [r.phrase for r in found.collect()] == ["the old mill"]
    # Each of three parts holds both pairs of the phrase.
    assert spark.read.schema("n int").parquet(paths["phrases-2"]).count() == 6
