"""Corpus operators against plain Python on small invented texts, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from portalpub.llm import (
    decontamination, language_id, linking, mixing, near_duplicates, neighbours, quality, repeated_passages, sharding, simple8b, text_hashes, token_files, warc,
)

DOCS = "doc_id bigint, text string, lang string, source string, place int, size string"
SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def invented(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(words))


def rows() -> list[tuple]:
    """Copies, near copies, a shared passage, a long text, and odd texts; the last two columns only clash by name."""
    base, passage = invented(1, 120), invented(2, 60)
    texts = [base, base, base.replace(" ", "\n", 3), base + " one more", " ".join(base.split()[:110]), invented(3, 90) + " " + passage,
             passage + " " + invented(4, 50), invented(5, 30_000), None, "", " \t\n", "One", "one", "One two THREE", "ab " * 300, "a\r\n\r\nb  c", "日本 語 é", "12 !?"]
    out = [(i, t, [None, "en"][i % 2], [None, "a", "b", "b", "é"][i % 5], i, "x") for i, t in enumerate(texts)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_archives_hold_each_large_payload_once(spark):
    big, small = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60, "tiny"
    pages = [(1, "http://a/\r\nX: y", big), (2, None, big), (7, "http://b", big), (3, "u", small), (4, "u", small), (5, "u", None), (6, "u", "")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    path = tempfile.mkdtemp(prefix="warc-") + "/archive"
    token = warc.write_archive(frame, path)
    records = warc.read_archive(spark, path, token)
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in records.collect() if r["payload"] is not None} == {
        7: big, 3: small, 4: small, 5: "", 6: ""}
    found = {r["page_id"]: r for r in warc.describe_captures(records).collect()}
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {1: 7, 2: 7}


def test_archive_dates_are_in_utc_whatever_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        path, before = tempfile.mkdtemp(prefix="warc-") + "/archive", datetime.now(timezone.utc).replace(microsecond=0)
        warc.write_archive(spark.createDataFrame([(1, "u", "h")], "page_id bigint, url string, html string"), path)
        found = re.search(r"WARC-Date: (\S+)Z", " ".join(r["value"] for r in spark.read.text(path).collect()))
        assert before <= datetime.fromisoformat(found[1] + "+00:00") <= datetime.now(timezone.utc)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_mixture_meets_targets(docs, empty):
    plan = mixing.plan_mixture(docs).toPandas()
    assert sorted(plan["doc_id"]) == list(range(len(rows())))
    sizes = {i: len(SPACE_WORD.findall(t or "")) for i, t, *_ in rows()}
    assert dict(zip(plan["doc_id"], plan["size"])) == sizes
    total = 0
    for _, part in plan.groupby(plan["source"].fillna("-")):
        target = part["target"].iloc[0]
        assert abs(part["taken"].sum() - target) <= 1 and target <= 2 * part["size"].sum()
        total += target
    assert abs(total - 1.5 * sum(sizes.values())) < 1
    assert (plan["taken"] <= 2 * plan["size"]).all()
    again = mixing.plan_mixture(docs.repartition(5)).toPandas()
    assert dict(zip(plan["doc_id"], plan["taken"])) == dict(zip(again["doc_id"], again["taken"]))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and {r["text"] for r in mixed.collect()} <= {r[1] for r in rows()}
    assert mixing.plan_mixture(empty).count() == 0 and mixing.mix(empty).count() == 0


def test_benchmark_passages(spark, docs, empty):
    words = rows()[5][1].split()
    items = [(1, " ".join(words[100:125]).upper().replace("É", "é")), (10, "one"), (2, invented(77, 20)), (3, None), (4, ""), (None, "b"), (5, "AB, ab " * 8)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = defaultdict(set)
    for item, text in items:
        own = ALNUM_WORD.findall((text or "").translate(LOWER))
        for k in range(max(len(own) - 9, 1) if own and item is not None else 0):
            windows[tuple(own[k : k + 10])].add(str(item))
    found = {r["doc_id"]: r for r in decontamination.find_passages(docs, benchmark).collect()}
    for doc_id, text, *_ in rows():
        own, hit, held = ALNUM_WORD.findall((text or "").translate(LOWER)), set(), set()
        for length in {len(w) for w in windows}:
            for k in range(len(own) - length + 1):
                if names := windows.get(tuple(own[k : k + length])):
                    hit.update(range(k, k + length))
                    held |= names
        row = found[doc_id]
        assert (row["n_words"], row["items"]) == (len(own), sorted(held))
        assert {k for run in row["hits"] for k in range(run["start"], run["stop"])} == hit
    assert decontamination.find_passages(empty, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0


def test_benchmark_passages_of_rows_without_an_id_of_their_own(spark):
    item, other = invented(1, 12), invented(2, 15)
    docs = spark.createDataFrame([(1, item), (1, "one two"), (None, "so " + item), (None, other), (3, None)], "doc_id bigint, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(5, item)], "item_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, [tuple(h) for h in r.hits], r["items"]) for r in found) == [
        (0, 13, [(1, 13)], ["5"]), (0, 15, [], []), (1, 2, [], []), (1, 12, [(0, 12)], ["5"]), (3, 0, [], [])]


def test_languages(spark, empty):
    alphabets = {"en": "the and of ing tion", "de": "der und sch ung ein", "fr": "les que eau ment dans", "es": "los ción ado que para"}

    def speak(lang: str, seed: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(alphabets[lang].split(), k=2)) for _ in range(30))

    table = [(i, speak(lang, i), lang) for i, lang in enumerate(list(alphabets) * 40)]
    frame = spark.createDataFrame(table, "doc_id bigint, text string, lang string")
    model = language_id.fit_languages(frame.where("doc_id < 100"))
    odd = spark.createDataFrame([(900, None, "en"), (901, "12 !", "en"), (902, "", None)], frame.schema)
    found = {r["doc_id"]: r for r in language_id.predict_languages(frame.where("doc_id >= 100").unionByName(odd), model).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in table[100:]]) >= 0.95
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (900, 901, 902))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language_id.fit_languages(empty)
    assert {r["lang_pred"] for r in language_id.predict_languages(frame, nothing).collect()} == {"und"}


def test_shards_are_even_runs(spark):
    sizes = [(i // 2, 1 + (i * 37) % 50) for i in range(400)]
    frame = spark.createDataFrame(sizes, "doc_id bigint, size bigint")
    placed = sharding.balanced_shards(frame, ["doc_id"], "size", 7).toPandas()
    totals = placed.groupby("shard")["size"].sum()
    assert len(placed) == 400 and list(totals.index) == list(range(7)) and totals.max() - totals.min() <= 100
    for _, part in placed.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part))) and part.sort_values("slot")["doc_id"].is_monotonic_increasing
    assert sharding.balanced_shards(frame.limit(0), ["doc_id"], "size", 7).count() == 0


def test_neighbours(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(600, 16)).round(3)
    vectors[50:60] = vectors[0]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] + [1.0] * 15), (1003, [None] + [1.0] * 15), (1004, [1.0])]
    odd += [(1025, [1.0, 2.0]), (1026, [2.0, 1.0])]  # vectors of another length have neighbours of that length
    frame = spark.createDataFrame(table + odd, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 25 = 0")).toPandas()
    other = found[found["query_id"] == 1025]
    assert list(other["vec_id"]) == [1026] and other["score"].iloc[0] == pytest.approx(0.8)
    found = found[found["query_id"] != 1025]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query, part in found.groupby("query_id"):
        near = (unit @ unit[query]).round(12)
        near[query] = -2
        best = np.lexsort([np.arange(600), -near])[:5]
        hits.append(len(set(best) & set(part["vec_id"])) / 5)
        assert list(part.sort_values("rank")["rank"]) == [1, 2, 3, 4, 5]
    assert len(hits) == 24 and np.mean(hits) >= 0.9
    assert list(found[found["query_id"] == 0].sort_values("rank")["vec_id"]) == [50, 51, 52, 53, 54]
    assert neighbours.nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_vectors_in_all_directions_find_their_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CHECKED_POINTS", 700)
    monkeypatch.setattr(neighbours, "CHECKED_QUERIES", 20)
    vectors = np.random.default_rng(8).normal(size=(3000, 96))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit[::50] @ unit.T
    near[np.arange(60), np.arange(0, 3000, 50)] = -2
    best = np.argsort(-near, axis=1)[:, :5]
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found} == {
        (50 * i, place + 1): vec_id for i, line in enumerate(best) for place, vec_id in enumerate(line)}


def test_many_alike_queries_all_find_neighbours(spark):
    # 700 queries are equal, 1,400 more differ only in length, so that all have the same direction.
    vectors = np.random.default_rng(3).normal(size=(300, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    asked = [(1000 + i, (vectors[7] * (1 + max(i - 699, 0))).tolist()) for i in range(2100)]
    found = neighbours.nearest_neighbours(table, spark.createDataFrame(asked, table.schema)).collect()
    assert Counter(r["query_id"] for r in found) == {i: 5 for i, _ in asked}
    assert {r["vec_id"] for r in found if r["rank"] == 1} == {7}


def test_texts_are_read_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"text": ["abcd " * 20_000] * 60 + [None, ""]})
    parts = [(len(part), len(data)) for part, data, _ in text_hashes.text_batches([batch])]
    assert sum(rows for rows, _ in parts) == 62 and sum(size for _, size in parts) == 6_000_000
    assert max(size for _, size in parts) <= (1 << 19) + 100_000


def test_strings_that_are_compared_share_rows():
    rng, hasher = np.random.default_rng(5), repeated_passages.StringHasher()
    shared = rng.integers(0, 256, 260, np.uint8)
    packed = []
    for before in (500, 901):
        data = np.concatenate([rng.integers(0, 256, before, np.uint8), shared, rng.integers(0, 256, 700, np.uint8)])
        strings, core = hasher.hashes(data, 200), repeated_passages._cores(hasher, data, 200)
        rows = repeated_passages._packed(strings, core, np.arange(len(strings)))
        assert 8 * len(rows["start"]) < len(strings)
        assert np.array_equal(rows["strings"].values.to_numpy(), strings.view(np.int64))
        packed.append({(c, s) for c, found in zip(rows["core"].tolist(), rows["strings"].to_pylist()) for s in found})
    # Every string of the shared passage meets its like under the same core.
    assert len(packed[0] & packed[1]) == 61


def test_repeated_passages(docs, empty):
    texts = {i: (t or "").encode() for i, t, *_ in rows()}
    starts = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    found = {r["doc_id"]: r for r in repeated_passages.cut_repeats(docs).collect()}
    for doc_id, text in texts.items():
        gone = set()
        for k in range(len(text) - 199):
            if starts[text[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        assert {k for s in found[doc_id]["spans"] for k in range(s["start"], s["stop"])} == gone
        assert found[doc_id]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert repeated_passages.cut_repeats(empty).count() == 0


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 3000])
@pytest.mark.parametrize("limit", [1, 2, 50_000, 1 << 40, 1 << 64])
def test_packed_integers_round_trip(count, limit):
    values = np.random.default_rng(count).integers(0, limit - 1, count, np.uint64, endpoint=True)
    words, sizes = simple8b.encode(values)
    assert (simple8b.decode(words, sizes, count) == values).all()


def test_token_files_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    manifest = token_files.write_token_files(docs, tempfile.mkdtemp(prefix="tokens-"), path)
    found = {r["doc_id"]: r for r in token_files.read_token_files(manifest).collect()}
    start = 0
    for doc_id, text, *_ in rows():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        row = found[doc_id]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(empty, tempfile.mkdtemp(), path)).count() == 0


def test_near_duplicates(docs, empty):
    sets = {}
    for doc_id, text, *_ in rows():
        words = SPACE_WORD.findall((text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_with_a_stranger_in_the_middle(spark, monkeypatch):
    # All documents share one bucket, whose centre is the last of them, which is like no other.
    sketch = near_duplicates.sketch_documents
    monkeypatch.setattr(near_duplicates, "sketch_documents", lambda *a: sketch(*a).withColumn("buckets", F.expr("array(7L)")))
    monkeypatch.setattr(linking, "BLOCK_SETS", 4)
    pages = [invented(1, 60), invented(1, 60) + " more", *(invented(k, 60) for k in range(2, 10)), invented(9, 60) + " yet more", invented(10, 60)]
    table = spark.createDataFrame(list(enumerate(pages)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert found == {k: k for k in range(12)} | {1: 0, 10: 9}


def test_quality(spark, empty):
    # "vilword" stands for an insult, "!!" for shouting; both are made up for the test.
    def text(i: int) -> str:
        return invented(1000 + i, 40) + (" vilword" if i % 7 == 0 else "") + (" no!! no!!" if i % 11 == 0 else "")

    table = [(i, text(i), "en", f"s{i % 3}") for i in range(900)]
    frame = spark.createDataFrame(table, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 11 != 0), int(i % 7 == 0)) for i in range(600)] + [(601, None, 1)], "doc_id bigint, quality int, toxic int")
    odd = spark.createDataFrame([(5000, None, None, None), (5001, "", "en", "new")], frame.schema)
    model = quality.fit_quality(frame, labels)
    judged = quality.score_documents(frame.where("doc_id >= 600").unionByName(odd), model, "source", "lang").collect()
    kept = {r["doc_id"]: r["kept"] for r in judged}
    assert kept == {i: i % 7 != 0 and i % 11 != 0 for i in range(600, 900)} | {5000: True, 5001: True}
    nothing = quality.fit_quality(frame, labels.limit(0))
    assert quality.score_documents(frame, nothing, "source", "lang").where("not kept").count() == 0
    assert quality.score_documents(empty, model, "source", "lang").count() == 0


def test_clean_documents_of_a_faulty_site_stay(spark):
    # "vilword" stands for an insult and is made up for the test; nine in ten documents of the site "bad" hold it.
    def toxic(i: int) -> bool:
        return i % 4 == 0 and i % 40 != 0

    table = [(i, invented(5000 + i, 30) + (" vilword" if toxic(i) else ""), "en", "good" if i % 4 else "bad") for i in range(1600)]
    frame = spark.createDataFrame(table, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, int(toxic(i))) for i in range(800)], "doc_id bigint, quality int, toxic int")
    judged = quality.score_documents(frame, quality.fit_quality(frame, labels), "source", "lang").collect()
    assert {r["doc_id"]: r["kept"] for r in judged} == {i: not toxic(i) for i in range(1600)}
