"""Cutting passages that occur more than once in a corpus.

A passage is repeated if it holds a string of ``length`` bytes that also starts
elsewhere. Each such string is represented by the least hash among its parts of 64
bytes. Only strings whose representative occurs twice can be repeated, so only those
are compared over the whole corpus: first whole runs of them, then those at the edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portalpub.llm.joins import broadcast_if_small, without_ids
from portalpub.llm.text_hashes import WordHasher, text_batches
from portalpub.session import work_root

PART = 64
BESIDE = 31
PIECE = 1 << 21


class StringHasher:
    """Hashes of all strings of a length in a text, by their first byte."""

    def __init__(self) -> None:
        hasher = WordHasher()
        self.codes = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64)
        hasher._grow(PIECE + 4096)
        self.powers, self.inverse = hasher.powers, hasher.inverse

    def hashes(self, data: np.ndarray, length: int) -> np.ndarray:
        count = max(len(data) - length + 1, 0)
        out = np.empty(count, np.uint64)
        for at in range(0, count, PIECE):
            stop = min(at + PIECE, count)
            part = data[at : stop + length - 1]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.codes[part] * self.powers[: len(part)], out=sums[1:])
            out[at:stop] = (sums[length:] - sums[:-length]) * self.inverse[: stop - at]
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
        return out


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours, by running picks within blocks of that width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, fill, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:count], ahead[width - 1 : width - 1 + count])


def _runs(hasher: StringHasher, data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with the same least part.

    Returns for each its ``part`` (that part's hash), ``start``, ``count`` of strings, ``run`` (a hash of all the bytes
    they cover) and ``again`` (whether the run may hold a string twice, as its least part occurs twice close by). No
    run has more strings than a part can be the least of.
    """
    width = length - PART + 1
    parts = hasher.hashes(data, PART)
    least = _sliding(parts, width, np.minimum, (1 << 64) - 1)
    beside = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([beside, least, beside]), width, np.maximum, 0) == parts)
    close = np.flatnonzero((parts[chosen[1:]] == parts[chosen[:-1]]) & (np.diff(chosen) < width))
    twice = np.zeros(len(least) + 1, np.int64)
    np.add.at(twice, np.maximum(chosen[close] - width + 1, 0), 1)
    np.add.at(twice, np.minimum(chosen[close + 1] + 1, len(least)), -1)
    place = np.arange(len(least))
    head = np.concatenate([[True], least[1:] != least[:-1]])
    head |= (place - np.maximum.accumulate(np.where(head, place, 0))) % width == 0
    start = np.flatnonzero(head)
    count = np.diff([*start, len(least)])
    # A run is shorter than a string, so its first and last string cover it.
    strings = hasher.hashes(data, length)
    run = strings[start] * np.uint64(3) + strings[start + count - 1] * np.uint64(5) + count.astype(np.uint64)
    again = np.maximum.reduceat(np.cumsum(twice)[:-1], start) > 0
    return {"again": again, "part": least[start].view(np.int64), "run": run.view(np.int64), "start": start.astype(np.int32), "count": count.astype(np.int32)}


def _cores(hasher: StringHasher, data: np.ndarray, length: int) -> np.ndarray:
    """For each string the least hash among its parts that are only ``BESIDE`` bytes shorter; neighbours often share it."""
    return _sliding(hasher.hashes(data, length - BESIDE), BESIDE + 1, np.minimum, (1 << 64) - 1)


def _packed(strings: np.ndarray, core: np.ndarray, places: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """The ``strings`` at the ascending ``places``, with one row for neighbours of the same ``core``, and the ``start`` of the first."""
    heads = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 1) | (core[places[1:]] != core[places[:-1]])]))
    ends = pa.array([*heads, len(places)], pa.int32())
    return {
        "core": core[places[heads]].view(np.int64), "start": places[heads].astype(np.int32),
        "strings": pa.ListArray.from_arrays(ends, pa.array(strings[places].view(np.int64))),
    }


def _places(runs: pa.Scalar) -> np.ndarray:
    """First bytes of all strings in a list of runs."""
    start, count = (runs.values.field(f).to_numpy().astype(np.int64) for f in ("start", "count"))
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte of ``docs`` (``doc_id``, ``text``) covered by a string of ``length`` bytes that starts twice.

    Strings lie within one text's UTF-8 bytes, and all are judged before anything is removed. Returns
    per row ``doc_id``, ``n_bytes``, ``spans`` (removed runs, as structs of ``start`` and ``stop``) and ``kept_sha256``.
    NULL is an empty text; texts shorter than ``length`` stay; of repeated rows all copies lose everything.
    """
    work_root(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    sums = docs.select(
        "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), F.sha2(text, 256).alias("sha256")
    ).withColumn("content", F.xxhash64("sha256")).checkpoint()
    contents = sums.where(F.col("n_bytes") >= length).groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    ).checkpoint()
    # Copies of a text say nothing new, so one of them is compared with the others.
    firsts = contents.select(F.col("first_id").alias("doc_id"))
    copies = sums.join(contents.where("copies > 1"), "content").where("doc_id != first_id").select("doc_id")
    texts = without_ids(docs.where(F.octet_length("text") >= length), copies.join(firsts, "doc_id", "left_anti")).select(
        F.xxhash64(F.sha2(text, 256)).alias("content"), "text"
    )

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = StringHasher()
        for part, data, offsets in text_batches(batches):
            for content, start, end in zip(part.column("content").to_pylist(), offsets, offsets[1:]):
                runs = _runs(hasher, data[start:end], length)
                yield pa.RecordBatch.from_pydict(runs | {"content": np.full(len(runs["run"]), content, np.int64)})

    # A run that occurs twice as a whole is settled. Others are compared string by string with each different run
    # around the same part.
    at, in_part, in_run = F.struct("content", "start"), Window.partitionBy("part"), Window.partitionBy("part", "run")
    extent = F.struct("start", "count")
    shared = (
        texts.mapInArrow(represent, "again boolean, part bigint, run bigint, start int, count int, content bigint")
        .withColumn("again", F.max("again").over(in_part))
        .withColumn("shared", F.col("again") | (F.min(at).over(in_part) != F.max(at).over(in_part))).where("shared")
        .withColumn("first", F.min(at).over(in_run)).withColumn("settled", F.col("first") != F.max(at).over(in_run))
        .withColumn("unsettled", F.col("again") | ~F.min("settled").over(in_part))
        .groupBy("content").agg(
            F.collect_list(F.when(F.col("settled"), extent)).alias("settled"),
            F.collect_list(F.when(F.col("unsettled") & (~F.col("settled") | (F.col("first") == at)), extent)).alias("compared"),
        ).checkpoint()
    )
    candidates = texts.join(broadcast_if_small(shared.select("content"), 16), "content", "left_semi")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = StringHasher()
        for part, data, offsets in text_batches(batches):
            for row, (content, start, end) in enumerate(zip(part.column("content").to_pylist(), offsets, offsets[1:])):
                places = np.sort(_places(part.column("compared")[row]))
                strings, core = hasher.hashes(data[start:end], length), _cores(hasher, data[start:end], length)
                for low in range(0, len(places), 1 << 16):
                    packed = _packed(strings, core, places[low : low + (1 << 16)])
                    yield pa.RecordBatch.from_pydict(packed | {"content": np.full(len(packed["start"]), content, np.int64)})

    # Neighbouring strings with a common core travel in one row, which takes far less room than a row for each.
    same = Window.partitionBy("core", "string")
    where = F.struct("content", "place")
    repeated = (
        candidates.join(shared.where("size(compared) > 0"), "content").select("content", "text", "compared")
        .mapInArrow(compare, "core bigint, start int, strings array<bigint>, content bigint").repartition("core")
        .select("core", "content", "start", F.posexplode("strings").alias("after", "string"))
        .select("core", "string", "content", (F.col("start") + F.col("after")).alias("place"))
        .select("content", "place", (F.min(where).over(same) != F.max(where).over(same)).alias("repeated"))
        .where("repeated").groupBy("content").agg(F.collect_set("place").alias("places")).checkpoint()
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_batches(batches):
            for row, (content, start, end) in enumerate(zip(part.column("content").to_pylist(), offsets, offsets[1:])):
                single = part.column("places")[row].values.to_numpy().astype(np.int64)
                places = np.sort(np.concatenate([_places(part.column("settled")[row]), single]))
                ends = np.flatnonzero(np.diff(places, append=1 << 62) > length) if len(places) else np.zeros(0, np.int64)
                starts, stops = places[np.concatenate([[0], ends[:-1] + 1])[: len(ends)].astype(np.int64)], places[ends] + length
                kept, at = hashlib.sha256(), int(start)
                for first, last in zip(starts + start, stops + start):
                    kept.update(data[at:first])
                    at = last
                kept.update(data[at:end])
                yield pa.RecordBatch.from_pydict({
                    "content": [content], "found_sha256": [kept.hexdigest()],
                    "found": pa.array([[{"start": a, "stop": b} for a, b in zip(starts.tolist(), stops.tolist())]],
                                      pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                })

    spans = "array<struct<start: bigint, stop: bigint>>"
    found = shared.select("content", "settled").join(repeated, "content", "left").select(
        "content", "settled", F.coalesce("places", F.expr("cast(array() as array<int>)")).alias("places")
    )
    results = candidates.join(found, "content").select("content", "text", "settled", "places").mapInArrow(cut, f"content bigint, found_sha256 string, found {spans}")
    copied = F.coalesce(F.col("copies") > 1, F.lit(False))
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("n_bytes").alias("stop")))
    return (
        sums.join(contents.select("content", "copies"), "content", "left")
        .join(results.dropDuplicates(["content"]), "content", "left")
        .select(
            "doc_id", "n_bytes",
            F.when(copied, everything).otherwise(F.coalesce("found", F.expr(f"cast(array() as {spans})"))).alias("spans"),
            F.when(copied, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("found_sha256", "sha256")).alias("kept_sha256"),
        )
    )
