"""Join of documents whose word runs overlap, without loss.

A document is the set of its runs of five words. If two sets agree by 80 percent, they share one of the rarest
fifth of their runs, so only sets that share such a run meet. There they are compared in tiles of sets of nearly
one size: bit counts of hashed bitmaps bound the overlap from above before sorted hashes are intersected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portalpub.llm.joins import broadcast_if_small, numbered
from portalpub.llm.linking import SETS, connect_groups, describe_set
from portalpub.llm.text_hashes import WordHasher, set_digest, shingles, text_batches
from portalpub.session import work_root

WORDS = 5


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches with the sorted set of each text's runs of ``words`` words."""
    hasher = WordHasher()
    for part, data, offsets in text_batches(batches):
        runs, bounds = shingles(*hasher.words(data, offsets), words)
        yield part, [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]


def _counted_below(percent: int) -> int:
    """The hash below which runs are counted: twice as many as must be looked at, so that common ones can be passed over."""
    return min(2 * (100 - percent), 100) * (1 << 64) // 100 - 1


def _describe(rows: DataFrame, percent: int, words: int) -> DataFrame:
    """Per row the size of its set, how many of its runs are counted, and a digest of the set (``content``)."""
    limit = np.uint64(_counted_below(percent))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, words):
            yield pa.RecordBatch.from_pydict({
                "row_no": part.column("row_no"), "doc_id": part.column("doc_id"),
                "size": pa.array([len(s) for s in sets], pa.int64()),
                "counted": pa.array([int(np.searchsorted(s, limit)) for s in sets], pa.int64()),
                "content": pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
            })

    return rows.mapInArrow(describe, "row_no bigint, doc_id bigint, size bigint, counted bigint, content binary")


def _runs(rows: DataFrame, percent: int, words: int) -> DataFrame:
    """The runs of each row that are counted, and where these are too few, those that follow by hash.

    Of equal sets in one task only the first is listed.
    """
    limit = np.uint64(_counted_below(percent))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for part, sets in _sets(batches, words):
            owners, runs = [], []
            for row_no, own in zip(part.column("row_no").to_pylist(), sets):
                content = set_digest(own)
                if len(own) and content not in seen:
                    seen.add(content)
                    owners.append(row_no)
                    runs.append(own[: max(int(np.searchsorted(own, limit)), len(own) - -(-percent * len(own) // 100) + 1)])
            values = np.concatenate(runs) if runs else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_pydict({
                "row_no": pa.array(np.repeat(np.array(owners, np.int64), [len(r) for r in runs])),
                "run": pa.array(values.view(np.int64)),
            })

    return rows.mapInArrow(collect, "row_no bigint, run bigint")


def _groups(rows: DataFrame, described: DataFrame, nodes: DataFrame, percent: int, words: int) -> DataFrame:
    """Sets (``node``) that share a run (``group``) among the first of both, rarest runs first.

    Runs that only one set has come first in that order and link nothing, so only their number matters.
    """
    runs = _runs(rows, percent, words)
    limit = _counted_below(percent)
    # As signed numbers hashes from 2^63 on are negative.
    late = F.expr(f"run < 0 or run >= {limit}" if limit < 1 << 63 else f"run < 0 and run >= {limit - (1 << 64)}")
    repeated = runs.groupBy("run").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    held_by = described.where("size > 0").join(nodes.select("content", "node"), "content").select("row_no", "node", "size", "counted").checkpoint()
    shared = runs.join(repeated, "run").join(broadcast_if_small(held_by, 40), "row_no").select("node", "size", "counted", "run", "holders")
    # Dealt by node once, for dropping repeats as well as for ranking.
    shared = shared.repartition("node").dropDuplicates(["node", "run"]).withColumn("late", late)
    own = Window.partitionBy("node")
    place = F.row_number().over(own.orderBy("late", "holders", "run"))
    alone = F.col("counted") - F.count(F.when(~F.col("late"), 1)).over(own)
    first = F.expr(f"size - ceil({percent} * size / 100) + 1")
    early = shared.withColumn("place", place + alone).where(F.col("late") | (F.col("place") <= first)).select(F.col("run").alias("group"), "node").checkpoint()
    met = early.groupBy("group").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return early.join(met.select("group"), "group")


def similar_documents(docs: DataFrame, percent: int = 80, words: int = WORDS) -> DataFrame:
    """Join documents whose sets of word runs have ``percent`` (50 to 99) of their union in common, without missing any.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored): ``doc_id``, ``n_shingles`` (the
    size of its set) and ``component_id``, the least ``doc_id`` that it reaches by such links, itself included.

    Words lie between ASCII white space, and A to Z count as a to z. A document of fewer than ``words`` words has its whole
    sequence as its only run; one without words, or with NULL text, has an empty set and is linked with nothing. Rows with a
    repeated or NULL ``doc_id`` are documents of their own; a component of NULL ids only has a NULL id. An empty table stays empty.

    Equal sets are one node. No group of documents that share a run is expanded into pairs.
    """
    work_root(docs.sparkSession)
    rows = numbered(docs.select(F.col("doc_id").cast("bigint"), "text"))
    described = _describe(rows, percent, words).checkpoint()
    nodes = described.where("size > 0").groupBy("content").agg(
        F.min("row_no").alias("node"), F.min("doc_id").alias("least")
    ).checkpoint()
    groups = _groups(rows, described, nodes, percent, words).checkpoint()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, words):
            size, bits, hashes = zip(*map(describe_set, sets))
            yield pa.RecordBatch.from_pydict({
                "node": part.column("row_no"), "size": pa.array(size, pa.int64()), "bits": pa.array(bits, pa.binary()), "hashes": pa.array(hashes, pa.binary())
            })

    asked = groups.select(F.col("node").alias("row_no")).distinct()
    sets = rows.join(broadcast_if_small(asked, 16), "row_no").select("row_no", "text").mapInArrow(pack, f"node bigint, {SETS}").checkpoint()
    components = connect_groups(groups, sets, percent)
    named = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")).select("content", "component", "least").checkpoint()
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    grouped = described.where("size > 0").join(named.join(least, "component").select("content", "component_id"), "content")
    return grouped.select("doc_id", F.col("size").alias("n_shingles"), "component_id").unionByName(
        described.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    )
