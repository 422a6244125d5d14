"""Groups of nearly equal documents.

Documents are sets of runs of five words. One pass over each set fills all bins
of a MinHash sketch: a bin keeps the least hash that falls into it, and an empty
bin borrows from the filled bin that comes first in an order of its own. Bands of
bins put similar documents into common buckets, every bucket links its members to
one of them, and each link is confirmed on the full sets. Where that leaves members of
a bucket apart, all of them are compared with one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalpub.llm.linking import SETS, connect_groups, describe_set
from portalpub.llm.text_hashes import WordHasher, mix, set_digest, shingles, text_batches
from portalpub.session import work_root

WORDS = 5
BANDS, ROWS = 40, 5  # documents with a similarity of 0.75 share no bucket once in 50,000 times


class Sketcher:
    """Bucket numbers of sets of 64-bit hashes."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS):
        self.bands, self.rows = bands, rows
        self.bins = bands * rows
        order = np.arange(self.bins * self.bins, dtype=np.uint64) + np.uint64(1)
        self.order = mix(order).reshape(self.bins, self.bins)
        edges = np.arange(1, self.bins, dtype=object) * (1 << 64) // self.bins
        self.edges = edges.astype(np.uint64)
        self.odd = mix(np.arange(rows, dtype=np.uint64) + np.uint64(99)) | np.uint64(1)
        self.band = mix(np.arange(bands, dtype=np.uint64) + np.uint64(9999))

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """One number per band for a sorted, non-empty set; the first hash of a bin is its least."""
        bounds = np.concatenate([[0], np.searchsorted(hashes, self.edges), [len(hashes)]])
        filled = np.flatnonzero(bounds[1:] > bounds[:-1])
        source = np.arange(self.bins)
        if len(filled) < self.bins:
            empty = np.flatnonzero(bounds[1:] == bounds[:-1])
            source[empty] = filled[np.argmin(self.order[np.ix_(empty, filled)], axis=1)]
        least = hashes[bounds[source]].reshape(self.bands, self.rows)
        return mix((mix(least.copy()) * self.odd).sum(axis=1, dtype=np.uint64) ^ self.band)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    hasher = WordHasher()
    for part, data, offsets in text_batches(batches):
        runs, bounds = shingles(*hasher.words(data, offsets), words)
        yield part, [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]


def sketch_documents(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) the size of its set, a digest of it (``content``) and its ``buckets``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher()
        for part, sets in _sets(batches, words):
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "content": pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
                "buckets": pa.array([sketcher.buckets(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
            })

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, content binary, buckets array<bigint>"
    )


def _full_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The whole sets of the documents in ``nodes`` (``node``, ``content``), ready for comparison."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, words):
            rows = [(n, *describe_set(s)) for n, s, c in zip(part.column("node").to_pylist(), sets, part.column("content").to_pylist()) if set_digest(s) == c]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["node", "size", "bits", "hashes"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text").join(nodes, "node")
    return texts.select("node", "content", "text").mapInArrow(collect, f"node bigint, {SETS}")


def near_duplicate_groups(docs: DataFrame, percent: int = 75, words: int = WORDS) -> DataFrame:
    """Group documents whose sets of word runs have ``percent`` of their union in common.

    Two documents are in one group if a chain of such links joins them. Returns one row per row
    of ``docs`` (``doc_id``, ``text``; other columns are ignored): ``doc_id``, ``n_shingles``, ``component_id`` (the
    least ``doc_id`` of the group) and ``kept`` (whether that is the row's own).

    Words lie between ASCII white space, and A to Z count as a to z. A document of fewer than ``words``
    words has its whole sequence as its only run; one without words, or with NULL text, stands alone. Rows
    that share a ``doc_id`` count as one document where they meet. An empty table stays empty.

    Equal sets are merged before anything is compared, and a bucket is never expanded into pairs: all its
    members are compared with the one that shares most buckets with others, then, without it, with the
    next, as long as that finds links. In buckets that then still hold more than one component, all members
    of different components are compared, so that no link depends on which document was in the middle.
    """
    work_root(docs.sparkSession)
    sketches = sketch_documents(docs, words).checkpoint()
    distinct = sketches.where("n_shingles > 0").groupBy("content").agg(
        F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
    )
    members = distinct.select("node", F.explode("buckets").alias("group"))
    shared = members.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = members.join(shared.select("group"), "group").checkpoint()
    asked = distinct.select("node", "content").join(members.select("node").distinct(), "node", "left_semi")
    components = connect_groups(members, _full_sets(docs, asked, words).checkpoint(), percent)
    named = distinct.select("content", "node").join(components, "node", "left").select(
        "content", F.coalesce("component", "node").alias("component_id")
    )
    grouped = sketches.where("n_shingles > 0").join(named, "content").select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
