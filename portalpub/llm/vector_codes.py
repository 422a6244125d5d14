"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of a small codebook.

The codebooks are fitted by Lloyd's rounds in whole numbers. A part whose entry stayed where it was keeps its stored
distance and is compared only with the entries that moved; all other parts are compared with every entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.session import new_run_dir
from portalpub.sources.files import open_filesystem, qualified

SCALE = 4096
LARGEST = 1 << 16  # of a component, so that squared distances fit 64 bits
STATE = "vec_id bigint, label string, whole array<int>, codes binary, distances array<bigint>"
_ROWS = 4096


def _part_edges(length: int, parts: int) -> list[int]:
    return [k * length // parts for k in range(parts + 1)]


def _squares(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every entry, exactly."""
    return ((rows[:, None, :] - entries[None]) ** 2).sum(axis=2)


def assign_part(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring ``codes`` and ``distances`` of ``rows`` up to date, in place; of equally near entries the first counts.

    They must be right for the entries before some of them ``moved``, or have codes whose entries moved.
    """
    stale = moved[codes]
    if stale.any():
        near = _squares(rows[stale], entries)
        codes[stale] = near.argmin(axis=1)
        distances[stale] = near.min(axis=1)
    for entry in np.flatnonzero(moved):
        near = ((rows - entries[entry]) ** 2).sum(axis=1)
        better = ~stale & ((near < distances) | ((near == distances) & (entry < codes)))
        codes[better], distances[better] = entry, near[better]


def _assigned(state: DataFrame, books: list[np.ndarray], moved: list[np.ndarray]) -> DataFrame:
    edges = np.cumsum([0, *(b.shape[1] for b in books)])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                whole = part.column("whole").flatten().to_numpy().reshape(len(part), -1).astype(np.int64)
                codes = np.frombuffer(b"".join(part.column("codes").to_pylist()), np.uint8).reshape(len(part), -1).astype(np.int64)
                distances = part.column("distances").flatten().to_numpy().reshape(len(part), -1).copy()
                for k, book in enumerate(books):
                    own_codes, own_distances = codes[:, k].copy(), distances[:, k].copy()
                    assign_part(whole[:, edges[k] : edges[k + 1]], book, moved[k], own_codes, own_distances)
                    codes[:, k], distances[:, k] = own_codes, own_distances
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id"), part.column("label"), part.column("whole"),
                    pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()), pa.array(list(distances), pa.list_(pa.int64())),
                ], ["vec_id", "label", "whole", "codes", "distances"])

    return state.mapInArrow(assign, STATE)


def _centres(state: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry's parts averaged and rounded down; entries without parts stay."""
    edges = np.cumsum([0, *(b.shape[1] for b in books)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            if len(batch):
                whole = batch.column("whole").flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)
                codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(len(batch), -1)
                for k, total in enumerate(sums):
                    for entry in range(len(total)):
                        members = whole[codes[:, k] == entry, edges[k] : edges[k + 1]]
                        total[entry] += [len(members), *members.sum(axis=0)]
        part, entry = np.concatenate([np.stack([np.full(len(s), k), np.arange(len(s))]) for k, s in enumerate(sums)], axis=1)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
            "sums": pa.array([row for s in sums for row in s], pa.list_(pa.int64())),
        })

    # One number for each component of each entry, whatever the number of vectors.
    totals = (
        state.select("whole", "codes").mapInArrow(add, "part int, entry int, sums array<bigint>")
        .select("part", "entry", F.posexplode("sums").alias("position", "value"))
        .groupBy("part", "entry", "position").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    )
    found = {(r.part, r.entry, r.position): int(r.value) for r in totals.collect()}
    centres = [book.copy() for book in books]
    for (k, entry, position), value in found.items():
        if position and found[k, entry, 0]:
            centres[k][entry, position - 1] = value // found[k, entry, 0]
    return centres


def _fit(spark: SparkSession, rows: DataFrame, length: int, parts: int, entries: int, rounds: int) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of vectors of one ``length``, and the codebooks. Each round's state replaces the one before the last."""
    folder = qualified(spark, new_run_dir(spark, "codes"))
    edges = _part_edges(length, parts)
    first = np.array([r.whole for r in rows.orderBy("vec_id", "whole").select("whole").limit(entries).collect()], np.int64)
    books = [first[:, a:b] for a, b in zip(edges, edges[1:])]
    moved = [np.ones(len(first), bool)] * parts
    state = rows.select("*", F.lit(bytes(parts)).alias("codes"), F.array_repeat(F.lit(0).cast("bigint"), parts).alias("distances"))
    for turn in range(rounds + 1):
        _assigned(state, books, moved).write.parquet(f"{folder}/{turn}")
        state = spark.read.schema(STATE).parquet(f"{folder}/{turn}")
        if turn:
            filesystem, inner = open_filesystem(f"{folder}/{turn - 1}")
            filesystem.delete_dir(inner)
        if turn < rounds:
            centres = _centres(state, books)
            moved = [(new != old).any(axis=1) for new, old in zip(centres, books)]
            books = centres
            if not any(m.any() for m in moved):
                break
    return state, books


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, dict[int, list[np.ndarray]]]:
    """Fit codebooks to all vectors and encode each as one entry number (a byte) per part.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Returns the codes (``vec_id``, ``label`` as
    text, ``length``, ``codes``, and ``error``: the squared distance to what the codes stand for) and the codebooks of every length.

    Components become whole numbers, floor(4096 * x). Vectors are cut into ``parts`` runs of components, as equal as the length
    allows. A codebook starts as the parts of the vectors with the least ids (of one id, those with the least components first),
    and is improved ``rounds`` times. Fewer vectors than ``entries`` make a smaller codebook.

    Rows whose vector is NULL or holds a NULL or non-finite component are left out. Vectors of different lengths have codebooks of
    their own. Repeated rows are encoded as often as they occur. An empty table stays empty. Components of 65,536 or more are refused.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    whole = F.transform(vector, lambda x: F.when(F.abs(x) < LARGEST, F.floor(x * SCALE)).otherwise(
        F.raise_error(F.lit(f"embedding has a component of {LARGEST} or more"))).cast("int"))
    rows = vectors.where(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), whole.alias("whole")
    )
    lengths = sorted(r[0] for r in rows.select(F.size("whole")).distinct().collect())
    encoded, books = None, {}
    for length in lengths or [0]:
        state, books[length] = _fit(spark, rows.where(F.size("whole") == length), length, parts, entries, rounds) if lengths else (
            rows.select("*", F.lit(b"").alias("codes"), F.array().cast("array<bigint>").alias("distances")), [])
        error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda total, x: total + x)
        part = state.select("vec_id", "label", F.lit(length).alias("length"), "codes", error.alias("error"))
        encoded = part if encoded is None else encoded.unionByName(part)
    return encoded, books
