"""Approximate nearest neighbours by a graph over the vectors.

NN-descent starts from neighbours found in small blocks of similar vectors and
improves them with neighbours of neighbours. A query walks the graph from the
vectors of its own block toward nearer ones. An exact check follows, since a
walk misses near vectors where these lie in all directions alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portalpub.llm.joins import broadcast_if_small
from portalpub.session import work_root

BLOCK = 256
PLANES = 24
# Vectors and queries that one group of the exact check compares.
CHECKED_POINTS, CHECKED_QUERIES = 8192, 32768
LINKS = "a bigint, b bigint, nearness float"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of those rows that have a direction: no NULL or non-finite part, not all zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def _unit(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    rows = batch.column(column).flatten().to_numpy().reshape(len(batch), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def _links(owners: list[np.ndarray], others: list[np.ndarray], nearness: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "a": np.concatenate(owners), "b": np.concatenate(others), "nearness": np.concatenate(nearness).astype(np.float32)
    })


def _coded(points: DataFrame, trees: int, seed: int) -> DataFrame:
    """``points`` with ``codes``: for each tree the sides of ``PLANES`` random planes on which they lie."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                unit = _unit(batch)
                codes = np.empty((len(batch), trees), np.int64)
                for tree in range(trees):
                    planes = np.random.default_rng(seed + tree).normal(size=(unit.shape[1], PLANES)).astype(np.float32)
                    codes[:, tree] = (unit @ planes > 0) @ (1 << np.arange(PLANES)[::-1])
                codes = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, trees, dtype=np.int32), codes.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, codes], [*batch.schema.names, "codes"])

    return points.select("node", "vector", "target").mapInArrow(sign, "node bigint, vector array<float>, target boolean, codes array<bigint>")


def _entries(points: DataFrame, asked: DataFrame, seed: int) -> DataFrame:
    """For each of ``asked`` (``a``, ``asked``) a point ``b`` for every beginning that its code shares with a point's.

    The empty beginning is shared by all, so no query goes without.
    """
    begins = F.explode(F.expr(f"transform(sequence(0, {PLANES}), cut -> struct(cut, shiftright(code, cut) as rest))")).alias("begin")
    queries = _coded(asked.select(F.col("a").alias("node"), F.col("asked").alias("vector"), F.lit(False).alias("target")), 1, seed)
    queries = queries.select(F.col("node").alias("a"), F.col("codes")[0].alias("code")).checkpoint()
    held = _coded(points.withColumn("target", F.lit(True)), 1, seed).groupBy(F.col("codes")[0].alias("code")).agg(F.min("node").alias("b"))
    held = held.select("b", begins).groupBy("begin").agg(F.min("b").alias("b"))
    near = queries.select("code").distinct().select("code", begins).join(held, "begin").select("code", "b").distinct()
    return queries.join(near, "code").select("a", "b")


def _block_links(points: DataFrame, trees: int, keep: int, seed: int) -> DataFrame:
    """Links of each point to its nearest in blocks of at most ``BLOCK`` points, one block per tree.

    ``points`` has ``node``, ``vector`` and ``target`` (whether others may link to it). A tree orders points by the sides of
    random planes on which they lie, and cuts that order into blocks, so that no block is ever larger.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = batch.slice(at, BLOCK)
                unit, nodes = _unit(block), block.column("node").to_numpy()
                near = unit @ unit.T
                near[:, ~block.column("target").to_numpy(zero_copy_only=False)] = -2
                near[nodes[:, None] == nodes] = -2  # a block may hold the end of one tree and the start of the next
                best = np.argsort(-near, axis=1)[:, :keep]
                rows = np.repeat(np.arange(len(nodes)), best.shape[1])
                found = near[rows, best.ravel()]
                real = found > -2
                yield _links([nodes[rows[real]]], [nodes[best.ravel()[real]]], [found[real]])

    # Stored, since dealing by range reads its input twice.
    coded = _coded(points, trees, seed).checkpoint()
    dealt = coded.select("node", "vector", "target", F.posexplode("codes").alias("tree", "code"))
    return dealt.repartitionByRange("tree", "code", "node").sortWithinPartitions("tree", "code", "node").mapInArrow(compare, LINKS)


def _first(links: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest ``b`` of every ``a``."""
    ranked = Window.partitionBy("a").orderBy(F.desc("nearness"), "b")
    return links.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= keep).drop("place")


def _nearest(links: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest different ``b`` of every ``a``, and whether each is ``known``: listed as such at least once.

    An ``a`` has a bounded number of links here, so they are dealt by it once for both steps.
    """
    return _first(links.repartition("a").groupBy("a", "b").agg(F.max("nearness").alias("nearness"), F.max("known").alias("known")), keep)


def neighbour_graph(points: DataFrame, keep: int = 20, trees: int = 4, still: float = 0.05, seed: int = 1) -> DataFrame:
    """A graph with links (``a``, ``b``, ``nearness``) from every point to about its ``keep`` nearest.

    ``points`` has ``node`` and ``vector``; all vectors differ. Each round compares the neighbours of every point with one
    another and with the point, and passes on only what is nearer than the farthest neighbour so far. Rounds end when no more
    than a share of ``still`` of all links is new.
    """
    targets = points.withColumn("target", F.lit(True))
    graph = _nearest(_block_links(targets, trees, keep, seed).withColumn("known", F.lit(False)), keep).checkpoint()

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, others, nearness = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
            for group in batch.column("known"):
                group = group.values
                nodes, farthest = group.field("b").to_numpy(), group.field("farthest").to_numpy()
                vectors = pa.RecordBatch.from_arrays([group.field("vector")], ["vector"])
                unit = _unit(vectors)
                near = unit @ unit.T
                np.fill_diagonal(near, -2)
                first, second = np.nonzero(near > farthest[:, None])
                owners.append(nodes[first])
                others.append(nodes[second])
                nearness.append(near[first, second])
            yield _links(owners, others, nearness)

    while True:
        farthest = graph.groupBy("a").agg(F.min("nearness").alias("farthest"))
        known = points.join(farthest, F.col("node") == F.col("a")).select(F.col("node").alias("b"), "vector", "farthest")
        # Of the points that have it as a neighbour a point meets the nearest, as many as it has neighbours.
        turned = _first(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "nearness"), keep)
        pairs = graph.select("a", "b").unionByName(turned.select("a", "b")).distinct().unionByName(
            farthest.select("a", F.col("a").alias("b"))
        )
        groups = pairs.join(known, "b").groupBy("a").agg(F.collect_list(F.struct("b", "vector", "farthest")).alias("known"))
        met = groups.select("known").mapInArrow(introduce, LINKS).withColumn("known", F.lit(False))
        graph = _nearest(graph.withColumn("known", F.lit(True)).unionByName(met), keep).checkpoint()
        links, new = graph.agg(F.count(F.lit(1)), F.count_if(~F.col("known"))).first()
        if new <= still * links:
            return graph.drop("known")


def search_graph(graph: DataFrame, points: DataFrame, queries: DataFrame, width: int = 80, seed: int = 1) -> DataFrame:
    """Walk the graph from each query (``query``, ``vector``) toward nearer points.

    Each step looks at the neighbours of the ``width`` nearest points so far that it hasn't looked at yet, until those are
    all known. Returns up to ``width`` rows (``a``: the query, ``b``, ``nearness``) per query.
    """
    # Queries get numbers below all nodes' own, so that both can share blocks.
    lowest = min(points.agg(F.min("node")).first()[0] or 0, 0)
    highest = max(queries.agg(F.max("query")).first()[0] or 0, 0)
    shift = highest - lowest + 1
    asked = queries.select((F.col("query") - shift).alias("node"), "vector", F.lit(False).alias("target"))
    start = _block_links(points.withColumn("target", F.lit(True)).unionByName(asked), 1, width, seed)
    start = start.join(asked.select(F.col("node").alias("a")), "a", "left_semi").withColumn("a", F.col("a") + shift)
    beam = _first(start, width).withColumn("seen", F.lit(False)).checkpoint()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = np.einsum("ij,ij->i", _unit(batch, "asked"), _unit(batch))
                yield _links([batch.column("a").to_numpy()], [batch.column("b").to_numpy()], [near])

    asked = broadcast_if_small(queries.select(F.col("query").alias("a"), F.col("vector").alias("asked")), 16 + 4 * F.size("asked"))
    # A block may hold nothing but queries, which then have no start yet.
    lost = asked.join(beam, "a", "left_anti").checkpoint()
    if not lost.isEmpty():
        entries = _entries(points, lost, seed).join(points.select(F.col("node").alias("b"), "vector"), "b").join(lost, "a")
        entries = entries.select("a", "b", "asked", "vector").mapInArrow(measure, LINKS)
        beam = beam.unionByName(entries.withColumn("seen", F.lit(False))).checkpoint()
    ahead = beam.where("not seen")
    while not ahead.isEmpty():
        steps = ahead.select("a", F.col("b").alias("via")).join(graph.select(F.col("a").alias("via"), "b"), "via").select("a", "b").distinct()
        fresh = steps.join(beam, ["a", "b"], "left_anti").join(points.select(F.col("node").alias("b"), "vector"), "b").join(asked, "a")
        found = fresh.select("a", "b", "asked", "vector").mapInArrow(measure, LINKS).withColumn("seen", F.lit(False))
        beam = _first(beam.withColumn("seen", F.lit(True)).unionByName(found), width).checkpoint()
        ahead = beam.where("not seen")
    return beam.drop("seen")


def _overlooked(found: DataFrame, points: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Links (``a``, ``b``) from ``queries`` to points at least as near as the last of the ``count`` nearest in ``found``.

    Every query meets every point, in groups of bounded size. Of each group a query keeps its ``count`` nearest at most, so that
    the nearest of all are among the links.
    """
    least = _first(found, count).groupBy("a").agg(F.min("nearness").alias("least"), F.count(F.lit(1)).alias("links"))
    least = least.select(F.col("a").alias("query"), F.when(F.col("links") == count, F.col("least")).alias("least"))
    columns, rows = (table.count() // size + 1 for table, size in ((points, CHECKED_POINTS), (queries, CHECKED_QUERIES)))
    column, row = F.pmod(F.hash("node"), F.lit(columns)), F.pmod(F.hash("query"), F.lit(rows))
    held = points.select("node", "vector", column.alias("column"), F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row"))
    asked = queries.join(least, "query", "left").select(
        "query", "vector", F.coalesce("least", F.lit(-2.0)).alias("least"), row.alias("row"),
        F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"),
    )

    def directions(table: pa.Table) -> np.ndarray:
        rows = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        owners, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(asked) and len(held):
            held = held.sort_by("node")
            nodes, vectors = held["node"].to_numpy(), directions(held)
            for at in range(0, len(asked), BLOCK):
                part = asked.slice(at, BLOCK)
                near = (directions(part) @ vectors.T).round(12)
                # The walk measured in single precision.
                for query, line, least in zip(part["query"].to_numpy(), near, part["least"].to_numpy()):
                    close = np.flatnonzero(line >= least - 1e-5)
                    close = close[np.argsort(-line[close], kind="stable")[:count]]
                    owners.append(np.full(len(close), query))
                    others.append(nodes[close])
        return pa.table({"a": np.concatenate(owners), "b": np.concatenate(others)})

    return asked.groupBy("row", "column").cogroup(held.groupBy("row", "column")).applyInArrow(compare, "a bigint, b bigint")


def _compact(vectors: DataFrame) -> DataFrame:
    """``vectors`` as single-precision numbers from -1 to 1, which keeps their direction and halves what is shuffled."""
    largest = F.array_max(F.transform("vector", F.abs))
    return vectors.withColumn("vector", F.transform("vector", lambda x: (x / largest).cast("float")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` rows of ``vectors`` (``vec_id``, ``embedding``) nearest to each row of ``queries`` by cosine, other than itself.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine of the original vectors in double precision; of
    equally near vectors that with the smaller id comes first. Vectors that are NULL, zero, or hold a NULL or non-finite
    part take no part. Vectors of different length have no cosine, so each length is searched on its own. Equal vectors are
    one point of the graph, and equal queries are searched for once. The result is exact; the time of the check that makes it
    so grows with the number of queries times that of vectors.
    """
    work_root(vectors.sparkSession)
    usable = usable_vectors(vectors).withColumn("content", F.sha2(F.to_json("vector"), 256)).checkpoint()
    asked = usable_vectors(queries).withColumnRenamed("vec_id", "query").dropDuplicates(["query"])
    asked = asked.withColumn("content", F.sha2(F.to_json("vector"), 256)).checkpoint()
    lengths = sorted(row[0] for row in asked.select(F.size("vector")).distinct().collect()) or [0]
    found = [_search_length(*(table.where(F.size("vector") == length) for table in (usable, asked)), count) for length in lengths]
    return reduce(DataFrame.unionByName, found)


def _search_length(usable: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    """Neighbours of ``asked`` (``query``, ``vector``, ``content``) among ``usable`` (``vec_id``, ``vector``, ``content``), all of one length."""
    first = Window.partitionBy("content").orderBy("vec_id")
    copies = usable.select("content", "vec_id").distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= count + 1)
    nodes = copies.groupBy("content").agg(F.min("vec_id").alias("node"), F.array_sort(F.collect_list("vec_id")).alias("ids")).checkpoint()
    points = usable.withColumnRenamed("vec_id", "node").join(nodes, ["content", "node"]).dropDuplicates(["node"]).select("node", "vector").checkpoint()
    single = asked.groupBy("content").agg(F.min("query").alias("searched"))
    equal = asked.join(single, "content").select(F.col("query").alias("query_id"), "searched", "vector").checkpoint()
    asked = equal.where("query_id = searched").select(F.col("searched").alias("query"), "vector")
    compact = _compact(points).checkpoint()
    found = search_graph(neighbour_graph(compact), compact, _compact(asked).checkpoint())
    # One more than asked for, as the query may be among them.
    found = found.select("a", "b").unionByName(_overlooked(found, points, asked, count + 1)).distinct()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                left, right = (batch.column(c).flatten().to_numpy().reshape(len(batch), -1) for c in ("asked", "vector"))
                cosine = (left * right).sum(axis=1) / (np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1)))
                yield pa.RecordBatch.from_pydict({"searched": batch.column("a"), "node": batch.column("b"), "score": cosine})

    scored = (
        found.join(points.withColumnRenamed("node", "b"), "b").join(asked.select(F.col("query").alias("a"), F.col("vector").alias("asked")), "a")
        .select("a", "b", "asked", "vector").mapInArrow(score, "searched bigint, node bigint, score double")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.join(equal.select("query_id", "searched"), "searched").join(nodes.select("node", "ids"), "node").select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("vec_id != query_id").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
