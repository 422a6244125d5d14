"""Links between similar sets that meet in groups, without expanding any group into pairs.

A group is cut into tiles of sets of nearly one size. In each tile the most central set is compared
with the others; what that leaves apart is compared in blocks. A bitmap of each set bounds from above
what two sets can have in common, and only sets that pass that bound are intersected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalpub.llm.components import connected_components

SETS = "size bigint, bits binary, hashes binary"
BLOCK_SETS, BLOCK_RUNS = 4096, 1 << 21  # about so many sets, and hashes in them, come from either side of a comparison in one block


def describe_set(hashes: np.ndarray) -> tuple[int, bytes, bytes]:
    """Size, bitmap and content of a sorted set of 64-bit hashes, as the columns of ``SETS``.

    The bitmap has a power of two of bits, 8 to 16 for each hash, so that a larger one folds into a smaller one.
    """
    width = max(64, 1 << (8 * len(hashes) - 1).bit_length())
    marks = np.zeros(width, bool)
    marks[hashes & np.uint64(width - 1)] = True
    return len(hashes), np.packbits(marks, bitorder="little").tobytes(), hashes.astype("<u8").tobytes()


def _bitmaps(values: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, all folded to the width of the narrowest."""
    words = min(map(len, values)) // 8
    return np.stack([np.bitwise_or.reduce(np.frombuffer(v, np.uint64).reshape(-1, words)) for v in values])


def _may_link(sizes: np.ndarray, bits: np.ndarray, size: int, own: np.ndarray, percent: int) -> np.ndarray:
    """Whether the bitmaps allow each set to be similar enough to one of ``size`` and bitmap ``own``."""
    here = sizes - np.bitwise_count(bits & ~own).sum(axis=-1, dtype=np.int64)
    there = size - np.bitwise_count(own & ~bits).sum(axis=-1, dtype=np.int64)
    common = np.minimum(here, there)
    return 100 * common >= percent * (sizes + size - common)


def _are_linked(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each of ``others`` is similar enough to ``one``, by intersecting the sorted hashes."""
    sizes = np.array([len(o) for o in others])
    runs = np.concatenate(others)
    place = np.minimum(np.searchsorted(one, runs), len(one) - 1)
    common = np.add.reduceat((one[place] == runs).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (sizes + len(one) - common)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough; whole sets are fetched only where the bitmaps allow that."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for size, bits, other, others in zip(*(batch.column(c).to_pylist() for c in ("size_a", "bits_a", "size_b", "bits_b"))):
                own, near = _bitmaps([bits, others])
                kept.append(bool(_may_link(np.array([other]), near[None], size, own, percent)[0]))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("hashes_a"), batch.column("hashes_b"))
            kept = [bool(_are_linked(np.frombuffer(x.as_py(), "<u8"), [np.frombuffer(y.as_py(), "<u8")], percent)[0]) for x, y in both]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def with_sets(rows: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            rows = rows.join(sets.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return rows.select("a", "b", *[f"{c}_{side}" for side in "ab" for c in columns])

    fair = F.expr(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    possible = with_sets(pairs, "size", "bits").where(fair).mapInArrow(bound, "a bigint, b bigint")
    return with_sets(possible, "hashes").mapInArrow(check, "a bigint, b bigint")


def _tiles(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Cut groups into overlapping tiles (``tile``, ``members``, ``node``, ``size``, ``weight``) of sets that can be similar by size.

    Sets that are similar enough lie in one band of sizes or in two that adjoin; tile k holds bands k - 1 and k. Of tiles
    with the same members one is kept. A node's weight is how many others it meets.
    """
    band = F.floor(F.log(F.col("size").cast("double")) / float(np.log(100 / percent)) + 1e-9)
    placed = groups.join(sets.select("node", "size"), "node").select("group", "node", "size", F.explode(F.array(band, band + 1)).alias("band"))
    placed = placed.select(F.xxhash64("group", "band").alias("tile"), "node", "size").distinct().checkpoint()
    mark = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"mark{k}") for k in (1, 2)]
    kept = placed.groupBy("tile").agg(F.count(F.lit(1)).alias("members"), *mark).where("members > 1")
    kept = kept.groupBy("members", "mark1", "mark2").agg(F.min("tile").alias("tile"))
    placed = placed.join(kept.select("tile", "members"), "tile").checkpoint()
    return placed.join(placed.groupBy("node").agg(F.sum("members").alias("weight")), "node").select("tile", "members", "node", "size", "weight").checkpoint()


def _star_links(tiles: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Compare the most central set of each tile with those not connected to it yet.

    Returns the confirmed links and the tiles without their centres, as far as they still hold more than one component.
    """
    placed = tiles.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    still_open = (
        placed.groupBy("tile")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.struct("weight", "node", "component")).alias("hub"))
        .where("low < high")
    )
    compared = placed.join(still_open, "tile").where("node != hub.node").checkpoint()
    pairs = compared.where("component != hub.component").select(
        F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")
    ).distinct()
    return _confirm(pairs, sets, percent).checkpoint(), compared.select("tile", "node", "size", "weight")


def _block_links(tiles: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all similar members of each tile that are in different components.

    In each tile the members outside its largest component meet all members. Both sides are dealt into blocks, and every two
    blocks are compared on their own, so that no task holds a whole large tile. Bitmaps are compared first; only sets that
    may be linked to one of another component are then fetched whole.
    """

    def blocks(members: str, runs: str):
        return F.expr(f"cast(greatest(ceil(({members}) / {BLOCK_SETS}), ceil(({runs}) / {BLOCK_RUNS})) as int)")

    placed = tiles.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = placed.groupBy("tile", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("runs"))
    still_open = (
        parts.groupBy("tile")
        .agg(F.sum("n").alias("n"), F.sum("runs").alias("runs"), F.max(F.struct("n", "runs", "component")).alias("main"))
        .where("n > main.n")
        .select("tile", F.col("main.component").alias("main"), blocks("n - main.n", "runs - main.runs").alias("few"), blocks("n", "runs").alias("all"))
    )
    meets = F.expr("""array_union(
        transform(sequence(0, few - 1), i -> struct(i as i, cast(pmod(xxhash64(node), all) as int) as j)),
        if(component = main, array(), transform(sequence(0, all - 1), j -> struct(cast(pmod(xxhash64(node), few) as int) as i, j as j)))
    )""")
    dealt = placed.join(still_open, "tile").select("tile", "node", "component", F.explode(meets).alias("block"))

    def unpack(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        nodes, component, sizes = (block.column(c).to_numpy() for c in ("node", "component", "size"))
        return nodes, component, sizes, _bitmaps(block.column("bits").to_pylist())

    def preselect(block: pa.Table) -> pa.Table:
        nodes, component, sizes, bits = unpack(block)
        near = [(_may_link(sizes, bits, sizes[k], bits[k], percent) & (component != component[k])).any() for k in range(len(nodes))]
        return block.select(["tile", "node", "component", "block"]).filter(pa.array(near, pa.bool_()))

    def compare(block: pa.Table) -> pa.Table:
        nodes, component, sizes, bits = unpack(block)
        members = [np.frombuffer(value, "<u8") for value in block.column("hashes").to_pylist()]
        free, left, right = np.ones(len(nodes), bool), [nodes[:0]], [nodes[:0]]
        for start in range(len(nodes)):
            reached = [start] if free[start] else []
            free[start] = False
            while reached:
                at = reached.pop()
                near = np.flatnonzero(free & (component != component[at]) & _may_link(sizes, bits, sizes[at], bits[at], percent))
                if len(near):
                    near = near[_are_linked(members[at], [members[k] for k in near], percent)]
                free[near] = False
                reached.extend(near.tolist())
                left.append(np.repeat(nodes[at], len(near)))
                right.append(nodes[near])
        return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})

    # Comparing takes long for few bytes, so a fixed number of partitions keeps Spark from merging them.
    tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    possible = dealt.join(sets.select("node", "size", "bits"), "node").repartition(tasks, "tile", "block").groupBy("tile", "block").applyInArrow(
        preselect, "tile bigint, node bigint, component bigint, block struct<i: int, j: int>"
    )
    return possible.join(sets, "node").repartition(tasks, "tile", "block").groupBy("tile", "block").applyInArrow(compare, "a bigint, b bigint").checkpoint()


def connect_groups(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of sets that are linked and share a group, as ``node`` and ``component`` (its least node).

    ``groups`` has BIGINT ``group`` and ``node``; ``sets`` (``node`` and the columns of ``SETS``) is read often, so it should be
    stored. Two sets are linked if ``percent`` of their union is common to both. Nodes without a link are left out.

    Centres are compared as long as that finds many links. In tiles that then still hold more than one component all members of
    different components are compared, so that no link depends on which set was in the middle. The largest tile of each node
    comes first, since what it joins closes many of the others.
    """
    tiles = _tiles(groups, sets, percent)
    components = sets.select("node", F.col("node").alias("component")).limit(0)
    total, left = 0, tiles

    def add(found: DataFrame) -> int:
        nonlocal total, components
        count = found.count()
        if count:
            total += count
            known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
            components = connected_components(known.unionByName(found.select("a", "b"))).checkpoint()
        return count

    while True:
        found, left = _star_links(left, components, sets, percent)
        if 20 * add(found) <= total:
            break
    largest = tiles.groupBy("node").agg(F.max(F.struct("members", "tile")).alias("best")).select("best.tile").distinct().checkpoint()
    for how in ("left_semi", "left_anti"):
        add(_block_links(tiles.join(largest, "tile", how), components, sets, percent))
    return components
