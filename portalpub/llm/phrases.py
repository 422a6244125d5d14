"""Phrases whose words occur together more often than chance allows, counted exactly.

Texts are dealt into shards, each with an FM-index over its word numbers: the Burrows-Wheeler transform of the word
sequence. Frequent phrases are intervals of it. They are extended backward by one word at a time in every shard, and the
counts of all shards are summed before the next word, so that only phrases that are frequent overall grow further.

Nearly all words and extensions are rare. So that these needn't meet, all shards first add up their counts by a few bits of
hashes: where such a sum stays below the least count, so does each phrase in it. Only the others are counted by themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portalpub.llm.joins import broadcast_if_small
from portalpub.llm.text_hashes import WordHasher, mix
from portalpub.session import new_run_dir, work_root
from portalpub.sources.files import exists, open_filesystem, qualified

SHARD_BYTES = 8 << 20
SHARD = "shard bigint, lang string, total bigint, transform binary, width int, words array<struct<word: string, lo: int, n: int>>"
SUMS = "slice int, places binary, counts binary"
INTERVALS = "id bigint, first bigint, rest bigint, a bigint, lo int, n int, named boolean, shard bigint"
BREAKS, SPACES = b".,;:!?\n\v\f\r", b" \t"


def word_sequence(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The different words of ``texts``, and all words in order as numbers from 1, with 0 after each piece of a text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    lower = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    cuts = np.isin(data, np.frombuffer(BREAKS, np.uint8))
    inside = ~(cuts | np.isin(data, np.frombuffer(SPACES, np.uint8)))
    before = np.concatenate([[False], inside[:-1]])
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(~inside & before)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(lower[inside])])
    coded = words.dictionary_encode()
    numbers = coded.indices.to_numpy().astype(np.int64) + 1
    piece = np.cumsum(cuts)[starts] if len(starts) else starts
    ends_piece = np.concatenate([piece[1:] != piece[:-1], [True]]) if len(starts) else np.zeros(0, bool)
    sequence = np.zeros(len(numbers) + int(ends_piece.sum()), np.int64)
    sequence[np.arange(len(numbers)) + np.cumsum(ends_piece) - ends_piece] = numbers
    return coded.dictionary, sequence


def transform(sequence: np.ndarray, depth: int) -> np.ndarray:
    """The number before every place of ``sequence``, with the places sorted by the ``depth`` numbers that start there."""
    ranks, known = sequence, 1
    while known < depth:
        step = min(known, depth - known)
        following = np.concatenate([ranks[step:], np.zeros(step, np.int64)])[: len(ranks)]
        ranks = np.unique(ranks * (int(ranks.max(initial=0)) + 1) + following, return_inverse=True)[1]
        known += step
    return np.roll(sequence, 1)[np.argsort(ranks, kind="stable")]


def extend(bwt: np.ndarray, lo: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All backward extensions of disjoint intervals: which interval, the number before it, and the new interval's start and length.

    A number's k-th place in the transform leads to the k-th place that starts with it.
    """
    leads = np.empty(len(bwt), np.int64)
    leads[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    owner = np.repeat(np.arange(len(lo)), n)
    places = np.arange(len(owner)) + np.repeat(lo - np.cumsum(n) + n, n)
    found, first, count = np.unique(owner * (int(bwt.max(initial=0)) + 1) + bwt[places], return_index=True, return_counts=True)
    return owner[first], bwt[places[first]].astype(np.int64), leads[places[first]], count


def _sums(hashes: np.ndarray, n: np.ndarray, bits: int, least: int) -> pa.RecordBatch:
    """One shard's counts ``n`` by the first ``bits`` bits of ``hashes``, in slices of 65,536 places."""
    order = np.argsort(hashes)
    places = hashes[order] >> np.uint64(64 - bits)
    counts = np.minimum(n[order], least).astype("<u4")
    slices, heads = np.unique(places >> np.uint64(16), return_index=True)
    low = places.astype("<u2")
    parts = list(zip(heads, [*heads[1:], len(places)]))
    return pa.RecordBatch.from_arrays([
        pa.array(slices.astype(np.int32)), pa.array([low[a:b].tobytes() for a, b in parts], pa.binary()), pa.array([counts[a:b].tobytes() for a, b in parts], pa.binary()),
    ], names=["slice", "places", "counts"])


def _store_frequent_places(sums: DataFrame, least: int, name: str) -> str:
    """Add up the ``sums`` of all shards, write which places reach ``least`` as bitmaps, and return their folder."""

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(1 << 16)
        for places, counts in zip(rows.column("places"), rows.column("counts")):
            total += np.bincount(np.frombuffer(places.as_py(), "<u2"), np.frombuffer(counts.as_py(), "<u4"), 1 << 16)
        return pa.table({"slice": rows.column("slice")[:1].cast(pa.int32()), "bitmap": pa.array([np.packbits(total >= least).tobytes()], pa.binary())})

    spark = sums.sparkSession
    path = qualified(spark, new_run_dir(spark, name))
    sums.groupBy("slice").applyInArrow(add, "slice int, bitmap binary").write.parquet(path)
    return path


class FrequentPlaces:
    """Tells of hashes whether the places that :func:`_store_frequent_places` wrote to ``folder`` allow them to be frequent."""

    def __init__(self, folder: str, bits: int):
        filesystem, inner = open_filesystem(folder)
        self.bits, self.bitmap = bits, np.zeros((1 << (bits - 16), 1 << 13), np.uint8)
        stored = pq.read_table(inner, filesystem=filesystem)
        for number, bitmap in zip(stored.column("slice").to_pylist(), stored.column("bitmap")):
            self.bitmap[number] = np.frombuffer(bitmap.as_py(), np.uint8)
        self.bitmap = self.bitmap.ravel()

    def allow(self, hashes: np.ndarray) -> np.ndarray:
        places = hashes >> np.uint64(64 - self.bits)
        return (self.bitmap[places >> np.uint64(3)] << (places & np.uint64(7)).astype(np.uint8)) & 128 > 0


def _word_hashes(words: pa.Array, lang: str) -> np.ndarray:
    """Hashes of the different words of a language."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    text = np.frombuffer(data, np.uint8) if len(words) else np.zeros(0, np.uint8)
    return mix(WordHasher().hashes(text, offsets[:-1], offsets[1:])[0] ^ np.uint64(zlib.crc32(lang.encode())))


def _by_shard(docs: DataFrame, describe: Callable[[str, list[bytes], int], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``describe`` says of each shard: about ``SHARD_BYTES`` of text in one language; a larger text has a shard of its own."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, sizes, number = {}, {}, 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = (text.as_py() or "").encode()
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text) + 1
                if sizes[lang] >= SHARD_BYTES:
                    yield describe(lang, waiting.pop(lang), number)
                    number += 1
                    del sizes[lang]
        for lang, texts in waiting.items():
            yield describe(lang, texts, number)
            number += 1

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(deal, schema)


def _shards(docs: DataFrame, depth: int, least: int, bits: int) -> DataFrame:
    """Indexes of all shards. Words that are rare in all of them together end a piece of text, as no frequent phrase holds one."""
    names = to_arrow_schema(StructType.fromDDL(SHARD)).names

    def count(lang: str, texts: list[bytes], number: int) -> pa.RecordBatch:
        words, sequence = word_sequence(texts)
        return _sums(_word_hashes(words, lang), np.bincount(sequence, minlength=len(words) + 1)[1:], bits, least)

    folder = _store_frequent_places(_by_shard(docs, count, SUMS), least, "words")

    def index(lang: str, texts: list[bytes], number: int) -> pa.RecordBatch:
        from pyspark import TaskContext

        words, sequence = word_sequence(texts)
        total = int(np.count_nonzero(sequence))
        kept = FrequentPlaces(folder, bits).allow(_word_hashes(words, lang))
        words = words.filter(pa.array(kept))
        sequence = np.concatenate([[0], np.where(kept, np.cumsum(kept), 0)])[sequence]
        sequence = sequence[(sequence > 0) | (np.roll(sequence, 1) > 0)]
        bwt = transform(sequence, depth)
        counts = np.bincount(sequence, minlength=len(words) + 1)
        width = next(w for w in (2, 4) if len(words) < 1 << (8 * w))
        listed = pa.StructArray.from_arrays(
            [words.cast(pa.large_string()).cast(pa.string()), pa.array((np.cumsum(counts) - counts)[1:], pa.int32()), pa.array(counts[1:], pa.int32())], ["word", "lo", "n"]
        )
        offsets = pa.array([0, len(listed)], pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 24) + number]), pa.array([lang]), pa.array([total]),
            pa.array([bwt.astype(f"<u{width}").tobytes()], pa.binary()), pa.array([width], pa.int32()), pa.ListArray.from_arrays(offsets, listed),
        ], names=names)

    return _by_shard(docs, index, SHARD)


def _store_by_shard(rows: DataFrame, name: str) -> str:
    """Write ``rows`` as one small table per ``shard`` and return their folder."""
    spark = rows.sparkSession
    path = qualified(spark, new_run_dir(spark, name))
    rows.repartition("shard").write.partitionBy("shard").parquet(path)
    return path


def _extended(shards: DataFrame, words: str, intervals: str, least: int, bits: int, name: str) -> DataFrame:
    """Intervals of one word more: that ``first`` word, the phrase (``rest``) that it precedes, ``shard``, ``lo`` and ``n``.

    The tables of each shard's frequent ``words`` and ``intervals`` are read beside its index, so that no index is ever shuffled.
    Of the phrases that occur less than ``least`` times in all shards together, few are left.
    """

    def beside(folder: str, shard: int) -> pa.Table | None:
        filesystem, inner = open_filesystem(f"{folder}/shard={shard}")
        return pq.read_table(inner, filesystem=filesystem, partitioning=None) if exists(f"{folder}/shard={shard}") else None

    def extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """Each shard, the hashes of its extended phrases, and their first words, rests, starts and lengths."""
        for batch in batches:
            for row in range(len(batch)):
                shard, width = batch.column("shard")[row].as_py(), batch.column("width")[row].as_py()
                known, asked = beside(words, shard), beside(intervals, shard)
                if known is None or asked is None:
                    continue
                bwt = np.frombuffer(batch.column("transform")[row].as_py(), f"<u{width}")
                word = np.full(int(bwt.max(initial=0)) + 1, -1, np.int64)
                word[known.column("number").to_numpy()] = known.column("id").to_numpy()
                lo, n, phrase = (asked.column(c).to_numpy().astype(np.int64) for c in ("lo", "n", "id"))
                owner, before, start, count = extend(bwt, lo, n)
                kept = word[before] >= 0
                first, rest = word[before[kept]], phrase[owner[kept]]
                yield shard, mix(mix(first.astype(np.uint64)) + rest.astype(np.uint64)), [first, rest, start[kept], count[kept]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, columns in extensions(batches):
            yield _sums(hashes, columns[-1], bits, least)

    indexes = shards.select("shard", "transform", "width")
    folder = _store_frequent_places(indexes.mapInArrow(count, SUMS), least, name)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = FrequentPlaces(folder, bits)
        for shard, hashes, columns in extensions(batches):
            kept = frequent.allow(hashes)
            first, rest, lo, n = (c[kept] for c in columns)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(np.full(len(n), shard), pa.int64()), "first": first, "rest": rest, "lo": pa.array(lo, pa.int32()), "n": pa.array(n, pa.int32()),
            })

    return indexes.mapInArrow(select, "shard bigint, first bigint, rest bigint, lo int, n int")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[list[DataFrame], DataFrame]:
    """All phrases of 1 to ``longest`` words that occur at least ``least`` times in their language, one table per length.

    Each has ``id``, ``lang``, ``phrase`` and ``a`` (its count), ``heads`` and ``tails`` (the counts of its first k words and of the
    rest, for each k), ``rest`` and ``front`` (the phrases of one word less that end and begin it). The second result is the
    number of all words (``total``) of each language.
    """
    work_root(docs.sparkSession)
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Each place then stands for far fewer words than ``least``, up to 2^28 places; with more text it only tells less.
    bits = min(max((4 * size // least).bit_length(), 16), 28)
    shards = _shards(docs, longest, least, bits).checkpoint()
    words = shards.select("shard", "lang", F.posexplode("words").alias("number", "entry")).select("shard", "lang", F.col("number") + 1, "entry.*").toDF(
        "shard", "lang", "number", "phrase", "lo", "n")
    totals = shards.groupBy("lang").agg(F.sum("total").alias("total")).checkpoint()
    none = F.array().cast("array<bigint>")
    # All shards' entries of a word meet once; the least of their numbers is the word's id.
    entries = words.withColumn("entry", F.monotonically_increasing_id())
    same = Window.partitionBy("lang", "phrase")
    entries = entries.withColumn("a", F.sum("n").over(same)).withColumn("id", F.min("entry").over(same)).where(F.col("a") >= least).checkpoint()
    single = entries.where("entry = id").select(
        "id", "lang", "phrase", "a", none.alias("heads"), none.alias("tails"), F.lit(None).cast("bigint").alias("rest"), F.lit(None).cast("bigint").alias("front")
    ).checkpoint()
    known = entries.select("shard", "number", "id", "lo", "n")
    known = intervals = _store_by_shard(known, "phrases-1")
    tables = [single]
    for length in range(2, longest + 1):
        # As with words, all shards' intervals of a phrase meet once, and the least of their numbers is its id.
        found = _extended(shards, known, intervals, least, bits, f"places-{length}").withColumn("entry", F.monotonically_increasing_id())
        same = Window.partitionBy("first", "rest")
        found = found.withColumn("a", F.sum("n").over(same)).withColumn("id", F.min("entry").over(same)).where(F.col("a") >= least)
        intervals = _store_by_shard(found.select("id", "first", "rest", "a", "lo", "n", (F.col("entry") == F.col("id")).alias("named"), "shard"), f"phrases-{length}")
        counted = spark.read.schema(INTERVALS).parquet(intervals).where("named").select("id", "first", "rest", "a")
        shorter = tables[-1]
        rests = shorter.select(F.col("id").alias("rest"), "lang", F.col("phrase").alias("ending"), F.col("a").alias("rest_a"), "tails", F.col("front").alias("middle"))
        begins = single.select(F.col("id").alias("first"), F.col("phrase").alias("beginning"))
        rows = counted.join(rests, "rest").join(begins, "first")
        # The front is known by its own first word and rest: those of this phrase, each without the last word.
        fronts = shorter.select(F.col("id").alias("front"), F.col("a").alias("front_a"), "heads", *([F.col("id").alias("first")] if length == 2 else [
            F.col("first").alias("first"), F.col("rest").alias("middle")]))
        rows = rows.join(fronts, ["first"] if length == 2 else ["first", "middle"])
        tables.append(rows.select(
            "id", "lang", F.concat_ws(" ", "beginning", "ending").alias("phrase"), "a",
            F.concat("heads", F.array("front_a")).alias("heads"), F.concat(F.array("rest_a"), "tails").alias("tails"), "rest", "front", "first", "rest_a", "front_a",
        ).checkpoint())
    return tables, totals


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of 2 to ``longest`` words of each language among those that occur ``least`` times.

    ``docs`` has ``lang`` and ``text``; other columns are ignored. Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (how often it
    occurs), ``l`` and ``r`` (how often the parts of its weakest cut do), ``n`` (all words of the language) and ``score``,
    floor(1000 * a * n / (l * r)). Phrases that occur only inside one and the same longer phrase are left out.

    A phrase lies between marks (``.,;:!?`` and line ends) and its words between spaces and tabs; A to Z count as a to z. NULL
    ``lang`` is ``und``, NULL text is empty, repeated rows count as often as they occur. An empty table has no phrases.
    """
    tables, totals = frequent_phrases(docs, least, longest)
    wide = F.expr("""array_min(transform(sequence(0, size(heads) - 1), k -> struct(
        cast(cast(1000 * cast(a as decimal(18,0)) as decimal(20,0)) * cast(total as decimal(18,0)) as decimal(38,0))
            div (cast(heads[k] as decimal(19,0)) * cast(tails[k] as decimal(19,0))) as score, k as k, heads[k] as l, tails[k] as r)))""")
    candidates = None
    for table, longer in zip(tables[1:], [*tables[2:], None]):
        if longer is not None:
            inside = longer.where("a = rest_a").select(F.col("rest").alias("id")).unionByName(longer.where("a = front_a").select(F.col("front").alias("id")))
            table = table.join(inside, "id", "left_anti")
        part = table.select("lang", "phrase", "a", "heads", "tails")
        candidates = part if candidates is None else candidates.unionByName(part)
    scored = candidates.join(broadcast_if_small(totals, 16 + F.octet_length("lang")), "lang").withColumn("cut", wide).select(
        "lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("total").alias("n"), F.col("cut.score").alias("score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
