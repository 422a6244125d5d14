"""Finding passages of benchmark items in a corpus, in DataFrame operations alone.

Every run of ten words of an item is a window. A document holds a window only if it
holds the window's rarest word, so each window is looked up by that word: the words of
the corpus are matched against a table of rarest words, the place of the word in the
window gives the only place where the window can lie, and there all of it is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalpub.llm.joins import broadcast_if_small, numbered
from portalpub.session import work_root

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, A to Z as a to z."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Distinct windows (``window_no``, ``window``) with the items that hold each, one row per pair."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("words")).where("size(words) > 0")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))))
    return (
        items.select("item_id", "words", start.alias("start"))
        .select("item_id", F.slice("words", F.col("start"), length).alias("window"))
        .distinct()
        .withColumn("window_no", F.xxhash64("window"))
        .checkpoint()
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """What each row of ``docs`` (``doc_id``, ``text``) holds of the items of ``benchmark`` (``item_id``, ``text``).

    An item of fewer than ``length`` words, but not none, is one window. Returns ``doc_id``, ``n_words``,
    ``hits`` (the runs of words covered by occurrences of windows, as structs of ``start`` and ``stop`` counted
    from 0, apart from each other) and ``items`` (ids of the items with an occurring window, as sorted
    strings). NULL text has no words; items that are NULL in either column match nothing; each row has its own
    hits, also where its ``doc_id`` is NULL or repeated. An empty table on either side gives no hits.
    """
    work_root(docs.sparkSession)
    docs = numbered(docs.select("doc_id", "text"))
    pairs = _windows(benchmark.where("item_id is not null and text is not null"), length)
    windows = pairs.select("window_no", "window").distinct()
    texts = docs.select("row_no", words_of("text").alias("words"))
    # How often each word of a window occurs in the whole corpus.
    places = windows.select("window_no", F.posexplode("window").alias("place", "word"))
    vocabulary = places.select("word").distinct()
    corpus_words = texts.select(F.explode_outer("words").alias("word"))
    counts = corpus_words.join(broadcast_if_small(vocabulary, F.octet_length("word") + 16), "word").groupBy("word").count()
    rarest = places.join(counts, "word").groupBy("window_no").agg(F.min(F.struct("count", "word", "place")).alias("rarest"))
    keys = windows.join(rarest, "window_no").select(
        F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"), "window_no", "window", F.size("window").alias("window_words")
    ).checkpoint()
    # The words array stays a reference until a word has matched, so only candidates are copied.
    start = F.col("at") - F.col("place")
    hits = (
        texts.select("row_no", "words", F.posexplode_outer("words").alias("at", "word"))
        .join(broadcast_if_small(keys, F.octet_length("word") + 16 * F.col("window_words") + 64), "word")
        .where((start >= 0) & (start + F.col("window_words") <= F.size("words")))
        .where(F.slice("words", start + 1, F.col("window_words")) == F.col("window"))
        .select("row_no", start.alias("start"), (start + F.col("window_words")).alias("stop"), "window_no")
        .checkpoint()
    )
    covered = hits.groupBy("row_no").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("runs")).select(
        "row_no", F.expr("""
            aggregate(runs, cast(array() as array<struct<start: int, stop: int>>), (done, run) ->
              if(size(done) > 0 and element_at(done, -1).stop >= run.start,
                 concat(slice(done, 1, size(done) - 1), array(named_struct(
                   'start', element_at(done, -1).start, 'stop', greatest(element_at(done, -1).stop, run.stop)))),
                 concat(done, array(run))))""").alias("hits")
    )
    held = (
        hits.select("row_no", "window_no").distinct()
        .join(pairs.select("window_no", "item_id"), "window_no")
        .groupBy("row_no").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    found = covered.join(held, "row_no")
    n_words = F.coalesce(F.size(F.array_remove(F.split("text", BETWEEN_WORDS), "")), F.lit(0)).cast("bigint")
    return docs.select("row_no", "doc_id", n_words.alias("n_words")).join(found, "row_no", "left").select(
        "doc_id", "n_words",
        F.coalesce("hits", F.expr("cast(array() as array<struct<start: int, stop: int>>)")).alias("hits"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
    )
