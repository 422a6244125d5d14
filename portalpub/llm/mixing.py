"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalpub.llm.prefix_sums import running_totals
from portalpub.session import work_root

SPACE = r"[\x20\x09-\x0D]+"


def count_words(text: str) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: int) -> DataFrame:
    """How many words to take of each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. The sources, in code
    point order with NULL last, get ``weights`` in turn and divide ``share`` times the
    total size by them. No target exceeds ``most`` times its source's size; what a source
    can't take is divided among the others by weight. Returns ``sizes`` plus ``source_no``
    and ``target`` (a double). Sources without words get 0.
    """
    one = F.lit(1).cast("bigint")
    ranked = running_totals(
        sizes.select("source", "source_size", F.col("source").isNull().alias("last"), one.alias("one")), ["last", "source"], ["one"]
    )
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("before_one") % len(weights) + 1).cast("int"))
    weighed = ranked.select(
        "source", "source_size", F.col("before_one").alias("source_no"),
        weight.cast("bigint").alias("weight"), (F.col("source_size") * most).alias("limit"),
    ).withColumn("ratio", F.col("limit") / F.col("weight")).checkpoint()
    whole = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    budget, weight_sum = (whole[0] or 0) * share, whole[1] or 0
    # By rising limit per weight, a source is at its limit if an equal share of what is left would exceed it.
    filled = running_totals(weighed, ["ratio"], ["limit", "weight"])
    full = (budget - F.col("before_limit")) * F.col("weight") >= F.col("limit") * (weight_sum - F.col("before_weight"))
    filled = filled.withColumn("full", full).checkpoint()
    taken = filled.where("full").agg(F.sum("limit"), F.sum("weight")).first()
    level = (budget - (taken[0] or 0)) / max(weight_sum - (taken[1] or 0), 1)
    return filled.select(
        "source", "source_size", "source_no",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level).cast("double").alias("target"),
    )


def plan_mixture(docs: DataFrame, weights: list[int] = [3, 1, 2], share: float = 1.5, most: int = 2, seed: int = 7) -> DataFrame:
    """How many words a mixture takes of each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Each source is shuffled by a hash of ``doc_id`` and taken from the start until its
    target is reached exactly: whole passes first, then the rows before the cut, and of
    the row at the cut the words that are left. Returns per row ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target``, ``taken``, ``passes`` (whole passes over
    the source), ``place`` (the hash) and ``extra`` (whether most of the row lies before the
    cut). The same rows give the same result in every run. NULL or empty text has no words and
    nothing is taken of it; NULL is a source of its own; repeated rows count each.
    """
    work_root(docs.sparkSession)
    rows = docs.select(
        "doc_id", "source", count_words("text").alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("place")
    ).checkpoint()
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most).checkpoint()
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint")
    placed = running_totals(
        rows.alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.*", "source_size", "source_no", "target", passes.alias("passes")),
        ["place", "doc_id", "size"], ["size"], ["source_no"],
    )
    left = F.floor("target") - F.col("passes") * F.col("source_size") - F.col("before_size")
    return placed.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))).alias("taken"),
        "passes", "place", ((F.col("size") > 0) & (2 * left >= F.col("size"))).alias("extra"),
    )


def mix(docs: DataFrame, weights: list[int] = [3, 1, 2], share: float = 1.5, most: int = 2, seed: int = 7) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as :func:`plan_mixture` takes it.

    Documents stay whole: the one at a source's cut is in if most of it lies before the cut.
    Only the cuts, one row per source, are joined to the texts. Rows without words stay once.
    """
    plan = plan_mixture(docs, weights, share, most, seed)
    cuts = plan.groupBy("source").agg(
        F.max("passes").alias("passes"), F.max(F.when(F.col("extra"), F.col("place"))).alias("cut")
    ).checkpoint()
    extra = F.coalesce(F.xxhash64("d.doc_id", F.lit(seed)) <= F.col("c.cut"), F.lit(False)).cast("int")
    copies = F.when(count_words("d.text") > 0, F.col("c.passes").cast("int") + extra).otherwise(1)
    return (
        docs.alias("d")
        .join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
        .select("d.*", F.explode(F.array_repeat(F.lit(0), copies)).alias("mixture_copy"))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
