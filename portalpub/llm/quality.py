"""Which documents to leave out: low quality or toxic.

What a document itself says is combined with what is known of its site, level
by level: the share of bad documents of a path is shrunk toward that of its
host, and a host's toward that of all documents, the more the fewer documents
it has. All shares come from grouped aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalpub.llm.text_hashes import WordHasher, mix, shingles, text_batches
from portalpub.session import work_root

FAULTS = ["low_quality", "toxic"]
# Beside whole words, their first four to six and last two and three bytes are terms.
PARTS = (4, 5, 6, -2, -3)
ORDERS = 4  # in which labelled documents are compared to find copies
PURITY = 0.95  # of the documents that hold a telling term, at least so many are faulty
_UPPER, _SYMBOL, _DIGIT = range(1, 4)


class TermReader:
    """Lists the terms of texts: words, their beginnings and ends, and the texts' habits.

    Habits are how much of a text is upper case, symbols, digits or words said twice running, in tenths.
    """

    def __init__(self) -> None:
        self.hasher = WordHasher()
        self.kind = np.zeros(128, np.uint8)
        self.kind[33:127] = _SYMBOL
        self.kind[48:58] = _DIGIT
        self.kind[65:91] = _UPPER
        self.kind[97:123] = 0
        self.kind = np.concatenate([self.kind, np.zeros(128, np.uint8)])

    def terms(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All terms with repeats, and the text each belongs to."""
        starts, ends = self.hasher.spans(data, offsets)
        words = self.hasher.hashes(data, starts, ends, PARTS)
        bounds = np.searchsorted(starts, offsets)
        texts = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        kinds = self.kind[data]
        again = np.zeros(len(texts) + 1, np.int64)
        again[2:] = np.cumsum((words[0, 1:] == words[0, :-1]) & (texts[1:] == texts[:-1])) if len(texts) > 1 else 0
        habits = [(again[bounds[1:]] - again[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)]
        for kind in (_UPPER, _SYMBOL, _DIGIT):
            sums = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int64)])
            habits.append((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1))
        tenths = np.concatenate([np.floor(10 * h).astype(np.uint64) + np.uint64(100 * k + 1) for k, h in enumerate(habits)])
        return np.concatenate([words.ravel(), mix(tenths)]), np.concatenate(
            [np.tile(texts, 1 + len(PARTS)), np.tile(np.arange(len(offsets) - 1), len(habits))]
        )


@dataclass
class QualityModel:
    """Terms that tell of a fault, sorted, with the log odds each adds (one column per fault), and the faults' shares.

    ``silent`` has the log odds of each fault for a text that holds none of its terms.
    """

    terms: np.ndarray
    evidence: np.ndarray
    shares: np.ndarray
    silent: np.ndarray

    def log_odds(self, reader: TermReader, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log odds of each fault by the text alone; a term counts once per text, and an empty text tells nothing."""
        usual = np.log(self.shares / (1 - self.shares))
        added = self.added(reader, data, offsets)
        silent = (added == 0) & (np.diff(offsets) > 0)[:, None]
        return np.where(silent, self.silent, usual + added)

    def added(self, reader: TermReader, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """What the terms of each text add to the log odds of each fault."""
        out = np.zeros((len(offsets) - 1, len(FAULTS)))
        terms, texts = reader.terms(data, offsets)
        known = np.zeros(1 << 16, bool)
        known[self.terms >> np.uint64(48)] = True
        maybe = known[terms >> np.uint64(48)]
        terms, texts = terms[maybe], texts[maybe]
        place = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        if len(self.terms):
            hit = self.terms[place] == terms
            found = np.unique(np.stack([texts[hit], place[hit]]), axis=1)
            np.add.at(out, found[0], self.evidence[found[1]])
        return out


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 16_000, least_share: float = 0.01, seed: int = 11) -> QualityModel:
    """Learn which terms tell of a fault from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``, ``toxic``).

    About ``most`` labelled documents are drawn by a hash of their id. Of those that share their least run of
    five words in one of a few orders, as copies do, one counts. A term tells of a fault if at least ``least_share`` of the faulty
    documents hold it and far more of them than of the others. How often documents without any such term are faulty is
    counted as well, without the terms that tell only thanks to a single document. Rows with a NULL among the labels are left
    out; without labels no term tells anything.
    """
    work_root(docs.sparkSession)
    labels = labels.dropna(subset=["doc_id", "quality", "toxic"]).select(
        F.col("doc_id").cast("bigint"), (F.col("quality") == 0).alias("low_quality"), (F.col("toxic") == 1).alias("toxic")
    )
    share = min(1.0, most / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)

    def least_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part, data, offsets in text_batches(batches):
            runs, bounds = shingles(*hasher.words(data, offsets), 5)
            columns = {"doc_id": part.column("doc_id")}
            for k in range(ORDERS):
                order = mix(runs + np.uint64(k + 1))
                least = [int(order[a:b].min().view(np.int64)) if b > a else 0 for a, b in zip(bounds, bounds[1:])]
                columns[f"least_{k}"] = pa.array(least, pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    # About ``most`` rows of three small columns, whatever the corpus holds, so they can be broadcast.
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where("text is not null")
    leasts = [f"least_{k}" for k in range(ORDERS)]
    single = texts.join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_semi").mapInArrow(
        least_run, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in leasts)
    )
    for least in leasts:
        single = single.groupBy(least).agg(F.min(F.struct("doc_id", *leasts)).alias("row")).select("row.*")
    chosen = single.select("doc_id").distinct().join(drawn, "doc_id").dropDuplicates(["doc_id"]).checkpoint()
    sizes = chosen.agg(F.count(F.lit(1)), *[F.sum(F.col(f).cast("bigint")) for f in FAULTS]).first()
    total, faulty = sizes[0], np.array([x or 0 for x in sizes[1:]], float)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader()
        for part, data, offsets in text_batches(batches):
            terms, texts_of = reader.terms(data, offsets)
            order = np.lexsort([texts_of, terms])
            terms, texts_of = terms[order], texts_of[order]
            first = np.ones(len(terms), bool)
            first[1:] = (terms[1:] != terms[:-1]) | (texts_of[1:] != texts_of[:-1])
            terms, texts_of = terms[first], texts_of[first]
            heads = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
            columns = {"term": terms[heads].view(np.int64), "held": np.diff([*heads, len(terms)]).astype(np.int64)}
            for fault in FAULTS:
                flags = part.column(fault).to_numpy(zero_copy_only=False).astype(np.int64)
                columns[fault] = np.add.reduceat(flags[texts_of], heads)
            yield pa.RecordBatch.from_pydict(columns)

    learned = texts.join(F.broadcast(chosen), "doc_id").select("text", *FAULTS).checkpoint()
    counts = (
        learned.mapInArrow(count, "term bigint, held bigint, low_quality bigint, toxic bigint")
        .groupBy("term").agg(*[F.sum(c).alias(c) for c in ("held", *FAULTS)])
    )
    # Only frequent terms come back: each faulty document holds a bounded number of those.
    # By chance not one of millions of terms would be in so many faulty documents and no others.
    enough = [max(least_share * n, 16 / -np.log((n + 0.5) / (total + 1))) for n in faulty]
    telling = F.lit(False)
    for fault, n in zip(FAULTS, enough):
        telling = telling | ((F.col(fault) >= n) & (F.col(fault) >= PURITY * F.col("held")))
    rows = counts.where(telling).toArrow()
    terms = rows.column("term").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(terms)
    held = rows.column("held").to_numpy()[order]
    evidence = np.zeros((len(terms), len(FAULTS)))
    firm = np.zeros((len(terms), len(FAULTS)), bool)
    for k, fault in enumerate(FAULTS):
        bad = rows.column(fault).to_numpy()[order]
        ratio = np.log((bad + 0.5) / (faulty[k] + 1)) - np.log((held - bad + 0.5) / (total - faulty[k] + 1))
        evidence[:, k] = np.where((bad >= enough[k]) & (bad >= PURITY * held), ratio, 0)
        firm[:, k] = (bad - 1 >= enough[k]) & (bad - 1 >= PURITY * (held - 1))
    shares = (faulty + 0.5) / (total + 1 + 0.5 * len(FAULTS)) if total else np.full(len(FAULTS), 0.01)
    usual = np.log(shares / (1 - shares))
    model = QualityModel(terms[order], evidence, shares, usual)
    # A document must not vouch for the very terms by which it is found.
    tested = QualityModel(terms[order], np.where(firm, evidence, 0), shares, usual)

    def count_silent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader()
        for part, data, offsets in text_batches(batches):
            silent = (tested.added(reader, data, offsets) == 0) & (np.diff(offsets) > 0)[:, None]
            flags = np.stack([part.column(f).to_numpy(zero_copy_only=False) for f in FAULTS], axis=1).astype(bool)
            sums = [*silent.sum(axis=0), *(silent & flags).sum(axis=0)]
            yield pa.RecordBatch.from_pydict({f"n{k}": pa.array([int(x)], pa.int64()) for k, x in enumerate(sums)})

    names = [f"n{k}" for k in range(2 * len(FAULTS))]
    sums = learned.mapInArrow(count_silent, ", ".join(f"{n} bigint" for n in names)).agg(*[F.sum(n) for n in names]).first()
    silent, bad = np.array([x or 0 for x in sums], float).reshape(2, -1)
    # One document with the usual share of faults stands for what the labels don't show.
    model.silent = np.log(bad + shares) - np.log(silent - bad + 1 - shares)
    return model


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def score_documents(docs: DataFrame, model: QualityModel, host: str, path: str, least_weight: float = 20.0) -> DataFrame:
    """Probability of each fault for every row of ``docs`` (``doc_id``, ``text`` and the columns ``host`` and ``path``).

    A site's share of faulty documents is the mean of its documents' own probabilities, joined by ``weight``
    documents of the level above; the weight follows from how far hosts differ and is at least
    ``least_weight``. A document's log odds are its own plus its path's, less those of all documents.

    Returns ``doc_id``, ``low_quality``, ``toxic`` and ``kept`` (neither is more likely than not). A text that is
    NULL or empty has only its site's odds; NULL is a host and a path like any other.
    """
    work_root(docs.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader()
        for part, data, offsets in text_batches(batches):
            odds = np.clip(model.log_odds(reader, data, offsets), -30, 30)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "host": part.column("host"), "path": part.column("path"),
                "low_quality": odds[:, 0], "toxic": odds[:, 1],
            })

    scored = docs.select(
        F.col("doc_id").cast("bigint"), "text",
        F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")).alias("host"),
        F.coalesce(F.concat(F.lit("="), F.col(path).cast("string")), F.lit("")).alias("path"),
    ).mapInArrow(judge, "doc_id bigint, host string, path string, low_quality double, toxic double").checkpoint()
    own = {f: 1 / (1 + F.exp(-F.col(f))) for f in FAULTS}
    paths = scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), *[F.sum(own[f]).alias(f) for f in FAULTS]).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), *[F.sum(f).alias(f"host_{f}") for f in FAULTS]).checkpoint()
    whole = hosts.agg(
        F.sum("host_n").alias("n"), F.count(F.lit(1)).alias("hosts"), *[F.sum(f"host_{f}").alias(f) for f in FAULTS]
    ).first()
    sites = paths.join(hosts, "host")
    odds = {}
    for fault in FAULTS:
        mean = min(max((whole[fault] or 0) / max(whole["n"] or 0, 1), 1e-6), 1 - 1e-6)
        spread = hosts.agg(F.sum(F.col("host_n") * F.pow(F.col(f"host_{fault}") / F.col("host_n") - mean, F.lit(2)))).first()[0] or 0
        # Of the spread between hosts, what chance alone would make is no difference.
        between = spread / max(whole["n"] or 0, 1) - mean * (1 - mean) * whole["hosts"] / max(whole["n"] or 0, 1)
        weight = max(least_weight, mean * (1 - mean) / max(between, 1e-9) - 1)
        at_host = (F.col(f"host_{fault}") + weight * mean) / (F.col("host_n") + weight)
        at_path = (F.col(fault) + weight * at_host) / (F.col("n") + weight)
        odds[fault] = (_log_odds(at_path) - float(np.log(mean / (1 - mean)))).alias(f"site_{fault}")
    combined = scored.join(sites.select("host", "path", *odds.values()), ["host", "path"])
    likely = {f: 1 / (1 + F.exp(-F.col(f) - F.col(f"site_{f}"))) for f in FAULTS}
    return combined.select(
        "doc_id", *[likely[f].alias(f) for f in FAULTS], ((likely["low_quality"] <= 0.5) & (likely["toxic"] <= 0.5)).alias("kept")
    )
