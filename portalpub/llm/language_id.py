"""Which language a text is in: first the family, then the language within it.

Texts are compared by how often each run of three bytes occurs in them. Linear
support vector machines, one for each pair of families and one for each pair of
languages in a family, vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalpub.llm.text_hashes import text_batches

UNKNOWN = "und"
FEATURES = 1 << 12

# Close relatives among languages by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": "de en nl lb fy yi af",
    "scandinavian": "da no nb nn sv is fo",
    "romance": "es fr it pt ro ca gl oc la",
    "slavic": "ru uk be bg mk sr hr bs sl cs sk pl",
    "baltic": "lt lv",
    "finnic": "fi et",
    "turkic": "tr az kk ky uz tk tt",
    "indic": "hi ur bn mr ne gu pa",
    "malayic": "id ms jv su",
}


def family(language: str) -> str:
    """Family of a language tag such as ``en`` or ``pt-BR``."""
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), language)


class Profiler:
    """Turns texts into vectors of unit length, by hashed runs of three bytes.

    Letters A to Z count as a to z, and all other ASCII characters as spaces.
    """

    def __init__(self) -> None:
        fold = np.arange(256, dtype=np.uint32)
        fold[:128] = 32
        fold[97:123] = np.arange(97, 123)
        fold[65:91] = np.arange(97, 123)
        self.fold = fold

    def profiles(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
        for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
            counts = np.zeros(FEATURES)
            for at in range(start, end, 1 << 22):
                letters = self.fold[data[at : min(end, at + (1 << 22) + 2)]]
                letters = np.concatenate([[np.uint32(32)], letters, [np.uint32(32)]])
                runs = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
                blank = (letters[:-2] == 32) & (letters[1:-1] == 32) & (letters[2:] == 32)
                counts += np.bincount((runs >> np.uint32(20))[~blank], minlength=FEATURES)
            out[row] = np.sqrt(counts)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def support_vector_machine(x: np.ndarray, y: np.ndarray, cost: float = 4.0, passes: int = 12, seed: int = 3) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by dual coordinate descent.

    ``y`` is 1 or -1; classes weigh the same whatever their sizes.
    """
    share = {s: max((y == s).mean(), 1e-9) for s in (1, -1)}
    soft = np.array([share[int(s)] / cost for s in y])
    diagonal = (x * x).sum(axis=1) + soft
    weights, alpha = np.zeros(x.shape[1], np.float32), np.zeros(len(x))
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(x)):
            gradient = y[i] * (x[i] @ weights) - 1 + soft[i] * alpha[i]
            new = max(alpha[i] - gradient / diagonal[i], 0.0)
            if new != alpha[i]:
                weights += np.float32((new - alpha[i]) * y[i]) * x[i]
                alpha[i] = new
    return weights


@dataclass
class LanguageModel:
    """Machines for pairs of families and for pairs of languages of one family.

    ``pairs`` holds for each machine its level (``""`` for families, else the family) and the two
    names it tells apart; ``weights`` has one column for each.
    """

    languages: list[str]
    pairs: list[tuple[str, str, str]]
    weights: np.ndarray

    def predict(self, profiles: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Most voted language of each profile and how clear the closest vote on the way was (0 to 1)."""
        margins = profiles @ self.weights
        families = sorted({family(x) for x in self.languages})
        chosen, scores = self._vote(margins, "", families)
        found = np.empty(len(profiles), object)
        for name in families:
            mine = np.flatnonzero(chosen == name)
            language, score = self._vote(margins[mine], name, [x for x in self.languages if family(x) == name])
            found[mine], scores[mine] = language, np.minimum(scores[mine], score)
        return found.tolist(), scores

    def _vote(self, margins: np.ndarray, level: str, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        votes = np.zeros((len(margins), len(names)))
        closest = np.full((len(margins), len(names)), np.inf)
        for k, (where, first, second) in enumerate(self.pairs):
            if where == level:
                for name, margin in ((first, margins[:, k]), (second, -margins[:, k])):
                    votes[:, names.index(name)] += (margin > 0) + 0.4 / len(names) * np.tanh(margin)
                    closest[:, names.index(name)] = np.minimum(closest[:, names.index(name)], margin)
        best = votes.argmax(axis=1)
        return np.array(names, object)[best], 1 / (1 + np.exp(-3 * closest[np.arange(len(best)), best]))


def fit_languages(docs: DataFrame, most: int = 1500, seed: int = 5) -> LanguageModel:
    """Learn the languages in ``lang`` from a sample of ``docs`` (``text``, ``lang``).

    About ``most`` documents of each language are drawn by a hash of their text, so the sample doesn't
    grow with the corpus. Rows without text or language are left out; without any rows the
    model knows no language.
    """
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    shares = known.groupBy("lang").agg((F.lit(float(most)) / F.count(F.lit(1))).alias("share"))
    drawn = (F.xxhash64("text", F.lit(seed)) % 1_000_000 + 1_000_000) / 2_000_000
    sample = known.join(shares, "lang").where(drawn < F.col("share")).select("text", "lang")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        for part, data, offsets in text_batches(batches, most_bytes=1 << 21):
            rows = [r.tobytes() for r in profiler.profiles(data, offsets).astype(np.float16)]
            yield pa.RecordBatch.from_pydict({"lang": part.column("lang"), "profile": pa.array(rows, pa.binary())})

    rows = sample.mapInArrow(profile, "lang string, profile binary").toArrow()
    # In an order of their own, so that the model is the same in every run.
    rows = sorted(zip(rows.column("lang").to_pylist(), rows.column("profile").to_pylist()))
    labels = np.array([lang for lang, _ in rows], object)
    profiles = np.frombuffer(b"".join(p for _, p in rows), np.float16).reshape(-1, FEATURES).astype(np.float32)
    languages = sorted(set(labels))
    groups = np.array([family(x) for x in labels], object)
    pairs = [("", a, b) for a, b in combinations(sorted(set(groups)), 2)]
    for name in sorted(set(groups)):
        pairs += [(name, a, b) for a, b in combinations([x for x in languages if family(x) == name], 2)]
    weights = np.zeros((FEATURES, len(pairs)), np.float32)
    for k, (level, first, second) in enumerate(pairs):
        names = labels if level else groups
        mine = (names == first) | (names == second)
        weights[:, k] = support_vector_machine(profiles[mine], np.where(names[mine] == first, 1, -1))
    return LanguageModel(languages, pairs, weights)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row of ``docs`` (``doc_id``, ``text``), from the whole text alone.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1). Text that is NULL or has no letter is ``und``
    with score 0, and so is every text if the model knows no language.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        for part, data, offsets in text_batches(batches, most_bytes=1 << 21):
            lettered = part.column("lettered").to_pylist()
            if model.languages:
                found, scores = model.predict(profiler.profiles(data, offsets))
            else:
                found, scores, lettered = [UNKNOWN] * len(part), np.zeros(len(part)), [False] * len(part)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "lang_pred": pa.array([x if ok else UNKNOWN for x, ok in zip(found, lettered)], pa.string()),
                "score": pa.array(np.where(lettered, scores, 0.0), pa.float64()),
            })

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", lettered)
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
