"""Words of many texts as 64-bit hashes, computed over the UTF-8 bytes of a whole Arrow batch."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_PIECE = 1 << 19


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 ``values`` (in place) so that all of them look random."""
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 1 << 19) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into parts of bounded text, each with its UTF-8 bytes and the texts' offsets in them.

    A part is larger only if a single text is; NULL is an empty text.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part_of = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part_of)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end == start:
                continue
            part = batch.slice(start, end - start)
            text = pc.fill_null(part.column(column), "").cast(pa.large_binary())
            _, offsets, data = text.buffers()
            offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
            whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
            yield part, whole[offsets[0] : offsets[-1]], offsets - offsets[0]


class WordHasher:
    """Finds and hashes the words of texts.

    ``separators`` are the bytes between words. The letters A to Z count as a to z.
    """

    def __init__(self, separators: bytes = b" \t\n\v\f\r"):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        letters = np.arange(256, dtype=np.uint64)
        letters[65:91] += np.uint64(32)
        self.codes = mix(letters + np.uint64(1))
        self.powers = np.ones(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)

    def _grow(self, length: int) -> None:
        if len(self.powers) < length:
            self.powers = np.cumprod(np.full(length, _BASE, np.uint64)) * np.uint64(pow(_BASE, -1, 1 << 64))
            self.inverse = np.cumprod(np.full(length, pow(_BASE, -1, 1 << 64), np.uint64)) * np.uint64(_BASE)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte of every word and the byte after it; words end with their text."""
        inside = self.inside[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        first[heads] = inside[heads]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        tails = offsets[1:][offsets[1:] > 0] - 1
        last[tails] = inside[tails]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, parts: tuple[int, ...] = ()) -> np.ndarray:
        """Hashes of words, and below them those of their ``parts``: first (or, if negative, last) so many bytes."""
        out = np.empty((1 + len(parts), len(starts)), np.uint64)
        at = 0
        while at < len(starts):
            # Whole words of about one piece of the text, so that memory doesn't grow with it.
            stop = max(int(np.searchsorted(ends, starts[at] + _PIECE, side="right")), at + 1)
            low, high = int(starts[at]), int(ends[stop - 1])
            self._grow(high - low + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self.codes[data[low:high]] * self.powers[: high - low], out=sums[1:])
            first, last = starts[at:stop] - low, ends[at:stop] - low
            for row, part in enumerate((0, *parts)):
                begin = np.maximum(first, last + part) if part < 0 else first
                end = np.minimum(last, first + part) if part > 0 else last
                out[row, at:stop] = (sums[end] - sums[begin]) * self.inverse[begin] + np.uint64(part % 1000)
            at = stop
        return mix(out)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin among them."""
        starts, ends = self.spans(data, offsets)
        return self.hashes(data, starts, ends)[0], np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words inside a text, and where each text's runs begin.

    A text of fewer words, but not none, has its whole sequence as its only run.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    sums = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for k in range(length if len(sums) else 0):
        sums += words[k : k + len(sums)] * np.uint64((_BASE * (2 * k + 3)) % (1 << 64))
    mix(sums)
    out = np.empty(int(out_bounds[-1]), np.uint64)
    long = np.repeat(counts >= length, runs)
    place = np.arange(len(out)) - np.repeat(out_bounds[:-1] - bounds[:-1], runs)
    out[long] = sums[place[long]]
    for text in np.flatnonzero((counts > 0) & (counts < length)):
        code = np.uint64(counts[text])
        for word in words[bounds[text] : bounds[text + 1]]:
            code = mix(np.array([code]))[0] ^ word
        out[out_bounds[text]] = mix(np.array([code + np.uint64(1)]))[0]
    return out, out_bounds


def set_digest(hashes: np.ndarray) -> bytes:
    """128 bits that tell sorted sets of hashes apart."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
