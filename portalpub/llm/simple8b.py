"""Simple-8b coding of integers in numpy, by whole blocks at once.

A 64-bit word holds a 4-bit selector and 60 bits of payload: as many values as
fit at the selector's width. A value of more than 60 bits is escaped: a word
with only the selector, then the value itself. Values are coded in blocks that
begin at a word of their own, so that a reader can start at any block.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
# Values per word and bits per value, by selector.
COUNTS = [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
WIDTHS = [1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60]
ESCAPE = 15
_ROW = BLOCK + max(COUNTS)  # a block is followed by zeros, so that its last word can be filled up
_LIMITS = np.array([1 << w for w in WIDTHS], np.uint64)
# Of every 16-bit value, how many of the widths are too narrow for it.
_NARROW = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.uint8)


def _selectors(narrow: np.ndarray) -> np.ndarray:
    """Per place of a block the selector that packs most values from there on.

    If a selector fits, so do all with fewer and wider values: the first that fits
    is the number of those that don't.
    """
    selector = np.zeros((len(narrow), BLOCK), np.uint8)
    widest = {1: narrow}  # by number of values, the widest among so many from each place on
    for count in sorted(COUNTS)[1:]:
        known = max(c for c in widest if 2 * c >= count)
        left, right = widest[known], widest[known][:, count - known :]
        widest[count] = np.maximum(left[:, : right.shape[1]], right)
    for s, count in enumerate(COUNTS):
        selector += widest[count][:, :BLOCK] > s
    selector[selector == len(COUNTS)] = ESCAPE
    return selector


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words (uint64) of ``values`` and the number of words of each block."""
    total = len(values)
    blocks = -(-total // BLOCK)
    whole = np.zeros(blocks * BLOCK, np.uint64)
    whole[:total] = values
    table = np.zeros((blocks, _ROW), np.uint64)
    table[:, :BLOCK] = whole.reshape(blocks, BLOCK)
    narrow = _NARROW[np.minimum(table, np.uint64(0xFFFF)).astype(np.uint16)]
    large = table > np.uint64(0xFFFF)
    narrow[large] = np.searchsorted(_LIMITS, table[large], side="right")
    selector = np.zeros((blocks, _ROW), np.uint8)
    selector[:, :BLOCK] = _selectors(narrow)
    table, selector = table.ravel(), selector.ravel()
    step = np.array([*COUNTS, 0, 1])[selector]
    # All blocks walk from word to word together.
    at = np.arange(blocks) * _ROW
    ends = at + BLOCK
    ends[-1:] -= blocks * BLOCK - total
    starts = np.zeros(blocks * _ROW, bool)
    while len(at):
        starts[at] = True
        at = at + step[at]
        going = at < ends
        if not going.all():
            at, ends = at[going], ends[going]
    at = np.flatnonzero(starts)
    chosen = selector[at]
    escaped = chosen == ESCAPE
    size = 1 + escaped.astype(np.int64)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        mine = np.flatnonzero(chosen == s)
        word = np.full(len(mine), s << 60, np.uint64)
        source = at[mine]
        for k in range(count if len(mine) else 0):
            word |= table[source + k] << np.uint64(k * width)
        words[place[mine]] = word
    words[place[escaped]] = np.uint64(ESCAPE << 60)
    words[place[escaped] + 1] = table[at[escaped]]
    return words, np.bincount(at // _ROW, weights=size, minlength=blocks).astype(np.int64)


def decode(words: np.ndarray, block_words: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` values of whole blocks; all but the last block of a file are full."""
    out = np.zeros(len(block_words) * _ROW, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.uint8)
    raw = np.zeros(len(words), bool)
    marked = selector == ESCAPE
    if marked.any():
        # Of words in a row that look like escapes every second one is an escaped value.
        index = np.arange(len(words))
        run = index - np.maximum.accumulate(np.where(marked, -1, index)) - 1
        raw[1:] = (marked & (run % 2 == 0))[:-1]
    counts = np.array([*COUNTS, 0, 1])[selector]
    counts[raw] = 0
    before = np.cumsum(counts) - counts
    first = np.cumsum(block_words) - block_words
    place = before + np.repeat(np.arange(len(block_words)) * _ROW - before[first], block_words)
    selector[raw] = ESCAPE + 1
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        mine = np.flatnonzero(selector == s)
        word, to = words[mine], place[mine]
        for k in range(count if len(mine) else 0):
            out[to + k] = (word >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    escape = np.flatnonzero(selector == ESCAPE)
    out[place[escape]] = words[escape + 1]
    return out.reshape(-1, _ROW)[:, :BLOCK].ravel()[:total]
