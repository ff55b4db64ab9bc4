"""Removing passages of words that repeat anywhere, with a compressed full-text index.

Every word in a run of 35 words that also starts elsewhere is removed, at all places.
The pieces of text that may share such runs meet by anchor (see ``repeats``). Each
shard of pieces is indexed: its Burrows-Wheeler transform is stored in a wavelet
matrix of bits with counts. The pieces are then streamed past the index from their
ends; backward search extends a match word by word to the left as long as it occurs
at least twice (the piece itself is one), which gives the matching statistics, and
matches of 35 words and more are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlife.llm.repeated_bytes import buckets
from runlife.llm.repeats import Units, removed, repeated_spans
from runlife.llm.texts import Words, slices
from runlife.llm.workers import ship

LENGTH = 35
GRAM = 8


class Index:
    """FM-index of a sequence of symbols, with counts for matches up to ``depth`` symbols long."""

    def __init__(self, symbols: np.ndarray, depth: int):
        n = len(symbols)
        # Suffixes that are equal to the full depth may stand in any order.
        order = np.argsort(buckets(symbols, depth), kind="stable")
        last = symbols[order - 1]  # the symbol before each suffix; the text is a ring
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])  # smaller symbols, for each symbol
        self.levels = max(1, int(symbols.max()).bit_length()) if n else 1
        self.bits, self.counts, self.zeros = [], [], []
        for level in range(self.levels - 1, -1, -1):
            bit = (last >> level & 1).astype(np.uint8)
            padded = np.zeros(-(-(n + 1) // 64) * 64, dtype=np.uint8)
            padded[:n] = bit
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            self.bits.append(words)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
            self.zeros.append(n - int(bit.sum()))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        # Where each symbol's run starts on the last level.
        self.run = np.searchsorted(self._reversed(last), self._reversed(np.arange(len(self.before) - 1)))

    def _reversed(self, symbols: np.ndarray) -> np.ndarray:
        """Symbols with their bits in reverse order, by which the last level is sorted."""
        out = np.zeros_like(symbols)
        for level in range(self.levels):
            out |= (symbols >> level & 1) << (self.levels - 1 - level)
        return out

    def extend(self, symbol: np.ndarray, places: np.ndarray) -> np.ndarray:
        """One step of backward search: places in the suffix order after putting a symbol in front."""
        for level in range(self.levels):
            word = places >> 6
            inside = self.bits[level][word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1))
            ones = self.counts[level][word] + np.bitwise_count(inside)
            places = np.where(symbol >> (self.levels - 1 - level) & 1, self.zeros[level] + ones, places - ones)
        return self.before[symbol] + places - self.run[symbol]


def _elsewhere(texts: pa.Array, ids: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that stand in more than one place: piece, first and end window."""
    words = Words(texts)
    _, symbols = np.unique(words.hash, return_inverse=True)
    first = words.first[:-1]
    # A zero between pieces keeps matches inside them.
    text = np.insert(symbols + 1, words.first[1:], 0)
    index = Index(text, LENGTH)
    row = np.arange(len(first))
    end = words.counts.copy()
    found = []
    at, low, high = end.copy(), np.zeros(len(row), np.int64), np.full(len(row), len(text))
    while len(row):
        symbol = symbols[first[row] + np.maximum(at - 1, 0)] + 1
        both = index.extend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        new_low, new_high = both[: len(row)], both[len(row) :]
        longer = (at > 0) & (new_high - new_low > 1)
        at = at - longer
        low, high = np.where(longer, new_low, low), np.where(longer, new_high, high)
        full = longer & (end - at >= LENGTH)  # one window more; suffixes are sorted to this depth only
        if full.any():
            found.append((row[full], at[full]))
        # After a full window or a failure, the next window ends one word earlier.
        restart = full | ~longer
        end = end - restart
        at = np.where(restart, end, at)
        low, high = np.where(restart, 0, low), np.where(restart, len(text), high)
        go = end >= LENGTH
        row, end, at, low, high = row[go], end[go], at[go], low[go], high[go]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    which, start = (np.concatenate([part[i] for part in found]) for i in (0, 1))
    order = np.lexsort((start, which))
    which, start = which[order], start[order]
    new = np.concatenate([[True], (which[1:] != which[:-1]) | (start[1:] != start[:-1] + 1)])
    last = np.append(new[1:], True)
    return which[new], start[new], start[last] + 1


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            units = Units(batch["text"], words=True)
            gone = removed(units, batch["spans"])
            raw, texts = units.words.data.tobytes(), []
            counts = units.words.counts
            for a, b in zip(units.first[:-1].tolist(), units.first[1:].tolist(), strict=True):
                keep = a + np.flatnonzero(~gone[a:b])
                texts.append(b" ".join([raw[i:j] for i, j in zip(units.words.start[keep].tolist(), units.words.end[keep].tolist(), strict=True)]))
            dropped = np.concatenate([[0], np.cumsum(gone)])
            n_removed = dropped[units.first[1:]] - dropped[units.first[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts.astype(np.int64)), pa.array(n_removed.astype(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )


def without_repeated_words(docs: DataFrame) -> DataFrame:
    """Each text without the words of passages that also stand elsewhere.

    A word goes when one of the 35-word runs that cover it starts at another place too,
    in any document; every occurrence is removed. Runs are judged on the input. Words
    are runs of characters other than white space, compared as they are. Returns
    doc_id, n_words, n_removed and kept (the remaining words with single spaces). A
    null text has no words; other columns are ignored.
    """
    ship(docs.sparkSession)
    spans = repeated_spans(docs, True, LENGTH, GRAM, False, _elsewhere)
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept string")


def summary(cleaned: DataFrame) -> DataFrame:
    """The result of ``without_repeated_words`` with a SHA-256 in place of the kept text."""
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
