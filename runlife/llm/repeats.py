"""Passages that repeat across or within documents, found without comparing documents.

A window is a run of ``length`` units (bytes or words). Its anchor is the smallest
hash among the shorter runs of ``gram`` units in it, so equal windows have equal
anchors wherever they stand. Consecutive windows with the same anchor form a piece, and every
window belongs to one piece. Three steps follow, each on less data:

1. Pieces whose anchor occurs once hold no repeated window and are dropped.
2. Pieces with the same anchor and content are copies of each other. They are
   settled by a count, however many there are.
3. Of each content one piece is left. Where an anchor still has several, their texts
   meet in a task (``resolve``), which finds the windows that they share.

An anchor with more than ``MOST_VARIANTS`` contents, as at the edge of a passage that
very many documents quote, is cut into single windows instead, which step 2 settles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlife.llm.tables import written
from runlife.llm.texts import Words, flat, grams, mix, ranges, slices
from runlife.llm.vectors import groups
from runlife.llm.workers import ship

MOST_VARIANTS = 20_000
_PLACE = 24  # a piece's place holds its first unit and, in these low bits, its number of windows

_PIECES = "key long, content long, doc_id long, place long"


class Units:
    """The units of a slice of texts: a hash for each, and each text's first unit (with the total at the end)."""

    def __init__(self, column: pa.Array, words: bool):
        self.words = Words(column) if words else None
        if words:
            self.hash, self.first = self.words.hash, self.words.first
        else:
            self.data, self.first = flat(column)
            self.hash = self.data.astype(np.uint64) + np.uint64(1)


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values


def _pieces(units: Units, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Pieces of all texts: text number, first window, number of windows, anchor and content hash."""
    counts = np.maximum(0, np.diff(units.first) - length + 1)
    starts = ranges(units.first[:-1], counts)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    short = grams(units.hash, gram)
    anchor = _window_least(short, length - gram + 1)[starts]
    text = np.repeat(np.arange(len(counts)), counts)
    new = np.ones(len(starts), dtype=bool)
    # A piece also ends where its anchor drops out, so no window stands twice in a piece of periodic text.
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (short[starts[:-1]] == anchor[:-1])
    at = np.flatnonzero(new)
    windows = np.diff(np.append(at, len(starts)))
    # The content is told by the hashes of the piece's windows, in order.
    whole = mix(grams(units.hash, length)[starts] + (np.arange(len(starts)) - np.repeat(at, windows)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    content = np.add.reduceat(whole, at)
    return text[at], starts[at] - units.first[text[at]], windows, anchor[at].view(np.int64), content.view(np.int64)


def _cut(words: bool, length: int, gram: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                text, start, windows, anchor, content = _pieces(Units(batch["text"], words), length, gram)
                ids = batch["doc_id"].to_numpy()[text]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, content, ids, start << _PLACE | windows)], ["key", "content", "doc_id", "place"])

    return cut


def _texts(words: bool, length: int):
    """Texts of the wanted pieces of each document; of wide anchors, single windows without text."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                units = Units(batch["text"], words)
                wanted = batch["pieces"].flatten()
                row = np.repeat(np.arange(len(batch)), batch["pieces"].value_lengths().to_numpy())
                key, place, wide = (wanted.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                ids = batch["doc_id"].to_numpy()[row]
                start, windows = place >> _PLACE, place & (1 << _PLACE) - 1
                begin = units.first[row] + start
                end = begin + windows + length - 1
                if words:
                    begin_byte, end_byte, data = units.words.start[begin], units.words.end[end - 1], units.words.data
                else:
                    begin_byte, end_byte, data = begin, end, units.data
                raw = data.tobytes()
                narrow = np.flatnonzero(~wide)
                parts = pa.array([raw[a:b] for a, b in zip(begin_byte[narrow].tolist(), end_byte[narrow].tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(key[narrow]), pa.nulls(len(narrow), pa.int64()), pa.array(ids[narrow]), pa.array(place[narrow]), parts], ["key", "content", "doc_id", "place", "piece"])
                if wide.any():
                    broad = np.flatnonzero(wide)
                    each = ranges(begin[broad], windows[broad])
                    owner = np.repeat(broad, windows[broad])
                    one = (each - units.first[row[owner]]) << _PLACE | 1
                    columns = [pa.array(key[owner]), pa.array(grams(units.hash, length)[each].view(np.int64)), pa.array(ids[owner]), pa.array(one)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(each), pa.binary())], ["key", "content", "doc_id", "place", "piece"])

    return texts


def _copies(pieces: DataFrame, keep_first: bool) -> DataFrame:
    """Pieces that have a copy; with ``keep_first``, without the first one of each content."""
    place = F.struct("doc_id", "place")
    # A table again: copies of a very frequent passage are split over tasks.
    first = written(pieces.groupBy("key", "content").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    copies = pieces.join(first, ["key", "content"])
    return (copies.where(place != F.col("first")) if keep_first else copies).select("doc_id", "place")


def repeated_spans(docs: DataFrame, words: bool, length: int, gram: int, keep_first: bool, resolve: Callable) -> DataFrame:
    """Spans of units covered by repeated windows: doc_id and an array of (start, end); documents without any are left out.

    With ``keep_first`` the first occurrence of each window (smallest doc_id, then
    position) does not count as repeated. ``resolve(texts, owner ids, starts, bounds)``
    gets the distinct pieces of many anchors and returns the number of a piece with a
    window's offset and end, for runs of repeated windows.
    """
    ship(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    pieces = docs.mapInArrow(_cut(words, length, gram), _PIECES)
    # As a table of its own, so that the join is free to split the pieces of a very frequent anchor.
    repeated = written(pieces.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    suspects = written(pieces.join(repeated, "key"))
    # One piece of each content; anchors with several contents need a look at the texts.
    firsts = suspects.groupBy("key", "content").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    several = firsts.groupBy("key").agg(F.count("*").alias("variants")).where("variants > 1")
    wanted = firsts.join(several, "key").select("first.doc_id", F.struct("key", "first.place", (F.col("variants") > MOST_VARIANTS).alias("wide")).alias("piece"))
    by_document = wanted.groupBy("doc_id").agg(F.collect_list("piece").alias("pieces"))
    cut = written(docs.join(by_document, "doc_id").mapInArrow(_texts(words, length), _PIECES + ", piece binary"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in groups(batches, ["key"]):
            ids, place = table["doc_id"].to_numpy(), table["place"].to_numpy()
            which, start, end = resolve(table["piece"], ids, place >> _PLACE, bounds)
            begin = (place[which] >> _PLACE) + start
            yield pa.RecordBatch.from_arrays([pa.array(ids[which]), pa.array(begin << _PLACE | (end - start))], ["doc_id", "place"])

    shared = cut.where("piece IS NOT NULL").repartition("key").sortWithinPartitions("key").mapInArrow(settle, "doc_id long, place long")
    found = _copies(suspects, keep_first).unionByName(_copies(cut.where("piece IS NULL"), keep_first)).unionByName(shared)
    start = F.shiftright("place", _PLACE)
    span = F.struct(start.alias("start"), (start + F.col("place").bitwiseAND((1 << _PLACE) - 1) + (length - 1)).alias("end"))
    return found.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))


def removed(units: Units, spans: pa.ListArray) -> np.ndarray:
    """Which units of a slice lie in their document's spans."""
    if isinstance(spans, pa.ChunkedArray):
        spans = spans.combine_chunks()
    lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    offset = np.repeat(units.first[:-1], lengths)
    values = spans.flatten()
    change = np.zeros(len(units.hash) + 1, dtype=np.int64)
    np.add.at(change, offset + values.field(0).to_numpy(), 1)
    np.add.at(change, offset + values.field(1).to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0
