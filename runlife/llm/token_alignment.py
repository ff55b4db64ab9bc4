"""Aligning the tokens that two tokenizers make of the same text.

Both rows of tokens cover the same bytes, so each is a rising list of the offsets where
its tokens end. Offsets in both lists cut the text into groups, the smallest pieces that
both tokenizers keep apart, and every token of a group is linked with every token of the
other side. The lists are intersected by galloping: each end of the shorter one starts at
the place in the longer one where it would stand if both ran evenly, strides away from
there in doubling steps until it is passed, and finishes with a binary search in between.

How many documents link a pair of tokens is counted over the whole corpus in three steps:

1. Each task encodes and aligns documents. It writes their pairs packed as bytes, and for each
   chunk of some millions of pairs one list of the different ones with their documents.
2. These lists, many times shorter than the pairs themselves, are summed by pair.
3. The sums go back to the chunks that hold the pair and meet the documents there.

So the frequent pairs, which nearly all documents have, cross the network once a chunk.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlife.llm.pieces import SPACE, default_model
from runlife.llm.tables import written
from runlife.llm.texts import ranges, slices
from runlife.llm.workers import ship

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
# How byte-level vocabularies of this kind cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_PAIRS = 8 << 20
LISTED = 1 << 16  # pairs in one row of a chunk's list
SMALL = 64  # pairs of a group up to which repeated ones are found with all others of the document


def default_byte_level() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE)


class Vocabulary:
    """Bytes and decimal digits of each token id, as flat arrays."""

    def __init__(self, tokens: list[bytes]):
        self.size = len(tokens)
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.length = np.fromiter(map(len, tokens), dtype=np.int64, count=self.size)
        self.start = np.cumsum(self.length) - self.length
        self.digits = np.arange(self.size).astype(f"S{len(str(self.size))}")
        self.n_digits = np.char.str_len(self.digits)
        self.digits = self.digits.view(np.uint8).reshape(self.size, -1)

    def text(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.start[ids], self.length[ids])]


def byte_level(file: bytes) -> tuple[Vocabulary, Callable[[str], np.ndarray]]:
    """Vocabulary and encoder of a byte-level BPE model in JSON; the text gets a space in front."""
    model = json.loads(file)
    # Bytes that print stand for themselves, the others for the characters from 256 on.
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printed)))}
    special = {token["id"] for token in model["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["model"]["vocab"].items() if i not in special}
    order = [model["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
    if order != sorted(order):
        raise ValueError("the ids of merged tokens do not follow the order of merging")
    encoder = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return Vocabulary(tokens), lambda text: encoder.encode_to_numpy(f" {text}").astype(np.int64)


def piece_level(file: bytes) -> tuple[Vocabulary, Callable[[str], np.ndarray]]:
    """Vocabulary and encoder of a SentencePiece model, which puts the space in front itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
    return Vocabulary(tokens), lambda text: np.array(model.encode(text), dtype=np.int64)


def gallop(short: np.ndarray, long: np.ndarray, hint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both rising lists of the values that they share; ``hint`` is where each short value may stand in ``long``."""
    fenced = np.concatenate([[-1], long, [np.iinfo(np.int64).max]])
    at = hint + 1
    forward = fenced[at] < short
    low, high = np.where(forward, at, 0), np.where(forward, len(fenced) - 1, at)
    row, stride = np.arange(len(short)), 1
    while len(row):
        probe = np.clip(at[row] + np.where(forward[row], stride, -stride), 0, len(fenced) - 1)
        less = fenced[probe] < short[row]
        low[row[less]], high[row[~less]] = probe[less], probe[~less]
        row = row[less == forward[row]]
        stride *= 2
    row = np.flatnonzero(high - low > 1)
    while len(row):
        middle = (low[row] + high[row]) >> 1
        less = fenced[middle] < short[row]
        low[row[less]], high[row[~less]] = middle[less], middle[~less]
        row = row[high[row] - low[row] > 1]
    found = np.flatnonzero(fenced[high] == short)
    return found, high[found] - 1


class Alignment:
    """Groups of both sides' tokens for a slice of texts. Texts that a side does not give back exactly have no tokens."""

    def __init__(self, texts: list[str | None], sides: list[tuple[Vocabulary, Callable[[str], np.ndarray]]]):
        self.sides = [vocabulary for vocabulary, _ in sides]
        none = np.zeros(0, dtype=np.int64)
        rows = [[], []]
        for text in texts:
            ids = [encode(text) for _, encode in sides] if text else [none, none]
            whole = np.frombuffer(f" {text}".encode(), dtype=np.uint8) if text else none
            if not all(np.array_equal(v.text(i), whole) for v, i in zip(self.sides, ids, strict=True)):
                ids = [none, none]
            rows[0].append(ids[0])
            rows[1].append(ids[1])
        self.counts = [np.fromiter(map(len, row), dtype=np.int64, count=len(row)) for row in rows]
        self.ids = [np.concatenate([none, *row]) for row in rows]
        ends = [np.cumsum(v.length[i]) for v, i in zip(self.sides, self.ids, strict=True)]
        a, b = (0, 1) if len(ends[0]) <= len(ends[1]) else (1, 0)
        first = [np.cumsum(count) - count for count in self.counts]
        text_of = np.repeat(np.arange(len(texts)), self.counts[a])
        place = np.arange(len(ends[a])) - first[a][text_of]
        hint = first[b][text_of] + place * self.counts[b][text_of] // np.maximum(self.counts[a][text_of], 1)
        last = [none, none]
        last[a], last[b] = gallop(ends[a], ends[b], hint)
        # Per group and side: place after its last token, number of tokens; and its text.
        self.stop = [side + 1 for side in last]
        self.width = [np.diff(stop, prepend=0) for stop in self.stop]
        self.text_of = text_of[last[a]]
        self.n_groups = np.bincount(self.text_of, minlength=len(texts))

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; empty where it has no tokens."""
        place, digits, n_digits = [], [], []
        longest = 1 + max(vocabulary.digits.shape[1] for vocabulary in self.sides)
        for side, (vocabulary, ids) in enumerate(zip(self.sides, self.ids, strict=True)):
            before = self.stop[1] - self.width[1] if side == 0 else self.stop[0]
            place.append(np.arange(len(ids)) + np.repeat(before, self.width[side]))
            written_out = np.zeros((len(ids), longest), dtype=np.uint8)
            written_out[:, : vocabulary.digits.shape[1]] = vocabulary.digits[ids]
            mark = np.full(len(ids), ord(","), dtype=np.uint8)
            mark[self.stop[side] - 1] = ord("|;"[side])
            written_out[np.arange(len(ids)), vocabulary.n_digits[ids]] = mark
            digits.append(written_out)
            n_digits.append(vocabulary.n_digits[ids] + 1)
        total = len(place[0]) + len(place[1])
        rows, lengths = np.zeros((total, longest), dtype=np.uint8), np.zeros(total, dtype=np.int64)
        for p, d, n in zip(place, digits, n_digits, strict=True):
            rows[p], lengths[p] = d, n
        flat = memoryview(rows[rows > 0])
        stops = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(self.counts[0] + self.counts[1])].tolist()
        return [hashlib.sha256(flat[start : stop - 1]).hexdigest() if stop > start else "" for start, stop in zip([0, *stops], stops)]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of different linked pairs of each text; and each pair, rising within its text, with its number of links.

        A pair is the first side's id times the size of the second vocabulary, plus the second side's id.
        """
        size = self.sides[1].size
        space = self.sides[0].size * size
        n = self.width[0] * self.width[1]
        few = n <= SMALL
        group = np.repeat(np.flatnonzero(few), n[few])
        at = ranges(np.zeros(int(few.sum()), dtype=np.int64), n[few])
        first = [stop - width for stop, width in zip(self.stop, self.width, strict=True)]
        a = self.ids[0][first[0][group] + at // self.width[1][group]]
        b = self.ids[1][first[1][group] + at % self.width[1][group]]
        keys, links = [self.text_of[group] * space + a * size + b], [np.ones(len(a), dtype=np.int64)]
        for g in np.flatnonzero(~few).tolist():  # equal tokens of a wide group are counted before they are paired
            (a, n_a), (b, n_b) = (np.unique(ids[stop[g] - width[g] : stop[g]], return_counts=True) for ids, stop, width in zip(self.ids, self.stop, self.width, strict=True))
            keys.append((self.text_of[g] * space + a[:, None] * size + b).ravel())
            links.append((n_a[:, None] * n_b).ravel())
        keys, links = np.concatenate(keys), np.concatenate(links)
        order = np.argsort(keys)
        keys, links = keys[order], links[order]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        links = np.add.reduceat(links, new) if len(new) else links
        return np.bincount(keys[new] // space, minlength=len(self.n_groups)), keys[new] % space, links


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in the narrowest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max())) if len(values) else np.uint8).tobytes()


def _unpacked(raw: bytes, count: int) -> np.ndarray:
    return np.frombuffer(raw, dtype=f"u{len(raw) // count if count else 1}").astype(np.int64)


_ALIGNED = "chunk long, doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_pairs long, pairs binary, links binary, listed array<long>, n_docs array<long>"
_COUNTED = "doc_id {id}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _align(models: list[bytes], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sides = [byte_level(models[0]), piece_level(models[1])]
    chunk = TaskContext.get().partitionId() << 32
    listed, n_docs, held = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), []

    def add_up() -> tuple[np.ndarray, np.ndarray]:
        pairs = np.concatenate([listed, *held])
        order = np.argsort(pairs)
        pairs, counts = pairs[order], np.concatenate([n_docs, np.ones(len(pairs) - len(listed), dtype=np.int64)])[order]
        new = np.flatnonzero(np.diff(pairs, prepend=-1))
        return pairs[new], np.add.reduceat(counts, new) if len(new) else counts

    def chunk_list() -> Iterator[pa.RecordBatch]:
        for start in range(0, len(listed), LISTED):
            part = slice(start, start + LISTED)
            yield _document_rows(chunk, id_type, listed=[listed[part]], n_docs=[n_docs[part]])

    seen = waiting = 0
    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        for part in slices(batch, "text", 1 << 20):
            found = Alignment(part["text"].to_pylist(), sides)
            n_pairs, pairs, links = found.pairs()
            stops = np.cumsum(n_pairs).tolist()
            spans = [slice(start, stop) for start, stop in zip([0, *stops], stops)]
            n_links = np.bincount(found.text_of, found.width[0] * found.width[1], len(part)).astype(np.int64)
            yield _document_rows(
                chunk, id_type, doc_id=part["doc_id"], n_a=found.counts[0], n_b=found.counts[1], n_groups=found.n_groups, n_links=n_links,
                groups_sha256=found.digests(), n_pairs=n_pairs, pairs=[_packed(pairs[s]) for s in spans], links=[_packed(links[s]) for s in spans],
            )
            held.append(pairs)
            seen, waiting = seen + len(pairs), waiting + len(pairs)
            if waiting > CHUNK_PAIRS // 8 or seen > CHUNK_PAIRS:
                (listed, n_docs), held, waiting = add_up(), [], 0
            if seen > CHUNK_PAIRS:
                yield from chunk_list()
                chunk, seen, listed, n_docs = chunk + 1, 0, listed[:0], n_docs[:0]
    if seen:
        (listed, n_docs), held = add_up(), []
        yield from chunk_list()


def _document_rows(chunk: int, id_type: pa.DataType, **columns) -> pa.RecordBatch:
    """Rows of the table of aligned documents; columns that are not given are null."""
    kinds = {"doc_id": id_type, "groups_sha256": pa.string(), "pairs": pa.binary(), "links": pa.binary(), "listed": pa.list_(pa.int64()), "n_docs": pa.list_(pa.int64())}
    names = [column.split(" ")[0] for column in _ALIGNED.split(", ")]
    length = len(next(iter(columns.values())))
    arrays = [pa.array(columns[name], kinds.get(name, pa.int64())) if name in columns else pa.nulls(length, kinds.get(name, pa.int64())) for name in names[1:]]
    return pa.RecordBatch.from_arrays([pa.array([chunk] * length, pa.int64()), *arrays], names)


def _count(docs: pa.Table, sums: pa.Table) -> pa.Table:
    """Looks up the corpus-wide counts of each document's pairs; both tables belong to one chunk."""
    order = np.argsort(sums["pair"].to_numpy())
    pair, count, best = (sums[name].to_numpy()[order] for name in ("pair", "count", "best"))
    n_best, count_sum = [], []
    for n, pairs, links in zip(*(docs[name].to_pylist() for name in ("n_pairs", "pairs", "links")), strict=True):
        at, links = np.searchsorted(pair, _unpacked(pairs, n)), _unpacked(links, n)
        n_best.append(int(links @ best[at]))
        count_sum.append(int(links @ count[at]))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    new = {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
    return pa.table([new[name] if name in new else docs[name] for name in names], names)


def align_tokens(docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary (a) and of a SentencePiece model (b) match in each document.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: tokens of either
    side, groups and links; links whose pair is linked in more documents than any other pair of its a token
    (ties included); the sum over links of the number of documents that link their pair; and the SHA-256 of
    the groups written as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that either side does not give back byte for byte, has no tokens: zeros and
    an empty digest. Rows that repeat a document count as documents of their own. Reads ``doc_id`` and ``text`` only.
    """
    ship(docs.sparkSession)
    models = []
    for path in (byte_level_file or default_byte_level(), piece_file or default_model()):
        with open(path, "rb") as file:
            models.append(file.read())
    id_type = dict(docs.dtypes)["doc_id"]
    size = sentencepiece.SentencePieceProcessor(model_proto=models[1]).get_piece_size()
    aligned = written(docs.select("doc_id", "text").mapInArrow(lambda batches: _align(models, batches), _ALIGNED.format(id=id_type)))
    listed = aligned.where("listed IS NOT NULL").select("chunk", F.explode(F.arrays_zip("listed", "n_docs")).alias("one"))
    listed = listed.select(F.col("chunk").alias("in_chunk"), F.col("one.listed").alias("pair"), F.col("one.n_docs").alias("n_docs"))
    counts = listed.groupBy("pair").agg(F.sum("n_docs").alias("count"))
    # An a token has at most as many pairs as there are b tokens.
    most = F.max("count").over(Window.partitionBy(F.floor(F.col("pair") / size)))
    counts = counts.withColumn("best", (F.col("count") == most).cast("long"))
    sums = listed.select("in_chunk", "pair").join(counts, "pair")
    return (
        aligned.where("listed IS NULL").drop("listed", "n_docs").groupBy("chunk")
        .cogroup(sums.groupBy("in_chunk"))
        .applyInArrow(_count, _COUNTED.format(id=id_type))
    )
