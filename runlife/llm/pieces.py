"""SentencePiece encoding and decoding with a table of the text's prefixes.

In a merge-type (BPE) vocabulary the encoding of every prefix of a text ends in one
certain piece. An automaton over the pieces finds those that end at a position; of
these, the one that stays apart from the last piece before it, when the two are
merged by the model's rules, is the prefix's last piece. Encoding stores that piece for each
prefix, from left to right, and reads the ids back from the end. The work is linear
in the length of the text.

No piece holds a space after another character, so a text falls into chunks (a word
with the spaces before it) that are encoded independently; a worker remembers the
ids of chunks it has met.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlife.llm.texts import mix, slices
from runlife.llm.workers import ship

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_BARRIER = "\n"  # has no piece of its own
_REMEMBERED = 300_000


def default_model() -> str:
    """Path of the merge-type model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _chunks_of(text: str) -> list[str]:
    """The text cut before each run of spaces, each part without its first space (the text gets one in front)."""
    parts = text.replace(SPACE, " ").split(" ")
    if "" not in parts:
        return parts
    out, spaces = [], 0
    for part in parts:
        if part:
            out.append(" " * spaces + part)
            spaces = 0
        else:
            spaces += 1
    return [*out, " " * (spaces - 1)] if spaces else out


def _merge(text: str, id_of: dict[str, int], score: dict[int, float]) -> tuple[list[str], tuple[int, int] | None]:
    """What merging makes of a piece's text, best score first and then leftmost; and the two pieces merged last."""
    parts, halves = list(text), None
    while len(parts) > 1:
        found = [(-score[i], at) for at, pair in enumerate(zip(parts[:-1], parts[1:], strict=True)) if (i := id_of.get("".join(pair))) is not None]
        if not found:
            break
        at = min(found)[1]
        halves = id_of[parts[at]], id_of[parts[at + 1]]
        parts[at : at + 2] = ["".join(parts[at : at + 2])]
    return parts, halves


class _Table:
    """Fixed map from whole numbers to piece or state numbers, looked up for whole arrays; -1 where absent."""

    def __init__(self, entries: dict[int, int]):
        self.mask = (4 << len(entries).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, dtype=np.int64)
        self.values = np.full(self.mask + 1, -1, dtype=np.int32)
        keys = np.fromiter(entries.keys(), dtype=np.int64, count=len(entries))
        for key, value, slot in zip(keys.tolist(), entries.values(), self._slot(keys).tolist(), strict=True):
            while self.keys[slot] >= 0:
                slot = (slot + 1) & self.mask
            self.keys[slot], self.values[slot] = key, value

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) & np.uint64(self.mask)).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        found = self.keys[slot]
        out = self.values[slot]
        other = np.flatnonzero((found != keys) & (found >= 0))
        while len(other):
            slot[other] = (slot[other] + 1) & self.mask
            found = self.keys[slot[other]]
            out[other] = np.where(found == keys[other], self.values[slot[other]], -1)
            other = other[(found != keys[other]) & (found >= 0)]
        return out


class PieceCodec:
    """Encoder and decoder of one merge-type SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.byte_ids = [0] * 256
        self.raw = [b""] * size  # what each id decodes to
        id_of = {}
        for i in range(size):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.raw[i] = i, bytes([value])
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                id_of[piece], self.raw[i] = i, piece.replace(SPACE, " ").encode()
        if any(SPACE in piece.lstrip(SPACE) for piece in id_of) or _BARRIER in "".join(id_of):
            raise ValueError("the model has pieces that reach over a space or line feed")
        # Merge order: the best score first. Single characters are there from the start.
        score = {i: library.get_score(i) for i in id_of.values()}
        self.rank, self.width = np.full(size + 1, -1, dtype=np.int64), np.ones(size + 1, dtype=np.int64)
        self.head, self.tail = np.full(size + 1, -1, dtype=np.int64), np.full(size + 1, -1, dtype=np.int64)
        states, moves, accepts = {"": 0}, {}, {}
        joined = {}
        for piece, i in id_of.items():
            for cut in range(1, len(piece)):
                if (x := id_of.get(piece[:cut])) is not None and (y := id_of.get(piece[cut:])) is not None:
                    joined[x << 32 | y] = i
            parts, halves = _merge(piece, id_of, score)
            if len(parts) > 1:
                continue  # merging never makes this piece
            self.width[i] = len(piece)
            if halves:
                self.rank[i], (self.head[i], self.tail[i]) = -score[i], halves
            for at, char in enumerate(piece):
                state = states[piece[:at]]
                moves[state << 32 | ord(char)] = states.setdefault(piece[: at + 1], len(states))
            accepts[states[piece]] = i
        self.joined, self.moves = _Table(joined), _Table(moves)
        self.accepts = np.full(len(states), -1, dtype=np.int64)
        self.accepts[list(accepts)] = list(accepts.values())
        self._chunks: dict[str, bytes] = {}

    def _matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every piece found in the text; the automaton steps from all positions at once."""
        chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        at, state, step = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int64), 0
        starts, pieces = [], []
        while len(at):
            state = self.moves.get(state << 32 | chars[at + step]).astype(np.int64)
            step += 1
            going = state >= 0
            at, state = at[going], state[going]
            found = self.accepts[state]
            starts.append(at[found >= 0])
            pieces.append(found[found >= 0])
            inside = at + step < len(chars)
            at, state = at[inside], state[inside]
        return np.concatenate(starts), np.concatenate(pieces)

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the pieces of each pair stay apart when their joined text is merged; left is -1 for no piece.

        Merging is followed back in time. At each moment the left text ends in one
        piece and the right one begins with one; the two texts grow together if these
        can merge before either is used up by a merge of its own side.
        """
        out = np.ones(len(left), dtype=bool)
        row = np.flatnonzero(left >= 0)
        x, y = left[row], right[row]
        never = np.iinfo(np.int64).max
        x_until, y_until = np.full(len(row), never), np.full(len(row), never)
        while len(row):
            both = self.joined.get(x << 32 | y)
            rank = np.where(both >= 0, self.rank[both], never)
            crossed = (both >= 0) & (rank < x_until) & (rank <= y_until)  # of equal merges the left one goes first
            out[row[crossed]] = False
            x_rank, y_rank = self.rank[x], self.rank[y]
            go = ~crossed & ((x_rank >= 0) | (y_rank >= 0))
            row, x, y, x_until, y_until, x_rank, y_rank = (v[go] for v in (row, x, y, x_until, y_until, x_rank, y_rank))
            undo = x_rank > y_rank  # the later merge is undone
            x_until, y_until = np.where(undo, x_rank, x_until), np.where(undo, y_until, y_rank)
            x, y = np.where(undo, self.tail[x], x), np.where(undo, y, self.head[y])
        return out

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk. The prefix tables of all chunks are filled side by side, one position after another."""
        text = "".join(f" {chunk}{_BARRIER}" for chunk in chunks).replace(" ", SPACE)
        n = len(text)
        start, piece = self._matches(text)
        end = start + self.width[piece]
        # A character without a piece is a barrier: nothing merges with it.
        barrier = np.ones(n + 1, dtype=bool)
        barrier[end[self.width[piece] == 1]] = False
        positions = np.arange(n + 1)
        depth = positions - np.maximum.accumulate(np.where(barrier, positions, 0))
        order = np.argsort(depth[end].astype(np.int32), kind="stable")
        start, piece, end = start[order], piece[order], end[order]
        bounds = np.searchsorted(depth[end], np.arange(1, int(depth.max()) + 2))
        last = np.full(n + 1, -1, dtype=np.int64)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            hit = np.flatnonzero(self._apart(last[start[a:b]], piece[a:b])) + a
            last[end[hit]] = piece[hit]
        # Backwards from the end of each chunk, all chunks side by side.
        lengths = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks)) + 1
        begin = np.cumsum(lengths + 1) - lengths - 1
        at, row = begin + lengths, np.arange(len(chunks))
        rows, places, ids = [], [], []
        while len(row):
            rows.append(row)
            places.append(at)
            ids.append(last[at])
            at = at - self.width[last[at]]  # one character where last is -1
            keep = at > begin[row]
            row, at = row[keep], at[keep]
        rows, places, ids = map(np.concatenate, (rows, places, ids))
        order = np.argsort(places)
        rows, places, ids = rows[order], places[order], ids[order]
        if len(bare := np.flatnonzero(ids < 0)):  # spelled in bytes
            spelled = [[self.byte_ids[b] for b in text[i - 1].encode()] for i in places[bare].tolist()]
            counts = np.ones(len(ids), dtype=np.int64)
            counts[bare] = list(map(len, spelled))
            rows, ids = np.repeat(rows, counts), np.repeat(ids, counts)
            ids[ids < 0] = [i for row in spelled for i in row]
        raw = ids.astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(rows, np.arange(len(chunks) + 1))).tolist()
        return [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text with begin and end ids, as little-endian unsigned 32-bit integers."""
        split = [_chunks_of(text) if text else [] for text in texts]
        known = self._chunks
        if len(known) > _REMEMBERED:
            known.clear()
        new = list({chunk for chunks in split for chunk in chunks if chunk not in known})
        known.update(zip(new, self._encode_chunks(new), strict=True) if new else ())
        first, last = (i.to_bytes(4, "little") for i in (self.begin, self.end))
        return [b"".join([first, *map(known.__getitem__, chunks), last]) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """Text of a row of ids; the space that encoding puts in front is taken off."""
        raw = b"".join(map(self.raw.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return raw.decode("utf-8", "replace").removeprefix(" ")


_codecs: dict[bytes, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The process's codec of a model; built once per worker."""
    key = hashlib.sha256(model).digest()
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_texts(docs: DataFrame, model_file: str | None = None, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add a binary column with the ids of each text: little-endian, 4 bytes an id, begin and end ids included.

    A null text counts as empty (begin and end id only). A column already named
    ``ids`` is replaced; all others stay as they are.
    """
    return _with_column(docs, model_file, text, ids, "binary", PieceCodec.encode)


def decode_ids(docs: DataFrame, model_file: str | None = None, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each row of ids (as ``encode_texts`` returns them) decodes to; null ids give an empty text."""
    return _with_column(docs, model_file, ids, text, "string", lambda one, rows: [one.decode(row or b"") for row in rows])


def _with_column(docs: DataFrame, model_file: str | None, source: str, target: str, kind: str, method) -> DataFrame:
    ship(docs.sparkSession)
    with open(model_file or default_model(), "rb") as file:
        model = file.read()

    @F.arrow_udf(kind)
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = codec(model)
        for batch in batches:
            rows = []
            for part in slices(pa.RecordBatch.from_arrays([batch], ["source"]), "source", 1 << 20):
                rows += method(one, part["source"].to_pylist())
            yield pa.array(rows, pa.binary() if kind == "binary" else pa.string())

    return docs.withColumn(target, convert(F.col(f"`{source}`")))


def round_trip(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode and decode every text: doc_id, number of ids, SHA-256 of the ids and of the decoded text.

    Rows stay one to one with ``docs``; repeated rows give repeated results.
    """
    coded = encode_texts(docs.select("doc_id", "text"), model_file)
    decoded = decode_ids(coded, model_file)
    return decoded.select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
