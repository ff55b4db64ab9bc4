"""Toxicity scores from a bidirectional recurrent network with attention pooling.

A word enters the network as the sum of a vector for the word and the mean vector of
its letter groups, both found by hashing. Two gated recurrent layers read a window of
words from either side, attention weighs the states, and one unit scores the window.
All overlapping windows of a text are scored, and the highest counts.

Labels are for whole documents, so training first measures which words mark toxic
documents. That picks the window to learn from in each document, and starts off one
component of the word vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlife.llm.recurrent import Adam, gru, gru_gradient, sigmoid
from runlife.llm.texts import Words, mix, ranges, slices
from runlife.llm.workers import ship

WINDOW = 32
STRIDE = 16
WORD_BITS, LETTER_BITS = 16, 12
INPUTS, STATES = 10, 10
THRESHOLD = 0.3
MOST_DOCUMENTS = 2000  # of each label, to learn from
LEAST_DOCUMENTS = 30  # with a word, for its vector to be trained


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a slice: number for each word; word bucket, letter-group buckets and their number for each distinct one."""
    hashes, first, number = np.unique(words.hash, return_index=True, return_inverse=True)
    start, length = words.start[first], words.end[first] - words.start[first]
    counts = np.maximum(1, length - 2)
    at = ranges(start, counts)
    lower = words.data | np.where((words.data >= 65) & (words.data <= 90), 32, 0).astype(np.uint8)
    letters = np.concatenate([lower, np.zeros(2, np.uint8)]).astype(np.uint64)
    ends = np.repeat(start + length, counts)
    group = letters[at] | np.where(at + 1 < ends, letters[at + 1], 0).astype(np.uint64) << np.uint64(8) | np.where(at + 2 < ends, letters[at + 2], 0).astype(np.uint64) << np.uint64(16)
    return number, (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), (mix(group + np.uint64(1)) >> np.uint64(64 - LETTER_BITS)).astype(np.int64), counts


def _windows(counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of texts: text number, first word and number of words."""
    number = np.where(counts > 0, np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1), 0)
    row = np.repeat(np.arange(len(counts)), number)
    offset = (np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
    return row, first[row] + offset, np.minimum(WINDOW, counts[row] - offset)


class Network:
    """Weights of the network, window scores and training."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 0.3 / np.sqrt(shape[0]) if len(shape) > 1 else 0.1, shape).astype(np.float32)
        self.w = {"letters": rng.normal(0, 0.1, (1 << LETTER_BITS, INPUTS)).astype(np.float32), "words": np.zeros((1 << WORD_BITS, INPUTS), np.float32)}
        for side in ("ahead", "back"):
            self.w |= {f"in_{side}": normal(INPUTS, 3 * STATES) * 3, f"bias_{side}": np.zeros(3 * STATES, np.float32), f"u_{side}": normal(STATES, 3 * STATES)}
        self.w |= {"attend": normal(2 * STATES), "out": normal(2 * STATES), "bias": np.zeros(1, np.float32)}

    def _inputs(self, words: np.ndarray, letters: np.ndarray, counts: np.ndarray) -> np.ndarray:
        begin = np.cumsum(counts) - counts
        return self.w["words"][words] + np.add.reduceat(self.w["letters"][letters], begin, axis=0) / counts[:, None].astype(np.float32)

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = np.where(mask, states @ self.w["attend"], -1e9)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        return weight, np.einsum("nt,nth->nh", weight, states)

    def score_texts(self, column: pa.Array) -> np.ndarray:
        """Highest window score of each text; 0 for a text without words."""
        words = Words(column, lower=True)
        scores = np.zeros(len(words.counts))
        if not len(words.hash):
            return scores
        number, word, letters, counts = _features(words)
        inputs = self._inputs(word, letters, counts)
        projected = {side: inputs @ self.w[f"in_{side}"] + self.w[f"bias_{side}"] for side in ("ahead", "back")}
        row, start, length = _windows(words.counts, words.first[:-1])
        for a in range(0, len(row), 4096):
            part = slice(a, a + 4096)
            steps = np.arange(int(length[part].max()))
            mask = steps < length[part, None]
            at = number[np.minimum(start[part, None] + steps, len(number) - 1)]
            states = np.concatenate([gru(projected[side][at], mask, self.w[f"u_{side}"], side == "back") for side in ("ahead", "back")], axis=2)
            np.maximum.at(scores, row[part], sigmoid(self._pool(states, mask)[1] @ self.w["out"] + self.w["bias"]))
        return scores

    def fit(self, texts: pa.RecordBatch, toxic: np.ndarray, stands_for: np.ndarray, steps: int = 240, seed: int = 5) -> None:
        """Learn from the column ``text`` and labels 0 and 1. Whole texts are read, a slice at a time.

        ``stands_for`` is the number of labelled documents that each one represents. Only the
        cut depends on it: words are judged within the documents given, whatever their shares.
        """
        # How far each word bucket's documents lean to toxic ones, in standard deviations.
        every, bad, first = np.zeros(1 << WORD_BITS), np.zeros(1 << WORD_BITS), 0
        for part in slices(texts, "text"):
            words = Words(part["text"], lower=True)
            seen = np.unique(words.text_of << WORD_BITS | (words.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64))
            bucket, label = seen & (1 << WORD_BITS) - 1, toxic[first + (seen >> WORD_BITS)]
            every += np.bincount(bucket, minlength=1 << WORD_BITS)
            bad += np.bincount(bucket, weights=label, minlength=1 << WORD_BITS)
            first += len(part)
        if not every.any() or toxic.min() == toxic.max():
            self.w["bias"][:] = 4 * (toxic.mean() if len(toxic) else 0) - 2
            return
        expected = every * toxic.mean()
        lean = ((bad - expected) / np.sqrt(expected + 1)).astype(np.float32)
        # Leanings within chance count as none. A rare word's vector would only tell the
        # document that it stands in, so it is not trained.
        self.w["words"][:, 0] = np.clip((lean - 2.5) / 2, 0, 2)
        common = every >= LEAST_DOCUMENTS
        # Of a toxic document its most leaning window is learned from, of others the three most leaning.
        picked, first, distinct = [], 0, 0
        for part in slices(texts, "text"):
            words = Words(part["text"], lower=True)
            if len(words.hash):
                number, word, letters, counts = _features(words)
                row, start, length = _windows(words.counts, words.first[:-1])
                highest = np.maximum.reduceat(np.append(lean[word[number]], -9), np.stack([start, start + length], 1).ravel())[::2]
                order = np.lexsort((-highest, row))
                rank = np.arange(len(row)) - np.searchsorted(row[order], row[order])
                chosen = order[(rank == 0) | ((rank < 3) & (toxic[first + row[order]] == 0))]
                used, at = np.unique(number[np.minimum(start[chosen, None] + np.arange(WINDOW), len(number) - 1)], return_inverse=True)
                own = letters[ranges((np.cumsum(counts) - counts)[used], counts[used])]
                picked.append((at.reshape(-1, WINDOW) + distinct, length[chosen], toxic[first + row[chosen]], word[used], own, counts[used]))
                distinct += len(used)
            first += len(part)
        at, length, target, word, letters, counts = (np.concatenate(column) for column in zip(*picked, strict=True))
        mask, target = np.arange(WINDOW) < length[:, None], target.astype(np.float32)
        rng, adam = np.random.default_rng(seed), Adam(self.w, 0.015)
        for _ in range(-(-steps // -(-len(at) // 256))):
            order = rng.permutation(len(at))
            for a in range(0, len(order), 256):
                batch = order[a : a + 256]
                adam.step(self._gradients(at[batch], mask[batch], target[batch], word, letters, counts, common))
        self._calibrate(texts, toxic, stands_for)

    def _calibrate(self, texts: pa.RecordBatch, toxic: np.ndarray, stands_for: np.ndarray) -> None:
        """Shift the scores so that THRESHOLD parts the documents represented best (highest F1)."""
        scores = np.clip(np.concatenate([self.score_texts(part["text"]) for part in slices(texts, "text")]), 1e-9, 1 - 1e-9)
        order = np.argsort(-scores, kind="stable")
        hits = np.cumsum((toxic * stands_for)[order])
        best = int(np.argmax(2 * hits / (np.cumsum(stands_for[order]) + hits[-1])))
        odds = np.log(scores[order] / (1 - scores[order]))
        cut = (odds[best] + odds[min(best + 1, len(odds) - 1)]) / 2
        self.w["bias"] += np.float32(np.log(THRESHOLD / (1 - THRESHOLD)) - cut)

    def _gradients(self, at, mask, target, word, letters, counts, common) -> dict[str, np.ndarray]:
        used, place = np.unique(at, return_inverse=True)
        place = place.reshape(at.shape)
        own_letters = letters[ranges((np.cumsum(counts) - counts)[used], counts[used])]
        inputs = self._inputs(word[used], own_letters, counts[used])
        x, kept, states = inputs[place], {}, []
        for side in ("ahead", "back"):
            kept[side] = []
            states.append(gru(x @ self.w[f"in_{side}"] + self.w[f"bias_{side}"], mask, self.w[f"u_{side}"], side == "back", kept[side]))
        states = np.concatenate(states, axis=2)
        weight, pooled = self._pool(states, mask)
        error = (sigmoid(pooled @ self.w["out"] + self.w["bias"]) - target).astype(np.float32) / len(target)
        d_pooled = error[:, None] * self.w["out"]
        d_weight = np.einsum("nh,nth->nt", d_pooled, states)
        d_attend = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
        d_states = weight[:, :, None] * d_pooled[:, None] + d_attend[:, :, None] * self.w["attend"]
        out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True), "attend": np.einsum("nt,nth->h", d_attend, states)}
        d_inputs = np.zeros_like(inputs)
        for i, side in enumerate(("ahead", "back")):
            d_x, out[f"u_{side}"] = gru_gradient(d_states[:, :, i * STATES : (i + 1) * STATES], mask, self.w[f"u_{side}"], kept[side])
            out[f"in_{side}"], out[f"bias_{side}"] = np.einsum("nti,ntg->ig", x, d_x), d_x.sum(axis=(0, 1))
            np.add.at(d_inputs, place, d_x @ self.w[f"in_{side}"].T)
        out["words"], out["letters"] = np.zeros_like(self.w["words"]), np.zeros_like(self.w["letters"])
        np.add.at(out["words"], word[used], d_inputs * common[word[used], None])
        np.add.at(out["letters"], own_letters, np.repeat(d_inputs / counts[used, None].astype(np.float32), counts[used], axis=0))
        return out


def held_out(doc_id):
    """Whether a document's label is kept for testing: a quarter of all, by a hash of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_DOCUMENTS) -> Network:
    """Network learned from labelled documents that are not held out, at most ``most`` of each label.

    Null labels and null texts are left out. With more documents than that, those
    with the smallest hashes of doc_id are taken, the same in every run, and each
    stands for its part of all documents with its label, so that the cut between the
    labels follows their real shares. The network learns in one task, and only its
    weights come to the driver.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    totals = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    picked = [
        known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("stands_for", F.lit(max(1.0, totals.get(value, 0) / most)))
        for value in (0, 1)
    ]
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    ship(docs.sparkSession)
    learned = rows.select("doc_id", "text", "toxic", "stands_for").repartition(1).sortWithinPartitions("doc_id", "text", "toxic").mapInArrow(_learn, "name string, weights binary")
    network = Network()
    for name, weights in learned.collect():
        network.w[name] = np.frombuffer(weights, np.float32).reshape(network.w[name].shape)
    return network


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights of a network trained on all batches."""
    batches = [batch for batch in batches if len(batch)]
    if batches:
        rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        network = Network()
        network.fit(rows, rows["toxic"].to_numpy(), rows["stands_for"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(list(network.w)), pa.array([w.astype(np.float32).tobytes() for w in network.w.values()], pa.binary())], ["name", "weights"])


def score(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) to the documents; a null or empty text scores 0.

    A column already named so is replaced.
    """
    ship(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            yield pa.array(np.concatenate([np.zeros(0), *(shared.value.score_texts(part["text"]) for part in slices(batch, "text"))]))

    return docs.withColumn("score", scores("text"))
