"""Near-duplicate documents: MinHash bands propose pairs, odd sketches sift them, full sets decide.

A document's set holds its distinct runs of five words. Documents with equal word
sequences form one class, and only classes are compared. Each class gets MinHash
samples. Samples taken together in bands give buckets, and documents that share a
bucket are candidates. A second kind of samples, the smallest hash in each of many
bins, is folded into a bitmap by parity (an odd sketch): the number of bits in which
two bitmaps differ tells the similarity of two documents precisely where it is high.
A second, smaller bitmap takes every shingle as a sample. It never differs in more bits
than the sets differ in shingles, which makes it the sharper sieve for short texts.
Candidates that pass both are compared on their full sets.

A bucket may hold a third of all documents, so its pairs are never listed. First
each member is tried with the leaders of its buckets, which joins up groups of
copies. A bucket is led by its most central member, the one whose buckets hold the most
documents: where many texts are edits of one, that is the text they stem from. After that only members that are not yet in the group of their bucket's
leader meet the others: first the most similar one, then all that are still apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlife.llm.components import components
from runlife.llm.tables import written
from runlife.llm.texts import Words, grams, mix, ranges, slices
from runlife.llm.workers import ship

SHINGLE = 5
SAMPLES = 156
MISSED = 5e-6
BINS = 512
SKETCH_BITS = 1024
WHOLE_BITS = 512
# The sketch sifts this many standard deviations beyond what is expected at the threshold.
DEVIATIONS = 5

_SIGNED = "doc_id long, n_shingles long, text_high long, text_low long, bands array<long>, sketch array<long>"


def _bands(percent: int) -> tuple[int, int]:
    """Number of bands, and of samples in each, so that documents with a similarity of ``percent`` share no bucket with probability MISSED.

    Bands are as long as SAMPLES allows, since longer ones propose fewer pairs in vain.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    if percent == 100:
        return 1, SAMPLES
    needed = lambda length: math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** length)))
    length = 1
    while needed(length + 1) * (length + 1) <= SAMPLES:
        length += 1
    return needed(length), length


def _samples(shingles: np.ndarray, first: np.ndarray, rows: np.ndarray, number: int) -> np.ndarray:
    """MinHash samples, one row per document with shingles, one column for each of ``number`` hash functions."""
    seeds = mix(np.arange(1, number + 1, dtype=np.uint64))
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(rows), len(seeds)), dtype=np.uint32)
    for i, seed in enumerate(seeds.tolist()):
        out[:, i] = np.minimum.reduceat((low ^ np.uint32(seed >> 32)) * np.uint32(seed & 0xFFFFFFFF | 1) ^ high, first[rows])
    return out


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts end to end, their number and first place for each text; a short text is one shingle."""
    counts, first = words.counts, words.first[:-1]
    full = grams(words.hash, SHINGLE)
    out = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    places = ranges(first, out)
    hashes = np.zeros(len(places), dtype=np.uint64)
    whole = np.repeat(counts >= SHINGLE, out)
    hashes[whole] = full[places[whole]]
    begin = np.cumsum(out) - out
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        part = words.hash[first[row] : first[row] + counts[row]]
        hashes[begin[row]] = mix(grams(part, len(part)) + np.uint64(len(part)))[0]
    return hashes, out, begin


def _distinct(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes within each text, sorted, and their number per text."""
    row = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.bincount(row[new], minlength=len(counts))


def _parity(places: np.ndarray, rows: int, width: int) -> np.ndarray:
    """Bitmaps of ``width`` bits, one per row, with a bit set where an odd number of places fall."""
    bits = (np.bincount(places, minlength=rows * width) & 1).astype(np.uint8).reshape(rows, width)
    return np.packbits(bits, axis=1).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], n_bands: int, length: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            words = Words(batch["text"], lower=True)
            hashes, counts, begin = _shingles(words)
            n = len(batch)
            # The whole sequence of words as two hashes: equal for exact copies only.
            sums = []
            for salt in (1, 2):
                weighed = mix(hashes + np.uint64(salt)) * np.repeat(np.uint64(1), len(hashes))
                place = mix((np.arange(len(hashes)) - np.repeat(begin, counts) + 1).astype(np.uint64) * np.uint64(2 * salt + 1))
                total = np.concatenate([[np.uint64(0)], np.cumsum(weighed * (place | np.uint64(1)))])
                sums.append((total[begin + counts] - total[begin]).view(np.int64))
            distinct, sizes = _distinct(hashes, counts)
            rows = np.flatnonzero(sizes)
            bands, sketches = np.zeros((len(rows), 0), np.int64), np.zeros((len(rows), 0), np.int64)
            if len(rows):
                samples = _samples(distinct, np.cumsum(sizes) - sizes, rows, n_bands * length).astype(np.uint64)
                numbered = mix(samples + (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32)))
                bands = np.zeros((len(rows), n_bands), dtype=np.uint64)
                for i in range(length):
                    bands = mix(bands ^ numbered[:, i * n_bands : (i + 1) * n_bands])
                owner = np.repeat(np.arange(len(rows)), sizes[rows])
                spot = mix(distinct)
                order = np.lexsort((spot, owner))  # the bin is the value's top bits
                owner, spot = owner[order], spot[order]
                cell = owner * BINS + (spot >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
                least = np.concatenate([[True], cell[1:] != cell[:-1]])
                place = owner[least] * SKETCH_BITS + (mix(spot[least]) % np.uint64(SKETCH_BITS)).astype(np.int64)
                whole_place = owner * WHOLE_BITS + (mix(spot) % np.uint64(WHOLE_BITS)).astype(np.int64)
                sketches = np.hstack([_parity(place, len(rows), SKETCH_BITS), _parity(whole_place, len(rows), WHOLE_BITS)])
            lists = []
            for values in (bands.view(np.int64), sketches):
                width = np.zeros(n, dtype=np.int32)
                width[rows] = values.shape[1]
                offsets = np.concatenate([[0], np.cumsum(width)]).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel())))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes.astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]), *lists],
                ["doc_id", "n_shingles", "text_high", "text_low", "bands", "sketch"],
            )


def _linked(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for one in slices(whole, "text_a", 1 << 20):
                for batch in slices(one, "text_b", 1 << 20):
                    hashes, counts = [], []
                    for side in ("text_a", "text_b"):
                        all_of, number, _ = _shingles(Words(batch[side], lower=True))
                        hashes.append(all_of)
                        counts.append(number)
                    rows = np.arange(len(batch))
                    pair = np.concatenate([np.repeat(rows, c) for c in counts])
                    side = np.repeat([0, 1], [len(h) for h in hashes])
                    values = np.concatenate(hashes)
                    order = np.lexsort((side, values, pair))
                    pair, side, values = pair[order], side[order], values[order]
                    same = (pair[1:] == pair[:-1]) & (values[1:] == values[:-1])
                    union = np.bincount(pair[np.concatenate([[True], ~same])] if len(pair) else pair, minlength=len(batch))
                    both = np.bincount(pair[1:][same & (side[1:] != side[:-1])], minlength=len(batch))
                    yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * union))

    return verify


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    pairs = written(pairs)
    # Only texts that are part of a pair are shuffled.
    texts = texts.join(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), "doc_id", "left_semi")
    joined = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(_linked(percent), "a long, b long")


def _sifted(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sketches allow for the wanted similarity, with the bits in which they differ."""
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n_shingles").alias(f"n_{side}")), side)
    return pairs.where(_alike(percent)).select("a", "b", _difference().alias("differ"))


def _difference(first: int = 0, bits: int = SKETCH_BITS) -> Column:
    """Bits in which sketch_a and sketch_b differ, of so many from the given one on."""
    words = range(first // 64, (first + bits) // 64)
    return sum((F.bit_count(F.get("sketch_a", i).bitwiseXOR(F.get("sketch_b", i))) for i in words), start=F.lit(0))


def _alike(percent: int) -> Column:
    """Whether the sketches of two sets allow for a similarity of ``percent``."""
    # Sets that similar differ in at most this share of their total size.
    whole = _difference(SKETCH_BITS, WHOLE_BITS) * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    return whole & (_difference() <= _most_bits(percent))


def _most_bits(percent: int) -> Column:
    """Bits in which the sketches of two sets of sizes n_a and n_b may differ at a similarity of ``percent``."""
    share = percent / 100
    filled = lambda n: BINS * (1 - F.exp(-n / BINS))  # bins with a sample
    union = (F.col("n_a") + F.col("n_b")) / (1 + share)
    samples = F.greatest(F.lit(0.0), filled(F.col("n_a")) + filled(F.col("n_b")) - 2 * share * filled(union))
    spread = 1.3 * F.sqrt(samples) * filled(union) / BINS + 1
    return SKETCH_BITS / 2 * (1 - F.exp(-2 * (samples + DEVIATIONS * spread) / SKETCH_BITS))


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each b, the a that differs least."""
    return pairs.groupBy("b").agg(F.min_by("a", F.struct("differ", "a")).alias("a")).select("a", "b")


def _apart(shared: DataFrame, links: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket but no group, where one is outside the group of the bucket's leader."""
    groups = components(links)
    placed = shared.join(groups.select(F.col("id").alias("doc_id"), F.col("component").alias("group")), "doc_id", "left").join(
        groups.select(F.col("id").alias("leader"), F.col("component").alias("leading")), "leader", "left"
    )
    placed = placed.select("band", "bucket", "doc_id", F.coalesce("group", "doc_id").alias("group"), F.coalesce("leading", "leader").alias("leading"))
    placed = placed.checkpoint()
    outside = placed.where("group <> leading").join(sketches, "doc_id")
    outside = outside.select("band", "bucket", F.col("doc_id").alias("b"), F.col("group").alias("group_b"), F.col("sketch").alias("sketch_b"), F.col("n_shingles").alias("n_b"))
    open_buckets = outside.select("band", "bucket").distinct()
    others = placed.join(open_buckets, ["band", "bucket"], "left_semi").join(sketches, "doc_id")
    others = others.select("band", "bucket", F.col("doc_id").alias("a"), "group", F.col("sketch").alias("sketch_a"), F.col("n_shingles").alias("n_a"))
    met = others.join(outside, ["band", "bucket"]).where((F.col("group") != F.col("group_b")) & _alike(percent))
    return met.select("a", "b", _difference().alias("differ")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of near-duplicate documents, one row for each row of ``docs``.

    Documents are linked when the intersection of their sets is at least ``percent``
    of the union. Returns doc_id, n_shingles (size of the set), component_id (smallest
    doc_id reachable over links) and kept (whether that is the document itself).
    Words are runs of characters other than white space, compared with A-Z in lower
    case. A document with fewer than five words has its whole sequence as its one
    shingle; null texts and texts without words have an empty set and no links.
    Other columns are ignored.
    """
    ship(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    n_bands, length = _bands(percent)
    signed = docs.mapInArrow(lambda batches: _sign(batches, n_bands, length), _SIGNED).checkpoint()
    alike = ["text_high", "text_low", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*alike).agg(F.min_by(F.struct("bands", "sketch"), "doc_id").alias("of"), F.min("doc_id").alias("doc_id"))
    classes = classes.select("doc_id", *alike, "of.bands", "of.sketch").checkpoint()
    sketches = classes.select("doc_id", "n_shingles", "sketch")
    members = classes.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    # Buckets with one member only have nothing to compare.
    sizes = members.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = members.join(sizes, ["band", "bucket"]).checkpoint()
    central = shared.groupBy("doc_id").agg(F.sum("n").alias("met"))
    leaders = shared.join(central, "doc_id").groupBy("band", "bucket").agg(F.min_by("doc_id", F.struct(-F.col("met"), "doc_id")).alias("leader"))
    shared = shared.drop("n").join(leaders, ["band", "bucket"]).checkpoint()
    led = shared.where("leader <> doc_id").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _verified(_nearest(_sifted(led, sketches, percent)), docs, percent).checkpoint()
    links = links.union(_verified(_nearest(_apart(shared, links, sketches, percent)), docs, percent)).checkpoint()
    rest = _apart(shared, links, sketches, percent).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = links.union(_verified(rest, docs, percent))
    found = components(links).select(F.col("id").alias("_id"), "component")
    whole = classes.select(*alike, F.col("doc_id").alias("_id")).join(found, "_id", "left").select(*alike, F.coalesce("component", "_id").alias("_component"))
    component = F.coalesce("_component", "doc_id")
    return signed.select("doc_id", *alike).join(whole, alike, "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
