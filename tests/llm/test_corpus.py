"""Corpus operators against brute-force versions on small, odd inputs made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from runlife.llm import licenses, mixing, near_text, near_vectors, neighbours, page_text, pieces, repeated_bytes, repeated_words, toxicity

WORD = rb"[^\x20\x09-\x0D]+"


def _texts() -> list[str | None]:
    """Made-up texts: copies, edited copies, shared passages, periodic, empty, null and very long ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 6)))
    base = [" ".join(word() for _ in range(rng.randint(1, 160))) for _ in range(30)]
    passage = " ".join(word() for _ in range(60))
    edited = [re.sub(r"^\S+", "changed", text) for text in base[:12]]
    shared = [f"{text} {passage}  \n{text[:50]}" for text in base[12:20]]
    odd = [None, "", "   \n\t", "one", "a b c d", "A B C D", "ab " * 300, "x" * 900, " ".join(word() for _ in range(9000))]
    return [*base, *base[:6], *edited, *shared, *odd]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, content string").repartition(5)


def _raw() -> dict[int, bytes]:
    return {i: (text or "").encode() for i, text in enumerate(_texts())}


def test_piece_ids_and_decoded_texts_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    rows = pieces.decode_ids(pieces.encode_texts(docs)).select("text", "piece_ids", "decoded").collect()
    assert len(rows) == len(_texts())
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.piece_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text in _raw().items():
        words = re.findall(WORD, re.sub(rb"[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[j : j + 5]) for j in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[b] and group[b] < group[a]:
                    group[a], changed = group[b], True
    rows = near_text.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_bytes_equal_a_scan_in_order(docs):
    seen, want = set(), {}
    for i, text in _raw().items():
        gone = np.zeros(len(text), bool)
        for j in range(len(text) - 99):
            part = text[j : j + 100]
            if part in seen:
                gone[j : j + 100] = True
            seen.add(part)
        want[i] = len(text), int(gone.sum()), bytes(np.frombuffer(text, np.uint8)[~gone])
    rows = repeated_bytes.without_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in rows} == want


def test_repeated_words_equal_counted_windows(docs):
    words = {i: re.findall(WORD, text) for i, text in _raw().items()}
    count = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if count[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        want[i] = len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
    rows = repeated_words.without_repeated_words(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == want


def test_near_duplicate_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(6, 16))
    x = np.float32([base[i % 6] * (1 + i % 3) + rng.normal(size=16) * 0.25 * (i % 4 > 0) for i in range(120)])
    label = [i % 2 for i in range(120)]
    rows = [(i, x[i].tolist(), label[i]) for i in range(120)]
    odd = [(120, None, 0), (121, [0.0] * 16, 0), (122, [float("nan")] * 16, 0), (123, x[0].tolist(), None), (124, [1.0], 0), (125, [None] * 16, 0)]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).toPandas().set_index("vec_id").sort_index()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(label, label) & ~np.eye(120, dtype=bool)
    assert found.n_links.tolist() == [*linked.sum(1).tolist(), 0, 0, 0, 0, 0, 0]
    group = np.arange(120)
    for _ in range(120):
        group = np.minimum(group, np.where(linked, group[None], 999).min(1))
    assert found.component_id.tolist() == [*group.tolist(), *range(120, 126)]


def test_neighbours_find_nine_in_ten_and_all_in_a_small_table(spark):
    x = np.random.default_rng(5).normal(size=(900, 12)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, rows.where("vec_id % 30 = 0"), 10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        far = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(1))
        assert np.allclose(own.sort_values("rank").score, far[own.sort_values("rank").vec_id])
        far[query] = np.inf
        hits += len(set(own.vec_id) & set(np.argsort(far)[:10].tolist()))
    assert hits >= 0.9 * 10 * 30
    few = rows.where("vec_id < 4")
    assert neighbours.nearest(few, few.where("vec_id = 0"), 10).count() == 3
    assert neighbours.nearest(rows.limit(0), rows.limit(0), 10).count() == 0


def test_licenses_count_phrases_and_find_notices(spark):
    notice = next(iter(licenses.NOTICES))
    texts = ["MIT-License, mit license! x", "gnu general public", "CC BY é cc by", None, "", f"start {notice.replace(' person', ' new person')} end", "Apache License"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (5, 2, 0, 2, "mit", "mit"), (3, 0, None, None, "", ""), (5, 2, 0, 3, "cc-by", "cc-by"), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""),
        (len(notice.split()) + 3, 0, None, None, "", "mit"), (2, 1, 0, 0, "apache", "apache"),
    ]


def test_mix_meets_the_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([0, 3, 40, 500]), ["a", "b", "c", "d", None][min(i % 9, 4)]) for i in range(400)] + [(400, None, "a")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(mixed) == 401 and (mixed.taken <= 3 * mixed["size"]).all()
    by_source = mixed.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert ((by_source.target - by_source.taken).between(0, 1)).all() and (by_source.target <= 3 * by_source["size"]).all()
    assert by_source.target.sum() == pytest.approx(mixed["size"].sum())


def test_toxic_documents_are_found_beyond_those_learned_from(spark):
    rng = random.Random(2)
    rude = ["blork", "snarf", "grumph"]  # stand-ins for insults, made up for the test
    text = lambda bad: " ".join([*(rng.choice(["sun", "tree", "walks", "over", "hill", "sea"]) for _ in range(rng.randint(20, 200)))] + [rng.choice(rude)] * bad)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)] + [(600, None, 0), (601, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(table, toxicity.train(table, table)).where(toxicity.held_out(F.col("doc_id"))).toPandas()
    assert ((scored.score >= toxicity.THRESHOLD) == (scored.toxic == 1)).mean() > 0.95


def test_toxicity_cut_follows_the_real_shares_of_the_labels(spark):
    rng = random.Random(6)
    # Made up for the test: "blork" stands in for an insult, "meh" for a word that many more clean documents have.
    text = lambda word: "sun " * rng.randint(3, 12) + word
    rows = [(i, text(("blork", "meh")[i // 20 % 2] if i % 20 == 0 else "meh" if i % 5 == 1 else "sky"), int(i % 20 == 0)) for i in range(8000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(table, toxicity.train(table, table, most=200)).where(toxicity.held_out(F.col("doc_id"))).toPandas()
    flagged = scored.score >= toxicity.THRESHOLD
    assert flagged[scored.toxic == 0].mean() < 0.05 and flagged[scored.text.str.contains("blork")].mean() > 0.95


def test_main_text_leaves_the_furniture_out():
    page = (
        '<html><body><nav><ul><li><a href="/">Home</a></li><li><a href="/x">News</a></li></ul></nav><article><h1>A &amp; B</h1>'
        "<script>var t='</p>'</script><p>First <b>bold</b>\n  words.<p>Second one, somewhat longer than the first.</article>"
        '<footer>&copy; site, all rights reserved</footer></body></html>'
    )
    assert page_text.trained().main_text([page, None, ""]) == ["A & B First bold words. Second one, somewhat longer than the first.", "", ""]


def test_vectors_of_every_length_are_compared_with_their_like(spark):
    rng = np.random.default_rng(8)
    wide, narrow = rng.normal(size=(40, 16)), rng.normal(size=(12, 6))
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*wide, *narrow, *(2 * narrow)])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    found = near_vectors.near_duplicate_vectors(table).where("vec_id >= 52").collect()
    assert len(found) == 12 and all(r.n_links >= 1 and r.component_id <= r.vec_id - 12 for r in found)
    near = {r.query_id: r.vec_id for r in neighbours.nearest(table, table.where("vec_id IN (0, 40, 41)"), 30).where("rank = 1").collect()}
    far = lambda own, i: min((float(((np.array(rows[i][1]) - np.array(v)) ** 2).sum()), j) for j, v, _ in rows if j != i and len(v) == own)[1]
    assert near == {0: far(16, 0), 40: far(6, 40), 41: far(6, 41)}


def test_main_text_goes_on_after_a_self_closing_icon():
    page = '<body><svg class="icon" viewBox="0 0 8 8"/><article><p>First words.</p><svg><path d="M0"/>drawn</svg><p>Last words.</p></article></body>'
    assert [text for _, text in page_text.blocks(page)] == ["First words.", "Last words."]


def test_one_row_of_a_repeated_document_stays(spark):
    text = lambda i: " ".join(f"word{i}x{j}" for j in range(20))
    rows = [(1, text(1), "a"), (1, text(1), "a"), (2, text(3), "a"), (2, text(2), "b"), (3, text(3), "a"), (4, text(2), "a")]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    assert sorted(map(tuple, left.collect())) == [(1, text(1), "a"), (2, text(2), "b"), (3, text(3), "a")]


def test_a_repeated_phrase_of_a_notice_is_no_license(spark):
    rows = licenses.scan_licenses(spark.createDataFrame([(0, "use this file " * 7)], "doc_id long, text string")).collect()
    assert [(r.labels, r.score) for r in rows] == [("", 0.0)]


def test_near_duplicates_are_found_at_lower_similarities(spark):
    words = lambda i: [f"w{i}x{j}" for j in range(44)]
    # 30 of the 50 different runs of five words are in both texts.
    edited = lambda i: [f"new{i}x{j}" if j in (12, 30) else word for j, word in enumerate(words(i))]
    rows = [(i, " ".join(words(i))) for i in range(60)] + [(60 + i, " ".join(edited(i))) for i in range(60)]
    found = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 60).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 60 for i in range(120)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    for result in (pieces.encode_texts(none), near_text.near_duplicates(none), repeated_bytes.without_repeated_bytes(none), repeated_words.without_repeated_words(none), licenses.scan_licenses(none), mixing.mix_sources(none)):
        assert result.count() == 0
    assert toxicity.Network().score_texts(pa.array(["", None], pa.string())).tolist() == [0, 0]
