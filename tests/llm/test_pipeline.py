"""The corpus pipeline stage by stage, and as a whole, on small tables with columns of awkward names."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from runlife.llm import licenses
from runlife.llm.workers import ship

EXTRA = ["n_removed", "n_bytes", "kept", "doc", "cut", "passes", "col", "count", "first", "score"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents, some with a stand-in for an insult, in two sources; near copies, a shared passage, null and empty texts."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("su", "tre", "wal", "hil", "sea", "mo") for b in ("n", "e", "k", "l", "s", "on", "ta", "ri")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = text(60)
    texts = [text(rng.randint(30, 120)) + " blork" * (i % 5 == 0) for i in range(400)]
    texts += [texts[1] + " end", texts[1], f"{text(20)} {passage}", f"{text(25)} {passage}", None, ""]
    rows = [(i, t, "ab"[i % 7 == 0], len(t or ""), *range(len(EXTRA))) for i, t in enumerate(texts)]
    root = str(tmp_path_factory.mktemp("tables"))
    names = ", ".join(f"{name} int" for name in EXTRA)
    spark.createDataFrame(rows, f"doc_id long, text string, source string, n_chars int, {names}").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_keeps_the_columns_and_does_its_work(spark, tables, scratch_dir):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, {}
    for number, (name, stage) in enumerate(stages.items()):
        stage(spark, docs, tables).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        assert docs.columns[: len(columns)] == columns
        assert docs.where(" OR ".join(f"{extra} <> {i}" for i, extra in enumerate(EXTRA))).isEmpty()
        left[name] = docs.select("doc_id", "text").collect()
    ids = {name: [r.doc_id for r in rows] for name, rows in left.items()}
    toxic = set(range(0, 400, 5))
    assert len(toxic & set(ids["toxicity"])) < 8 and len(ids["toxicity"]) > 310
    assert 1 in ids["near duplicates"] and not {400, 401} & set(ids["near duplicates"])
    cut = dict(left["repeated strings"])
    assert len(cut[403]) < 250 < len(cut[402])
    assert set(ids["source mix"]) <= set(cut)
    assert sorted(map(str, left["piece encoding"])) == sorted(map(str, left["source mix"]))


def test_the_whole_run_leaves_only_its_result(spark, tables):
    shared = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(shared)) if os.path.isdir(shared) else set()
    rows = corpus_pipeline.run(spark, tables).select("text", "piece_ids", "n_tokens").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert len(rows) > 250
    for row in rows[::9]:
        assert np.frombuffer(row.piece_ids, "<u4").tolist() == library.encode(row.text, add_bos=True, add_eos=True)
    new = [name for name in set(os.listdir(shared)) - before if name.startswith("corpus")]
    assert len(new) == 1 and os.listdir(f"{shared}/{new[0]}") == ["4"]


def test_licenses_of_repeated_rows_and_long_texts(spark):
    long = " ".join(f"clause{i}" for i in range(200))
    rows = [(1, "mit license"), (1, "mit license"), (1, "an apache license"), (None, "cc by"), (2, long)]
    licenses_of = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_base, r.labels) for r in licenses.scan_licenses(licenses_of).collect())
    assert got == [("1", 1, "apache"), ("1", 1, "mit"), ("1", 1, "mit"), ("2", 0, ""), ("None", 1, "cc-by")]
    found = licenses.scan_licenses(licenses_of, notices={long: "own"}).where("doc_id = 2").first()
    assert (found.labels, found.score) == ("own", 1.0)


def test_workers_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 30, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    ship(spark)
    found = [row.size for row in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 30_000_000 and max(found) < 6_000_000
