"""Preparing a training corpus: clean, deduplicate, mix and encode the documents in stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with
the columns of ``docs``; the last one adds the piece ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlife.llm import mixing, near_text, pieces, repeated_bytes, toxicity
from runlife.llm.tables import intermediate_tables, remove, written
from runlife.session import shared_dir


def _nested(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its id, so that no column of its own clashes with another."""
    return docs.select("doc_id", F.struct("*").alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold; the network learns from the labels table."""
    network = toxicity.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = toxicity.score(docs.select(F.struct("*").alias("doc"), "text"), network)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("doc.*")


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row for each doc_id: of several, the first one by text, then by the other columns."""
    repeated = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    order = F.struct("text", *(name for name in docs.columns if name != "text"))
    first = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(order).alias("first")).select("first.*")
    return docs.join(repeated, "doc_id", "left_anti").unionByName(first)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, once."""
    docs = one_row_each(docs)
    kept = near_text.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept.distinct(), "doc_id", "left_semi")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without strings that stood earlier; documents of which nothing is left go.

    Where a cut falls inside a character, the rest of it becomes a replacement character.
    """
    cleaned = repeated_bytes.without_repeated_bytes(docs).where("n_removed > 0")
    cleaned = cleaned.select("doc_id", F.struct((F.col("n_removed") < F.col("n_bytes")).alias("stays"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text")).alias("cut"))
    joined = _nested(docs).join(cleaned.dropDuplicates(["doc_id"]), "doc_id", "left").where("cut IS NULL OR cut.stays")
    new = {"text": F.coalesce("cut.text", "doc.text"), "n_chars": F.when(F.col("cut").isNull(), F.col("doc")["n_chars"]).otherwise(F.length("cut.text"))}
    return joined.select(*(new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources at their target weights: a document comes once for each pass that takes words of it."""
    mixed = mixing.mix_sources(docs).where("taken > 0").select("doc_id", F.ceil(F.col("taken") / F.col("size")).cast("int").alias("passes"))
    joined = _nested(docs).join(mixed.dropDuplicates(["doc_id"]), "doc_id")
    return joined.select("doc", F.explode(F.sequence(F.lit(1), "passes"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with the piece ids of their texts, and the number of ids."""
    return pieces.encode_texts(docs).withColumn("n_tokens", F.octet_length("piece_ids") / 4)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("source mix", mix_to_targets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass the documents through all stages; each result is written to the shared folder and read by the next.

    Only the last result stays there.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        with intermediate_tables(spark):
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        if number:
            remove(spark, f"{folder}/{number - 1}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
