"""Corpus reports over stored tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlife.llm import exact_copies, licenses, mixing, near_text, near_vectors, neighbours, page_text, pieces, repeated_bytes, repeated_words, token_alignment, toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    return pieces.round_trip(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of its sources at target weights."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "finish")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of each document, with its smallest id kept."""
    return near_text.near_duplicates(_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with equal labels."""
    return near_vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth one."""
    rows = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(rows, rows.where("vec_id % 100 = 0"), 10)


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of words that stand elsewhere too."""
    return repeated_words.summary(repeated_words.without_repeated_words(_table(spark, tables_dir, "documents")))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings that stood earlier in the corpus."""
    return repeated_bytes.summary(repeated_bytes.without_repeated_bytes(_table(spark, tables_dir, "documents")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, from a network trained on the labels that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, _table(spark, tables_dir, "labels")))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = page_text.extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return token_alignment.align_tokens(_table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy that stays of each document that is equal to others but for white space."""
    return exact_copies.exact_duplicates(_table(spark, tables_dir, "documents"))
