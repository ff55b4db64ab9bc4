"""Documents that are equal but for white space, found by merging sorted runs of digests.

Every document becomes an entry of its text's digest. The entries of a slice of the
input form a run, sorted by digest, in which equal digests are one entry with the
document to keep and the number of copies. Runs are then merged in rounds, as in a
tournament with several runs to a match: in each round a run exchanges entries with
only the few runs whose numbers differ from its own in one digit, and each of them
merges what it gets for its part of the digests. After the last round each digest
lies in one run.

Copies are combined in every round, so even a text that a third of all documents share
is a few entries per task from the start. The way back is as even: the result for a
digest goes to each run that held it, and from there to that run's documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlife.llm.tables import written

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _merged(entries: DataFrame, best: Column, copies: Column) -> DataFrame:
    """One entry for each digest of a run; the aggregate reads each run in the order of its digests."""
    return entries.groupBy("run", "digest").agg(F.max(best).alias("best"), F.sum(copies).alias("copies"))


def exact_duplicates(docs: DataFrame, fan: int = 16) -> DataFrame:
    """For each document the copy of it that stays: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without white space (space, tab, line feed,
    vertical tab, form feed, carriage return), by their SHA-256. Of equal texts the one with
    the most characters as written stays, then the smallest doc_id; a null doc_id comes last.
    A null text counts as empty, and all empty texts are equal. Rows that repeat a doc_id and
    its text count as copies, and are kept or not together.

    ``fan`` is the largest number of runs merged at a time.
    """
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = max(1, math.ceil(math.log(runs, fan) - 1e-9)) if runs > 1 else 1
    radix = max(2, math.ceil(runs ** (1 / rounds) - 1e-9))
    text = F.coalesce("text", F.lit(""))
    # Written, so that a document's run is settled although it depends on how the input was split.
    entries = written(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
            F.length(text).alias("n_chars"),
            F.pmod(F.spark_partition_id(), F.lit(radix**rounds)).alias("run"),
        )
    )
    # ~id falls as the id rises, so the largest pair has the smallest id.
    leaves = merged = _merged(entries, F.struct("n_chars", F.bitwise_not("doc_id").alias("not_id")), F.lit(1))
    home = F.pmod(F.xxhash64("digest"), F.lit(radix**rounds)).cast("int")
    for level in range(rounds):
        place = radix**level
        digit = lambda run: F.floor(run / place).cast("int") % radix
        partner = F.col("run") + (digit(home) - digit(F.col("run"))) * place
        exchanged = merged.withColumn("run", partner).repartitionById(radix**rounds, F.col("run"))
        merged = _merged(exchanged, F.col("best"), F.col("copies"))
    groups = merged.where("copies > 1").select("digest", F.bitwise_not("best.not_id").alias("keep_id"), F.col("copies").alias("group_size"))
    found = leaves.select("run", "digest").join(groups, "digest")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return entries.join(found, ["run", "digest"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
