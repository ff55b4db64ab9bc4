"""Finding license texts by diagonal voting.

Rolling hashes of two consecutive words are joined to the places where the same two
words stand in the license texts. A copy of a license keeps the distance between
its place in the document and its place in the license (the diagonal), so matches
are counted by diagonal; neighbouring diagonals, which arise where a copy has words
added or left out, are merged into one span, and a span counts when it holds enough
different places of the license. Short phrases are licenses of their own that must match whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a license, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening passages of public license notices, and the label of each.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
}

# Frequent words: two of them in a row say nothing about a license.
FREQUENT = set("a and any are as at be by for from in is it not of on or that the this to was with you".split())

NEIGHBOURS = 3
ENOUGH = 0.6


def license_words(text: Column) -> Column:
    """Words of a text: runs of a-z, 0-9 and characters beyond ASCII, after lower-casing A-Z."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _license_places(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """Each pair of words of the licenses: hash, license, offset in it, and how many pairs the license has."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *notices.items()]):
        words = text.split()
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words[:-1], words[1:], strict=True)) if not {a, b} <= FREQUENT]
        rows += [(number, label, text in PHRASES, i, len(pairs), a, b) for i, a, b in pairs]
    table = spark.createDataFrame(rows, "license int, label string, phrase boolean, offset int, pairs int, a string, b string")
    return table.withColumn("pair", F.xxhash64("a", "b")).drop("a", "b")


def license_spans(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Spans of license text: doc_id, label, phrase (or notice), start and end word (from 0, end exclusive), share.

    ``share`` is the part of the license's word pairs that the span holds. Documents
    without licenses, and null or empty texts, have no row; equal rows have one result,
    and rows that share a doc_id but not the text have their own.
    """
    return _spans(_worded(docs), notices).drop("text_hash")


def _worded(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), license_words(F.col("text")).alias("words"))


def _spans(worded: DataFrame, notices: dict[str, str]) -> DataFrame:
    pairs = F.transform(F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda word, i: F.xxhash64(F.get("words", i), word))
    document = ["doc_id", "text_hash"]
    rolling = worded.select(*document, F.posexplode(pairs).alias("place", "pair"))
    places = F.broadcast(_license_places(worded.sparkSession, notices))  # fixed size: the licenses above
    votes = (
        rolling.join(places, "pair")
        .groupBy(*document, "license", "label", "phrase", "pairs", (F.col("place") - F.col("offset")).alias("diagonal"))
        .agg(F.collect_set("offset").alias("offsets"), F.min("place").alias("start"), (F.max("place") + 2).alias("end"))
        .withColumn("votes", F.size("offsets"))
    )
    # A phrase has one diagonal. In a notice, diagonals close to each other are one copy.
    phrases = votes.where("phrase AND votes = pairs")
    near = Window.partitionBy(*document, "license").orderBy("diagonal")
    runs = votes.where("NOT phrase AND votes > 1").withColumn(
        "begins", (F.col("diagonal") - F.coalesce(F.lag("diagonal").over(near), F.lit(-(1 << 40))) > NEIGHBOURS).cast("int")
    )
    merged = (
        runs.withColumn("run", F.sum("begins").over(near))
        .groupBy(*document, "license", "label", "phrase", "pairs", "run")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("offsets")))).alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"))
        .where(F.col("votes") >= F.col("pairs") * ENOUGH)
    )
    columns = [*document, "label", "phrase", "start", "end", (F.col("votes") / F.col("pairs")).alias("share")]
    return phrases.select(*columns).unionByName(merged.select(*columns))


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licenses of every document, one row for each of ``docs``.

    n_words counts the words; n_base the places where a phrase stands, with the first
    and last of them as word positions (null without any); base_labels has the
    phrases' labels and labels also those of notices, sorted and joined by commas
    (empty without any); score, from 0 to 1, is the largest share of a license found.
    A null text counts as empty. Other columns of ``docs`` are ignored. ``notices`` maps
    license texts of any length, in lower case and without punctuation, to labels.
    """
    worded = _worded(docs)
    spans = _spans(worded, notices)
    phrase = F.col("phrase")
    found = spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    counted = worded.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return counted.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"),
        F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
