"""Licence notices and licence texts in documents, exact or with small changes.

Each template (a phrase, a notice or the text of a licence) is a list of word groups with
their positions. All groups of a document are joined with them. A match says at which offset
the template would lie in the document, and all matches of one copy vote for the same
offset: its diagonal. Words that were put in or left out move the rest to a neighbouring
diagonal, so neighbours are merged. A merged span counts when enough of the template's
groups stand in it.

Everything here is built from DataFrame functions. Groups are joined where the document is
read, against a broadcast table of a few thousand template groups; only matches and one row
for each document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a licence. They count only word for word.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Notices by which works refer to a licence, and characteristic passages of licence texts.
NOTICES = [
    ("cc-by", "licensed under cc by 4.0"),
    ("cc-by-sa", "licensed under cc by-sa 4.0"),
    ("cc-by-nc", "licensed under cc by-nc 4.0"),
    ("cc-by-nd", "licensed under cc by-nd 4.0"),
    ("cc-by", "licensed under a creative commons attribution 4.0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4.0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4.0 international license"),
    ("mpl", "subject to the terms of the mozilla public license v. 2.0"),
    ("bsd", "governed by a bsd style license"),
    ("proprietary", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files to deal in the software without restriction including without limitation the rights to use "
            "copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met redistributions of source code must retain the above copyright notice this "
            "list of conditions and the following disclaimer"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify "
                  "publish use compile sell or distribute this software"),
]

#: Words in the groups of phrases, and in those of longer templates.
PHRASE_GROUP, NOTICE_GROUP = 2, 4
#: A value at the head of every document's groups, matched by one row of the template table, so that each document stays.
_ALWAYS = 0


def _words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _with_groups(texts: DataFrame) -> DataFrame:
    """``texts`` with n_words, and hashes of all pairs and quadruples of consecutive words."""
    def joined(column: str, apart: int) -> Column:
        n = F.greatest(F.size(column) - apart, F.lit(0))
        return F.zip_with(F.slice(column, F.lit(1), n), F.slice(column, F.lit(1 + apart), n), lambda x, y: F.xxhash64(x, y))

    # Each step is a projection of its own, so that Spark computes its array once for each row.
    return texts.withColumn("__words", _words(F.col("text"))).withColumns({
        "n_words": F.size("__words").cast("long"), "pairs": joined("__words", 1)}).withColumn("fours", joined("pairs", 2)).drop("__words")


def license_templates(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Word groups of all templates: template (its number), label, is_phrase, n_groups, position and word_group."""
    listed = F.array(*(F.struct(F.lit(k).alias("template"), F.lit(label).alias("label"), F.lit(k < len(phrases)).alias("is_phrase"),
                                F.lit(text).alias("text")) for k, (label, text) in enumerate([*phrases, *notices])))
    rows = _with_groups(spark.range(1).select(F.inline(listed)))
    groups = F.when(F.col("is_phrase"), F.col("pairs")).otherwise(F.col("fours"))
    return rows.select("template", "label", "is_phrase", F.size(groups).alias("n_groups"),
                       F.posexplode(groups).alias("position", "word_group"))


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  slack: int = 4, min_share: float = 0.6) -> DataFrame:
    """Licences that each row of ``docs`` (doc_id, text) names, refers to or holds.

    ``phrases`` (two words or more) and ``notices`` (four or more) are lists of (label, text).
    Notices may differ from the document by up to ``slack`` words put in or left out at a place, as
    long as ``min_share`` of their groups of four words are there. Returns doc_id, n_words and spans,
    an array of (start, end, label, is_phrase, share) ordered by start: the words from start up to
    end, counted from 0, and how much of the template they hold.

    Null and empty texts have no words and no spans; null ids and repeated rows are kept row by row.
    """
    templates = license_templates(docs.sparkSession, phrases, notices)
    always = docs.sparkSession.range(1).select(
        F.lit(-1).alias("template"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("is_phrase"),
        F.lit(0).alias("n_groups"), F.lit(0).alias("position"), F.lit(_ALWAYS).cast("long").alias("word_group"))
    grouped = _with_groups(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"))
    groups = grouped.select("row", "doc_id", "n_words", F.size("pairs").alias("n_pairs"), F.posexplode(
        F.concat(F.array(F.lit(_ALWAYS).cast("long")), "pairs", "fours")).alias("at", "word_group"))
    # The template table holds the constants of this module or the caller's list, never data.
    votes = groups.join(F.broadcast(templates.unionByName(always)), "word_group").withColumn(
        "at", F.col("at") - 1 - F.when(F.col("is_phrase"), 0).otherwise(F.col("n_pairs")))

    # All further steps go by row: one shuffle serves them all.
    votes = votes.repartition("row").withColumn("diagonal", F.when(F.col("template") >= 0, F.col("at") - F.col("position")))
    template = ["row", "doc_id", "n_words", "template", "label", "is_phrase", "n_groups"]
    diagonals = votes.groupBy(*template, "diagonal").agg(
        F.collect_set("position").alias("positions"), F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("is_phrase"), 0).otherwise(slack)
    spans = diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "span", F.sum("apart").over(in_order)).groupBy(*template, "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("n_held"),
        F.min("first").alias("start"), F.max("last").alias("last"))
    share = F.try_divide("n_held", "n_groups")
    end = F.col("last") + F.when(F.col("is_phrase"), PHRASE_GROUP).otherwise(NOTICE_GROUP)
    holds = (F.col("template") >= 0) & (share >= F.when(F.col("is_phrase"), 1.0).otherwise(min_share))
    return spans.groupBy("row", "doc_id", "n_words").agg(F.array_sort(F.collect_list(F.when(holds, F.struct(
        F.col("start").cast("long").alias("start"), end.cast("long").alias("end"), "label", "is_phrase", share.alias("share"))))).alias(
        "spans")).drop("row")


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences of every document: how often phrases name one and where, and the labels of all spans."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumn("phrases", F.filter("spans", lambda s: s["is_phrase"]))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform("phrases", lambda s: s["start"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("phrases").alias("base_labels"), labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
