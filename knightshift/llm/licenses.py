"""License scan: find known license phrases and notices in texts by diagonal voting.

Every run of k words in a text is hashed and joined to the places where the
templates have the same run. A copy of a template puts all its hits on one
diagonal (place in the text minus place in the template), so hits are counted
per diagonal. An inserted or missing word moves the rest of a copy to a
neighbouring diagonal; neighbours are merged, and the share of the template
that the merged span covers decides.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knightshift import storage

#: Runs of letters, digits and everything beyond ASCII.
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 3
#: Merged diagonals lie at most so many words apart, and a copy may be so many times as long as its template.
DRIFT, STRETCH = 3, 1.5

#: Label and phrase; every exact occurrence counts.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Label and opening words of common license notices; near copies count too.
NOTICES = {
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                "associated documentation files the software to deal in the software without restriction",
    "apache-2-notice": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted provided "
                "that the following conditions are met",
    "gpl": "gnu general public license",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation",
    "mpl-2-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": "creative commons attribution",
    "all-rights-reserved": "all rights reserved",
}


def runs(words: Column) -> Column:
    """Hash of every run of `RUN` words, by place; empty for shorter texts."""
    last = F.size(words) - RUN
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*[words[i + j] for j in range(RUN)])
    )).otherwise(F.array().cast("array<bigint>"))


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per run of a template: hash, label, template, exact, runs in all, place. Only as long as the templates."""
    rows = [(label, text, exact) for exact, table in ((True, phrases), (False, notices)) for label, text in table.items()]
    if short := [text for _, text, _ in rows if len(text.split()) < RUN]:
        raise ValueError(f"templates need {RUN} words or more: {short}")
    table = spark.createDataFrame(rows, "label string, template string, exact boolean")
    hashed = table.withColumn("runs", runs(F.split("template", " ")))
    return hashed.select("label", "template", "exact", F.size("runs").alias("all_runs"),
                         F.posexplode("runs").alias("at", "run"))


def scanned(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
            coverage: float = 0.7) -> DataFrame:
    """Per document (doc_id, text): n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts the places where a phrase stands word for word, first_word
    and last_word are the smallest and largest of them (null if there is
    none), and base_labels are their labels. `labels` adds the notices of
    which a span covers `coverage` or more. Both are sorted and joined by
    commas, empty if there are none. `score` is the largest share of a
    template found, 1 for a phrase. A null text counts as empty; other
    columns are ignored. doc_id must be unique and not null.
    """
    known = templates(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    words = docs.select("doc_id", F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORDS), F.lit(0)).alias("w"))
    hits = (
        words.select("doc_id", F.size("w").alias("n_words"), F.posexplode_outer(runs(F.col("w"))).alias("place", "run"))
        .join(F.broadcast(known), "run", "left")
    )
    # Text runs without a template keep their document in the result as one row.
    diagonals = hits.groupBy(
        "doc_id", "n_words", "label", "template", "exact", "all_runs", (F.col("place") - F.col("at")).alias("diagonal")
    ).agg(F.count("at").alias("votes"), F.min("at").alias("low"), F.max("at").alias("high"))
    # A few rows per document, read twice below; the texts are scanned once.
    diagonals = storage.materialize(diagonals, "licenses")
    whole = F.col("exact") & (F.col("votes") == F.col("all_runs"))
    line = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    near = diagonals.where(~F.col("exact")).withColumn(
        "opens", (F.col("diagonal") - F.lag("diagonal", 1, -10**9).over(line) > DRIFT).cast("int"))
    spans = near.withColumn("span", F.sum("opens").over(line)).groupBy("doc_id", "label", "template", "all_runs", "span").agg(
        F.sum("votes").alias("votes"), F.max("votes").alias("most"),
        (F.max(F.col("diagonal") + F.col("high")) - F.min(F.col("diagonal") + F.col("low")) + 1).alias("length"))
    # Repeats of a part can't pass for the whole: the votes must fit in one copy's length.
    # One diagonal is always a single copy, also where copies follow each other so closely that their diagonals merge.
    together = F.when(F.col("length") <= F.col("all_runs") * STRETCH + DRIFT, F.least(F.col("votes") / F.col("all_runs"), F.lit(1.0)))
    covered = F.greatest(together, F.col("most") / F.col("all_runs"))
    merged = spans.groupBy("doc_id").agg(
        F.collect_set(F.when(covered >= coverage, F.col("label"))).alias("more"), F.max(covered).alias("share"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base = diagonals.groupBy("doc_id", "n_words").agg(
        F.count_if(whole).alias("n_base"),
        F.min(F.when(whole, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(whole, F.col("diagonal"))).alias("last_word"),
        F.collect_set(F.when(whole, F.col("label"))).alias("found"),
    )
    more = F.coalesce("more", F.array().cast("array<string>"))
    return base.join(merged, "doc_id", "left").select(
        "doc_id", F.col("n_words").cast("long"), "n_base", F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        joined(F.col("found")).alias("base_labels"), joined(F.concat("found", more)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
