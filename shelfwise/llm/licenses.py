"""License notices in texts, by diagonal voting against known templates.

Every run of `GRAM` words of a text is hashed and joined with the same runs of
the license templates. A match votes for its diagonal, the difference between
its place in the text and in the template. Neighbouring diagonals, where words
were added or left out, are merged into one span, and a span counts when it
covers enough of its template. Short phrases that name a license are templates
of a single run. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import Workspace
from shelfwise.llm.terms import terms, terms_and_end
from shelfwise.sources.tables import read_table

GRAM = 3
# Words that may be added or missing between two parts of one notice.
MAX_SHIFT = 6
# Share of a template's runs that a span must hold.
MIN_COVERAGE = 0.6

# Phrases whose words name a license wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening or notice texts of common licenses.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
]


def template_runs(spark: SparkSession, templates: list[tuple[str, str]], phrases: dict[str, str]) -> DataFrame:
    """Word runs of the templates: gram (hash), template, label, place, runs (in the template), phrase."""
    rows = [(i, label, text, False) for i, (label, text) in enumerate(templates)]
    rows += [(len(rows) + i, label, text, True) for i, (text, label) in enumerate(phrases.items())]
    words = spark.createDataFrame(rows, "template int, label string, text string, phrase boolean").withColumn("words", terms(F.col("text")))
    size = F.when(F.col("phrase"), F.size("words")).otherwise(F.lit(GRAM))
    placed = words.withColumn("size", size).withColumn("runs", F.size("words") - F.col("size") + 1).withColumn("place", F.explode(F.expr("sequence(0, runs - 1)")))
    gram = F.when(F.col("size") == 2, F.expr("xxhash64(words[place], words[place + 1])")).otherwise(F.expr("xxhash64(words[place], words[place + 1], words[place + 2])"))
    return placed.select(gram.alias("gram"), "template", "label", "place", "runs", "phrase")


def license_mentions(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> tuple[DataFrame, DataFrame]:
    """What the texts of `docs` (doc_id, text) hold: (documents, spans).

    documents: row (a number for each input row), doc_id, n_words.
    spans: row, label, phrase, first and last (word positions where runs start,
    from 0), coverage (share of the template). `phrases` are of two or three words.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "licenses")
    runs = work.store(template_runs(spark, templates, phrases), "template-runs")
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), terms_and_end(F.col("text").cast("string")).alias("words"))
    at = words.select("row", "doc_id", "words", F.posexplode("words").alias("position", "word"))
    # The empty word after the last one stands for the document itself: it takes part without a template.
    grams = F.when(F.col("word") == "", F.array(F.lit(None).cast("long"))).otherwise(F.array(
        F.xxhash64("word", F.get("words", F.col("position") + 1)),
        F.xxhash64("word", F.get("words", F.col("position") + 1), F.get("words", F.col("position") + 2))))
    posted = at.select("row", "doc_id", "position", F.explode(grams).alias("gram")).join(runs, "gram", "left").where("template IS NOT NULL OR gram IS NULL")
    votes = work.store(posted.drop("gram"), "votes")

    documents = votes.where("template IS NULL").select("row", "doc_id", F.col("position").cast("long").alias("n_words"))
    named = votes.where("phrase").select("row", "label", "phrase", F.col("position").alias("first"), F.col("position").alias("last"), F.lit(1.0).alias("coverage"))
    diagonals = (votes.where("NOT phrase").withColumn("diagonal", F.col("position") - F.col("place"))
                 .groupBy("row", "template", "label", "runs", "diagonal")
                 .agg(F.min("position").alias("first"), F.max("position").alias("last"), F.collect_set("place").alias("places")))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    opens = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT, F.lit(True)).cast("int")
    merged = (diagonals.withColumn("opens", opens).withColumn("span", F.sum("opens").over(order)).groupBy("row", "template", "label", "runs", "span")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held")))
    verified = merged.withColumn("coverage", F.col("held") / F.col("runs")).where(F.col("coverage") >= MIN_COVERAGE)
    return documents, named.unionByName(verified.select("row", "label", F.lit(False).alias("phrase"), "first", "last", "coverage"))


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    `n_base` counts the places of PHRASES, `first_word` and `last_word` are the
    smallest and largest of them (null without any), and `base_labels` names their
    licenses. `labels` adds those of the templates found. Both are sorted, joined
    by commas and empty without a license. `score` is the largest share of a
    template found. Null and empty texts have no words. Repeated rows each give a
    row; other columns are ignored.
    """
    documents, spans = license_mentions(docs)
    found = spans.groupBy("row").agg(
        F.count_if("phrase").alias("n_base"), F.min(F.when(F.col("phrase"), F.col("first"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("first"))).alias("last_word"), F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base"),
        F.collect_set("label").alias("all"), F.max("coverage").alias("score"))
    return documents.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce(F.array_join(F.array_sort("base"), ","), F.lit("")).alias("base_labels"), F.coalesce(F.array_join(F.array_sort("all"), ","), F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def licenses_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """License notices in the whole document table."""
    return license_scan(read_table(spark, root, "documents", ["doc_id", "text"]))
