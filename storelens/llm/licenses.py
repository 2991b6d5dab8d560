"""Licence notices in documents, found by diagonal voting with DataFrame functions only.

Every pair of neighbouring words of every text is joined to the places where the pair stands in the
licence templates.  Each match votes for a diagonal: the place where the template would begin in the
text.  An unchanged notice gives all its votes to one diagonal; where words were added or left out,
the votes move to neighbouring diagonals.  These are merged as far as half the template's length allows,
and where they hold enough of its word pairs, the notice is found, whatever stands before or behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.llm.text_arrays import read_documents

# Names of licence families, found wherever these words stand consecutively.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Usual notices, by SPDX identifier where there is one.  Whole licence texts can be given as a table instead.
TEMPLATES = {
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-text": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-text": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

# Templates are sent to every task, so all of them together may have this many characters.
MAX_TEMPLATE_CHARS = 1_000_000
COVERAGE = 0.75  # share of a template's word pairs that a notice needs


def text_words(text: Column) -> Column:
    """Words of a text: runs of letters, digits and non-ASCII characters, A-Z as a-z; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _word_pairs(texts: DataFrame, *keys: str) -> DataFrame:
    """Each word but the last with the one behind it: keys, place, word, following, pair (their hash)."""
    placed = texts.select(*keys, text_words(F.col("text")).alias("words")).select(*keys, "words", F.posexplode_outer("words").alias("place", "word"))
    placed = placed.select(*keys, "place", "word", F.get("words", F.col("place") + 1).alias("following"))
    return placed.where("following is not null").withColumn("pair", F.xxhash64("word", "following"))


def template_rows(spark: SparkSession, templates: dict[str, str]) -> DataFrame:
    """Templates as rows of (name, text)."""
    rows = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(text).alias("text")) for name, text in templates.items()])
    return spark.range(1).select(F.inline(rows))


def diagonal_votes(documents: DataFrame, key: str, templates: DataFrame) -> DataFrame:
    """Votes of every text for each diagonal of each template (name, text).

    Columns: key, name, pairs (of the template), diagonal (where the template would begin), matched (the
    places of the template's pairs that voted).
    """
    size = templates.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_TEMPLATE_CHARS:
        raise ValueError(f"templates have {size} characters, more than {MAX_TEMPLATE_CHARS}")
    pairs = _word_pairs(templates, "name").select("name", F.col("place").alias("at"), "word", "following", "pair")
    sizes = templates.select("name", (F.size(text_words(F.col("text"))) - 1).alias("pairs"))
    pairs = pairs.join(F.broadcast(sizes), "name")
    found = _word_pairs(documents, key).join(F.broadcast(pairs), ["pair", "word", "following"])
    return found.groupBy(key, "name", "pairs", (F.col("place") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("matched"))


def licence_notices(votes: DataFrame, key: str) -> DataFrame:
    """Places where three quarters of a template's word pairs or more stand on diagonals close together.

    Diagonals are close if they differ by half the template's pairs at most.  Columns: key, name; coverage: the
    largest share of the pairs found there; first_word, end_word: where the notice begins, and ends at the latest.

    Each pair of the template counts once, however often it stands there.  So a vote adds one to all groups
    of diagonals that hold it and no earlier vote of its pair; summing up these changes from the lowest
    diagonal on gives the share of every group, in time that grows with the votes alone.
    """
    notice, enough = [key, "name"], COVERAGE * F.col("pairs")
    votes = votes.withColumn("all", F.sum(F.size("matched")).over(Window.partitionBy(*notice))).where(F.col("all") >= enough)
    votes = votes.select(*notice, "pairs", F.floor(F.col("pairs") / 2).alias("reach"), "diagonal", F.explode("matched").alias("at"))
    earlier = F.lag("diagonal").over(Window.partitionBy(*notice, "at").orderBy("diagonal"))
    since = F.greatest(F.col("diagonal") - F.col("reach"), earlier + 1)
    change = lambda lowest, by: F.struct(lowest.cast("long").alias("lowest"), F.lit(by).alias("by"))
    changes = votes.withColumn("since", since).select(*notice, "pairs", "reach", F.inline(F.array(change(F.col("since"), 1), change(F.col("diagonal") + 1, -1))))
    groups = changes.groupBy(*notice, "pairs", "reach", "lowest").agg(F.sum("by").alias("by")).where("by != 0")

    order = Window.partitionBy(*notice).orderBy("lowest")
    groups = groups.withColumn("held", F.sum("by").over(order)).withColumn("next", F.lead("lowest").over(order))
    # Groups that follow each other without a gap are one notice.
    groups = groups.withColumn("gap", F.count_if(F.col("held") < enough).over(order)).where(F.col("held") >= enough)
    best = F.max(F.struct("held", (-F.col("lowest")).alias("before"), "next"))
    found = groups.groupBy(*notice, "pairs", "reach", "gap").agg(best.alias("best"))
    # Diagonals that all the best groups hold: from the last one's lowest to the first one's highest.
    return found.select(
        *notice, (F.col("best.held") / F.col("pairs")).alias("coverage"), F.greatest(F.lit(0), F.col("best.next") - 1).alias("first_word"),
        (F.col("reach") - F.col("best.before") + F.col("pairs") + 1).alias("end_word"),
    )


def scan_licences(documents: DataFrame, key: str = "doc_id", templates: DataFrame | None = None) -> DataFrame:
    """Licence phrases and notices of every document, by unique key.

    ``templates`` are rows of (name, text) with licence texts of any length, at most a million characters
    together; a text of fewer than two words finds nothing.  Without them the usual notices are looked for.

    Columns: key; n_words; n_base: places of the phrases; first_word, last_word: where the first and
    the last of them begin, null without any; base_labels: their families; labels: those and the
    notices found; both sorted and joined by commas; score: 1 with a phrase, else the best coverage of a
    notice, 0 without any.
    """
    spark = documents.sparkSession
    phrases = diagonal_votes(documents, key, template_rows(spark, PHRASES)).where(F.size("matched") == F.col("pairs"))
    notices = licence_notices(diagonal_votes(documents, key, template_rows(spark, TEMPLATES) if templates is None else templates), key)
    none = F.lit(None)
    found = phrases.select(key, "name", F.col("diagonal").cast("long").alias("place"), F.lit(1.0).alias("coverage"))
    found = found.unionByName(notices.select(key, "name", none.cast("long").alias("place"), "coverage"))
    names = lambda some: F.array_join(F.array_sort(F.collect_set(some)), ",")
    found = found.groupBy(key).agg(
        F.count("place").alias("n_base"), F.min("place").alias("first_word"), F.max("place").alias("last_word"),
        names(F.when(F.col("place").isNotNull(), F.col("name"))).alias("base_labels"),
        names("name").alias("labels"), F.max("coverage").alias("score"),
    )
    sizes = documents.select(key, F.size(text_words(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(found, key, "left").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licences(read_documents(spark, folder))
