"""License texts in documents by diagonal voting.

Every two neighbouring words of a text are hashed, and so are those of the license templates.  A join brings
equal hashes together.  Each meeting votes for a diagonal: the word's position in the document less its
position in the template.  A copy of a template puts its votes on one diagonal, which is one place in the text; where words
were added or left out, it goes on along a neighbouring one.  Neighbouring diagonals are merged into a span.  A span is
verified before it counts as the license: it must have enough of the template's word pairs, each counted once and
all in the template's order.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, lower-cased.  Null and empty
texts have no words.  Equal rows get equal results.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Short names that must stand word for word: (label, words).
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

#: Sentences by which licenses are known: (label, words).  A span may differ in some words.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("mit-notice", "released under the mit license"),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("gpl-notice", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


#: Words that may be added to or left out of a notice before its votes are too far from each other.
NEAR = 4


def words(text: Column) -> Column:
    """The lower-cased words of a text; a null text has none."""
    lower = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_pairs(found: Column) -> Column:
    """The hash of each word and the one after it; the last word, which has none after it, gives null."""
    return F.zip_with(found, F.slice(found, F.lit(2), F.greatest(F.size(found), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def templates(spark: SparkSession, texts: Sequence[tuple[str, str]], slack: int, coverage: float) -> DataFrame:
    """(template, label, pairs, slack, coverage, at, pair): a row for each word pair of each template."""
    rows = F.from_json(F.lit(json.dumps([{"label": a, "text": b} for a, b in texts])), "array<struct<label:string,text:string>>")
    each = spark.range(1).select(F.explode(rows).alias("t")).select(F.xxhash64("t.label", "t.text").alias("template"), "t.label", words(F.col("t.text")).alias("w"))
    return each.select(
        "template", "label", (F.size("w") - 1).alias("pairs"), F.lit(slack).alias("slack"), F.lit(coverage).alias("coverage"), F.posexplode(word_pairs(F.col("w"))).alias("at", "pair")
    ).where("pair IS NOT NULL")


def _matches(near: Column) -> Column:
    """(position, down): places of word pairs in the text and, negated, in the template, in the order of the text."""
    places = F.transform(near, lambda d: F.transform(d["value"], lambda at: F.struct((d["diagonal"] + at).alias("position"), (-at).alias("down"))))
    return F.array_sort(F.flatten(places))


def _longest_in_order(places: Column) -> Column:
    """How many numbers of an array can be kept so that each is greater than the one before."""

    def extended(lasts: Column, at: Column) -> Column:
        # The k-th entry is the smallest number on which k numbers in order can end.
        below = F.size(F.filter(lasts, lambda x: x < at))
        return F.concat(F.slice(lasts, F.lit(1), below), F.array(at), F.slice(lasts, below + 2, F.size(lasts)))

    return F.size(F.aggregate(places, F.array().cast("array<int>"), extended))


def license_spans(docs: DataFrame, known: DataFrame, id_cols: Sequence[str], words_col: str = "words") -> DataFrame:
    """(id columns, template, label, first_word, last_word, score): the spans of ``docs`` that match a template.

    ``docs`` has the id columns and an array of words.  ``score`` is the share of the template's word pairs.
    The templates are a fixed list and are broadcast.
    """
    ids = list(id_cols)
    pairs = docs.select(*ids, F.posexplode(word_pairs(F.col(words_col))).alias("position", "pair"))
    votes = pairs.join(F.broadcast(known), "pair").withColumn("diagonal", F.col("position") - F.col("at"))
    one = [*ids, "template", "label", "pairs", "slack", "coverage", "diagonal"]
    by_diagonal = votes.groupBy(*one).agg(F.collect_set("at").alias("held"))
    around = Window.partitionBy(*ids, "template").orderBy("diagonal").rangeBetween(-NEAR, NEAR)

    def near(column: str) -> Column:
        """The values of the diagonals that may belong to the same copy."""
        others = F.collect_list(F.struct("diagonal", F.col(column).alias("value"))).over(around)
        return F.filter(others, lambda x: F.abs(x["diagonal"] - F.col("diagonal")) <= F.col("slack"))

    enough = F.aggregate("near", F.lit(0), lambda n, x: n + F.size(x["value"])) >= F.col("coverage") * F.col("pairs")
    merged = by_diagonal.withColumn("near", near("held")).where(enough).withColumn("pairs_found", _matches(F.col("near")))
    score = _longest_in_order(F.transform("pairs_found", lambda m: -m["down"])) / F.col("pairs")
    verified = merged.withColumn("score", score).where("score >= coverage")
    rated = verified.withColumn("rating", F.struct("score", F.size("held").alias("held"), (-F.col("diagonal")).alias("first")))
    best = rated.withColumn("rivals", near("rating")).where(~F.exists("rivals", lambda x: x["value"] > F.col("rating")))
    first, last = F.element_at("pairs_found", 1)["position"], F.element_at("pairs_found", -1)["position"]
    return best.select(*ids, "template", "label", first.alias("first_word"), (last + 1).alias("last_word"), "score")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its words, the places of the short names, and all labels.

    Columns: doc_id, n_words, n_base, first_word and last_word (smallest and largest start of a short name, or
    null), base_labels, labels, score (the best share of a template that was found).
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    known = templates(spark, PHRASES, 0, 1.0).union(templates(spark, NOTICES, NEAR, 0.8))
    spans = license_spans(keyed.select("doc_id", "text_hash", words(F.col("text")).alias("words")), known, ["doc_id", "text_hash"])
    base = F.col("template").isin([r.template for r in templates(spark, PHRASES, 0, 1.0).select("template").distinct().collect()])
    found = spans.groupBy("doc_id", "text_hash").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    counted = keyed.select("doc_id", "text_hash", F.size(words(F.col("text"))).cast("long").alias("n_words")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_hash") == F.col("f.text_hash"))
    return counted.join(found.alias("f"), same, "left").select(
        "d.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
