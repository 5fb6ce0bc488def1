"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "one", "two words", "▁ ▁a", "a\x00b\tc\nd", "é é ﬁ ①", "İstanbul ΣΑΣ σας", "日本語 テスト",
    "don't I'm <s> <|endoftext|>", "x" * 30_000, "same text here again", "same text here again", "aaaa " * 400,
    "Licensed under the Apache License, Version 2.0.", "MIT-license MIT license; GENERAL public License",
]


def documents(spark: SparkSession, texts=ODD_TEXTS) -> DataFrame:
    """Odd texts with ids from 0, a repeated row, rows without an id, and extra columns with names that clash."""
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    rows += [(3, "again", "x", 1), (3, "again", "x", 1), (None, "no id", None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, bits string, n_tokens int")


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "doc_id long, text string")


def pairs(df: DataFrame) -> list[tuple]:
    """(doc_id, text) of every row, with null texts as empty ones."""
    return [(r.doc_id, r.text or "") for r in df.collect()]
