"""A training corpus from raw documents: clean, deduplicate, decontaminate and tokenize.

Each stage takes the documents that the one before it kept and is written as Parquet before the next one reads it.
All stages but the last return the columns of ``documents``.  Rows are told apart by a hash of id and text, so rows
without an id or with a repeated one take part like any other.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.llm import decontamination, piece_tokens, repeats, simhash, toxicity
from lakeprep.sources.tables import load

KEY = "_row_key"
#: Repeated passages of over 50 words are removed.
REPEATED_WORDS = 51


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))


def _stored(keys: DataFrame) -> DataFrame:
    """Keys as a table of known size, so that Spark broadcasts them only if they are few."""
    path = workspace.run_dir(keys.sparkSession, "pipeline-keys")
    keys.write.parquet(path)
    return keys.sparkSession.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5."""
    field = toxicity.train(docs, load(spark, data_dir, "labels"))
    keyed = _keyed(docs)
    toxic = toxicity.score(keyed, field, id_col=KEY).where("score >= 0.5").select(F.col("doc_id").alias(KEY))
    return keyed.join(_stored(toxic), KEY, "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicate_groups(simhash.fingerprints(keyed, words=3, id_col=KEY), distance=3)
    ids = keyed.groupBy(KEY).agg(F.min("doc_id").alias("own_id"), F.count(F.lit(1)).alias("copies"))
    members = groups.select(F.col("doc_id").alias(KEY), "component_id").distinct().join(ids, KEY)
    first = F.min_by(F.struct(KEY, "copies"), F.struct(F.col("own_id").isNull(), "own_id", KEY))
    kept = _stored(members.groupBy("component_id").agg(first.alias("first")).select("first.*"))
    once = keyed.join(kept.where("copies = 1"), KEY, "left_semi")
    repeated = keyed.join(kept.where("copies > 1"), KEY, "left_semi").dropDuplicates([KEY])
    return once.unionByName(repeated).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of over 50 words that occur more than once in the corpus."""
    cut = repeats.remove_repeats(docs, REPEATED_WORDS, by_words=True, carry=docs.columns)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length(text).cast("long")).otherwise(F.col("row.n_chars"))}
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    keyed = _keyed(docs)
    leaked = decontamination.find_leaks(keyed, load(spark, data_dir, "benchmark"), id_col=KEY)
    return keyed.join(_stored(leaked.select(F.col("doc_id").alias(KEY)).distinct()), KEY, "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded_sha256): the SentencePiece ids of each document, and a digest of the text they decode to."""
    model = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    encoded = piece_tokens.encode_decode(docs, model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaked),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    base = workspace.run_dir(spark, "corpus")
    docs = load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
