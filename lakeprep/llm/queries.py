"""The operators over whole tables, with production settings: each job takes a session and a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.llm import (
    decontamination, exact_search, licenses, piece_tokens, ranked_search, repeats, shards, simhash, token_files, toxicity, url_rules, weighted_sampling, whitening,
)
from lakeprep.sources.tables import load


def _tokenizer(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files and return where each document's tokens lie, with their checksum."""
    path = workspace.run_dir(spark, "token-files")
    token_files.write_token_files(load(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json").read_text(), end_id=1)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and back, with digests of the ids and of the decoded text."""
    both = piece_tokens.encode_decode(load(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model").read_bytes())
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints link at three or fewer differing bits."""
    groups = simhash.near_duplicate_groups(simhash.fingerprints(load(spark, data_dir, "documents"), words=3), distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def weighted_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents, and compare each with an edited copy and with the next document."""
    return weighted_sampling.compare_with_next(load(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards of near equal size; ``slot`` is a row's place in its shard."""
    return shards.assign(load(spark, data_dir, "documents"), n_shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    return url_rules.judge(load(spark, data_dir, "pages"), load(spark, data_dir, "labels"), rules)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all bytes of documents that a string of 400 bytes covers which starts elsewhere too."""
    removed = repeats.remove_repeats(load(spark, data_dir, "documents"), length=400)
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of the labelled ones is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = load(spark, data_dir, "documents")
    field = toxicity.train(documents, load(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score(documents, field)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license names and notices in all documents."""
    return licenses.scan(load(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find copies of benchmark items, whole or edited, in all documents."""
    found = decontamination.find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "score", "first_word", "last_word")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    ranked = ranked_search.top_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"), k=10)
    return ranked.select("item_id", "rank", "doc_id", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on the sixteen leading components of their covariance, scaled to unit variance."""
    return whitening.whiten(load(spark, data_dir, "embeddings"), components=16)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty embeddings with the highest inner product for every twentieth one."""
    matches = exact_search.top_matches(load(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return matches.select("query_id", "rank", "vec_id", "score")
