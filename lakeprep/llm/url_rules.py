"""URL filters: written rules first, then association rules mined from labelled pages.

A URL becomes a set of tokens (scheme, host labels, words of the path, names of parameters).  FP-growth finds the
token combinations that are frequent among labelled pages; those that make a page bad with enough confidence and
support are kept, unless a shorter combination says the same at least as surely.  To judge a URL, its tokens look
up the rules in an inverted index, where each rule stands under its rarest token only.

A null URL, or one without ``://``, has an empty host and path and no tokens; no rule fits it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep import workspace

BAD = "label=bad"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def tokens(url: Column) -> Column:
    """The distinct tokens of a URL; numbers stand for themselves nowhere, since they name single pages."""
    host, path = host_and_path(url)
    scheme = F.concat(F.lit("scheme="), F.translate(F.substring_index(url, "://", 1), UPPER, LOWER))
    names = F.transform(F.regexp_extract_all(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("([^&=]+)(=[^&]*)?"), 1), lambda x: F.concat(F.lit("param="), x))
    hosts = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x))
    words = F.transform(F.regexp_extract_all(path, F.lit(r"([^/0-9]+)"), 1), lambda x: F.concat(F.lit("path="), x))
    return F.when(F.contains(url, F.lit("://")), F.array_distinct(F.concat(F.array(scheme), hosts, words, names))).otherwise(F.array().cast("array<string>"))


def written_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, like ``example.net/en/``, and its verdict; null if none fits.

    ``rules`` holds (verdict, host, path).  A rule fits its host and all subdomains if the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, its_host, its_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == its_host) | host.endswith(f".{its_host}")) & path.startswith(its_path)
        rule, verdict = F.when(fits, its_host + its_path).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """(rule, items, key, confidence, support) from rows of (tokens, bad).

    Support is the share of labelled pages that have the tokens and are bad; confidence is the share of bad pages
    among those that have the tokens.  ``key`` is the rule's rarest token.
    """
    spark = labelled.sparkSession
    schema = "rule long, items array<string>, key string, confidence double, support double"
    baskets = labelled.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    if baskets.isEmpty():
        return spark.createDataFrame([], schema)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    singles = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    found = (
        model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
        .select(F.array_sort("antecedent").alias("items"), "confidence", "support")
        .withColumn("rule", F.xxhash64("items"))
    )
    parts = found.select("rule", "confidence", "support", "items", F.explode("items").alias("item"))
    # A rule is idle if one of its tokens can go and the rest is a rule at least as sure.
    shorter = found.select(F.col("rule").alias("shorter"), F.col("confidence").alias("as_sure"))
    idle = (
        parts.where(F.size("items") > 1)
        .withColumn("shorter", F.xxhash64(F.array_remove("items", F.col("item"))))
        .join(shorter, "shorter")
        .where(F.col("as_sure") >= F.col("confidence"))
        .select("rule")
        .distinct()
    )
    keyed = parts.join(singles, "item").groupBy("rule").agg(F.min_by("item", F.struct("freq", "item")).alias("key"))
    return found.join(idle, "rule", "left_anti").join(keyed, "rule").select("rule", "items", "key", "confidence", "support")


def match_rules(urls: DataFrame, rules: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """(id columns, items, confidence) of the surest rule whose tokens the URL has; URLs without one are left out.

    ``urls`` has the id columns and ``tokens``.  Equal token sets are judged once.
    """
    sets = urls.select("tokens").distinct()
    looked_up = sets.select("tokens", F.explode("tokens").alias("key")).join(rules, "key")
    fits = looked_up.where(F.size(F.array_except("items", "tokens")) == 0)
    best = fits.groupBy("tokens").agg(F.max_by(F.struct("items", "confidence"), F.struct("confidence", "support", "rule")).alias("best"))
    return urls.join(best, "tokens").select(*id_cols, "best.items", "best.confidence")


def judge(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    min_support: float = 0.002,
    min_confidence: float = 0.6,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """(page_id, host, path, rule, verdict, mined_tokens, mined_confidence) of every page.

    ``labels`` has doc_id, quality and toxic; a page shows the document whose number is the last one in its path, and
    is bad if that document is toxic or of low quality.
    """
    spark = pages.sparkSession
    base = workspace.run_dir(spark, "url-rules")
    url = F.col(url_col)
    host, path = host_and_path(url)
    pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), tokens(url).alias("tokens")).write.parquet(f"{base}/pages")
    parsed = spark.read.parquet(f"{base}/pages")
    shown = F.regexp_extract("path", r"(\d{1,18})[^0-9]*$", 1).try_cast("long")
    bad = labels.select(F.col("doc_id").alias("shown"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")).where("bad IS NOT NULL")
    mined = mine_rules(parsed.withColumn("shown", shown).join(bad, "shown").select("tokens", "bad"), min_support, min_confidence)
    mined.write.parquet(f"{base}/rules")
    sets = match_rules(parsed.select("tokens").distinct(), spark.read.parquet(f"{base}/rules"), ["tokens"])
    rule, verdict = written_rule(F.col("host"), F.col("path"), rules)
    return parsed.join(sets, "tokens", "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("items").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.array_join("items", " ").alias("mined_tokens"), F.col("confidence").alias("mined_confidence"),
    )
