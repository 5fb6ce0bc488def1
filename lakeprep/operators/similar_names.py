"""Closest names by edit distance, without comparing all names with all others.

Two texts that differ by at most d edits become equal when the right d characters or fewer are deleted from each.  So each text is
listed under the hashes of all it can become that way, an ordinary join brings the candidates together, and their distance is
measured.  Only the last characters of long texts are used for the search, which loses nothing: whatever an edit shifts over that
border is counted among the deletions.  The work for a text is therefore bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters at the end of a text that take part in the search.
SEARCHED = 48


def _shortened(texts: Column) -> Column:
    """All texts, and each of them without one of its characters."""
    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, without_one))))


def closest_names(asked: DataFrame, held: DataFrame, most: int) -> DataFrame:
    """(asked, held, distance): for each name of ``asked``, the names of ``held`` at the least distance, if that is at most ``most``.

    Both have one column ``name``.  The distance is the least number of characters inserted, deleted or replaced.
    """
    def listed(names: DataFrame, out: str) -> DataFrame:
        forms = F.array(F.right("name", F.lit(SEARCHED)))
        for _ in range(most):
            forms = _shortened(forms)
        distinct = names.where(F.col("name").isNotNull()).distinct()
        return distinct.select(F.col("name").alias(out), F.explode(F.transform(forms, lambda form: F.xxhash64(form))).alias("_form"))

    # A name has up to a thousand forms or more, so a small table of names becomes a large one: too large to be sent to every task.
    pairs = listed(asked, "asked").join(listed(held, "held").hint("merge"), "_form").where(F.abs(F.length("asked") - F.length("held")) <= most)
    measured = pairs.select("asked", "held").distinct().withColumn("distance", F.levenshtein("asked", "held", most)).where("distance >= 0")
    least = F.min("distance").over(Window.partitionBy("asked"))
    return measured.withColumn("_least", least).where("distance = _least").drop("_least")
