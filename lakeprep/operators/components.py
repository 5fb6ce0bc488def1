"""Connected components of a bipartite graph (for example gamers and the addresses they used).

Min-label propagation with pointer jumping: every node starts labelled with
itself; each round a node takes the smallest label among the nodes it shares a
link with, then jumps to its label's label.  Labels only decrease and stay inside
the component, so the fixpoint labels every node with the smallest node of its
component.  Jumping makes the number of rounds grow with the logarithm of the
component diameter rather than the diameter itself.

Each round is a few joins and partial-plus-final aggregates; its labels are
written as Parquet to a folder of this run under the session's shared checkpoint
folder and read back, which cuts the lineage (a lost executor never forces earlier
rounds to be recomputed) at the cost of one write per round.  The folder of the
round before is removed once the next one is written.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep import workspace


def components(links: DataFrame, node: str, via: str, shared_only: bool = False) -> DataFrame:
    """Label each ``node`` with the smallest node of its component.

    ``links`` holds (node, via) pairs; two nodes are linked when they share a
    ``via`` value.  NULLs in either column are ignored.  Returns (node, component).
    With ``shared_only``, vias used by a single node are dropped first (they link
    nothing), so nodes that share no via are left out and every round handles
    less data; components of two or more nodes are unchanged.
    Labels only ever decrease, so the rounds end.
    """
    spark = links.sparkSession
    base = workspace.run_dir(spark, "components")

    def materialize(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    edges = materialize(
        links.where(F.col(node).isNotNull() & F.col(via).isNotNull())
        .select(F.col(node).alias("n"), F.col(via).alias("v"))
        .distinct(),
        "edges",
    )
    if shared_only:
        shared = edges.groupBy("v").agg(F.count(F.lit(1)).alias("_nodes")).where(F.col("_nodes") >= 2)
        edges = materialize(edges.join(shared.select("v"), "v", "left_semi"), "shared-edges")
    labels = materialize(edges.select("n").distinct().withColumn("label", F.col("n")), "round-0")
    for round_no in itertools.count(1):
        via_min = edges.join(labels, "n").groupBy("v").agg(F.min("label").alias("via_label"))
        offered = edges.join(via_min, "v").groupBy("n").agg(F.min("via_label").alias("offered"))
        lowered = labels.join(offered, "n", "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label")
        )
        parent = lowered.select(F.col("n").alias("label"), F.col("label").alias("parent_label"))
        jumped = materialize(
            lowered.join(parent, "label", "left").select(
                "n", F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label")
            ),
            f"round-{round_no}",
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "n").where(F.col("label") != F.col("old"))
        done = changed.isEmpty()
        workspace.remove_own(spark, f"{base}/round-{round_no - 1}")
        labels = jumped
        if done:
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def component_sizes(labelled: DataFrame, node: str) -> DataFrame:
    """Add ``component_size`` (nodes in the component) without a window over a whole component."""
    sizes = labelled.groupBy("component").agg(F.count(node).alias("component_size"))
    return labelled.join(sizes, "component")
