"""Connected components of a large, sparse graph of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.common import stored


def component_labels(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b): equal labels mean connected.

    Each round, every node joins the one with the most links among its neighbours
    and itself; an order drawn anew for the round settles ties. Links then move to the
    nodes joined. Stars collapse in one round and long chains shrink by a constant
    factor per round. The aggregations are partial, so a node with very many links does
    no harm.
    """
    labels, turn = None, 0
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    while turn == 0 or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        rank = both.groupBy("a").count().select(
            F.col("a").alias("b"), F.struct(-F.col("count"), F.xxhash64(F.lit(turn), "a"), F.col("a").alias("node")).alias("rank"))
        joined = stored(both.union(rank.select("b", "b")).join(rank, "b").groupBy("a")
                        .agg(F.min("rank").getField("node").alias("label")).withColumnRenamed("a", "node"), "joined")
        step = joined.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = joined if labels is None else labels.join(step, "label", "left") \
            .select("node", F.coalesce("next", "label").alias("label"))
        ends = [joined.select(F.col("node").alias(c), F.col("label").alias(f"{c}_label")) for c in "ab"]
        links = stored(links.join(ends[0], "a").join(ends[1], "b").where("a_label != b_label")
                       .select(F.least("a_label", "b_label").alias("a"), F.greatest("a_label", "b_label").alias("b"))
                       .distinct(), "links")
        turn += 1
    return labels
