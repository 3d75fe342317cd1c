"""Connected components of a link table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def component_labels(links: DataFrame) -> DataFrame:
    """Smallest node of each linked node's component, as (node, label).

    ``links`` has columns ``a`` and ``b`` of one orderable type. Each round
    points every node at its smallest neighbour, follows these pointers to their
    ends by doubling, and replaces links by those between the ends, until none is
    left between different nodes. So rounds grow with the logarithm of the
    nodes, even for long chains. Each round's tables are written to the
    checkpoint folder, so lost executors cost one round. Nodes without links, and links with a null
    end, give no row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .distinct().checkpoint())
    steps: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = (both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("target"))
                .select("node", F.least("node", "target").alias("target")).checkpoint())
        while True:
            ahead = step.select(F.col("node").alias("target"), F.col("target").alias("next"))
            further = step.join(ahead, "target").where("next <> target")
            if further.isEmpty():
                break
            step = step.join(ahead, "target").select("node", F.col("next").alias("target")).checkpoint()
        steps.append(step)
        for end in ("a", "b"):
            links = (links.join(step.withColumnRenamed("node", end), end)
                     .drop(end).withColumnRenamed("target", end))
        links = (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .distinct().checkpoint())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    first = steps[0].withColumnRenamed("target", "label")

    def followed(labels: DataFrame, step: DataFrame) -> DataFrame:
        return (labels.join(step.withColumnRenamed("node", "label"), "label", "left")
                .select("node", F.coalesce("target", "label").alias("label")))

    return reduce(followed, steps[1:], first)
