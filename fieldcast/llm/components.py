"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written_table


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every round gives each node the smallest label among its neighbours and then that
    label's own label, so stars take two rounds and chains a number that grows with the
    logarithm of their length.  Labels are written as a table each round, so the next one knows
    their size and joins small ones without a shuffle.
    """
    both = written_table(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "component-links")
    labels = written_table(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "component-labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("root"))
        moved = written_table(step.join(jump, "next").select("node", F.least("next", "root").alias("component"), (F.least("next", "root") < F.col("component")).alias("moved")), "component-labels")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
