"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.common import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected with: ``links`` (a, b) -> (id, component).

    Every id takes the smallest label among its neighbours, then its label's own
    label, until nothing changes; the second step keeps long chains from taking as
    many rounds as they have links.  Ids without a link are not in the result.
    """
    both = checkpoint(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = checkpoint(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
                        .select("id", F.least("id", "m").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("before"),
                                               F.least("component", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("component").alias("further"))
        after = checkpoint(lower.join(jump, "label").select("id", "before", F.least("label", "further").alias("component")))
        labels = after.select("id", "component")
        if after.where("component < before").isEmpty():
            return labels
