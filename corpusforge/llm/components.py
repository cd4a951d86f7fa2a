"""Connected components of a link table, by repeated contraction.

Each round, every node takes the smallest label among itself and its
neighbours (a combinable minimum), links are rewritten to the new labels, and
links inside one label disappear. Labels are compared by a hash, so chains
shrink by a constant factor per round and the number of rounds grows with the
logarithm of the longest chain. Only link counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (src long, dst long).

    Nodes have the same label exactly if links join them. Self links, repeated
    links and either direction are allowed; an empty table gives no rows.
    """
    links = links.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    labels = None
    while True:
        links = stored(links, "links")
        if links.isEmpty():
            return labels if labels is not None else links.select(
                F.col("src").alias("node"), F.col("dst").alias("label"))
        both = links.union(links.select("dst", "src"))
        ranked = F.struct(F.xxhash64("dst"), F.col("dst").alias("id"))
        hooks = stored(both.groupBy("src").agg(F.min(ranked).alias("low")).select(
            F.col("src").alias("node"),
            F.least("low", F.struct(F.xxhash64("src"), F.col("src").alias("id")))["id"]
            .alias("label")), "labels")
        if labels is None:
            labels = hooks
        else:
            nxt = hooks.select(F.col("node").alias("label"), F.col("label").alias("_to"))
            labels = labels.join(nxt, "label", "left").select(
                "node", F.coalesce("_to", "label").alias("label"))
        for end in ("src", "dst"):
            links = links.join(hooks.withColumnRenamed("node", end), end).drop(end) \
                .withColumnRenamed("label", end)
        links = links.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
