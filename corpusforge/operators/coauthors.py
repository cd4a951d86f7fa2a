"""Who writes with whom, and which articles under one name are by the same person.

Both start from the pairs of names on an article. A long author list is cut
into blocks, and every pair of blocks is a row of its own, so that the pairs of
an article with thousands of authors are made by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.session import written

# Names in a block of a long author list.
BLOCK = 100


def name_pairs(pairs: DataFrame) -> DataFrame:
    """(article_id, name_a, name_b) of all names that share an article, name_a first in binary order.

    ``pairs`` are ``author_articles`` rows; a name listed twice counts once.
    """
    lists = pairs.groupBy("article_id").agg(F.sort_array(F.collect_set("name")).alias("names"))
    starts = F.sequence(F.lit(1), F.size("names"), F.lit(BLOCK))
    blocks = (lists.where(F.size("names") > 1)
              .withColumn("a", F.explode(starts))
              .withColumn("b", F.explode(F.filter(starts, lambda s: s >= F.col("a"))))
              .select("article_id", F.slice("names", F.col("a"), BLOCK).alias("left"),
                      F.slice("names", F.col("b"), BLOCK).alias("right")))
    dealt = blocks.repartition("article_id", F.col("left")[0], F.col("right")[0])
    return (dealt.select("article_id", F.explode("left").alias("name_a"), "right")
            .select("article_id", "name_a", F.explode("right").alias("name_b")).where("name_a < name_b"))


def coauthor_network(pairs: DataFrame) -> DataFrame:
    """(name_a, name_b, articles): the number of articles that each two authors share."""
    return name_pairs(pairs).groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("articles"))


def smallest_reachable(links: DataFrame, scope: str) -> DataFrame:
    """(scope, node, least) of every linked node: the smallest node that its links lead to.

    ``links`` holds (scope, a, b); nodes of different scopes are never joined.
    Two steps take turns until nothing changes: all neighbours of a node, and
    then all its smaller neighbours, are tied to the smallest of them. The
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = links.where("a != b").select(scope, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64(scope, "a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(scope, F.col("a").alias("node"), F.col("b").alias("least"))
        before = state
        both = edges.union(edges.select(scope, F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(scope, "a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = (both.join(least, [scope, "a"]).where("b > a")
                 .select(scope, F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = edges.groupBy(scope, "a").agg(F.min("b").alias("m"))
        edges = written(edges.join(least, [scope, "a"]).select(scope, F.col("b").alias("a"), F.col("m").alias("b"))
                        .union(least.select(scope, "a", F.col("m").alias("b"))).where("a != b").distinct(), "links")


def author_identities(mentions: DataFrame) -> DataFrame:
    """(name, article_id, person): articles of one name, grouped by the person who probably wrote them.

    ``mentions`` are ``author_mentions`` rows. Two articles of a name belong to
    one person if they share another author name too, or if the name has the
    same affiliation, not empty, on both; this carries over along any chain.
    ``person`` is the smallest article id of the group.
    """
    pairs = name_pairs(mentions.select("article_id", "name"))
    together = Window.partitionBy("name_a", "name_b")
    shared = (pairs.withColumn("b", F.min("article_id").over(together)).where("article_id != b")
              .select(F.explode(F.array("name_a", "name_b")).alias("name"), F.col("article_id").alias("a"), "b"))
    places = mentions.where("affiliation != ''").select("name", "affiliation", "article_id").distinct()
    first = places.groupBy("name", "affiliation").agg(F.min("article_id").alias("b"))
    placed = places.join(first, ["name", "affiliation"]).select("name", F.col("article_id").alias("a"), "b")
    groups = smallest_reachable(shared.union(placed), "name").withColumnRenamed("node", "article_id")
    return (mentions.select("name", "article_id").distinct().join(groups, ["name", "article_id"], "left")
            .select("name", "article_id", F.coalesce("least", "article_id").alias("person")))
