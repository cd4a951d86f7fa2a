"""Citations between articles: influence ranking, journal impact and author impact.

A citation leads from the citing article to the cited one. Link responses name
it from either side; each pair counts once. A few articles collect a large part
of all citations, so counts are combined before they are shuffled, and joins on
the cited article only meet rows that were counted before.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.session import written

# Relations that lead from an article to those it cites, and to those that cite it.
CITES, CITED_IN = "articles_articles_refs", "articles_articles_citedin"

# Steps of the ranking between two looks at its progress.
STEPS = 4


def citations(links: DataFrame) -> DataFrame:
    """Distinct (citing, cited) pairs of ``links``; an article citing itself does not count."""
    forward = F.col("link_name") == CITES
    return (links.where(F.col("link_name").isin(CITES, CITED_IN))
            .select(F.when(forward, F.col("from_id")).otherwise(F.col("to_id")).alias("citing"),
                    F.when(forward, F.col("to_id")).otherwise(F.col("from_id")).alias("cited"))
            .where("citing != cited").distinct())


def cited_by(pairs: DataFrame) -> DataFrame:
    """(id, cited_by): the number of articles citing each cited article."""
    return pairs.groupBy(F.col("cited").alias("id")).agg(F.count(F.lit(1)).alias("cited_by"))


def passed_on(spread: DataFrame, scores: DataFrame, tasks: int) -> DataFrame:
    """(id, got): what each cited article gets when all articles pass their score on in equal parts.

    ``spread`` holds (id, cited) pairs dealt to ``tasks`` tasks by id. The parts
    are dealt alike, so that Spark shuffles the pairs less often to meet them.
    """
    parts = (scores.where("cites IS NOT NULL").select("id", (F.col("score") / F.col("cites")).alias("part"))
             .repartition(tasks, "id"))
    return spread.join(parts, "id").groupBy(F.col("cited").alias("id")).agg(F.sum("part").alias("got"))


def citation_ranking(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                     max_rounds: int = 100) -> DataFrame:
    """(id, cited_by, score) of every article that cites or is cited; scores sum to 1.

    An article passes ``damping`` of its score on, in equal parts to the
    articles it cites; what articles without citations hold, and the rest, go
    to all alike. Steps repeat until they move less than ``tolerance`` in all.
    A step shuffles scores and partial sums; Spark may also deal the citations
    anew where it wants more tasks than they were stored in.
    """
    pairs = written(citations(links), "citations")
    n_cited = pairs.groupBy(F.col("citing").alias("id")).agg(F.count(F.lit(1)).alias("cites"))
    ids = pairs.select(F.explode(F.array("citing", "cited")).alias("id")).distinct()
    nodes = (ids.join(cited_by(pairs), "id", "left").join(n_cited, "id", "left")
             .select("id", F.coalesce("cited_by", F.lit(0)).cast("bigint").alias("cited_by"), "cites"))
    nodes = written(nodes, "cited-articles")
    n = nodes.count()
    if n == 0:
        return nodes.select("id", "cited_by", F.lit(0.0).alias("score"))
    # They are joined many times over: no more tasks than there is work for.
    tasks = min(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + pairs.count() // 500_000)
    spread = pairs.select(F.col("citing").alias("id"), "cited").repartition(tasks, "id").persist(StorageLevel.DISK_ONLY)
    held, total, idle = nodes.withColumn("score", F.lit(1.0 / n)), 1.0, nodes.where("cites IS NULL").count() / n
    try:
        for _ in range(max_rounds):
            rest = (1 - damping + damping * idle) / n
            start = held.select("id", "cited_by", "cites", (F.col("score") / total).alias("before"))
            scores = start.withColumn("score", F.col("before"))
            for _ in range(STEPS):
                scores = start.join(passed_on(spread, scores, tasks), "id", "left").withColumn(
                    "score", rest + damping * F.coalesce("got", F.lit(0.0))).drop("got")
            held = written(scores, "scores")
            moved, total, idle = held.agg(
                F.sum(F.abs(F.col("score") - F.col("before"))), F.sum("score"),
                F.sum(F.when(F.col("cites").isNull(), F.col("score")).otherwise(0.0))).first()
            idle /= total
            if moved <= tolerance:
                break
    finally:
        spread.unpersist()
    return held.select("id", "cited_by", (F.col("score") / total).alias("score"))


def journal_impact(articles: DataFrame, pairs: DataFrame) -> DataFrame:
    """(journal, year, citable, citations, impact) within the years of ``articles``.

    ``citable`` counts a journal's articles of the two years before, and
    ``citations`` the citations they got from articles of the year. Years
    without citable articles give no row; articles without a journal only cite.
    """
    years = articles.select("id", "year")
    span = articles.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    # One row per cited article and citing year, however often it is cited.
    cited = (pairs.join(years.withColumnRenamed("id", "citing"), "citing")
             .groupBy(F.col("cited").alias("id"), F.col("year").alias("in_year")).agg(F.count(F.lit(1)).alias("n")))
    own = articles.where("journal != ''").select("id", "journal", "year")
    found = (own.join(cited, "id").where(F.col("in_year").isin(F.col("year") + 1, F.col("year") + 2))
             .select("journal", F.col("in_year").alias("year"), F.lit(0).alias("citable"), "n"))
    citable = own.select("journal", F.explode(F.array(F.col("year") + 1, F.col("year") + 2)).alias("year"),
                         F.lit(1).alias("citable"), F.lit(0).alias("n"))
    return (citable.union(found).where(F.col("year").between(first, last))
            .groupBy("journal", "year")
            .agg(F.sum("citable").alias("citable"), F.sum("n").alias("citations"))
            .withColumn("impact", F.col("citations") / F.col("citable")))


def author_impact(pairs: DataFrame, cited: DataFrame) -> DataFrame:
    """(name, articles, citations, h_index) of every author.

    ``pairs`` are ``author_articles`` rows and ``cited`` (id, cited_by) rows; an
    article without one was never cited. Articles are counted per author and
    number of citations first, so a prolific author is a few rows.
    """
    listed = pairs.select("name", F.col("article_id").alias("id")).distinct().join(cited, "id", "left")
    counts = listed.groupBy("name", F.coalesce("cited_by", F.lit(0)).cast("bigint").alias("c")).agg(
        F.count(F.lit(1)).alias("n"))
    better = Window.partitionBy("name").orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("h", F.least("c", F.sum("n").over(better)))
            .groupBy("name").agg(F.sum("n").alias("articles"), F.sum(F.col("n") * F.col("c")).alias("citations"),
                                 F.max("h").alias("h_index")))
