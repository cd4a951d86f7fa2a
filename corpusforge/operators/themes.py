"""Themes of the corpus: articles grouped by the words of their abstracts.

Abstracts become vectors of hashed, weighted words and are grouped by k-means
over their cosine. The vectors have a fixed number of places, so the centres stay small
however many words the corpus holds; typical words are counted on the words
themselves.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.functions.tokens import STOP_WORDS, candidates, distinct_sorted, is_kept_term
from corpusforge.session import written


def typical_words(grouped: DataFrame, k: int = 10) -> DataFrame:
    """(theme, n_articles, theme_words): the ``k`` words most typical of each theme, best first.

    ``grouped`` holds the sorted words and the theme of each article.
    A word counts once per article. It is typical if it is in more of the
    theme's articles than its share of the corpus explains; ties go by word.
    """
    sizes = grouped.groupBy("theme").agg(F.count(F.lit(1)).alias("n_articles"))
    total = grouped.select(F.count(F.lit(1))).scalar()
    counts = (grouped.select("theme", F.explode(distinct_sorted(F.col("words"))).alias("word"))
              .groupBy("theme", "word").agg(F.count(F.lit(1)).alias("n")))
    # At most one row per theme and word is left, and one per theme in the sizes.
    everywhere = F.sum("n").over(Window.partitionBy("word"))
    scored = counts.withColumn("df", everywhere).join(F.broadcast(sizes), "theme").select(
        "theme", "n_articles", "word",
        (F.col("n") * F.log(F.col("n") * total / (F.col("n_articles") * F.col("df")))).alias("score"))
    best = Window.partitionBy("theme").orderBy(F.desc("score"), "word")
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.groupBy("theme", "n_articles").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("theme_words"))


def article_themes(articles: DataFrame, themes: int = 20, stop_words=STOP_WORDS, places: int = 1 << 14,
                   least_share: float = 0.005, seed: int = 1) -> DataFrame:
    """(id, theme, theme_words) of every article.

    Themes are numbered from 1, the largest first; there are fewer than
    ``themes`` if fewer abstracts differ. Articles whose abstract holds no kept
    term have no theme. ``places`` is the length of the word vectors; words in
    less than ``least_share`` of the articles do not shape a theme, as so few
    articles could share it.
    """
    words = F.filter(candidates(F.col("abstract")), lambda word: is_kept_term(word, stop_words))
    held = written(articles.select("id", F.sort_array(words).alias("words")), "words")
    some = held.where(F.size("words") > 0)
    if not (n := some.count()):
        return held.select("id", F.lit(None).cast("int").alias("theme"),
                           F.lit(None).cast("array<string>").alias("theme_words"))
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=places).transform(some)
    weighted = IDF(inputCol="counts", outputCol="weights", minDocFreq=int(n * least_share)).fit(counted).transform(counted)
    # The cosine needs a length: a trace of one more place gives it to articles without a weighted word.
    vectors = VectorAssembler(inputCols=["weights", "trace"], outputCol="features").transform(
        weighted.withColumn("trace", F.lit(1e-6)))
    model = KMeans(k=themes, seed=seed, initSteps=5, distanceMeasure="cosine", predictionCol="theme").fit(
        vectors.select("features"))
    grouped = written(model.transform(vectors).select("id", "words", "theme"), "themes")
    # One row per theme.
    named = typical_words(grouped).withColumn(
        "number", F.row_number().over(Window.orderBy(F.desc("n_articles"), "theme")))
    found = grouped.join(F.broadcast(named), "theme").select("id", F.col("number").alias("theme"), "theme_words")
    rest = held.where(F.size("words") == 0).select(
        "id", F.lit(None).cast("int").alias("theme"), F.lit(None).cast("array<string>").alias("theme_words"))
    return found.union(rest)
