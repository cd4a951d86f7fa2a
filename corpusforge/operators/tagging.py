"""Part-of-speech tags for corpus terms, learned from a labelled lexicon.

Term ranking is meant to rank nouns. A lexicon of known words with their
tags (``term``, ``tag``) is the training data: words found there keep
their tag, and every other word gets the majority tag of the longest word
ending (suffix) it shares with enough lexicon words. Word endings carry
most of the part of speech of derived words (-ous, -ize, -ally, -osis), so
the model is a back-off table from suffix to tag.

Training and prediction are aggregations and equi-joins on the suffix: the
table has at most ``MAX_SUFFIX`` rows per lexicon word, and each term is
looked up with at most ``MAX_SUFFIX`` keys, so both scale with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.functions.tokens import STOP_WORDS
from corpusforge.operators.stats import top_k
from corpusforge.operators.terms import (
    corpus_terms, rarity_scores, tfidf_scores,
)
from corpusforge.session import settled, written

MAX_SUFFIX = 5
MIN_SUPPORT = 2
NOUN_TAGS = ("NN", "NNP")


def suffix_model(lexicon: DataFrame, max_len: int = MAX_SUFFIX,
                 min_support: int = MIN_SUPPORT) -> DataFrame:
    """(n, suffix, tag, support): the majority tag of lexicon words per ending.

    Repeated lexicon rows count once; a word with two tags counts for both.
    Ties between tags go to the tag first in binary order.
    """
    words = lexicon.select("term", "tag").distinct().where(F.length("term") > 1)
    endings = words.select("tag", F.explode(F.sequence(
        F.lit(1), F.least(F.length("term") - 1, F.lit(max_len)))).alias("n"), "term") \
        .select("n", F.expr("substring(term, -n, n)").alias("suffix"), "tag")
    counts = endings.groupBy("n", "suffix", "tag").agg(F.count(F.lit(1)).alias("c"))
    return (counts.groupBy("n", "suffix")
            .agg(F.min_by("tag", F.struct(-F.col("c"), F.col("tag"))).alias("tag"),
                 F.sum("c").alias("support"))
            .where(F.col("support") >= int(min_support)))


def majority_tag(lexicon: DataFrame) -> str:
    """The most common tag of the lexicon, the fallback (one small aggregate)."""
    row = (lexicon.select("term", "tag").distinct().groupBy("tag").count()
           .orderBy(F.desc("count"), "tag").limit(1).collect())
    return row[0]["tag"] if row else NOUN_TAGS[0]


def predict_tags(terms: DataFrame, model: DataFrame, fallback: str,
                 max_len: int = MAX_SUFFIX) -> DataFrame:
    """(term, tag) for every term, from its longest ending present in ``model``."""
    endings = terms.select("term", F.explode(F.sequence(
        F.lit(1), F.greatest(F.least(F.length("term") - 1, F.lit(max_len)), F.lit(1)))).alias("n")) \
        .select("term", "n", F.expr("substring(term, -n, n)").alias("suffix"))
    best = (endings.join(model, ["n", "suffix"])
            .groupBy("term").agg(F.max_by("tag", "n").alias("tag")))
    return (terms.select("term").join(best, "term", "left")
            .select("term", F.coalesce("tag", F.lit(fallback)).alias("tag")))


def tag_terms(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(term, tag) for every term of ``counts``.

    A lexicon word keeps its tag (the first in binary order when it has
    several); other words get the suffix model's prediction.
    """
    known = lexicon.groupBy("term").agg(F.min("tag").alias("known"))
    terms = counts.select("term").distinct()
    unknown = terms.join(known, "term", "left_anti")
    predicted = predict_tags(unknown, suffix_model(lexicon), majority_tag(lexicon))
    return (terms.join(known, "term").select("term", F.col("known").alias("tag"))
            .unionByName(predicted))


def tag_with(terms: DataFrame, tagger: Callable) -> DataFrame:
    """(term, tag) from a user tagger applied to the distinct terms.

    ``tagger`` maps a pandas Series of words to a Series of tags. It runs on
    the executors over Arrow batches (``mapInPandas``), once per distinct
    term, never per occurrence.
    """
    def run(batches):
        import pandas as pd
        for pdf in batches:
            yield pd.DataFrame({"term": pdf["term"], "tag": tagger(pdf["term"]).astype(str)})

    return terms.select("term").distinct().mapInPandas(run, "term string, tag string")


def noun_term_rankings(articles: DataFrame, lexicon: DataFrame | None = None,
                       stop_words: Sequence[str] = STOP_WORDS, k: int = 25,
                       tagger: Callable | None = None) -> DataFrame:
    """(list, rank, term, score): TF-IDF and rarity rankings over nouns only.

    Terms are the kept terms tagged as nouns, by ``tagger`` when one is
    given and otherwise by the lexicon-trained tagger; V counts only those,
    so the TF-IDF is the corpus formula applied to the noun vocabulary.
    """
    # The abstracts are counted and read for terms, and the terms are used twice.
    articles = written(articles.select("id", "abstract"), "abstracts")
    stats = written(corpus_terms(articles, stop_words), "terms")
    tags = tag_with(stats, tagger) if tagger is not None else tag_terms(stats.select("term"), lexicon)
    nouns = tags.where(F.col("tag").isin(*NOUN_TAGS)).select("term")
    if tagger is None:
        # A lexicon word with several tags is a noun if any of them is one.
        nouns = nouns.union(lexicon.where(F.col("tag").isin(*NOUN_TAGS)).select("term"))
    noun_stats = settled(stats.join(nouns.select("term"), "term", "left_semi"))
    tfidf = top_k(tfidf_scores(noun_stats, articles).where(F.col("tfidf").isNotNull()),
                  [F.desc("tfidf"), F.asc("term")], k)
    rare = top_k(rarity_scores(noun_stats), [F.desc("rarity"), F.asc("term")], k)
    return (tfidf.select(F.lit("tfidf").alias("list"), "rank", "term", F.col("tfidf").alias("score"))
            .unionByName(rare.select(F.lit("rarity").alias("list"), "rank", "term",
                                     F.col("rarity").alias("score"))))
