"""Topic trends: the most distinctive terms and their yearly rarity series.

Every function takes ``by``, a tuple of grouping columns, so that many
sub-corpora (one per search, say) are scored in the same job: the groups
only add a key to each aggregation instead of a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.functions.tokens import STOP_WORDS, ascii_lower
from corpusforge.operators.stats import top_k
from corpusforge.operators.terms import corpus_term_stats, rarity, term_year_stats
from corpusforge.session import settled, written

def _search_column(search_term: str | Column | None) -> Column | None:
    if search_term is None:
        return None
    s = search_term if isinstance(search_term, Column) else F.lit(search_term)
    return ascii_lower(s)


def yearly_term_scores(articles: DataFrame, search_term: str | Column | None = None,
                       stop_words=STOP_WORDS, by: tuple[str, ...] = (),
                       year_stats: DataFrame | None = None) -> DataFrame:
    """(by..., year, term, cf, df, rarity) per year and for all years (year null).

    Terms are the kept terms minus the lower-cased search string. A row
    exists where cf > 0 in its scope; all-years counts are sums over years.
    ``year_stats`` is a ``term_year_stats`` table already computed for these
    articles.
    """
    ys = year_stats if year_stats is not None else \
        settled(term_year_stats(articles, stop_words, _search_column(search_term), by))
    ys = ys.where(F.col("term").isNotNull())
    per_year = ys.where(F.col("cf") > 0)
    all_years = corpus_term_stats(ys, by).withColumn("year", F.lit(None).cast("int"))
    cols = [*by, "year", "term", "cf", "df"]
    return (per_year.select(*cols).unionByName(all_years.select(*cols))
            .withColumn("rarity", rarity(F.col("cf"), F.col("df"))))


def year_span(articles: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., first_year, last_year); no row for an empty (sub-)corpus."""
    agg = articles.groupBy(*by).agg(F.min("year").alias("first_year"),
                                    F.max("year").alias("last_year"))
    return agg.where(F.col("first_year").isNotNull())


def top_topics(scores: DataFrame, k: int = 30, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., rank, term, rarity): the k best all-years rarity scores per group.

    Without groups this is a top-k selection (each task keeps k rows); with
    groups, a rank filter per group, which Spark applies partially before
    the shuffle so no group sends more than k rows per task.
    """
    all_years = scores.where(F.col("year").isNull())
    order = [F.desc("rarity"), F.asc("term")]
    if not by:
        return top_k(all_years, order, k).select("rank", "term", "rarity")
    w = Window.partitionBy(*[F.col(b) for b in by]).orderBy(*order)
    return (all_years.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= int(k))
            .select(*by, "rank", "term", "rarity"))


def trend_grid(topics: DataFrame, span: DataFrame, scores: DataFrame,
               by: tuple[str, ...] = ()) -> DataFrame:
    """Dense (by..., rank, key, value, date): every year of the span x every topic.

    The grid holds k rows per group and year. Without groups the span's two
    years enter as scalar subqueries; with groups the span joins the topics
    on the group key. The yearly scores are first cut down to the topics by
    a semi join, so the final left join is small.
    """
    keys = list(by)
    if by:
        grid = (topics.select(*keys, "rank", "term")
                .join(span.select(*keys, "first_year", "last_year"), keys)
                .select(*keys, "rank", "term",
                        F.explode(F.sequence("first_year", "last_year")).alias("date")))
    else:
        first = span.select("first_year").scalar()
        last = span.select("last_year").scalar()
        grid = topics.select("rank", "term", F.explode(F.sequence(first, last)).alias("date"))
    yearly = (scores.where(F.col("year").isNotNull())
              .join(topics.select(*keys, "term"), [*keys, "term"], "left_semi")
              .select(*keys, "term", F.col("year").alias("date"), "rarity"))
    return (grid.join(yearly, [*keys, "term", "date"], "left")
            .select(*by, "rank", F.col("term").alias("key"),
                    F.coalesce(F.col("rarity"), F.lit(0.0)).alias("value"),
                    F.col("date").cast("int").alias("date")))


def topic_trends_ranked(articles: DataFrame, search_term: str | Column | None, k: int = 30,
                        stop_words=STOP_WORDS, by: tuple[str, ...] = ()) -> DataFrame:
    """Topic trends with each topic's rank kept (for ordered output).

    One pass over the abstracts yields the (year, term) counts and, through
    a marker row per article, the years that have articles, so the year
    span needs no second pass over the corpus. That table (vocabulary x
    years rows, far smaller than the corpus) is checkpointed because the yearly
    scores, the all-years sums and the span all read it; otherwise
    the plan would parse the records once per reader.
    """
    ys = settled(term_year_stats(articles, stop_words, _search_column(search_term), by,
                                 mark_articles=True))
    return _trends(ys, k, by)


def _trends(year_stats: DataFrame, k: int, by: tuple[str, ...]) -> DataFrame:
    """Ranked topic trends from a stored ``term_year_stats`` table with marked articles."""
    scores = yearly_term_scores(year_stats, by=by, year_stats=year_stats)
    return trend_grid(top_topics(scores, k, by), year_span(year_stats, by), scores, by)


def topic_trends(articles: DataFrame, search_term: str | Column | None, k: int = 30,
                 stop_words=STOP_WORDS, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., key, value, date): yearly rarity of the top-k topics, 0.0 when absent."""
    return topic_trends_ranked(articles, search_term, k, stop_words, by).drop("rank")


def search_topic_trends(articles: DataFrame, keywords: DataFrame, searches, k: int = 30,
                        stop_words=STOP_WORDS) -> DataFrame:
    """(search_term, key, value, date): topic trends of each search's sub-corpus.

    ``searches`` is a DataFrame with a ``search_term`` column or a list of
    texts. Every article is tagged with all searches it matches and cut into
    terms once, however many those are; then all sub-corpora are scored
    together with the search as a grouping key. A search matching nothing
    gives no rows.
    """
    from corpusforge.operators.search import search_hits
    matched = search_hits(articles, keywords, searches, "search_term").groupBy("id").agg(
        F.collect_list("search_term").alias("search_term"))
    stats = term_year_stats(articles.select("id", "year", "abstract").join(matched, "id"), stop_words,
                            by=("search_term",), mark_articles=True, each="search_term")
    other = F.col("term").isNull() | (F.col("term") != ascii_lower(F.col("search_term")))
    return _trends(written(stats.where(other), "search-terms"), k, ("search_term",)).drop("rank")


def trends_by_download_search(parsed: DataFrame, default_year: int, k: int = 30,
                              stop_words=STOP_WORDS) -> DataFrame:
    """(search, key, value, date): topic trends of the records each search downloaded.

    A search is the stored search term trimmed and lower-cased. Its corpus
    is the complete records of its batches, first record per article id in
    corpus order; the search itself is the excluded term.
    """
    from corpusforge.operators.parse import CORPUS_ORDER, article_columns
    w = Window.partitionBy("search", "id").orderBy(*CORPUS_ORDER)
    per_search = (parsed.where(F.col("id").isNotNull())
                  .withColumn("search", F.lower(F.trim(F.col("search_term"))))
                  .withColumn("_rn", F.row_number().over(w))
                  .where(F.col("_rn") == 1)
                  .select("search", *article_columns(default_year)))
    return topic_trends(per_search, F.col("search"), k, stop_words, by=("search",))
