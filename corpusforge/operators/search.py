"""Searching and selecting articles of the corpus.

A search term is a word or phrase. Its tokens (maximal runs of letters,
marks, digits or underscores, lower-cased) must occur as consecutive tokens
in the title, the abstract or one keyword. Each field is rendered as
`` tok tok ... `` between separators that no token contains, so a phrase test
is one substring search per term and field boundaries cannot be crossed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.functions.tokens import word_tokens
from corpusforge.session import written

FIELD_SEP = " | "


def token_string(text: Column) -> Column:
    """`` a b c `` from the lower-cased word tokens of ``text``."""
    return F.concat(F.lit(" "), F.array_join(word_tokens(F.lower(text)), " "), F.lit(" "))


def search_document(title: Column, abstract: Column, keywords: Column) -> Column:
    """One searchable string: title, abstract and each keyword, kept apart."""
    kw = F.coalesce(F.array_join(F.transform(keywords, token_string), FIELD_SEP), F.lit(""))
    return F.concat_ws(FIELD_SEP, token_string(title), token_string(abstract), kw)


def term_matches(doc: Column, term: str | Column) -> Column:
    """True when the term's token sequence occurs in the search document."""
    t = term if isinstance(term, Column) else F.lit(term)
    toks = word_tokens(F.lower(t))
    return (F.size(toks) > 0) & F.contains(
        doc, F.concat(F.lit(" "), F.array_join(toks, " "), F.lit(" ")))


def search_predicate(doc: Column, all_of: Sequence[str] = (), any_of: Sequence[str] = (),
                     none_of: Sequence[str] = ()) -> Column:
    """The selection rule: every all_of, one any_of (if any), no none_of."""
    cond = F.lit(True)
    for t in all_of:
        cond = cond & term_matches(doc, t)
    if any_of:
        alt = F.lit(False)
        for t in any_of:
            alt = alt | term_matches(doc, t)
        cond = cond & alt
    for t in none_of:
        cond = cond & ~term_matches(doc, t)
    return cond


def article_documents(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """(id, doc) per article, keywords grouped per article."""
    kw = keywords.groupBy("article_id").agg(F.collect_list("keyword").alias("kws"))
    return (articles.select("id", "title", "abstract")
            .join(kw.withColumnRenamed("article_id", "id"), "id", "left")
            .select("id", search_document(F.col("title"), F.col("abstract"),
                                          F.coalesce("kws", F.array().cast("array<string>")))
                    .alias("doc")))


def search_articles(articles: DataFrame, keywords: DataFrame, all_of: Sequence[str] = (),
                    any_of: Sequence[str] = (), none_of: Sequence[str] = (),
                    where: Column | None = None) -> DataFrame:
    """Distinct ids of the articles selected by the search.

    ``where`` is an extra condition on the article columns (for example
    ``F.col("year") >= 2010``), applied before the text search.
    """
    if where is not None:
        articles = articles.where(where)
    docs = article_documents(articles, keywords)
    return docs.where(search_predicate(F.col("doc"), all_of, any_of, none_of)).select("id").distinct()


def hits_per_collection(records: DataFrame, collections: DataFrame, all_of: Sequence[str] = (),
                        any_of: Sequence[str] = (), none_of: Sequence[str] = ()) -> DataFrame:
    """Distinct matching article ids per collection, zero included.

    ``records`` holds (collection, id, title, abstract, keywords array);
    ``collections`` every collection to report.
    """
    doc = search_document(F.col("title"), F.col("abstract"), F.col("keywords"))
    hits = (records.where(search_predicate(doc, all_of, any_of, none_of))
            .select("collection", "id").distinct()
            .groupBy("collection").agg(F.count(F.lit(1)).alias("hits")))
    return (collections.select("collection").distinct()
            .join(hits, "collection", "left")
            .select("collection", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def filter_by_date(dates: DataFrame, min_date=None, max_date=None, last_days: int | None = None,
                   as_of=None) -> DataFrame:
    """Rows of (id, date) inside inclusive bounds or the last ``last_days`` days.

    Rows whose date is null are excluded.
    """
    d = F.col("date")
    cond = d.isNotNull()
    if last_days is not None:
        end = F.to_date(F.lit(str(as_of))) if as_of is not None else F.current_date()
        cond = cond & d.between(F.date_sub(end, int(last_days)), end)
    if min_date is not None:
        cond = cond & (d >= F.to_date(F.lit(str(min_date))))
    if max_date is not None:
        cond = cond & (d <= F.to_date(F.lit(str(max_date))))
    return dates.where(cond).select("id", "date")


def summarize_records(articles: DataFrame, pairs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, title, journal, year, authors, author_count) per requested article.

    ``pairs`` are author_articles rows; names are sorted in binary order and
    joined with ', ', repeats kept.
    """
    wanted = ids.select(F.col("id")).distinct()
    arts = articles.join(wanted, "id", "left_semi").select("id", "title", "journal", "year")
    names = (pairs.join(wanted.withColumnRenamed("id", "article_id"), "article_id", "left_semi")
             .groupBy("article_id")
             .agg(F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("authors"),
                  F.count(F.lit(1)).alias("author_count"))
             .withColumnRenamed("article_id", "id"))
    return (arts.join(names, "id", "left")
            .select("id", "title", "journal", "year",
                    F.coalesce("authors", F.lit("")).alias("authors"),
                    F.coalesce("author_count", F.lit(0)).cast("bigint").alias("author_count")))


def fetch_by_ids(records: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, xml) of the stored record of each requested id (once per id)."""
    return records.join(ids.select("id").distinct(), "id", "left_semi").select("id", "xml")


def find_stale_ids(ids: DataFrame, articles: DataFrame) -> DataFrame:
    """Distinct (list_name, id) of requested ids that are no article."""
    return (ids.select("list_name", "id").distinct()
            .join(articles.select("id"), "id", "left_anti").select("list_name", "id"))


def page_results(articles: DataFrame, order: Sequence[Column] | None = None, start: int = 0,
                 size: int = 20) -> DataFrame:
    """Rows start+1 .. start+size of the order (sort keys, then id).

    ``position`` is the 1-based place in the whole order. The sort is a
    top-(start+size) selection, so each task keeps only that many rows
    before the final merge.
    """
    keys = [*(list(order) if order else [F.desc("year")]), F.asc("id")]
    w = Window.orderBy(*keys)
    return (articles.orderBy(*keys).limit(int(start) + int(size))
            .withColumn("position", F.row_number().over(w).cast("bigint"))
            .where(F.col("position") > int(start))
            .select("position", "id", "year", "title", "journal"))


def record_fields(parsed: DataFrame, default_year: int) -> DataFrame:
    """(collection, id, title, abstract, keywords) of every parsed record.

    ``collection`` is the database the record's batch was downloaded from;
    ``keywords`` holds the record's author keywords and subject headings.
    """
    from corpusforge.operators.parse import article_columns, keyword_array
    return parsed.select(F.col("db").alias("collection"), *article_columns(default_year),
                         keyword_array().alias("keywords")).select(
        "collection", "id", "title", "abstract", "keywords")


def search_hits(articles: DataFrame, keywords: DataFrame, searches, name: str = "search_term") -> DataFrame:
    """(id, search) of every article and each search it matches, the search text in ``name``.

    ``searches`` is a DataFrame with a ``name`` column or a list of search
    texts. The distinct words of every article meet the searches' first words;
    only the pairs that share one are tested for the whole phrase. The work is
    linear in the text whatever the number of searches.
    """
    if not isinstance(searches, DataFrame):
        searches = articles.sparkSession.createDataFrame([(s,) for s in searches], f"{name} string")
    toks = word_tokens(F.lower(F.col(name)))
    phrases = (searches.select(name, toks.alias("_toks")).where(F.size("_toks") > 0).distinct()
               .select(name, F.col("_toks")[0].alias("_word"), _spaced(F.col("_toks")).alias("_phrase")))
    # Cut into words once: the words are matched first, then the text around them.
    docs = written(article_documents(articles, keywords), "search-documents")
    words = docs.select("id", F.explode(F.split("doc", " ")).alias("_word"))
    # Written, so that its size is known: a few searches must not draw all articles into their task.
    return written(words.join(phrases, "_word").select("id", name, "_phrase").distinct().join(docs, "id")
                   .where(F.contains("doc", F.col("_phrase"))).select("id", name), "search-hits")


def articles_by_search(articles: DataFrame, keywords: DataFrame, searches,
                       name: str = "search_term") -> DataFrame:
    """Articles with one row per search they match (see ``search_hits``), the search text in ``name``."""
    hits = search_hits(articles, keywords, searches, name)
    return articles.join(hits, "id").select("id", name, *[c for c in articles.columns if c != "id"])


def _spaced(tokens: Column) -> Column:
    """Tokens as one string with a space around each, so phrases match whole words."""
    return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))


def dated_search(articles: DataFrame, keywords: DataFrame, searches: DataFrame,
                 dates: DataFrame) -> DataFrame:
    """(search, id, date): articles that match each search and have a row in ``dates`` (id, date)."""
    return (articles_by_search(articles, keywords, searches, "search_term")
            .join(dates, "id").select(F.col("search_term").alias("search"), "id", "date"))
