"""Author and year statistics over the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.operators.corpus import Corpus
from corpusforge.operators.parse import year_expr


def author_articles(corpus: Corpus) -> DataFrame:
    """Each authorship with its author's name and its article's year (inner joins)."""
    return (
        corpus.authorships
        .join(corpus.authors.select("author_id", "name"), "author_id")
        .join(corpus.articles.select(F.col("id").alias("article_id"), "year"), "article_id")
        .select("author_id", "name", "article_id", "year")
    )


def author_publication_counts(pairs: DataFrame) -> DataFrame:
    """Rows of ``author_articles`` per author (a double listing counts twice)."""
    return (pairs.groupBy("author_id", "name")
            .agg(F.count(F.lit(1)).alias("publications")))


def publications_per_year(articles: DataFrame) -> DataFrame:
    """Articles per year; years without articles are absent."""
    return (articles.groupBy("year").agg(F.count(F.lit(1)).alias("publications"))
            .orderBy("year"))


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..n.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``):
    each task keeps its own k best rows and only those reach the final
    merge, so the numbering window sees at most k rows.
    """
    w = Window.orderBy(*order)
    return (df.orderBy(*order).limit(int(k))
            .withColumn(rank, F.row_number().over(w).cast("int")))


def top_authors(counts: DataFrame, k: int = 10) -> DataFrame:
    """Most productive authors: publications descending, then name (binary order)."""
    return (top_k(counts, [F.desc("publications"), F.asc("name")], k)
            .select("rank", "name", "publications"))


def approx_distinct_authors_per_year(pairs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct authors per year from mergeable HyperLogLog sketches.

    Sketches merge map-side, so the shuffle carries one sketch per year and
    task instead of every (year, author) pair; a year with few authors is
    counted exactly, a large one within about 0.8% (2^14 registers).
    """
    return (pairs.groupBy("year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_config_k))
                 .cast("double").alias("authors_estimate")))


def author_year_series(pairs: DataFrame, span: DataFrame, k: int = 10) -> DataFrame:
    """(rank, name, year, publications) of the k top authors, for every year of ``span``.

    ``pairs`` are ``author_articles`` rows, ``span`` one row (first_year,
    last_year). Years without publications count 0. The grid has k rows per
    year.
    """
    top = top_authors(author_publication_counts(pairs), k).select("rank", "name")
    years = F.sequence(span.select("first_year").scalar(), span.select("last_year").scalar())
    counts = (pairs.join(top.select("name"), "name", "left_semi")
              .groupBy("name", "year").agg(F.count(F.lit(1)).alias("publications")))
    return (top.withColumn("year", F.explode(years)).join(counts, ["name", "year"], "left")
            .select("rank", "name", "year", F.coalesce("publications", F.lit(0)).alias("publications")))


# What an affiliation says after its address, and white space at its ends.
_MAIL = "(?s)Electronic address:.*"
_ENDS = r"(?U)^\s+|\s+$"


def affiliation_country(affiliation: Column) -> Column:
    """The country an affiliation names last, in lower case; empty if it names none."""
    address = F.regexp_replace(F.regexp_replace(affiliation, _MAIL, ""), _ENDS, "")
    address = F.regexp_replace(address, r"\.\z", "")
    last = F.when(F.instr(address, ",") > 0, F.substring_index(address, ",", -1)).otherwise("")
    return F.lower(F.regexp_replace(last, _ENDS, ""))


def country_output(parsed: DataFrame, default_year: int) -> DataFrame:
    """(country, year, articles, international) from the affiliations of parsed records.

    An article counts once for each country it names, and as international if
    it names more than one. Countries are compared as written, in lower case.
    """
    year, _ = year_expr(default_year)
    authors = F.col("rec.MedlineCitation.Article.AuthorList.Author")
    named = F.flatten(F.filter(F.transform(authors, lambda a: a["AffiliationInfo"]["Affiliation"]),
                               lambda places: places.isNotNull()))
    countries = F.array_distinct(F.transform(F.filter(named, lambda p: p.isNotNull()), affiliation_country))
    return (parsed.select(year.alias("year"), F.filter(countries, lambda c: c != "").alias("_c"))
            .select(F.explode("_c").alias("country"), "year", (F.size("_c") > 1).alias("_more"))
            .groupBy("country", "year").agg(F.count(F.lit(1)).alias("articles"),
                                            F.count_if("_more").alias("international")))
