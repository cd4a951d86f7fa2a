"""Term statistics against a plain-Python count over the same abstracts."""

from __future__ import annotations

import collections
import math

import regex
from pyspark.sql import functions as F

from corpusforge.functions.tokens import STOP_WORDS
from corpusforge.operators import terms, trends
from corpusforge.plans import queries
from corpusforge.plans.inputs import main_search

W = r"[\p{L}\p{M}\p{N}_]"


def brute(abstracts, exclude=None):
    cf = collections.Counter()
    for text in abstracts:
        for c in regex.findall(W + r"+(?:-" + W + r"+)*", text):
            if regex.fullmatch("[a-z]{3,}", c) and c not in STOP_WORDS and c != exclude:
                cf[c] += 1
    df = collections.Counter()
    for text in abstracts:
        words = set(regex.findall(W + "+", text))
        for t in words & set(cf):
            df[t] += 1
    return cf, df


def test_counts_and_scores_match_brute_force(spark, sf_small):
    articles = queries.ingest_corpus(spark, sf_small)
    abstracts = [r.abstract for r in articles.collect()]
    cf, df = brute(abstracts)
    got = {r.term: r for r in terms.tfidf_scores(terms.corpus_terms(articles), articles).collect()}
    assert set(got) == set(cf)
    n, v = len(abstracts), len(cf)
    for t, r in got.items():
        assert (r.cf, r.df) == (cf[t], df[t])
        assert math.isclose(r.tfidf, (cf[t] / v) * math.log((n - 1) / (df[t] + 1)), rel_tol=1e-12)
    rare = {r.term: r.rarity for r in terms.rarity_scores(terms.corpus_terms(articles)).collect()}
    for t in cf:
        x = float(cf[t])
        for _ in range(df[t]):
            x /= 2
        assert rare[t] == x


def test_hyphen_and_case_rules(spark):
    arts = spark.createDataFrame(
        [(1, 2020, "T-cell cell Cell café caf p53 the genes"), (2, 2021, "")],
        "id bigint, year int, abstract string")
    cf = {r.term: r.cf for r in terms.term_counts(terms.filter_terms(terms.extract_terms(arts))).collect()}
    assert cf == {"cell": 1, "caf": 1, "genes": 1}
    occ = sorted((r.id, r.term) for r in terms.term_occurrences(
        arts, terms.term_counts(terms.filter_terms(terms.extract_terms(arts)))).collect())
    assert occ == [(1, "caf"), (1, "cell"), (1, "genes")]
    idf = terms.inverse_document_frequency(spark.createDataFrame([("x", 1)], "term string, df long"),
                                           arts.limit(1))
    assert idf.collect()[0].idf is None


def test_yearly_scores_add_up(spark, sf_small):
    articles = queries.ingest_corpus(spark, sf_small)
    search = main_search(spark.read.parquet(f"{sf_small}/record_batches.parquet"))
    ys = trends.yearly_term_scores(articles, search).cache()
    per_year = (ys.where(F.col("year").isNotNull()).groupBy("term")
                .agg(F.sum("cf").alias("cf"), F.sum("df").alias("df")))
    all_years = ys.where(F.col("year").isNull()).select("term", "cf", "df")
    mismatched = all_years.join(per_year, "term", "left").where(
        (all_years.cf != per_year.cf) | (all_years.df < per_year.df))
    assert mismatched.count() == 0


def test_trend_grid_is_dense(spark, sf_small):
    tr = queries.topic_trends(spark, sf_small)
    span = queries.year_span(spark, sf_small).collect()[0]
    years = span.last_year - span.first_year + 1
    topics = tr.select("key").distinct().count()
    assert tr.count() == years * topics
    assert topics == queries.top_topics(spark, sf_small).count()


def test_an_article_counts_for_each_of_its_groups(spark):
    from corpusforge.operators.terms import term_year_stats
    rows = [(2001, ["a", "b"], "alpha beta alpha"), (2001, ["b"], "beta"), (2002, ["a"], "gamma-ray")]
    articles = spark.createDataFrame(rows, "year int, g array<string>, abstract string")
    split = articles.selectExpr("year", "explode(g) g", "abstract")
    want = sorted(map(tuple, term_year_stats(split, by=("g",)).collect()))
    assert ("b", 2001, "beta", 2, 2) in want
    assert sorted(map(tuple, term_year_stats(articles, by=("g",), each="g").collect())) == want
