"""Reports by year, provider and date, and what exports and reports leave behind."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from corpusforge.operators import tagging
from corpusforge.operators.search import dated_search
from corpusforge.plans import queries
from corpusforge.plans.inputs import load_downloads


def test_author_year_series_sums_to_the_ranking(spark, sf_mid):
    rows = queries.author_year_series(spark, sf_mid).collect()
    totals = Counter()
    for r in rows:
        totals[r["rank"], r["name"]] += r["publications"]
    top = {(r["rank"], r["name"]): r["publications"] for r in queries.top_authors(spark, sf_mid).collect()}
    assert dict(totals) == top
    assert len({r["year"] for r in rows}) * len(top) == len(rows)


def test_provider_report_counts_each_resource_once(spark, sf_mid):
    report = queries.provider_report(spark, sf_mid)
    first = report.agg(F.min("list_name")).first()[0]
    total = report.where(F.col("list_name") == first).agg(F.sum("resources")).first()[0]
    assert total == queries.linkout_report(spark, sf_mid).count()


def test_dated_search_keeps_matches_in_range(spark, sf_mid):
    rows = queries.dated_search(spark, sf_mid).collect()
    assert rows and all(dt.date(2010, 1, 1) <= r["date"] <= dt.date(2020, 12, 31) for r in rows)
    assert len({(r["search"], r["id"]) for r in rows}) == len(rows)


def test_requested_records_are_filtered_before_repeats_are_compared(spark, sf_mid):
    plan = queries.fetch_by_ids(spark, sf_mid)._jdf.queryExecution().optimizedPlan().toString()
    # The plan prints from the result down: a match with the ids lies below the window.
    assert plan.rindex("LeftSemi") > plan.index("Window")


def test_reports_leave_nothing_cached(spark, sf_mid):
    spark.catalog.clearCache()
    queries.topic_trends_report(spark, sf_mid).collect()
    queries.term_ranking_report(spark, sf_mid).collect()
    queries.noun_term_rankings(spark, sf_mid).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_missing_ids_are_counted(spark, tmp_path):
    # A record made up for the test, without an id.
    body = ("<PubmedArticleSet><PubmedArticle><MedlineCitation><Article><ArticleTitle>T</ArticleTitle>"
            "</Article></MedlineCitation></PubmedArticle></PubmedArticleSet>")
    spark.createDataFrame([(1, "t", "articles", dt.datetime(2025, 1, 1), 0, 1, body)],
                          "batch_id long, search_term string, db string, fetched_at timestamp, "
                          "retstart int, retmax int, body string") \
        .write.parquet(f"{tmp_path}/record_batches.parquet")
    found = {(r["table_name"], r["rule"]): r["violations"]
             for r in queries.check_corpus(spark, str(tmp_path)).collect()}
    assert found["articles", "not null id"] == 1
    assert load_downloads(spark, str(tmp_path)).parsed.count() == 1


def test_a_word_with_several_tags_counts_as_a_noun(spark):
    arts = spark.createDataFrame([(1, 2020, "fast fast runs"), (2, 2020, "fast"), (3, 2021, "none")],
                                 "id bigint, year int, abstract string")
    lexicon = spark.createDataFrame([("fast", "JJ"), ("fast", "NN"), ("runs", "VB"), ("none", "VB")],
                                    "term string, tag string")
    assert {r["term"] for r in tagging.noun_term_rankings(arts, lexicon).collect()} == {"fast"}


def test_dated_search_finds_what_a_plain_search_finds(spark):
    articles = spark.createDataFrame([(1, "Zinc in bone", "x"), (2, "", "The bone. Zinc"), (3, "other", None), (4, "zinc", "")],
                                     "id long, title string, abstract string")
    keywords = spark.createDataFrame([(3, "Zinc in"), (3, "bone")], "article_id long, keyword string")
    searches = spark.createDataFrame([("zinc in",), ("BONE",), ("in bone zinc",), ("?",)], "search_term string")
    dates = spark.createDataFrame([(1, "2020-01-01"), (2, "2020-01-02"), (3, "2020-01-03")], "id long, date string")
    got = {(r["search"], r["id"]) for r in dated_search(articles, keywords, searches, dates).collect()}
    assert got == {("zinc in", 1), ("zinc in", 3), ("BONE", 1), ("BONE", 2), ("BONE", 3)}
