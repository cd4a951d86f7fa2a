"""Corpus tables: mentions, author ids, authorships, keywords and checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpusforge.operators.corpus import build_corpus, check_corpus, kept_records
from corpusforge.operators.stats import (
    author_articles, author_publication_counts, publications_per_year, top_authors,
)
from corpusforge.plans import queries
from corpusforge.sources.sinks import CorpusCheckError, read_corpus, write_corpus
from fixtures import f1_batches


def test_authors_in_first_mention_order(spark):
    corpus = build_corpus(kept_records(f1_batches(spark)), 2026)
    authors = [(r.author_id, r.name, r.affiliation) for r in corpus.authors.orderBy("author_id").collect()]
    assert authors == [(1, "Zoë Ruiz", "Lab A.Lab B."), (2, "Al Kim", ""), (3, "Mo ", "")]
    pairs = sorted((r.author_id, r.article_id) for r in corpus.authorships.collect())
    assert pairs == [(1, 20), (1, 30), (2, 10), (2, 10), (2, 30), (3, 20)]
    kws = sorted((r.article_id, r.keyword) for r in corpus.keywords.collect())
    assert kws == [(30, "Ca2+ flux"), (30, "Zinc"), (30, "Zinc")]


def test_statistics(spark):
    corpus = build_corpus(kept_records(f1_batches(spark)), 2026)
    counts = {r.name: r.publications for r in
              author_publication_counts(author_articles(corpus)).collect()}
    assert counts == {"Zoë Ruiz": 2, "Al Kim": 3, "Mo ": 1}
    top = [(r.rank, r.name) for r in top_authors(author_publication_counts(author_articles(corpus)), 2).collect()]
    assert top == [(1, "Al Kim"), (2, "Zoë Ruiz")]
    years = [(r.year, r.publications) for r in publications_per_year(corpus.articles).collect()]
    assert years == [(2012, 2), (2014, 1), (2026, 1)]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_author_ids_do_not_depend_on_partitioning(spark, sf_small, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        rows = sorted(tuple(r) for r in queries.assign_author_ids(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ids = [r[0] for r in rows]
    assert ids == list(range(1, len(ids) + 1))
    first = sorted(tuple(r) for r in queries.dedupe_authors(spark, sf_small).collect())
    by_order = sorted(first, key=lambda r: (r[2], r[3], r[4], r[5]))
    assert [r[1] for r in rows] == [r[0] for r in by_order]


def test_check_reports_every_rule(spark):
    corpus = build_corpus(kept_records(f1_batches(spark)), 2026)
    rules = {(r.table_name, r.rule): r.violations for r in check_corpus(corpus).collect()}
    assert len(rules) == 20
    assert rules[("articles", "unique id")] == 0
    assert all(v == 0 for v in rules.values())


def test_write_corpus_round_trip_and_refusals(spark, out_dir):
    corpus = build_corpus(kept_records(f1_batches(spark)), 2026)
    sizes = {r.table_name: r.rows for r in write_corpus(corpus, out_dir + "/c").collect()}
    assert sizes == {"articles": 4, "authors": 3, "authorships": 6, "keywords": 3}
    back = read_corpus(spark, out_dir + "/c")
    assert sorted(map(tuple, back.articles.collect())) == sorted(map(tuple, corpus.articles.collect()))
    with pytest.raises(FileExistsError):
        write_corpus(corpus, out_dir + "/c")
    doubled = corpus.__class__(corpus.articles.unionByName(corpus.articles), corpus.authors,
                               corpus.authorships, corpus.keywords)
    with pytest.raises(CorpusCheckError):
        write_corpus(doubled, out_dir + "/d")


def test_ingest_counts_match_tables(spark, sf_small):
    out = {r.output: r.rows for r in queries.full_analysis(spark, sf_small).collect()}
    assert out["articles"] == queries.ingest_corpus(spark, sf_small).count()
    assert out["authors"] == queries.assign_author_ids(spark, sf_small).count()
    assert out["trends"] == queries.topic_trends(spark, sf_small).count()
    assert out["tfidf_report"] <= 25 and out["rarity_report"] <= 25
    assert queries.ingest_corpus(spark, sf_small).where(F.col("id").isNull()).count() == 0


def test_jdbc_round_trip(spark):
    corpus = build_corpus(kept_records(f1_batches(spark)), 2026)
    # An in-memory embedded database, private to this process.
    url = "jdbc:derby:memory:corpus_test;create=true"
    sizes = {r.table_name: r.rows for r in write_corpus(corpus, url, format="jdbc").collect()}
    assert sizes == {"articles": 4, "authors": 3, "authorships": 6, "keywords": 3}
    back = read_corpus(spark, url, format="jdbc")
    assert [f.dataType.simpleString() for f in back.articles.schema] == ["bigint", "int", "string", "string", "string"]
    assert sorted(map(tuple, back.authors.collect())) == sorted(map(tuple, corpus.authors.collect()))
    assert sorted(map(tuple, back.articles.collect())) == sorted(map(tuple, corpus.articles.collect()))
    with pytest.raises(FileExistsError):
        write_corpus(corpus, url, format="jdbc")


def test_catalog_table_round_trip(spark):
    corpus = build_corpus(kept_records(f1_batches(spark)), 2026)
    spark.sql("CREATE DATABASE IF NOT EXISTS corpus_tables")
    write_corpus(corpus, "corpus_tables", format="table").collect()
    back = read_corpus(spark, "corpus_tables", format="table")
    assert sorted(map(tuple, back.keywords.collect())) == sorted(map(tuple, corpus.keywords.collect()))


def test_ingest_job_on_hand_written_batches(spark, out_dir):
    from corpusforge.plans import jobs
    from corpusforge.plans.inputs import Downloads
    from corpusforge.operators.corpus import keep_first_records
    from corpusforge.operators.parse import parse_records
    from corpusforge.sources.records import scan_article_records
    batches = f1_batches(spark)
    records = scan_article_records(batches)
    parsed = parse_records(records)
    result = jobs.ingest_corpus(Downloads(batches, records, parsed, keep_first_records(parsed)),
                                out_dir + "/c", 2026)
    assert sorted(r.id for r in result.corpus.articles.collect()) == [10, 20, 30, 40]
    assert result.corrupt.count() == 0 and result.repeats.count() == 0
    assert {r.rule for r in result.check.collect()} >= {"unique id", "width abstract"}
    with pytest.raises(FileExistsError):
        jobs.ingest_corpus(Downloads(batches, records, parsed, keep_first_records(parsed)),
                           out_dir + "/c", 2026)


def test_ingest_can_keep_the_newest_version(spark, out_dir):
    import datetime as dt
    from corpusforge.plans import jobs
    from corpusforge.plans.inputs import Downloads
    from corpusforge.operators.corpus import keep_first_records
    from corpusforge.operators.parse import parse_records
    from corpusforge.sources.records import scan_article_records
    from fixtures import F1_BODY_1
    revised = F1_BODY_1.replace('<PMID Version="1">30', '<PMID Version="2">30').replace(
        "Role of <i>zinc</i> in bone", "Revised")
    batches = f1_batches(spark, extra=[(7, "bone", "articles", dt.datetime(2026, 1, 1), 0, 2, revised)])
    records = scan_article_records(batches)
    parsed = parse_records(records)
    dl = Downloads(batches, records, parsed, keep_first_records(parsed))
    newest = jobs.ingest_corpus(dl, out_dir + "/n", 2026, on_duplicate="newest")
    first = jobs.ingest_corpus(dl, out_dir + "/f", 2026)
    assert {r.id: r.title for r in newest.corpus.articles.collect()}[30] == "Revised"
    assert {r.id: r.title for r in first.corpus.articles.collect()}[30] == "Role of zinc in bone"
    # Same version: the latest copy wins under "newest" (equal text here).
    assert newest.corpus.articles.count() == first.corpus.articles.count() == 4
