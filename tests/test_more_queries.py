"""More queries on the real tables, each against a brute-force or exact statement."""

from __future__ import annotations

import collections
import datetime as dt
import re
import xml.etree.ElementTree as ET

import pytest
import regex
from pyspark.sql import functions as F

from corpusforge.operators import search as srch
from corpusforge.operators import trends as trd
from corpusforge.plans import queries
from corpusforge.plans.inputs import load_corpus, main_search

W = r"[\p{L}\p{M}\p{N}_]+"


@pytest.fixture(scope="module")
def corpus(spark, sf_mid):
    return load_corpus(spark, sf_mid)


@pytest.fixture(scope="module")
def search(spark, sf_mid):
    return main_search(spark.read.parquet(f"{sf_mid}/record_batches.parquet"))


def toks(text):
    return regex.findall(W, text.lower())


def matches(fields, term):
    t = toks(term)
    if not t:
        return False
    for f in fields:
        f = toks(f)
        if any(f[i:i + len(t)] == t for i in range(len(f) - len(t) + 1)):
            return True
    return False


def test_search_and_hits(spark, sf_mid, corpus, search):
    _, c = corpus
    kws = collections.defaultdict(list)
    for k in c.keywords.collect():
        kws[k.article_id].append(k.keyword)
    want = sorted(a.id for a in c.articles.collect() if matches([a.title, a.abstract, *kws[a.id]], search))
    assert sorted(r.id for r in queries.search_articles(spark, sf_mid).collect()) == want
    recs = srch.record_fields(corpus[0].parsed, 2026).collect()
    per_db = collections.defaultdict(set)
    dbs = {r.db for r in spark.read.parquet(f"{sf_mid}/record_batches.parquet").collect()}
    for r in recs:
        if r.id is not None and matches([r.title, r.abstract, *r.keywords], search):
            per_db[r.collection].add(r.id)
    got = {r.collection: r.hits for r in queries.hits_per_collection(spark, sf_mid).collect()}
    assert got == {db: len(per_db[db]) for db in dbs}


def test_keywords_table(spark, sf_mid, corpus):
    dl, c = corpus
    kept = {(r.batch_id, r.position) for r in dl.kept.select("batch_id", "position").collect()}
    want = sorted((r.article_id, r.keyword) for r in queries.extract_keywords(spark, sf_mid).collect()
                  if (r.batch_id, r.position) in kept)
    assert sorted(tuple(r) for r in c.keywords.collect()) == want


def test_approximations_within_five_percent(spark, sf_mid):
    exact = {r.term: r.df for r in queries.document_frequency(spark, sf_mid).collect()}
    approx = {r.term: r.df_estimate for r in queries.approx_document_frequency(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[t] - exact[t]) <= 0.05 * exact[t] for t in exact)
    pairs = queries.author_articles(spark, sf_mid).collect()
    per_year = collections.defaultdict(set)
    for p in pairs:
        per_year[p.year].add(p.author_id)
    got = {r.year: r.authors_estimate for r in queries.approx_distinct_authors_per_year(spark, sf_mid).collect()}
    assert set(got) == set(per_year)
    assert all(abs(got[y] - len(a)) <= 0.05 * len(a) for y, a in per_year.items())


def test_reports_equal_their_queries(spark, sf_mid):
    assert [tuple(r) for r in queries.author_statistics(spark, sf_mid).orderBy("rank").collect()] == \
        [tuple(r) for r in queries.top_authors(spark, sf_mid).orderBy("rank").collect()]
    report = queries.term_ranking_report(spark, sf_mid).collect()
    tfidf = [(r.rank, r.term) for r in queries.top_tfidf_terms(spark, sf_mid).collect()]
    rare = [(r.rank, r.term, r.rarity) for r in queries.top_rare_terms(spark, sf_mid).collect()]
    assert sorted((r.rank, r.term) for r in report if r.list == "tfidf") == sorted(tfidf)
    assert sorted((r.rank, r.term, r.score) for r in report if r.list == "rarity") == sorted(rare)
    assert sorted(map(tuple, queries.topic_trends_report(spark, sf_mid).collect())) == \
        sorted(map(tuple, queries.topic_trends(spark, sf_mid).collect()))


def test_trends_per_search_equal_trends_of_each_sub_corpus(spark, sf_mid, corpus, search):
    _, c = corpus
    got = queries.search_topic_trends(spark, sf_mid).where(F.col("search_term") == search)
    sub = c.articles.join(srch.search_articles(c.articles, c.keywords, all_of=[search]), "id", "left_semi")
    want = trd.topic_trends(sub, search, 30)
    assert sorted(tuple(r)[1:] for r in got.collect()) == sorted(map(tuple, want.collect()))


def test_trends_per_download_search(spark, sf_mid, corpus):
    dl, _ = corpus
    by_search = queries.trends_by_download_search(spark, sf_mid)
    s = by_search.select("search").first()["search"]
    own = (dl.parsed.where(F.lower(F.trim("search_term")) == s))
    from corpusforge.operators.corpus import keep_first_records
    from corpusforge.operators.parse import extract_articles
    arts = extract_articles(keep_first_records(own), 2026)
    want = trd.topic_trends(arts, s, 30)
    assert sorted(tuple(r)[1:] for r in by_search.where(F.col("search") == s).collect()) == \
        sorted(map(tuple, want.collect()))


def test_filter_by_date(spark, sf_mid, corpus):
    dl, _ = corpus
    lo, hi = dt.date.fromisoformat(queries.DATE_FROM), dt.date.fromisoformat(queries.DATE_TO)
    want = {}
    for r in dl.kept.select("id", "xml").collect():
        rec = ET.fromstring(re.sub(r"<(/?)mml:", r"<\1mml_", r.xml))
        d = [p for p in rec.iter("PubMedPubDate") if p.get("PubStatus") == queries.DATE_TYPE]
        if not d:
            continue
        try:
            day = dt.date(int(d[0].findtext("Year")), int(d[0].findtext("Month")), int(d[0].findtext("Day")))
        except (TypeError, ValueError):
            continue
        if lo <= day <= hi:
            want[r.id] = day
    assert {r.id: r.date for r in queries.filter_by_date(spark, sf_mid).collect()} == want


def test_linkouts_of_requested_ids(spark, sf_mid):
    ids = {r.id for r in queries.fetch_by_ids(spark, sf_mid).collect()} | \
          {r.id for r in queries.find_stale_ids(spark, sf_mid).collect()}
    rows = {tuple(r)[2:] for r in queries.read_linkouts(spark, sf_mid).collect() if r.id in ids}
    assert sorted(tuple(r) for r in queries.linkouts_for_ids(spark, sf_mid).collect()) == sorted(rows)
    assert sorted(tuple(r) for r in queries.linkout_report(spark, sf_mid).collect()) == sorted(rows)


def test_saved_sets_read_back(spark, sf_mid):
    lines = queries.read_id_list(spark, sf_mid).collect()
    want = sorted({(r.list_name, "articles", r.id) for r in lines if r.is_valid})
    assert sorted(tuple(r) for r in queries.save_id_set(spark, sf_mid).collect()) == want


def test_incremental_ingest_keeps_newest_version(spark, sf_mid):
    recs = queries.extract_articles(spark, sf_mid).collect()
    raw = {(r.batch_id, r.position): r for r in queries.scan_article_records(spark, sf_mid).collect()}
    best = {}
    for r in recs:
        x = raw[(r.batch_id, r.position)]
        m = re.search(r'<PMID(?:\s[^>]*)?>', x.xml)
        v = re.search(r'Version="\s*([0-9]+)', m.group(0)) if m else None
        key = (int(v.group(1)) if v else 1, x.fetched_at, r.batch_id, r.position)
        if r.id is not None and (r.id not in best or key > best[r.id][0]):
            best[r.id] = (key, (r.id, r.year, r.title, r.abstract, r.journal))
    got = sorted(tuple(r) for r in queries.ingest_corpus_incremental(spark, sf_mid).collect())
    assert got == sorted(v for _, v in best.values())


def test_search_and_export_documents(spark, sf_mid, search):
    hits = sorted(r.id for r in queries.search_articles(spark, sf_mid).collect())
    got = sorted(tuple(r) for r in queries.search_and_export(spark, sf_mid).collect())
    want = [(b, hits[b * 500], hits[min(len(hits), (b + 1) * 500) - 1],
             min(500, len(hits) - b * 500)) for b in range((len(hits) + 499) // 500)]
    assert got == want
