"""Record scanning and field extraction on small hand-written downloads (made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpusforge.operators.corpus import keep_first_records, repeated_records
from corpusforge.operators.parse import (
    extract_articles, extract_authors, extract_keywords, history_dates, parse_records, resolve_year,
)
from corpusforge.sources.records import batch_audit, scan_article_records
from fixtures import F1_BODY_1, f1_batches

CUT_BODY = F1_BODY_1.split("<PubmedArticle><MedlineCitation><PMID>10</PMID>")[0] + \
    "<PubmedArticle><MedlineCitation><PMID>11</PMID><Article><ArticleTitle>Cut"


def _cut_batch(spark):
    import datetime as dt
    return (3, "bone", "articles", dt.datetime(2025, 1, 2), 0, 2, CUT_BODY)


def test_scan_keeps_order_and_flags_cut_records(spark):
    recs = scan_article_records(f1_batches(spark, extra=[_cut_batch(spark)]))
    rows = {(r.batch_id, r.position): r for r in recs.collect()}
    assert sorted(rows) == [(1, 0), (1, 1), (2, 0), (2, 1), (3, 0), (3, 1)]
    assert rows[(2, 0)].xml.startswith("<PubmedArticle><MedlineCitation><PMID>20</PMID>")
    assert rows[(2, 0)].xml.endswith("</PubmedArticle>")
    assert "PubmedBookArticle" not in rows[(2, 0)].xml
    assert not rows[(3, 1)].complete
    assert rows[(3, 1)].xml.endswith("<ArticleTitle>Cut")
    assert all(r.complete for k, r in rows.items() if k != (3, 1))


def test_batch_audit_counts(spark):
    audit = {r.batch_id: r for r in batch_audit(f1_batches(spark, extra=[_cut_batch(spark)])).collect()}
    assert (audit[1].records, audit[1].other_records, audit[1].truncated, audit[1].short) == (2, 0, False, False)
    assert (audit[2].records, audit[2].other_records, audit[2].truncated, audit[2].short) == (2, 1, False, True)
    assert (audit[3].records, audit[3].truncated, audit[3].short) == (1, True, True)


def test_article_fields(spark):
    parsed = parse_records(scan_article_records(f1_batches(spark)))
    arts = {r.id: r for r in extract_articles(parsed, 2026).collect()}
    a = arts[30]
    assert a.title == "Role of zinc in bone"
    assert a.abstract == "bone bone and zinc uptake.Bone density"
    assert a.journal == "Bone & Cell"
    assert a.year == 2012
    assert arts[40].abstract == "" and arts[40].year == 2026
    sep = {r.id: r.abstract for r in extract_articles(parsed, 2026, section_sep=" ").collect()}
    assert sep[30] == "bone bone and zinc uptake. Bone density"
    years = {r.id: (r.year, r.imputed) for r in resolve_year(parsed, 2026).collect()}
    assert years[30] == (2012, False) and years[40] == (2026, True)


def test_keywords_and_authors(spark):
    parsed = parse_records(scan_article_records(f1_batches(spark)))
    kws = [(r.seq, r.kind, r.keyword) for r in
           extract_keywords(parsed).where(F.col("article_id") == 30).orderBy("seq").collect()]
    assert kws == [(0, "keyword", "Zinc"), (1, "keyword", "Ca2+ flux"), (2, "mesh", "Zinc")]
    authors = [(r.author_pos, r.fore_name, r.last_name, r.affiliation) for r in
               extract_authors(parsed).where(F.col("article_id") == 30).orderBy("author_pos").collect()]
    assert authors == [(0, "Zoë", "Ruiz", "Lab A.Lab B."), (1, "Al", "Kim", ""),
                       (2, None, None, "")]


def test_first_record_per_id_wins(spark):
    import datetime as dt
    again = F1_BODY_1.replace("Role of <i>zinc</i> in bone", "Revised title")
    extra = [(0, "bone", "articles", dt.datetime(2025, 1, 3), 0, 2, again)]
    kept = keep_first_records(parse_records(scan_article_records(f1_batches(spark, extra))))
    titles = {r.id: r.title for r in extract_articles(kept, 2026).collect()}
    assert titles[30] == "Role of zinc in bone"
    parsed = parse_records(scan_article_records(f1_batches(spark, extra)))
    dropped = sorted((r.id, r.batch_id, r.position) for r in repeated_records(parsed).collect())
    assert dropped == [(10, 0, 1), (30, 0, 0)]


def test_history_dates(spark):
    parsed = parse_records(scan_article_records(f1_batches(spark)))
    got = {r.id: r.date for r in history_dates(parsed, "received").collect()}
    # Year only, no month: not a calendar date.
    assert got[30] is None
