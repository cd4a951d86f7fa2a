"""Field extraction from article records.

``parse_records`` runs ``from_xml`` once per complete record; every extractor
below is a projection or an unnest of that one parsed struct, so a record is
parsed once however many tables are derived from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge.functions.xmltext import RECORD_SCHEMA, parse_record

RECORD_KEY = ("batch_id", "position")
CORPUS_ORDER = ("fetched_at", "batch_id", "position")

# The first PMID element of a record, its start tag, and its digits.
PMID_PATTERN = r"<PMID(?:\s[^>]*)?>\s*+([0-9]+)\s*+</PMID>"
PMID_TAG = r"<PMID(?:\s[^>]*)?>"

_CIT = "rec.MedlineCitation"
_ART = "rec.MedlineCitation.Article"


def record_id(xml: Column) -> Column:
    """A record's own PMID, its first; read from the raw text, so the XML parser need not run."""
    return F.regexp_extract(F.regexp_extract(xml, PMID_PATTERN, 0), PMID_PATTERN, 1).try_cast("bigint")


def parse_records(records: DataFrame, schema: str = RECORD_SCHEMA) -> DataFrame:
    """Complete records with ``rec`` (the parsed struct) and ``id``.

    ``schema`` names the fields to parse; ``ARTICLE_SCHEMA`` is enough for
    the articles table and parses faster.

    ``id`` is the record's own PMID, the first ``PMID`` element of the
    record (``MedlineCitation/PMID`` precedes any cited PMID). It is read
    with a regex on the raw text, so filters on ``id`` never re-run the XML
    parser. ``version`` is the PMID version, 1 when absent.
    """
    first_pmid = F.regexp_extract(F.col("xml"), PMID_PATTERN, 0)
    return (
        records.where(F.col("complete"))
        .withColumn("id", record_id(F.col("xml")))
        .withColumn("version", F.coalesce(
            F.regexp_extract(F.regexp_extract(first_pmid, PMID_TAG, 0), r'Version="\s*([0-9]+)', 1)
            .try_cast("int"), F.lit(1)))
        .withColumn("rec", parse_record(F.col("xml"), schema))
    )


def history_date(status: str | Column) -> Column:
    """The first history date entry whose PubStatus equals ``status``."""
    status_col = status if isinstance(status, Column) else F.lit(status)
    dates = F.col("rec.PubmedData.History.PubMedPubDate")
    return F.get(F.filter(dates, lambda d: d["_PubStatus"] == status_col), 0)


def year_expr(default_year: int) -> tuple[Column, Column]:
    """(year, imputed) from the first ``pubmed`` history date."""
    parsed = F.trim(history_date("pubmed")["Year"]).try_cast("int")
    return F.coalesce(parsed, F.lit(int(default_year))), parsed.isNull()


def resolve_year(parsed: DataFrame, default_year: int) -> DataFrame:
    """Publication year per record, with ``imputed`` when the default is used."""
    year, imputed = year_expr(default_year)
    return parsed.select(*RECORD_KEY, "id", year.alias("year"), imputed.alias("imputed"))


def abstract_expr(section_sep: str = "") -> Column:
    """All AbstractText sections in document order (own, then other abstracts)."""
    own = F.coalesce(F.col(f"{_ART}.Abstract.AbstractText"), F.array().cast("array<string>"))
    other = F.coalesce(
        F.flatten(F.transform(
            F.col(f"{_CIT}.OtherAbstract"),
            lambda o: F.coalesce(o["AbstractText"], F.array().cast("array<string>")))),
        F.array().cast("array<string>"))
    return F.array_join(F.concat(own, other), section_sep)


def article_columns(default_year: int, section_sep: str = "") -> list[Column]:
    year, _ = year_expr(default_year)
    return [
        F.col("id"),
        year.alias("year"),
        F.coalesce(F.col(f"{_ART}.ArticleTitle"), F.lit("")).alias("title"),
        abstract_expr(section_sep).alias("abstract"),
        F.coalesce(F.col(f"{_ART}.Journal.Title"), F.lit("")).alias("journal"),
    ]


def extract_articles(parsed: DataFrame, default_year: int, section_sep: str = "") -> DataFrame:
    """id, year, title, abstract and journal per record; missing text is ''."""
    return parsed.select(*RECORD_KEY, *article_columns(default_year, section_sep))


def extract_authors(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``Article/AuthorList/Author`` in document order.

    ``fore_name``/``last_name`` are null when the element is absent and ''
    when it is empty; ``affiliation`` joins all affiliations with no
    separator. Collective names give a row with both names null.
    """
    authors = F.col(f"{_ART}.AuthorList.Author")
    return (
        parsed.select(*RECORD_KEY, *keep, F.col("id").alias("article_id"),
                      F.posexplode(authors).alias("author_pos", "a"))
        .select(
            *RECORD_KEY, *keep,
            F.col("author_pos").cast("int").alias("author_pos"),
            "article_id",
            F.col("a.ForeName").alias("fore_name"),
            F.col("a.LastName").alias("last_name"),
            F.coalesce(F.array_join(F.transform(F.col("a.AffiliationInfo"),
                                                lambda i: i["Affiliation"]), ""),
                       F.lit("")).alias("affiliation"),
        )
    )


def _tagged_keywords() -> Column:
    keywords = F.flatten(F.transform(
        F.coalesce(F.col(f"{_CIT}.KeywordList"), F.array().cast(
            "array<struct<Keyword: array<string>>>")),
        lambda kl: F.coalesce(kl["Keyword"], F.array().cast("array<string>"))))
    headings = F.coalesce(
        F.transform(F.col(f"{_CIT}.MeshHeadingList.MeshHeading"), lambda m: m["DescriptorName"]),
        F.array().cast("array<string>"))
    tagged = F.concat(
        F.transform(keywords, lambda k: F.struct(F.lit("keyword").alias("kind"), k.alias("keyword"))),
        F.transform(headings, lambda k: F.struct(F.lit("mesh").alias("kind"), k.alias("keyword"))),
    )
    return F.filter(tagged, lambda t: t["keyword"].isNotNull())


def keyword_array() -> Column:
    """Author keywords then subject headings of a parsed record, as strings."""
    return F.transform(_tagged_keywords(), lambda t: t["keyword"])


def extract_keywords(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Author keywords (kind 'keyword') then subject headings (kind 'mesh').

    ``seq`` numbers them from 0 within the record; text is untouched.
    """
    return (
        parsed.select(*RECORD_KEY, *keep, F.col("id").alias("article_id"),
                      F.posexplode(_tagged_keywords()).alias("seq", "k"))
        .select(*RECORD_KEY, *keep, F.col("seq").cast("int").alias("seq"),
                "article_id", "k.kind", "k.keyword")
    )


def history_dates(parsed: DataFrame, date_type: str) -> DataFrame:
    """id and the calendar date of the first history entry of ``date_type``.

    The date is null when the entry is absent or is not a valid date.
    """
    entry = history_date(date_type)
    y = F.trim(entry["Year"]).try_cast("int")
    m = F.trim(entry["Month"]).try_cast("int")
    d = F.trim(entry["Day"]).try_cast("int")
    valid_ym = y.between(1, 9999) & m.between(1, 12)
    first = F.when(valid_ym, F.make_date(y, m, F.lit(1)))
    date = F.when(d.between(1, 31) & (d <= F.dayofmonth(F.last_day(first))),
                  F.make_date(y, m, d))
    return parsed.select("id", date.alias("date"))
