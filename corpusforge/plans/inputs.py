"""Input tables of a job folder and the record stages derived from them.

A job folder holds one Parquet dataset per raw input (``record_batches``,
``link_sets``, ...). ``Downloads`` names the stages every corpus job shares:
the record scan, the parse of complete records and the first record per
article id. Parameters that a job needs but the caller did not give (the
search term of a download, the ID list to work on) are read from the data
with small aggregate queries, never by collecting the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusforge.functions.xmltext import ARTICLE_SCHEMA, RECORD_SCHEMA, SEARCH_SCHEMA
from corpusforge.operators.corpus import ARTICLE_COLUMNS, Corpus, build_corpus, keep_first_records
from corpusforge.operators.parse import article_columns, extract_articles, keyword_array, parse_records
from corpusforge.session import written
from corpusforge.sources.idlists import read_id_list, valid_ids
from corpusforge.sources.links import read_link_sets
from corpusforge.sources.records import scan_article_records, spread_bodies
from corpusforge.sources.tables import load_table

# Year given to records without a usable publication date.
DEFAULT_YEAR = 2026


@dataclass(frozen=True)
class Downloads:
    """Record stages of the downloaded batches."""

    batches: DataFrame
    records: DataFrame   # every PubmedArticle start, complete or not
    parsed: DataFrame    # complete records with the parsed struct and id
    kept: DataFrame      # the first parsed record of every article id


def load_downloads(spark: SparkSession, data_dir: str, schema: str = RECORD_SCHEMA,
                   spread: int | None = None) -> Downloads:
    """Record stages of ``data_dir``; ``schema`` names the fields parsed.

    ``spread`` is the number of tasks that parse them; by default a table with
    few splits is spread over all cores (``spread_bodies``).
    """
    batches = load_table(spark, data_dir, "record_batches")
    records = scan_article_records(spread_bodies(batches, spread))
    parsed = parse_records(records, schema)
    return Downloads(batches, records, parsed, keep_first_records(parsed))


def load_articles(spark: SparkSession, data_dir: str, default_year: int = DEFAULT_YEAR,
                  section_sep: str = "") -> DataFrame:
    """The articles table alone, parsing only the fields it needs."""
    kept = load_downloads(spark, data_dir, ARTICLE_SCHEMA).kept
    return extract_articles(kept, default_year, section_sep).select(*ARTICLE_COLUMNS)


def load_corpus(spark: SparkSession, data_dir: str,
                default_year: int = DEFAULT_YEAR) -> tuple[Downloads, Corpus]:
    """The downloads and the four corpus tables, built from their kept records, parsed once."""
    dl = load_downloads(spark, data_dir)
    return dl, build_corpus(written(dl.kept.drop("xml"), "records"), default_year)


def load_searchable(spark: SparkSession, data_dir: str,
                    default_year: int = DEFAULT_YEAR) -> tuple[Downloads, DataFrame, DataFrame]:
    """Downloads, articles and keywords, parsing only what a search reads, and only once."""
    dl = load_downloads(spark, data_dir, SEARCH_SCHEMA)
    fields = written(dl.kept.select(*article_columns(default_year), keyword_array().alias("keywords")), "fields")
    return dl, fields.select(*ARTICLE_COLUMNS), fields.select(
        F.col("id").alias("article_id"), F.explode("keywords").alias("keyword"))


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_link_sets(load_table(spark, data_dir, "link_sets"))


def load_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_id_list(load_table(spark, data_dir, "id_lines"))


def first_list_name(id_list: DataFrame):
    """The first list name in binary order, as a scalar subquery column."""
    return id_list.agg(F.min("list_name")).scalar()


def requested_ids(id_list: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct valid ids of one list (the first list when none is named)."""
    name = list_name if list_name is not None else first_list_name(id_list)
    return valid_ids(id_list, name).select("id")


def normalized_search(search_term):
    """A stored search as one key: trimmed of spaces and lower-cased."""
    return F.lower(F.trim(search_term))


def main_search(batches: DataFrame) -> str | None:
    """The search that downloaded the most batches (ties by text).

    Reports on a downloaded corpus are about the search that produced it;
    when several searches fed one table, the most frequent one is it.
    """
    row = (batches.groupBy(normalized_search(F.col("search_term")).alias("s")).count()
           .orderBy(F.desc("count"), F.asc("s")).limit(1).collect())
    return row[0]["s"] if row else None
