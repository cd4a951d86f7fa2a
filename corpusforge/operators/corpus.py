"""The relational corpus: articles, authors, authorships and keywords.

Built from parsed records in corpus order (fetched_at, batch_id, position):

* an article id seen more than once keeps only its first record, everywhere;
* an author is an exact name (fore name, a space, last name); mentions
  without a usable fore name (null, '' or '0') are not authors;
* author ids are dense from 1 in order of each name's first mention.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.functions.numbering import dense_number
from corpusforge.operators.parse import (
    CORPUS_ORDER, article_columns, extract_articles, extract_authors, extract_keywords, parse_records,
)
from corpusforge.sources.records import scan_article_records

ARTICLE_COLUMNS = ("id", "year", "title", "abstract", "journal")
AUTHOR_COLUMNS = ("author_id", "name", "affiliation")
AUTHORSHIP_COLUMNS = ("author_id", "article_id")
KEYWORD_COLUMNS = ("article_id", "keyword")

# Declared widths: characters for names and keywords, UTF-8 bytes otherwise.
CHAR_WIDTHS = {("authors", "name"): 30, ("keywords", "keyword"): 50}
BYTE_WIDTHS = {("articles", "title"): 255, ("articles", "journal"): 255,
               ("authors", "affiliation"): 255, ("articles", "abstract"): 65535}


@dataclass(frozen=True)
class Corpus:
    """The four corpus tables."""

    articles: DataFrame
    authors: DataFrame
    authorships: DataFrame
    keywords: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"articles": self.articles, "authors": self.authors,
                "authorships": self.authorships, "keywords": self.keywords}


def keep_first_records(parsed: DataFrame) -> DataFrame:
    """The first record of every article id in corpus order.

    A row_number filter per id: Spark keeps each task's first record per id
    before the shuffle (a partial group limit), so even an id copied a
    million times sends one row per task.
    """
    w = Window.partitionBy("id").orderBy(*CORPUS_ORDER)
    return (parsed.where(F.col("id").isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def keep_newest_records(parsed: DataFrame) -> DataFrame:
    """The newest record of every article id: highest PMID version, then latest.

    Ties in version go to the latest record in corpus order. Like
    ``keep_first_records`` this is a per-id rank filter that Spark limits
    before the shuffle.
    """
    w = Window.partitionBy("id").orderBy(F.desc("version"), *[F.desc(c) for c in CORPUS_ORDER])
    return (parsed.where(F.col("id").isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def repeated_records(parsed: DataFrame) -> DataFrame:
    """Records dropped because an earlier record has the same article id.

    The first position per id is a combinable minimum; the records are then
    compared with it through a join on id, which adaptive execution splits
    when one id has very many copies.
    """
    recs = parsed.where(F.col("id").isNotNull()).select(
        "id", "batch_id", "position", "fetched_at",
        F.struct(*CORPUS_ORDER).alias("_key"))
    first = recs.groupBy("id").agg(F.min("_key").alias("_first"))
    return (recs.join(first, "id")
            .where(F.col("_key") > F.col("_first"))
            .select("id", "batch_id", "position", "fetched_at"))


def kept_records(batches: DataFrame) -> DataFrame:
    """Parsed first records per article id, from raw batches."""
    return keep_first_records(parse_records(scan_article_records(batches)))


def author_mentions(authors: DataFrame) -> DataFrame:
    """Mentions that count as authors, with ``name`` = fore + ' ' + last.

    A missing last name leaves the trailing space; names are not trimmed,
    folded or normalised.
    """
    fore = F.col("fore_name")
    return (
        authors.where(fore.isNotNull() & ~fore.isin("", "0"))
        .withColumn("name", F.concat(fore, F.lit(" "), F.coalesce(F.col("last_name"), F.lit(""))))
    )


def dedupe_authors(mentions: DataFrame) -> DataFrame:
    """One row per exact name with the affiliation of its first mention.

    The minimum of (fetched_at, batch_id, position, author_pos, affiliation)
    per name is a map-side combinable aggregate, so prolific names are
    reduced before the shuffle.
    """
    first = F.min(F.struct(
        F.col("fetched_at"), F.col("batch_id"), F.col("position"), F.col("author_pos"),
        F.col("affiliation")))
    return (
        mentions.groupBy("name").agg(first.alias("f"))
        .select("name", F.col("f.affiliation").alias("affiliation"),
                F.col("f.fetched_at").alias("first_fetched_at"),
                F.col("f.batch_id").alias("first_batch_id"),
                F.col("f.position").alias("first_position"),
                F.col("f.author_pos").alias("first_author_pos"))
    )


def assign_author_ids(deduped: DataFrame) -> DataFrame:
    """Dense author ids 1..n in order of each name's first mention."""
    order = ["first_fetched_at", "first_batch_id", "first_position", "first_author_pos"]
    return (dense_number(deduped, order, name="author_id")
            .select(F.col("author_id").cast("bigint"), "name", "affiliation"))


def build_authorships(mentions: DataFrame, authors: DataFrame) -> DataFrame:
    """One (author_id, article_id) row per counted mention, repeats kept."""
    return (mentions.select("name", "article_id")
            .join(authors.select("name", "author_id"), "name")
            .select("author_id", "article_id"))


def build_keywords(keyword_rows: DataFrame) -> DataFrame:
    """Author keywords and subject headings together, repeats kept."""
    return keyword_rows.select("article_id", "keyword")


def build_corpus(parsed_kept: DataFrame, default_year: int, section_sep: str = "") -> Corpus:
    """The four tables from parsed, already de-duplicated records."""
    articles = extract_articles(parsed_kept, default_year, section_sep).select(*ARTICLE_COLUMNS)
    mentions = author_mentions(extract_authors(parsed_kept, keep=("fetched_at",)))
    authors = assign_author_ids(dedupe_authors(mentions))
    authorships = build_authorships(mentions, authors)
    keywords = build_keywords(extract_keywords(parsed_kept))
    return Corpus(articles, authors, authorships, keywords)


def check_corpus(corpus: Corpus) -> DataFrame:
    """Violations of the declared rules, one row per (table_name, rule).

    Rules: unique primary keys (key values occurring more than once), no
    nulls in any column, and the declared column widths. Every rule is
    reported, with 0 when clean; nothing is cut or changed.
    """
    parts = []
    keys = {"articles": "id", "authors": "author_id"}
    for table, df in corpus.tables().items():
        aggs = [F.count_if(F.col(c).isNull()).alias(f"not null {c}") for c in df.columns]
        for (t, c), width in CHAR_WIDTHS.items():
            if t == table:
                aggs.append(F.count_if(F.length(c) > width).alias(f"width {c}"))
        for (t, c), width in BYTE_WIDTHS.items():
            if t == table:
                aggs.append(F.count_if(F.octet_length(c) > width).alias(f"width {c}"))
        row = df.agg(*aggs)
        names = [a for a in row.columns]
        stacked = row.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("rule"), F.col(f"`{n}`").cast("bigint").alias("violations"))
            for n in names])).alias("r"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "r.rule", "r.violations"))
        if table in keys:
            key = keys[table]
            dup = (df.where(F.col(key).isNotNull()).groupBy(key).count()
                   .agg(F.count_if(F.col("count") > 1).cast("bigint").alias("violations")))
            parts.append(dup.select(F.lit(table).alias("table_name"),
                                    F.lit(f"unique {key}").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revised_articles(parsed: DataFrame, default_year: int) -> DataFrame:
    """(id, field, stored, current) of every field in which an article's newest record differs from its first.

    Year, title, abstract and journal are compared exactly, as text. The two
    records of an id are combinable aggregates, so an article downloaded very
    often sends two rows per task.
    """
    fields = ["year", "title", "abstract", "journal"]
    values = parsed.where(F.col("id").isNotNull()).select("version", *CORPUS_ORDER, *article_columns(default_year))
    texts = F.struct(*[F.col(f).cast("string").alias(f) for f in fields])
    both = values.groupBy("id").agg(
        F.min_by(texts, F.struct(*CORPUS_ORDER)).alias("stored"),
        F.max_by(texts, F.struct("version", *CORPUS_ORDER)).alias("current"))
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"stored.{f}").alias("stored"),
                              F.col(f"current.{f}").alias("current")) for f in fields])
    return (both.select("id", F.explode(F.filter(rows, lambda r: r["stored"] != r["current"])).alias("r"))
            .select("id", "r.*"))
