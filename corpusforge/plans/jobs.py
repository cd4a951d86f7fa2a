"""End-to-end jobs: each reads DataFrames, writes its outputs and returns a result.

Jobs write through Spark's commit protocol into folders they are given, so
a lost executor never leaves partial files behind. Every job first checks
what could make it fail (an existing target, repeated keys) and only then
writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.functions.numbering import dense_number
from corpusforge.functions.tokens import STOP_WORDS
from corpusforge.operators.corpus import (
    Corpus, build_corpus, check_corpus, keep_first_records, keep_newest_records, repeated_records,
)
from corpusforge.operators.links import index_lines, latest_lists, linkouts_for_ids
from corpusforge.operators.parse import record_id
from corpusforge.operators.search import search_articles
from corpusforge.operators.stats import (
    author_articles, author_publication_counts, publications_per_year, top_authors,
)
from corpusforge.operators.terms import (
    corpus_terms, rarity_scores, tfidf_scores, top_rare_terms, top_tfidf_terms,
)
from corpusforge.operators.trends import topic_trends_ranked
from corpusforge.plans.inputs import DEFAULT_YEAR, Downloads
from corpusforge.session import settled, written
from corpusforge.sources.sinks import (
    TABLE_COLUMNS, has_partitions, path_exists, read_corpus, read_delimited, save_id_set,
    table_sizes,
    write_corpus, write_delimited, write_link_index, write_reports, write_xml_documents,
)

VERNACULAR_TITLE = r"<VernacularTitle(?:\s[^>]*)?>.*?</VernacularTitle>|<VernacularTitle(?:\s[^>]*)?/>"


CHECK_SCHEMA = "table_name string, rule string, violations bigint"


@dataclass(frozen=True)
class IngestResult:
    corpus: Corpus          # the stored tables, read back
    sizes: DataFrame        # (table_name, rows)
    corrupt: DataFrame      # (batch_id, position) of cut-off records
    repeats: DataFrame      # (id, batch_id, position, fetched_at) of dropped repeats
    check: DataFrame        # check_corpus of the stored corpus


def record_keys(dl: Downloads) -> DataFrame:
    """(id, batch_id, position, fetched_at, complete) of every record, without parsing it."""
    return dl.records.select(record_id(F.col("xml")).alias("id"), "batch_id", "position", "fetched_at", "complete")


def ingest_corpus(dl: Downloads, location: str, default_year: int = DEFAULT_YEAR,
                  section_sep: str = "", mode: str = "errorifexists",
                  on_duplicate: str = "first") -> IngestResult:
    """Load the kept records into the four corpus tables under ``location``.

    The first record of every article id (corpus order) is the only one
    that counts. The kept records are parsed once and staged as a Parquet
    table inside ``location``; the four tables, their check and the reports
    are all derived from that staged table, so a lost executor never forces
    a new parse and no cache has to hold the corpus. The tables are written
    only when the target is free and no key repeats; the staging table is
    removed at the end either way, so a failed check leaves nothing behind.
    Cut-off records and dropped repeats are written as reports beside the
    tables. ``on_duplicate="newest"`` keeps the record with the highest
    PMID version of each id instead of the first one.
    """
    spark = dl.batches.sparkSession
    if on_duplicate not in ("first", "newest"):
        raise ValueError(f"on_duplicate must be 'first' or 'newest', not {on_duplicate!r}")
    kept = dl.kept if on_duplicate == "first" else keep_newest_records(dl.parsed)
    base = location.rstrip("/")
    if mode in ("error", "errorifexists") and any(
            path_exists(spark, f"{base}/{t}") for t in TABLE_COLUMNS):
        raise FileExistsError(f"a corpus already exists at {base}")
    stage = f"{base}/_staging-{uuid.uuid4().hex}"
    try:
        # One short row per record: both reports come from it, not from the downloads.
        record_keys(dl).write.parquet(f"{stage}/keys")
        keys = spark.read.parquet(f"{stage}/keys")
        corrupt = keys.where("NOT complete").select("batch_id", "position", "fetched_at")
        repeats = repeated_records(keys.where("complete"))
        kept.drop("xml").write.parquet(f"{stage}/records")
        corpus = build_corpus(spark.read.parquet(f"{stage}/records"), default_year, section_sep)
        check = settled(check_corpus(corpus))
        write_corpus(corpus, base, mode, check=check)
        corrupt.write.mode(mode).parquet(f"{base}/_reports/corrupt_records")
        repeats.write.mode(mode).parquet(f"{base}/_reports/repeated_ids")
        check.write.mode(mode).parquet(f"{base}/_reports/check")
    finally:
        remove_own_folder(spark, stage)
    stored = read_corpus(spark, base)
    reader = spark.read
    return IngestResult(
        stored, table_sizes(stored),
        reader.schema(corrupt.schema).parquet(f"{base}/_reports/corrupt_records"),
        reader.schema(repeats.schema).parquet(f"{base}/_reports/repeated_ids"),
        reader.schema(CHECK_SCHEMA).parquet(f"{base}/_reports/check"))


def remove_own_folder(spark, folder: str) -> None:
    """Delete a staging folder that this job created in this run."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        fs.delete(path, True)


def author_statistics(corpus: Corpus, location: str, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Write the author ranking and the yearly counts as tab-separated reports."""
    base = location.rstrip("/")
    ranking = top_authors(author_publication_counts(author_articles(corpus)), k)
    years = publications_per_year(corpus.articles)
    write_delimited(ranking, f"{base}/authors", sep="\t", order=["rank"])
    write_delimited(years, f"{base}/years", sep="\t", order=["year"])
    spark = corpus.articles.sparkSession
    return (read_tsv(spark, f"{base}/authors", "rank int, name string, publications bigint"),
            read_tsv(spark, f"{base}/years", "year int, publications bigint"))


def read_tsv(spark, path: str, schema: str) -> DataFrame:
    """Read a report written by ``write_delimited`` with tabs."""
    return read_delimited(spark, path, schema, sep="\t")


def term_rankings(articles: DataFrame, stop_words: Sequence[str] = STOP_WORDS,
                  k: int = 25) -> DataFrame:
    """(list, rank, term, score): top-k by TF-IDF ('tfidf') and by rarity ('rarity').

    Both lists come from one (term, cf, df) table, computed once.
    """
    articles = written(articles.select("id", "abstract"), "abstracts")
    stats = settled(corpus_terms(articles, stop_words))
    tfidf = top_tfidf_terms(tfidf_scores(stats, articles), k)
    rare = top_rare_terms(rarity_scores(stats), k)
    return (tfidf.select(F.lit("tfidf").alias("list"), "rank", "term", F.col("tfidf").alias("score"))
            .unionByName(rare.select(F.lit("rarity").alias("list"), "rank", "term",
                                     F.col("rarity").alias("score"))))


def term_ranking_report(articles: DataFrame, location: str,
                        stop_words: Sequence[str] = STOP_WORDS, k: int = 25) -> DataFrame:
    """Write both term rankings as one tab-separated report and return them."""
    ranked = term_rankings(articles, stop_words, k)
    path = f"{location.rstrip('/')}/term_rankings"
    write_delimited(ranked, path, sep="\t", order=[F.desc("list"), "rank"])
    return read_tsv(articles.sparkSession, path,
                    "list string, rank int, term string, score double")


def trend_lines(trends_ranked: DataFrame) -> DataFrame:
    """(line, key, value, date) in file order: date, then topic rank.

    The trend grid has years x k rows, so one ordered window is bounded.
    """
    w = Window.orderBy("date", "rank")
    return trends_ranked.select(F.row_number().over(w).cast("bigint").alias("line"),
                                "key", "value", "date")


def write_trends_csv(trends_ranked: DataFrame, path: str) -> DataFrame:
    """Write ``key,value,date`` CSV ordered by date then topic rank.

    Values are written in full precision (shortest round-trip form), and
    the written file is read back as the result.
    """
    lines = trend_lines(trends_ranked)
    out = lines.coalesce(1).sortWithinPartitions("line").select(
        "key", F.col("value").cast("string").alias("value"), F.col("date").cast("string").alias("date"))
    write_delimited(out, path, sep=",")
    return read_delimited(trends_ranked.sparkSession, path, "key string, value double, date int")


def topic_trends_report(articles: DataFrame, search_term: str | None, location: str,
                        k: int = 30, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Write the topic trend CSV under ``location`` and return its rows."""
    ranked = topic_trends_ranked(articles, search_term, k, stop_words)
    return write_trends_csv(ranked, f"{location.rstrip('/')}/trends")


def number_records(records: DataFrame, size: int, limit: int | None = None) -> DataFrame:
    """(batch, place, id): places of the records by id ascending, first ``limit`` kept.

    Only ids are sorted and numbered; the record text stays where it is.
    """
    numbered = dense_number(records.select("id"), ["id"], name="n")
    if limit is not None:
        numbered = numbered.where(F.col("n") <= int(limit))
    return numbered.select(
        ((F.col("n") - 1) / int(size)).cast("int").alias("batch"),
        ((F.col("n") - 1) % int(size)).cast("int").alias("place"), "id")


def export_records(records: DataFrame, location: str, size: int = 500,
                   limit: int | None = None) -> DataFrame:
    """Write records (id, xml) as XML documents of ``size`` records each.

    Returns (batch, place, id) per exported record.
    """
    placed = number_records(records, size, limit)
    write_xml_documents(placed.join(records.select("id", "xml"), "id")
                        .select("batch", "place", "xml"), location)
    # The numbering is checkpointed, so this reads it back instead of
    # recomputing the selection.
    return placed


def search_and_export(parsed: DataFrame, articles: DataFrame, keywords: DataFrame, location: str,
                      all_of: Sequence[str] = (), any_of: Sequence[str] = (),
                      none_of: Sequence[str] = (), size: int = 500,
                      limit: int | None = None) -> DataFrame:
    """Export the records matching a search in id order, ``size`` per document.

    Returns (batch, first_id, last_id, records) per written document, and
    writes the total match count to ``<location>/_summary``.
    """
    base = location.rstrip("/")
    hits = search_articles(articles, keywords, all_of, any_of, none_of)
    # The match comes first, so only records to export are compared for repeats.
    records = keep_first_records(parsed.join(hits, "id", "left_semi")).select("id", "xml")
    placed = export_records(records, f"{base}/documents", size, limit)
    summary = hits.agg(F.count(F.lit(1)).alias("matches"))
    summary.write.mode("errorifexists").json(f"{base}/_summary")
    return (placed.groupBy("batch")
            .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                 F.count(F.lit(1)).alias("records")))


def merge_article_batches(dl: Downloads, location: str, size: int = 500) -> tuple[DataFrame, DataFrame]:
    """Write complete records, without VernacularTitle, as well-formed documents.

    Records go into documents of ``size`` in corpus order (fetched_at,
    batch_id, position). Returns the merged records (batch_id, position,
    xml) and the incomplete records left out (batch_id, position).
    """
    base = location.rstrip("/")
    merged = dl.records.where(F.col("complete")).select(
        "fetched_at", "batch_id", "position",
        F.regexp_replace("xml", f"(?s){VERNACULAR_TITLE}", "").alias("xml"))
    key = ["batch_id", "position"]
    numbered = dense_number(merged.select("fetched_at", *key), ["fetched_at", *key], name="n")
    docs = numbered.join(merged.select(*key, "xml"), key).select(((F.col("n") - 1) / int(size)).cast("int").alias("batch"),
                           (F.col("n") - 1).alias("place"), "xml")
    write_xml_documents(docs, f"{base}/documents")
    incomplete = dl.records.where("NOT complete").select("batch_id", "position")
    incomplete.write.mode("errorifexists").parquet(f"{base}/_reports/incomplete_records")
    return merged.select("batch_id", "position", "xml"), incomplete


def link_index_build(links: DataFrame, location: str, keep_empty: bool = False) -> DataFrame:
    """Write per-relation index and score files; return the lists per source.

    Returns (link_name, from_id, targets, scores), read back from the
    written files: comma-joined targets and scores in list order, scores
    null for relations without scores.
    """
    base = location.rstrip("/")
    # The newest response of a source counts even if a self hit is all it holds.
    newest = written(latest_lists(written(links, "links")), "newest-links")
    write_link_index(written(index_lines(newest, keep_empty), "index-lines"), base)
    spark = links.sparkSession
    out_schema = "link_name string, from_id bigint, targets string, scores string"
    if not has_partitions(spark, f"{base}/index", "link_name"):
        return spark.createDataFrame([], out_schema)

    def read_lines(sub: str, name: str) -> DataFrame:
        return spark.read.text(f"{base}/{sub}").select(
            "link_name", F.substring_index("value", ":", 1).cast("bigint").alias("from_id"),
            after_colon("value").alias(name))

    targets = read_lines("index", "targets")
    if not has_partitions(spark, f"{base}/scores", "link_name"):
        return targets.withColumn("scores", F.lit(None).cast("string"))
    return targets.join(read_lines("scores", "scores"), ["link_name", "from_id"], "left")


def after_colon(column: str):
    """The part of an ``id:list`` line after its first colon."""
    return F.expr(f"substring({column}, instr({column}, ':') + 1)")


def linkout_report(linkouts: DataFrame, ids: DataFrame, provider: str | None = None) -> DataFrame:
    """External resources of the requested ids, one row per distinct resource."""
    return linkouts_for_ids(linkouts, ids, provider)


def id_list_upload(id_list: DataFrame, articles: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """Per line: (list_name, line_no, id, status) with status ok, stale or invalid.

    Saves the distinct valid ids of every list as a named set under
    ``location`` and returns the per-list set sizes as well.
    """
    known = articles.select("id").distinct().withColumn("_known", F.lit(True))
    status = (id_list.join(known, "id", "left")
              .select("list_name", "line_no", "id",
                      F.when(~F.col("is_valid"), "invalid")
                      .when(F.col("_known").isNull(), "stale").otherwise("ok").alias("status")))
    sizes = save_id_set(id_list.where(F.col("is_valid")), location)
    (sizes.withColumn("reported_at", F.current_timestamp())
     .write.mode("append").parquet(f"{location.rstrip('/')}/_sizes"))
    return status, sizes


def report_tables(corpus: Corpus, stop_words: Sequence[str] = STOP_WORDS) -> dict[str, DataFrame]:
    """The four reports of a corpus: top authors, yearly counts, both term rankings."""
    ranked = term_rankings(corpus.articles, stop_words, 25)
    return {
        "authors": top_authors(author_publication_counts(author_articles(corpus)), 10),
        "years": publications_per_year(corpus.articles),
        "tfidf": ranked.where(F.col("list") == "tfidf").select(
            "rank", "term", F.col("score").alias("tfidf")),
        "rarity": ranked.where(F.col("list") == "rarity").select(
            "rank", "term", F.col("score").alias("rarity")),
    }


def full_analysis(dl: Downloads, location: str, search_term: str | None,
                  default_year: int = DEFAULT_YEAR,
                  stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """From downloads to stored corpus, reports and trends; (output, rows) per output.

    Writes the four corpus tables under ``corpus/``, the four report
    datasets (tab-separated) under ``reports/`` and the trend CSV under
    ``reports/trends``. Fails before writing anything when the corpus check
    finds repeated keys. Every report is computed from the stored corpus.
    """
    base = location.rstrip("/")
    ingested = ingest_corpus(dl, f"{base}/corpus", default_year)
    corpus = ingested.corpus
    reports = write_reports(report_tables(corpus, stop_words), f"{base}/reports")
    trends = topic_trends_report(corpus.articles, search_term, f"{base}/reports", 30, stop_words)
    out = (ingested.sizes.select(F.col("table_name").alias("output"), "rows")
           .unionByName(reports.select(F.concat(F.col("report"), F.lit("_report")).alias("output"),
                                       "rows"))
           .unionByName(trends.select(F.lit("trends").alias("output"), F.count(F.lit(1)).alias("rows"))))
    return out.select("output", F.col("rows").cast("bigint"))
