"""Alerts for stored searches over arriving downloads.

Every complete record that arrives is compared with all searches. An alert,
the pair of a search and an article, is appended to a table of alerts unless
it is there already. A micro-batch that runs again after a stop finds what it
stored before, so nothing is lost and nothing repeated, in whatever order
records arrive and however late.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusforge.functions.tokens import word_tokens
from corpusforge.functions.xmltext import SEARCH_SCHEMA
from corpusforge.operators.parse import article_columns, keyword_array, parse_records
from corpusforge.operators.search import search_document
from corpusforge.sources.records import scan_article_records, spread_bodies
from corpusforge.streaming.incremental import _append, _read, _run, batch_stream

ALERT_LOG = "search string, id bigint"


def matching_searches(records: DataFrame, searches: DataFrame) -> DataFrame:
    """Distinct (search, id) where a record's own text holds the words of a search as a phrase.

    ``records`` holds (batch_id, position, id, doc), with ``doc`` from
    ``search_document``. Records and searches meet on the search's first word.
    """
    tokens = word_tokens(F.lower("search"))
    phrases = (searches.select("search", tokens.alias("_t")).where(F.size("_t") > 0).distinct()
               .select("search", F.col("_t")[0].alias("_word"),
                       F.concat(F.lit(" "), F.array_join("_t", " "), F.lit(" ")).alias("_phrase")))
    key = ["batch_id", "position"]
    words = records.select(*key, F.explode(F.split("doc", " ")).alias("_word"))
    return (words.join(phrases, "_word").select(*key, "search", "_phrase").distinct().join(records, key)
            .where(F.contains("doc", F.col("_phrase"))).select("search", "id").distinct())


def search_alerts(spark: SparkSession, source: str, searches: DataFrame, location: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Process every record-batch file not yet seen, then return all alerts (search, id).

    ``searches`` holds one text ``search`` per row. ``location`` keeps the
    alerts and the progress: call again with it to go on after a stop.
    """
    base = location.rstrip("/")

    def handle(batch: DataFrame, micro_batch: int) -> None:
        parsed = parse_records(scan_article_records(spread_bodies(batch)), SEARCH_SCHEMA).where(F.col("id").isNotNull())
        # The year is not searched, any default will do.
        fields = parsed.select("batch_id", "position", *article_columns(0), keyword_array().alias("keywords"))
        records = (fields.select("batch_id", "position", "id", search_document(
            F.col("title"), F.col("abstract"), F.col("keywords")).alias("doc")).persist(StorageLevel.MEMORY_AND_DISK))
        try:
            known = _read(batch.sparkSession, f"{base}/alerts", ALERT_LOG)
            _append(matching_searches(records, searches).join(known, ["search", "id"], "left_anti"), f"{base}/alerts")
        finally:
            records.unpersist()

    _run(batch_stream(spark, source, files_per_trigger), handle, f"{base}/_checkpoint")
    return _read(spark, f"{base}/alerts", ALERT_LOG)
