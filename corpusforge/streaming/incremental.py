"""Record batches as they arrive: incremental corpus upserts and arrival statistics.

Downloads land as Parquet files of ``record_batches`` rows. A Structured
Streaming query reads new files as they appear and hands each micro-batch
to ``foreachBatch``, which appends what it learned to plain Parquet tables
under the job's folder. The streaming checkpoint records which files were
processed. A micro-batch that runs again after a stop appends the same rows
again; readers keep one row per key, so it changes nothing.

The current corpus merges on read: for every article id the record with the
highest PMID version wins, ties going to the latest record in corpus order.
That is an aggregation on ``id``, so it scales with the data and needs no
rewrite of earlier output.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusforge.functions.numbering import dense_number
from corpusforge.operators.corpus import Corpus, author_mentions
from corpusforge.operators.parse import article_columns, extract_authors, extract_keywords, parse_records
from corpusforge.sources.records import scan_article_records, spread_bodies

BATCH_SCHEMA = ("batch_id bigint, search_term string, db string, fetched_at timestamp, "
                "retstart int, retmax int, body string")
REC_KEY = ("version", "fetched_at", "batch_id", "position")


def batch_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the record batches at ``source``: a folder of Parquet files or one file.

    ``files_per_trigger`` bounds the files of a micro-batch; by default one
    micro-batch takes all files there are.
    """
    reader = spark.readStream.schema(BATCH_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source.rstrip("/"))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        # Every file counts, in folders below too, whatever its name.
        return reader.option("recursiveFileLookup", "true").parquet(source)
    # Streams take a folder or a pattern; this pattern fits the one file only.
    escaped = re.sub(r"([\\{}\[\]*?,])", r"\\\1", path.toString())
    folder, _, name = escaped.rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")


def _append(df: DataFrame, table: str) -> None:
    df.write.mode("append").parquet(table)


def _read(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """An appended table; it exists, with no rows, before the first append."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(table)
    return spark.read.schema(schema).parquet(table)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- Incremental corpus ----------------------------------------------------------

_KEY_COLUMNS = "version int, fetched_at timestamp, batch_id bigint, position int"
ARTICLE_LOG = f"id bigint, year int, title string, abstract string, journal string, {_KEY_COLUMNS}"
KEYWORD_LOG = f"article_id bigint, keywords array<string>, {_KEY_COLUMNS}"
MENTION_LOG = f"article_id bigint, names array<string>, {_KEY_COLUMNS}"
NAME_LOG = ("name string, fetched_at timestamp, batch_id bigint, position int, author_pos int, "
            "affiliation string")
AUTHOR_TABLE = "author_id bigint, name string, affiliation string"
QUARANTINE_LOG = "batch_id bigint, position int, fetched_at timestamp, xml string"


def _first_mentions(mentions: DataFrame) -> DataFrame:
    """NAME_LOG rows: the first mention of every name, in corpus order."""
    return (mentions.groupBy("name")
            .agg(F.min(F.struct("fetched_at", "batch_id", "position", "author_pos",
                                "affiliation")).alias("f"))
            .select("name", "f.*"))


def _ingest_micro_batch(base: str, default_year: int):
    def per_record(rows: DataFrame, value: str, name: str) -> DataFrame:
        # One row per record, so that a repeated append is recognized by its key.
        return rows.groupBy("article_id", *REC_KEY).agg(F.collect_list(value).alias(name)) \
            .select("article_id", name, *REC_KEY)

    def handle(batch: DataFrame, micro_batch: int) -> None:
        records = scan_article_records(spread_bodies(batch))
        # The micro-batch is parsed once for its tables, then released.
        parsed = (parse_records(records).where(F.col("id").isNotNull()).drop("xml")
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            _append(records.where(~F.col("complete"))
                    .select("batch_id", "position", "fetched_at", "xml"), f"{base}/quarantine")
            _append(parsed.select(*article_columns(default_year), *REC_KEY), f"{base}/article_log")
            _append(per_record(extract_keywords(parsed, keep=("version", "fetched_at")),
                               "keyword", "keywords"), f"{base}/keyword_log")
            mentions = author_mentions(extract_authors(parsed, keep=("version", "fetched_at")))
            _append(per_record(mentions, "name", "names"), f"{base}/mention_log")
            _append(_first_mentions(mentions), f"{base}/name_log")
        finally:
            parsed.unpersist()

    return handle


def _number_new_authors(spark: SparkSession, base: str) -> None:
    """Give names without an id the next ids, in order of first mention.

    Runs once after all waiting files are processed. Ids already given never
    change; a run stopped before this step leaves its names to the next one.
    """
    known = _read(spark, f"{base}/authors", AUTHOR_TABLE)
    start = known.agg(F.max("author_id")).first()[0] or 0
    fresh = _first_mentions(_read(spark, f"{base}/name_log", NAME_LOG)
                            .join(known.select("name"), "name", "left_anti"))
    numbered = dense_number(fresh, ["fetched_at", "batch_id", "position", "author_pos"], "n")
    _append(numbered.select((F.col("n") + int(start)).alias("author_id"), "name", "affiliation"),
            f"{base}/authors")


@dataclass(frozen=True)
class LiveCorpus:
    """Current corpus tables, merged on read from the appended tables."""

    corpus: Corpus
    quarantine: DataFrame

    @property
    def articles(self) -> DataFrame:
        return self.corpus.articles


def read_live_corpus(spark: SparkSession, location: str) -> LiveCorpus:
    """The current tables: the winning record per article id and its rows."""
    base = location.rstrip("/")
    rank = Window.partitionBy("id").orderBy(*[F.desc(c) for c in REC_KEY])
    winners = (_read(spark, f"{base}/article_log", ARTICLE_LOG)
               .withColumn("_rn", F.row_number().over(rank)).where(F.col("_rn") == 1).drop("_rn"))
    key = ["article_id", *REC_KEY]
    winning = winners.select(F.col("id").alias("article_id"), *REC_KEY)

    def rows(table: str, schema: str, values: str, name: str) -> DataFrame:
        return (_read(spark, f"{base}/{table}", schema).dropDuplicates(key)
                .join(winning, key, "left_semi").select("article_id", F.explode(values).alias(name)))

    authors = _read(spark, f"{base}/authors", AUTHOR_TABLE)
    authorships = (rows("mention_log", MENTION_LOG, "names", "name")
                   .join(authors.select("name", "author_id"), "name").select("author_id", "article_id"))
    return LiveCorpus(
        Corpus(winners.select("id", "year", "title", "abstract", "journal"), authors, authorships,
               rows("keyword_log", KEYWORD_LOG, "keywords", "keyword").select("article_id", "keyword")),
        _read(spark, f"{base}/quarantine", QUARANTINE_LOG).dropDuplicates(["batch_id", "position"]))


def ingest_incremental(spark: SparkSession, source: str, location: str, default_year: int,
                       files_per_trigger: int | None = None) -> LiveCorpus:
    """Process every record-batch file not yet seen, then return the current corpus.

    ``source`` is a folder of record-batch Parquet files (or one such file);
    ``location`` holds the tables and the streaming checkpoint. Call again
    with the same location to pick up new files after a stop.
    """
    base = location.rstrip("/")
    _run(batch_stream(spark, source, files_per_trigger),
         _ingest_micro_batch(base, default_year), f"{base}/_checkpoint")
    _number_new_authors(spark, base)
    return read_live_corpus(spark, base)


# --- Arrivals per day ------------------------------------------------------------

DAY_LOG = ("batch_id bigint, day date, records bigint, corrupt bigint")
FIRST_LOG = "id bigint, fetched_at timestamp, batch_id bigint, position int"


def _arrivals_micro_batch(location: str):
    base = location.rstrip("/")

    def handle(batch: DataFrame, micro_batch: int) -> None:
        records = (scan_article_records(batch, keep=("batch_id", "fetched_at"))
                   .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            per_batch = (batch.select("batch_id", F.to_date("fetched_at").alias("day"))
                         .join(records.groupBy("batch_id").agg(
                             F.count_if("complete").alias("records"),
                             F.count_if(~F.col("complete")).alias("corrupt")), "batch_id", "left")
                         .select("batch_id", "day",
                                 F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                                 F.coalesce("corrupt", F.lit(0)).cast("bigint").alias("corrupt")))
            _append(per_batch, f"{base}/batches")
            firsts = (parse_ids(records)
                      .groupBy("id").agg(F.min(F.struct("fetched_at", "batch_id", "position")).alias("f"))
                      .select("id", "f.*"))
            _append(firsts, f"{base}/first_seen")
        finally:
            records.unpersist()

    return handle


def parse_ids(records: DataFrame) -> DataFrame:
    """(id, fetched_at, batch_id, position) of complete records, id from the raw text."""
    from corpusforge.operators.parse import PMID_PATTERN
    first_pmid = F.regexp_extract(F.col("xml"), PMID_PATTERN, 0)
    return (records.where(F.col("complete"))
            .select(F.regexp_extract(first_pmid, PMID_PATTERN, 1).try_cast("bigint").alias("id"),
                    "fetched_at", "batch_id", "position")
            .where(F.col("id").isNotNull()))


def read_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """(day, batches, records, corrupt, new_ids) over everything processed so far.

    A late record counts on its own day; an id is new on the day of its
    earliest record in corpus order, wherever that record arrived.
    """
    base = location.rstrip("/")
    days = (_read(spark, f"{base}/batches", DAY_LOG)
            .dropDuplicates(["batch_id"])
            .groupBy("day").agg(F.count(F.lit(1)).alias("batches"),
                                F.sum("records").cast("bigint").alias("records"),
                                F.sum("corrupt").cast("bigint").alias("corrupt")))
    firsts = (_read(spark, f"{base}/first_seen", FIRST_LOG)
              .groupBy("id").agg(F.min("fetched_at").alias("first"))
              .groupBy(F.to_date("first").alias("day")).agg(F.count(F.lit(1)).alias("new_ids")))
    return (days.join(firsts, "day", "left")
            .select("day", "batches", "records", "corrupt",
                    F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids")))


def arrivals_by_day(spark: SparkSession, source: str, location: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Process every record-batch file not yet seen, then return arrivals per day."""
    base = location.rstrip("/")
    _run(batch_stream(spark, source, files_per_trigger),
         _arrivals_micro_batch(base), f"{base}/_checkpoint")
    return read_arrivals(spark, base)
