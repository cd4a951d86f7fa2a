"""Article records inside downloaded XML batches.

A download response is one whole XML document: prolog, doctype, the
``PubmedArticleSet`` root and up to ``retmax`` records. Responses are cut
into records in the JVM with one regex split per body, so a body never
leaves its task and the scan parallelises over bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ARTICLE_START = r"<PubmedArticle[\s>/]"
ARTICLE_END = "</PubmedArticle>"
BOOK_START = r"<PubmedBookArticle[\s>/]"
SET_END = "</PubmedArticleSet>"

# Columns of a batch that travel with each record.
BATCH_COLUMNS = ("batch_id", "fetched_at", "db", "search_term", "retstart", "retmax")


def _article_pieces(body):
    """Body cut before every article start tag; the prolog piece is dropped."""
    return F.filter(F.split(body, f"(?={ARTICLE_START})"),
                    lambda p: p.rlike(f"^{ARTICLE_START}"))


def scan_article_records(batches: DataFrame, keep: tuple[str, ...] = BATCH_COLUMNS) -> DataFrame:
    """One row per ``PubmedArticle`` start tag of each body, in body order.

    Columns: the batch columns in ``keep``, ``position`` (0-based among the
    body's article records), ``complete`` and ``xml``. A complete record's
    xml runs from its start tag through its end tag, unchanged. A record whose
    end tag is missing (a cut-off download) is incomplete and its xml runs to
    the end of the body. Book records and the document wrapper give no row.
    """
    pieces = _article_pieces(F.col("body"))
    end_tag = F.lit(ARTICLE_END)

    def to_record(piece, i):
        # Each piece starts at an article start tag and runs to the next one;
        # a piece without an end tag is a record cut off before its end.
        has_end = F.instr(piece, ARTICLE_END) > 0
        return F.struct(
            i.cast("int").alias("position"),
            has_end.alias("complete"),
            F.when(has_end, F.concat(F.substring_index(piece, ARTICLE_END, 1), end_tag))
             .otherwise(F.array_join(F.slice(F.col("_pieces"), i + 1, F.size(F.col("_pieces"))), ""))
             .alias("xml"),
        )

    present = [c for c in keep if c in batches.columns]
    return (
        batches.select(*present, pieces.alias("_pieces"))
        .select(*present, F.explode(F.transform("_pieces", to_record)).alias("r"))
        .select(*present, "r.position", "r.complete", "r.xml")
    )


def spread_bodies(batches: DataFrame, tasks: int | None = None) -> DataFrame:
    """``batches`` dealt over enough tasks to parse them on every core.

    A body holds hundreds of records, and parsing them is most of the work. A
    table with a split for every core stays where it is; one stored in fewer
    pieces would leave cores idle, so its bodies are dealt out first. ``tasks``
    sets their number in any case.
    """
    cores = batches.sparkSession.sparkContext.defaultParallelism
    if tasks is None and batches.rdd.getNumPartitions() >= cores:
        return batches
    return batches.repartition(int(tasks or 4 * cores), "batch_id")


def read_download_files(spark: SparkSession, path: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``PubmedArticle`` start tag in files of XML documents joined end to end.

    Columns: ``keys`` (partition columns of the folder), ``file``, ``position``
    (0-based among the file's article records), ``complete`` and ``xml``, the
    element's exact text. A record without its end tag is incomplete; its xml
    ends before the next XML declaration or at the end of the file.

    Files are cut at start tags, so a large one is read by many tasks. Each
    numbers its own records, and what comes before them in the file is added
    from a table with one row per split: the text is not shuffled.
    """
    start = "<PubmedArticle"
    rows = spark.read.option("lineSep", start).text(path).select(
        *keys, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_split"), "value")
    # What follows a start tag's name; other rows hold a prolog or begin with "Set>".
    records = (rows.where(F.col("value").rlike(r"^(?:\s[^<>]*+)?/?>"))
               .withColumn("_n", F.monotonically_increasing_id()))
    splits = records.groupBy("file", "_split").agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_count"))
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "_split", (F.coalesce(F.sum("_count").over(earlier), F.lit(0))
                                              - F.col("_first")).alias("_shift"))
    complete = F.instr("value", ARTICLE_END) > 0
    text = F.when(complete, F.concat(F.substring_index("value", ARTICLE_END, 1), F.lit(ARTICLE_END))) \
        .otherwise(F.substring_index("value", "<?xml", 1))
    return records.join(F.broadcast(splits), ["file", "_split"]).select(
        *keys, "file", (F.col("_n") + F.col("_shift")).alias("position"), complete.alias("complete"),
        F.concat(F.lit(start), text).alias("xml"))


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw download files (concatenated XML documents) as batches.

    Each file becomes one batch row so ``scan_article_records`` applies; the
    batch id is a hash of the file path and ``fetched_at`` its modification
    time. Use this for saved downloads that are not yet in a table.
    """
    return (
        spark.read.option("wholetext", "true").text(path)
        .select(
            F.xxhash64(F.col("_metadata.file_path")).alias("batch_id"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.lit(None).cast("string").alias("db"),
            F.lit(None).cast("string").alias("search_term"),
            F.col("value").alias("body"),
        )
    )


def batch_audit(batches: DataFrame) -> DataFrame:
    """Per batch: complete records, book records, cut-off flag and shortfall.

    ``truncated`` is true when the body lacks the closing set tag or holds an
    article record without its end tag; ``short`` when fewer complete records
    arrived than ``retmax`` asked for. Computed row by row: no shuffle.
    """
    pieces = _article_pieces(F.col("body"))
    records = F.size(F.filter(pieces, lambda p: F.instr(p, ARTICLE_END) > 0))
    cut_record = F.exists(pieces, lambda p: F.instr(p, ARTICLE_END) == 0)
    closed = F.col("body").rlike(SET_END)
    books = F.size(F.regexp_extract_all(F.col("body"), F.lit(BOOK_START), 0))
    return batches.select(
        "batch_id", "search_term", "retstart", "retmax",
        records.cast("long").alias("records"),
        books.cast("long").alias("other_records"),
        (~closed | cut_record).alias("truncated"),
        (records < F.col("retmax")).alias("short"),
    )
