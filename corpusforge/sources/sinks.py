"""Writers: corpus tables, id sets, reports, link indexes and XML documents.

Every writer goes through Spark's file commit protocol, so a failed task
or a lost executor leaves no partial files in the target.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusforge.operators.corpus import (
    ARTICLE_COLUMNS, AUTHOR_COLUMNS, AUTHORSHIP_COLUMNS, KEYWORD_COLUMNS, Corpus, check_corpus,
)

TABLE_COLUMNS = {"articles": ARTICLE_COLUMNS, "authors": AUTHOR_COLUMNS,
                 "authorships": AUTHORSHIP_COLUMNS, "keywords": KEYWORD_COLUMNS}
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'


class CorpusCheckError(RuntimeError):
    """The corpus breaks a key rule; nothing was written."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def repeated_keys(corpus: Corpus, check: DataFrame | None = None) -> dict[str, int]:
    """Violations of the two unique-key rules (an action on small aggregates)."""
    check = check if check is not None else check_corpus(corpus)
    rows = (check.where(F.col("rule").startswith("unique "))
            .select("table_name", "violations").collect())
    return {r["table_name"]: int(r["violations"]) for r in rows}


def _exists(spark: SparkSession, location: str, name: str, fmt: str, options: dict) -> bool:
    if fmt == "parquet":
        return path_exists(spark, f"{location}/{name}")
    if fmt == "table":
        return spark.catalog.tableExists(f"{location}.{name}")
    try:  # jdbc: a table that cannot be read does not exist
        read_stored(spark, location, name, fmt, options).limit(0).collect()
        return True
    except Exception:
        return False


def write_stored(df: DataFrame, location: str, name: str, fmt: str = "parquet",
                 mode: str = "errorifexists", options: dict | None = None) -> None:
    """Write one corpus table as Parquet files, a catalog table or a JDBC table.

    ``location`` is a folder (parquet), a database name (table) or a JDBC
    URL (jdbc). Articles are partitioned by year in the file-based formats,
    each year's files sorted by id.
    JDBC writes go through ``numPartitions`` connections with batched
    inserts.
    """
    opts = dict(options or {})
    if fmt == "jdbc":
        writer = (df.write.mode(mode).format("jdbc").option("url", location).option("dbtable", name)
                  .option("batchsize", opts.pop("batchsize", "10000"))
                  .option("numPartitions", opts.pop("numPartitions", "8")))
        for k, v in opts.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if name == "articles":
        # Range-partitioned on (year, id): each task writes one contiguous
        # slice, so a year folder gets few, id-sorted files instead of one
        # file per task and year, and id filters prune row groups.
        df = df.repartitionByRange("year", "id").sortWithinPartitions("year", "id")
    writer = df.write.mode(mode)
    for k, v in opts.items():
        writer = writer.option(k, v)
    if name == "articles":
        writer = writer.partitionBy("year")
    if fmt == "table":
        writer.saveAsTable(f"{location}.{name}")
    else:
        writer.parquet(f"{location}/{name}")


def read_stored(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
                options: dict | None = None) -> DataFrame:
    """Read one stored corpus table (see ``write_stored`` for ``location``).

    For JDBC, pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in ``options`` to read in parallel ranges.
    """
    if fmt == "parquet":
        # The declared schema also reads a table written with no rows.
        return spark.read.schema(table_schema(name)).parquet(f"{location}/{name}")
    if fmt == "table":
        return spark.read.table(f"{location}.{name}")
    reader = spark.read.format("jdbc").option("url", location).option("dbtable", name)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_corpus(corpus: Corpus, location: str, mode: str = "errorifexists",
                 check: DataFrame | None = None, format: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """Store the four tables at ``location`` and return (table_name, rows).

    Fails before anything is written when a primary key repeats (``check``
    is a ``check_corpus`` result already computed for ``corpus``), and, in
    the default mode, when the location already holds a corpus table.
    ``format`` is parquet (articles partitioned by year so year filters
    prune files), table (catalog tables in database ``location``) or jdbc
    (``location`` is the URL).
    """
    spark = corpus.articles.sparkSession
    base = location.rstrip("/") if format == "parquet" else location
    if mode in ("error", "errorifexists") and any(
            _exists(spark, base, t, format, options or {}) for t in TABLE_COLUMNS):
        raise FileExistsError(f"a corpus already exists at {base}")
    bad = {t: n for t, n in repeated_keys(corpus, check).items() if n}
    if bad:
        raise CorpusCheckError(f"repeated primary keys: {bad}")
    for name, df in corpus.tables().items():
        write_stored(df.select(*TABLE_COLUMNS[name]), base, name, format, mode, options)
    return table_sizes(read_corpus(spark, base, format, options))


def table_sizes(corpus: Corpus) -> DataFrame:
    """(table_name, rows) of the four tables."""
    rows = [corpus.tables()[n].select(F.lit(n).alias("table_name"),
                                      F.count(F.lit(1)).alias("rows")) for n in TABLE_COLUMNS]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


TABLE_TYPES = {
    "articles": {"id": "bigint", "year": "int", "title": "string", "abstract": "string",
                 "journal": "string"},
    "authors": {"author_id": "bigint", "name": "string", "affiliation": "string"},
    "authorships": {"author_id": "bigint", "article_id": "bigint"},
    "keywords": {"article_id": "bigint", "keyword": "string"},
}


def table_schema(name: str) -> str:
    """DDL schema of one corpus table."""
    return ", ".join(f"{c} {t}" for c, t in TABLE_TYPES[name].items())


def read_corpus(spark: SparkSession, location: str, format: str = "parquet",
                options: dict | None = None) -> Corpus:
    """Read a stored corpus with the declared column order and types."""
    base = location.rstrip("/") if format == "parquet" else location
    t = {}
    for name, types in TABLE_TYPES.items():
        df = read_stored(spark, base, name, format, options)
        cols = {c.lower(): c for c in df.columns}
        t[name] = df.select(*[F.col(cols[c]).cast(ty).alias(c) for c, ty in types.items()])
    return Corpus(t["articles"], t["authors"], t["authorships"], t["keywords"])


ID_SET_SCHEMA = "db string, id bigint, set_name string, saved string"


def save_id_set(ids: DataFrame, location: str, db: str = "articles",
                name_col: str = "list_name") -> DataFrame:
    """Store distinct ids per set name; a set saved again supersedes the earlier one.

    Each save appends a new version folder ``set_name=<name>/saved=<stamp>``
    and ``load_id_set`` reads the newest version of every set, so saving
    one set never touches the others and nothing stored is deleted.
    Returns (set_name, size) per saved set.
    """
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    sets = (ids.select(F.col(name_col).alias("set_name"), F.lit(db).alias("db"), "id",
                       F.lit(stamp).alias("saved"))
            .where(F.col("id").isNotNull()).distinct())
    sets.write.mode("append").partitionBy("set_name", "saved").parquet(location)
    saved = sets.select("set_name").distinct()
    return (load_id_set(ids.sparkSession, location).join(saved, "set_name", "left_semi")
            .groupBy("set_name").agg(F.count(F.lit(1)).alias("size")))


def load_id_set(spark: SparkSession, location: str, set_name: str | None = None) -> DataFrame:
    """(set_name, db, id) of the newest version of the stored sets.

    A name filter prunes partitions; the newest version per set is one row
    per (set, version), so finding it is a small aggregate.
    """
    df = spark.read.schema(ID_SET_SCHEMA).parquet(location)
    if set_name is not None:
        df = df.where(F.col("set_name") == set_name)
    newest = (df.select("set_name", "saved").distinct()
              .groupBy("set_name").agg(F.max("saved").alias("saved")))
    return df.join(newest, ["set_name", "saved"], "left_semi").select("set_name", "db", "id")


def write_link_index(lines: DataFrame, location: str) -> None:
    """Write ``<location>/index/link_name=<name>/`` target lines and score lines."""
    base = location.rstrip("/")
    lines.select("link_name", F.col("line").alias("value")).write.mode("errorifexists") \
        .partitionBy("link_name").text(f"{base}/index")
    (lines.where(F.col("score_line").isNotNull())
     .select("link_name", F.col("score_line").alias("value")).write.mode("errorifexists")
     .partitionBy("link_name").text(f"{base}/scores"))


def read_written_index(spark: SparkSession, location: str) -> DataFrame:
    """Index lines written by ``write_link_index`` as (file_name, line_no, line)."""
    base = location.rstrip("/")
    parts = []
    for sub, ext in (("index", "idx"), ("scores", "sco")):
        if not has_partitions(spark, f"{base}/{sub}", "link_name"):
            continue
        df = spark.read.text(f"{base}/{sub}")
        parts.append(df.select(
            F.concat(F.col("link_name"), F.lit("-"),
                     F.abs(F.xxhash64(F.col("_metadata.file_path"))).cast("string"), F.lit("." + ext))
            .alias("file_name"),
            F.monotonically_increasing_id().alias("line_no"),
            F.col("value").alias("line")))
    if not parts:
        return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """True when ``path`` holds at least one ``column=value`` folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(st.isDirectory() and st.getPath().getName().startswith(column + "=")
               for st in fs.listStatus(hpath))


# Header line, and text kept exactly: no trimming of leading or trailing
# spaces (names may end in one); a null is written as \N so that an empty
# string ("") reads back as itself.
DELIMITED_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N"}


def write_delimited(df: DataFrame, path: str, sep: str = ",", order=(),
                    single_file: bool = True) -> None:
    """Write a small result as delimited text with a header, rows in ``order``.

    ``single_file`` writes through one task, sorted within it; use it only
    for results of bounded size (reports and trend series).
    """
    out = df.coalesce(1) if single_file else df
    if order:
        out = out.sortWithinPartitions(*order) if single_file else out.orderBy(*order)
    out.write.mode("errorifexists").options(sep=sep, **DELIMITED_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema, sep: str = ",") -> DataFrame:
    """Read a dataset written by ``write_delimited`` with its schema."""
    return spark.read.options(sep=sep, **DELIMITED_OPTIONS).schema(schema).csv(path)


def write_download_files(batches: DataFrame, path: str) -> DataFrame:
    """Join the bodies of each search and collection into one file, in order of arrival.

    Returns (search_term, db, download), where ``download`` names the file's
    folder below ``path``. Bodies follow each other as they are; one that does
    not end its last line has it ended. A file is written by one task, which
    holds one body at a time.
    """
    download = F.lower(F.hex(F.xxhash64("search_term", "db")))
    (batches.withColumn("download", download).repartition("download")
     .sortWithinPartitions("download", "fetched_at", "batch_id")
     .select("download", F.regexp_replace("body", r"\n\z", "").alias("value"))
     .write.mode("errorifexists").partitionBy("download").text(path))
    return batches.select("search_term", "db", download.alias("download")).distinct()


def write_xml_documents(records: DataFrame, path: str, root: str = "PubmedArticleSet") -> None:
    """Write one well-formed XML document per ``batch``.

    ``records`` holds (batch, place, xml). A document is the declaration,
    one root element and the records in ``place`` order; groups are bounded
    by the batch size.
    """
    docs = (records.groupBy("batch")
            .agg(F.array_sort(F.collect_list(F.struct("place", "xml"))).alias("_r"))
            .select("batch", F.concat(
                F.lit(f"{XML_DECLARATION}\n<{root}>\n"),
                F.array_join(F.transform("_r", lambda r: r["xml"]), "\n"),
                F.lit(f"\n</{root}>")).alias("value")))
    docs.write.mode("errorifexists").partitionBy("batch").text(path)


def write_reports(reports: dict[str, DataFrame], location: str) -> DataFrame:
    """Write each report as its own tab-separated dataset with a header.

    Reports are top-k lists and per-year counts, so each goes through one
    task into one file. Returns (report, rows) counted on the written files.
    """
    base = location.rstrip("/")
    counts = []
    for name, df in reports.items():
        write_delimited(df, f"{base}/{name}", sep="\t", order=df.columns[:1])
        back = read_delimited(df.sparkSession, f"{base}/{name}", df.schema, sep="\t")
        counts.append(back.select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
