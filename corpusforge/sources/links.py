"""Readers for saved link responses, link index files and external links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.functions.xmltext import element_pieces

LINK_SET_SCHEMA = """
DbFrom string, IdList struct<Id: array<string>>, ERROR string,
LinkSetDb array<struct<DbTo: string, LinkName: string,
                       Link: array<struct<Id: string, Score: string>>>>
"""

ID_URL_SET_SCHEMA = """
Id string,
ObjUrl array<struct<Url: string, IconUrl: string, LinkName: string, SubjectType: string,
                    Provider: struct<Name: string, NameAbbr: string, Id: string, Url: string>>>
"""

_XML_OPTS = {"ignoreSurroundingSpaces": "false"}


def read_link_sets(link_sets: DataFrame) -> DataFrame:
    """One row per Link of every LinkSet of every response.

    Columns: response_id, fetched_at, set_pos, from_db, from_id (first
    IdList id), from_ids, link_name, to_db, pos, to_id, score (null when
    absent). Sets with an ERROR element or no LinkSetDb give no row. The
    work is row-local: a response never leaves its task.
    """
    sets = link_sets.select(
        "response_id", "fetched_at",
        F.posexplode(element_pieces(F.col("body"), "LinkSet")).alias("set_pos", "xml"))
    parsed = sets.select(
        "response_id", "fetched_at", F.col("set_pos").cast("int").alias("set_pos"),
        F.from_xml(F.col("xml"), LINK_SET_SCHEMA, _XML_OPTS).alias("s"))
    dbs = (parsed.where(F.col("s.ERROR").isNull())
           .select("response_id", "fetched_at", "set_pos",
                   F.trim("s.DbFrom").alias("from_db"),
                   F.transform("s.IdList.Id", lambda i: F.trim(i).try_cast("bigint")).alias("from_ids"),
                   F.explode("s.LinkSetDb").alias("db")))
    return (dbs.select("response_id", "fetched_at", "set_pos", "from_db",
                       F.get("from_ids", 0).alias("from_id"), "from_ids",
                       F.trim("db.LinkName").alias("link_name"), F.trim("db.DbTo").alias("to_db"),
                       F.posexplode("db.Link").alias("pos", "l"))
            .select("response_id", "fetched_at", "set_pos", "from_db", "from_id", "from_ids",
                    "link_name", "to_db", F.col("pos").cast("int").alias("pos"),
                    F.trim("l.Id").try_cast("bigint").alias("to_id"),
                    F.trim("l.Score").try_cast("bigint").alias("score")))


def read_link_index(index_lines: DataFrame) -> DataFrame:
    """(link_name, from_id, pos, to_id, score) from ``id:a,b,c`` index lines.

    ``index_lines`` has file_name, line_no and line. ``.idx`` files hold
    targets, ``.sco`` files the scores in the same order; link_name is the
    file name up to its last '-'. One trailing carriage return is removed and
    empty lines are skipped. When a source repeats within a link name the
    line with the greatest (file_name, line_no) counts. A source with no
    targets gives one row with null pos, to_id and score.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    lines = (index_lines
             .select("file_name", "line_no", text.alias("text"),
                     F.regexp_extract("file_name", r"^(.*)-[^-]*$", 1).alias("link_name"),
                     F.lower(F.regexp_extract("file_name", r"\.([^.]*)$", 1)).alias("kind"))
             .where((F.col("text") != "") & F.col("kind").isin("idx", "sco") &
                    F.col("text").contains(":"))
             .select("link_name", "kind", "file_name", "line_no",
                     F.trim(F.substring_index("text", ":", 1)).try_cast("bigint").alias("from_id"),
                     F.trim(F.expr("substring(text, instr(text, ':') + 1)")).alias("list")))
    current = (lines.groupBy("link_name", "kind", "from_id")
               .agg(F.max_by("list", F.struct("file_name", "line_no")).alias("list")))
    idx = current.where(F.col("kind") == "idx").select("link_name", "from_id", F.col("list").alias("targets"))
    sco = current.where(F.col("kind") == "sco").select("link_name", "from_id", F.col("list").alias("scores"))

    def as_array(c):
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.array().cast("array<string>")) \
            .otherwise(F.split(F.col(c), ","))

    joined = idx.join(sco, ["link_name", "from_id"], "left").select(
        "link_name", "from_id", as_array("targets").alias("t"), as_array("scores").alias("s"))
    return (joined.select("link_name", "from_id", "s", F.posexplode_outer("t").alias("pos", "to"))
            .select("link_name", "from_id", F.col("pos").cast("int").alias("pos"),
                    F.trim("to").try_cast("bigint").alias("to_id"),
                    F.when(F.col("pos").isNotNull(),
                           F.trim(F.get("s", F.col("pos"))).try_cast("bigint")).alias("score")))


def read_linkouts(linkout_sets: DataFrame, base_url: str) -> DataFrame:
    """One row per ObjUrl of every IdUrlSet, with relative URLs made absolute.

    Columns: response_id, pos (0-based ObjUrl index in the response), id,
    provider, link_name, url, icon_url. Missing values are ''; entities are
    decoded once by the parser; a url starting with ``/entrez`` gets
    ``base_url`` prepended.
    """
    sets = F.transform(element_pieces(F.col("body"), "IdUrlSet"),
                       lambda x: F.from_xml(x, ID_URL_SET_SCHEMA, _XML_OPTS))
    objs = F.flatten(F.transform(sets, lambda s: F.transform(
        F.coalesce(s["ObjUrl"], F.array().cast(
            "array<struct<Url: string, IconUrl: string, LinkName: string, SubjectType: string, "
            "Provider: struct<Name: string, NameAbbr: string, Id: string, Url: string>>>")),
        lambda o: F.struct(s["Id"].alias("id"), o.alias("o")))))
    url = F.coalesce(F.col("r.o.Url"), F.lit(""))
    base = base_url.rstrip("/")
    return (linkout_sets.select("response_id", F.posexplode(objs).alias("pos", "r"))
            .select("response_id", F.col("pos").cast("int").alias("pos"),
                    F.trim("r.id").try_cast("bigint").alias("id"),
                    F.coalesce(F.col("r.o.Provider.Name"), F.lit("")).alias("provider"),
                    F.coalesce(F.col("r.o.LinkName"), F.lit("")).alias("link_name"),
                    F.when(url.startswith("/entrez"), F.concat(F.lit(base), url)).otherwise(url).alias("url"),
                    F.coalesce(F.col("r.o.IconUrl"), F.lit("")).alias("icon_url")))
