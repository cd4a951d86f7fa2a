"""Operators over the flattened link graph.

Link rows: (response_id, fetched_at, set_pos, from_db, from_id, link_name,
to_db, pos, to_id, score). The same source can be listed in several
responses; per-source views take the latest response for each
(from_id, link_name) with a combinable maximum and a semi join, and number
a list with a window over one response's list. Shuffles are keyed on the
source, never on a link name alone (one name can hold a third of all
links) nor on a target (a few hot articles are the targets of many lists).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.session import checkpoint_dir

LINK_COLUMNS = ("response_id", "set_pos", "from_id", "link_name", "pos", "to_id", "score")


def select_links(links: DataFrame, link_name: str, from_db: str | None = None,
                 to_db: str | None = None) -> DataFrame:
    """Rows of one named relation (exact, case-sensitive); unknown names give none."""
    cond = F.col("link_name") == link_name
    if from_db is not None:
        cond = cond & (F.col("from_db") == from_db)
    if to_db is not None:
        cond = cond & (F.col("to_db") == to_db)
    return links.where(cond)


def is_self_hit(from_db="from_db", to_db="to_db", pos="pos"):
    """The first target of a list within one database (by position, not id)."""
    return (F.col(from_db) == F.col(to_db)) & (F.col(pos) == 0)


def drop_self_hits(links: DataFrame) -> DataFrame:
    """Drop the first target (and score) of every list within one database."""
    return links.where(~is_self_hit())


def latest_lists(links: DataFrame) -> DataFrame:
    """Rows of the latest response (fetched_at, response_id) per (from_id, link_name).

    The latest response per pair is a combinable maximum; rows are then kept
    by a semi join on the pair and that response, so a source listed in very
    many responses is never gathered into one task.
    """
    latest = (links.groupBy("from_id", "link_name")
              .agg(F.max(F.struct("fetched_at", "response_id")).alias("_l"))
              .select("from_id", "link_name", F.col("_l.fetched_at").alias("fetched_at"),
                      F.col("_l.response_id").alias("response_id")))
    return links.join(latest, ["from_id", "link_name", "fetched_at", "response_id"], "left_semi")


def links_by_id(links: DataFrame, ids: DataFrame | None = None,
                link_name: str | None = None) -> DataFrame:
    """One hop from each requested source, latest response only, self hits dropped.

    ``pos`` is renumbered from 0 per (from_id, link_name) in list order.
    Requested ids without links give no rows.
    """
    rows = links if link_name is None else links.where(F.col("link_name") == link_name)
    if ids is not None:
        rows = rows.join(ids.select(F.col("id").alias("from_id")).distinct(), "from_id", "left_semi")
    rows = latest_lists(drop_self_hits(rows))
    w = Window.partitionBy("from_id", "link_name").orderBy("set_pos", "pos")
    return rows.select("from_id", "link_name", "to_db",
                       (F.row_number().over(w) - 1).cast("int").alias("pos"), "to_id", "score")


def linked_set(links: DataFrame, ids: DataFrame, link_name: str | None = None) -> DataFrame:
    """Distinct (link_name, to_db, to_id) reached in one hop from the id set.

    Self hits stay; the result's ``to_id`` can be renamed to ``id`` and fed
    to another hop.
    """
    rows = links if link_name is None else links.where(F.col("link_name") == link_name)
    return (rows.join(ids.select(F.col("id").alias("from_id")).distinct(), "from_id", "left_semi")
            .select("link_name", "to_db", "to_id").distinct())


def filter_links_by_search(hop: DataFrame, hits: DataFrame) -> DataFrame:
    """(from_id, to_ids): each source's targets that are hits, in pos order.

    Sources with no matching target keep an empty array. Lists are at most
    one response long, so the per-source collect is bounded.
    """
    flagged = hop.join(hits.select(F.col("id").alias("to_id"), F.lit(True).alias("_hit")).distinct(),
                       "to_id", "left")
    agg = flagged.groupBy("from_id").agg(F.array_sort(F.collect_list(
        F.when(F.col("_hit"), F.struct("pos", "to_id")))).alias("_l"))
    return agg.select("from_id", F.transform("_l", lambda s: s["to_id"]).alias("to_ids"))


def linkouts_for_ids(linkouts: DataFrame, ids: DataFrame, provider: str | None = None) -> DataFrame:
    """Distinct external resources of the requested ids, optionally of one provider."""
    rows = linkouts.join(ids.select("id").distinct(), "id", "left_semi")
    if provider is not None:
        rows = rows.where(F.col("provider") == provider)
    return rows.select("id", "provider", "link_name", "url", "icon_url").distinct()


def provider_report(linkouts: DataFrame, id_lists: DataFrame) -> DataFrame:
    """(list_name, provider, link_name, resources): distinct resources of each list's ids.

    An id in two lists counts in both.
    """
    wanted = id_lists.select("list_name", "id").distinct()
    found = linkouts_for_ids(linkouts, wanted).join(wanted, "id")
    return found.groupBy("list_name", "provider", "link_name").agg(
        F.count(F.lit(1)).alias("resources"))


def union_link_targets(links: DataFrame, link_name: str | None = None) -> DataFrame:
    """Distinct (to_db, to_id) over all lists."""
    rows = links if link_name is None else links.where(F.col("link_name") == link_name)
    return rows.select("to_db", "to_id").distinct()


def link_report(linked: DataFrame) -> DataFrame:
    """Distinct targets per link name."""
    return linked.groupBy("link_name").agg(
        F.count_distinct("to_db", "to_id").cast("bigint").alias("targets"))


def list_link_names(catalog: DataFrame, links: DataFrame, from_db: str, pattern: str) -> DataFrame:
    """Link names leaving ``from_db`` whose name matches ``pattern`` (a regex).

    The catalog's target database wins over the one seen in the links.
    """
    cat = catalog.select("link_name", F.col("db_from").alias("cat_from"), F.col("db_to").alias("cat_to"))
    seen = (links.groupBy("link_name", "from_db").agg(F.min("to_db").alias("seen_to")))
    both = cat.join(seen, "link_name", "full_outer")
    leaves = (F.col("cat_from") == from_db) | (F.col("from_db") == from_db)
    return (both.where(F.coalesce(leaves, F.lit(False)) & F.col("link_name").rlike(pattern))
            .groupBy("link_name")
            .agg(F.coalesce(F.max("cat_to"), F.min(F.when(F.col("from_db") == from_db, F.col("seen_to"))))
                 .alias("to_db")))


def index_lines(links: DataFrame, keep_empty: bool = False) -> DataFrame:
    """(link_name, from_id, line, score_line) per source of every relation.

    Targets are those of ``links_by_id`` over all sources: self hits
    dropped, then the latest response per (from_id, link_name), in list
    order. ``line`` is ``from_id:to,to,...``; ``score_line`` the same with
    scores, null when the relation carries no scores at all. With
    ``keep_empty`` a source whose lists are all empty after self-hit removal
    gives an ``id:`` line. Lists are bounded by one response, so the
    per-source collect is small.
    """
    hop = links_by_id(links)
    per_source = (hop.groupBy("link_name", "from_id")
                  .agg(F.array_sort(F.collect_list(F.struct("pos", "to_id", "score"))).alias("_l")))
    if keep_empty:
        sources = links.select("link_name", "from_id").distinct()
        per_source = (sources.join(per_source, ["link_name", "from_id"], "left")
                      .withColumn("_l", F.coalesce("_l", F.array().cast(per_source.schema["_l"].dataType))))
    scored = (links.groupBy("link_name")
              .agg(F.max(F.col("score").isNotNull()).alias("_scored")))
    # One row per relation: a relation may hold a third of all links, so they stay where they are.
    out = per_source.join(F.broadcast(scored), "link_name")
    prefix = F.concat(F.col("from_id").cast("string"), F.lit(":"))
    line = F.concat(prefix, F.array_join(F.transform("_l", lambda s: s["to_id"].cast("string")), ","))
    scores = F.concat(prefix, F.array_join(
        F.transform("_l", lambda s: F.coalesce(s["score"].cast("string"), F.lit(""))), ","))
    return out.select("link_name", "from_id", line.alias("line"),
                      F.when(F.col("_scored"), scores).alias("score_line"))


def link_closure(links: DataFrame, seeds: DataFrame, link_name: str,
                 max_hops: int | None = None, checkpoint_every: int = 2) -> DataFrame:
    """(id, hops): everything reachable from the seeds over one relation.

    Breadth-first: each round joins the frontier with the edge list and
    keeps ids not yet reached, so ``hops`` is a shortest-path length. The
    loop runs on the driver over rounds, not rows; the reached set is
    checkpointed to cut lineage. Stops when no new id appears or after
    ``max_hops`` rounds.
    """
    checkpoint_dir(seeds.sparkSession)
    edges = (drop_self_hits(links.where((F.col("link_name") == link_name) &
                                        (F.col("from_db") == F.col("to_db"))))
             .select(F.col("from_id").alias("src"), F.col("to_id").alias("dst"))
             .where(F.col("dst").isNotNull()).distinct())
    edges = edges.checkpoint(eager=True)
    reached = seeds.select("id").where(F.col("id").isNotNull()).distinct() \
        .withColumn("hops", F.lit(0)).checkpoint(eager=True)
    frontier = reached
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        nxt = (frontier.select(F.col("id").alias("src")).join(edges, "src")
               .select(F.col("dst").alias("id")).distinct()
               .join(reached.select("id"), "id", "left_anti")
               .withColumn("hops", F.lit(hop)))
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt)
        if hop % checkpoint_every == 0:
            reached = reached.checkpoint(eager=True)
        frontier = nxt
    return reached.select(F.col("id").cast("bigint"), F.col("hops").cast("int"))
