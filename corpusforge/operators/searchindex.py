"""A stored word index of the corpus, and searches answered from it.

The index has one row per word, article and field, with the word's places. It
is written in order of words, so a search for some words reads only the parts
of the files that hold them, and a word that most articles use fills many
parts, not one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusforge.functions.tokens import TOKEN_PATTERN, word_tokens

INDEX_SCHEMA = "token string, id bigint, field string, occurrences bigint, places array<int>"


def field_tokens(records: DataFrame) -> DataFrame:
    """(id, field, tokens) of ``records`` (id, title, abstract, keywords array).

    A null stands between two keywords, so that no phrase spans both.
    """
    keywords = F.flatten(F.transform("keywords", lambda k: F.concat(
        word_tokens(F.lower(k)), F.array(F.lit(None).cast("string")))))
    fields = F.array(*[F.struct(F.lit(name).alias("field"), tokens.alias("tokens")) for name, tokens in (
        ("title", word_tokens(F.lower("title"))), ("abstract", word_tokens(F.lower("abstract"))), ("keyword", keywords))])
    return records.select("id", F.explode(fields).alias("f")).select("id", "f.*")


def build_search_index(records: DataFrame, location: str) -> DataFrame:
    """Write the index of ``records`` below ``location`` and return its rows as stored.

    ``records`` holds one row (id, title, abstract, keywords array) per article.
    """
    base = location.rstrip("/")
    words = (field_tokens(records).select("id", "field", F.posexplode("tokens").alias("place", "token"))
             .where("token IS NOT NULL"))
    index = words.groupBy("token", "id", "field").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sort_array(F.collect_list("place")).alias("places"))
    (index.repartitionByRange("token", "id").sortWithinPartitions("token", "id")
     .write.mode("errorifexists").parquet(f"{base}/words"))
    records.select("id").write.mode("errorifexists").parquet(f"{base}/articles")
    return read_search_index(records.sparkSession, base)


def read_search_index(spark: SparkSession, location: str) -> DataFrame:
    """The rows of a stored index."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{location.rstrip('/')}/words")


def _phrase_tokens(spark: SparkSession, phrase: str) -> list[str]:
    """The words of a search term, cut by the rules of the index."""
    return spark.range(1).select(F.regexp_extract_all(F.lower(F.lit(phrase)), F.lit(TOKEN_PATTERN), 0)).first()[0]


def _holding(index: DataFrame, tokens: list[str]) -> DataFrame:
    """Ids of articles with ``tokens`` next to each other in one field."""
    if not tokens:
        return index.select("id").limit(0)
    places: dict[str, list[int]] = {}
    for place, token in enumerate(tokens):
        places.setdefault(token, []).append(place)
    rows = index.where(F.col("token").isin(list(places)))
    if len(tokens) == 1:
        return rows.select("id").distinct()
    # Where the phrase would begin, for each place of each word in it.
    own = F.create_map(*[part for token, at in places.items()
                         for part in (F.lit(token), F.array(*[F.lit(p) for p in at]))])[F.col("token")]
    starts = rows.select("id", "field", F.explode(F.flatten(F.transform(
        "places", lambda p: F.transform(own, lambda i: p - i)))).alias("start"))
    return (starts.groupBy("id", "field", "start").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == len(tokens)).select("id").distinct())


def search_index(spark: SparkSession, location: str, all_of: Sequence[str] = (), any_of: Sequence[str] = (),
                 none_of: Sequence[str] = ()) -> DataFrame:
    """Distinct ids of the articles that a search selects, from the stored index alone.

    Terms are words or phrases, ignoring case and punctuation: every one of
    ``all_of`` must occur, one of ``any_of`` if there are any, none of
    ``none_of``. A term without words occurs nowhere.
    """
    index = read_search_index(spark, location)
    hits = spark.read.schema("id bigint").parquet(f"{location.rstrip('/')}/articles").distinct()
    for term in all_of:
        hits = hits.join(_holding(index, _phrase_tokens(spark, term)), "id", "left_semi")
    if any_of:
        found = [_holding(index, _phrase_tokens(spark, term)) for term in any_of]
        either = found[0]
        for more in found[1:]:
            either = either.union(more)
        hits = hits.join(either, "id", "left_semi")
    for term in none_of:
        hits = hits.join(_holding(index, _phrase_tokens(spark, term)), "id", "left_anti")
    return hits


def ranked_search(records: DataFrame, searches: DataFrame, k: int = 20) -> DataFrame:
    """(search, rank, id, score): the ``k`` most relevant articles of each search.

    ``records`` holds one row (id, title, abstract, keywords array) per article
    and ``searches`` a text ``search`` per row. Relevance rises with how often
    an article holds the words of the search, and more for rare words and short
    articles (BM25 with k1 1.2 and b 0.75), rounded to nine decimals; ties go to
    the smaller id. Only words of some search leave an article.
    """
    wanted = searches.select("search", F.explode(F.array_distinct(word_tokens(F.lower("search")))).alias("token")).distinct()
    tokens = F.flatten(F.array(word_tokens(F.lower("title")), word_tokens(F.lower("abstract")),
                               F.flatten(F.transform("keywords", lambda t: word_tokens(F.lower(t))))))
    held = records.select("id", tokens.alias("tokens"))
    sizes = held.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("tokens")).alias("mean"))
    n, mean = sizes.select("n").scalar(), sizes.select("mean").scalar()
    found = (held.select("id", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
             .join(wanted.select("token").distinct(), "token", "left_semi")
             .groupBy("token", "id").agg(F.count(F.lit(1)).alias("f"), F.first("size").alias("size")))
    rarity = found.groupBy("token").agg(F.count(F.lit(1)).alias("d")).select(
        "token", F.log(1 + (n - F.col("d") + 0.5) / (F.col("d") + 0.5)).alias("rarity"))
    part = F.col("rarity") * 2.2 * F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("size") / mean))
    scores = (found.join(rarity, "token").join(wanted, "token")
              .groupBy("search", "id").agg(F.round(F.sum(part), 9).alias("score")))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("search", "rank", "id", "score"))
