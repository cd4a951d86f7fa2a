"""One corpus build for language-model training, from raw documents to token files.

Each stage takes (spark, docs, data_dir) and returns a table that the next one
reads: documents without a language go, one document of each near-duplicate
group stays, documents that hold a benchmark passage go, the rest is mixed to
the target shares of good, poor and toxic text, and what remains is written as
token shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusforge.llm import decontaminate, language, mixing, queries, simhash
from corpusforge.llm.common import fold, stored, without
from corpusforge.sources.tables import load_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has letters of a language; the others are rejected.

    Without labelled documents no language is known, and any letter will do.
    """
    model = language.learn(docs.where(fold() != queries.HELD_OUT))
    if model is None:
        rejected = docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    else:
        rejected = language.identify(docs, model).where(F.col("lang_pred") == language.UNKNOWN)
    return without(docs, rejected)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that bring good, poor and toxic text to their target shares."""
    return mixing.mix(docs, queries.labelled_domains(spark, data_dir), queries.TARGETS)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the written token shards."""
    return queries.stored_tokens(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_targets),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each is written and read again."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
