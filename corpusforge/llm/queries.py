"""The corpus operators applied to a folder of tables: ``(spark, data_dir) -> DataFrame``.

``documents`` holds doc_id, text, lang, source and n_chars; ``labels`` holds
doc_id, quality and toxic; ``benchmark`` holds item_id and text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusforge.llm import (decontaminate, language, licensescan, mixing, secretscan, shards,
                             simhash, substrings, tokenfiles, toxicity, winnow)
from corpusforge.llm.common import fold
from corpusforge.session import new_output_dir
from corpusforge.sources.tables import load_table

#: Rows of this fold are held out of every training set.
HELD_OUT = 1


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(load_table(spark, data_dir, "documents"), words=4, radius=4)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out of training."""
    docs = load_table(spark, data_dir, "documents")
    model = language.learn(docs.where(fold() != HELD_OUT))
    return language.identify(docs, model).select(
        "doc_id", (fold() == HELD_OUT).alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the place of the best match."""
    return decontaminate.benchmark_passages(load_table(spark, data_dir, "documents"),
                                            load_table(spark, data_dir, "benchmark"))


#: Share of the tokens that each kind of text gets in a training mix.
TARGETS = {"good": 0.9, "poor": 0.06, "toxic": 0.04}


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text, domain) of the labelled documents: toxic, else poor or good by quality."""
    labels = load_table(spark, data_dir, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor")
        .when(F.col("quality") == 1, "good").alias("domain"))
    return load_table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix with the target shares of good, poor and toxic text."""
    return mixing.fit_rates(load_table(spark, data_dir, "documents"),
                            mixing.learn(labelled_domains(spark, data_dir)), TARGETS)


#: File of the tokenizer, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into indexed shards, and describe each as read back from them."""
    return stored_tokens(load_table(spark, data_dir, "documents"))


def stored_tokens(docs: DataFrame) -> DataFrame:
    """Write the token shards of ``docs`` to a new shared folder and read them back."""
    path = new_output_dir(docs.sparkSession, "tokens")
    tokenfiles.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return tokenfiles.read_documents(docs.sparkSession, path)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowed fingerprints of documents, compared with an edited copy and the next document."""
    return winnow.compare_edits(load_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return secretscan.find_secrets(load_table(spark, data_dir, "documents"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document, with the share of the notice that is there."""
    return licensescan.find_licenses(load_table(spark, data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat 13-word passages of earlier ones, and what is left."""
    found = substrings.drop_repeats(load_table(spark, data_dir, "documents"), size=13)
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from labels outside the held-out fold."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, data_dir, "labels").select("doc_id", "toxic").where(fold() != HELD_OUT)
    return toxicity.score_documents(docs, docs.join(labels, "doc_id")).select(
        "doc_id", (fold() == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


#: Shards that all documents are divided into.
SHARDS = 40


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, equal texts together and bytes near equal.

    ``law`` names the balance that holds; ``grown_shard`` is null, as one more
    shard would move documents between all of them.
    """
    placed = shards.assign_shards(load_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
