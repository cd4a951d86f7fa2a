"""Fixed-size batches of ordered id sets, and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.functions.numbering import dense_number


def assign_batches(ids: DataFrame, size: int = 500, order: str = "id") -> DataFrame:
    """(id, n, batch, first_id, last_id): ``n`` the 1-based rank by ``order``.

    batch = (n - 1) div size from 0; first/last id are those of the batch.
    Numbering is partition-parallel; the first/last window is partitioned by
    batch, so each group holds at most ``size`` rows.
    """
    numbered = dense_number(ids.select("id").distinct(), [order], name="n")
    w = Window.partitionBy("batch")
    return (numbered
            .withColumn("batch", ((F.col("n") - 1) / int(size)).cast("int"))
            .withColumn("first_id", F.min("id").over(w))
            .withColumn("last_id", F.max("id").over(w))
            .select("id", F.col("n").cast("bigint"), "batch", "first_id", "last_id"))


def audit_batches(assigned: DataFrame, delivered: DataFrame) -> DataFrame:
    """(batch, expected, received, complete) per batch, compared exactly."""
    got = delivered.select("id").distinct().withColumn("_got", F.lit(True))
    return (assigned.join(got, "id", "left")
            .groupBy("batch")
            .agg(F.count(F.lit(1)).alias("expected"), F.count_if(F.col("_got")).alias("received"))
            .select("batch", "expected", F.col("received").cast("bigint"),
                    (F.col("received") == F.col("expected")).alias("complete")))
