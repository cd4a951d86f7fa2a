"""Dense, order-preserving numbering without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one
task. Instead rows are range-partitioned on the ordering keys, sorted and
numbered locally, and each partition's offset comes from a running sum over
the per-partition counts, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.session import checkpoint_dir

_LOCAL_BITS = 33


def dense_number(df: DataFrame, order: list[Column | str], name: str = "n",
                 partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... n following ``order`` (which must be total).

    The numbers do not depend on how ``df`` is partitioned.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = (
        df.repartitionByRange(partitions, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
    )
    # Reliable checkpoint: both the counts and the final rows must see the
    # same numbering even if a task is recomputed after an executor loss.
    checkpoint_dir(spark)
    numbered = numbered.checkpoint(eager=True)
    offsets = (
        numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_offset", F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(
                Window.unboundedPreceding, -1)), F.lit(0)))
        .select("_part", "_offset")
    )
    # One offset row per partition: the broadcast is bounded by ``partitions``.
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_mid", "_part", "_local", "_offset")
    )
