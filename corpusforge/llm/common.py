"""Helpers that the corpus operators share.

Operators read only the columns they name, so further columns of the input
(whatever they are called) never reach them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from corpusforge.session import new_output_dir

# Functions of this package travel with each task, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Lower-cases ASCII letters and turns ASCII punctuation and control characters into spaces.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id long, text string) of every row with a key; a null text is empty.

    Rows without a key cannot be named in a result and are left out.
    """
    return docs.select(F.col(key).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
                       ).where(F.col("doc_id").isNotNull())


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not in ``gone``, columns unchanged whatever their names."""
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    Cuts the lineage: a lost executor costs the tasks it ran, not the steps
    before this one. Shuffle files of those steps go as soon as it is written.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


Columns = dict[str, object]


def map_rows(df: DataFrame, schema: str,
             rows: Callable[..., Columns | Iterator[Columns]], whole: bool = False) -> DataFrame:
    """Apply ``rows`` to each Arrow batch; it gives the columns of one or more batches, by name.

    With ``whole``, ``rows`` gets the iterator over all batches of a partition.
    """
    arrow = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in [rows(batches)] if whole else map(rows, batches):
            for columns in [made] if isinstance(made, dict) else made:
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type)
                     for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def fold(key: str = "doc_id", folds: int = 3) -> Column:
    """Stable fold number of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by a hash of doc_id.

    The result is small whatever the table's size, so a model can be fitted
    to it on the driver. Rows are picked by key before any text moves, and a
    common label is thinned by its count before its rows are ranked, so no
    task ranks more than about twice the rows it keeps.
    """
    keys = rows.where(F.col(label).isNotNull()).select("doc_id", label, F.xxhash64("doc_id").alias("_h"))
    # As many counts as the model has labels.
    counts = keys.groupBy(label).count().collect()
    thin = F.lit(False)
    for value, n in counts:
        reach = int(2 ** 63 * min(1.0, (2 * per_label + 100) / n))
        thin |= (F.col(label) == F.lit(value)) & F.col("_h").between(-reach, reach - 1)
    order = Window.partitionBy(label).orderBy("_h", "doc_id")
    kept = (keys.where(thin).withColumn("_n", F.row_number().over(order))
            .where(F.col("_n") <= per_label).select("doc_id").distinct())
    # per_label rows for each label: small by construction.
    return rows.join(F.broadcast(kept), "doc_id", "left_semi")
