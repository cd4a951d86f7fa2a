"""Uploaded ID lists: one id per line, as typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_id_list(id_lines: DataFrame) -> DataFrame:
    """(list_name, line_no, value, id, is_valid) per line, repeats kept.

    ``value`` is the line without one trailing carriage return. A value is
    valid when it is one or more ASCII digits and fits a signed 64-bit
    integer; anything else (spaces, signs, dashes, letters, empty) is not.
    """
    value = F.regexp_replace(F.col("line"), "\r\\z", "")
    digits = F.col("value").rlike("^[0-9]+\\z")
    id_ = F.when(digits, F.col("value").try_cast("bigint"))
    return (id_lines.select("list_name", "line_no", value.alias("value"))
            .select("list_name", "line_no", "value", id_.alias("id"))
            .withColumn("is_valid", F.col("id").isNotNull()))


def valid_ids(id_list: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct valid (list_name, id), optionally of one list."""
    out = id_list.where(F.col("is_valid"))
    if list_name is not None:
        out = out.where(F.col("list_name") == list_name)
    return out.select("list_name", "id").distinct()
