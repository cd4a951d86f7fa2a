"""Queries against DuckDB statements of the same result over the raw tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from corpusforge.plans import queries
from corpusforge.plans.oracles import ORACLE_SQL

TABLES = ("record_batches", "id_lines", "link_sets", "index_lines", "linkout_sets",
          "link_catalog", "term_lexicon")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def normalize(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) + 0.0 if isinstance(v, float) and math.isfinite(v) else v
                         for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, sf_mid, name):
    got = [tuple(r) for r in getattr(queries, name)(spark, sf_mid).collect()]
    want = duck_rows(sf_mid, ORACLE_SQL[name])
    assert len(got) == len(want)
    assert normalize(got) == normalize(want)
