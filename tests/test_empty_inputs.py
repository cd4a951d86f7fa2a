"""Every query on input tables that hold no rows: it runs and returns its columns."""

from __future__ import annotations

import inspect

import pyarrow.parquet as pq
import pytest

from corpusforge.plans import queries

TABLES = ("record_batches", "link_sets", "index_lines", "linkout_sets", "id_lines",
          "link_catalog", "term_lexicon")
NAMES = sorted(n for n, f in vars(queries).items()
               if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == queries.__name__)


@pytest.fixture(scope="module")
def empty_dir(sf_small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        table = pq.read_table(f"{sf_small}/{t}.parquet")
        pq.write_table(table.slice(0, 0), str(folder / f"{t}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_on_empty_tables(spark, empty_dir, name):
    df = getattr(queries, name)(spark, empty_dir)
    rows = df.collect()
    counts = {"check_corpus": 20, "write_corpus": 4, "write_reports": 4, "full_analysis": 9}
    if name in counts:
        assert len(rows) == counts[name]
        assert all(r[-1] == 0 for r in rows)
    else:
        assert rows == [], name
