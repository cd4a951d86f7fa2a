"""Small document tables for the corpus operators; all their texts are made up."""

from __future__ import annotations

import pytest

WORDS = ("amber basin cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north orbit "
         "prairie quarry ridge summit tundra upland valley willow yonder zenith").split()


def prose(seed: int, n: int) -> str:
    """``n`` words in an order that depends on the seed."""
    out, x = [], seed * 7919 + 17
    for _ in range(n):
        x = (x * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(x >> 8) % len(WORDS)] + WORDS[(x >> 16) % len(WORDS)][:3])
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, one-word, long and repeated texts, with further columns of clashing names."""
    passage = prose(1, 40)
    rows = [(0, None), (1, ""), (2, "word"), (3, passage), (4, passage), (5, prose(2, 30) + " " + passage),
            (6, prose(3, 30000)), (7, "!!! ???"), (8, "Ünïcode ſtraße \U0001F600 text"), (9, passage), (9, passage)]
    return spark.createDataFrame([(i, t, 1, "x", 0.5, None) for i, t in rows],
                                 "doc_id long, text string, key int, label string, start double, lang string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
