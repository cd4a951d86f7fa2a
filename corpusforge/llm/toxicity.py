"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over marker terms: words and word beginnings that
occur in toxic examples more often than chance allows. A text's nearest
examples by exact cosine come from an inverted index whose postings are cut
into blocks; a block is scored only if the largest weights in it could still
enter the nearest ones. Their votes, weighted by similarity, are calibrated on
the examples themselves, each left out in turn.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.common import PLAIN, bounded_sample, map_rows, texts, utf8

#: Beginnings of a word that count as terms, in bytes, beside the whole word.
STEMS = (4, 5, 6, 7, 8)
_BLOCK = 64


def _words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def choose_terms(found: list[tuple[bytes, bool]], most: int = 1000) -> dict[bytes, float]:
    """Marker terms and their inverse document frequencies.

    A term is kept if its share of toxic documents is above the usual one by
    more than chance explains among all terms tried (a Chernoff bound).
    """
    toxic, clean = Counter(), Counter()
    for text, label in found:
        words = set(_words(text))
        (toxic if label else clean).update(words | {w[:k] for w in words for k in STEMS if len(w) > k})
    usual = sum(label for _, label in found) / max(1, len(found))
    if not 0 < usual < 1:
        return {}
    tried = [t for t, n in toxic.items() if n >= 3]
    strength = {}
    for term in tried:
        n = toxic[term] + clean[term]
        share = toxic[term] / n
        if share > usual:
            surprise = share * math.log(share / usual)
            if share < 1:
                surprise += (1 - share) * math.log((1 - share) / (1 - usual))
            strength[term] = n * surprise
    limit = math.log(len(tried) or 1) + 3
    kept = sorted((t for t, s in strength.items() if s > limit), key=lambda t: (-strength[t], t))[:most]
    return {t: math.log(1 + len(found) / (toxic[t] + clean[t])) for t in kept}


class Examples:
    """Labelled examples in a block-max inverted index over marker terms."""

    def __init__(self, rows: list[tuple[int, bytes, bool]], nearest: int = 15) -> None:
        self.idf = choose_terms([r[1:] for r in rows])
        self.heads = {t[:min(STEMS)] for t in self.idf}
        self.number = {t: i for i, t in enumerate(self.idf)}
        self.nearest = nearest
        vectors = [self.vector(text) for _, text, _ in rows]
        kept = [i for i, v in enumerate(vectors) if v]
        self.ids = [rows[i][0] for i in kept]
        self.toxic = np.array([rows[i][2] for i in kept], float)
        blocks = -(-len(kept) // _BLOCK)
        postings = defaultdict(list)
        for place, i in enumerate(kept):
            for term, weight in vectors[i].items():
                postings[term].append((place, weight))
        self.largest = np.zeros((len(self.idf), blocks))
        self.postings: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for term, own in postings.items():
            cut = defaultdict(list)
            for place, weight in own:
                cut[place // _BLOCK].append((place % _BLOCK, weight))
            for block, part in cut.items():
                places, weights = map(np.array, zip(*part))
                self.postings[term, block] = places, weights
                self.largest[term, block] = weights.max()
        bare = [rows[i][2] for i, v in enumerate(vectors) if not v]
        # One more clean and half a toxic text keep the share off the ends.
        self.without = (sum(bare) + 0.5) / (len(bare) + 1.5)
        votes = np.array([self._vote(self.near(vectors[i], place)) for place, i in enumerate(kept)])
        self.curve = self._calibrate(votes, self.toxic)

    def vector(self, text: bytes) -> dict[int, float]:
        """Unit-length TF-IDF vector of a whole text, by term number."""
        counts = Counter()
        head = min(STEMS)
        for word in _words(text):
            if word[:head] in self.heads:
                counts.update(t for t in {word, *(word[:k] for k in STEMS)} if t in self.idf)
        weights = {self.number[t]: (1 + math.log(n)) * self.idf[t] for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def near(self, vector: dict[int, float], leave_out: int = -1) -> list[tuple[float, int]]:
        """(cosine, example) of the nearest examples, exact, nearest first."""
        if not vector or not self.largest.size:
            return []
        terms, weights = np.array(list(vector)), np.array(list(vector.values()))
        bounds = weights @ self.largest[terms]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == self.nearest and bounds[block] <= -best[-1][0]:
                break
            scores = np.zeros(_BLOCK)
            for term, weight in vector.items():
                if (own := self.postings.get((term, block))) is not None:
                    scores[own[0]] += weight * own[1]
            best += [(-scores[i], block * _BLOCK + i) for i in np.flatnonzero(scores).tolist()
                     if block * _BLOCK + i != leave_out]
            best = sorted(best)[:self.nearest]
        return [(-s, i) for s, i in best]

    def _vote(self, near: list[tuple[float, int]]) -> float:
        total = sum(s for s, _ in near)
        return sum(s * self.toxic[i] for s, i in near) / total if total else 0.0

    @staticmethod
    def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
        """Slope and offset of a logistic curve from votes to chances (Newton steps)."""
        x = np.column_stack([votes, np.ones(len(votes))])
        fit = np.zeros(2)
        for _ in range(25 if len(votes) else 0):
            p = 1 / (1 + np.exp(-x @ fit))
            slope = x.T @ (labels - p) - 0.01 * fit
            fit = fit + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        return tuple(fit)

    def score(self, text: bytes) -> tuple[float, list[tuple[float, int]]]:
        """(chance that the text is toxic, its nearest examples)."""
        near = self.near(self.vector(text))
        if not near:
            return self.without, near
        a, b = self.curve
        return 1 / (1 + math.exp(-(a * self._vote(near) + b))), near


def score_documents(docs: DataFrame, labelled: DataFrame, most: int = 6000) -> DataFrame:
    """(doc_id, score, evidence) of every document, whole text read.

    ``labelled`` (doc_id, text, toxic 0/1) gives the examples, ``most`` at
    most; rows without a label or text teach nothing. ``evidence`` lists the
    three nearest examples. Texts without a marker term, empty ones too, get
    the share of toxic examples among such texts. Repeated rows are scored each
    time.
    """
    rows = labelled.where("toxic IS NOT NULL AND text IS NOT NULL").withColumn("_all", F.lit(0))
    held = sorted((r[0], r[1].encode(), r[2] == 1) for r in bounded_sample(rows, "_all", most)
                  .select("doc_id", "text", "toxic").collect())
    examples = Examples(held)

    def score(batch: pa.RecordBatch) -> dict:
        found = [examples.score(t) for t in utf8(batch.column(1))]
        return {"doc_id": batch.column(0), "score": [s for s, _ in found], "evidence": [
            [{"doc_id": examples.ids[i], "similarity": s, "toxic": int(examples.toxic[i])}
             for s, i in near[:3]] for _, near in found]}

    return map_rows(texts(docs), "doc_id long, score double, evidence "
                    "array<struct<doc_id: long, similarity: double, toxic: int>>", score)
