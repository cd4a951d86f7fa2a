"""Language identification with a string kernel.

Two texts are as alike as the number of distinct character n-grams (all
lengths up to three) that both hold, over the geometric mean of their own
numbers. A bounded sample of labelled texts gives landmarks; the Nyström
method turns kernel values against them into coordinates, and one ridge
regression per language separates it from the rest. Scoring a batch of texts
is two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.common import bounded_sample, map_rows

UNKNOWN = "und"
_BITS = 6
_CODES = (1 << 3 * _BITS) + (1 << 2 * _BITS) + (1 << _BITS)


@dataclass
class LanguageModel:
    """Letters with a class of their own, n-grams of the landmarks, and their weights."""

    languages: list[str]
    letters: str
    grams: np.ndarray
    landmarks: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray


def _letter_table(letters: str) -> np.ndarray:
    """Class of each character of the basic plane: 0 no letter, 1 a rarer letter."""
    table = np.fromiter((chr(c).isalpha() for c in range(0x10000)), np.uint32, 0x10000)
    for i, letter in enumerate(letters):
        table[ord(letter)] = i + 2
    return table


def presence(text: str, table: np.ndarray, seen: np.ndarray) -> bool:
    """Mark in ``seen`` the n-grams of the whole text; False if it has no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    c = table[np.minimum(points, 0xFFFF)]
    # Letters beyond the basic plane count as rarer letters; emoji there are none.
    beyond = points > 0xFFFF
    if beyond.any():
        c[beyond] = [chr(p).isalpha() for p in points[beyond].tolist()]
    seen[:] = False
    if not c.any():
        return False
    c = np.concatenate([[0], c[(c > 0) | (np.roll(c, 1) > 0)], [0]]).astype(np.uint32)
    two = c[:-1] << _BITS | c[1:]
    seen[two[:-1] << _BITS | c[2:]] = True
    seen[two + (1 << 3 * _BITS)] = True
    seen[c + (1 << 3 * _BITS) + (1 << 2 * _BITS)] = True
    return True


def train(rows: list[tuple[str, str]], landmarks: int = 160, ridge: float = 0.1) -> LanguageModel | None:
    """Fit (text, language) rows; None without a usable row."""
    rows = [(t, lang) for t, lang in rows if t and any(map(str.isalpha, t))]
    if not rows:
        return None
    languages = sorted({lang for _, lang in rows})
    counts: dict[str, int] = {}
    for text, _ in rows:
        for letter in set(text.lower()):
            if letter.isalpha() and letter <= "￿":
                counts[letter] = counts.get(letter, 0) + 1
    letters = "".join(sorted(counts, key=lambda x: (-counts[x], x))[:(1 << _BITS) - 2])
    table, seen = _letter_table(letters), np.zeros(_CODES, bool)
    held = []
    for text, _ in rows:
        presence(text, table, seen)
        held.append(np.flatnonzero(seen).astype(np.int32))
    sizes = np.array([len(own) for own in held])
    # Landmarks take turns over the languages, in the order of the rows.
    turn: dict[str, int] = {}
    order = []
    for i, (_, lang) in enumerate(rows):
        turn[lang] = turn.get(lang, 0) + 1
        order.append((turn[lang], lang, i))
    chosen = [i for _, _, i in sorted(order)[:landmarks]]
    grams = np.unique(np.concatenate([held[i] for i in chosen]))
    marks = np.array([np.isin(grams, own, assume_unique=True) for own in held], np.float32)
    points = marks[chosen].T
    kernel = marks @ points / np.sqrt(np.outer(sizes, sizes[chosen]))
    values, vectors = np.linalg.eigh(kernel[chosen].astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    x = np.hstack([kernel @ root, np.ones((len(rows), 1))])
    y = np.where(np.array([[lang == own for lang in languages] for _, own in rows]), 1.0, -1.0)
    # Languages count alike however many rows each has.
    w = 1 / np.array([turn[lang] for _, lang in rows])[:, None]
    fit = np.linalg.solve(x.T @ (w * x) + ridge / len(rows) * np.eye(x.shape[1]), x.T @ (w * y))
    weights = np.vstack([root @ fit[:-1], fit[-1:]])
    return LanguageModel(languages, letters, grams, points, sizes[chosen].astype(np.float32),
                         weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel | None, block: int = 256) -> DataFrame:
    """(doc_id, lang_pred, score) of every document with a doc_id, whole text read.

    ``lang_pred`` is "und" with score 0 where the text is null or has no
    letter, and everywhere if nothing could be learned. A repeated row is
    returned each time.
    """
    rows_in = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                          F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    if model is None:
        return rows_in.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    tables: list[np.ndarray] = []

    def rows(batch: pa.RecordBatch) -> dict:
        if not tables:
            tables.append(_letter_table(model.letters))
        seen = np.zeros(_CODES, bool)
        names, scores = [], []
        for at in range(0, len(batch), block):
            part = batch.column(1)[at:at + block]
            marks = np.zeros((len(part), len(model.grams)), np.float32)
            sizes = np.zeros(len(part), np.float32)
            for i, text in enumerate(part):
                if presence(text.as_py() or "", tables[0], seen):
                    marks[i] = seen[model.grams]
                    sizes[i] = np.count_nonzero(seen)
            kernel = marks @ model.landmarks \
                / np.sqrt(np.maximum(sizes, 1)[:, None] * model.sizes)
            margins = kernel @ model.weights[:-1] + model.weights[-1]
            best = margins.argmax(axis=1)
            chance = np.clip((margins.max(axis=1) + 1) / 2, 0, 1)
            names += [model.languages[b] if s else UNKNOWN for b, s in zip(best, sizes)]
            scores += np.where(sizes > 0, chance, 0).tolist()
        return {"doc_id": batch.column(0), "lang_pred": names, "score": scores}

    return map_rows(rows_in, "doc_id long, lang_pred string, score double", rows)


def learn(labelled: DataFrame, per_language: int = 300) -> LanguageModel | None:
    """Fit at most ``per_language`` rows of each value of ``lang`` (doc_id, text, lang)."""
    sample = bounded_sample(labelled.where("text IS NOT NULL"), "lang", per_language)
    rows = sorted(sample.select("doc_id", "text", "lang").collect(), key=lambda r: (r[0], r[2]))
    return train([(r[1], r[2]) for r in rows])
