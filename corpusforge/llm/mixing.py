"""Document rates that give each domain its share of a corpus's tokens.

Membership is soft: a ridge classifier over hashed character n-grams, fitted
to a bounded sample of a labelled table, gives every document a posterior over
the domains. Projected gradient descent then finds a rate per document, not
negative, such that the expected tokens of each domain (rate x tokens x
posterior, summed) meet their targets with rates as near to one as possible.
The gradient of a document depends on its posterior and on one error per
domain, so a step is a single aggregation over all documents, and only the
domain totals reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.common import bounded_sample, map_rows, stored, texts, utf8, without

_BITS = 14
_GRAM = 5


@dataclass
class DomainModel:
    """A weight per hashed n-gram and domain, then the intercepts; logits take ``sharpness``."""

    domains: list[str]
    weights: np.ndarray
    prior: np.ndarray
    sharpness: float


def buckets(text: bytes, seen: np.ndarray) -> None:
    """Mark the hash buckets of all byte 5-grams of the text, bounded by spaces."""
    seen[:] = False
    b = np.frombuffer(b" " + text.lower() + b" " * _GRAM, np.uint8).astype(np.uint32)
    h = np.zeros(len(b) - _GRAM + 1, np.uint32)
    for i in range(_GRAM):
        h = (h ^ b[i:i + len(h)]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
    seen[h >> np.uint32(32 - _BITS)] = True


def _features(found: list[bytes]) -> np.ndarray:
    seen = np.zeros(1 << _BITS, bool)
    x = np.zeros((len(found), 1 << _BITS), np.float32)
    for i, text in enumerate(found):
        buckets(text, seen)
        x[i] = seen
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    return x


def _posterior(scores: np.ndarray, prior: np.ndarray, sharpness: float) -> np.ndarray:
    logits = sharpness * scores + np.log(prior)
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def _marks(batch: pa.RecordBatch) -> dict:
    """Which buckets each text fills, as bits: the same size however long the text."""
    seen, marks = np.zeros(1 << _BITS, bool), []
    for text in utf8(batch.column(2)):
        buckets(text, seen)
        marks.append(np.packbits(seen).tobytes())
    return {"doc_id": batch.column(0), "domain": batch.column(1), "marks": marks}


def _slices(marks: np.ndarray, step: int = 256) -> Iterator[tuple[slice, np.ndarray]]:
    """The features that the marks stand for, some columns at a time."""
    scale = np.sqrt(np.maximum(np.bitwise_count(marks).sum(axis=1, keepdims=True), 1)).astype(np.float32)
    for at in range(0, marks.shape[1], step):
        yield slice(8 * at, 8 * (at + step)), np.unpackbits(marks[:, at:at + step], axis=1) / scale


def learn(labelled: DataFrame, per_domain: int = 600, ridge: float = 0.1) -> DomainModel | None:
    """Fit rows (doc_id, text, domain), at most ``per_domain`` of each domain.

    The domains' shares among all labelled rows are the prior. The sharpness of
    the posterior is the one that makes the left-out predictions likeliest.
    Rows without text or domain teach nothing; without any other there is no
    model. 2 KB of each sampled text reach the driver.
    """
    labelled = labelled.where("text IS NOT NULL AND domain IS NOT NULL")
    counts = {r[0]: r[1] for r in labelled.groupBy("domain").count().collect()}
    if not counts:
        return None
    sample = bounded_sample(labelled, "domain", per_domain).select("doc_id", "domain", "text")
    rows = sorted(map(tuple, map_rows(sample, "doc_id long, domain string, marks binary", _marks).collect()))
    domains = sorted(counts)
    marks = np.frombuffer(b"".join(r[2] for r in rows), np.uint8).reshape(len(rows), -1)
    own = np.array([domains.index(r[1]) for r in rows])
    y = np.eye(len(domains))[own]
    mean = y.mean(axis=0)
    kernel = ridge * np.eye(len(rows))
    for _, x in _slices(marks):
        kernel += x @ x.T
    inverse = np.linalg.inv(kernel)
    dual = inverse @ (y - mean)
    left_out = y - dual / np.diag(inverse)[:, None]
    prior = np.array([counts[d] for d in domains], float)
    prior /= prior.sum()
    weight = (prior / mean)[own]

    def likelihood(sharpness: float) -> float:
        p = _posterior(left_out, prior, sharpness)[np.arange(len(own)), own]
        return float((weight * np.log(np.maximum(p, 1e-9))).sum())

    weights = np.empty((1 + (1 << _BITS), len(domains)), np.float32)
    weights[-1] = mean
    for columns, x in _slices(marks):
        weights[columns] = x.T @ dual.astype(np.float32)
    return DomainModel(domains, weights, prior,
                       max((2.0 ** (i / 2) for i in range(15)), key=likelihood))


def memberships(docs: DataFrame, model: DomainModel | None) -> DataFrame:
    """(doc_id, n_tokens, p array<double>): words and domain posterior of whole documents.

    Without a model the posterior is empty.
    """
    def rows(batch: pa.RecordBatch) -> dict:
        found = utf8(batch.column(1))
        if model is None:
            return {"doc_id": batch.column(0), "n_tokens": [len(t.split()) for t in found], "p": [[]] * len(found)}
        scores = np.concatenate([_features(found[i:i + 256]) @ model.weights[:-1]
                                 for i in range(0, len(found), 256)]) + model.weights[-1]
        return {"doc_id": batch.column(0), "n_tokens": [len(t.split()) for t in found],
                "p": list(_posterior(scores.astype(np.float64), model.prior, model.sharpness))}
    return map_rows(texts(docs), "doc_id long, n_tokens long, p array<double>", rows)


def _rates(p: np.ndarray, errors: list[np.ndarray], room: np.ndarray, pull: float) -> np.ndarray:
    """Each document's rate after one projected step per entry of ``errors``.

    ``room`` is how far above one a rate may rise for each domain.
    """
    rate, limit = np.ones(len(p)), 1 + p @ room
    for error in errors:
        rate = np.clip(rate - pull * (rate - 1) - p @ error, 0, limit)
    return rate


def fit_rates(docs: DataFrame, model: DomainModel | None, targets: dict[str, float],
              most: float = 10.0, pull: float = 0.01, steps: int = 40,
              tolerance: float = 0.002) -> DataFrame:
    """(doc_id, n_tokens, domain, p, rate, copies) of every document.

    ``targets`` gives each domain's share of the tokens; a domain it leaves out
    gets none. The domain with the largest target stays whole and sets the size
    of the mix. Only text of domains too scarce for their share has rates above
    one, ``most`` at most; a domain that needs more falls short. ``copies``
    rounds ``rate`` by a hash of doc_id, so that the expected copies equal it.
    Steps end once every domain is within ``tolerance`` of the mix, or the
    totals stand still. A document without words has a rate but no weight.
    Repeated rows count each time. Without a model nothing is known of the
    domains: each document has rate one and no domain.
    """
    if model is None:
        return memberships(docs, None).select(
            "doc_id", "n_tokens", F.lit(None).cast("string").alias("domain"), "p",
            F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    member = stored(memberships(docs, model), "memberships")
    share = np.array([targets.get(d, 0.0) for d in model.domains], float)
    share = share / share.sum()
    domains = len(share)

    def totals(errors: list[np.ndarray]) -> np.ndarray:
        """Expected tokens of each domain: one row per batch, summed without a keyed shuffle."""
        def rows(batch: pa.RecordBatch) -> dict:
            p = batch.column(1).values.to_numpy().reshape(-1, domains)
            return {"held": [p.T @ (_rates(p, errors, room, pull) * batch.column(0).to_numpy())]}
        held = map_rows(member.select("n_tokens", "p"), "held array<double>", rows)
        return np.array([x or 0.0 for x in held.agg(*(F.sum(F.col("held")[k]) for k in range(domains))).first()])

    room = np.zeros(domains)
    have = there = totals([])
    whole = int(share.argmax())
    size = there[whole] / share[whole]
    room[share * size > there * (1 + tolerance)] = most - 1
    room[whole] = 0
    need = np.minimum(share * size, most * there)
    errors: list[np.ndarray] = []
    for _ in range(steps if size else 0):
        error = have - need
        if (np.abs(error) <= tolerance * size).all():
            break
        # Errors in proportion to their domain allow any step length below two.
        errors.append(1.7 * error / np.maximum(there, 1.0))
        before, have = have, totals(errors)
        if (np.abs(have - before) <= tolerance / 4 * size).all():
            break

    def rows(batch: pa.RecordBatch) -> dict:
        p = batch.column(2).values.to_numpy().reshape(-1, domains)
        return {"doc_id": batch.column(0), "n_tokens": batch.column(1), "p": batch.column(2),
                "domain": [model.domains[k] for k in p.argmax(axis=1)],
                "rate": _rates(p, errors, room, pull)}

    uniform = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return map_rows(member, "doc_id long, n_tokens long, domain string, p array<double>, rate double",
                    rows).withColumn("copies", F.floor(F.col("rate") + uniform).cast("int"))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Rows of ``docs`` that the mix takes; no document is taken twice."""
    return without(docs, fit_rates(docs, learn(labelled), targets).where("copies = 0"))
