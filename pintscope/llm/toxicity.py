"""Severity of toxic text by cumulative-link ordinal regression over sparse word features."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pintscope.llm.chunks import shared_memo, windows
from pintscope.llm.common import hash_sample, map_batches, slices

LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)

#: Texts with this probability of being toxic count as toxic. On held-out labels, few toxic texts lie below
#: it and hardly any clean ones above.
TOXIC_FROM = 0.2


def word_features(chunk: bytes) -> list[str]:
    """Every word of a chunk, lower-cased, and its first four, five and six letters."""
    found = []
    for word in LETTERS.findall(chunk.decode("utf-8", "replace").lower()):
        found.append(word)
        found.extend(word[:n] + "*" for n in STEMS if len(word) >= n)
    return found


def text_features(texts: Iterable[str | None]) -> tuple[list[str], list[np.ndarray]]:
    """All features by number, and the numbers of the different ones in each text."""
    place: dict[str, int] = {}
    rows = []
    for text in texts:
        chunks = chain.from_iterable(map(dict.fromkeys, windows((text or "").encode("utf-8"))))
        found = {place.setdefault(f, len(place)) for chunk in chunks for f in word_features(chunk)}
        rows.append(np.sort(np.fromiter(found, np.int32, len(found))))
    return list(place), rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """P(grade > k) = sigmoid(sum of weights - cuts[k]): all thresholds share the weights."""

    weights: dict[str, float] = field(default_factory=dict)
    cuts: np.ndarray = field(default_factory=lambda: np.array([40.0]))
    mark: str = field(default_factory=lambda: uuid.uuid4().hex)

    def exceeding(self, score: np.ndarray) -> np.ndarray:
        return _sigmoid(score[:, None] - self.cuts)


def fit_severity(
    names: list[str], rows: list[np.ndarray], grades: Iterable[int], graded_share: float = 0.5, features: int = 4000, penalty: float = 1e-4, steps: int = 400
) -> SeverityModel:
    """Fits weights and ordered thresholds to texts (see :func:`text_features`) with grades from 0 up.

    ``graded_share`` is the share of texts above grade 0 where the model will be used; the sample's own
    share may be another. Keeps the ``features`` that tell clean from graded texts best, then takes
    ``steps`` of accelerated proximal gradient descent with an L1 ``penalty``, so that words without a
    bearing weigh nothing. No weight is negative: harmless words can't outweigh an insult, and a text
    without words is the mildest. With texts of a single grade, or none, everything gets severity zero.
    """
    grades = np.fromiter(grades, np.int64)
    if len(np.unique(grades)) < 2 or not names:
        return SeverityModel()
    n_clean, n_other = int((grades == 0).sum()), int((grades > 0).sum())
    at, column = np.repeat(np.arange(len(rows)), [len(row) for row in rows]), np.concatenate(rows)
    clean, other = (np.bincount(column[(grades[at] > 0) == graded], minlength=len(names)) for graded in (False, True))
    a, b = other / max(1, n_other), clean / max(1, n_clean)
    gain = np.where(clean + other >= 5, np.abs(a - b) / np.sqrt((a + b) / max(1, min(n_clean, n_other))), -1)
    kept = np.argsort(-gain, kind="stable")[:features]
    kept = kept[gain[kept] >= 0]
    place = np.full(len(names), -1)
    place[kept] = np.arange(len(kept))
    names = [names[i] for i in kept]
    at, column = at[place[column] >= 0], place[column[place[column] >= 0]]
    unit = np.ones(len(at))

    top = int(grades.max())
    above = grades[:, None] > np.arange(top)
    share = np.where(grades > 0, graded_share / max(1, n_other), (1 - graded_share) / max(1, n_clean))
    weights, cuts = np.zeros(max(1, len(names))), np.linspace(0.5, 1.5, top)
    # The squared norm of the features bounds the curvature; a few power steps find it.
    probe = np.ones(len(weights))
    for _ in range(20):
        probe = np.bincount(column, unit * (share * np.bincount(at, unit * probe[column], len(rows)))[at], len(weights))
        norm = np.linalg.norm(probe) or 1.0
        probe /= norm
    rate = 1 / (0.25 * top * (norm + 1))
    ahead, momentum = weights.copy(), 1.0
    for _ in range(steps):
        score = np.bincount(at, unit * ahead[column], len(rows))
        error = (_sigmoid(score[:, None] - cuts) - above) * share[:, None]
        slope = np.bincount(column, unit * error.sum(1)[at], len(weights))
        moved = np.maximum(ahead - rate * (slope + penalty), 0)
        cuts = np.sort(cuts + rate * error.sum(0))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return SeverityModel({name: float(w) for name, w in zip(names, weights) if w}, cuts)


def severity_grades(names: list[str], rows: list[np.ndarray], toxic: list[int]) -> list[int]:
    """Grades for yes-or-no labels: 0 clean, 1 toxic, 2 toxic with many typical words.

    Typical words stand in toxic texts at least ten times as often as in clean ones.
    """
    counts = [np.bincount(np.concatenate([row for row, own in zip(rows, toxic) if own == flag] or [[]]).astype(int), minlength=len(names)) for flag in (0, 1)]
    clean, rude = (max(1, toxic.count(flag)) for flag in (0, 1))
    typical = (counts[1] >= 5) & (counts[1] / rude > 10 * (counts[0] + 1) / clean) & np.array([not n.endswith("*") for n in names], bool)
    hits = [int(typical[row].sum()) for row in rows]
    middle = np.median([h for h, flag in zip(hits, toxic) if flag] or [0])
    return [int(flag) + int(bool(flag) and hit > middle) for hit, flag in zip(hits, toxic)]


def train_on_labels(docs: DataFrame, labels: DataFrame, most: int = 2000) -> SeverityModel:
    """A model from ``labels`` (``doc_id, toxic``) and the texts of ``docs``.

    It learns from about ``most`` documents of either label, picked by hash. Labels that
    are NULL, contradict each other or belong to no document are left out; of rows with the same
    ``doc_id`` one text counts. Yes-or-no labels tell where toxic texts begin; only a model fitted on
    real grades (see ``fit_severity``) knows more about the thresholds above that.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other"))
    known = known.where("toxic = other")
    counts, flags = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}, {}
    for flag in (0, 1):
        rows = hash_sample(known.where(F.col("toxic") == flag), most, "doc_id").collect()
        flags.update({row["doc_id"]: flag for row in rows})
    if not flags:
        return SeverityModel()
    # A filter on the ids leaves the texts where they are; a join would shuffle them all.
    rows = docs.where(F.col("doc_id").isin(list(flags))).groupBy("doc_id").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda row: row["doc_id"])
    names, found = text_features(row["text"] for row in rows)
    toxic = [flags[row["doc_id"]] for row in rows]
    return fit_severity(names, found, severity_grades(names, found, toxic), counts.get(1, 0) / sum(counts.values()))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity`` (the expected grade) and ``toxic_probability`` of the whole text.

    NULL and empty texts have no features. Columns of these names are replaced. Repeated rows give repeated
    results; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights
        weighed = lambda chunks: (tuple(f for f in word_features(c) if f in weights) for c in chunks)
        memo = shared_memo(("toxicity", shared.value.mark), lambda: weighed, limit=1_500_000)
        for part in slices(batch, "text"):
            scores = np.zeros(part.num_rows)
            for row, text in enumerate(part.column("text")):
                found = set()
                for hits in filter(None, memo.whole((text.as_py() or "").encode("utf-8"))):
                    found.update(hits)
                scores[row] = sum(weights[f] for f in sorted(found))
            above = shared.value.exceeding(scores)
            columns = [*part.columns, pa.array(above.sum(1)), pa.array(above[:, 0])]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "severity", "toxic_probability"])

    rest = docs.drop("severity", "toxic_probability")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return map_batches(rest, scored, f"{kinds}, severity double, toxic_probability double")
