"""Ordinal quality classifier: a cumulative-link regression on hashed text.

Ratings are grades in order. One weight per hashed token gives a document's score, and ordered
thresholds cut the score into grades: P(grade <= k) = logistic(threshold_k - score). The fitted
model gives each document its expected grade and the probability of reaching the best grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countstar.llm.words import TOKENS, blocks, mix, per_text

FEATURES = 1 << 18
#: Most rated documents the model is fitted on. The sample is chosen by a hash of the ids.
FIT_ROWS = 16_000
START_BYTES = 6
SCALE = 3.0
#: A feature takes part if its documents' mean grade lies this many standard errors from the rest.
LEAST_DEVIATION = 4.0
_ROWS_AT_ONCE = 500
_CAPITALS = np.zeros(256, bool)
_CAPITALS[65:91] = True


def text_features(column: pa.Array):
    """For each text: hashed feature names and values.

    A token counts by the root of its share of the text, and so does the fact that some token
    starts with the same few bytes, which groups inflected and compound words. Texts of some
    length also tell in tenths how many tokens are distinct and how many bytes are capitals.
    """
    for block in blocks(column, TOKENS):
        tokens, starts = block.hashes(lower=True), block.hashes(lower=True, prefix=START_BYTES)
        capitals = per_text(_CAPITALS[block.data], block.offsets)
        for k in range(len(block)):
            own = slice(block.first[k], block.first[k + 1])
            found, times = np.unique(tokens[own], return_counts=True)
            begun = np.unique(starts[own])
            n = max(1, own.stop - own.start)
            names = [found, mix(begun + np.uint64(5))]
            values = [SCALE * np.sqrt(times / n), np.full(len(begun), SCALE / np.sqrt(n))]
            if n >= 20:
                size = block.offsets[k + 1] - block.offsets[k]
                names.append(mix(np.array([1000 + 10 * len(found) // n, 2000 + 10 * capitals[k] // size], np.uint64)))
                values.append(np.full(2, 0.5))
            yield (np.concatenate(names) % np.uint64(FEATURES)).astype(np.int64), np.concatenate(values)


@dataclass
class OrdinalModel:
    """Token weights and ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -40, 40)))


def telling(names: list[np.ndarray], grades: np.ndarray) -> np.ndarray:
    """Which features deviate in the mean grade of the documents that have them."""
    seen, lift = np.zeros(FEATURES), np.zeros(FEATURES)
    if len(grades) == 0 or grades.std() == 0:
        return np.zeros(FEATURES, bool)
    for at in range(0, len(names), _ROWS_AT_ONCE):
        some = names[at : at + _ROWS_AT_ONCE]
        index = np.concatenate(some)
        seen += np.bincount(index, minlength=FEATURES)
        lift += np.bincount(index, np.repeat(grades[at : at + len(some)] - grades.mean(), [len(n) for n in some]), FEATURES)
    error = grades.std() * np.sqrt(np.maximum(seen, 1) * np.clip(1 - seen / len(grades), 0.01, 1))
    return (seen >= 4) & (np.abs(lift) >= LEAST_DEVIATION * error)


def fit_ordinal(names: list[np.ndarray], values: list[np.ndarray], grades: np.ndarray, top: int, steps: int = 150, decay: float = 1e-4) -> OrdinalModel:
    """Maximise the likelihood by gradient steps scaled per weight (Adam).

    Features whose documents are graded like all others are left out first: there are far more
    features than rated documents.
    """
    tells = telling(names, grades)
    told = [tells[n] for n in names]
    row = np.repeat(np.arange(len(grades)), [t.sum() for t in told])
    index = np.concatenate([np.zeros(0, np.int64), *(n[t] for n, t in zip(names, told))])
    value = np.concatenate([np.zeros(0), *(v[t] for v, t in zip(values, told))])
    del names, values, told
    reached = np.array([(grades > k).mean() if len(grades) else 0.5 for k in range(top)])
    reached = np.clip(reached, 0.01, 0.99)
    # the first threshold, then positive steps between thresholds as logarithms
    first = -np.log(reached / (1 - reached))
    state = np.concatenate([np.zeros(FEATURES), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    if not len(grades):
        steps = 0
    for step in range(1, steps + 1):
        weights, gaps = state[:FEATURES], np.exp(state[FEATURES + 1 :])
        cuts = np.concatenate([[-np.inf], state[FEATURES] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        scores = np.bincount(row, value * weights[index], len(grades))
        upper = 1 / (1 + np.exp(-np.clip(cuts[grades + 1] - scores, -40, 40)))
        lower = 1 / (1 + np.exp(-np.clip(cuts[grades] - scores, -40, 40)))
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = (up - low) / len(grades)
        cut_slope = np.array([(low[grades == k + 1].sum() - up[grades == k].sum()) / len(grades) for k in range(top)])
        after = np.cumsum(cut_slope[::-1])[::-1]
        gradient = np.concatenate([np.bincount(index, value * slope[row], FEATURES) + decay * weights, after[:1], after[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        state = state - 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return OrdinalModel(state[:FEATURES], state[FEATURES] + np.concatenate([[0], np.cumsum(np.exp(state[FEATURES + 1 :]))]))


def fit_grades(docs: DataFrame, rated: DataFrame, top: int, fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on at most ``fit_rows`` rated documents; ``rated`` has ``doc_id`` and ``grade`` 0 to ``top``.

    Rows with a null id or grade are left out. Without any rated document the model gives every
    text the same even chances.
    """
    def run(batches):
        for batch in batches:
            found = list(text_features(batch.column(1)))
            ends = pa.array(np.cumsum([0, *(len(n) for n, _ in found)]).astype(np.int32))
            names = np.concatenate([*(n for n, _ in found), np.zeros(0, np.int64)]).astype(np.int32)
            values = np.concatenate([*(v for _, v in found), np.zeros(0)]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(names)), pa.ListArray.from_arrays(ends, pa.array(values))], ["grade", "names", "values"])

    some = rated.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    # at most fit_rows small rows
    table = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("grade", "text").mapInArrow(run, "grade int, names array<int>, values array<float>").toArrow()
    grades = table["grade"].to_numpy().astype(np.int64)
    # handed over, not kept, so that fitting can let go of all but the telling features
    features = [[part.values.to_numpy() for part in table[column]] for column in ("values", "names")]
    del table
    return fit_ordinal(features.pop(), features.pop(), grades, top)


def grade_documents(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """``expected_grade``, ``p_best`` (chance of the best grade) and ``kept`` for every row.

    A document is kept when ``p_best`` is at least ``least``. A null or blank text has no tokens
    and is judged by the thresholds alone. Repeated rows are judged alike.
    Returns ``doc_id``, ``digest`` (hash of the text) and the three columns.
    """
    def run(batches):
        for batch in batches:
            scores = np.array([(model.weights[n] * v).sum() for n, v in text_features(batch.column(2))])
            reach = model.at_least(scores)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(reach.sum(axis=1)), pa.array(reach[:, -1])], ["doc_id", "digest", "expected_grade", "p_best"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text")
    return rows.mapInArrow(run, "doc_id long, digest long, expected_grade double, p_best double").withColumn("kept", F.col("p_best") >= least)


def keep_graded(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``grade_documents`` would keep."""
    place = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            scores = np.array([(model.weights[n] * v).sum() for n, v in text_features(batch.column(place))])
            yield batch.filter(pa.array(model.at_least(scores)[:, -1] >= least))

    return docs.mapInArrow(run, docs.schema)
