"""Multinomial logistic regression on which terms a document holds.

The model has a coefficient per term and class and an intercept per class.  The
coefficients of terms scaled to unit variance carry an L2 penalty.  The documents
stay in Spark: every step of the optimiser is one pass over them, in which each task
sums the gradient of its own documents and the sums are added up as a tree.  The
driver holds the model and the last few steps only.

A document holds few of the terms and documents of one class share many, so a task
multiplies small dense blocks of documents, over just the terms a block holds.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.session import stored

BLOCK = 64  # documents multiplied at once
MEMORY = 10  # steps from which the optimiser estimates the curvature


def _positions(terms: pa.ListArray, known: pa.Array) -> pa.ListArray:
    """The place in ``known`` of each document's terms, without the unknown ones."""
    found = pc.index_in(terms.flatten(), value_set=known)
    before = np.concatenate([[0], np.cumsum(found.is_valid().to_numpy(zero_copy_only=False))])
    ends = terms.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(before[ends - ends[0]], pa.int32()), found.drop_null())


def _scored(positions: pa.ListArray, weights: np.ndarray, intercepts: np.ndarray) -> Iterator[tuple]:
    """``(first, used, holds, scores)`` per block of documents: its first row, the terms
    in it, which document holds which of them (0 or 1), and each document's class scores."""
    ends, numbers = positions.offsets.to_numpy(), positions.values.to_numpy()
    for first in range(0, len(positions), BLOCK):
        at = ends[first:first + BLOCK + 1]
        used, column = np.unique(numbers[at[0]:at[-1]], return_inverse=True)
        holds = np.zeros((len(at) - 1, len(used)))
        holds[np.repeat(np.arange(len(at) - 1), np.diff(at)), column] = 1
        yield first, used, holds, holds @ weights[used] + intercepts


def _loss_and_gradient(examples: DataFrame, weights: np.ndarray, intercepts: np.ndarray):
    """Log loss summed over ``examples (label, positions)``, and its gradient by the
    weights and (last row) the intercepts."""
    sent = examples.sparkSession.sparkContext.broadcast((weights, intercepts))
    shape = len(weights) + 1, len(intercepts)

    def run(batches):
        loss, gradient = 0.0, np.zeros(shape)
        for batch in batches:
            labels = batch["label"].to_numpy()
            for first, used, holds, scores in _scored(batch["positions"], *sent.value):
                own = np.arange(len(scores)), labels[first:first + BLOCK]
                scores -= scores.max(axis=1, keepdims=True)
                loss -= scores[own].sum()
                np.exp(scores, out=scores)
                total = scores.sum(axis=1, keepdims=True)
                loss += np.log(total).sum()
                scores /= total
                scores[own] -= 1
                gradient[used] += holds.T @ scores
                gradient[-1] += scores.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"sums": [np.append(gradient, loss).tobytes()]})

    sums = examples.mapInArrow(run, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums)).treeReduce(np.add)
    sent.destroy()
    return sums[-1], sums[:-1].reshape(shape)


def _step(along: Callable, length: float) -> tuple | None:
    """A step ``(length, value, slope, ...)`` that meets the strong Wolfe conditions, or None.

    ``along`` gives such a tuple for a length.  Steps grow until they enclose a
    minimum, which cubic interpolation then narrows down.
    """
    start = low = along(0.0)
    high = None
    for _ in range(20):
        here = along(length)
        if here[1] > start[1] + 1e-4 * length * start[2] or (here[1] >= low[1] and low is not start):
            high = here
        elif abs(here[2]) <= 0.9 * abs(start[2]):
            return here
        else:
            ahead = 1.0 if high is None else high[0] - low[0]
            if here[2] * ahead >= 0:
                high = low
            low = here
        if high is None:
            length *= 1.5
            continue
        (a, fa, da, *_), (b, fb, db, *_) = sorted((low, high), key=lambda s: s[0])
        d = da + db - 3 * (fa - fb) / (a - b)
        root = np.sqrt(max(d * d - da * db, 0.0))
        length = np.clip(b - (b - a) * (db + root - d) / (db - da + 2 * root), a + 0.1 * (b - a), b - 0.1 * (b - a))
    return None


def minimise(objective: Callable, x: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """Where L-BFGS gets from ``x`` in ``max_iter`` steps, or earlier once ten steps
    lower the value by no more than ``tol`` of the first one.

    ``objective`` gives the value and the gradient at a point.
    """
    value, gradient = objective(x)
    least, recent, steps = tol * abs(value), deque([np.inf], maxlen=10), deque(maxlen=MEMORY)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= max(tol * abs(value), 1e-8):
            break
        direction, shares = -gradient, []
        for moved, change in reversed(steps):
            shares.append(moved @ direction / (moved @ change))
            direction -= shares[-1] * change
        if steps:
            moved, change = steps[-1]
            direction *= moved @ change / (change @ change)
        for moved, change in steps:
            direction += (shares.pop() - change @ direction / (moved @ change)) * moved

        def along(length, x=x, direction=direction, known=(value, gradient)):
            f, g = known if length == 0 else objective(x + length * direction)
            return length, f, g @ direction, g

        found = _step(along, 1.0 if steps else 1 / np.linalg.norm(direction))
        if found is None:
            break
        length, value, _, after = found
        steps.append((length * direction, after - gradient))
        x, gradient = x + length * direction, after
        recent.append(value)
        if max(recent) - value <= least:
            break
    return x


def fit(docs: DataFrame, terms: Sequence[str], reg_param: float, max_iter: int, tol: float = 1e-6):
    """``(classes, weights, intercepts)`` of the model trained on ``docs (category, terms)``."""
    counts = {r.category: r.n for r in docs.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
    classes = sorted(counts, key=lambda c: (-counts[c], c))
    known, labels = pa.array(terms, pa.string()), pa.array(classes, pa.string())

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"label": pc.index_in(batch["category"], value_set=labels),
                                              "positions": _positions(batch["terms"], known)})

    examples = stored(docs.select("category", "terms").mapInArrow(run, "label int, positions array<int>")
                      .sortWithinPartitions("label"), "examples")
    n, share = sum(counts.values()), np.zeros((len(terms), 1))
    for r in examples.select(F.explode("positions").alias("at")).groupBy("at").agg(F.count(F.lit(1)).alias("n")).collect():
        share[r["at"]] = r.n / n
    deviation = np.sqrt(share * (1 - share) * n / max(n - 1, 1))
    scale = np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    shape = len(terms) + 1, len(classes)

    def unscaled(x):
        # Terms are centred, which only moves the intercepts.
        weights = x.reshape(shape)[:-1] * scale
        return weights, x.reshape(shape)[-1] - (share * weights).sum(axis=0)

    def objective(x):
        loss, gradient = _loss_and_gradient(examples, *unscaled(x))
        gradient[:-1] = (gradient[:-1] - share * gradient[-1]) * scale
        penalised = x.reshape(shape)[:-1]
        gradient /= n
        gradient[:-1] += reg_param * penalised
        return loss / n + reg_param / 2 * (penalised ** 2).sum(), gradient.ravel()

    start = np.zeros(shape)
    start[-1] = np.log1p([counts[c] for c in classes])
    start[-1] -= start[-1].mean()
    return classes, *unscaled(minimise(objective, start.ravel(), max_iter, tol))


def assign(docs: DataFrame, terms: Sequence[str], classes: Sequence[str], weights: np.ndarray,
           intercepts: np.ndarray) -> DataFrame:
    """``(category, assigned)``: the own and the most likely category of ``docs (category, terms)``."""
    sent = docs.sparkSession.sparkContext.broadcast((weights, intercepts))
    known, names = pa.array(terms, pa.string()), pa.array(classes, pa.string())

    def run(batches):
        for batch in batches:
            best = [scores.argmax(axis=1) for *_, scores in _scored(_positions(batch["terms"], known), *sent.value)]
            yield pa.RecordBatch.from_pydict({"category": batch["category"],
                                              "assigned": names.take(pa.array(np.concatenate([[], *best]).astype(int)))})

    return docs.select("category", "terms").mapInArrow(run, "category string, assigned string")
