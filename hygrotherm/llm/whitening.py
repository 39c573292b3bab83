"""Whitening embedding vectors by an incremental eigendecomposition of their covariance.

Each partition keeps the eigenvalues and eigenvectors of its own scatter matrix
and updates them with every vector; a task therefore holds one matrix, whatever
the number of its rows.  The partitions' spectra are merged in groups, as
further updates of the same kind.  A last pass over all vectors measures the
covariance in the basis found and removes the rounding errors of the updates.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from hygrotherm.session import materialize
from hygrotherm.sources.tables import read_table

STEPS = 256  # embeddings are measured in steps of 1/256
FAN_IN = 16  # partial results that one task merges
LARGEST = 2.0**54  # entries from here on have no whole number of steps in 64 bits
EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, squares: np.ndarray, weight: float) -> np.ndarray:
    """``pole[i] - root[j]`` for all roots of 1 + weight * sum(squares / (poles - x)) = 0.

    Poles rise strictly and squares are positive, so root ``j`` lies right
    of pole ``j``, before the next one.  Every root is found as a distance from the
    pole next to it, which keeps the differences exact to the last digits.
    """
    k = len(poles)
    own = np.arange(k)
    width = np.append(np.diff(poles), 1.5 * weight * squares.sum())  # the last root lies below, never at the end
    apart = poles[:, None] - poles
    in_right_half = 1 / weight + squares @ (1 / (apart - width / 2)) < 0
    shifted = in_right_half.copy()
    shifted[-1] = False  # no pole follows the last root
    origin = own + shifted
    apart = apart[:, origin]
    low = np.where(in_right_half, width / 2, 0) - np.where(shifted, width, 0)
    high = low + width / 2
    x = (low + high) / 2
    left = (own[:, None] <= own).astype(float)
    following = np.append(own[1:], 0)
    for _ in range(100):
        gaps = apart - x
        inverse = 1 / gaps
        first = inverse * left
        below, above = squares @ first, squares @ (inverse - first)
        value = 1 / weight + below + above
        found = np.abs(value) <= 16 * EPS * (1 / weight - below + above)
        if found.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value > 0, x, high)
        # Poles up to j act like one at pole j, the others like one at pole j + 1.
        a, b = gaps[own, own], gaps[following, own]
        b[-1] = 2 * width[-1]  # acts like none, as nothing pulls there
        slope = squares @ (first * first)
        lower, upper = slope * a, (squares @ (inverse * inverse) - slope) * b
        upper[-1] = 0.0
        rest = value - lower - upper
        middle = rest * (a + b) + lower * a + upper * b
        ends = 2 * a * b * value
        new = x + ends / (middle + np.sqrt(np.maximum(middle * middle - 2 * rest * ends, 0)))
        x = np.where(found, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return apart - x


def add_rank_one(
    values: np.ndarray, vectors: np.ndarray, added: np.ndarray, weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of a matrix after adding weight * added * added'.

    Eigenvectors that ``added`` does not touch stay as they are; of those with
    equal eigenvalues all but one are turned until it does not touch them.
    """
    z = vectors.T @ added
    size = float(z @ z)
    noise = 8 * EPS * max(np.abs(values).max(), weight * size)
    if weight * size <= noise * EPS:
        return values, vectors
    active = np.flatnonzero(weight * np.abs(z) * np.sqrt(size) > noise)
    if (np.diff(values[active]) <= 1e4 * noise).any():
        values, vectors, kept = values.copy(), vectors.copy(), []
        for j in active:
            if kept:
                i = kept[-1]
                length = np.hypot(z[i], z[j])
                c, s = z[j] / length, z[i] / length
                if (values[j] - values[i]) * abs(c * s) <= noise:
                    vectors[:, i], vectors[:, j] = (
                        c * vectors[:, i] - s * vectors[:, j],
                        s * vectors[:, i] + c * vectors[:, j],
                    )
                    low, high = values[i], values[j]
                    values[i], values[j] = low * c * c + high * s * s, low * s * s + high * c * c
                    z[i], z[j] = 0.0, length
                    kept.pop()
            kept.append(j)
        active = np.array(kept)
    if not len(active):
        return values, vectors
    poles = values[active]
    with np.errstate(all="ignore"):
        gaps = secular_roots(poles, z[active] ** 2, weight)
    # The update that has exactly the roots found; its eigenvectors are orthogonal to the last digits.
    own, steps = np.arange(len(poles)), np.arange(len(poles) - 1)
    between = np.full(gaps.shape, weight)
    between[:, :-1] = np.where(steps < own[:, None], poles[:-1], poles[1:]) - poles[:, None]
    exact = np.sqrt(np.abs(np.prod(-gaps / between, axis=1))) * np.sign(z[active])
    turned = exact[:, None] / gaps
    turned /= np.sqrt((turned * turned).sum(0))
    values, vectors = values.copy(), vectors.copy()
    values[active] = poles - gaps[own, own]
    vectors[:, active] = vectors[:, active] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def add_vectors(state: dict | None, rows: np.ndarray) -> dict:
    """A spectrum (count, exact sums, eigenvalues and eigenvectors of the scatter) with ``rows`` added."""
    if state is None:
        d = rows.shape[1]
        state = {"n": 0, "sums": np.zeros(d, dtype=object), "values": np.zeros(d), "vectors": np.eye(d)}
    n, values, vectors = state["n"], state["values"], state["vectors"]
    mean = (state["sums"] / max(n, 1)).astype(float)
    for row in rows.astype(float):
        away = row - mean
        if n:
            values, vectors = add_rank_one(values, vectors, away, n / (n + 1))
        n += 1
        mean += away / n
    return {"n": n, "sums": state["sums"] + rows.astype(object).sum(axis=0), "values": values, "vectors": vectors}


def merge_spectra(one: dict, other: dict) -> dict:
    """The spectrum of both sets of vectors, by one update for each eigenvector of ``other`` and one for the means."""
    n, m = one["n"], other["n"]
    values, vectors = one["values"], one["vectors"]
    for value, vector in zip(other["values"], other["vectors"].T, strict=True):
        if value > 0:
            values, vectors = add_rank_one(values, vectors, vector, value)
    apart = (one["sums"] / n - other["sums"] / m).astype(float)
    values, vectors = add_rank_one(values, vectors, apart, n * m / (n + m))
    return {"n": n + m, "sums": one["sums"] + other["sums"], "values": values, "vectors": vectors}


def _matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[np.ndarray]:
    """The vectors of each batch as a matrix of 64-bit integers."""
    for batch in batches:
        if len(batch):
            yield batch.column(column).flatten().to_numpy().reshape(len(batch), -1)


def _fold(frame: DataFrame, add: Callable, merge: Callable):
    """``add(state, matrix)`` over the rows of each partition, then ``merge(state, state)`` in groups of tasks.

    Returns the last state, or None without rows.  Only one state reaches the driver.
    """

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for matrix in _matrices(batches, "x"):
            state = add(state, matrix)
        if state is not None:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "state": [pickle.dumps(state)]})

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["part"].to_pylist(), table["state"].to_pylist(), strict=True))
        state = pickle.loads(rows[0][1])
        for _, more in rows[1:]:
            state = merge(state, pickle.loads(more))
        return pa.table({"part": [rows[0][0] // FAN_IN], "state": [pickle.dumps(state)]})

    states = materialize(frame.select("x").mapInArrow(start, "part bigint, state binary"))
    while states.count() > 1:
        groups = states.groupBy(F.expr(f"part div {FAN_IN}"))
        states = materialize(groups.applyInArrow(join, "part bigint, state binary"))
    last = states.first()
    return last and pickle.loads(last["state"])


@dataclass(frozen=True)
class Whitening:
    """Principal components of a set of distinct vectors, in steps of 1/256."""

    n: int  # distinct vectors
    sums: np.ndarray  # of the distinct vectors, exact, for each dimension
    components: np.ndarray  # one unit vector in each column, by falling variance
    variances: np.ndarray  # zero where there is none beyond rounding
    total_variance: float
    identity_error: float  # largest absolute entry of the whitened vectors' covariance minus the identity

    @property
    def mean(self) -> np.ndarray:
        return (self.sums / self.n).astype(float)

    @property
    def scaled(self) -> np.ndarray:
        """Matrix from centred vectors to whitened ones; columns without variance are not numbers."""
        with np.errstate(all="ignore"):
            return np.where(self.variances > 0, self.components / np.sqrt(self.variances), np.nan)


def in_steps(embedding: Column) -> Column:
    """An embedding in whole steps of 1/256; null where it is null or has null, non-finite or overlong entries."""
    usable = F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS)))


def _scatter(matrix: np.ndarray) -> np.ndarray:
    """Products of the columns of ``matrix`` extended by ones: its scatter, sums and count."""
    extended = np.column_stack([matrix, np.ones(len(matrix))])
    return extended.T @ extended


def _covariance(scatter: np.ndarray) -> np.ndarray:
    means = scatter[-1, :-1] / scatter[-1, -1]
    return scatter[:-1, :-1] / scatter[-1, -1] - np.outer(means, means)


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening | None:
    """Components of the distinct rows of ``vectors(x array<bigint>)``, all or the first ``components``.

    All vectors have the same length.  Each distinct vector counts once,
    however often it occurs.  None when there are no vectors.
    """
    distinct = materialize(vectors.select("x").distinct())
    spectrum = _fold(distinct, add_vectors, merge_spectra)
    if spectrum is None:
        return None
    context = vectors.sparkSession.sparkContext
    n, sums = spectrum["n"], spectrum["sums"]
    mean = (sums / n).astype(float)

    def measured(basis: np.ndarray) -> np.ndarray:
        """Covariance of all distinct vectors in ``basis``."""
        sent = context.broadcast((mean, basis))

        def add(state, matrix):
            mean, basis = sent.value
            found = _scatter((matrix - mean) @ basis)
            return found if state is None else state + found

        return _covariance(_fold(distinct, add, np.add))

    basis = np.linalg.qr(spectrum["vectors"][:, ::-1])[0]
    covariance = measured(basis)
    variances, turned = np.linalg.eigh(covariance)
    kept = slice(None, None if components is None else -components - 1, -1)
    variances, found = variances[kept], (basis @ turned)[:, kept]
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    total = float(np.trace(covariance))
    variances = np.where(variances > len(mean) * EPS * total, variances, 0.0)
    rank = int((variances > 0).sum())
    error = 0.0
    if rank:
        error = float(np.abs(measured(found[:, :rank] / np.sqrt(variances[:rank])) - np.eye(rank)).max())
    return Whitening(n, sums, found, variances, total, error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``deviation`` and ``whitened`` in place of ``x``.

    ``deviation`` is the exact sum over all dimensions of (n * x - sums)^2, null
    when it exceeds 64 bits.  ``whitened`` has one number for each component,
    null where the component has no variance.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in vectors.columns if c != "x"]
    rows = vectors.select(*kept, "x")
    schema = rows.select(*kept).schema.add("deviation", LongType()).add("whitened", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        n, sums, mean, scaled = model.n, model.sums, model.mean, model.scaled
        wrapped = np.array([int(s) % 2**64 for s in sums], dtype=np.uint64).view(np.int64)
        for batch in batches:
            if not len(batch):
                continue
            x = next(_matrices([batch], "x"))
            centred = x - mean
            # Whole numbers wrap around at 64 bits, which leaves every sum that fits exact.
            away = x * np.int64(n) - wrapped
            exact = (away * away).sum(axis=1)
            fits = (centred * centred).sum(axis=1) * float(n) ** 2 < 2.0**63 * (1 - 1e-9)
            white = (centred @ scaled).ravel()
            lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * scaled.shape[1], pa.array(white, mask=np.isnan(white))
            )
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(exact, mask=~fits), lists],
                names=[*kept, "deviation", "whitened"],
            )

    return rows.mapInArrow(run, schema)


def whitening_report(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """Every embedding along the strongest components of all distinct embeddings.

    One row per embedding and component: vec_id, component (from 1), n
    (distinct embeddings), deviation, whitened, explained (the component's
    share of the total variance) and identity_error.  Embeddings that are null,
    empty or hold null, non-finite or huge entries (2^54 and more) give no row, nor do those of
    another length than most have (the longer one, when as many have either).
    Repeated embeddings give equal rows and count once in all statistics.
    """
    table = read_table(spark, folder, "embeddings")
    vectors = table.select("vec_id", in_steps(F.col("embedding")).alias("x")).where(F.size("x") > 0)
    length = F.size("x")
    usual = vectors.groupBy(length.alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    vectors = vectors.where(length == (usual["d"] if usual else 0))
    model = fit_whitening(vectors, components)
    if model is None:
        return spark.createDataFrame(
            [], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        )
    shares = [float(v / model.total_variance) if model.total_variance else None for v in model.variances]
    exploded = whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    return exploded.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*[F.lit(s).cast("double") for s in shares]), F.col("place") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
