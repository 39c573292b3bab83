"""Near-duplicate vectors against all cosines."""

import numpy as np
import pytest

from hygrotherm.llm import vectors


def sample(dimensions, n=400):
    rng = np.random.default_rng(dimensions)
    base = rng.standard_normal((n // 8, dimensions))
    near = base[rng.integers(0, len(base), n)] + rng.choice([0, 0.15, 0.25, 0.4], (n, 1)) * rng.standard_normal((n, dimensions))
    rows = [r.astype(np.float32).tolist() for r in near * rng.uniform(0.1, 9, (n, 1))]
    inf, nan = float("inf"), float("nan")
    rows += [None, [], [0.0] * dimensions, [nan] * dimensions, [inf] * dimensions, [None] * dimensions]
    return rows + [[1e-38] * dimensions, [3e38] * dimensions, [1.0], [2.0], [-1.0]] + [rows[0]] * 30


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vectors.link_vectors(table).count() == 0


def test_repeated_and_null_ids(spark):
    """Each row is a vector of its own; a group is named after the smallest id it has."""
    rows = [(2, [1.0, 0.0]), (2, [0.0, 1.0]), (1, [0.0, 2.0]), (3, [1.0, 0.01]), (None, [3.0, 0.0]), (None, [-1.0, 0.0]), (4, None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = sorted(map(tuple, vectors.link_vectors(table).collect()), key=repr)
    assert found == sorted([(2, 2, 2), (2, 1, 1), (1, 1, 1), (3, 2, 2), (None, 2, 2), (None, 0, None), (4, 0, 4)], key=repr)
