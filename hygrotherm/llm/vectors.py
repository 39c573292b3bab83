"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with a high cosine are close: their squared distance is at
most 2 - 2 x cosine.  After a rotation that spreads differences over all
coordinates, the vectors are cut into low-dimensional blocks, and at least one
block must take no more than its proportional share of that distance.  Each
block is joined by range on a grid, and every candidate is verified exactly on
the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.llm.components import connected_components, spanning_forest
from hygrotherm.llm.rows import link_by_row
from hygrotherm.session import materialize
from hygrotherm.sources.tables import read_table

COSINE = 0.95
BLOCKS = 4
CHUNK = 32_768  # vectors of a cell that one task compares with as many others
TILE = (512, 4096)  # vectors compared at a time: their distances fit the processor's cache
# Rotated coordinates are whole numbers of this step, so all tasks decide alike about cells and shares.
STEP = 2.0**-14


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def block_edges(dimensions: int) -> np.ndarray:
    return np.linspace(0, dimensions, min(BLOCKS, dimensions) + 1).astype(int)


def block_budgets(dimensions: int, cosine: float) -> np.ndarray:
    """Largest squared distance of each block, in steps: shares of the whole by size, rounding errors included."""
    most = np.sqrt(max(0.0, 2 - 2 * cosine)) / STEP + np.sqrt(dimensions) + 1
    return np.ceil(most**2 * np.diff(block_edges(dimensions)) / dimensions)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """List column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def spread_over_cells(classes: DataFrame, cosine: float) -> DataFrame:
    """Copies of ``classes(class, copies, vector)`` for every grid cell in which they may meet a near vector.

    In each block the first coordinate is cut into cells.  A vector goes to its
    own cell and, near the lower edge, also to the cell beyond that edge.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for d in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == d))
                turned = np.rint(unit_vectors(_matrix(rows.column("vector"), np.float64)) @ rotation(d) / STEP)
                turned = turned.astype(np.int16)
                edges, budgets = block_edges(d), block_budgets(d, cosine)
                for b, budget in enumerate(budgets):
                    reach = int(np.ceil(np.sqrt(budget)))
                    home, inside = np.divmod(turned[:, edges[b]].astype(np.int64), 2 * reach)
                    for back in (0, 1):
                        goes = np.flatnonzero(inside <= reach) if back else np.arange(len(home))
                        kept = rows.take(pa.array(goes))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(goes), d), pa.int32()),
                                pa.array(np.full(len(goes), b), pa.int32()),
                                pa.array(home[goes] - back, pa.int64()),
                                kept.column("class"),
                                kept.column("copies"),
                                kept.column("vector"),
                                pa.array(list(turned[goes]), pa.list_(pa.int16())),
                            ],
                            names=["size", "part", "cell", "class", "copies", "vector", "turned"],
                        )

    kind = classes.schema["vector"].dataType.simpleString()
    return classes.select("class", "copies", "vector").mapInArrow(
        run,
        f"size int, part int, cell bigint, class bigint, copies bigint, vector {kind}, turned array<smallint>",
    )


def _close_pairs(block: np.ndarray, first: np.ndarray, second: np.ndarray, budget: float) -> Iterator[tuple]:
    """Row pairs of ``first`` and ``second`` whose squared distance may be within ``budget``, in batches.

    Rows are sorted by the block's last coordinate, and only tiles whose
    ranges there come within reach are compared.  When both are the same rows,
    each pair comes once.  Single precision leaves room for its errors.
    """
    same = first is second
    budget = budget * 1.001 + 4096
    first, second = (rows[np.argsort(block[rows, -1], kind="stable")] for rows in (first, second))
    squares = (block * block).sum(axis=1)[:, None]
    ones = np.ones_like(squares)
    # One product gives |a|^2 + |b|^2 - 2ab.
    left = np.hstack([block, squares, ones])[first]
    right = np.hstack([-2 * block, ones, squares])[second]
    order, reach = block[second, -1], np.sqrt(budget)
    for s in range(0, len(first), TILE[0]):
        rows = left[s : s + TILE[0]]
        low = np.searchsorted(order, block[first[s], -1] - reach)
        high = np.searchsorted(order, block[first[s + len(rows) - 1], -1] + reach, "right")
        for t in range(max(low, s) if same else low, high, TILE[1]):
            apart = rows @ right[t : min(t + TILE[1], high)].T
            a, b = np.divmod(np.flatnonzero(apart <= budget), apart.shape[1])
            a, b = a + s, b + t
            if same:
                a, b = a[a < b], b[a < b]
            if len(a):
                yield first[a], second[b]


def _near_pairs(table: pa.Table, i: int, j: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all near pairs that this cell, block and pair of chunks answers for.

    A pair belongs to the first block that it fits and, there, to the lower
    home cell of both vectors.
    """
    size, part, cell = (table[name][0].as_py() for name in ("size", "part", "cell"))
    turned = _matrix(table["turned"].combine_chunks(), np.int32)
    unit = unit_vectors(_matrix(table["vector"].combine_chunks(), np.float64))
    chunk = table["chunk"].to_numpy()
    edges, budgets = block_edges(size), block_budgets(size, cosine)
    width = 2 * int(np.ceil(np.sqrt(budgets[part])))
    first = np.flatnonzero(chunk == i)
    second = first if i == j else np.flatnonzero(chunk == j)
    found = [(first[:0], first[:0])]
    block = turned[:, edges[part] : edges[part + 1]].astype(np.float32)
    for a, b in _close_pairs(block, first, second, budgets[part]):
        for t in range(0, len(a), 1 << 16):
            p, q = a[t : t + (1 << 16)], b[t : t + (1 << 16)]
            # Whole numbers decide alike in every task.
            fits = np.add.reduceat((turned[p] - turned[q]).astype(np.int64) ** 2, edges[:-1], axis=1) <= budgets
            home = np.minimum(turned[p, edges[part]], turned[q, edges[part]]) // width
            here = fits[:, part] & ~fits[:, :part].any(axis=1) & (home == cell)
            p, q = p[here], q[here]
            near = (unit[p] * unit[q]).sum(axis=1) >= cosine
            found.append((p[near], q[near]))
    return np.concatenate([p for p, _ in found]), np.concatenate([q for _, q in found])


def near_classes(classes: DataFrame, cosine: float) -> DataFrame:
    """(class, links, root) per class and task: vectors linked there, and the smallest class links reach there."""
    key = ["size", "part", "cell"]
    cells = spread_over_cells(classes, cosine)
    chunks = cells.groupBy(*key).agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    # Unit vectors reach only a few cells of each block, however many there are.
    rows = cells.join(F.broadcast(materialize(chunks)), key)
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("class"), F.col("chunks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    rows = rows.withColumns({"i": F.least("chunk", "other"), "j": F.greatest("chunk", "other")})

    def join(group: tuple, table: pa.Table) -> pa.Table:
        a, b = _near_pairs(table, group[3].as_py(), group[4].as_py(), cosine)
        ids, copies = table["class"].to_numpy(), table["copies"].to_numpy()
        links = np.zeros(len(ids), dtype=np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        root = spanning_forest(zip(ids[a].tolist(), ids[b].tolist(), strict=True))
        linked = np.flatnonzero(links)
        return pa.table(
            {
                "class": ids[linked],
                "links": links[linked],
                "root": pa.array([root.get(x, x) for x in ids[linked].tolist()], pa.int64()),
            }
        )

    return rows.drop("chunks", "other").groupBy(*key, "i", "j").applyInArrow(join, "class bigint, links bigint, root bigint")


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vectors(vec_id, embedding)`` as (vec_id, n_links, component_id).

    ``n_links`` counts the other vectors with at least this cosine,
    ``component_id`` is the smallest vec_id that links reach.  Null, empty and
    zero vectors and those with null or non-finite components are linked with
    nothing, and vectors of different lengths never with each other.  Equal
    vectors are compared as one.  Every row is a vector of its own, also when
    vec_ids repeat or are null.
    """
    return link_by_row(vectors.select("vec_id", "embedding"), "vec_id", lambda rows: _link_rows(rows, cosine))


def _link_rows(vectors: DataFrame, cosine: float) -> DataFrame:
    """:func:`link_vectors` for unique ids."""
    value = F.col("embedding")
    usable = F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0),
        F.lit(False),
    )
    # Two hashes stand for the vector.
    rows = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("low"))
    rows = rows.withColumn("high", F.xxhash64(F.lit(1), "embedding"))
    classes = materialize(
        rows.where("low is not null")
        .groupBy("low", "high")
        .agg(F.min("vec_id").alias("class"), F.count("*").alias("copies"), F.first("embedding").alias("vector"))
    )
    near = materialize(near_classes(classes, cosine))
    links = near.groupBy("class").agg(F.sum("links").alias("links"))
    reached = connected_components(near.select(F.col("class").alias("a"), F.col("root").alias("b")))
    labels = materialize(
        classes.drop("vector")
        .join(links, "class", "left")
        .join(reached, F.col("class") == F.col("id"), "left")
        .select(
            "low",
            "high",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class").alias("component"),
        )
    )
    return rows.join(labels, ["low", "high"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )


def near_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: vec_id, n_links, component_id and kept (its group's smallest id)."""
    found = link_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
