"""Running a Python function over the texts of a table, batch by batch, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrotherm.session import materialize


def map_texts(
    texts: DataFrame, prepare: Callable[[], Callable[[list[str]], dict[str, list]]], columns: str
) -> DataFrame:
    """Columns computed from each row's ``text``, beside all other columns of ``texts``.

    ``prepare`` runs once per task and returns the function that maps a list
    of texts (null texts arrive as empty ones) to the lists of the new
    columns, which ``columns`` declares as DDL.  The result has every other
    column of ``texts`` followed by the new ones; tasks keep one Arrow batch
    in memory at a time.
    """
    kept = [c for c in texts.columns if c != "text"]
    rows = texts.select(*kept, F.coalesce("text", F.lit("")).alias("text"))
    added = texts.sparkSession.createDataFrame([], columns).schema
    schema = rows.select(*kept).schema
    for field in added:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = prepare()
        for batch in batches:
            found = compute(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept]
                + [pa.array(found[f.name], type=to_arrow_type(f.dataType)) for f in added],
                names=kept + [f.name for f in added],
            )

    return rows.mapInArrow(run, schema)


# Keys with more than one in this many of a table's rows are frequent: there are never more than this many.
FREQUENT_KEYS = 1000


def join_counted(rows: DataFrame, counted: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined on ``key`` with ``counted``, which has one row per key, without gathering a frequent key in one task.

    Column ``n`` of ``counted`` (left out of the result) is the number of
    rows with the key, and ``total`` at least the number of all rows.  The few
    frequent keys are sent to the rows; the others meet in a shuffle.
    """
    is_frequent = F.col("n") * FREQUENT_KEYS > total
    frequent = F.broadcast(counted.where(is_frequent).drop("n"))
    rest = rows.join(frequent.select(key), key, "left_anti").join(counted.where(~is_frequent).drop("n"), key)
    return rows.join(frequent, key).unionByName(rest)


def ids_are_unique(rows: DataFrame, name: str) -> bool:
    """Whether column ``name`` is filled in every row and never repeats."""
    return rows.groupBy(name).count().where((F.col("count") > 1) | F.col(name).isNull()).isEmpty()


def link_by_row(rows: DataFrame, name: str, link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``link(rows)``, with every row on its own even if ids in column ``name`` repeat or are null.

    ``link`` needs unique ids and returns them with their group's smallest as
    ``component_id``.  Where ids are not unique it works on stored row
    numbers; each group then has the smallest id of its rows, null when they have none.
    """
    if ids_are_unique(rows, name):
        return link(rows)
    numbered = materialize(rows.withColumn("_id", F.col(name)).withColumn(name, F.monotonically_increasing_id()))
    found = materialize(link(numbered.drop("_id")))
    named = found.join(numbered.select(name, "_id"), name)
    smallest = named.groupBy("component_id").agg(F.min("_id").alias("_first"))
    named = named.join(smallest, "component_id")
    ids = {name: F.col("_id"), "component_id": F.col("_first")}
    return named.select(*[ids.get(c, F.col(c)).alias(c) for c in found.columns])
