"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words.  Budgets beyond a source's own size take
it whole first, once for each full epoch; what remains is a weighted sample
without replacement: every document draws an exponential key, scaled by its
quality, and the documents with the smallest keys fill the budget.  Keys fall into bins of
about equal size, so a source of any size is summed up and ordered bin by bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hygrotherm.session import materialize
from hygrotherm.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096  # parts that one source is ordered in


def sampling_keys(quality: Column, *identity: Column, seed: int = 0) -> tuple[Column, Column]:
    """An exponential key with rate ``quality`` for each row, and its bin among BINS.

    The same values give the same key in every run.  Of two documents, the one
    with twice the quality comes first twice as often.
    """
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + 0.5) / 2.0**53
    key = -F.log(drawn) / quality
    return key, F.floor((1 - F.exp(-key)) * BINS)


def word_count(text: Column) -> Column:
    """The number of words between white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def word_budgets(sizes: DataFrame, weights: DataFrame, volume: float, most: float) -> DataFrame:
    """``sizes(source, source_size)`` with ``target``, from ``weights(source, weight)``.

    Sources share ``volume`` times all words by weight.  No target exceeds
    ``most`` times its source's size; the excess goes to the others, by weight.
    One row per source, so one task can order them.
    """
    weights = weights.select(F.col("source").alias("name"), "weight")
    table = sizes.join(weights, sizes["source"].eqNullSafe(weights["name"])).drop("name")
    cap = F.col("source_size") * most
    # Sources reach their caps in this order while the common level rises.
    full_at = F.when(F.col("weight") > 0, cap / F.col("weight")).otherwise(float("inf"))
    table = table.withColumn("cap", cap).withColumn("full_at", full_at)
    rising = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy("full_at")
    table = table.withColumns({
        "capped": F.sum("cap").over(rising),
        "open": F.sum("weight").over(everything) - F.sum("weight").over(rising),
        "shared": F.sum("source_size").over(everything) * volume,
    })
    is_full = (F.col("full_at") < float("inf")) & (F.col("capped") + F.col("full_at") * F.col("open") <= F.col("shared"))
    table = table.withColumn("full", is_full)
    left = F.col("shared") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    part = F.when(F.col("weight") > 0, left * F.col("weight") / open_weight).otherwise(0.0)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least(part, "cap"))
    return table.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, quality: Column | None = None, volume: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """``docs(doc_id, source, size, ...)`` with source_size, target and taken.

    ``size`` counts the document's words (see :func:`word_count`) and
    ``weights(source, weight)`` names each source once.  ``taken`` counts the
    document's words in the mix, over all its repeats: whole epochs, then the
    document where the budget ends gives only its first words, so each source
    meets its target to one word.  ``quality`` is positive; rows where it is null count as 1.
    A null source is a source, and of equal rows each has its own place in the
    mix.  Sources without weight give nothing.
    """
    found = ["source_size", "target", "taken"]
    kept = [c for c in docs.columns if c.lower() not in found]
    docs = docs.select(*kept, F.coalesce(quality if quality is not None else F.lit(1.0), F.lit(1.0)).alias("_quality"))
    key, part = sampling_keys(F.col("_quality"), F.col("doc_id"), F.col("size"), seed=seed)
    docs = docs.withColumn("_key", key).withColumn("_bin", part)
    bins = docs.groupBy("source", "_bin").agg(F.sum("size").alias("words"))
    up_to_here = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(up_to_here), F.lit(0)))
    budgets = word_budgets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights, volume, most)
    budgets = budgets.withColumnRenamed("source", "name")
    bins = bins.join(budgets, bins["source"].eqNullSafe(budgets["name"]), "left").select(
        F.col("source").alias("name"), F.col("_bin").alias("part"), "before", "source_size", "target"
    )
    placed = docs.join(bins, docs["source"].eqNullSafe(bins["name"]) & (docs["_bin"] == bins["part"]))
    # The join leaves every bin of a source together, so ordering it needs no further shuffle.
    earlier = Window.partitionBy("name", "part").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("before") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("bigint")
    sampled = F.greatest(F.lit(0), F.least(F.col("size"), rest - first))
    taken = F.coalesce(epochs * F.col("size") + sampled, F.lit(0)).cast("bigint")
    return placed.withColumn("taken", taken).select(*kept, *found)


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix: each row of :func:`mix_sources` once per repeat, with ``repeat`` from 0.

    A document that is taken in part has its first words in the last repeat, joined by spaces.
    """
    size, taken = F.col("size"), F.col("taken")
    rows = mixed.where(taken > 0).withColumn("repeat", F.explode(F.sequence(F.lit(0), F.ceil(taken / size).cast("int") - 1)))
    left = (taken - F.col("repeat") * size).cast("int")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    return rows.withColumn("text", F.when(left >= size, F.col("text")).otherwise(F.array_join(F.slice(words, 1, left), " ")))


def repeating_weights(sources: DataFrame, pattern: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """``sources(source)`` in code-point order, null last, with weights that repeat ``pattern``."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    chosen = F.element_at(F.array(*map(F.lit, pattern)), place % len(pattern) + 1)
    return sources.distinct().select("source", chosen.cast("double").alias("weight"))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in a mix of one and a half times their words, with sources weighing 3, 1 and 2 in turn.

    Documents labelled good are drawn twice as readily as unlabelled ones, and
    poor ones half as readily.  One row per document: doc_id, size (its words),
    source_size, target (its source's words in the mix) and taken (its own).
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = materialize(docs)  # the texts are read once
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.avg("quality").alias("good"))
    weights = repeating_weights(docs.select("source"))
    mixed = mix_sources(docs.join(labels, "doc_id", "left"), weights, F.pow(2.0, 2 * F.col("good") - 1))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
