"""Grouping spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Of two such words, the shorter one is cut into two disjoint chunks, and the
other gives all its grams of the chunks' length.  One edit leaves a chunk
whole and moves it by one place at most, so an equality join on chunks finds
every pair, and the edit distance of the pairs found confirms them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.session import materialize
from hygrotherm.sources.tables import read_table

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SHORTEST = 6
COUNTS_HELD = 1 << 18  # words that one task counts before it sends them on


def with_planted_typos(doc_id: str, runs: dict[str, int], one_in: int) -> Iterator[tuple[str, int]]:
    """``runs`` (word to count) of a document; about one word in ``one_in`` loses a letter, by checksum."""
    start = zlib.crc32(f"{doc_id}:".encode())
    for run, n in runs.items():
        h = zlib.crc32(run.encode(), start)
        if h % one_in == 0:
            cut = h % len(run)
            run = run[:cut] + run[cut + 1 :]
        yield run, n


def count_words(docs: DataFrame, shortest: int = SHORTEST, typo_one_in: int | None = None) -> DataFrame:
    """``docs(doc_id, text)`` as (word, n): runs of Latin letters with A-Z lower-cased, and how often each occurs.

    Words have ``shortest`` letters at least.  Null texts have none, every row
    counts, and a null doc_id reads as an empty one.  ``typo_one_in`` plants
    typing errors; see :func:`with_planted_typos`.  Tasks send on their counts
    whenever they hold many, so their memory stays bounded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def send() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict({"word": list(counts), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                runs: Counter[str] = Counter()
                for found, n in Counter(RUN.findall(text)).items():
                    runs[found.lower() if found.isascii() else found.translate(LOWER)] += n
                words = with_planted_typos(doc_id, runs, typo_one_in) if typo_one_in else runs.items()
                for word, n in words:
                    if len(word) >= shortest:
                        counts[word] += n
                if len(counts) >= COUNTS_HELD:
                    yield send()
        yield send()

    texts = docs.where("text is not null").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    return texts.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _chunks(word: Column, length: Column) -> Column:
    """The word's two disjoint chunks, from its start and its end, of half its length."""
    size = F.floor(length / 2).cast("int")
    return F.array(
        F.struct(F.lit(0).alias("place"), F.substring(word, F.lit(1), size).alias("gram")),
        F.struct((length - size).alias("place"), F.substring(word, length - size + 1, size).alias("gram")),
    )


def _grams(word: Column, length: Column, chunked: Column) -> Column:
    """All grams of the word, as long as the chunks of a word of ``chunked`` letters."""
    size = F.floor(chunked / 2).cast("int")
    return F.transform(
        F.sequence(F.lit(0), length - size),
        lambda place: F.struct(place.alias("place"), F.substring(word, place + 1, size).alias("gram")),
    )


def near_words(words: DataFrame) -> DataFrame:
    """``words(word, n)``, distinct, as (word, near, n, near_n): both orders of each pair that one edit links.

    Words need two letters at least.
    """
    length = F.length("word")
    shorter = words.select("word", "n", length.alias("size"), F.inline(_chunks(F.col("word"), length)))
    longer = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), length.alias("own"))
    # The chunked word has as many letters as this one, or one less.
    longer = longer.withColumn("size", F.explode(F.array(F.col("own"), F.col("own") - 1))).where("size > 1")
    longer = longer.select(
        "near", "near_n", "own", "size", F.inline(_grams(F.col("near"), F.col("own"), F.col("size"))).alias("at", "gram")
    )
    found = shorter.join(longer, ["size", "gram"]).where(
        (F.abs(F.col("place") - F.col("at")) <= 1)
        # Words of one length find each other twice.
        & ((F.col("own") > F.col("size")) | (F.col("word") < F.col("near")))
        & (F.levenshtein("word", "near", 1) == 1)
    )
    pairs = found.select("word", "near", "n", "near_n").distinct()
    return pairs.select(
        F.inline(F.array(
            F.struct("word", "near", "n", "near_n"),
            F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("near_n").alias("n"), F.col("n").alias("near_n")),
        ))
    )


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``words(word, n)``, distinct, as (word, form, root, n, n_near, form_n).

    ``form`` is the most frequent word one edit away (of equals the first in
    code-point order), if it is at least ``ratio`` times as frequent; else
    null.  ``root`` is where following the forms ends, the word itself without
    one.  ``n_near`` counts the words one edit away.
    """
    words = materialize(words)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    forms = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    follows = -F.col("best.n") >= ratio * F.col("n")
    table = words.join(forms, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, F.col("best.word")).alias("form"),
        F.when(follows, -F.col("best.n")).alias("form_n"),
    )
    table = materialize(table.withColumn("root", F.coalesce("form", "word")))
    # Frequencies rise along the forms, so chains are short; each round doubles the steps made.
    while True:
        ahead = table.where("root <> word").select(F.col("word").alias("step"), F.col("root").alias("next"))
        moved = table.join(ahead, F.col("root") == F.col("step"), "left")
        if moved.where("next is not null").isEmpty():
            return table.select("word", "form", "root", "n", "n_near", "form_n")
        table = materialize(moved.withColumn("root", F.coalesce("next", "root")).drop("step", "next"))


def spelling_report(spark: SparkSession, folder: str, least: int = 5, typo_one_in: int = 199) -> DataFrame:
    """Spelling variants among the frequent words of all documents, after planting typing errors in them.

    One word in 199 of each document loses a letter, chosen by checksum, so
    that there are variants to find.  One row per word with six letters and
    five occurrences or more; see :func:`group_variants`.
    """
    words = count_words(read_table(spark, folder, "documents"), typo_one_in=typo_one_in)
    return group_variants(words.where(F.col("n") >= least))
