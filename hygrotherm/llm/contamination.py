"""Benchmark passages in training texts, found through a positional inverted index.

The index lists where each term stands in each text.  A phrase is looked up
from its rarest terms: their posting lists, shifted by the terms' places in
the phrase, are intersected, and what remains is compared word by word.  Only
the terms that the lookups need are ever indexed.  Everything here is built
from Spark column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hygrotherm.llm.rows import FREQUENT_KEYS, join_counted
from hygrotherm.llm.urls import LOWER, UPPER
from hygrotherm.session import materialize
from hygrotherm.sources.tables import read_table

WINDOW = 13
# A side of at most this many bytes of text is sent to every task; a larger one is joined by a shuffle.
BROADCAST_BYTES = 64 << 20
# All ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words in their own case; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS, -1), "")


def _is_small(table: DataFrame) -> bool:
    return (table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= BROADCAST_BYTES


def _postings(texts: DataFrame) -> DataFrame:
    words = texts.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("at", "word"))
    return words.select(F.lower("word").alias("term"), "doc_id", "at")


def count_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, n): how often each of ``terms(term)`` occurs in ``texts(doc_id, text)``; absent terms are left out.

    Every task sums its own words before they move, so frequent words weigh no more than rare ones.
    """
    postings = _postings(texts)
    if _is_small(terms):
        postings = postings.join(F.broadcast(terms), "term")
        return postings.groupBy("term").agg(F.count("*").alias("n"))
    return postings.groupBy("term").agg(F.count("*").alias("n")).join(terms, "term", "left_semi")


def build_index(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc_id, at) of ``terms(term)`` in ``texts(doc_id, text)``; ``at`` counts words from 0.

    Terms are looked up in lower case.  When there are too many to send to
    every task, postings meet them in a shuffle; the words that make up more
    than a thousandth of all texts stay out of it.
    """
    postings = _postings(texts)
    if _is_small(terms):
        return postings.join(F.broadcast(terms), "term")
    counts = materialize(postings.groupBy("term").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    wanted = counts.join(terms.withColumn("wanted", F.lit(True)), "term", "left")
    wanted = wanted.where(F.col("wanted") | (F.col("n") * FREQUENT_KEYS > total))
    return join_counted(postings, wanted, "term", total).where("wanted").select("term", "doc_id", "at")


def phrase_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``items(item_id, text)`` as (item_id, words): every run of ``window`` words, or all of a shorter item's."""
    words = items.select("item_id", words_of(F.translate("text", UPPER, LOWER)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return words.select("item_id", "all", F.explode(starts).alias("start")).select(
        "item_id", F.slice("all", F.col("start"), window).alias("words")
    )


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Likely places (doc_id, item_id, start, phrase) of ``phrases(item_id, words)`` in ``texts(doc_id, text)``.

    The two rarest terms of each phrase stand at the right distance at every
    place returned; the caller compares the remaining words with
    :func:`holds_phrase`.  A phrase with a term that no text has is dropped
    before any lookup.
    """
    spread = materialize(
        phrases.select("item_id", F.array_join("words", " ").alias("phrase"), "words")
        .dropDuplicates(["item_id", "phrase"])
        .select("item_id", "phrase", F.posexplode("words").alias("place", "word"))
        .select("item_id", "phrase", "place", F.lower("word").alias("term"))
    )
    frequency = materialize(count_terms(texts, materialize(spread.select("term").distinct())))
    terms = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place")))
    probes = materialize(
        spread.join(frequency, "term", "left")
        .groupBy("item_id", "phrase")
        .agg(terms.alias("terms"))
        .where(F.col("terms")[0]["n"] > 0)
        .select(
            "item_id",
            "phrase",
            F.col("terms")[0]["term"].alias("term"),
            F.col("terms")[0]["place"].alias("place"),
            # A phrase of one word is its own second term.
            F.coalesce(F.try_element_at("terms", F.lit(2)), F.col("terms")[0]).alias("second"),
        )
    )
    wanted = probes.select("term").union(probes.select("second.term")).distinct()
    index = materialize(build_index(texts, materialize(wanted)))
    probes = F.broadcast(probes) if _is_small(probes) else probes
    starts = index.join(probes, "term").select(
        "doc_id",
        "item_id",
        "phrase",
        (F.col("at") - F.col("place")).alias("start"),
        F.col("second.term").alias("term"),
        (F.col("at") - F.col("place") + F.col("second.place")).alias("at"),
    )
    return (
        starts.where("start >= 0")
        .join(index, ["doc_id", "term", "at"], "left_semi")
        .select("doc_id", "item_id", "start", "phrase")
    )


def holds_phrase(words: Column, start: Column, phrase: Column) -> Column:
    """Whether ``phrase`` (words joined by spaces) stands at ``start`` in ``words``, whatever the case of A-Z."""
    size = F.size(F.split(phrase, " "))
    return F.translate(F.array_join(F.slice(words, start + 1, size), " "), UPPER, LOWER) == phrase


def find_nearby(texts: DataFrame, queries: DataFrame, within: int) -> DataFrame:
    """Places (doc_id, query_id, start) where all ``terms`` of a query stand within ``within`` words.

    ``queries(query_id, terms)`` holds distinct terms; ``start`` is the first
    word of such a stretch, and every stretch that starts with one of the
    terms and has them all is returned.
    """
    spread = materialize(queries.select("query_id", F.size("terms").alias("n"), F.explode("terms").alias("term")))
    spread = spread.withColumn("term", F.lower("term"))
    index = build_index(texts, materialize(spread.select("term").distinct())).join(spread, "term")
    ahead = Window.partitionBy("doc_id", "query_id").orderBy("at").rangeBetween(0, within - 1)
    return (
        index.withColumn("near", F.size(F.collect_set("term").over(ahead)))
        .where("near = n")
        .select("doc_id", "query_id", F.col("at").alias("start"))
    )


def measure_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, n_words, n_hit, items): each row of ``docs`` with the benchmark words that it holds.

    ``docs`` needs doc_id and text, ``items`` item_id and text.  ``n_hit``
    counts words inside any place of a window of an item, ``items`` lists the
    items with such places.  Null texts have no words; rows without a doc_id
    count as clean; repeated ids are judged by their own texts.
    """
    found = find_phrases(docs.select("doc_id", "text"), phrase_windows(items, window))
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "item_id", "phrase")).alias("found"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"))
    words = rows.join(found, "doc_id", "left").select("row", "found", words_of(F.col("row.text")).alias("words"))
    # The words are referred to twice, so they are split once per text and not again for each place.
    true = words.select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        F.when(
            F.col("found").isNotNull(),
            F.array_sort(
                F.transform(
                    F.filter("found", lambda x: holds_phrase(F.col("words"), x["start"], x["phrase"])),
                    lambda x: F.struct(
                        x["start"].alias("start"),
                        (x["start"] + F.size(F.split(x["phrase"], " "))).alias("end"),
                        x["item_id"].alias("item_id"),
                    ),
                )
            ),
        ).alias("places"),
    )
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end")),
        lambda seen, x: F.struct(
            (seen["n"] + F.greatest(x["end"] - F.greatest(x["start"], seen["end"]), F.lit(0))).alias("n"),
            F.greatest(x["end"], seen["end"]).alias("end"),
        ),
        lambda seen: seen["n"],
    )
    return true.select(
        "row",
        "n_words",
        F.coalesce(covered, F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce(
            F.array_distinct(F.transform("places", lambda x: x["item_id"].cast("string"))),
            F.array().cast("array<string>"),
        ).alias("items"),
    )


def is_contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """Whether at least one in ``share`` words of a text belongs to a benchmark passage."""
    return (n_hit > 0) & (share * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the texts that benchmark passages make up to 5 % or more; columns stay as they are."""
    measured = measure_overlap(docs, items).where(~is_contaminated(F.col("n_hit"), F.col("n_words")))
    return measured.select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of every document.

    One row per document: doc_id, n_words, n_hit (words inside an occurring
    window of 13 item words), n_items (items with such windows), items_sha256
    (of their ids, sorted as text and comma-joined) and contaminated.
    """
    found = measure_overlap(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
