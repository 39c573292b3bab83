"""Toxicity scores from class-conditional character models with Kneser-Ney smoothing.

Two models, one of toxic and one of ordinary texts, give each expression (a
word) a likelihood.  Their length-normalised log-likelihood ratio says how much
more at home the expression is among toxic texts, and a text is as toxic as its
most toxic expression, so a few insults count in a text of any length.
Expressions that labelled texts hardly show are smoothed through backoff counts
that both classes share and that come from every text of the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.llm.licenses import split_words
from hygrotherm.llm.rows import map_texts
from hygrotherm.session import materialize
from hygrotherm.sources.tables import read_table

ORDER = 5  # characters of an n-gram
DISCOUNT = 0.75
# Characters added to an expression's length before its ratio is divided by it: very short ones show little.
PADDING = 4
# Distinct n-grams a task gathers before it hands their counts on.
GATHERED = 500_000
# Distinct expressions whose scores a task remembers.
REMEMBERED = 1_000_000
BINS_PER_UNIT = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of n-grams and, for unseen ones, of their contexts; and how scores are read.

    A text whose most toxic expression has ratio ``threshold`` scores 0.5;
    ``slope`` sets how fast scores leave 0.5.
    """

    seen: dict[str, float]
    unseen: dict[str, float]
    threshold: float = math.inf
    slope: float = 1.0


def ngrams(word: str, order: int = ORDER) -> list[str]:
    """Each character of ``^word$`` after the first, with up to ``order - 1`` characters before it."""
    w = f"^{word}$"
    return [w[max(0, i - order + 1) : i + 1] for i in range(1, len(w))]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: CRC-32 of its id, as text, divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``texts(text, toxic)`` as (gram, toxic, ordinary): expressions with the n-gram, by class.

    An expression counts once per text.  N-grams of texts without a label
    have rows too, with zero counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, list[int]] = {}

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array(list(grams), pa.string()),
                    pa.array([c[1] for c in grams.values()], pa.int64()),
                    pa.array([c[0] for c in grams.values()], pa.int64()),
                ],
                names=["gram", "toxic", "ordinary"],
            )
            grams.clear()
            return out

        for batch in batches:
            words: dict[int | None, Counter] = {0: Counter(), 1: Counter(), None: Counter()}
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words[label if label in (0, 1) else None].update(set(split_words(text or "")))
            for label, counts in words.items():
                for word, n in counts.items():
                    for g in ngrams(word.decode("utf-8", "replace")):
                        c = grams.setdefault(g, [0, 0])
                        if label is not None:
                            c[label] += n
            if len(grams) > GATHERED:
                yield flush()
        yield flush()

    counted = texts.select("text", "toxic").mapInArrow(run, "gram string, toxic bigint, ordinary bigint")
    return counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def likelihood_ratios(grams: DataFrame, discount: float = DISCOUNT) -> tuple[dict[str, float], dict[str, float]]:
    """Kneser-Ney log-likelihood ratios (toxic against ordinary) of n-grams and of contexts.

    The lower order is shared: in how many different n-grams of the corpus a
    character follows a shorter context.  Only n-grams and contexts of
    labelled texts have a ratio of their own, so the result is bounded by the
    labelled sample, whatever the size of the corpus.
    """
    gram = F.col("gram")
    grams = grams.select(
        "gram",
        "toxic",
        "ordinary",
        F.expr("left(gram, length(gram) - 1)").alias("context"),
        F.substring(gram, 2, ORDER).alias("short"),
        F.expr("substring(gram, 2, length(gram) - 2)").alias("short_context"),
    )
    followers = grams.groupBy("short").agg(F.count("*").alias("continued"), F.first("short_context").alias("short_context"))
    contexts = followers.groupBy("short_context").agg(F.sum("continued").alias("all_continued"))
    shared = followers.join(contexts, "short_context").select(
        "short", (F.col("continued") / F.col("all_continued")).alias("backoff")
    )
    totals = grams.groupBy("context").agg(
        *[F.sum(c).alias(f"{c}_total") for c in ("toxic", "ordinary")],
        *[F.count_if(F.col(c) > 0).alias(f"{c}_types") for c in ("toxic", "ordinary")],
    )
    labelled = grams.where("toxic + ordinary > 0").join(totals, "context").join(shared, "short")

    def likelihood(c: str) -> Column:
        total = F.col(f"{c}_total")
        own = F.greatest(F.col(c) - discount, F.lit(0.0)) + discount * F.col(f"{c}_types") * F.col("backoff")
        return F.when(total > 0, own / total).otherwise(F.col("backoff"))

    seen = labelled.select("gram", F.log(likelihood("toxic") / likelihood("ordinary")).alias("ratio"))

    def escape(c: str) -> Column:
        total = F.col(f"{c}_total")
        return F.when(total > 0, discount * F.col(f"{c}_types") / total).otherwise(1.0)

    unseen = totals.where("toxic_total + ordinary_total > 0").select(
        "context", F.log(escape("toxic") / escape("ordinary")).alias("ratio")
    )
    return ({r[0]: r[1] for r in seen.collect()}, {r[0]: r[1] for r in unseen.collect()})


def strongest_expressions(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``texts(..., text)`` with the text replaced by ``ratio`` of its most toxic expression (0 without words)."""
    sent = texts.sparkSession.sparkContext.broadcast((model.seen, model.unseen))

    def prepare():
        seen, unseen = sent.value
        known: dict[bytes, float] = {}

        def ratio(word: bytes) -> float:
            grams = ngrams(word.decode("utf-8", "replace"))
            total = 0.0
            for g in grams:
                r = seen.get(g)
                total += unseen.get(g[:-1], 0.0) if r is None else r
            return total / (len(grams) + PADDING)

        def strongest(text: str) -> float:
            words = set(split_words(text))
            for w in words:
                if w not in known:
                    known[w] = ratio(w)
            return max(map(known.__getitem__, words), default=0.0)

        def compute(batch: list[str]) -> dict[str, list]:
            out = []
            for text in batch:
                if len(known) > REMEMBERED:
                    known.clear()
                out.append(strongest(text))
            return {"ratio": out}

        return compute

    return map_texts(texts, prepare, "ratio double")


def choose_threshold(bins: list[tuple[int, int, int]]) -> tuple[float, float]:
    """(threshold, slope) from (bin, toxic texts, ordinary texts) of texts that the models have not seen.

    The threshold makes the fewest errors; of equally good ones it is the
    middle of the widest gap.
    """
    bins = sorted(bins)
    toxic = sum(t for _, t, _ in bins)
    errors = [toxic_below + ordinary_above for toxic_below, ordinary_above in _splits(bins)]
    if not toxic or not bins:
        return math.inf, 1.0
    edges = [bins[0][0] - 1, *[b for b, _, _ in bins], bins[-1][0] + 1]
    best = min(errors)
    gaps = [(edges[i + 1] - edges[i], -i) for i, e in enumerate(errors) if e == best]
    i = -max(gaps)[1]
    middle = (edges[i] + edges[i + 1]) / 2
    return (middle + 0.5) / BINS_PER_UNIT, 6.0 / max(0.1, (edges[i + 1] - edges[i]) / BINS_PER_UNIT)


def _splits(bins: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Toxic texts below and ordinary texts above each place between bins, first below all bins."""
    below, above = 0, sum(o for _, _, o in bins)
    yield below, above
    for _, t, o in bins:
        below, above = below + t, above - o
        yield below, above


def train(texts: DataFrame, labels: DataFrame, max_labelled: int = 200_000) -> ToxicityModel:
    """Fit both models and the threshold from ``texts(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``max_labelled`` labelled documents of each class are used, chosen
    by a hash; every fourth of them sets the threshold and the others train
    the models.  The shared backoff counts cover all texts.  Labels other than
    0 and 1 count as none.
    """
    chosen = None
    for value in (0, 1):
        rows = labels.where(F.col("toxic") == value).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        rows = rows.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
        chosen = rows if chosen is None else chosen.unionByName(rows)
    chosen = materialize(chosen.withColumn("tune", F.pmod(F.xxhash64("doc_id", F.lit("tune")), F.lit(4)) == 0))
    texts = texts.select("doc_id", "text")
    # The join keeps all texts; the labelled side has at most twice max_labelled rows.
    labelled = texts.join(F.broadcast(chosen), "doc_id", "left")
    for_counts = labelled.select("text", F.when(~F.col("tune"), F.col("toxic")).alias("toxic"))
    model = ToxicityModel(*likelihood_ratios(materialize(count_ngrams(for_counts))))
    tuning = texts.join(F.broadcast(chosen.where("tune")), "doc_id").select("toxic", "text")
    bins = (
        strongest_expressions(tuning, model)
        .groupBy(F.floor(F.col("ratio") * BINS_PER_UNIT).cast("int").alias("bin"))
        .agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0))
        .collect()
    )
    return ToxicityModel(model.seen, model.unseen, *choose_threshold([tuple(r) for r in bins]))


def score_texts(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``texts(..., text)`` with the text replaced by ``score`` (0 to 1); 0.5 and more is toxic.

    Null and empty texts score like texts of ordinary words.  Without any
    toxic training text every score is 0.
    """
    rated = strongest_expressions(texts, model)
    if math.isinf(model.threshold):
        return rated.withColumn("ratio", F.lit(0.0)).withColumnRenamed("ratio", "score")
    score = 1 / (1 + F.exp(-model.slope * (F.col("ratio") - model.threshold)))
    return rated.select(*[c for c in rated.columns if c != "ratio"], score.alias("score"))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without toxic texts, judged by models of ``docs`` and ``labels``; columns stay as they are."""
    scored = score_texts(docs.select(F.struct("*").alias("row"), "text"), train(docs, labels))
    return scored.where("score < 0.5").select("row.*")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from a score of 0.5).

    Labels of held-out documents take no part in training.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_texts(docs, train(docs, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
