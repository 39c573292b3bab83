"""Text quality by hierarchical empirical Bayes.

A classifier judges each text on its own.  Its verdicts are averaged per host
and per path within the host, and these averages are shrunk: a path towards its
host, a host towards all texts, the more so the fewer texts they have and the
more alike such groups are altogether.  What a text's origin says is then added
to what the text says, on the log-odds scale.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.llm.rows import map_texts
from hygrotherm.session import materialize
from hygrotherm.sources.tables import read_table

FEATURES = ("symbols", "capitals", "digits", "repeated_words", "repeated_lines", "variety", "word_length", "size")
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def text_features(text: str) -> list[float]:
    """Shares of symbols, capitals, digits, immediately repeated words and repeated lines; variety; sizes."""
    data = text.encode("utf-8", "replace")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, size = max(1, len(words)), max(1, len(data))

    def share(characters: bytes) -> float:
        return 1 - len(data.translate(None, characters)) / size if data else 0.0

    return [
        share(_SYMBOLS),
        share(_CAPITALS),
        share(_DIGITS),
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        math.log1p(len(set(words))) / math.log1p(n),
        min(50.0, len(data) / n),
        math.log1p(len(words)),
    ]


def with_features(texts: DataFrame) -> DataFrame:
    """``texts(..., text)`` with the text replaced by its ``features``."""

    def prepare():
        return lambda batch: {"features": [text_features(t) for t in batch]}

    return map_texts(texts, prepare, "features array<double>")


def log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def train_classifier(rated: DataFrame, labels: DataFrame, max_labelled: int = 50_000) -> tuple[list[float], float]:
    """Weights and intercept from ``rated(doc_id, features)`` and ``labels(doc_id, quality)``.

    At most ``max_labelled`` labelled texts are used, chosen by a hash.  With
    labels of one kind only, or none, all texts count as good.
    """
    chosen = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = materialize(rated.select("doc_id", "features").join(F.broadcast(materialize(chosen)), "doc_id"))
    if rows.select("label").distinct().count() < 2:
        return [0.0] * len(FEATURES), 5.0
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(
        rows.select("label", *[F.col("features")[i].alias(name) for i, name in enumerate(FEATURES)])
    )
    model = LogisticRegression(featuresCol="vector", maxIter=50, regParam=1e-3).fit(rows)
    return model.coefficients.toArray().tolist(), model.intercept


def prior_strength(groups: DataFrame, parent: Column) -> float:
    """How many texts the prior of the groups ``groups(n, total, ...)`` counts as.

    As many as make the spread of the groups' averages, less the chance part
    of it, come out right.
    """
    mean = F.col("total") / F.col("n")
    chance = parent * (1 - parent) / F.col("n")
    spread, noise, level = groups.agg(
        F.avg((mean - parent) ** 2), F.avg(chance), F.avg(parent * (1 - parent))
    ).first() or (0, 0, 0)
    between = max((spread or 0.0) - (noise or 0.0), 1e-6)
    return min(max((level or 0.0) / between - 1, 1.0), 1e6)


def posterior(total: Column, n: Column, strength: float, parent: Column) -> Column:
    """Mean of a group with ``n`` texts, drawn towards its parent's."""
    return (total + strength * parent) / (n + strength)


def rate_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``texts(doc_id, host, path, text)`` as (doc_id, evidence, host_quality, path_quality, score).

    ``evidence`` is the classifier's probability that the text is good,
    ``score`` the same with the other texts of its origin taken into account.  Null hosts and
    paths are groups of their own; null and empty texts are judged like any
    other; every row counts.
    """
    texts = texts.select(
        "doc_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "text"
    )
    rated = materialize(with_features(texts))
    weights, intercept = train_classifier(rated, labels)
    margin = F.lit(intercept)
    for i, w in enumerate(weights):
        margin = margin + w * F.col("features")[i]
    judged = rated.select("doc_id", "host", "path", (1 / (1 + F.exp(-margin))).alias("evidence"))
    paths = materialize(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("total")))
    everywhere = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    host_strength = prior_strength(hosts, F.lit(everywhere))
    host_quality = posterior(F.col("total"), F.col("n"), host_strength, F.lit(everywhere))
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("total").alias("host_total"), host_quality.alias("host_quality"))
    # Written out, so that the texts of a very large host can be split over tasks in the join.
    paths = materialize(paths.join(hosts, "host"))
    path_strength = prior_strength(paths, F.col("host_quality"))
    path_quality = posterior(F.col("total"), F.col("n"), path_strength, F.col("host_quality"))
    placed = judged.join(paths.withColumn("path_quality", path_quality), ["host", "path"])
    # What a text's origin says about it comes from the other texts there.
    own = F.col("evidence")
    host_prior = posterior(F.col("host_total") - own, F.col("host_n") - 1, host_strength, F.lit(everywhere))
    prior = posterior(F.col("total") - own, F.col("n") - 1, path_strength, host_prior)
    odds = log_odds(own) + log_odds(prior) - log_odds(F.lit(everywhere))
    return placed.select("doc_id", "evidence", "host_quality", "path_quality", (1 / (1 + F.exp(-odds))).alias("score"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, evidence, host_quality, path_quality, score and kept (score of 0.5 or more).

    A document's source is its host, and its language within the source its path.
    """
    docs = read_table(spark, folder, "documents")
    texts = docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), "text")
    return rate_texts(texts, read_table(spark, folder, "labels")).withColumn("kept", F.col("score") >= 0.5)
