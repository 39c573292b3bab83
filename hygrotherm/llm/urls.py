"""Judging web addresses: host and path rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled addresses.  All of it runs
as DataFrame operations and Spark's own machine-learning stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Verdict for a host with all its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)

# Made-up site names that are typical of pages to block, and of ordinary ones.
BLOCKED_NAMES = """
    casino-bonus lucky-casino online-slots poker-jackpot bet-and-win sports-betting cheap-pills discount-pharmacy
    weight-loss-pills miracle-diet payday-loans fast-cash-loans free-prizes win-a-phone adult-cams hot-singles
    ads-server click-track popup-ads track-pixel banner-ads replica-watches fake-bags crack-keygen free-warez
    torrent-movies
""".split()
ORDINARY_NAMES = """
    city-library garden-notes science-museum river-history cooking-school mountain-weather open-data math-lessons
    music-archive local-news health-service bird-watching travel-diary film-reviews language-course chess-club
    university-press public-radio software-manual book-shop art-gallery train-times farm-market poetry-corner
    school-project old-maps
""".split()


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """A small table (url, blocked) to train on: each name under several hosts and paths.

    Ordinary names have more of them, so an address that looks like neither kind is allowed.
    """
    places = ("https://{}.example.com/en/12", "http://www.{}.example.org/", "https://blog.{}.example.net/de/7.html",
              "https://m.{}.example.org/fr/345", "http://{}.example.net/es/68")
    more = ("http://{}.org/x", "https://{}.info/", "http://{}.net/a/1", "https://a.{}.com/y", "http://{}.edu/b")
    rows = [(p.format(n), True) for n in BLOCKED_NAMES for p in places]
    rows += [(p.format(n), False) for n in ORDINARY_NAMES for p in places + more]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest rule that fits, as (name, verdict), or null."""
    out = F.lit(None).cast("struct<name: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _with_ngrams(urls: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Adds ``grams``: character n-grams of ``^host/path$`` for each size."""
    chars = F.split(F.concat(F.lit("^"), "host", "path", F.lit("$")), "")
    urls = urls.withColumn("chars", F.filter(chars, lambda c: c != ""))
    for n in sizes:
        urls = NGram(n=n, inputCol="chars", outputCol=f"grams_{n}").transform(urls)
    grams = [f"grams_{n}" for n in sizes]
    return urls.withColumn("grams", F.concat(*grams)).drop("chars", *grams)


def train_url_model(
    labelled: DataFrame,
    max_rows: int = 20_000,
    features: int = 1 << 14,
    sizes: tuple[int, ...] = (3, 4, 5),
) -> PipelineModel | None:
    """Fit the classifier on ``labelled(host, path, blocked)``; None without any labelled row.

    At most ``max_rows`` distinct addresses are used, chosen by a hash, so
    the cost of training does not grow with the table of labels.
    """
    rows = labelled.select("host", "path", F.col("blocked").cast("double").alias("label")).dropna()
    rows = rows.groupBy("host", "path").agg(F.round(F.avg("label")).alias("label"))
    rows = rows.orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_rows)
    rows = _with_ngrams(rows, sizes).select("grams", "label").persist()
    if rows.isEmpty():
        return None
    model = Pipeline(
        stages=[
            HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features"),
            LogisticRegression(maxIter=30, regParam=1e-3),
        ]
    ).fit(rows)
    rows.unpersist()
    return model


def judge_urls(
    urls: DataFrame,
    labelled: DataFrame | None = None,
    rules: tuple[UrlRule, ...] = RULES,
    sizes: tuple[int, ...] = (3, 4, 5),
    max_training_rows: int = 20_000,
) -> DataFrame:
    """``urls(page_id, url)`` as (page_id, host, path, rule, verdict, block_score).

    The longest fitting rule decides; addresses without one are blocked when
    the classifier gives ``block_score`` 0.5 or more.  ``labelled(url,
    blocked)`` trains it, by default :func:`labelled_addresses`, so a verdict
    does not depend on the other rows of ``urls``.  With no labelled address
    at all, addresses without a rule are allowed.  Null and malformed
    addresses have an empty host and path; repeated rows have equal verdicts.
    """
    rows = urls.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = rows.withColumn("match", match_rule(F.col("host"), F.col("path"), rules))
    labelled = labelled_addresses(urls.sparkSession) if labelled is None else labelled
    labels = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "blocked")
    model = train_url_model(labels, max_training_rows, sizes=sizes)
    if model is None:
        scored = rows.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(_with_ngrams(rows, sizes))
        scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("match.name").alias("rule"),
        F.coalesce("match.verdict", learned).alias("verdict"),
        "block_score",
    )


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the address of every page: page_id, host, path, rule, verdict, block_score."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
