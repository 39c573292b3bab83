"""Secret scanning with an incremental ledger of text versions.

Every version of every text is addressed by its content: copies, renames and
reverts share one blob.  A ledger records which (blob, rule version) pairs
have been scanned and what was found, so a run scans only the pairs that the
ledger lacks, and findings are joined back to every path that has the blob.
Everything here is built from Spark column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.session import scratch_path
from hygrotherm.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """One kind of secret: a pattern and the least length of its ``group``.

    Raise ``version`` when the pattern or length changes, so that known blobs
    are scanned again for this rule alone.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNED = SecretRule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    least=6,
    group=2,
)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]+", least=20)
HEX_STRING = SecretRule("hex", r"[0-9a-f]{24,}", least=24)
HOSTING_TOKEN = SecretRule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}", least=40)
# Up to the END line; where that is missing, over header lines and long base64 runs, and a last line that may be short.
PRIVATE_KEY = SecretRule(
    "private_key",
    r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END (?:[A-Z]+ )?PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info): [^\r\n]*+)*+(?:[^A-Za-z0-9-]*+[A-Za-z0-9+/=]{20,}+)*+"
    r"(?:\r?\n[\x20\t]*+[A-Za-z0-9+/]++=*+(?=[\x20\t]*+(?:[\r\n]|\z)))?)",
    least=27,
    version=2,
)

BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_STRING)
RULES = (*BASE_RULES, HOSTING_TOKEN, PRIVATE_KEY)

FINDINGS = "array<struct<start: bigint, place: int, end: bigint, kind: string, version: int>>"
SALTS = 16
LEDGER_SCHEMA = f"blob_id string, rules array<string>, findings {FINDINGS}"


def _no_findings() -> Column:
    return F.array().cast(FINDINGS)


def _rule_findings(text: Column, rule: SecretRule, place: int) -> Column:
    """Places of a rule's leftmost, non-overlapping matches, in code points.

    Splitting by the pattern gives the texts between matches, so a match
    starts after the lengths of all earlier pieces and matches.
    """
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("secret"),
    )

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + x["gap"]
        end = start + x["size"]
        finding = F.struct(
            start.alias("start"),
            F.lit(place).alias("place"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.version).alias("version"),
        )
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(x["secret"] >= rule.least, F.concat(seen["found"], F.array(finding)))
            .otherwise(seen["found"])
            .alias("found"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("at"), _no_findings().alias("found"))
    found = F.aggregate(lengths, start, step, lambda seen: seen["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(_no_findings())


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """New ledger rows for the blobs of ``versions(blob_id, text)``.

    Copies of a blob are merged before the shuffle and scanned once.  A blob
    is scanned only with the rule versions that ``ledger`` lacks for it; one
    known to all rules gives no row.
    """
    blobs = versions.groupBy("blob_id").agg(F.first("text").alias("text"))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    if ledger is None:
        blobs = blobs.withColumn("rules", wanted)
    else:
        seen = ledger.groupBy("blob_id").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        blobs = (
            blobs.join(seen, "blob_id", "left")
            .withColumn("rules", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
            .where(F.size("rules") > 0)
        )
    found = [
        F.when(F.array_contains("rules", r.key), _rule_findings(F.col("text"), r, i)).otherwise(_no_findings())
        for i, r in enumerate(rules)
    ]
    return blobs.select("blob_id", "rules", F.array_sort(F.concat(*found)).alias("findings"))


def with_blob_id(texts: DataFrame) -> DataFrame:
    """``texts`` with null texts as empty ones and ``blob_id``, the SHA-256 of the text."""
    text = F.coalesce("text", F.lit(""))
    return texts.withColumn("text", text).withColumn("blob_id", F.sha2("text", 256))


def findings_by_path(
    paths: DataFrame, ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES, spread: list[str] | None = None
) -> DataFrame:
    """``paths(..., blob_id)`` with ``findings``: what the current rule versions found in the blob.

    One blob may stand under very many paths, so paths are spread over
    ``SALTS`` keys per blob, by a hash of the columns ``spread`` (all by default).
    Only blobs with findings are copied to each key.
    """
    keys = [r.key for r in rules]
    current = (
        ledger.select(
            "blob_id",
            F.filter("findings", lambda x: F.concat_ws("@", x["kind"], x["version"]).isin(keys)).alias("findings"),
        )
        .where(F.size("findings") > 0)
        .groupBy("blob_id")
        # Runs that scan at the same time can both add a blob; its findings count once.
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("findings")))).alias("findings"))
    )
    salted = current.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64(*(spread or [c for c in paths.columns if c != "blob_id"])), F.lit(SALTS)).cast("int")
    return paths.withColumn("salt", salt).join(salted, ["blob_id", "salt"], "left").drop("salt")


def update_ledger(versions: DataFrame, ledger_path: str | None = None, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan what the ledger folder lacks, append it there, and return the whole ledger.

    Repeating a run after a failure scans only what was not yet appended.
    Without a path the ledger is a new folder under the checkpoint folder.
    """
    spark = versions.sparkSession
    ledger_path = ledger_path or scratch_path(spark, "secret_ledger")
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    scan_unseen(versions, known, rules).write.mode("append").parquet(ledger_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def scan_texts(texts: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """``texts(doc_id, text)`` as (doc_id, findings), scanning each distinct text that the ledger lacks once.

    ``findings`` is null for a text without secrets.  Null texts count as
    empty; rows with a null or repeated ``doc_id`` each give their own row.
    """
    versions = with_blob_id(texts.select("doc_id", "text"))
    ledger = update_ledger(versions.select("blob_id", "text"), ledger_path)
    return findings_by_path(versions.select("doc_id", "blob_id"), ledger).select("doc_id", "findings")


def secret_report(spark: SparkSession, folder: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets of every document: counts by base rule, a digest of their places, and all places.

    One row per document: doc_id, n_assign, n_access, n_hex, base_sha256 (of
    the comma-joined ``kind:start:end`` of the three base rules) and spans
    (the same text for all rules).  Places are code points, end exclusive.
    Runs that name the same ledger folder scan only new texts and rules.
    """
    found = F.coalesce("findings", _no_findings())
    base = F.filter(found, lambda x: x["place"] < len(BASE_RULES))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(rule: SecretRule) -> Column:
        return F.size(F.filter(found, lambda x: x["kind"] == rule.kind)).cast("bigint").alias(f"n_{rule.kind}")

    return scan_texts(read_table(spark, folder, "documents"), ledger_path).select(
        "doc_id",
        *[count(r) for r in BASE_RULES],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(found).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", ledger_path: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns are kept.

    Overlapping findings are replaced by one mask.  Texts without secrets,
    null ones included, stay as they are.  Texts in the ledger are not scanned again.
    """
    versions = with_blob_id(docs.select("text"))
    ledger = update_ledger(versions, ledger_path)
    # Column names that the documents may have themselves are avoided by nesting the row.
    blob_id = F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob_id")
    # Spark does not hash maps.
    simple = [f"row.{f.name}" for f in docs.schema if "map<" not in f.dataType.simpleString()]
    rows = docs.select(F.struct("*").alias("row"), blob_id)
    joined = findings_by_path(rows, ledger, spread=simple)
    text = F.col("row.text")

    def step(seen: Column, x: Column) -> Column:
        gap = F.when(
            x["start"] >= seen["at"],
            F.concat(F.substring(text, seen["at"] + 1, x["start"] - seen["at"]), F.lit(mask)),
        ).otherwise("")
        return F.struct(
            F.greatest(seen["at"], x["end"]).cast("int").alias("at"), F.concat(seen["out"], gap).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    redacted = F.aggregate(
        F.transform("findings", lambda x: F.struct(x["start"].cast("int").alias("start"), x["end"].cast("int").alias("end"))),
        start,
        step,
        lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text))),
    )
    clean = F.when(F.col("findings").isNull(), text).otherwise(redacted)
    return joined.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
