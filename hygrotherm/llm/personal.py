"""Personal data in texts: patterns propose spans, checksums and ranges confirm them, context scores them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.llm.rows import map_texts
from hygrotherm.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: it would have started earlier, or the run is taken.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looks ahead only: upper-case words and numbers after an account number look like more groups of it.
IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)")
# Characters of the account numbers of every country that has them.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST",
        26: "DZ IR IS TR",
        27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}

# Words that make a span of the kind more likely when they stand nearby.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "bank", "account", "konto"),
}
CONTEXT_WORDS = {kind: re.compile(rf"\b(?:{'|'.join(map(re.escape, words))})\b", re.IGNORECASE) for kind, words in CONTEXT.items()}
# Confidence without context: how often the confirmed pattern alone is right.
CONFIDENCE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
NEARBY = 40


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(code: str) -> bool:
    """Whether a bank account number's check digits are right (remainder 1 of 97)."""
    moved = code[4:] + code[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> list[tuple[int, int]]:
    found, end, at = [], 0, text.find("@")
    least = 0
    while at >= 0:
        before = text[max(end, least) : at]
        start = at - (len(before) - len(before.rstrip(LOCAL_PART)))
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append((start, end))
        least = at + 1
        at = text.find("@", max(least, end))
    return found


def _octet(part: str) -> bool:
    short = part.lstrip("0")
    return len(short) <= 3 and int(short or 0) <= 255


def _accounts(text: str) -> list[tuple[int, int]]:
    """Places of bank account numbers, each ending where its country's length is reached."""
    found, end = [], 0
    for m in IBAN.finditer(text):
        if m.start() < end:
            continue
        groups = m[1].split(" ")
        for n in range(1, len(groups) + 1):
            code = "".join(groups[:n])
            if len(code) == IBAN_LENGTHS.get(code[:2]) and mod97(code):
                end = m.start() + len(code) + n - 1
                found.append((m.start(), end))
    return found


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all confirmed spans, by start and then by kind as listed in ``KINDS``.

    Matches of a kind are leftmost and do not overlap; one that fails its
    check is dropped without a second try inside it, except for account numbers.
    """
    spans = []
    if "@" in text:
        spans += [(s, 0, e) for s, e in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(map(_octet, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [
            (m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15
        ]
    spans += [(s, 4, e) for s, e in _accounts(text)]
    return [(s, e, KINDS[k]) for s, k, e in sorted(spans)]


def span_score(text: str, span: tuple[int, int, str]) -> float:
    """How sure a span is personal data: its kind's confidence, halfway to 1 with a context word nearby."""
    start, end, kind = span
    words, sure = CONTEXT_WORDS[kind], CONFIDENCE[kind]
    after = min(end + NEARBY + 1, len(text))
    # A word that the end of the search cuts is no whole word.
    near = words.search(text, max(0, start - NEARBY), start) or any(
        m.end() < after or after == len(text) for m in words.finditer(text, end, after)
    )
    return (1 + sure) / 2 if near else sure


def find_personal_data(texts: DataFrame) -> DataFrame:
    """``texts(..., text)`` with the text replaced by ``found``: spans with kind, place and score.

    A null or empty text has no spans.  Places are code points, end
    exclusive.  Every row, repeated ones included, is judged on its own.
    """

    def prepare():
        def compute(batch: list[str]) -> dict[str, list]:
            return {
                "found": [
                    [{"kind": s[2], "start": s[0], "end": s[1], "score": span_score(t, s)} for s in find_spans(t)]
                    for t in batch
                ]
            }

        return compute

    return map_texts(
        texts, prepare, "found array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the places, all places, the best score.

    One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256
    (of the comma-joined ``kind:start:end`` of those four kinds), spans (the
    same text for all kinds) and top_score (0 without spans).
    """
    found = F.col("found")
    base = F.filter(found, lambda x: x["kind"].isin(*BASE_KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[count(k) for k in BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(found).alias("spans"),
        F.coalesce(F.array_max(F.transform(found, lambda x: x["score"])), F.lit(0.0)).alias("top_score"),
    )
