"""Personal data spans against the plain regular expressions they are defined by."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hygrotherm.llm import personal
from tests.llm.texts import documents, save

# Made-up addresses and numbers; the card numbers are well-known test numbers.
TEXTS = [
    None,
    "",
    "mail a.b@c.org, or a@b@c.de and x@y; a@b.c_d@e.f",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 and 5500005555555559",
    "call +49 (30) 123-4567 . or +1 2",
    "host 10.0.0.1 and 1.2.3.4.5.6.7.8 and 256.1.1.1 and 0001.2.3.4 and " + "9" * 5000 + ".1.1.1",
    "IBAN DE89 3704 0044 0532 0130 00 é😀 a@b.co",
    "@" * 20_000 + "1" * 20_000,
]


def plain(text):
    """The four kinds by their defining patterns, one finditer each."""
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            spans.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def base(text):
    kinds = personal.KINDS
    return sorted((s, kinds.index(k), e) for s, e, k in personal.find_spans(text) if k in personal.BASE_KINDS)


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="aé@.-_+ ()0145", max_size=60))
def test_generated_texts(text):
    assert base(text) == plain(text)


@pytest.mark.parametrize("text", [t for t in TEXTS if t and len(t) < 6000])
def test_chosen_texts(text):
    assert base(text) == plain(text)


# Published example numbers, not real accounts.
@pytest.mark.parametrize(
    "number",
    [
        "ES91 2100 0418 4502 0005 1332",
        "ES9121000418450200051332",
        "BE68 5390 0754 7034",
        "AT61 1904 3002 3457 3201",
        "SE45 5000 0000 0583 9825 7466",
        "DE89 3704 0044 0532 0130 00",
    ],
)
@pytest.mark.parametrize("after", ["", " BIC CAIXESBB", " EUR", " 1500 EUR", " 2024", " NL91 ABNA 0417 1643 00"])
def test_account_numbers_end_at_their_length(number, after):
    spans = [(s, e) for s, e, kind in personal.find_spans("REF AB12 " + number + after) if kind == "iban"]
    assert spans[0] == (9, 9 + len(number))
    assert len(spans) == 1 + ("NL91" in after)


def test_report(spark, scratch_dir):
    save(documents(spark, TEXTS), scratch_dir, "documents")
    rows = personal.personal_data_report(spark, scratch_dir).orderBy("doc_id").collect()
    for r, text in zip(rows, TEXTS, strict=True):
        spans = plain(text or "") if r["doc_id"] < 7 else []
        joined = ",".join(f"{personal.KINDS[k]}:{s}:{e}" for s, k, e in spans)
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in personal.BASE_KINDS] == [sum(x[1] == i for x in spans) for i in range(4)]
    assert "iban:5:32" in rows[6]["spans"] and rows[6]["top_score"] > 0.9


def test_empty_table(spark, scratch_dir):
    save(documents(spark, []), scratch_dir, "documents")
    assert personal.personal_data_report(spark, scratch_dir).count() == 0


@pytest.mark.parametrize(("text", "score"), [
    ("server 10.1.2.3", 0.8), ("10.1.2.3 is the IP", 0.8), ("recipe shipped 10.1.2.3 ships", 0.6),
    ("10.1.2.3" + " " * 38 + "ipad", 0.6), ("10.1.2.3" + " " * 38 + "ip", 0.8), ("10.1.2.3" + " " * 38 + "ip ad", 0.8),
])
def test_context_words_are_whole_words(text, score):
    (span,) = personal.find_spans(text)
    assert personal.span_score(text, span) == pytest.approx(score)
