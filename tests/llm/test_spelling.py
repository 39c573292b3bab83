"""Spelling variants against all pairs of words; the words and texts are made up."""

import random
import re
import zlib
from collections import Counter

import pytest

from hygrotherm.llm import spelling
from tests.llm.texts import documents, save


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(counts, ratio=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= ratio * counts[w] else None

    def root(w):
        return w if forms[w] is None else root(forms[w])

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


@pytest.mark.parametrize("alphabet", ["ab", "abcé", "aÿ😀"])
def test_groups_equal_all_pairs(spark, alphabet):
    pick = random.Random(len(alphabet))
    words = {"".join(pick.choices(alphabet, k=pick.choice([2, 3, 6, 7, 8, 9]))) for _ in range(250)}
    counts = {w: 5 ** pick.randrange(7) + pick.randrange(2) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    rows = spelling.group_variants(table).collect()
    assert len(rows) == len(counts)
    assert {(r["word"], r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == expected(counts)


def words_of(texts, one_in):
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % one_in == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


@pytest.mark.parametrize("texts", [
    [],
    [None, ""],
    [None, "", "Harbour harbour-HARBOUR ÉCLAIRS éclairs x", *["The harbour lighthouse eclairs glows over étoiles; × "] * 300,
     "harbour " * 20_000, "y" * 100_000],
])
def test_report(spark, scratch_dir, monkeypatch, texts):
    monkeypatch.setattr(spelling, "COUNTS_HELD", 3)
    save(documents(spark, texts), scratch_dir, "documents")
    rows = spelling.spelling_report(spark, scratch_dir, typo_one_in=7).collect()
    assert {tuple(r) for r in rows} == expected(words_of(texts, 7))
    assert bool(rows) == (len(texts) > 2)
