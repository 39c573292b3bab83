"""Source mixes against budgets shared out step by step; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hygrotherm.llm import mixing
from tests.llm.texts import save

DOCS = "doc_id bigint, source string, text string, size int, target string"


def budgets(sizes, volume=1.5, most=2):
    """Shares of all words by weight 3, 1, 2 in turn; excess over a cap is handed on until none is left."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, rest = {}, set(names), volume * sum(sizes.values())
    while left:
        share = {s: rest * weight[s] / sum(weight[t] for t in left) for s in left}
        over = {s for s in left if share[s] >= most * sizes[s]}
        if not over:
            return target | share
        target |= {s: most * sizes[s] for s in over}
        rest -= sum(target[s] for s in over)
        left -= over
    return target


def sample(n):
    pick = random.Random(n)
    sources = ["big", "big", "big", "a", "Ä", "b c", "", None, "tiny", "empty"]
    rows = []
    for i in range(n):
        source = pick.choice(sources)
        words = 0 if source == "empty" else 1 if source == "tiny" else int(pick.lognormvariate(3, 1.5))
        rows.append((i, source, pick.choice([" ", "\n", "\t  "]).join(["word"] * words) if words or i % 2 else None))
    return rows + rows[:20]  # repeated rows


@pytest.mark.parametrize("n", [0, 1, 40, 3000])
def test_report(spark, scratch_dir, n):
    rows = sample(n)
    save(spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS), scratch_dir, "documents")
    labels = [(i, i % 2) for i in range(0, n, 3)]
    save(spark.createDataFrame(labels, "doc_id bigint, quality int"), scratch_dir, "labels")
    found = mixing.mixing_report(spark, scratch_dir).collect()
    sizes, source_of = Counter(), {}
    for i, source, text in rows:
        source_of[i] = source
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    wanted, taken = budgets(sizes), defaultdict(int)
    for r in found:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(wanted[source])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)
    assert Counter(map(tuple, found)) == Counter(map(tuple, mixing.mixing_report(spark, scratch_dir).collect()))


def test_epochs_come_first_and_quality_counts(spark):
    rows = [(i, "s" if i % 4 else "t", 2, "x") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, target string")
    weights = spark.createDataFrame([("s", 1.0), ("t", 1.0), ("unseen", 5.0)], "source string, weight double")
    good = F.when(F.col("doc_id") % 3 == 0, 4.0)
    found = mixing.mix_sources(docs, weights, good, volume=0.8).collect()
    by_source = defaultdict(list)
    for r in found:
        by_source[r["source"]].append(r)
    # 't' is asked for more than it has: every document once, and some twice.
    assert {r["taken"] for r in by_source["t"]} == {2, 4}
    assert {r["taken"] for r in by_source["s"]} <= {0, 1, 2}
    share = {good: sum(r["taken"] > 0 for r in by_source["s"] if (r["doc_id"] % 3 == 0) == good) for good in (True, False)}
    assert share[True] / 2000 > 1.3 * share[False] / 4000


def test_texts_of_a_mix(spark):
    docs = spark.createDataFrame([(1, "a\tb  c", 3, 7), (2, "d e", 2, 0), (3, "f", 1, 1)], "doc_id int, text string, size bigint, taken bigint")
    rows = sorted((r["doc_id"], r["repeat"], r["text"]) for r in mixing.mixed_texts(docs).collect())
    assert rows == [(1, 0, "a\tb  c"), (1, 1, "a\tb  c"), (1, 2, "a"), (3, 0, "f")]
