"""Toxicity scores: held-out accuracy, the smoothing against a plain computation, and odd inputs."""

import math
import random
import zlib
from collections import Counter, defaultdict

from hygrotherm.llm import toxicity
from tests.llm.texts import documents, save

SYLLABLES = ["ba", "ne", "ti", "lo", "ru", "sa", "mi", "ke"]


def corpus(n, seed=1):
    """Made-up words of random syllables; toxic texts hold a made-up insult with a random ending."""
    pick = random.Random(seed)

    def word():
        return "".join(pick.choice(SYLLABLES) for _ in range(pick.randrange(1, 5)))

    texts, toxic = [], []
    for i in range(n):
        words = [word() for _ in range(pick.choice([5, 30, 800]))]
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            words[pick.randrange(len(words))] = "zorg" + word()
        texts.append(" ".join(words))
    return texts, toxic


def test_held_out_accuracy(spark, scratch_dir):
    texts, toxic = corpus(800)
    texts += [None, ""]
    save(documents(spark, texts), scratch_dir, "documents")
    rows = [(i, 1, t) for i, t in enumerate(toxic)] + [(5000, 1, 1), (801, 1, None)]
    labels = spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
    save(labels, scratch_dir, "labels")
    scored = toxicity.toxicity_report(spark, scratch_dir).collect()
    assert len(scored) == len(texts)
    for r in scored:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)
    held = [r for r in scored if r["held_out"] and r["doc_id"] < 800]
    assert sum(r["predicted"] == toxic[r["doc_id"]] for r in held) >= 0.98 * len(held)
    assert [r["predicted"] for r in scored if r["doc_id"] >= 800] == [0, 0]


def test_ratios_equal_a_plain_computation(spark):
    texts, toxic = corpus(60, seed=2)
    labels = [t if i % 3 else None for i, t in enumerate(toxic)]
    counts = toxicity.count_ngrams(spark.createDataFrame(list(zip(texts, labels)), "text string, toxic int"))
    seen, unseen = toxicity.likelihood_ratios(counts)
    own, every = [Counter(), Counter()], set()
    for text, label in zip(texts, labels):
        for w in set(text.split()):
            for g in toxicity.ngrams(w):
                every.add(g)
                if label is not None:
                    own[label][g] += 1
    continued, contexts = Counter(g[1:] for g in every), Counter(g[1:-1] for g in every)
    followers = [defaultdict(list) for _ in own]
    for c, f in zip(own, followers):
        for g, n in c.items():
            f[g[:-1]].append(n)

    def likelihood(label, g):
        back = continued[g[1:]] / contexts[g[1:-1]]
        n = followers[label][g[:-1]]
        if not n:
            return back
        return (max(own[label][g] - 0.75, 0) + 0.75 * len(n) * back) / sum(n)

    assert set(seen) == set(own[0]) | set(own[1])
    for g, ratio in seen.items():
        assert math.isclose(ratio, math.log(likelihood(1, g) / likelihood(0, g)), abs_tol=1e-9)
    assert set(unseen) == {g[:-1] for g in seen}


def test_no_labels_and_no_documents(spark, scratch_dir):
    save(documents(spark, ["some text", None]), scratch_dir, "documents")
    save(spark.createDataFrame([], "doc_id bigint, quality int, toxic int"), scratch_dir, "labels")
    assert [r["score"] for r in toxicity.toxicity_report(spark, scratch_dir).collect()] == [0.0, 0.0]
    save(documents(spark, []), scratch_dir, "documents")
    assert toxicity.toxicity_report(spark, scratch_dir).count() == 0


def test_threshold_is_the_middle_of_the_widest_best_gap():
    threshold, _ = toxicity.choose_threshold([(0, 0, 9), (10, 0, 3), (90, 4, 0), (95, 2, 0)])
    assert 0.45 < threshold < 0.55
    assert toxicity.choose_threshold([(0, 0, 9)])[0] == math.inf
