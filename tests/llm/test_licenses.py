"""License phrases against a word-by-word search, and notices against every possible comparison."""

import math
import random
import re
import textwrap

from hygrotherm.llm import licenses
from tests.llm.texts import documents, save

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def phrase_places(text):
    found, have = [], words(text)
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(have)) if have[i : i + len(p)] == p]
    return sorted(found)


def notices(text):
    found = set()
    for line in (text or "").split("\n"):
        for label, notice in licenses.NOTICES.items():
            wanted = set(words(notice))
            if len(wanted & set(words(line))) >= math.ceil(licenses.CONTAINMENT * len(wanted) - 1e-9):
                found.add(label)
    return found


def sample_texts():
    pick = random.Random(5)
    texts = [None, "", "CC BY-NC 4.0", "cc\nby cc by", "É MIT-License! mit license", "Apache License " * 3000]
    for notice in licenses.NOTICES.values():
        tokens = notice.split()
        for keep in (1.0, 0.9, 0.8, 0.75, 0.5):
            kept = [w for w in tokens if pick.random() < keep]
            pick.shuffle(kept)
            texts.append("Other words first.\n" + " ".join(kept + ["and", "more"]) + "\nLast line")
    return texts


def test_report(spark, scratch_dir):
    texts = sample_texts()
    save(documents(spark, texts), scratch_dir, "documents")
    rows = licenses.license_report(spark, scratch_dir).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for r, text in zip(rows, texts, strict=True):
        places = phrase_places(text)
        labels = {label for _, label in places}
        assert r["n_words"] == len(words(text)) and r["n_base"] == len(places)
        assert (r["first_word"], r["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted(labels))
        assert r["labels"] == ",".join(sorted(labels | notices(text)))
        assert 0 <= r["score"] <= 1
    assert any(set(r["labels"].split(",")) - set(r["base_labels"].split(",")) - {""} for r in rows)


def test_wrapped_notices(spark):
    texts, labels = [], []
    for label, notice in licenses.NOTICES.items():
        for mark in ("", " * ", "# ", "// ", "REM "):
            lines = textwrap.wrap(notice, 60)
            texts.append("int x;\n\n" + "\n".join(mark + line for line in [*lines, "", *lines]) + "\nint y;")
            labels.append(label)
    # All words of a notice, but too far apart to be one.
    texts.append(" ".join(w + " other words" * 9 for w in licenses.NOTICES["bsd"].split()))
    rows = licenses.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[(n["label"], n["share"]) for n in r["notices"]] for r in rows] == [[(x, 1.0)] * 2 for x in labels] + [[]]


def test_blocks_against_every_window():
    pick = random.Random(8)
    tokens = {b"a", b"b", b"c", b"d", b"e"}
    for _ in range(2000):
        words = [pick.choice([b"a", b"b", b"c", b"d", b"e", b"x", b"y"]) for _ in range(pick.randrange(40))]
        most = max((len(tokens & set(words[i : i + 7])) for i in range(len(words))), default=0)
        found = licenses.fullest_blocks(words, tokens, 4, 7)
        assert max((n for _, n in found), default=0) == (most if most >= 4 else 0)
        assert all(len(tokens & set(words[at : at + 7])) >= n for at, n in found)


def test_empty_table(spark, scratch_dir):
    save(documents(spark, []), scratch_dir, "documents")
    assert licenses.license_report(spark, scratch_dir).count() == 0
