"""License statements in texts: named phrases, and blocks that contain most of a known notice.

A block is any run of words up to ``SPREAD`` times as long as the notice, so
line breaks, comment marks and a few words in between do not hide one.  The
notices are found by an exact set-similarity join.  Tokens are ordered by how
often the whole corpus has them; a text with a block that contains the
required share of a notice must have one of the notice's rarest tokens
(prefix filter), enough tokens of its own (length filter), and enough notice
tokens left after the first shared one (positional filter).  Only the blocks
of texts that pass all three are compared.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.llm.rows import map_texts
from hygrotherm.sources.tables import read_table

# License names as they are written out in running text, with the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of public license notices.
NOTICES = {
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    " General Public License as published by the Free Software Foundation, either version 3 of the License, or"
    " (at your option) any later version.",
    "apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
    " compliance with the License.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    ' associated documentation files (the "Software"), to deal in the Software without restriction',
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}

CONTAINMENT = 0.8
SPREAD = 2

# Bytes of words (digits, letters, all non-ASCII) with A-Z in lower case; every other byte separates words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def split_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


def _positions(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Starts of all places where the words of ``phrase`` stand one after another."""
    found, at, n = [], -1, len(phrase)
    for _ in range(words.count(phrase[0])):
        at = words.index(phrase[0], at + 1)
        if words[at : at + n] == phrase:
            found.append(at)
    return found


def token_frequencies(texts: DataFrame, tokens: set[bytes]) -> dict[bytes, int]:
    """How often each of the given tokens stands in the whole corpus."""

    def prepare():
        def compute(batch: list[str]) -> dict[str, list]:
            counts = (Counter(filter(tokens.__contains__, split_words(t))) for t in batch)
            return {"tokens": [[{"token": w.decode(), "count": n} for w, n in c.items()] for c in counts]}

        return compute

    found = map_texts(texts.select("text"), prepare, "tokens array<struct<token: string, count: bigint>>")
    counts = found.select(F.inline("tokens")).groupBy("token").agg(F.sum("count").alias("count"))
    return {r["token"].encode(): r["count"] for r in counts.collect()}  # one row per notice token at most


def fullest_blocks(words: list[bytes], tokens: set[bytes], least: int, width: int) -> list[tuple[int, int]]:
    """(first word, distinct tokens) of blocks of at most ``width`` words with ``least`` or more of ``tokens``.

    Of blocks that overlap, the first one with the most tokens is returned.
    """
    at = [i for i, w in enumerate(words) if w in tokens]
    seen: Counter[bytes] = Counter()
    found, end, first = [], -1, 0
    for i in at:
        seen[words[i]] += 1
        # A word that comes again later in the block is not needed at its start.
        while i - at[first] >= width or seen[words[at[first]]] > 1:
            seen[words[at[first]]] -= 1
            if not seen[words[at[first]]]:
                del seen[words[at[first]]]
            first += 1
        if len(seen) >= least:
            if at[first] > end:
                found.append((at[first], len(seen)))
                end = i
            elif len(seen) > found[-1][1]:
                found[-1] = (at[first], len(seen))
                end = i
    return found


def find_licenses(
    texts: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """``texts(..., text)`` with the text replaced by what was found in it.

    Adds n_words, phrases (label and first word of every phrase place) and
    notices (label, first word and share of every block that contains at least
    ``containment`` of a notice's distinct tokens).  Null and empty texts have
    no words and no findings; repeated rows are each judged.
    """
    wanted = [(p.encode().split(), label) for p, label in phrases.items()]
    sets = {label: set(split_words(t)) for label, t in notices.items()}
    widths = {label: SPREAD * len(split_words(t)) for label, t in notices.items()}
    frequency = token_frequencies(texts, set().union(*sets.values())) if sets else {}
    index: dict[bytes, list[tuple[str, int]]] = {}
    least = {label: math.ceil(containment * len(s) - 1e-9) for label, s in sets.items()}
    for label, tokens in sets.items():
        ordered = sorted(tokens, key=lambda w: (frequency.get(w, 0), w))
        for place, w in enumerate(ordered[: len(ordered) - least[label] + 1]):
            index.setdefault(w, []).append((label, len(ordered) - place))

    def prepare():
        rare = set(index)

        def contained(words: list[bytes], have: set[bytes]) -> list[dict]:
            left: dict[str, int] = {}  # most notice tokens that the text can still share
            for w in rare & have:
                for label, rest in index[w]:
                    left[label] = max(left.get(label, 0), rest)
            return [
                {"label": label, "word": at, "share": shared / len(sets[label])}
                for label, most in sorted(left.items())
                if min(most, len(have), len(sets[label] & have)) >= least[label]
                for at, shared in fullest_blocks(words, sets[label], least[label], widths[label])
            ]

        def compute(batch: list[str]) -> dict[str, list]:
            n_words, named, noticed = [], [], []
            for text in batch:
                words = split_words(text)
                have = set(words)
                n_words.append(len(words))
                named.append(
                    [
                        {"label": label, "word": at}
                        for phrase, label in wanted
                        if have.issuperset(phrase)
                        for at in _positions(words, phrase)
                    ]
                )
                noticed.append(contained(words, have))
            return {"n_words": n_words, "phrases": named, "notices": noticed}

        return compute

    return map_texts(
        texts,
        prepare,
        "n_words bigint, phrases array<struct<label: string, word: bigint>>, "
        "notices array<struct<label: string, word: bigint, share: double>>",
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of every document.

    One row per document: doc_id, n_words, n_base (places of named phrases),
    first_word and last_word (smallest and largest start of those places),
    base_labels, labels (with those of contained notices) and score: 1 with a
    named phrase, else the largest contained share of a notice, else 0.
    """
    found = find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    starts = F.transform("phrases", lambda x: x["word"])
    base = F.transform("phrases", lambda x: x["label"])
    noticed = F.transform("notices", lambda x: x["label"])

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, noticed)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0)))
        .alias("score"),
    )
