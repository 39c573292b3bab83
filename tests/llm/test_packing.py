"""Packed sequences: every token once, no gaps, no overflow, and close to the fewest sequences possible."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hygrotherm.llm import packing
from tests.llm.texts import documents, save

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_plan(counts, capacity):
    runs, made = packing.plan_sequences(counts, capacity, sizes=16)
    placed, content = defaultdict(list), defaultdict(list)
    for length, rank, n, sequence, offset in runs:
        placed[length] += range(rank, rank + n)
        for s in range(sequence, sequence + n):
            content[s].append((offset, length))
    assert {n: sorted(r) for n, r in placed.items()} == {n: list(range(c)) for n, c in enumerate(counts) if c}
    assert set(content) <= set(range(made))
    for spans in content.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity
    return len(content)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=64, max_size=64))
def test_plans_place_every_piece(counts):
    counts[0] = 0
    check_plan(np.array(counts), 64)


def test_plan_is_close_to_the_fewest():
    pick = random.Random(3)
    counts = np.bincount([min(2047, int(pick.lognormvariate(6.5, 1)) + 1) for _ in range(20_000)], minlength=2048)
    runs, made = packing.plan_sequences(counts)
    assert made <= 1.01 * -(-int((counts * np.arange(2048)).sum()) // 2048) + 1
    assert len(runs) < 20_000


def test_same_ids_as_the_tokenizer_library():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as f:
        encode = packing.text_encoder(f.read())
    pick = random.Random(1)
    texts = ["".join(chr(pick.choice([32, 10, 39, pick.randrange(127), pick.randrange(0xD800)])) for _ in range(30)) for _ in range(2000)]
    texts += ["", "<|endoftext|>", "a <|endoftext|><|endoftext|> b <|endof", "  a \n\n b's", "\x00\x85"]
    texts += [" " * n + end for n in (49_999, 50_000, 2_000_000) for end in ("", "a")] + ["b" + "\n" * 1_000_000]
    assert [encode(t) for t in texts] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("texts", [[], [None, "", "word " * 9000, "a", "a<|endoftext|>b", " " * 2_000_000, *["some words " * i for i in range(1, 400)]]])
def test_report(spark, scratch_dir, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    save(documents(spark, texts), scratch_dir, "documents")
    rows = packing.packing_report(spark, scratch_dir, TOKENIZER).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert [r["start"] for r in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == 2048 for r in own[1:])
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in own)
    for spans in sequences.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[0] + a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))
        assert sum(n for _, n in spans) <= 2048
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= 1.03 * -(-total // 2048) + 1


def test_sequences_hold_the_tokens_of_their_documents(spark):
    with open(TOKENIZER, encoding="utf-8") as f:
        encoding = packing.byte_level_encoding(f.read())
    texts = [None, "a b", "some words " * 40, "longer than one sequence " * 900]
    rows = packing.pack_documents(documents(spark, texts), TOKENIZER).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [t for r in own for t in r["ids"]] == [*encoding.encode_ordinary(text or ""), 0]
        assert all(len(r["ids"]) == r["length"] for r in own)
