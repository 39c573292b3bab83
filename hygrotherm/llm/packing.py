"""Packing tokenized documents into training sequences of a fixed length.

Which documents share a sequence follows from how many pieces there are of
each length, a table of at most ``capacity`` rows, so the plan is made once on
the driver and costs the same for any corpus.  Large lengths are rounded up
within groups of equally many pieces, configurations of those few sizes are
chosen and repeated, actual pieces take the places of the rounded ones, and
small pieces fill what is left, tightest space first.  Spark then ranks the
pieces within each length and looks up each one's place.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hygrotherm.llm.rows import map_texts
from hygrotherm.session import materialize
from hygrotherm.sources.tables import read_table

CAPACITY = 2048
SIZES = 512  # groups that large lengths are rounded into
SMALL = 8  # pieces below capacity / SMALL fill gaps
SHARDS = 64  # parts that pieces of one length are ranked in
LONG_SPACE = 50_000  # characters of white space in a row

# How byte-level vocabularies split text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(tokenizer_json: str):
    """A fast encoder with the ids of a byte-level BPE tokenizer file.

    Such files write each byte as a printable character: printable Latin-1
    bytes stand for themselves, the others for the characters from U+0100 on.
    Ids follow the order of merges, which makes them the ranks the encoder
    needs.  Names of added tokens are ordinary text to it; see :func:`text_encoder`.
    """
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(tokenizer_json)
    special = {t["content"] for t in vocabulary["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def text_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """A function from texts to the ids that the tokenizer library gives, without special tokens around them.

    The fast encoder does most texts.  Those that name an added token, and
    those with white space too long for its pattern, go to the library itself.
    """
    from tokenizers import Tokenizer

    encoding = byte_level_encoding(tokenizer_json)
    library = functools.cache(lambda: Tokenizer.from_str(tokenizer_json))
    added = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
    long_space = re.compile(r"\s{%d}" % LONG_SPACE)

    def encode(text: str) -> list[int]:
        if any(name in text for name in added) or len(text) >= LONG_SPACE and long_space.search(text):
            return library().encode(text, add_special_tokens=False).ids
        return encoding.encode_ordinary(text)

    return encode


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """``docs(doc_id, text)`` as pieces (doc_id, piece, start, length, ids).

    A document is its text's ids and ``end_id``; a null text is an empty one.
    Only documents of more than ``capacity`` ids are cut, into full pieces
    after a first one that takes the rest.  The tokenizer file is read on the
    driver and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def prepare():
        encode = text_encoder(sent.value)

        def pieces(text: str) -> list[dict]:
            ids = np.array([*encode(text), end_id], dtype=np.int32)
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
            return [{"start": a, "length": b - a, "ids": ids[a:b]} for a, b in zip(cuts, cuts[1:], strict=False)]

        return lambda batch: {"pieces": [pieces(t) for t in batch]}

    cut = map_texts(
        docs.select("doc_id", "text"), prepare, "pieces array<struct<start: bigint, length: bigint, ids: array<int>>>"
    )
    return cut.select("doc_id", F.posexplode("pieces").alias("piece", "p")).select("doc_id", "piece", "p.*")


def _groups(counts: np.ndarray, least: int, sizes: int) -> list[tuple[int, int]]:
    """(lowest, highest length) of at most ``sizes`` groups of about equally many pieces, all of ``least`` or longer."""
    lengths = np.flatnonzero(counts[least:]) + least
    if not len(lengths):
        return []
    seen = np.cumsum(counts[lengths])
    group = (seen - 1) * sizes // seen[-1]
    return [(int(lengths[group == g][0]), int(lengths[group == g][-1])) for g in np.unique(group)]


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> list[int]:
    """Sizes (by index) that together with ``first`` fill a sequence best, using no more of each than are left."""
    room = capacity - sizes[first]
    reached = np.zeros(room + 1, dtype=bool)
    reached[0] = True
    added = np.full(room + 1, -1)  # the item that first completed each sum; earlier items completed the rest
    for i in range(first, -1, -1):
        size = sizes[i]
        for _ in range(min(left[i], room // size)):
            new = reached[: room + 1 - size] & ~reached[size:]
            if not new.any():
                break
            added[size:][new] = i
            reached[size:] |= new
    chosen, total = [first], int(np.flatnonzero(reached)[-1])
    while total:
        chosen.append(int(added[total]))
        total -= sizes[chosen[-1]]
    return chosen


class _Pieces:
    """Pieces of a range of lengths, handed out longest first as runs (length, first rank, count)."""

    def __init__(self, counts: np.ndarray, low: int, high: int):
        self.runs = [[n, 0, int(counts[n])] for n in range(low, high + 1) if counts[n]]

    def take(self, most: int) -> tuple[int, int, int]:
        run = self.runs[-1]
        n = min(most, run[2])
        out = (run[0], run[1], n)
        run[1], run[2] = run[1] + n, run[2] - n
        if not run[2]:
            self.runs.pop()
        return out


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY, sizes: int = SIZES) -> tuple[list[tuple], int]:
    """Places for all pieces shorter than ``capacity``, from how many there are of each length.

    Returns runs (length, first rank, count, first sequence, offset): pieces
    of that length with ranks from the first one on go to as many consecutive
    sequences, all at that offset.  Also returns the number of sequences.
    """
    small = capacity // SMALL
    counts = np.asarray(counts, dtype=np.int64)
    groups = _groups(counts[:capacity], small, sizes)
    stock = [_Pieces(counts, low, high) for low, high in groups]
    left = [int(counts[low : high + 1].sum()) for low, high in groups]
    rounded = [high for _, high in groups]
    runs: list[tuple] = []
    space: dict[int, list[list[int]]] = {}  # free tokens: runs of sequences (first, count)
    made = 0
    for first in range(len(groups) - 1, -1, -1):
        while left[first]:
            chosen = _fullest(rounded, [n - (i == first) for i, n in enumerate(left)], first, capacity)
            repeat = min(left[i] // chosen.count(i) for i in set(chosen))
            for i in set(chosen):
                left[i] -= repeat * chosen.count(i)
            # Actual pieces take the rounded places; sequences with equal contents stay one run.
            open_runs = [(made, repeat, 0)]
            made += repeat
            for i in chosen:
                filled = []
                for start, n, used in open_runs:
                    while n:
                        length, rank, got = stock[i].take(n)
                        runs.append((length, rank, got, start, used))
                        filled.append((start, got, used + length))
                        start, n = start + got, n - got
                open_runs = filled
            for start, n, used in open_runs:
                space.setdefault(capacity - used, []).append([start, n])
    free = sorted(space)
    for length in range(small - 1, 0, -1):
        rank, n = 0, int(counts[length])
        while n:
            at = bisect_left(free, length)
            if at == len(free):  # no space: new sequences, filled with pieces of this length
                per = capacity // length
                new = -(-n // per)
                space.setdefault(capacity, []).append([made, new])
                free.append(capacity)
                made += new
                continue
            room = free[at]
            run = space[room][-1]
            # A wide space takes several pieces of the length at once, sequence by sequence.
            got = min(n, run[1])
            runs.append((length, rank, got, run[0], capacity - room))
            rest = room - length
            if rest not in space:
                space[rest] = []
                free.insert(bisect_left(free, rest), rest)
            space[rest].append([run[0], got])
            run[0], run[1] = run[0] + got, run[1] - got
            if not run[1]:
                space[room].pop()
                if not space[room]:
                    del space[room]
                    free.remove(room)
            rank, n = rank + got, n - got
    return runs, made


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces(..., length)`` with ``sequence_id`` and ``offset``, gapless from 0 in every sequence.

    Needs unique (doc_id, piece) only for repeatable results; every row is
    placed once.  Full pieces are sequences of their own.
    """
    pieces = materialize(pieces)
    full = pieces.where(F.col("length") >= capacity)
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARDS)).cast("int")
    rest = pieces.where(F.col("length") < capacity).withColumn("shard", shard)
    # At most capacity x SHARDS rows.
    table = np.zeros((capacity, SHARDS), dtype=np.int64)
    for length, part, n in rest.groupBy("length", "shard").count().collect():
        table[length, part] = n
    runs, made = plan_sequences(table.sum(axis=1), capacity)
    before = np.cumsum(table, axis=1) - table
    # One row per length: ranks before each shard, and the runs in order of their first ranks.
    by_length: dict[int, list[tuple]] = {}
    for length, first, _, sequence, offset in sorted(runs):
        by_length.setdefault(length, []).append((first, sequence, offset))
    places = pieces.sparkSession.createDataFrame(
        [(length, before[length].tolist(), found) for length, found in by_length.items()],
        "length bigint, before array<bigint>, runs array<struct<first: bigint, sequence: bigint, offset: bigint>>",
    )
    order = Window.partitionBy("length", "shard").orderBy("doc_id", "piece")
    ranked = rest.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(places), "length")
    ranked = ranked.withColumn("rank", F.col("place") + F.element_at("before", F.col("shard") + 1))
    ranked = ranked.withColumn("run", F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("rank")), -1))
    placed = ranked.select(
        *pieces.columns,
        (F.col("run.sequence") + F.col("rank") - F.col("run.first")).alias("sequence_id"),
        F.col("run.offset").alias("offset"),
    )
    own = full.withColumn("sequence_id", F.monotonically_increasing_id() + made).withColumn(
        "offset", F.lit(0).cast("bigint")
    )
    return placed.unionByName(own)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack ``docs(doc_id, text)``; see :func:`cut_into_pieces` and :func:`pack`.

    A training sequence is the ``ids`` of all rows with its ``sequence_id``, by ``offset``.
    """
    return pack(cut_into_pieces(docs, tokenizer_path, capacity), capacity)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, of the ids as little-endian 32-bit numbers, in place of ``ids``."""
    kept = pieces.columns
    columns = ["ids_crc32" if c == "ids" else c for c in kept]
    schema = pieces.withColumn("ids", F.lit(0).cast("bigint")).toDF(*columns).schema

    def run(batches):
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<i4", copy=False)) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums, pa.int64()) if c == "ids" else batch.column(c) for c in kept], names=columns
            )

    return pieces.mapInArrow(run, schema)


def packing_report(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens.

    One row per piece: doc_id, piece, start (its document's ids before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    sequence_id and offset.  The tokenizer defaults to ``byte_bpe_50k.json``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_checksums(pack_documents(read_table(spark, folder, "documents"), path))
