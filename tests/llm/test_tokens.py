"""Token counts, packing and token files against direct encodings of the same texts."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from struct import pack
from uuid import uuid4
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmark.llm import packing, token_counts, token_files
from shelfmark.llm.tokens import Encoder

SCHEMA = "doc_id long, text string, key string, length string, ids_crc32 int"
# Made up for the tests: nulls, repeated rows, odd spacing, special strings and one very long text.
TEXTS = [None, "", " ", "a", "It's  two\n spaces \t here ", "<|endoftext|> inside", "\0 zero", "é ̈ Σ ΑΣ", "word " * 30_000, "x" * 9_000]
ROWS = [(i, t, "k", "l", 1) for i, t in enumerate(TEXTS)] + [(None, "no key", None, None, None)] * 2 + [(3, "a", "k", "l", 1)]


def packed(ids):
    return pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(tokenizer_path, name):
    plain, cached = Tokenizer.from_file(tokenizer_path(name)), Encoder(tokenizer_path(name), remembered=10_000)

    @settings(max_examples=3000, deadline=None)
    @given(st.lists(st.sampled_from(["a", "B", "'s", " ", "  ", "\n", "\t", ".", ",", "_", "!", "1", "é", "́", "\x1f", "\0", "<|endoftext|>", "Σ"])))
    def same(parts):
        text = "".join(parts)
        assert next(cached.encode([text])) == packed(plain.encode(text, add_special_tokens=False).ids)

    same()


def test_encoder_forgets_by_bytes(tokenizer_path):
    known = Encoder(tokenizer_path("byte_bpe_50k.json"), remembered=100_000)
    for _ in known.encode(chr(0x4E00 + i) * 500 for i in range(200)):  # long stretches without blanks
        assert sum(2 * len(k) + len(v) for k, v in known.items()) <= 100_000


def test_token_counts(spark, tokenizer_path):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    got = token_counts.count_tokens(spark.createDataFrame(ROWS, SCHEMA), path, limit=100).collect()
    want = [(r[0], len((r[1] or "").encode()), n := len(plain.encode(r[1] or "").ids), n > 100) for r in ROWS]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_packing_keeps_every_piece_and_leaves_no_gap(spark, tokenizer_path):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    got = packing.pack_documents(spark.createDataFrame(ROWS, SCHEMA), path, capacity=64, end=0).collect()
    want = []
    for row in ROWS:
        ids = plain.encode(row[1] or "").ids + [0]
        stops = list(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64))
        for piece, (a, b) in enumerate(zip([0, *stops], stops)):
            want.append((row[0], piece, a, b - a, crc32(packed(ids[a:b]))))
    assert sorted([tuple(r)[:5] for r in got], key=str) == sorted(want, key=str)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        offsets, lengths = zip(*sorted(places))
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 64
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_groups_exchange_what_they_cannot_fill(spark):
    pieces = spark.range(4_000).selectExpr("id", "1 + pmod(xxhash64(id), 100) AS length")
    lengths = np.array([r.length for r in pieces.collect()])
    got, alone = (packing.arrange(pieces, capacity=100, share=300, exchanges=n) for n in (4, 0))
    assert got.count() == 4_000
    exchanged, separate = (rows.select("sequence_id").distinct().count() for rows in (got, alone))
    assert packing.fewest_bins(lengths, 100) <= exchanged < separate


def exact_bins(lengths, capacity):
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j in {room: j for j, room in enumerate(rooms) if room >= lengths[i]}.values():
            place(i + 1, rooms[:j] + [rooms[j] - lengths[i]] + rooms[j + 1 :])
        place(i + 1, rooms + [capacity - lengths[i]])

    place(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.integers(4, 24).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=7))))
def test_lower_bound_never_exceeds_the_optimum(case):
    capacity, lengths = case
    bins, _ = packing.best_fit(np.array(lengths), capacity)
    assert packing.fewest_bins(np.array(lengths), capacity) <= exact_bins(sorted(lengths, reverse=True), capacity) <= len(set(bins))


def test_token_files_round_trip(spark, tokenizer_path, scratch_dir):
    path, folder = tokenizer_path("word_bpe_49k.json"), f"{scratch_dir}/{uuid4()}"
    plain = Tokenizer.from_file(path)
    token_files.write_token_files(spark.createDataFrame(ROWS, SCHEMA).repartition(5), folder, path)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    rows = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    ids = [plain.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows]
    starts = [0, *accumulate(map(len, ids))]
    assert [tuple(r) for r in got] == [(r[0], at, len(i), packed(i)) for r, at, i in zip(rows, starts, ids)]
    some = token_files.read_token_files(spark, folder, only=[3, 8]).collect()
    assert sorted(some) == [r for r in sorted(g for g in got if g.key is not None) if r.key in (3, 8)]


def test_token_files_of_no_rows(spark, tokenizer_path, scratch_dir):
    folder = f"{scratch_dir}/{uuid4()}"
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), folder, tokenizer_path("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, folder).count() == 0
