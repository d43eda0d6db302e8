import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.llm import bpe, packing, queries
from outskirts.llm.packing_plan import SumIndex, best_fit, plan_sequences
from outskirts.plans import joins
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_stored_rows,
)
from tests.llm.test_bpe import encode_and_decode
from tests.support import create_dataframe, sort_rows, collect_sorted_rows

LENGTHS = st.lists(st.integers(1, 30), max_size=40)


def expected_pieces(doc_id, text, capacity):
    ids = [*encode_and_decode(queries.BYTE_TOKENIZER, text)[0], 0]
    ends = range(len(ids), 0, -capacity)[::-1]
    return [
        (doc_id, piece, start, end - start, np.array(ids[start:end], "<u4").tobytes())
        for piece, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def count_gapless_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@settings(max_examples=300)
@given(LENGTHS.map(lambda lengths: lengths[:12]), st.integers(0, 30))
def test_sum_index_finds_smallest_complement_when_one_exists(lengths, gap):
    index = SumIndex(Counter([*lengths, 7, 7, 7, 7]), 30)
    index.add(7, -4)
    sizes = [size for size in range(4) if gap in map(sum, combinations(lengths, size))]
    complement = index.complement(gap)
    assert (
        complement is None
        if not sizes
        else (len(complement), sum(complement)) == (sizes[0], gap)
    )
    assert Counter(complement) <= Counter(lengths)


@settings(max_examples=300)
@given(LENGTHS)
def test_plan_assigns_each_piece_once_and_is_no_worse_than_best_fit(lengths):
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=30)
        gaps = [*(Counter(gaps) - Counter([gap])).elements(), gap - length]
    assert sorted(
        30 - sum(pattern) for pattern in best_fit(Counter(lengths), 30).elements()
    ) == sorted(gaps)

    plan = list(plan_sequences(Counter(lengths), 30).elements())
    assert sorted(length for pattern in plan for length in pattern) == sorted(lengths)
    assert all(sum(pattern) <= 30 for pattern in plan) and len(plan) <= len(gaps)


def test_exact_complements_outperform_best_fit_on_large_counts():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert (plan_sequences(counts, 100).total(), best_fit(counts, 100).total()) == (
        9 * 10**9,
        11 * 10**9,
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (50, " a" * 15),
        (51, " a" * 16),
        (52, generate_text(1, 5000)),
    ]
    docs = create_dataframe(
        spark, [(*row, "x") for row in rows], f"{DOCUMENT_SCHEMA}, length string"
    ).coalesce(2)
    pieces = packing.tokenize_pieces(
        docs, bpe.resolve_tokenizer_path(queries.BYTE_TOKENIZER), 0, capacity=16
    )
    packed = packing.pack_pieces(pieces, capacity=16)
    assert collect_sorted_rows(packed, *pieces.columns) == sort_rows(
        piece for row in rows for piece in expected_pieces(*row, 16)
    )

    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(packed), "sequence_id", "tokens")
    )
    assert len(sequences) == count_gapless_sequences(packed, 16)
    for sequence_id, offset, tokens in collect_sorted_rows(
        packed, "sequence_id", "offset", "tokens"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(tokens)


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_handles_skewed_lengths_and_conflicting_columns(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(0)
    rows = [(7 if n % 3 == 0 else rng.randint(1, 40), n, "r", "o") for n in range(3000)]
    packed = packing.pack_pieces(
        create_dataframe(
            spark, rows, "length int, row int, rank string, offset string"
        ),
        64,
    )
    assert collect_sorted_rows(packed, "length", "row", "rank") == sorted(
        row[:3] for row in rows
    )
    assert (
        count_gapless_sequences(packed, 64) <= 1.005 * sum(row[0] for row in rows) / 64
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        packing.pack_pieces(
            create_dataframe(spark, [(3,), (length,)], "length int"), 64
        )


def test_handles_empty_input(spark):
    assert queries.packing_layout(make_documents(spark, [])).collect() == []


def test_packing_on_stored_documents(spark, tables):
    packed = queries.packed_documents(spark, tables)
    pieces = [
        piece
        for row in read_stored_rows(tables, "documents", "doc_id", "text")
        for piece in expected_pieces(*row, 2048)
    ]
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_rows(packed, *packed.columns[:5]) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert (
        count_gapless_sequences(packed, 2048)
        <= math.ceil(sum(piece[3] for piece in pieces) / 2048) + 1
    )
