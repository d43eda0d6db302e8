import hashlib
import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from outskirts.llm import bpe, chunks, queries
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import create_dataframe, get_executed_plan, collect_sorted_rows

TOKENIZER_FILES = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x85\xa0\u1680\u2003\u2028\u205f\u3000aZéÜßµ1'.,!-\u0301Σ",
    "  ",
    "'s",
    "<|endoftext|>",
    "the",
]


@cache
def load_reference_tokenizer(name):
    return Tokenizer.from_file(bpe.resolve_tokenizer_path(name))


@cache
def load_codec(name):
    return bpe.BytePairCodec(
        Path(bpe.resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )


def encode_and_decode(name, text):
    ids = (
        load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )
    return ids, load_reference_tokenizer(name).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_codec_matches_reference_tokenizer(name, texts):
    ids = load_codec(name).encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), load_codec(name).decode(ids).to_pylist())) == [
        encode_and_decode(name, t) for t in texts
    ]


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 1), max_size=14),
    st.permutations([(a, b) for a in range(5) for b in range(5)]),
)
def test_merge_symbols_matches_brute_force(symbols, pairs):
    merges = {pair: (rank, 2 + rank % 4) for rank, pair in enumerate(pairs[:18])}
    expected = list(symbols)
    while candidates := [
        (merges[pair], i)
        for i, pair in enumerate(zip(expected, expected[1:]))
        if pair in merges
    ]:
        (_, merged), i = min(candidates)
        expected[i : i + 2] = [merged]
    assert bpe.merge_symbols(symbols, merges) == expected


def test_full_cache_stays_bounded_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "MAX_CACHED_CHUNKS", 20)
    for text in (generate_text(seed, 300) for seed in range(3)):
        assert (
            load_codec(TOKENIZER_FILES[0]).encode(pa.array([text]))[0].as_py()
            == encode_and_decode(TOKENIZER_FILES[0], text)[0]
        )
        assert len(load_codec(TOKENIZER_FILES[0])._chunks._cache) <= 20


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_spark_round_trip_matches_reference_for_edge_cases_and_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, "ab" * 100_000, generate_text(1, 400_000)]
    path = bpe.resolve_tokenizer_path(name)
    result = bpe.decode_ids(
        bpe.encode_texts(make_documents(spark, texts).coalesce(2), path), path
    )
    assert collect_sorted_rows(result, "doc_id", "token_ids", "decoded_text") == [
        (doc_id, *encode_and_decode(name, text)) for doc_id, text in enumerate(texts)
    ]


def test_encoding_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    docs = create_dataframe(
        spark,
        [(None, "a", "x", 1), *[(1, "a", "x", 2)] * 2],
        f"{DOCUMENT_SCHEMA}, token_ids string, n int",
    )
    encoded = bpe.encode_texts(
        docs.coalesce(1), bpe.resolve_tokenizer_path(TOKENIZER_FILES[0])
    )
    assert collect_sorted_rows(encoded) == [
        (1, "a", [320], 2),
        (1, "a", [320], 2),
        (None, "a", [320], 1),
    ]
    assert (
        bpe.encode_texts(
            make_documents(spark, []), bpe.resolve_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    df = create_dataframe(
        spark,
        [(0, None), (1, []), (2, [-1, 320, None, 10**6, 321])],
        "n int, token_ids array<int>",
    )
    decoded = bpe.decode_ids(
        df.coalesce(1), bpe.resolve_tokenizer_path(TOKENIZER_FILES[0])
    )
    assert collect_sorted_rows(decoded, "n", "decoded_text") == [
        (0, ""),
        (1, ""),
        (2, "a</w> b</w>"),
    ]


def test_unrecognized_tokenizers_disable_chunking_and_unsupported_ones_are_rejected(
    spark, tmp_path
):
    definition = json.loads(
        Path(bpe.resolve_tokenizer_path(TOKENIZER_FILES[1])).read_bytes()
    )
    assert bpe.supports_chunking(definition)
    definition["pre_tokenizer"]["use_regex"] = False
    assert not bpe.supports_chunking(definition)
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode_texts(make_documents(spark, ["a"]), str(tmp_path / "random.json"))


def test_token_round_trip_query_matches_reference(spark, tables):
    def compute_digests(text):
        ids, decoded = encode_and_decode(queries.WORD_TOKENIZER, text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        )

    result = queries.token_round_trip(spark, tables)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    texts = read_stored_rows(tables, "documents", "doc_id", "text")
    assert collect_sorted_rows(result) == [
        (doc_id, *compute_digests(text)) for doc_id, text in sorted(texts)
    ]
