import math
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from outskirts.llm import batches, quality, queries
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import create_dataframe, get_executed_plan, collect_sorted_rows

ZERO_WEIGHT_MODEL = quality.QualityModel(np.zeros(16))


def expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def ngrams(text):
    punctuation = re.escape(string.punctuation)
    tokens = re.findall(rf"[{punctuation}]+|[^{punctuation}\x20\x09-\x0D]+", text or "")
    return [*tokens, *zip(tokens, tokens[1:])]


def test_statistics_match_brute_force_on_edge_case_and_long_texts(spark):
    unique_words = [f"w{n}" for n in range(50)]
    boundary_texts = [
        " ".join(unique_words[:49]),
        " ".join(unique_words),
        *(" ".join(unique_words + n * ["x"]) for n in (50, 51)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_text(1, 500_000),
        *EDGE_CASE_TEXTS,
    ]
    result = quality.assess_quality(
        make_documents(spark, texts).coalesce(1), ZERO_WEIGHT_MODEL
    )
    assert collect_sorted_rows(
        result, "doc_id", *quality.STATISTICS, "base_failed", "kept"
    ) == [
        (doc_id, *expected, not expected[-1])
        for doc_id, expected in enumerate(map(expected_statistics, texts))
    ]


def test_ngram_hashes_are_position_independent():
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    buckets, row_indices = quality.hashed_ngrams(
        pa.array(["skipped", *texts])[1:], 1 << 32
    )
    pairs = {
        pair
        for i, text in enumerate(texts)
        for pair in zip(ngrams(text), buckets[row_indices == i], strict=True)
    }
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({bucket for _, bucket in pairs})
    )


def test_log_ratio_matches_multinomial_log_likelihood_ratio(spark):
    texts = [
        "good words, good text",
        "good text",
        "bad!! bad!! text",
        None,
        "good text",
    ]
    trusted = create_dataframe(
        spark, [(0,), (0,), (1,), (None,), (99,)], "doc_id bigint"
    )
    model = quality.fit_quality_model(
        make_documents(spark, texts), trusted, smoothing=0.5
    )

    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in ngrams(text))
        for corpus in (texts, texts[:2])
    )
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log((target_counts[ngram] + 0.5) / (n * target_fraction + 0.5))
        for ngram, n in raw_counts.items()
    }
    expected = [
        sum(map(log_ratios.get, ngrams(text))) / max(len(ngrams(text)), 1)
        for text in texts
    ]
    actual = collect_sorted_rows(
        quality.assess_quality(make_documents(spark, texts), model),
        "doc_id",
        "log_ratio",
    )
    assert [value for _, value in actual] == pytest.approx(expected)


def test_filter_drops_unseen_low_quality_text_and_keeps_unseen_prose(spark):
    texts = [
        (
            generate_text(n, 200).replace(" ", "$$$ ")
            if n % 10 == 9
            else generate_text(n, 200)
        )
        for n in range(200)
    ]
    docs = make_documents(spark, texts)
    model = quality.fit_quality_model(
        docs, docs.filter("doc_id % 2 = 0"), max_trusted=60
    )
    assert collect_sorted_rows(quality.filter_by_quality(docs, model)) == [
        row for row in enumerate(texts) if row[0] % 10 != 9
    ]


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, generate_text(1, 80), "a", "b"),
        (1, generate_text(2, 80), "c", "d"),
        (1, generate_text(2, 80), "c", "d"),
    ]
    docs = create_dataframe(
        spark, rows, f"{DOCUMENT_SCHEMA}, kept string, is_trusted string"
    )
    model = quality.fit_quality_model(docs, docs.limit(0))
    actual = collect_sorted_rows(
        quality.assess_quality(docs, model), "doc_id", "kept", "is_trusted", "log_ratio"
    )
    assert actual == [(1, True, "d", 0.0), (1, True, "d", 0.0), (None, True, "b", 0.0)]


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert quality.assess_quality(docs, quality.fit_quality_model(docs, docs)).isEmpty()


def test_slices_are_bounded_and_cover_all_rows():
    slices = list(
        batches.iter_slices(pa.array(["aaa", "", "bb", "c" * 9, "d", "e"]), max_bytes=5)
    )
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_quality_on_stored_documents(spark, tables):
    result = queries.document_quality(spark, tables)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    rows = collect_sorted_rows(result)
    texts = read_stored_rows(tables, "documents", "doc_id", "text")
    assert [row[:7] for row in rows] == [
        (doc_id, *expected_statistics(text)) for doc_id, text in sorted(texts)
    ]
    predictions = {row[0]: row[7] for row in rows if not row[6]}
    labels = read_stored_rows(tables, "labels", "doc_id", "quality")
    assert all(
        predictions[doc_id] == bool(label)
        for doc_id, label in labels
        if doc_id in predictions and label is not None
    )
