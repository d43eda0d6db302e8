import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from outskirts.llm import queries, simhash
from outskirts.operators import components
from outskirts.plans import joins
from outskirts.plans.scratch import scratch_scope
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import create_dataframe, sort_rows, collect_sorted_rows


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def expected_fingerprint(text):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def expected_duplicate_groups(rows):
    fingerprints = [(doc_id, expected_fingerprint(text)) for doc_id, text in rows]
    groups = {fingerprint: {fingerprint} for _, fingerprint in fingerprints}
    for a, b in combinations(groups, 2):
        if distance(a, b) <= 2:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in groups[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    )


@pytest.fixture(params=["small", "large"])
def either_plan(request, monkeypatch):
    if request.param == "large":
        monkeypatch.setattr(simhash, "MAX_SCANNED_BUCKET", 2)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
        monkeypatch.setattr(components, "LINKS_PER_TASK", 8)


def test_fingerprints_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of bits", generate_text(1, 70_000)]
    result = (
        make_documents(spark, texts)
        .coalesce(1)
        .select("doc_id", simhash.fingerprint().alias("bits"))
    )
    assert collect_sorted_rows(result) == [
        (doc_id, expected_fingerprint(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        expected_fingerprint("Two words")
        == spark.range(1).select(F.xxhash64(F.lit("two words"))).first()[0]
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_index_finds_each_similar_pair_once(spark, either_plan, max_distance):
    rng = random.Random(max_distance)
    bit_positions = [0, 1, 7, 30, 31, 32, 33, 50, 62, 63]
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        to_signed_int64(
            c ^ sum(1 << b for b in rng.sample(bit_positions, rng.randint(0, 4)))
        )
        for c in centers * 70
    }
    pairs = simhash.find_similar_fingerprints(
        create_dataframe(spark, zip(fingerprints), "fingerprint bigint"), max_distance
    )
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]
    assert (
        sorted(tuple(sorted(pair)) for pair in collect_sorted_rows(pairs)) == expected
    )


def test_groups_and_deduplicates_transitive_matches_exact_copies_and_edge_cases(
    spark, either_plan
):
    words = generate_text(2, 900).split()
    overlapping_texts = [" ".join(words[shift : shift + 700]) for shift in range(70)]
    rows = [
        (500 - n, text)
        for n, text in enumerate(
            [*overlapping_texts, *[generate_text(3, 30)] * 60, *EDGE_CASE_TEXTS]
        )
    ]
    rows += [
        rows[0],
        rows[0],
        (None, overlapping_texts[5]),
        *[(None, "only without id")] * 2,
        (500, "same id"),
    ]
    docs = create_dataframe(
        spark,
        [(*row, "f", "r") for row in rows],
        f"{DOCUMENT_SCHEMA}, fingerprint string, row string",
    )
    expected = expected_duplicate_groups(rows)
    assert collect_sorted_rows(simhash.near_duplicate_groups(docs)) == expected

    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component in expected
        if doc_id == component
    }
    deduplicated = collect_sorted_rows(simhash.drop_near_duplicates(docs))
    assert sort_rows(
        (doc_id, expected_fingerprint(text)) for doc_id, text, _, _ in deduplicated
    ) == sort_rows(representatives)
    assert {row[2:] for row in deduplicated} == {("f", "r")}


def test_text_is_not_materialized_when_ids_are_unique(spark, either_plan):
    rows = [
        (None, "a b c"),
        *((n, "A B C") for n in range(5, 45)),
        (0, "d e f"),
        (-1, None),
        (3, ""),
    ]
    with scratch_scope(spark) as scratch_dirs:
        deduplicated = simhash.drop_near_duplicates(
            create_dataframe(spark, rows, DOCUMENT_SCHEMA)
        )
        assert collect_sorted_rows(deduplicated) == [
            (-1, None),
            (0, "d e f"),
            (5, "A B C"),
        ]
        assert not any(
            "text" in spark.read.parquet(path).columns for path in scratch_dirs
        )


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_simhash_groups_on_stored_documents(spark, tables):
    expected = expected_duplicate_groups(
        read_stored_rows(tables, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, tables)) == [
        (i, f"{b % 2**64:016x}", c) for i, b, c in expected
    ]
