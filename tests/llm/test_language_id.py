import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.llm import batches, language_id, queries, suffix_automaton
from outskirts.llm.language_id import (
    fit_language_profiles,
    identify_language,
    filter_identified,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import create_dataframe, collect_sorted_rows

LABELLED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
SYLLABLES = {
    "aa": "ta ri mo ne sul ka",
    "bb": "at ir om en lus ak",
    "cc": "да ри мо не сул ка",
}


def count_phrases(text, reference):
    count = pos = 0
    while pos < len(text):
        length = 1
        while pos + length < len(text) and text[pos : pos + length + 1] in reference:
            length += 1
        count, pos = count + 1, pos + length
    return count


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 100, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa"] * 40 + ["bb", "cc"] * 4)
    ]
    return create_dataframe(
        spark,
        [*rows, (None, None, "dd"), (90, "123", "ee"), (91, "unlabelled", None)],
        LABELLED_DOCUMENT_SCHEMA,
    )


@pytest.mark.parametrize("block_bytes", [2, 5, 512])
@settings(max_examples=150)
@given(
    st.text("abé", max_size=30),
    st.lists(st.text("abéz", max_size=40), min_size=1, max_size=4),
)
def test_phrase_counts_match_greedy_substring_search(
    monkeypatch, block_bytes, reference, texts
):
    monkeypatch.setattr(suffix_automaton, "BLOCK_BYTES", block_bytes)
    texts = [*texts, reference * 3]
    blocks = suffix_automaton.Blocks(*batches.utf8_bytes(pa.array(texts)))
    phrase_counts = suffix_automaton.CrossParser(reference.encode()).count_phrases(
        blocks
    )
    assert phrase_counts.tolist() == [
        count_phrases(text.encode(), reference.encode()) for text in texts
    ]


def test_classifies_unseen_texts_despite_class_imbalance(spark, labelled):
    labels = list(SYLLABLES) * 20
    texts = [
        generate_text(1000 + n, 12, SYLLABLES[lang]).upper()
        for n, lang in enumerate(labels)
    ]
    mixed_language_text = generate_text(1, 2000, SYLLABLES["aa"]) + generate_text(
        2, 400_000, SYLLABLES["bb"]
    )
    predictions = identify_language(
        make_documents(spark, [*texts, mixed_language_text]),
        fit_language_profiles(labelled),
    )
    rows = collect_sorted_rows(predictions, "doc_id", "lang_pred", "score")
    assert [row[1] for row in rows] == [*labels, "bb"]
    assert all(0.1 < row[2] <= 1 for row in rows)


def test_sample_is_bounded_and_ignores_row_order_and_duplicates(labelled):
    profiles = fit_language_profiles(labelled, passages_per_language=5)
    assert profiles.languages == ("aa", "bb", "cc")
    assert all(len(reference.decode()) <= 5 * 129 for reference in profiles.references)
    assert (
        fit_language_profiles(
            labelled.union(labelled).repartition(3), passages_per_language=5
        )
        == profiles
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, labelled):
    profiles = fit_language_profiles(labelled)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "日本語" * 9),
        (51, "tarimo sulka"),
        (51, "tarimo sulka"),
        (None, "tarimo sulka"),
    ]
    docs = create_dataframe(
        spark, [(*row, "mine") for row in rows], f"{DOCUMENT_SCHEMA}, score string"
    ).coalesce(1)
    actual = collect_sorted_rows(
        identify_language(docs, profiles), "doc_id", "text", "lang_pred", "score"
    )
    assert [row[:2] for row in actual] == rows
    for _, text, lang, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert actual[-4][3] == 0
    assert collect_sorted_rows(filter_identified(docs, profiles)) == [
        (*row[:2], "mine") for row in actual if row[3] >= 0.01
    ]


def test_breaks_ties_by_language_order(spark):
    docs = create_dataframe(
        spark,
        [(0, "same text", "zz"), (1, "same text", "yy")],
        LABELLED_DOCUMENT_SCHEMA,
    )
    assert (
        collect_sorted_rows(
            identify_language(docs, fit_language_profiles(docs)), "lang_pred", "score"
        )
        == [("yy", 0.0)] * 2
    )


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(spark):
    profiles = fit_language_profiles(
        create_dataframe(spark, [], LABELLED_DOCUMENT_SCHEMA)
    )
    docs = make_documents(spark, ["text", "12", None])
    assert (
        collect_sorted_rows(identify_language(docs, profiles), "lang_pred", "score")
        == [("und", 0.0)] * 3
    )
    assert collect_sorted_rows(filter_identified(docs, profiles)) == [(0, "text")]
    assert identify_language(make_documents(spark, []), profiles).collect() == []


def test_rejects_too_many_languages(labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="at most 2"):
        fit_language_profiles(labelled)


def test_held_out_accuracy_on_stored_documents(spark, tables):
    labels = dict(read_stored_rows(tables, "documents", "doc_id", "lang"))
    rows = collect_sorted_rows(queries.document_languages(spark, tables))
    assert [row[:2] for row in rows] == [
        (i, zlib.crc32(str(i).encode()) % 4 == 2) for i in sorted(labels)
    ]
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
