"""All addresses, numbers and names in these tests are synthetic; the card numbers are standard test numbers."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from outskirts.llm import pii, queries
from outskirts.plans import joins
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    read_stored_rows,
)
from tests.support import create_dataframe, get_executed_plan, collect_sorted_rows


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}

PII_TEXTS = [
    "ask Quorley, room 77, at ann@example.com please",
    "😀 write to ANN@example.com or to quorley in room 77",
    "Quorley is at 10.0.0.1 please",
    "Quorley was here",
    *(
        f"ask or write to us in the room at {word} please"
        for word in "abcdefghijklmnop"
    ),
]


def find_entities(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def words(text):
    return [
        (match[0].lower(), *match.span())
        for match in re.finditer(r"[^\W_]+", text or "")
    ]


def find_identifying_terms(texts, min_contexts=2):
    doc_freq = Counter(
        term for text in texts for term in {word[0] for word in words(text)}
    )
    rows_by_entity = defaultdict(set)
    cooccurrences = defaultdict(list)
    for row, text in enumerate(texts):
        for kind, start, end in find_entities(text):
            value = text[start:end].lower()
            entity = kind, (
                re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value
            )
            other_words = words(f"{text[:start]} {text[end:]}")
            context_terms = tuple(
                term
                for term, term_start, term_end in other_words
                if start - 80 <= term_start and term_end <= start + 81
            )
            rows_by_entity[entity].add(row)
            for term in context_terms:
                cooccurrences[entity, term].append((row, text, context_terms))
    identifying_terms = set()
    for (entity, term), occurrences in cooccurrences.items():
        joint_freq, *context_counts = (len(set(column)) for column in zip(*occurrences))
        information_content = math.log(len(texts) / len(rows_by_entity[entity]))
        if (
            max(context_counts) >= min_contexts
            and 1 + math.log(joint_freq / doc_freq[term]) / information_content >= 0.9
        ):
            identifying_terms.add(term)
    return identifying_terms


def sanitize_texts(docs, **settings):
    return [
        text
        for _, text in collect_sorted_rows(
            pii.sanitize(docs, **settings), "doc_id", "sanitized_text"
        )
    ]


def test_entities_match_reference_regexes(spark):
    parts = [
        "a@b.c",
        "x.y",
        "1.2.3.4",
        "256",
        "0000000000255",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        "é😀",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.999.4.5.6",
        "99999999999.1.1.1",
        "+4111111111111111",
    ]
    texts += [
        "".join(rng.choices([*parts, *"@._-+ \n07"], k=rng.randint(1, 14)))
        for _ in range(1500)
    ]
    actual = collect_sorted_rows(
        make_documents(spark, texts).select(
            "doc_id", pii.find_entities(F.col("text")).alias("found")
        )
    )
    assert [[span[:3] for span in spans] for _, spans in actual] == list(
        map(find_entities, texts)
    )


def test_long_runs_and_many_matches_avoid_stack_overflow_and_quadratic_time(spark):
    runs = [
        "a" * 1_000_000 + "@",
        "1" * 1_000_000,
        "1 " * 300_000,
        "+1" + "(" * 300_000,
    ]
    texts = [*runs, "a@" + "b." * 200_000 + "c", "é 10.0.0.1;" * 30_000]
    assert sanitize_texts(make_documents(spark, texts), generalise_at=2) == [
        *runs,
        "[EMAIL]",
        "é [IP];" * 30_000,
    ]


def test_overlapping_entities_are_fully_redacted(spark):
    texts = [
        "x 1.2.3.4@example.com y",
        "+1.2.3.4 555 0100 99z",
        "\ufeff10.0.0.1\ufeff😀10.0.0.2",
        "+1 555 010 99@a.b!",
    ]
    expected = ["x [EMAIL] y", "[PHONE]z", "\ufeff[IP]\ufeff😀[IP]", "[PHONE][EMAIL]!"]
    assert sanitize_texts(make_documents(spark, texts)) == expected


def test_disclosure_is_mutual_information_over_information_content(spark):
    def expected_disclosure(joint_freq, doc_freq):
        return math.log(joint_freq / doc_freq / (2 / 20)) / math.log(20 / 2)

    actual = dict(
        collect_sorted_rows(pii.term_disclosures(make_documents(spark, PII_TEXTS)))
    )
    assert actual == pytest.approx(
        {
            "77": 1.0,
            "quorley": expected_disclosure(2, 4),
            "room": expected_disclosure(2, 18),
        }
    )


def test_shared_passage_in_distinct_texts_counts_as_multiple_contexts(spark):
    separator = "-" * 90
    texts = [
        f"{prefix} {separator} Quorley ann@example.com"
        for prefix in ("hello", "goodbye")
    ]
    expected = [f"hello {separator}  [EMAIL]", f"goodbye {separator}  [EMAIL]", "other"]
    assert sanitize_texts(make_documents(spark, [*texts, "other"])) == expected


def test_context_window_includes_only_whole_terms(spark):
    docs = make_documents(spark, ["far near a@b.c next away", "other"])
    assert collect_sorted_rows(
        pii.term_disclosures(docs, context_chars=5, min_contexts=1), "term"
    ) == [("near",), ("next",)]
    assert pii.term_disclosures(docs, context_chars=4, min_contexts=1).isEmpty()


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_identifying_terms_are_generalised_or_removed(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rows = collect_sorted_rows(
        pii.sanitize(make_documents(spark, PII_TEXTS), generalise_at=0.6),
        "doc_id",
        "sanitized_text",
        "spans",
    )
    assert [text for _, text, _ in rows] == [
        "ask [NAME], room , at [EMAIL] please",
        "😀 write to [EMAIL] or to [WORD] in room ",
        "[NAME] is at [IP] please",
        "[NAME] was here",
        *PII_TEXTS[4:],
    ]
    assert list(map(tuple, rows[1][2])) == [
        ("email", 11, 26),
        ("generalised", 33, 40),
        ("removed", 49, 51),
    ]


def test_identifying_terms_are_redacted_in_documents_without_entities(spark):
    assert sanitize_texts(make_documents(spark, [*PII_TEXTS, None]), generalise_at=0.6)[
        3:
    ] == [
        "[NAME] was here",
        *PII_TEXTS[4:],
        None,
    ]


def test_query_and_pipeline_stage_redact_name_without_nearby_email(spark, tmp_path):
    texts = [
        *(f"Quorley {'so ' * n}ann@example.com" for n in range(9)),
        "Quorley was here",
        *["so it was"] * 40,
    ]
    docs = make_documents(spark, texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        queries.personal_data(spark, str(tmp_path)), "doc_id", "spans"
    )[9] == (9, "generalised:0:7")
    cleaned = corpus_pipeline.remove_personal_data(spark, docs, str(tmp_path))
    assert cleaned.columns == docs.columns
    assert collect_sorted_rows(cleaned, "doc_id", "text", "n_chars")[9:] == [
        (9, "[NAME] was here", 15),
        *((n, "so it was", 9) for n in range(10, 50)),
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, "rare a@b.c", 1, 2, 3),
        (1, "rare a@b.c", 1, 2, 3),
        (2, None, 4, 5, 6),
        (None, "", None, None, None),
    ]
    result = pii.sanitize(
        create_dataframe(
            spark, rows, f"{DOCUMENT_SCHEMA}, row int, spans int, entities int"
        )
    )
    assert collect_sorted_rows(result.withColumn("spans", F.size("spans"))) == [
        *[(1, "rare a@b.c", 1, 1, 3, "rare [EMAIL]")] * 2,
        (2, None, 4, 0, 6, None),
        (None, "", None, 0, None, ""),
    ]


def test_handles_zero_information_entity_and_empty_input(spark):
    assert sanitize_texts(make_documents(spark, ["to a@b.c", "to a@b.c now"])) == [
        "to [EMAIL]",
        "to [EMAIL] now",
    ]
    assert sanitize_texts(make_documents(spark, [])) == []


def test_personal_data_on_stored_documents(spark, tables, compiled_stages):
    result = queries.personal_data(spark, tables)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
    texts = sorted(read_stored_rows(tables, "documents", "doc_id", "text"))
    identifying_terms = find_identifying_terms([text for _, text in texts])
    for row, (doc_id, text) in zip(collect_sorted_rows(result), texts, strict=True):
        entity_spans = ",".join(
            ":".join(map(str, span)) for span in find_entities(text)
        )
        counts = [
            sum(span[0] == kind for span in find_entities(text)) for kind in PII_RULES
        ]
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(entity_spans.encode()).hexdigest(),
        )
        for _, start, end in find_entities(text):
            text = text[:start] + " " * (end - start) + text[end:]
        term_spans = [
            f"{start}:{end}"
            for term, start, end in words(text)
            if term in identifying_terms
        ]
        assert row[6].startswith(entity_spans) and bool(row[6]) == bool(
            entity_spans or term_spans
        )
        assert sorted(
            re.findall("(?:removed|generalised):([0-9:]+)", row[6])
        ) == sorted(term_spans)
