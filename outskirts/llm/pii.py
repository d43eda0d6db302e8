"""Redaction of PII and of the terms that could disclose it (after Sánchez and Batet, 2016).

Regular expressions detect the protected entities: email and IP addresses, card and phone numbers. Masking them is not
enough if a nearby word, such as a rare surname, always co-occurs with the same entity. How much a term t discloses
about an entity c is estimated from the corpus as their pointwise mutual information divided by the entity's
information content,

    disclosure = log(P(c | t) / P(c)) / log(1 / P(c)),

which is 0 for an independent term and 1 for one that always co-occurs with the entity.

The implementation uses only native column expressions; no Python runs on the executors.
"""

from collections.abc import Callable
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm.expressions import TERM_PATTERN, let, prefix_scan, extract_terms
from outskirts.parameters import require_integer, require_positive
from outskirts.plans.joins import lookup_join, prefilter, unique_column_name
from outskirts.plans.scratch import materialize, materialize_counted, releases_scratch

# Quantifiers are possessive and matches start only at run boundaries, so long runs take linear time and constant stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPAN_KINDS = (*PATTERNS, "removed", "generalised")

_MATCHES = "array<struct<kind: string, start: int, end: int, value: string>>"
_SPANS = "array<struct<kind: string, start: int, end: int>>"
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_entities(text: Column) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``value`` of each PII entity, ordered by kind and then by start.

    Offsets are in code points and the end is exclusive. Matches of a kind are leftmost and non-overlapping; a match
    that fails validation is dropped and not retried. Null text yields an empty array.
    """
    validators = {
        "email": lambda value: F.lit(True),
        "ip": _is_ip_address,
        "card": _is_card,
        "phone": _is_phone,
    }
    matches = F.concat(
        *(
            _find_matches(text, kind, pattern, validators[kind])
            for kind, pattern in PATTERNS.items()
        )
    )
    return F.when(text.rlike("[0-9@]"), matches).otherwise(F.array().cast(_MATCHES))


@releases_scratch
def sanitize(
    docs: DataFrame,
    generalise_at: float = 0.9,
    remove_at: float = 0.99,
    context_chars: int = 80,
    min_contexts: int = 2,
    spans_column: str = "spans",
    text_column: str = "sanitized_text",
) -> DataFrame:
    """Add the detected ``spans`` (``kind``, ``start``, ``end``) and the redacted ``sanitized_text`` to every row.

    Entities are replaced with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. A term whose disclosure of any entity
    reaches ``generalise_at`` is replaced with its class, ``[NUMBER]``, ``[NAME]`` or ``[WORD]``, or removed if it also
    reaches ``remove_at``; see :func:`term_disclosures`. These revealing terms are redacted from every document,
    whether or not it contains an entity.

    Null text has no spans and stays null. Duplicate rows are preserved and count as separate documents. Only documents
    with an entity or a revealing term are materialized. ``spans_column`` and ``text_column`` name the added columns.
    """
    require_positive("generalise_at", generalise_at)
    row_col, entities_col, terms_col, flag_col = (
        unique_column_name(docs, name)
        for name in ("row", "entities", "revealed", "holds")
    )
    revealing_terms = term_disclosures(docs, context_chars, min_contexts).filter(
        F.col("disclosure") >= generalise_at
    )
    revealing_terms, n_revealing = materialize_counted(revealing_terms)

    flagged_docs = (
        _flag_revealing_docs(docs, revealing_terms, flag_col)
        if n_revealing
        else docs.withColumn(flag_col, F.lit(False))
    )
    needs_redaction = F.col(flag_col) | (F.size(find_entities(F.col("text"))) > 0)
    pii_docs = flagged_docs.filter(needs_redaction).withColumn(
        entities_col, find_entities(F.col("text"))
    )
    pii_docs = materialize(
        pii_docs.withColumn(row_col, F.monotonically_increasing_id())
    )
    if n_revealing:
        mentions = pii_docs.select(
            F.col(row_col).alias("row"), "text", F.col(entities_col).alias("entities")
        )
        term_spans = _term_spans(mentions, revealing_terms, remove_at).toDF(
            row_col, terms_col
        )
        pii_docs = pii_docs.join(term_spans.hint("shuffle_hash"), row_col, "left")
        pii_docs = pii_docs.withColumn(
            entities_col, F.coalesce(F.concat(entities_col, terms_col), entities_col)
        )

    spans = F.transform(entities_col, lambda span: span.dropFields("value"))
    redacted_docs = pii_docs.withColumns(
        {
            spans_column: spans,
            text_column: _redact_spans(F.col("text"), F.col(entities_col)),
        }
    )
    clean_docs = flagged_docs.filter(~needs_redaction).withColumns(
        {spans_column: F.array().cast(_SPANS), text_column: F.col("text")}
    )
    return (
        redacted_docs.drop(row_col, entities_col, terms_col)
        .union(clean_docs)
        .drop(flag_col)
    )


def term_disclosures(
    docs: DataFrame, context_chars: int = 80, min_contexts: int = 2
) -> DataFrame:
    """Return each lowercased ``term`` that occurs near an entity, with its maximum ``disclosure`` over all entities.

    P(c) is the fraction of documents that contain c. P(c | t) is the fraction of documents containing t in which it
    occurs within ``context_chars`` of c. A pair must occur in at least ``min_contexts`` distinct texts or distinct
    context windows. Without this minimum support, every rare word next to an entity would appear to identify it.
    """
    mentions = docs.select(
        "text", find_entities(F.col("text")).alias("entities")
    ).filter("size(entities) > 0")
    return _compute_disclosures(
        docs,
        materialize(mentions.withColumn("row", F.monotonically_increasing_id())),
        context_chars,
        min_contexts,
    )


def _compute_disclosures(
    docs: DataFrame, mentions: DataFrame, context_chars: int, min_contexts: int
) -> DataFrame:
    require_integer("context_chars", context_chars, 1)
    require_integer("min_contexts", min_contexts, 1)
    context_columns = F.inline(
        _extract_contexts(F.col("text"), F.col("entities"), context_chars)
    )
    contexts = materialize(
        mentions.withColumn("text_hash", F.xxhash64("text")).select(
            "row", "text_hash", context_columns
        )
    )
    entity_counts = contexts.groupBy("entity").agg(
        F.count_distinct("row").alias("n_entity")
    )

    cooccurrences = contexts.withColumn("context", F.xxhash64("terms")).withColumn(
        "term", F.explode("terms")
    )
    n_contexts = F.greatest(F.count_distinct("context"), F.count_distinct("text_hash"))
    counts = F.count_distinct("row").alias("n_both"), n_contexts.alias("n_contexts")
    pairs = materialize(
        cooccurrences.groupBy("entity", "term")
        .agg(*counts)
        .filter(F.col("n_contexts") >= min_contexts)
    )

    occurrences = docs.select(
        F.explode(F.array_distinct(extract_terms(F.col("text")))).alias("term")
    )
    term_counts = (
        prefilter(occurrences, pairs, ["term"])
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    pair_counts = lookup_join(
        lookup_join(pairs, entity_counts, ["entity"]), term_counts, ["term"]
    )

    information = F.log(docs.count() / F.col("n_entity"))
    disclosure = F.coalesce(
        1 + F.try_divide(F.log(F.col("n_both") / F.col("n_term")), information),
        F.lit(0.0),
    )
    return pair_counts.groupBy("term").agg(F.max(disclosure).alias("disclosure"))


def _extract_contexts(text: Column, entities: Column, reach: int) -> Column:
    """For each entity, return a hash of its canonical form and the ``terms`` entirely within ``reach`` characters."""

    def extract_context(utf32: Column, span: Column) -> Column:
        # Each side of the padded window has one extra character; a term that overlaps it is out of range and dropped.
        before = _utf32_substring(utf32, span["start"], span["start"] + reach + 1)
        after = _utf32_substring(
            utf32, span["end"] + reach + 1, span["end"] + 2 * (reach + 1)
        )
        whole_terms = F.regexp_replace(
            F.concat_ws(" ", before, after), rf"\A{TERM_PATTERN}|{TERM_PATTERN}\z", ""
        )
        canonical = F.when(
            span["kind"].isin("card", "phone"), _digits(span["value"])
        ).otherwise(F.lower(span["value"]))
        return F.struct(
            F.xxhash64(span["kind"], canonical).alias("entity"),
            extract_terms(whole_terms).alias("terms"),
        )

    padding = F.lit(" " * (reach + 1))
    return let(
        _encode_utf32(F.concat(padding, text, padding)),
        lambda utf32: F.transform(entities, partial(extract_context, utf32)),
    )


def _flag_revealing_docs(
    docs: DataFrame, revealing_terms: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking texts that contain a revealing term, without computing offsets.

    The join key is the text hash, since ids may be null or duplicated. A collision only causes an unnecessary scan
    of a clean text.
    """
    join_key = unique_column_name(docs, "text_hash")
    words = F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0))
    ).alias("term")
    doc_terms = docs.select(F.xxhash64("text").alias(join_key), words).withColumn(
        "term", F.lower("term")
    )
    matched_hashes = (
        lookup_join(doc_terms, revealing_terms, ["term"], "semi")
        .select(join_key)
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    flagged_docs = lookup_join(
        docs.withColumn(join_key, F.xxhash64("text")),
        matched_hashes,
        [join_key],
        "left",
    )
    return flagged_docs.withColumn(flag_col, F.col(flag_col).isNotNull()).drop(join_key)


def _term_spans(
    mentions: DataFrame, revealing_terms: DataFrame, remove_at: float
) -> DataFrame:
    """Collect the spans of revealing terms outside entities for each ``row``, omitting rows that have none."""
    masked_text = _replace_spans(
        F.col("text"),
        F.col("entities"),
        lambda span, width: F.repeat(F.lit(" "), width),
    )
    words = mentions.select(
        "row",
        F.inline(
            let(
                masked_text,
                lambda text: _find_matches(text, "term", TERM_PATTERN, F.isnotnull),
            )
        ),
    )
    matches = lookup_join(
        words.withColumn("term", F.lower("value")), revealing_terms, ["term"]
    )
    kind = (
        F.when(F.col("disclosure") >= remove_at, "removed")
        .otherwise("generalised")
        .alias("kind")
    )
    return matches.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct(kind, "start", "end", "value")))
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_placeholder(span: Column, _width: Column) -> Column:
        term = span["value"]
        term_class = (
            F.when(term.rlike(r"\p{N}"), "NUMBER")
            .when(term.rlike(r"\A\p{Lu}"), "NAME")
            .otherwise("WORD")
        )
        label = F.when(span["kind"] == "generalised", term_class).otherwise(
            F.upper(span["kind"])
        )
        return F.when(span["kind"] == "removed", "").otherwise(
            F.concat(F.lit("["), label, F.lit("]"))
        )

    return _replace_spans(text, spans, build_placeholder)


def _replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement(span, width)``, where ``width`` excludes overlap with earlier spans."""

    def join_segments(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            width = span["end"] - F.greatest(span["start"], max_ends[i])
            return F.when(
                width > 0,
                F.concat(
                    _utf32_substring(utf32, max_ends[i], span["start"]),
                    replacement(span, width),
                ),
            )

        tail = _utf32_substring(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    def rewrite_text(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest)
        return let(
            _encode_utf32(text),
            lambda utf32: let(
                max_ends, lambda ends: join_segments(utf32, sorted_spans, ends)
            ),
        )

    keyed_spans = F.transform(
        spans, lambda span: F.struct(span["start"], -span["end"], span.alias("span"))
    )
    return let(F.sort_array(keyed_spans)["span"], rewrite_text)


def _find_matches(
    text: Column, kind: str, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Return the valid matches of a pattern, with offsets computed as prefix sums of match and gap lengths."""

    def locate_matches(values: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )

        def build_span(value: Column, end: Column) -> Column:
            return F.struct(F.lit(kind), end - F.length(value), end, value)

        spans = F.slice(
            F.zip_with(values, prefix_scan(lengths, add), build_span), 1, F.size(values)
        ).cast(_MATCHES)
        valid_spans = F.filter(spans, lambda span: is_valid(span["value"]))
        return F.when(
            F.exists(values, lambda value: is_valid(value)), valid_spans
        ).otherwise(F.array().cast(_MATCHES))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_digits(value)), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so the cost of a substring depends on its length rather than its offset."""
    return F.encode(text, "UTF-32")


def _utf32_substring(utf32: Column, start: Column, end: Column) -> Column:
    # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
    return F.decode(
        F.concat(
            F.lit(_UTF32_BYTE_ORDER_MARK),
            utf32.substr(4 * start + 1, 4 * (end - start)),
        ),
        "UTF-32",
    )
