"""Quality filtering by repetition rules and a hashed n-gram likelihood ratio (after Xie et al., 2023).

Two multinomials over hashed unigrams and bigrams are estimated, one from trusted documents and one from the whole
corpus. A document's score is its mean log-likelihood ratio per n-gram: near or above 0 if it resembles trusted
text, well below 0 if its n-grams are typical of the rest of the corpus. Only bucket counts are shuffled, not text.
"""

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm import batches
from outskirts.operators.sampling import reservoir_sample
from outskirts.parameters import require_integer, require_positive
from outskirts.plans.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A document fails if its typical n-gram is a third less likely in trusted text than in the corpus.
MIN_LOG_RATIO = math.log(2 / 3)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = batches.byte_lookup_table(b"#*$%&|<>")
_IS_SPACE = batches.byte_lookup_table(string.whitespace.encode())
_BYTE_KIND = (
    _IS_SPACE + 2 * batches.byte_lookup_table(string.punctuation.encode())
).astype(np.uint8)

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratios (natural log) of trusted text to the whole corpus, one per hash bucket."""

    log_ratios: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 1 << 16,
    smoothing: float = 5.0,
    max_trusted: int = 200_000,
) -> QualityModel:
    """Fit a model from the n-gram counts of all ``docs`` and of those whose ``doc_id`` is in ``trusted_ids``.

    The ids are uniformly sampled down to at most ``max_trusted``. Null, duplicate and unknown ids are tolerated.
    Additive ``smoothing`` is applied to each bucket's trusted count and rescaled corpus count, so that rare buckets
    have a log ratio near 0. Without any trusted text, every log ratio is 0.
    """
    require_integer("buckets", buckets, 1)
    require_positive("smoothing", smoothing)
    sampled_ids = reservoir_sample(
        trusted_ids.select("doc_id").dropna().distinct(), max_trusted, key="doc_id"
    )
    texts = docs.select("doc_id", batches.text_or_empty())
    flagged_docs = lookup_join(
        texts,
        sampled_ids.select("doc_id", F.lit(True).alias("is_trusted")),
        ["doc_id"],
        "left",
    ).fillna(False)
    count_ngrams = partial(_count_ngrams, buckets=buckets)
    partial_counts = batches.map_batches(
        flagged_docs, count_ngrams, "bucket long, raw long, target long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )

    raw_counts, target_counts = (
        np.bincount(totals["bucket"], totals[name], buckets)
        for name in ("raw", "target")
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return QualityModel(
        np.log((target_counts + smoothing) / (expected_counts + smoothing))
    )


def assess_quality(
    docs: DataFrame, model: QualityModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add text statistics, ``base_failed``, the model's ``log_ratio`` and the ``kept`` flag to every row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in repeated trigrams. ``base_failed`` is true if there are fewer than 50 words or more than half are repeated.
    A row is kept if ``base_failed`` is false and its log ratio is at least ``min_log_ratio``.

    Null and empty texts have all-zero metrics and fail. Rows are scored independently, so duplicates get equal results.
    """
    return docs.withColumns(_quality_columns(model, min_log_ratio))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as kept, without adding columns."""
    return docs.filter(_quality_columns(model, min_log_ratio)["kept"])


def _quality_columns(model: QualityModel, min_log_ratio: float) -> dict[str, Column]:
    schema = ", ".join([*(f"{name} long" for name in STATISTICS), "log_ratio double"])
    metrics = batches.apply_text_udf(
        partial(_compute_text_metrics, log_ratios=model.log_ratios), schema
    )
    n_words = metrics["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics["log_ratio"] >= min_log_ratio),
    }
    return {name: metrics[name] for name in (*STATISTICS, "log_ratio")} | flags


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram.

    A token is a run of ASCII punctuation or a run of other non-whitespace characters. Case is preserved.
    """
    data, offsets = batches.utf8_bytes(texts)
    byte_kinds = _BYTE_KIND[data]
    is_start = np.append(np.diff(byte_kinds, prepend=byte_kinds[:1]) != 0, True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1])

    # Polynomial hash: weight each byte by its position in the slice, then normalize each run to start at position 0.
    weighted_bytes = data * _powers(_HASH_MULTIPLIER, len(data))
    run_hashes = (
        np.add.reduceat(weighted_bytes, starts)
        * _powers(pow(_HASH_MULTIPLIER, -1, 2**64), len(data))[starts]
    )
    is_token = ~_IS_SPACE[data[starts]]
    unigrams = _mix_hashes(run_hashes[is_token])
    text_indices = batches.parent_indices(
        np.diff(starts[is_token].searchsorted(offsets))
    )

    is_bigram = text_indices[:-1] == text_indices[1:]
    hashes = np.concatenate(
        [unigrams, _mix_hashes(3 * unigrams[:-1] + unigrams[1:])[is_bigram]]
    )
    return ((hashes >> 32) * buckets >> 32).view(np.int64), np.concatenate(
        [text_indices, text_indices[1:][is_bigram]]
    )


def _powers(base: int, n: int) -> np.ndarray:
    return np.full(n, base, np.uint64).cumprod()


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 29) * np.uint64(_HASH_MULTIPLIER)


def _count_ngrams(rows: batches.Batches, buckets: int) -> batches.Batches:
    raw_counts, target_counts = np.zeros((2, buckets), np.int64)
    for batch in rows:
        is_trusted = batch["is_trusted"].to_numpy(zero_copy_only=False)
        for batch_slice in batches.iter_slices(batch["text"]):
            ngrams, text_indices = hashed_ngrams(batch["text"][batch_slice], buckets)
            raw_counts += np.bincount(ngrams, minlength=buckets)
            target_counts += np.bincount(
                ngrams[is_trusted[batch_slice][text_indices]], minlength=buckets
            )
    used_buckets = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": used_buckets,
            "raw": raw_counts[used_buckets],
            "target": target_counts[used_buckets],
        }
    )


def _compute_text_metrics(texts: pa.Array, log_ratios: np.ndarray) -> pa.StructArray:
    sum_per_text = partial(np.bincount, minlength=len(texts))
    data, offsets = batches.utf8_bytes(texts)
    n_spaces, n_symbols = (
        np.diff(np.flatnonzero(lookup[data]).searchsorted(offsets))
        for lookup in (_IS_SPACE, _IS_SYMBOL)
    )
    words, text_indices = batches.split_words(texts)
    ngrams, ngram_text_indices = hashed_ngrams(texts, len(log_ratios))
    return batches.make_struct_array(
        n_words=sum_per_text(text_indices),
        word_chars=pc.utf8_length(texts).to_numpy() - n_spaces,
        n_symbols=n_symbols,
        n_dup_lines=sum_per_text(_duplicate_line_text_indices(texts)),
        n_repeat_words=sum_per_text(
            text_indices[_in_repeated_window(words, text_indices)]
        ),
        log_ratio=sum_per_text(ngram_text_indices, log_ratios[ngrams])
        / np.maximum(sum_per_text(ngram_text_indices), 1),
    )


def _duplicate_line_text_indices(texts: pa.Array) -> np.ndarray:
    """Return the text index of each non-blank line that duplicates an earlier line of the same text."""
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    codes = lines.flatten().dictionary_encode().indices.to_numpy()
    keys = np.sort(
        (batches.parent_indices(lines.value_lengths().to_numpy()) << 32 | codes)[
            is_nonblank
        ]
    )
    return keys[1:][keys[1:] == keys[:-1]] >> 32


def _in_repeated_window(
    words: pa.DictionaryArray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words in trigrams that repeat within their text. Trigrams are compared exactly."""
    codes = words.indices.to_numpy().astype(np.int64)
    n_codes = len(words.dictionary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    prefix_keys = (text_indices[starts] * n_codes + codes[starts]) * n_codes + codes[
        starts + 1
    ]
    _, prefix_ids, prefix_counts = np.unique(
        prefix_keys, return_inverse=True, return_counts=True
    )
    starts = starts[prefix_counts[prefix_ids] > 1]
    prefix_ids = prefix_ids[prefix_counts[prefix_ids] > 1]
    _, trigram_ids, trigram_counts = np.unique(
        prefix_ids * n_codes + codes[starts + 2],
        return_inverse=True,
        return_counts=True,
    )
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts[trigram_counts[trigram_ids] > 1, None] + np.arange(3)] = True
    return is_repeated
