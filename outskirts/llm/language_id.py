"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is parsed into its longest matching phrases in each language's reference text. Each phrase costs the bits
needed to encode a position in that reference, so the total cost per byte estimates the cross-entropy. The language
with the lowest estimate is predicted.
"""

import heapq
import math
import string
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from outskirts.llm import batches
from outskirts.llm.suffix_automaton import Blocks, CrossParser
from outskirts.parameters import require_integer
from outskirts.plans.joins import collect_if_small
from outskirts.plans.ranking import top_per_group

UNDETERMINED = "und"
PASSAGE_CHARS = 128
MAX_LANGUAGES = 256

_ASCII_NON_LETTERS = bytes(sorted(set(range(128)) - set(string.ascii_letters.encode())))
_LETTERS_AND_SPACES = np.where(
    batches.byte_lookup_table(_ASCII_NON_LETTERS), ord(" "), np.arange(256)
).astype(np.uint8)


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in alphabetical order, with the normalized reference text of each."""

    languages: tuple[str, ...]
    references: tuple[bytes, ...]


def fit_language_profiles(
    labeled_df: DataFrame, passages_per_language: int = 512
) -> LanguageProfiles:
    """Build a reference text per language from ``text`` and ``lang``, ignoring rows where either is null.

    Texts are split into 128-character passages, and ``passages_per_language`` distinct passages are sampled
    by hash, so row order and duplicates do not affect the sample. With the default, each language uses about
    15 MB per Python worker. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    require_integer("passages_per_language", passages_per_language, 1)
    rows = labeled_df.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    if collect_if_small(rows.select("lang").distinct(), MAX_LANGUAGES) is None:
        raise ValueError(f"lang must have at most {MAX_LANGUAGES} distinct values")

    sampler = partial(_sample_passages, size=passages_per_language)
    candidates_df = batches.map_batches(
        rows.dropna(), sampler, "lang string, draw long, passage string"
    ).distinct()
    sample = top_per_group(
        candidates_df, ["lang"], ["draw", "passage"], passages_per_language
    ).toArrow()
    by_language = (
        sample.sort_by("rank")
        .group_by("lang", use_threads=False)
        .aggregate([("passage", "list")])
    )
    by_language = by_language.sort_by("lang")
    data, offsets = normalize(
        pc.binary_join(by_language["passage_list"].combine_chunks(), " ")
    )
    references = tuple(
        data[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
    )
    return LanguageProfiles(tuple(by_language["lang"].to_pylist()), references)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed only from each row's full ``text``.

    ``score`` is the fraction of bits the best language saves over the second best, or over a baseline of one phrase
    per byte if that is lower. It is 0 for an unknown script and for ties, which are broken alphabetically. Texts
    that are null or have no letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    """
    prediction = batches.apply_text_udf(
        partial(_identify, profiles=profiles), "lang_pred string, score double"
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_identified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.01
) -> DataFrame:
    """Return the rows, unchanged, for which :func:`identify_language` predicts a language with at least ``min_score``.

    If ``profiles`` is empty, texts cannot be scored, so every text that contains a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = batches.apply_text_udf(
        partial(_identify, profiles=profiles), "lang_pred string, score double"
    )
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts, collapse each run of ASCII non-letters to one space, and return the bytes and offsets."""
    data, offsets = batches.utf8_bytes(pc.utf8_lower(texts))
    data = _LETTERS_AND_SPACES[data]
    is_space = data == ord(" ")
    follows_space = np.append(False, is_space)
    follows_space[offsets] = False
    is_repeated_space = is_space & follows_space[:-1]
    return data[~is_repeated_space], offsets - np.flatnonzero(
        is_repeated_space
    ).searchsorted(offsets)


def _sample_passages(rows: batches.Batches, size: int) -> batches.Batches:
    """Yield the ``size`` distinct passages with the lowest hashes per language, skipping those with no letters."""
    samples = defaultdict(set)
    cutoffs = defaultdict(lambda: math.inf)
    for batch in rows:
        for lang, value in zip(batch["lang"].to_pylist(), batch["text"]):
            text = value.as_py()
            passages = samples[lang]
            cutoff = cutoffs[lang]
            for start in range(0, len(text), PASSAGE_CHARS):
                passage = text[start : start + PASSAGE_CHARS]
                if (
                    digest := xxh3_64_intdigest(passage.encode()) >> 1
                ) <= cutoff and any(map(str.isalpha, passage)):
                    passages.add((digest, passage))
            if len(passages) > 2 * size:
                bottom_k = heapq.nsmallest(size, passages)
                samples[lang], cutoffs[lang] = set(bottom_k), bottom_k[-1][0]
    for lang, passages in samples.items():
        if passages:
            digests, texts = zip(*heapq.nsmallest(size, passages))
            yield pa.record_batch(
                {"lang": [lang] * len(digests), "draw": digests, "passage": texts}
            )


@batches.cache_per_worker
def _get_parsers(profiles: LanguageProfiles) -> list[CrossParser]:
    return [CrossParser(reference) for reference in profiles.references]


def _identify(texts: pa.Array, profiles: LanguageProfiles) -> pa.StructArray:
    if not profiles.languages:
        return batches.make_struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    data, offsets = normalize(texts)
    blocks = Blocks(data, offsets)
    bits_per_phrase = np.log2([len(reference) + 1 for reference in profiles.references])
    bits = (
        np.array([parser.count_phrases(blocks) for parser in _get_parsers(profiles)])
        * bits_per_phrase[:, None]
    )

    best_index = bits.argmin(axis=0)
    best_bits, second_best_bits = np.sort(
        [*bits, np.diff(offsets) * bits_per_phrase[best_index]], axis=0
    )[:2]
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    return batches.make_struct_array(
        lang_pred=pc.if_else(
            has_letter, pa.array(profiles.languages).take(best_index), UNDETERMINED
        ),
        score=pc.if_else(
            has_letter, 1 - best_bits / np.maximum(second_best_bits, 1), 0.0
        ),
    )
