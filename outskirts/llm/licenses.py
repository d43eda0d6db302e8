"""Detect license notices: MinHash (Broder, 1997) finds candidates and exact shingle containment verifies them.

Each sliding window of each text is hashed into LSH bands and looked up in a broadcast template index, all in a single
codegen loop. Only the context around each hit is shuffled. No Python runs on the executors.
"""

import json
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outskirts.llm.expressions import let, extract_terms
from outskirts.llm.license_templates import TEMPLATES, LicenseTemplate
from outskirts.parameters import require_fraction, require_integer
from outskirts.plans.scratch import materialize

SHINGLE_WORDS = 3
MAX_INDEX_ROWS = 1_000_000

# Sizes in shingles. Any piece-length span falls entirely within one window, and any template within one section.
WINDOW = 8
STRIDE = 4
PIECE_SHINGLES = WINDOW - STRIDE + 1
SECTION_SHINGLES = 2048


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
    rows_per_band: int = 1,
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with its ``containment`` and ``first_word`` position.

    A template matches if one text span contains at least ``min_containment`` of its three-word shingles, ignoring case
    and punctuation. A match is suppressed only by a better, overlapping match from the same family. The number of
    bands is chosen to keep the false negative rate at or below ``miss_probability``; see :func:`bands_needed`.

    Null texts and texts shorter than three words never match. Rows with the same ``doc_id``, including null, are
    reported together. A template shorter than three words raises an error.
    """
    templates_df = _shingled_templates(docs.sparkSession, templates)
    sizes = [row[0] for row in templates_df.select(F.size("shingles")).collect()]
    bands = max(
        bands_needed(size, min_containment, miss_probability, rows_per_band)
        for size in set(sizes)
    )

    # Shard the index if it is too large for one broadcast, and scan the texts once per shard.
    n_shards = math.ceil(sum(sizes) * bands / MAX_INDEX_ROWS)
    sections = _split_sections(docs, overlap=max(sizes) + WINDOW)
    shards = (
        templates_df.filter(F.pmod("template", n_shards) == shard_id)
        for shard_id in range(n_shards)
    )
    matches = [
        _verify_candidates(
            _find_candidates(sections, shard, bands, rows_per_band),
            shard,
            min_containment,
        )
        for shard in shards
    ]
    return _best_matches_per_family(
        reduce(DataFrame.union, map(materialize, matches[1:]), matches[0])
    )


def bands_needed(
    template_size: int,
    min_containment: float,
    miss_probability: float,
    rows_per_band: int,
) -> int:
    """Return the number of LSH bands needed to keep the false negative rate at or below ``miss_probability``.

    ``template_size`` is in shingles. Some template piece has at least the average number of matching shingles, and some
    window covers it. This gives a lower bound on their Jaccard similarity s, and all b bands of r rows miss with
    probability (1 - s^r)^b.
    """
    require_integer("a template's number of shingles", template_size, 1)
    require_integer("rows_per_band", rows_per_band, 1)
    require_fraction("miss_probability", miss_probability)
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"min_containment must be above 0 and at most 1, got {min_containment!r}"
        )
    min_shared = math.ceil(
        math.ceil(min_containment * template_size)
        / math.ceil(template_size / PIECE_SHINGLES)
    )
    similarity = min_shared / (WINDOW + min(template_size, PIECE_SHINGLES) - min_shared)
    return math.ceil(
        math.log(miss_probability) / math.log(1 - similarity**rows_per_band)
    )


def _shingled_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return each template's ``license``, ``family`` and ``shingles``, with a hash id in the ``template`` column."""
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    parsed = F.from_json(
        templates_json, "array<struct<license: string, family: string, text: string>>"
    )
    templates_df = spark.range(1, numPartitions=1).select(F.inline(parsed))
    return materialize(
        templates_df.select(
            "license",
            "family",
            F.xxhash64(*LicenseTemplate._fields).alias("template"),
            _shingles(),
        )
    )


def _find_candidates(
    sections: DataFrame, templates_df: DataFrame, bands: int, rows_per_band: int
) -> DataFrame:
    """Return the shingle span (``stretch``) around each window that shares a band key with a ``template`` piece."""
    pieces = templates_df.withColumn(
        "at",
        F.expr(f"explode(sequence(0, greatest(size(shingles) - {PIECE_SHINGLES}, 0)))"),
    )
    index = _with_band_keys(pieces, PIECE_SHINGLES, bands, rows_per_band).selectExpr(
        "key", "template", "size(shingles) AS size"
    )

    windows = sections.withColumn(
        "at", F.expr(f"explode(sequence(0, size(shingles) - 1, {STRIDE}))")
    )
    hits = _with_band_keys(windows, WINDOW, bands, rows_per_band).join(
        F.broadcast(index.distinct()), "key"
    )
    span_start = F.greatest(F.col("at") - F.col("size"), F.lit(0))
    span = F.slice("shingles", span_start + 1, 2 * F.col("size") + WINDOW).alias(
        "stretch"
    )
    return hits.select(
        "doc_id", "template", (F.col("section") + span_start).alias("begin"), span
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, templates_df: DataFrame, min_containment: float
) -> DataFrame:
    """Filter candidates by containment and trim each to a minimal span from ``first_word`` to ``last_word``."""

    def covering_prefix_length(span: Column) -> Column:
        return F.array_position(
            span, F.try_element_at(F.array_intersect(span, "shingles"), F.lit(-1))
        ).cast("int")

    shared_shingles = F.array_intersect("stretch", "shingles")
    end = covering_prefix_length(F.col("stretch"))
    start = end - covering_prefix_length(F.reverse(F.slice("stretch", 1, end)))
    scored = candidates.join(F.broadcast(templates_df), "template").select(
        "doc_id",
        "family",
        "license",
        (F.size(shared_shingles) / F.size(F.array_distinct("shingles"))).alias(
            "containment"
        ),
        (F.col("begin") + start).alias("first_word"),
        (F.col("begin") + end + SHINGLE_WORDS - 2).alias("last_word"),
    )
    return scored.filter(F.col("containment") >= min_containment)


def _shingles() -> Column:
    def hash_shingles(words: Column) -> Column:
        first_words = F.slice(
            words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))
        )
        return F.transform(
            first_words,
            lambda word, i: F.xxhash64(
                word, *(words[i + k] for k in range(1, SHINGLE_WORDS))
            ),
        )

    return let(extract_terms(F.col("text")), hash_shingles).alias("shingles")


def _split_sections(docs: DataFrame, overlap: int) -> DataFrame:
    """Split each text's ``shingles`` into overlapping sections to bound row size. ``section`` is the start offset."""

    def split_shingles(shingles: Column) -> Column:
        def build_section(start: Column) -> Column:
            return F.struct(
                start.alias("section"),
                F.slice(shingles, start + 1, SECTION_SHINGLES + overlap).alias(
                    "shingles"
                ),
            )

        starts = F.sequence(F.lit(0), F.size(shingles) - 1, F.lit(SECTION_SHINGLES))
        return F.when(F.size(shingles) > 0, F.transform(starts, build_section))

    return docs.select("doc_id", F.inline(let(_shingles(), split_shingles)))


def _with_band_keys(
    df: DataFrame, width: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Explode to one row per band, with the MinHash ``key`` of ``width`` shingles starting at offset ``at``."""
    shingle_columns = {
        f"s{k}": F.expr(f"coalesce(shingles[least(at + {k}, size(shingles) - 1)], 0)")
        for k in range(width)
    }
    banded = df.withColumns(shingle_columns).withColumn(
        "seed", F.explode(F.array(*(F.xxhash64(F.lit(band)) for band in range(bands))))
    )
    hash_exprs = (
        ", ".join(f"xxhash64({name} ^ seed ^ {row})" for name in shingle_columns)
        for row in range(rows_per_band)
    )
    return banded.withColumn(
        "key", F.expr(" ^ ".join(f"least({row_hashes})" for row_hashes in hash_exprs))
    )


def _best_matches_per_family(matches: DataFrame) -> DataFrame:
    """Return the best match per document and license, breaking ties by earliest position.

    Matches that overlap a better one from the same family are dropped first. Overlaps are detected per word position
    rather than pairwise, which avoids quadratic time on texts with many notices.
    """
    words = matches.distinct().withColumn(
        "word", F.explode(F.sequence("first_word", "last_word"))
    )
    with_best = words.withColumn(
        "best",
        F.max("containment").over(Window.partitionBy("doc_id", "family", "word")),
    )
    best_matches = (
        with_best.groupBy(*matches.columns)
        .agg(F.max("best").alias("best"))
        .filter("containment = best")
    )
    earliest_best = F.max_by(
        "first_word", F.struct("containment", -F.col("first_word"))
    ).alias("first_word")
    return best_matches.groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), earliest_best
    )
