"""Near-duplicate detection by SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are deduplicated before the search, so any number of exact duplicates is searched as a single row.
"""

from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from outskirts.llm import batches
from outskirts.operators.components import connected_components
from outskirts.parameters import require_integer
from outskirts.plans.joins import lookup_join, unique_column_name
from outskirts.plans.scratch import materialize, materialize_counted, releases_scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Buckets up to this size are scanned in full. For larger ones, each probe enumerates and looks up its neighbors.
MAX_SCANNED_BUCKET = 64

_SEGMENT_BITS = 32
_MAX_SUPPORTED_DISTANCE = 4
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, including duplicates. A text shorter than a shingle is treated as one shingle, and null
    or blank text yields 0.
    """
    require_integer("shingle_words", shingle_words, 1)
    return batches.apply_text_udf(
        partial(_fingerprints, shingle_words=shingle_words), "long", text
    )


@releases_scratch
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    Duplicate rows are preserved. Rows with null ids are linked like any other; a group with only null ids has a null
    ``component_id``.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    representatives = _group_representatives(
        fingerprints.select("fingerprint", F.col("doc_id").alias("leader")),
        max_distance,
    )
    grouped = lookup_join(fingerprints, representatives, ["fingerprint"], "left")
    return grouped.select(
        "doc_id", "fingerprint", F.coalesce("leader", "doc_id").alias("component_id")
    )


@releases_scratch
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of :func:`near_duplicate_groups`.

    The row with the lowest ``doc_id`` is kept, with nulls ordered last and ties broken arbitrarily.
    ``docs`` is read more than once, and is materialized to the shared folder only if it has duplicate ids.
    """
    row_col = unique_column_name(docs, "row")
    keyed_docs = _with_row_key(docs, row_col)
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", F.col(row_col).alias("row")
    ).alias("leader")
    members = materialize(
        keyed_docs.select(
            fingerprint("text", shingle_words).alias("fingerprint"), sort_key
        )
    )
    grouped = lookup_join(
        members.withColumnRenamed("leader", "own"),
        _group_representatives(members, max_distance),
        ["fingerprint"],
    )
    duplicate_keys = grouped.filter("own != leader").select(
        "own.doc_id", F.col("own.row").alias(row_col)
    )
    return lookup_join(keyed_docs, duplicate_keys, ["doc_id", row_col], "anti").drop(
        row_col
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each pair ``a``, ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance`` once.

    Fingerprints are indexed in two hash tables, one per half. If two fingerprints are close, one of their halves is
    within a small radius, so each probes the tables with the Hamming balls around its halves and verifies the
    candidates. Oversized buckets are not scanned: the probe enumerates the other half within the remaining distance
    and looks up complete fingerprints. This bounds the work per fingerprint regardless of skew.
    """
    require_integer("max_distance", max_distance, 0)
    if max_distance > _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be at most {_MAX_SUPPORTED_DISTANCE}, got {max_distance}"
        )
    radii = [max_distance // 2, max(max_distance - 1, 0) // 2]
    index = _probes(fingerprints, [0, 0]).selectExpr("bucket", "a AS b")
    probes = _probes(fingerprints, radii)

    bucket_sizes = index.groupBy("bucket").count()
    oversized_buckets, n_oversized = materialize_counted(
        bucket_sizes.filter(F.col("count") > MAX_SCANNED_BUCKET).select("bucket")
    )
    scannable_index = (
        lookup_join(index, oversized_buckets, ["bucket"], "anti")
        if n_oversized
        else index
    )
    pairs = probes.join(scannable_index.hint("shuffle_hash"), "bucket").select(
        "a", "b", "half", "flips"
    )
    if n_oversized:
        expanded_probes = _expand_probes(
            lookup_join(probes, oversized_buckets, ["bucket"], "semi"), max_distance
        )
        pairs = pairs.unionByName(
            expanded_probes.join(
                fingerprints.selectExpr("fingerprint AS b").hint("shuffle_hash"), "b"
            )
        )

    is_first_match = f"(flips != 0 OR a < b) AND (half = 0 OR bit_count((a ^ b) & {2**_SEGMENT_BITS - 1}) > {radii[0]})"
    return pairs.filter(
        f"bit_count(a ^ b) <= {max_distance} AND {is_first_match}"
    ).select("a", "b")


def _with_row_key(docs: DataFrame, row_col: str) -> DataFrame:
    """Add a column ``row_col`` that, together with ``doc_id``, forms a unique key that is stable across reads."""
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs.withColumn(row_col, F.lit(0))
    return materialize(docs.withColumn(row_col, F.monotonically_increasing_id()))


def _probes(fingerprints: DataFrame, radii: list[int]) -> DataFrame:
    """List the buckets within a radius of each ``half`` of fingerprint ``a``, skipping those higher than its own."""
    halves = fingerprints.select(
        F.col("fingerprint").alias("a"), F.explode(F.lit([0, 1])).alias("half")
    )
    probes = halves.withColumn(
        "flips", F.explode(_hamming_ball_masks(radii)[F.col("half")])
    )
    segment = f"(shiftright(a, {_SEGMENT_BITS} * half) & {2**_SEGMENT_BITS - 1})"
    return probes.filter(f"{segment} ^ flips <= {segment}").withColumn(
        "bucket", F.expr(f"2 * ({segment} ^ flips) + half")
    )


def _expand_probes(probes: DataFrame, max_distance: int) -> DataFrame:
    """Enumerate every fingerprint ``b`` in a probe's bucket within ``max_distance``, even if absent from the data."""
    remaining_masks = _hamming_ball_masks(range(max_distance + 1))[
        max_distance - F.bit_count("flips")
    ]
    candidate_expr = f"a ^ shiftleft(flips, {_SEGMENT_BITS} * half) ^ shiftleft(rest, {_SEGMENT_BITS} * (1 - half)) AS b"
    return probes.withColumn("rest", F.explode(remaining_masks)).selectExpr(
        "a", candidate_expr, "half", "flips"
    )


def _hamming_ball_masks(radii: list[int] | range) -> Column:
    """For each radius, return all 32-bit masks with at most that many bits set."""
    bits = [1 << bit for bit in range(_SEGMENT_BITS)]
    masks = [
        [
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ]
        for radius in radii
    ]
    return F.array(
        *(F.expr(f"array({', '.join(f'{mask}L' for mask in ball)})") for ball in masks)
    )


def _group_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to the group's minimum ``leader`` value."""
    deduplicated = materialize(
        members.groupBy("fingerprint").agg(
            F.min("leader").alias("leader"), F.count("*").alias("n")
        )
    )
    roots = connected_components(
        find_similar_fingerprints(deduplicated, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = lookup_join(deduplicated, roots, ["fingerprint"], "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = duplicates.groupBy("root").agg(F.min("leader").alias("leader"))
    return lookup_join(
        duplicates.select("fingerprint", "root"), representatives, ["root"]
    ).drop("root")


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    n_shingles = []

    def extract_shingles(text: bytes) -> map:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        n_shingles.append(len(words) - width + 1 if words else 0)
        return map(b" ".join, zip(*(words[offset:] for offset in range(width))))

    shingles = chain.from_iterable(
        map(extract_shingles, texts.cast(pa.large_binary()).to_pylist())
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")

    # Building a histogram of each byte and expanding it to bit counts is far cheaper than counting bits directly.
    bin_offsets = 256 * batches.parent_indices(n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > np.array(n_shingles)[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
