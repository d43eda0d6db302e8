"""Helpers for running NumPy and Arrow functions on Spark batches of texts, in size-bounded slices."""

import functools
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1 << 14

Batches = Iterator[pa.RecordBatch]
Model = TypeVar("Model")

_worker_cache: dict[tuple[Callable, Any], Any] = {}


def apply_array_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply ``func`` to each batch of ``column`` as an Arrow UDF."""
    _add_package_to_pythonpath()

    def process_batch(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(process_batch, return_type)(column)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to size-bounded slices of a text column. Nulls are passed as empty strings."""

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return apply_array_udf(process_slices, return_type, text_or_empty(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    _add_package_to_pythonpath()
    return df.mapInArrow(func, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    _add_package_to_pythonpath()
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(lambda a, b: func(a, b), schema)
    )


def cache_per_worker(build: Callable[[Any], Model]) -> Callable[[Any], Model]:
    """Cache the result of the single-argument function ``build`` across the tasks of a Python worker.

    All decorated functions share a single-entry cache, so a worker that moves on to the next stage of a job evicts
    the previous stage's result.
    """

    @functools.wraps(build)
    def wrapper(source: Any) -> Model:
        if (build, source) not in _worker_cache:
            _worker_cache.clear()
            _worker_cache[build, source] = build(source)
        return _worker_cache[build, source]

    return wrapper


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit("")).alias("text")


def iter_slices(texts: pa.Array, max_bytes: int | None = None) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. An oversized text gets its own slice."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    ends, start = lengths.cumsum(), 0
    while start < len(texts):
        stop_by_size = ends.searchsorted(
            ends[start] - lengths[start] + (max_bytes or SLICE_BYTES), side="right"
        )
        stop = min(max(int(stop_by_size), start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the words in order, with the row index of each."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word).dictionary_encode(),
        parent_indices(token_lists.value_lengths().to_numpy())[is_word],
    )


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return the index of the parent list of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _add_package_to_pythonpath() -> None:
    """Let the Python workers of a local session import this package from a source checkout."""
    environment = SparkSession.active().sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    repo_root = str(Path(__file__).resolve().parents[2])
    if repo_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])
