"""Batch tokenization that splits texts at word boundaries and encodes each distinct chunk once."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from outskirts.llm import batches

MAX_CACHED_CHUNKS = 1_000_000
_MAX_CACHED_BYTES = 32
_ENCODED = pa.schema({"chunk": pa.large_string(), "ids": pa.large_binary()})

# Punctuation that starts a new chunk after a word. Excludes characters used in special tokens.
BOUNDARY_PUNCTUATION = b"!\"#$%&'()*+,-./:;=?@"

_IS_BOUNDARY_PUNCTUATION = batches.byte_lookup_table(BOUNDARY_PUNCTUATION)
_MAY_START_CHUNK = batches.byte_lookup_table(b" \n" + BOUNDARY_PUNCTUATION)
_IS_LETTER = batches.byte_lookup_table(string.ascii_letters.encode())

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MAY_END_IN_SPACE = batches.byte_lookup_table(b"\xc2\x80\x81\x9a")


class ChunkEncoder:
    """Tokenizes texts using a function that encodes chunks as packed little-endian 32-bit token ids.

    If ``split_texts`` is set, a chunk ends where a space or line feed follows non-whitespace, and where punctuation
    follows an ASCII letter. This is only valid for tokenizers that use no context across those boundaries. Otherwise
    each text is a single chunk.
    """

    def __init__(
        self, encode_chunks: Callable[[list[str]], list[bytes]], split_texts: bool
    ) -> None:
        self._encode_chunks = encode_chunks
        self._cut = split_texts
        self._cache = _ENCODED.empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = batches.utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cut:
            indices = 2 + np.flatnonzero(_MAY_START_CHUNK[data[2:]])
            previous = data[indices - 1]
            follows_text = (previous > ord(" ")) & ~_MAY_END_IN_SPACE[data[indices - 2]]
            is_boundary[indices] = np.where(
                _IS_BOUNDARY_PUNCTUATION[data[indices]],
                _IS_LETTER[previous],
                follows_text,
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )

        dict_encoded = chunks.dictionary_encode()
        ids, chunk_offsets = batches.utf8_bytes(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            chunk_offsets[boundaries.searchsorted(text_offsets)] // 4, ids.view("<i4")
        )

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return packed ids for distinct chunks. The cache is an Arrow table, a quarter the size of a dict."""
        cached = self._cache.filter(pc.is_in(self._cache["chunk"], chunks))
        missing = chunks.filter(pc.invert(pc.is_in(chunks, cached["chunk"])))
        new_entries = pa.table(
            [missing, self._encode_chunks(missing.to_pylist())], _ENCODED
        )

        cacheable = new_entries.filter(
            pc.less_equal(pc.binary_length(missing), _MAX_CACHED_BYTES)
        )
        self._cache = (
            pa.concat_tables([self._cache, cacheable])
            if len(cacheable)
            else self._cache
        )
        if len(self._cache) > MAX_CACHED_CHUNKS:
            # Frequent chunks tend to appear first, so evict the newest entries.
            self._cache = self._cache[: 3 * MAX_CACHED_CHUNKS // 4]

        lookup = pa.concat_tables([cached, new_entries])
        return lookup["ids"].take(pc.index_in(chunks, lookup["chunk"])).combine_chunks()
