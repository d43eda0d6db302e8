"""Byte-pair encoding and decoding (Sennrich et al., 2016) with the vocabulary of a ``tokenizer.json`` file.

Merging, special tokens and decoding are implemented here. Unicode normalization and pre-tokenization are delegated
to the ``tokenizers`` library, because the ids depend on the exact version of its Unicode tables.
"""

import json
import os
import re
from array import array
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from outskirts.llm import batches
from outskirts.llm.chunks import BOUNDARY_PUNCTUATION, ChunkEncoder

# Maps a pair of token ids to (merge rank, merged token id).
Merges = dict[tuple[int, int], tuple[int, int]]

# Pipeline steps of tokenizers with an end-of-word suffix, in tokenizer.json format. None crosses a word boundary.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_CHUNK_BOUNDARY = re.compile(
    rf"\s|[A-Za-z][{re.escape(BOUNDARY_PUNCTUATION.decode())}]"
)
_LATIN_LETTERS = "".join(
    filter(re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]").match, map(chr, range(256)))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_CONTEXT_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file, so executors do not need access to it."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode_texts(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``with_decoded`` is set, a ``decoded_text`` column in the same pass.

    No tokens are inserted, nothing is truncated, and special tokens in the text map to their ids. Null and empty
    texts have no tokens. Rows are encoded independently, without a shuffle. A word of n bytes takes O(n log n) time.
    """
    fields = {"token_ids": "array<int>"} | (
        {"decoded_text": "string"} if with_decoded else {}
    )
    encode = partial(
        _encode,
        shipped=_validate_and_broadcast(docs.sparkSession, tokenizer_path),
        with_decoded=with_decoded,
    )
    encoded = batches.apply_text_udf(
        encode, ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    )
    return docs.withColumns({name: encoded[name] for name in fields})


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, including special tokens.

    Tokens are joined with spaces, or by the tokenizer's decoder if it has one. Null and unknown ids are
    skipped, and a null array decodes to an empty string.
    """
    broadcast = _validate_and_broadcast(df.sparkSession, tokenizer_path)
    ids = F.coalesce(F.array_compact("token_ids"), F.array().cast("array<int>"))
    return df.withColumn(
        "decoded_text",
        batches.apply_array_udf(partial(_decode, shipped=broadcast), "string", ids),
    )


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Merge adjacent symbols until no merge applies, lowest rank first and breaking ties left to right.

    The symbols form a doubly linked list that is modified in place. The heap uses lazy deletion: an entry whose
    pair has changed since it was pushed is detected by its rank and skipped.
    """
    get_merge, length = merges.get, len(symbols)
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(get_merge, zip(symbols, symbols[1:])))
        if merge
    ]
    heapify(heap)
    next_pos = list(range(1, length + 2))
    prev_pos = list(range(-1, length))
    # One sentinel serves both ends of the list, as index `length` and as index -1.
    symbols.append(None)
    while heap:
        merge, pos = heappop(heap)
        second_pos = next_pos[pos]
        if get_merge((symbols[pos], symbols[second_pos])) != merge:
            continue
        symbols[pos], symbols[second_pos] = merge[1], None
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if next_merge := get_merge((symbols[left], merge[1])):
            heappush(heap, (next_merge, left))
        if next_merge := get_merge((merge[1], symbols[right])):
            heappush(heap, (next_merge, pos))
    return [symbol for symbol in symbols if symbol is not None]


def supports_chunking(config: dict) -> bool:
    """Return whether a tokenizer is known to produce the same ids when texts are first split into chunks."""
    normalizers = _steps(config["normalizer"], "normalizers")
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    byte_level = [
        step
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and all(step in (_WORDWISE_SPLIT, *byte_level) for step in pre_tokenizers)
        and any(
            step == _WORDWISE_SPLIT or step.get("use_regex", True)
            for step in pre_tokenizers[:1]
        )
        and not any(
            _CHUNK_BOUNDARY.search(token["content"]) or _needs_context(token)
            for token in config["added_tokens"]
        )
    )


class BytePairCodec:
    """BPE encoder and decoder built from the contents of a tokenizer file."""

    def __init__(self, file_text: str) -> None:
        config = json.loads(file_text)
        model = config["model"]
        self._vocabulary: dict[str, int] = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges: Merges = {
            (self._vocabulary[a], self._vocabulary[b]): (rank, self._vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        }

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (self._vocabulary | self._special).items()
        }
        self._strings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )

        pipeline = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        self._decoder = pipeline.decoder
        can_chunk = supports_chunking(config)
        self._chunks = ChunkEncoder(
            lambda chunks: list(map(self._encode_chunk, chunks)), can_chunk
        )
        # These tokenizers never split a plain word and map each character independently, so a lookup table is enough.
        self._spelling = can_chunk and {
            ord(c): "".join(self._words(c)) for c in " " + _LATIN_LETTERS
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._chunks.encode(texts)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().to_numpy()
        unknown_id = len(self._strings) - 1
        strings = self._strings.take(
            np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
        )
        offsets = batches.lengths_to_offsets(token_ids.value_lengths().to_numpy())
        if strings.null_count:
            offsets = batches.lengths_to_offsets(
                strings.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens = pa.ListArray.from_arrays(offsets, strings.drop_null())
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = array("i")
        for part in self._around_special.split(chunk):
            if part in self._special:
                ids.append(self._special[part])
                continue
            is_plain = self._spelling and _PLAIN_WORD.fullmatch(part)
            for word in (
                [part.translate(self._spelling)] if is_plain else self._words(part)
            ):
                symbols = map(
                    self._vocabulary.get, [*word[:-1], word[-1] + self._word_end]
                )
                ids.extend(
                    merge_symbols(
                        [symbol for symbol in symbols if symbol is not None],
                        self._merges,
                    )
                )
        return ids.tobytes()

    def _words(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]


@batches.cache_per_worker
def _get_codec(file_text: str) -> BytePairCodec:
    """Build one codec per Python worker, so its chunk cache is reused across tasks."""
    return BytePairCodec(file_text)


def _encode(texts: pa.Array, shipped: Broadcast, with_decoded: bool) -> pa.StructArray:
    ids = _get_codec(shipped.value).encode(texts)
    return batches.make_struct_array(
        token_ids=ids,
        **({"decoded_text": _decode(ids, shipped)} if with_decoded else {}),
    )


def _decode(ids: pa.ListArray, shipped: Broadcast) -> pa.Array:
    return _get_codec(shipped.value).decode(ids)


def _validate_and_broadcast(spark: SparkSession, path: str) -> Broadcast:
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    if (
        model["type"] != "BPE"
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or not config["pre_tokenizer"]
    ):
        raise ValueError(
            f"{path} must hold a BPE model with a pre-tokenizer and none of {_UNSUPPORTED_OPTIONS}"
        )
    if any(map(_needs_context, config["added_tokens"])):
        raise ValueError(
            f"the added tokens of {path} must have none of {_CONTEXT_OPTIONS}"
        )
    return broadcast_tokenizer(spark, path)


def _needs_context(added_token: dict) -> bool:
    return any(map(added_token.get, _CONTEXT_OPTIONS))


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []
