"""Pack tokenized documents into training sequences without splitting documents that fit (Ding et al., 2024).

Only the length histogram is collected to the driver, where it is turned into a plan of packing patterns. Each piece is
then assigned a slot by its rank among pieces of the same length, so packing is global rather than per shard.
"""

import json
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from outskirts.llm import batches
from outskirts.llm.bpe import broadcast_tokenizer, supports_chunking
from outskirts.llm.chunks import ChunkEncoder
from outskirts.llm.packing_plan import Pattern, plan_sequences
from outskirts.parameters import require_integer
from outskirts.plans.ranking import number_rows
from outskirts.plans.scratch import materialize, releases_scratch

SEQUENCE_TOKENS = 2048

_CHUNKS_PER_CALL = 500
_RUN_FIELDS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "offset",
)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``tokens``
    (ids as little-endian uint32). Only documents over ``capacity`` are split, and only their first piece may be short.
    Null or empty text yields just ``end_id``. Each input row is a separate document, even with a null or duplicate id.
    """
    require_integer("capacity", capacity, 1)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return batches.map_batches(
        docs.select(F.col("doc_id").cast("long"), batches.text_or_empty()),
        partial(
            _split_into_pieces,
            shipped=tokenizer_broadcast,
            end_id=end_id,
            capacity=capacity,
        ),
        "doc_id long, piece int, start long, length long, tokens binary",
    )


@releases_scratch
def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    No sequence exceeds ``capacity``. Every row, including duplicates, is assigned exactly once; the order of rows with
    equal length is arbitrary. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    require_integer("capacity", capacity, 1)
    materialized = materialize(
        pieces.selectExpr(
            "length", "monotonically_increasing_id() AS row", "struct(*) AS piece"
        )
    )
    counts = dict(
        materialized.groupBy(
            F.when(F.col("length").between(1, capacity), F.col("length"))
        )
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"every length must lie between 1 and {capacity}")

    # Safe to broadcast: the number of runs is bounded by the capacity.
    runs = F.broadcast(
        materialized.sparkSession.createDataFrame(
            _plan_to_runs(plan_sequences(counts, capacity))
        )
    )
    ranked = number_rows(materialized, "row", ["length"], "rank").join(runs, "length")
    assigned = ranked.withColumn("place", F.expr("rank - first_rank")).filter(
        "place >= 0 AND place < n_pieces"
    )
    piece = F.col("piece").withField(
        "sequence_id", F.expr("first_sequence + place DIV per_sequence")
    )
    piece = piece.withField("offset", F.expr("offset + place % per_sequence * length"))
    return assigned.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``tokens``, ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "tokens"))).alias(
        "pieces"
    )
    tokens = F.aggregate(
        "pieces.tokens", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    columns = (
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        tokens.alias("tokens"),
    )
    return packed.groupBy("sequence_id").agg(pieces).select("sequence_id", *columns)


def _plan_to_runs(plan: Counter[Pattern]) -> pa.Table:
    """Return one row per pattern and length, with the run of consecutive piece ranks assigned to its slots."""
    runs = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            runs.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_FIELDS)).T),
        names=_RUN_FIELDS,
    )


def _split_into_pieces(
    rows: batches.Batches, shipped: Broadcast, end_id: int, capacity: int
) -> batches.Batches:
    for batch in rows:
        for row_slice in batches.iter_slices(batch["text"]):
            encoded = _get_encoder(shipped.value).encode(batch["text"][row_slice])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            ).astype("<u4")
            n_full_pieces, remainder = np.divmod(
                encoded.value_lengths().to_numpy().astype(np.int64), capacity
            )
            text_indices = batches.parent_indices(n_full_pieces + 1)
            first_piece = batches.lengths_to_offsets(n_full_pieces + 1)[text_indices]
            piece_indices = np.arange(len(text_indices)) - first_piece
            lengths = np.where(
                piece_indices == 0, remainder[text_indices] + 1, capacity
            )
            offsets = batches.lengths_to_offsets(lengths)
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(text_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": offsets[:-1] - offsets[first_piece],
                    "length": lengths,
                    "tokens": pa.Array.from_buffers(
                        pa.binary(), len(text_indices), buffers
                    ),
                }
            )


@batches.cache_per_worker
def _get_encoder(file_text: str) -> ChunkEncoder:
    """Return a ``tokenizers``-backed encoder with a chunk cache, created once per Python worker."""
    tokenizer = Tokenizer.from_str(file_text)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        encoded_chunks = []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            chunk_batch = chunks[start : start + _CHUNKS_PER_CALL]
            encoding = tokenizer.encode(
                chunk_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<i4").tobytes()
            byte_offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(chunk_batch) + 1))
            ).tolist()
            encoded_chunks += [
                ids[begin:end] for begin, end in zip(byte_offsets, byte_offsets[1:])
            ]
        return encoded_chunks

    return ChunkEncoder(encode_chunks, supports_chunking(json.loads(file_text)))
