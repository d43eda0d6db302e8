"""Score documents with a recurrent language model trained on the same corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token. Each of the most frequent words
has its own network symbol. All other words are hashed by prefix into buckets (the ``group`` column) with one symbol
each, and share that symbol's probability in proportion to their count plus 0.5. Every word in the corpus therefore
gets its own probability while the network size stays fixed.

Exact word counts stay in a Spark table. A bounded number of the highest are sent to tasks, and the rest are joined in.
"""

import copy
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm import batches
from outskirts.llm.gru import EOS_ID, Adam, GRUNetwork
from outskirts.parameters import DEFAULT_SEED, require_integer
from outskirts.plans.joins import salted_join
from outskirts.plans.scratch import materialize

MAX_SHIPPED_WORDS = 1 << 18
N_WORD_BUCKETS = 251
SMOOTHING = 0.5

# Words never contain whitespace, so the EOS token cannot collide with one.
_EOS_TOKEN = "\n"
_SLICE_BYTES = 8 << 20
_MAX_BATCH_SEQUENCES = 512
_MIN_STEPS_PER_SLICE = 48
_TOKENS_PER_SCORED_WINDOW = 1 << 14

# Parameters are averaged as fixed-point integers in these units, so the result is independent of summation order.
_PARAMETER_UNIT = 2.0**-20
_TOKENS_PER_WEIGHT = 1024
_PARAMETERS_PER_ROW = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters. ``window`` is the truncated backpropagation length in time steps."""

    vocabulary: int = 2000
    hidden: int = 16
    classes: int = 32
    window: int = 16
    rounds: int = 4
    learning_rate: float = 0.03
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        for name in ("vocabulary", "hidden", "classes", "window", "rounds"):
            require_integer(name, getattr(self, name), 1)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` and their ``counts``. The first ``n_modelled`` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    n_modelled: int
    n_texts: int
    group_masses: np.ndarray

    def symbol_frequencies(self) -> np.ndarray:
        smoothed_counts = (
            np.append(self.n_texts, self.counts[: self.n_modelled]) + SMOOTHING
        )
        return np.concatenate([smoothed_counts, self.group_masses])

    def look_up(self, words: pa.Array, among: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and frequency rank. Words outside the top ``among`` get rank ``among``."""
        ranks = pc.index_in(words, self.words[:among]).fill_null(among).to_numpy()
        return (
            1
            + np.where(
                ranks < self.n_modelled, ranks, self.n_modelled + word_buckets(words)
            ),
            ranks,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and a table of every training ``word`` with its ``count``."""

    network: GRUNetwork
    lexicon: Lexicon
    word_counts: DataFrame
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count all tokens in ``docs`` and train the network for one epoch.

    Texts are assigned to rounds by hash, each round twice as large as the last. In each round, every task trains a
    replica with truncated backpropagation, and Spark averages the replicas weighted by token count (McDonald et al.,
    2010). The weights therefore depend on the input partitioning; the counts do not. Null text is treated as empty,
    duplicate rows are all counted, and empty input yields a uniform distribution over symbols.
    """
    texts = docs.select(batches.text_or_empty())
    partial_counts = batches.map_batches(
        texts, _count_words, "word string, group int, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word", "group").agg(F.sum("count").alias("count"))
    )
    lexicon, n_tokens, n_distinct = _build_lexicon(word_counts, training.vocabulary)

    network = GRUNetwork(
        lexicon.symbol_frequencies(), training.hidden, training.classes, training.seed
    )
    hash_bucket = 1 + F.pmod(F.xxhash64("text"), 2**training.rounds - 1)
    for round_index in range(training.rounds):
        train = partial(
            _train_replica, network=network, lexicon=lexicon, training=training
        )
        round_texts = texts.filter(F.shiftright(hash_bucket, round_index) == 1)
        updates = batches.map_batches(
            round_texts, train, "weight long, first long, change array<long>"
        )
        _apply_mean_update(network.parameters, updates)
    return LanguageModel(network, lexicon, word_counts, n_tokens, n_distinct)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

    ``score`` is the network's score for the full text, with hidden state carried from the first token through EOS.
    ``base_score`` is the unigram score with add-0.5 smoothing over all words plus one unknown word. Null or empty text
    is scored as a single EOS token. Rows with null or duplicate ids are scored separately; other columns are dropped.
    """
    score = partial(_score_texts, network=model.network, lexicon=model.lexicon)
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, rare array<string>, score double"
    scored = batches.map_batches(
        docs.select(F.col("doc_id").cast("long"), batches.text_or_empty()),
        score,
        schema,
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    # Rare words were scored as unknown. Correct the scores of those seen in training using their exact counts.
    rare_words = scored.select("row", F.explode("rare").alias("word"))
    known_rare_words = salted_join(
        rare_words, model.word_counts.drop("group"), ["word"]
    )
    gain = F.log10(F.col("count") / SMOOTHING + 1)
    corrections = known_rare_words.groupBy("row").agg(
        F.count("*").alias("n_seen"), F.sum(gain).alias("gain")
    )

    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_seen")).alias("n_known"),
        (
            F.col("log_counts") + F.zeroifnull("gain") - log_total * F.col("n_tokens")
        ).alias("base_score"),
        (F.col("score") + F.zeroifnull("gain")).alias("score"),
    )


def word_buckets(words: pa.Array) -> np.ndarray:
    """Hash each word into a bucket by its first two bytes, a good indicator of its language and word type."""
    data, offsets = batches.utf8_bytes(words)
    first = data[offsets[:-1]].astype(np.int32)
    second = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
    return (31 * first + second) % N_WORD_BUCKETS


def text_log_likelihoods(
    network: GRUNetwork, stream: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the natural log probability of each text in a symbol stream, one window at a time.

    Texts are batched longest first, so finished ones drop off the end of the batch and the windows can grow.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = batches.lengths_to_offsets(lengths)[order]
    remaining = lengths[order]
    totals = np.zeros(len(lengths))
    state = network.initial_state(len(lengths))
    while n_active := np.count_nonzero(remaining > 0):
        steps = np.arange(
            np.clip(_TOKENS_PER_SCORED_WINDOW // n_active, 1, remaining[n_active // 2])
        )[:, None]
        positions = starts[:n_active] + np.minimum(steps, remaining[:n_active] - 1)
        log_probs, state = network.log_probabilities(
            stream[positions - 1], stream[positions], state[:, :n_active]
        )
        totals[order[:n_active]] += log_probs.sum(
            axis=0, dtype=float, where=steps < remaining[:n_active]
        )
        starts = starts[:n_active] + len(steps)
        remaining = remaining[:n_active] - len(steps)
    return totals


def _apply_mean_update(parameters: np.ndarray, updates: DataFrame) -> None:
    """Add the weighted mean of the replica updates in place. Each row covers a few parameters from index ``first``."""
    means = (
        F.expr(f"sum(weight * get(change, {i})) / sum(weight)")
        for i in range(_PARAMETERS_PER_ROW)
    )
    mean_update = (
        updates.groupBy("first")
        .agg(F.array(*means).alias("change"))
        .toArrow()
        .sort_by("first")
    )
    if len(mean_update):
        parameters += (
            _PARAMETER_UNIT
            * pc.list_flatten(mean_update["change"]).drop_null().to_numpy()
        )


def _build_lexicon(word_counts: DataFrame, vocabulary: int) -> tuple[Lexicon, int, int]:
    """Return the lexicon and the total and distinct token counts. A count histogram bounds the rows collected."""
    level = F.floor(4 * F.log2("count"))
    aggregates = F.count("*").alias("n_words"), F.sum("count").alias("n_tokens")
    histogram = (
        word_counts.groupBy("group", level.alias("level")).agg(*aggregates).toArrow()
    )
    buckets, levels, n_words, n_tokens = (
        column.to_numpy() for column in histogram.columns
    )
    n_words_at_or_above = np.bincount(levels, n_words)[::-1].cumsum()[::-1]
    is_frequent = level >= int(
        np.count_nonzero(n_words_at_or_above > MAX_SHIPPED_WORDS)
    )

    collected = word_counts.filter(
        is_frequent | (F.col("word") == _EOS_TOKEN)
    ).toArrow()
    eos_rows = collected.filter(pc.field("word") == _EOS_TOKEN)
    words = collected.filter(pc.field("word") != _EOS_TOKEN).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    modelled = pa.concat_tables([eos_rows, words[:vocabulary]])
    masses = SMOOTHING + np.bincount(
        buckets, n_tokens + SMOOTHING * n_words, N_WORD_BUCKETS
    )
    masses -= np.bincount(
        modelled["group"].to_numpy(),
        modelled["count"].to_numpy() + SMOOTHING,
        N_WORD_BUCKETS,
    )
    n_modelled = min(vocabulary, len(words))
    n_texts = sum(eos_rows["count"].to_pylist())
    lexicon = Lexicon(
        words["word"].combine_chunks(),
        words["count"].to_numpy(),
        n_modelled,
        n_texts,
        masses,
    )
    return lexicon, int(n_tokens.sum()), int(n_words.sum())


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    return batches.split_words(pc.ascii_lower(texts))


def _build_symbol_stream(
    symbols: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the word symbols as one stream with ``EOS_ID`` after each text."""
    stream = np.full(len(text_indices) + n_texts, EOS_ID, np.int32)
    stream[np.arange(len(text_indices)) + text_indices] = symbols
    return stream


def _count_words(rows: batches.Batches) -> batches.Batches:
    for batch in rows:
        for row_slice in batches.iter_slices(batch["text"], _SLICE_BYTES):
            words, _ = _words(batch["text"][row_slice])
            tokens = pa.concat_arrays(
                [words.dictionary, pa.array([_EOS_TOKEN], words.dictionary.type)]
            )
            counts = np.append(
                np.bincount(words.indices.to_numpy()), row_slice.stop - row_slice.start
            )
            yield pa.record_batch(
                {"word": tokens, "group": word_buckets(tokens), "count": counts}
            )


def _train_replica(
    rows: batches.Batches,
    network: GRUNetwork,
    lexicon: Lexicon,
    training: TrainingConfig,
) -> batches.Batches:
    """Train on a partition's texts, concatenated and split into parallel sequences, and yield the parameter deltas."""
    replica, n_tokens = copy.deepcopy(network), 0
    optimizer = Adam(replica.parameters)
    for batch in rows:
        for row_slice in batches.iter_slices(batch["text"], _SLICE_BYTES):
            words, text_indices = _words(batch["text"][row_slice])
            symbols, _ = lexicon.look_up(words.dictionary, among=lexicon.n_modelled)
            stream = _build_symbol_stream(
                symbols[words.indices.to_numpy()],
                text_indices,
                row_slice.stop - row_slice.start,
            )
            n_tokens += len(stream)

            # Small slices use a smaller batch to get more steps, and a lower learning rate for the noisier gradients.
            batch_size = int(
                np.clip(
                    len(stream) // (_MIN_STEPS_PER_SLICE * training.window),
                    1,
                    _MAX_BATCH_SEQUENCES,
                )
            )
            learning_rate = training.learning_rate * math.sqrt(
                batch_size / _MAX_BATCH_SEQUENCES
            )
            shape = batch_size, math.ceil(len(stream) / batch_size)
            inputs, targets = (
                np.resize(np.roll(stream, lag), shape).T.copy() for lag in (1, 0)
            )
            state = replica.initial_state(batch_size)
            for start in range(0, len(inputs), training.window):
                window = slice(start, start + training.window)
                gradient, state = replica.gradient(
                    inputs[window], targets[window], state
                )
                optimizer.step(gradient, learning_rate)
    if n_tokens:
        deltas = np.rint(
            (replica.parameters - network.parameters) / _PARAMETER_UNIT
        ).astype(np.int64)
        offsets = np.arange(0, len(deltas), _PARAMETERS_PER_ROW)
        weight = np.full(len(offsets), math.ceil(n_tokens / _TOKENS_PER_WEIGHT))
        delta_chunks = pa.ListArray.from_arrays(np.append(offsets, len(deltas)), deltas)
        yield pa.record_batch(
            {"weight": weight, "first": offsets, "change": delta_chunks}
        )


def _score_texts(
    rows: batches.Batches, network: GRUNetwork, lexicon: Lexicon
) -> batches.Batches:
    """Encode each batch slice by slice, then score it as a whole so that its long texts share forward steps."""
    for batch in rows:
        row_slices = batches.iter_slices(batch["text"], _SLICE_BYTES)
        streams, stats_batches = zip(
            *(_encode_documents(batch[row_slice], lexicon) for row_slice in row_slices)
        )
        text_stats = pa.Table.from_batches(stats_batches)
        log_likelihoods = text_log_likelihoods(
            network, np.concatenate(streams), text_stats["n_tokens"].to_numpy()
        )
        score = log_likelihoods / math.log(10) + text_stats["log_shares"].to_numpy()
        yield from text_stats.drop("log_shares").append_column(
            "score", pa.array(score)
        ).to_batches()


def _encode_documents(
    docs: pa.RecordBatch, lexicon: Lexicon
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the documents' symbol stream and the count-based terms of each document's scores."""
    words, text_indices = _words(docs["text"])
    codes = words.indices.to_numpy()
    sum_per_text = partial(np.bincount, minlength=len(docs))
    symbols, ranks = lexicon.look_up(words.dictionary, among=len(lexicon.words))
    counts = np.append(lexicon.counts, 0)[ranks]
    log_frequencies = np.log10(lexicon.symbol_frequencies())
    log_counts = np.log10(counts + SMOOTHING)

    rare_indices = np.flatnonzero((counts == 0)[codes])
    n_words = sum_per_text(text_indices)
    n_rare = sum_per_text(text_indices[rare_indices])
    columns = {
        "doc_id": docs["doc_id"],
        "n_tokens": n_words + 1,
        "n_known": n_words - n_rare + (lexicon.n_texts > 0),
        "log_counts": sum_per_text(text_indices, log_counts[codes])
        + log_frequencies[EOS_ID],
        "log_shares": sum_per_text(
            text_indices, (log_counts - log_frequencies[symbols])[codes]
        ).astype(float),
        "rare": pa.ListArray.from_arrays(
            batches.lengths_to_offsets(n_rare),
            words.dictionary.take(codes[rare_indices]),
        ),
    }
    return _build_symbol_stream(
        symbols[codes], text_indices, len(docs)
    ), pa.record_batch(columns)
