"""Score texts with a hidden Markov language model trained on the corpus itself.

Tokens are ASCII-lowercased words plus one end token per text. Hidden states emit symbols. Every
word seen at least ``MIN_SYMBOL_COUNT`` times gets a dedicated symbol, with no cap on their number.
Other words are hashed into spelling classes by prefix and suffix. Within a class, word
probabilities use add-one smoothing, with one pseudocount reserved for unknown words. Every task
holds the full emission matrix.

Word counts grow faster than that matrix, so they stay in a DataFrame. Counts for dedicated symbols
and the most frequent words are broadcast, and the rest are joined. The join is salted to handle
words that are hot keys only in the texts being scored.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    log10,
    monotonically_increasing_id,
    pmod,
)

from sparestock.llm import ragged
from sparestock.llm.frames import shuffle_cleanup, stored
from sparestock.llm.markov import HiddenMarkovModel
from sparestock.llm.tasks import (
    Batches,
    chunk_slices,
    chunks,
    map_batches,
    memory_released,
    make_chunked_udf,
    sum_partition_arrays,
)
from sparestock.llm.words import Words, mix64
from sparestock.operators.skew import salted_join, estimate_hot_key_salts
from sparestock.parallel import calculate_task_count

SPELLING_CLASSES = 1024
MIN_SYMBOL_COUNT = 5
END_KEY = 0

# Each HMM time step is vectorized across all texts in a chunk, so chunks are larger than usual.
TEXT_CHUNK_BYTES = 6 << 20
SYMBOL_CHUNK_BYTES = 2 << 20

# A training task shuffles four bytes per emission matrix entry, regardless of its input size.
# Reading this many tokens per entry keeps the shuffle at about one byte per token.
TOKENS_PER_EMISSION = 4


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens. The last entry in ``counts`` is a sentinel for all other tokens.

    ``symbol_keys`` holds every token with a dedicated symbol, whether or not it is in ``keys``.
    """

    keys: pd.Index
    counts: np.ndarray
    symbol_keys: pd.Index
    symbol_weights: np.ndarray
    tokens: int
    distinct: int

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens not broadcast."""
        symbols = self.symbols(keys)
        counts = self.symbol_weights[symbols] - 1
        is_class_symbol = symbols < SPELLING_CLASSES
        counts[is_class_symbol] = self.counts[
            self.keys.get_indexer(keys[is_class_symbol])
        ]
        return symbols, counts

    def symbols(self, keys: np.ndarray) -> np.ndarray:
        """Return each token's dedicated symbol, falling back to its spelling class."""
        rank = self.symbol_keys.get_indexer(keys)
        return np.where(rank >= 0, rank + SPELLING_CLASSES, keys & SPELLING_CLASSES - 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_words`` holds the ``key`` and ``count`` of tokens not broadcast."""

    vocabulary: Vocabulary
    rare_words: DataFrame
    markov: HiddenMarkovModel


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit token keys, with the spelling class in the low bits, and per-text offsets."""
    keys, lengths = [], []
    for row_slice in chunk_slices(texts):
        words = Words.of(texts[row_slice])
        affix_lengths = np.minimum(words.lengths, 2)
        suffixes = words.blocks(
            words.starts + words.lengths - affix_lengths, affix_lengths
        )
        class_ids = (
            mix64(words.blocks(words.starts, affix_lengths) << 16 | suffixes)
            % SPELLING_CLASSES
        )
        hashes = words.hashes() // SPELLING_CLASSES * SPELLING_CLASSES + class_ids
        keys.append(np.insert(hashes.view(np.int64), words.offsets[1:], END_KEY))
        lengths.append(np.diff(words.offsets) + 1)
    return np.concatenate(keys), ragged.lengths_to_offsets(np.concatenate(lengths))


def train_language_model(
    docs: DataFrame,
    num_states: int = 12,
    passes: int = 5,
    broadcast_words: int = 500_000,
) -> LanguageModel:
    """Count the tokens in each untruncated ``text`` and run ``passes`` iterations of Baum-Welch.

    Null text is treated as empty and contributes only its end token. Duplicate rows are counted
    every time, and other columns are ignored. With empty input, every token is out of vocabulary.
    """
    texts = docs.select("text")
    token_counts = map_batches(texts, _count_tokens, "key long, count long")
    token_counts = stored(
        token_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    vocabulary, rare_words = _split_vocabulary(token_counts, broadcast_words)
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(text_chunk: pa.Array) -> pa.BinaryArray:
        keys, offsets = hash_tokens(text_chunk)
        return ragged.to_binary(
            vocabulary_bc.value.symbols(keys).astype(np.uint32), offsets
        )

    symbols = make_chunked_udf(docs.sparkSession, encode, "binary")("text").alias(
        "symbols"
    )
    # Sort by length to batch similar-length texts: a chunk takes as many steps as its longest text.
    sequences = stored(texts.select(symbols).sortWithinPartitions(length("symbols")))
    weights = vocabulary.symbol_weights
    hmm = HiddenMarkovModel.random(weights, num_states)
    num_tasks = calculate_task_count(
        vocabulary.tokens, TOKENS_PER_EMISSION * hmm.emissions.size
    )
    for _ in range(passes):
        with memory_released():
            hmm = hmm.from_counts(_expected_counts(sequences, hmm, num_tasks), weights)
    return LanguageModel(vocabulary, rare_words, hmm)


def _count_tokens(batches: Batches) -> Batches:
    for chunk in chunks(batches, "text", 4 * TEXT_CHUNK_BYTES):
        keys, counts = np.unique(hash_tokens(chunk["text"])[0], return_counts=True)
        yield pa.record_batch({"key": keys, "count": counts})


def _split_vocabulary(counts: DataFrame, limit: int) -> tuple[Vocabulary, DataFrame]:
    """Split token counts into a vocabulary to broadcast and a DataFrame of rare words.

    Collects all symbols and the counts of at most ``limit`` top tokens, using a histogram to
    choose the frequency cutoff.
    """
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    cum_words = np.cumsum([num_words for _, num_words in histogram], dtype=np.int64)
    cutoff = max(
        (count for (count, _), n in zip(histogram, cum_words) if n > limit), default=0
    )
    is_broadcast = col("count") >= min(cutoff + 1, MIN_SYMBOL_COUNT)
    top_tokens = counts.where(is_broadcast).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("key", "ascending")])
    keys = top_tokens["key"].to_numpy()
    top_counts = top_tokens["count"].to_numpy()

    num_dedicated = np.count_nonzero(top_counts >= MIN_SYMBOL_COUNT)
    weights = np.append(
        np.ones(SPELLING_CLASSES, np.int64), top_counts[:num_dedicated] + 1
    )
    class_weights = counts.groupBy(pmod("key", SPELLING_CLASSES)).agg(
        F.sum(col("count") + 1)
    )
    for class_id, weight in class_weights.collect():
        weights[class_id] += weight
    np.subtract.at(
        weights, keys[:num_dedicated] % SPELLING_CLASSES, top_counts[:num_dedicated] + 1
    )
    vocabulary = Vocabulary(
        keys=pd.Index(keys[top_counts > cutoff]),
        counts=np.append(top_counts[top_counts > cutoff], 0),
        symbol_keys=pd.Index(keys[:num_dedicated]),
        symbol_weights=weights,
        tokens=sum(count * num_words for count, num_words in histogram),
        distinct=sum(num_words for _, num_words in histogram),
    )
    return vocabulary, counts.where(~is_broadcast)


def _expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel, num_tasks: int
) -> np.ndarray:
    hmm_bc = sequences.sparkSession.sparkContext.broadcast(hmm)

    def accumulate_counts(batches: Batches) -> np.ndarray:
        counts = hmm_bc.value.no_counts()
        for chunk in chunks(batches, "symbols", SYMBOL_CHUNK_BYTES):
            hmm_bc.value.add_counts(counts, *ragged.from_binary(chunk["symbols"], "u4"))
        return counts.astype(np.float32)

    with shuffle_cleanup(sequences.sparkSession):
        counts = sum_partition_arrays(sequences, accumulate_counts, num_tasks)
    hmm_bc.destroy()
    return counts


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each untruncated text.

    Returns each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (add-one smoothed unigram baseline) and ``score`` (hidden Markov model).
    Null text is treated as empty and has only the end token. Rows are scored independently,
    regardless of id, and other columns are ignored. Empty input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.markov)
    )
    schema = "n_tokens long, n_known long, log_counts double, context double, others array<long>"
    score_udf = make_chunked_udf(
        docs.sparkSession,
        lambda texts: _compute_partial_scores(texts, *model_bc.value),
        schema,
        TEXT_CHUNK_BYTES,
    )
    partials = docs.select("doc_id", score_udf("text").alias("parts")).select(
        "doc_id", "parts.*"
    )
    partials = stored(partials.withColumn("row", monotonically_increasing_id()))
    lookup_keys = partials.select("row", explode("others").alias("key"))
    rare_stats = (
        salted_join(
            lookup_keys,
            model.rare_words,
            "key",
            estimate_hot_key_salts(lookup_keys, "key"),
            "row",
            "inner",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = expr("log_counts + ifnull(log_rare, 0)")
    log_total = math.log10(model.vocabulary.tokens + model.vocabulary.distinct + 1)
    return partials.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_known + ifnull(n_rare, 0)").alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("context")).alias("score"),
    )


def _compute_partial_scores(
    texts: pa.Array, vocabulary: Vocabulary, hmm: HiddenMarkovModel
) -> pa.StructArray:
    """Compute all score terms except the counts of non-broadcast tokens, listed in ``others``."""
    keys, offsets = hash_tokens(texts)
    symbols, counts = vocabulary.look_up(keys)
    missing_indices = np.flatnonzero(counts == 0)
    missing_offsets = np.searchsorted(missing_indices, offsets)
    log_weights = ragged.sums(np.log10(vocabulary.symbol_weights)[symbols], offsets)
    partials = {
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets - missing_offsets),
        "log_counts": ragged.sums(np.log10(counts + 1), offsets),
        "context": hmm.log10_likelihoods(symbols, offsets) - log_weights,
        "others": ragged.to_lists(keys[missing_indices], missing_offsets),
    }
    return pa.record_batch(partials).to_struct_array()
