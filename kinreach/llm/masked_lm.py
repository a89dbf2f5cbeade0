"""Document scoring by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Each word is predicted from its left and right context, and the log-probabilities are summed. The network trains on
every position of the deduplicated corpus. Each round distributes a new subset of the data across a number of workers
proportional to its size; all start from the current weights, and their results are averaged by tree aggregation.
Weights are kept off the executors between rounds, so losing an executor costs only its running tasks.

The vocabulary has one token per frequent word and one per word shape for rare words. A rare-word table, which stays
in Spark and grows with the corpus, splits each shape's probability among its words in proportion to their counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exp,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    rint,
    sha2,
    struct,
    try_divide,
    unhex,
    xxhash64,
    zeroifnull,
)

from kinreach.llm.arrays import (
    Lists,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
    find_run_offsets,
    hash_to_bucket,
)
from kinreach.llm.batches import per_text, iter_text_blocks, text_bytes
from kinreach.llm.frames import (
    repartition_by_bucket,
    private_name,
    stored,
    with_struct_fields,
)
from kinreach.llm.window_network import WindowNetwork
from kinreach.llm.words import TokenizedTexts
from kinreach.operators.joins import skew_join
from kinreach.session import get_shuffle_partitions

# The lowest token IDs are rare-word shapes, derived from a word's first and last byte. The next ID pads text boundaries.
NUM_WORD_SHAPES = 256
BOUNDARY_TOKEN = NUM_WORD_SHAPES
# Smoothing count for words and tokens that do not occur in the corpus.
UNSEEN_PSEUDOCOUNT = 0.5
# Log values are summed as integer multiples of this unit, so the result is independent of summation order.
LOG_UNIT = 2.0**-28
# Each task caches up to this many of the most common recurring rare words (4 MB), so only the rest need a join.
HELD_RARE_WORDS = 2**18

WINDOWS_PER_ROW = 1024
WEIGHTS_PER_ROW = 32_768
MODELS_PER_AVERAGE = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``tokens`` is the vocabulary size, a power of two from 512 to 65,536. ``mask_rate`` is the fraction of each text
    used for training.
    """

    tokens: int = 8192
    radius: int = 2
    hidden_units: int = 24
    mask_rate: float = 1.0
    rounds: int = 4
    windows_per_worker: int = 250_000
    learning_rate: float = 0.2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.tokens not in [2**power for power in range(9, 17)]
            or self.radius < 1
            or self.rounds < 1
        ):
            raise ValueError(
                f"{self} needs a power of two from 512 to 65,536 tokens, a radius and a round"
            )
        if not 0 < self.mask_rate <= 1:
            raise ValueError(f"{self} needs a mask rate above 0 and up to 1")


class Vocabulary(NamedTuple):
    """Hash keys of the ``frequent`` words, and per-token occurrence ``counts`` in the deduplicated corpus."""

    frequent: pd.Index
    counts: np.ndarray

    def padded(
        self, words: TokenizedTexts, radius: int, keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs, with ``radius`` boundary tokens around each text, and each word's window start."""
        keys = _hash_words(words) if keys is None else keys
        vocab_idx = self.frequent.get_indexer(keys)
        shapes = keys.astype(np.uint16) & (NUM_WORD_SHAPES - 1)
        starts = ranges(
            words.offsets[:-1] + radius * np.arange(len(words.counts)), words.counts
        )
        padded = np.full(
            len(keys) + radius * (len(words.counts) + 1) + 1, BOUNDARY_TOKEN, np.uint16
        )
        # Frequent-word IDs are greater than all shape IDs, so taking the maximum avoids an unpredictable branch.
        padded[radius:][starts] = np.maximum(
            shapes,
            (vocab_idx.astype(np.uint16) + (BOUNDARY_TOKEN + 1)) * (vocab_idx >= 0),
        )
        return padded, starts

    def windows(self, words: TokenizedTexts, radius: int) -> np.ndarray:
        """Return the context window around each word. Windows never cross text boundaries."""
        return _build_context_windows(*self.padded(words, radius), radius)


class MaskedLanguageModel(NamedTuple):
    """A trained model. ``rare_words`` is a materialized table of the ``key`` and ``count`` of out-of-vocabulary words."""

    vocabulary: Vocabulary
    network: WindowNetwork
    rare_words: DataFrame


def train_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Build the vocabulary and train the network on the distinct texts. Duplicate texts have no effect.

    Words are split on ASCII whitespace, with A-Z lowercased. The result is independent of row order and partitioning.
    A corpus without words yields a uniform distribution over tokens.
    """
    vocabulary, rare_words = _build_vocabulary(docs, training.tokens)
    smoothed_counts = vocabulary.counts + UNSEEN_PSEUDOCOUNT
    network = WindowNetwork.from_counts(
        smoothed_counts, training.radius, training.hidden_units, training.seed
    )
    texts_df = docs.select(
        xxhash64("text", lit(training.seed)).alias("text_hash"), text_bytes()
    )
    chunks_df = texts_df.mapInArrow(
        partial(_iter_token_chunks, vocabulary, training),
        "draw long, size long, tokens binary",
    )
    chunks_df = stored(
        chunks_df.distinct().withColumn("turn", pmod(xxhash64("draw"), training.rounds))
    )
    for round_idx, num_windows in sorted(
        chunks_df.groupBy("turn").sum("size").collect()
    ):
        num_workers = math.ceil(
            training.mask_rate * num_windows / training.windows_per_worker
        )
        lr = training.learning_rate / math.sqrt(1 + round_idx)
        network = _train_and_average(
            network,
            chunks_df.where(col("turn") == round_idx),
            num_workers,
            lr,
            training.mask_rate,
        )
    return MaskedLanguageModel(vocabulary, network, rare_words)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add ``n_tokens``, their summed ``log_likelihood`` and ``pseudo_perplexity``, which is low for typical text.

    A rare word's probability is its shape's probability times its relative frequency within that shape; unseen words
    use a pseudocount of 0.5. Null texts and texts without words get zero tokens, a log-likelihood of 0 and a null
    perplexity.
    """
    digest_col = private_name("digest")
    score_col = private_name("score")
    digest = unhex(sha2(text_bytes(), 256))
    gain = rint(log(col("count") / UNSEEN_PSEUDOCOUNT) / LOG_UNIT).cast("long")
    word_gains_df = model.rare_words.select("key", gain.alias("gain"))
    recurring_df = model.rare_words.where(col("count") > 1).select(
        "key", gain.alias("gain")
    )
    cached_gains = (
        recurring_df.orderBy(desc("gain"), "key").limit(HELD_RARE_WORDS).toArrow()
    )
    # A pandas index caches its hash table, so it is built once per task rather than once per block of texts.
    cached_gains = pd.Series(
        cached_gains["gain"].to_numpy(), cached_gains["key"].to_numpy()
    )
    base_score_schema = "n_tokens long, log double, held_gain long, rare array<long>"
    base_score = per_text(
        partial(_score, model.vocabulary, model.network, cached_gains),
        base_score_schema,
    )
    texts_df = (
        with_struct_fields(docs.select(digest.alias(digest_col), "text"), base_score)
        .drop("text")
        .dropDuplicates([digest_col])
    )
    texts_df = stored(texts_df.withColumn("number", monotonically_increasing_id()))

    # Both sides are materialized, so skewed keys can be split without salting. A single numeric join key enables radix sort.
    occurrences_df = texts_df.select("number", explode("rare").alias("key")).join(
        word_gains_df, "key"
    )
    text_gains_df = occurrences_df.groupBy("number").agg(F.sum("gain").alias("gain"))
    log_likelihood = col("log") + (col("held_gain") + zeroifnull("gain")) * LOG_UNIT
    score_struct = struct("n_tokens", log_likelihood.alias("log_likelihood"))
    scores_df = stored(
        texts_df.join(text_gains_df, "number", "left").select(
            digest_col, score_struct.alias(score_col)
        )
    )

    scored_df = skew_join(
        docs.withColumn(digest_col, digest), scores_df, [digest_col], "left"
    )
    scored_df = with_struct_fields(scored_df, col(score_col)).drop(
        digest_col, score_col
    )
    return scored_df.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def _tokenize_words(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts([text.lower() for text in texts])


def _build_context_windows(
    tokens: np.ndarray, starts: np.ndarray, radius: int
) -> np.ndarray:
    return np.stack(
        [tokens[offset:].take(starts) for offset in range(2 * radius + 1)], axis=1
    )


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    """Hash each word so that the hash modulo ``NUM_WORD_SHAPES`` is the word's shape."""
    data = np.frombuffer(words.data, np.uint8)
    return (words.hashes().view(np.int64) & -NUM_WORD_SHAPES) | (
        data.take(words.starts) * 37 + data.take(words.ends - 1)
    )


def _build_vocabulary(docs: DataFrame, tokens: int) -> tuple[Vocabulary, DataFrame]:
    buckets = get_shuffle_partitions(docs.sparkSession)
    schema = "bucket long, words array<struct<key long, count long>>"
    partial_counts_df = (
        docs.select(text_bytes())
        .distinct()
        .mapInArrow(partial(_count_words, buckets), schema)
    )
    counts_df = repartition_by_bucket(partial_counts_df, "bucket", buckets).select(
        "bucket", inline("words")
    )
    counts_df = stored(
        counts_df.groupBy("bucket", "key")
        .agg(F.sum("count").alias("count"))
        .drop("bucket")
    )
    frequent_df = stored(
        counts_df.where(col("count") > 1)
        .orderBy(desc("count"), "key")
        .limit(tokens - BOUNDARY_TOKEN - 1)
    )
    rare_words = counts_df.join(broadcast(frequent_df), "key", "left_anti")
    ranked_words = sorted(
        frequent_df.collect(), key=lambda row: (-row["count"], row["key"])
    )
    token_counts = np.zeros(tokens, np.int64)
    for shape, count in (
        rare_words.groupBy(pmod("key", NUM_WORD_SHAPES)).sum("count").collect()
    ):
        token_counts[shape] = count
    token_counts[BOUNDARY_TOKEN + 1 : BOUNDARY_TOKEN + 1 + len(ranked_words)] = [
        count for _, count in ranked_words
    ]
    return (
        Vocabulary(pd.Index([key for key, _ in ranked_words], np.int64), token_counts),
        rare_words,
    )


def _count_words(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's word counts as one list per key range, which is far cheaper to shuffle than a row per word."""
    for batch in batches:
        keys = np.concatenate(
            [
                _hash_words(_tokenize_words(texts))
                for _, texts in iter_text_blocks(batch["text"])
            ]
        )
        keys.sort()
        offsets = find_run_offsets(keys)
        keys = keys[offsets[:-1]]
        word_counts = pa.StructArray.from_arrays(
            [keys, np.diff(offsets)], ["key", "count"]
        )
        bucket_ids = hash_to_bucket(keys.view(np.uint64), buckets)
        offsets = find_run_offsets(bucket_ids)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[offsets[:-1]],
                "words": pa.ListArray.from_arrays(offsets, word_counts),
            }
        )


def _iter_token_chunks(
    vocabulary: Vocabulary, training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text into token chunks of bounded ``size``, including context. Identical texts yield identical rows."""
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"]):
            words = _tokenize_words(texts)
            tokens, starts = vocabulary.padded(words, training.radius)
            chunk_counts = -(-words.counts // WINDOWS_PER_ROW)
            text_idx = sizes_to_parent_indices(chunk_counts)
            chunk_offsets = ranges(0, chunk_counts) * WINDOWS_PER_ROW
            chunk_hashes = mix64(
                (batch["text_hash"][rows].to_numpy()[text_idx] + chunk_offsets).view(
                    np.uint64
                )
            ).view(np.int64)
            sizes = np.minimum(words.counts[text_idx] - chunk_offsets, WINDOWS_PER_ROW)
            spans = zip(
                starts[words.offsets[text_idx] + chunk_offsets],
                sizes + 2 * training.radius,
            )
            token_bytes = pa.array(
                [tokens[start : start + length].tobytes() for start, length in spans],
                pa.binary(),
            )
            yield pa.record_batch(
                {"draw": chunk_hashes, "size": sizes, "tokens": token_bytes}
            )


def _train_and_average(
    network: WindowNetwork,
    chunks_df: DataFrame,
    num_workers: int,
    learning_rate: float,
    mask_rate: float,
) -> WindowNetwork:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        radius = network.radius
        tokens = np.frombuffer(b"".join(shard["tokens"].to_pylist()), np.uint16)
        chunk_idx = sizes_to_parent_indices(shard["size"].to_numpy())
        starts = np.random.default_rng(0).permutation(
            np.arange(len(chunk_idx)) + 2 * radius * chunk_idx
        )
        windows = _build_context_windows(
            tokens, starts[: math.ceil(mask_rate * len(starts))], radius
        )
        weights = network.trained(windows, learning_rate).weights.ravel()
        metadata = {"worker": shard["worker"][0].as_py(), "size": len(windows)}
        parts = np.split(weights, range(WEIGHTS_PER_ROW, len(weights), WEIGHTS_PER_ROW))
        return pa.Table.from_pylist(
            [
                {**metadata, "part": i, "weights": part.tobytes()}
                for i, part in enumerate(parts)
            ]
        )

    schema = "worker long, size long, part long, weights binary"
    shards_df = repartition_by_bucket(
        chunks_df.withColumn("worker", pmod("draw", num_workers)), "worker", num_workers
    )
    models_df = shards_df.groupBy("worker").applyInArrow(train_shard, schema)
    while num_workers > 1:
        num_workers = math.ceil(num_workers / MODELS_PER_AVERAGE)
        grouped_models = models_df.withColumn(
            "worker", pmod("worker", num_workers)
        ).groupBy("worker", "part")
        models_df = grouped_models.applyInArrow(_average_weights, schema)
    parts = sorted(stored(models_df.select("part", "weights")).collect())
    weights = np.frombuffer(b"".join(part.weights for part in parts), np.float32)
    return WindowNetwork(weights.reshape(network.weights.shape))


def _average_weights(models: pa.Table) -> pa.Table:
    """Average one slice of the weights across workers, weighted by the number of windows each trained on."""
    models = models.sort_by("worker")
    sizes = models["size"].to_numpy()
    weights = np.average(
        [np.frombuffer(part, np.float32) for part in models["weights"].to_pylist()],
        0,
        sizes,
    )
    first_row = models.slice(0, 1).to_pylist()[0]
    return pa.Table.from_pylist(
        [
            {
                **first_row,
                "size": sizes.sum(),
                "weights": weights.astype(np.float32).tobytes(),
            }
        ]
    )


def _score(
    vocabulary: Vocabulary, network: WindowNetwork, held: pd.Series, texts: list[bytes]
) -> tuple[np.ndarray | pa.Array, ...]:
    """Return each text's word count and its log-likelihood with all rare words treated as unseen.

    Also return the summed log-probability gain of its rare words cached in ``held``, and the keys of the uncached ones.
    """
    words = _tokenize_words(texts)
    keys = _hash_words(words)
    text_idx = sizes_to_parent_indices(words.counts)
    windows = _build_context_windows(
        *vocabulary.padded(words, network.radius, keys), network.radius
    )
    tokens = windows[:, network.radius]
    log_probs = network.log_probabilities(windows)
    rare_idx = np.flatnonzero(tokens < NUM_WORD_SHAPES)
    log_probs[rare_idx] += np.log(
        UNSEEN_PSEUDOCOUNT / (vocabulary.counts[:NUM_WORD_SHAPES] + UNSEEN_PSEUDOCOUNT)
    )[tokens[rare_idx]]
    cache_idx = held.index.get_indexer(keys[rare_idx])
    cache_hits = np.flatnonzero(cache_idx >= 0)
    gains = Lists.grouped(
        held.to_numpy()[cache_idx[cache_hits]],
        text_idx[rare_idx[cache_hits]],
        len(texts),
    )
    gain_sums = np.diff(sizes_to_offsets(gains.values)[gains.offsets])
    uncached_idx = rare_idx[cache_idx < 0]
    uncached_keys = Lists.grouped(
        keys[uncached_idx], text_idx[uncached_idx], len(texts)
    )
    return (
        words.counts,
        np.bincount(text_idx, log_probs, len(texts)),
        gain_sums,
        uncached_keys.to_arrow(),
    )
