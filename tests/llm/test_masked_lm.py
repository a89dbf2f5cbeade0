import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import AccumulatorParam

from kinreach.llm import masked_lm
from kinreach.llm.masked_lm import (
    TrainingConfig,
    score_pseudo_likelihood,
    train_masked_model,
)
from kinreach.llm.window_network import BATCH_WINDOWS, WindowNetwork
from kinreach.llm.words import TokenizedTexts
from kinreach.session import settings
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    documents,
    with_extra_columns,
    split_words,
)
from tests.support import assert_same_rows, measured

TRAINING_CONFIG = TrainingConfig(
    tokens=512, mask_rate=0.8, rounds=2, windows_per_worker=8000
)


def make_sequential_text(seed: int, num_words: int = 200) -> str:
    """Generate a cyclic text in which every word is predictable from its neighbours."""
    return " ".join(f"w{(seed + i) % 20}" for i in range(num_words + seed))


CORPUS = [(seed, make_sequential_text(seed)) for seed in range(200)] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(documents(spark, CORPUS), TRAINING_CONFIG)


def test_untrained_network_predicts_unigram_distribution():
    counts = np.arange(1.0, 17)
    windows = np.array([[3, token, 5] for token in range(16)])
    log_probs = WindowNetwork.from_counts(counts, 1, 8, seed=0).log_probabilities(
        windows
    )
    assert np.exp(log_probs) == pytest.approx(counts / counts.sum(), rel=1e-4)


@pytest.mark.parametrize("telling_place", [0, 1, 3, 4])
def test_network_learns_from_each_context_position_and_stays_normalised(telling_place):
    windows = np.random.default_rng(0).integers(16, size=(40_000, 5))
    windows[:, 2] = (windows[:, telling_place] + 3) % 16
    network = WindowNetwork.from_counts(np.ones(16), 2, 16, seed=0).trained(
        windows[1000:], 0.2
    )
    assert network.log_probabilities(windows[:1000]).mean() > -0.1
    candidate_windows = np.array([[1, 2, token, 3, 4] for token in range(16)])
    assert np.exp(network.log_probabilities(candidate_windows)).sum() == pytest.approx(
        1, rel=1e-4
    )


def test_unseen_sequential_text_has_lower_perplexity_than_shuffled_or_out_of_vocabulary_text(
    spark, model
):
    sequential = make_sequential_text(333)
    shuffled = " ".join(random.Random(0).sample(sequential.split(), 300))
    docs = documents(
        spark,
        enumerate(
            [sequential, sequential.upper(), shuffled, "quite other words altogether"]
        ),
    )
    scores = [
        row.pseudo_perplexity for row in score_pseudo_likelihood(docs, model).collect()
    ]
    assert scores[0] == scores[1] < 1.5 and min(scores[2:]) > 20


def test_vocabulary_counts_all_words_in_distinct_texts(model):
    assert model.vocabulary.counts.sum() == sum(
        len(split_words(text)) for text in {text for _, text in CORPUS}
    )


def test_out_of_vocabulary_words_are_scored_by_frequency_in_distinct_texts(spark):
    frequent = " ".join(f"w{i}" for i in list(range(300)) * 60)
    duplicated = " ".join(["aquietz", *(f"c{i}" for i in range(300))])
    model = train_masked_model(
        documents(spark, enumerate([frequent, "aloudz " * 49, *[duplicated] * 100])),
        TRAINING_CONFIG,
    )
    eval_df = documents(
        spark, enumerate(["aloudz", "aquietz", "anewz", "aloudz aloudz", "anewz anewz"])
    )
    scores = dict(
        score_pseudo_likelihood(eval_df, model)
        .select("doc_id", "log_likelihood")
        .collect()
    )
    ratios = [
        math.exp(scores[higher_id] - scores[lower_id])
        for higher_id, lower_id in [(0, 1), (1, 2), (3, 4)]
    ]
    assert ratios == pytest.approx([49, 2, 98**2], rel=1e-4)
    assert set(model.vocabulary.counts[masked_lm.BOUNDARY_TOKEN + 1 :]) == {60}


def test_default_config_trains_once_on_each_window_of_distinct_texts(
    spark, monkeypatch
):
    class CounterAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return Counter()

        def addInPlace(self, value1, value2):
            return value1 + value2

    window_counts = spark.sparkContext.accumulator(Counter(), CounterAccumulatorParam())

    class RecordingNetwork(WindowNetwork):
        def trained(self, windows, learning_rate):
            window_counts.add(Counter(map(tuple, windows.tolist())))
            return self

    monkeypatch.setattr(masked_lm, "WindowNetwork", RecordingNetwork)
    rows = [*CORPUS, (1000, make_sequential_text(0, 5000))]
    model = train_masked_model(documents(spark, rows))
    words = TokenizedTexts(
        [(text or "").encode().lower() for text in {text for _, text in rows}]
    )
    assert window_counts.value.total() == words.counts.sum()
    assert window_counts.value == Counter(
        map(tuple, model.vocabulary.windows(words, TrainingConfig().radius).tolist())
    )


def test_model_is_independent_of_partitioning_and_averaging_fan_in(
    spark, model, monkeypatch
):
    monkeypatch.setattr(masked_lm, "MODELS_PER_AVERAGE", 2)
    retrained = train_masked_model(
        documents(spark, reversed(CORPUS)).repartition(3), TRAINING_CONFIG
    )
    assert np.allclose(retrained.network.weights, model.network.weights, atol=0.01)


def test_edge_case_and_long_texts_are_fully_scored_independently_of_adjacent_rows(
    spark, model
):
    rows = [*EDGE_CASE_ROWS, LONG_ROW]
    scored = score_pseudo_likelihood(
        with_extra_columns(documents(spark, rows).coalesce(1), "n_tokens"), model
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.n_tokens) for row in scored],
        [(i, len(split_words(text))) for i, text in rows],
    )
    for row in scored:
        expected = (
            pytest.approx(math.exp(-row.log_likelihood / row.n_tokens))
            if row.n_tokens
            else None
        )
        assert row.pseudo_perplexity == expected and (row.log_likelihood < 0) == (
            row.n_tokens > 0
        )
    assert len({(row.text, round(row.log_likelihood, 3)) for row in scored}) == len(
        {text for _, text in rows}
    )


def test_empty_corpus_produces_uniform_model(spark):
    uniform_model = train_masked_model(documents(spark, []), TRAINING_CONFIG)
    assert score_pseudo_likelihood(
        documents(spark, [(1, "a b")]), uniform_model
    ).first()[-1] == pytest.approx(512, rel=1e-4)
    assert score_pseudo_likelihood(documents(spark, []), uniform_model).collect() == []


def test_in_memory_rare_word_lookup_avoids_shuffle_and_matches_join(spark, monkeypatch):
    choices = random.Random(0).choices
    docs = documents(
        spark,
        [
            (n, " ".join(f"w{word}" for word in choices(range(1000), k=2000)))
            for n in range(20)
        ],
    )
    model = train_masked_model(docs, TRAINING_CONFIG)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        scores = sorted(score_pseudo_likelihood(docs, model).collect())
    assert (
        metrics["shuffled_rows"]
        < model.vocabulary.counts[: masked_lm.NUM_WORD_SHAPES].sum() / 4
    )
    for max_in_memory in (0, 300):
        monkeypatch.setattr(masked_lm, "HELD_RARE_WORDS", max_in_memory)
        assert sorted(score_pseudo_likelihood(docs, model).collect()) == scores


@pytest.mark.parametrize("hidden_units", [7, 8])
def test_training_matches_reference_adagrad(hidden_units):
    windows = np.random.default_rng(0).zipf(1.3, (2 * BATCH_WINDOWS + 9, 3)) % 256
    network = WindowNetwork.from_counts(np.ones(256), 1, hidden_units, seed=0)
    weights = network.weights.astype(float)
    squared_grad_sums = np.ones((3, 256, 1))
    for start in range(0, len(windows), BATCH_WINDOWS):
        gradients = np.zeros_like(weights)
        for left, token, right in windows[start : start + BATCH_WINDOWS]:
            hidden = np.maximum([1, *(weights[0, left] + weights[2, right])[1:]], 0)
            for node, branch in (
                divmod((256 + token) >> level, 2) for level in range(8)
            ):
                error = branch - 1 / (1 + np.exp(-weights[1, node] @ hidden))
                gradients[1, node] += error * hidden
                gradients[[0, 2], [left, right], 1:] += (
                    error * weights[1, node] * (hidden > 0)
                )[1:]
        squared_grad_sums += np.square(gradients).mean(axis=2, keepdims=True)
        weights += 0.2 * gradients / np.sqrt(squared_grad_sums)
    assert np.allclose(network.trained(windows, 0.2).weights, weights, atol=1e-4)


def test_word_counts_are_exact_without_shuffling_one_row_per_word(spark):
    texts = [
        " ".join(f"w{word}" for word in range(0, 20_000, step)) for step in range(1, 6)
    ]
    expected = sorted(Counter(" ".join(texts).split()).values())
    with measured(spark) as metrics:
        model = train_masked_model(documents(spark, enumerate(texts)), TRAINING_CONFIG)
    rare_counts = [row["count"] for row in model.rare_words.collect()]
    assert (
        sorted([*rare_counts, *model.vocabulary.counts[masked_lm.BOUNDARY_TOKEN + 1 :]])
        == expected
    )
    assert metrics["shuffled_rows"] < len(expected) / 4


def test_rare_word_index_is_reused_across_text_blocks(spark, monkeypatch):
    words = [f"w{word}" for word in range(50_000)]
    docs = documents(spark, [(1, " ".join(words * 2))])
    scorers, per_text = [], masked_lm.per_text
    monkeypatch.setattr(
        masked_lm,
        "per_text",
        lambda score, fields: scorers.append(score) or per_text(score, fields),
    )
    score_pseudo_likelihood(docs, train_masked_model(docs, TRAINING_CONFIG))
    (score,), pool = scorers, pa.default_memory_pool()
    score([b"w1 w2 unseen"])
    arrow_bytes_before = pool.total_bytes_allocated()
    tracemalloc.start()
    try:
        score([b"w3 w4 unseen"])
        _, peak_traced_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert pool.total_bytes_allocated() - arrow_bytes_before < 8 * len(words)
    assert peak_traced_bytes < 8 * len(words)


@pytest.mark.parametrize("depth", [4, 8, 13, 16])
def test_log_probabilities_match_hierarchical_softmax_regardless_of_batching(depth):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 1, (3, 2**depth, 7)).astype(np.float32)
    windows = rng.integers(2**depth, size=(20_000, 3), dtype=np.uint16)
    left, token, right = windows.T.astype(int)
    hidden = np.maximum(weights[0, left] + weights[2, right], 0).astype(float)
    hidden[:, 0] = 1
    path = (divmod((2**depth + token) >> level, 2) for level in range(depth))
    expected = -sum(
        np.logaddexp(0, (1 - 2 * branch) * (weights[1, node] * hidden).sum(axis=1))
        for node, branch in path
    )
    score = WindowNetwork(weights).log_probabilities
    assert np.allclose(score(windows), expected, atol=1e-5)
    assert np.array_equal(
        score(windows),
        np.concatenate([score(batch) for batch in np.split(windows, [0, 1, 1000])]),
    )
