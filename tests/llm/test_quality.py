import base64
import random

import pyarrow.parquet as pq
import pytest

from kinreach.llm.quality import (
    CompressionBands,
    calibrate_bands,
    apply_quality_rules,
    compute_quality_metrics,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def good_texts(sample_archive) -> list[str]:
    docs, labels = (
        pq.read_table(f"{sample_archive}/{name}.parquet")
        for name in ("documents", "labels")
    )
    texts = [
        row["text"]
        for row in docs.join(labels, "doc_id").sort_by("doc_id").to_pylist()
        if row["quality"]
    ]
    return [text for text in texts if not brute_force.compute_base_metrics(text)[-1]]


def make_base64_noise(num_words: int) -> str:
    rng = random.Random(num_words)
    return " ".join(
        base64.b64encode(rng.randbytes(18)).decode() for _ in range(num_words)
    )


def make_log_lines(num_lines: int) -> str:
    """Generate repetitive log lines that contain no repeated word trigram."""
    return "\n".join(
        f"connection-established-successfully {i}" for i in range(num_lines)
    )


def test_base_metrics_match_brute_force(spark):
    texts = [
        "a b c a b c",
        "a a a a",
        "a b",
        "c a b",
        "x\n \n \nx\nx \nx\r\n<|>é#",
        prose(1, 49),
        prose(1, 50),
    ]
    texts += [
        f"{prose(2, 25)} {prose(3, gap_words)} {prose(2, 25)}" for gap_words in (49, 50)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, LONG_ROW]
    result_df = apply_quality_rules(
        compute_quality_metrics(
            with_extra_columns(documents(spark, rows).coalesce(1), "ratio", "kept")
        )
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_same_rows(
        result_df.select(columns),
        [(doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows],
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_bands_reject_repetitive_and_random_text_at_any_length_and_keep_prose(
    spark, good_texts
):
    cases = [(make_log_lines(num_lines), "repetitive") for num_lines in (30, 3000)]
    cases += [
        (make_base64_noise(num_words), "incompressible") for num_words in (60, 6000)
    ]
    cases += [(f"{make_base64_noise(400)}\n{make_log_lines(300)}", "odd_chunks")]
    cases += [(text, None) for text in good_texts]
    metrics_df = compute_quality_metrics(
        documents(spark, enumerate(text for text, _ in cases))
    )
    for bands in (CompressionBands(), calibrate_bands(metrics_df)):
        result_df = apply_quality_rules(metrics_df, bands).select(
            "doc_id", "flaw", "kept"
        )
        assert_same_rows(
            result_df,
            [(doc_id, flaw, flaw is None) for doc_id, (_, flaw) in enumerate(cases)],
        )


def test_calibration_ignores_duplicate_texts(spark):
    def calibrate_typical_ratio(hashes) -> float:
        rows = [(text_hash, 1100, 0.4, False) for text_hash in hashes]
        metrics_df = make_df(
            spark,
            "text_hash long, n_bytes long, ratio double, base_failed boolean",
            rows,
        )
        return calibrate_bands(metrics_df).typical[20]

    assert calibrate_typical_ratio(range(3000)) == pytest.approx(0.4, abs=0.005)
    assert calibrate_typical_ratio([7] * 3000) == pytest.approx(
        CompressionBands().typical[20], abs=0.005
    )


def test_margins_scale_with_stddev_but_stay_positive_and_capped_by_prior(spark):
    def calibrate_margin(
        stddev: float, prior: CompressionBands = CompressionBands()
    ) -> float:
        rng = random.Random(0)
        rows = [
            (text_hash, 1100, rng.gauss(0.5, stddev), False)
            for text_hash in range(6000)
        ]
        metrics_df = make_df(
            spark,
            "text_hash long, n_bytes long, ratio double, base_failed boolean",
            rows,
        )
        return calibrate_bands(metrics_df, prior).margins[20]

    assert calibrate_margin(0.03) == pytest.approx(3.5 * 0.03 / 0.5, abs=0.01)
    assert 0.1 < calibrate_margin(0.0) < 0.12
    assert (
        calibrate_margin(
            0.1, CompressionBands(margins=(0.3,) * len(CompressionBands().margins))
        )
        == 0.3
    )


def test_calibrated_bands_reject_padded_prose_accepted_by_default_bands(spark):
    padded = " |----| ".join(prose(0, 90).split())
    texts = [padded, *(prose(seed, 200) for seed in range(1, 1000))]
    metrics_df = compute_quality_metrics(documents(spark, enumerate(texts)))
    assert apply_quality_rules(metrics_df).filter("NOT kept").isEmpty()
    rejected_df = apply_quality_rules(metrics_df, calibrate_bands(metrics_df)).filter(
        "NOT kept"
    )
    assert_same_rows(rejected_df.select("doc_id", "flaw"), [(0, "repetitive")])


def test_empty_input_returns_no_rows_and_default_bands(spark):
    metrics_df = compute_quality_metrics(documents(spark, []))
    assert (
        calibrate_bands(metrics_df) == CompressionBands()
        and apply_quality_rules(metrics_df).collect() == []
    )
