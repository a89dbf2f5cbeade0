import numpy as np
import pyarrow as pa
import pytest

from kinreach.llm import substring_dedup
from kinreach.llm.substring_dedup import remove_repeated_passages
from kinreach.llm.words import TokenizedTexts
from kinreach.session import settings
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support import assert_same_rows


def make_corpus() -> list[tuple]:
    texts = [
        f"start{copy} {prose(size, size)} end{copy}"
        for size in (34, 35, 36)
        for copy in range(2)
    ]
    texts += [apply_random_edits(prose(1, 300), seed, 4) for seed in range(10)]
    texts += [
        f"{prose(seed, 40)}\n{prose(2, 12)}\n{prose(-seed * 7, 40)}"
        for seed in range(1000, 1300)
    ]
    texts += [
        prose(3, 50) + " and\t" + prose(3, 50).replace(" ", " \n"),
        "la " * 35,
        "lo " * 36,
    ]
    return list(enumerate(texts)) + EDGE_CASE_ROWS


def summarize_results(deduped_df) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduped_df.collect()
    ]


@pytest.mark.parametrize(
    "window, minimiser, bucket_bytes, batch_rows",
    [(35, 6, 2**22, 1000), (35, 6, 4000, 5), (4, 4, 2**14, 1000)],
)
def test_deduplication_matches_brute_force_regardless_of_bucketing(
    spark, window, minimiser, bucket_bytes, batch_rows
):
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        deduped_df = remove_repeated_passages(
            documents(spark, make_corpus()), window, minimiser, bucket_bytes
        )
        assert_same_rows(
            summarize_results(deduped_df),
            brute_force.remove_duplicate_spans(make_corpus(), window),
        )


def test_removes_duplicate_passage_at_end_of_long_text(spark):
    suffix = " ".join(LONG_ROW[1].split()[-40:])
    docs = documents(
        spark, [LONG_ROW, (1, f"First\tline.\n{suffix}\n\nLast  line."), (2, None)]
    )
    actual = {
        row.doc_id: row
        for row in remove_repeated_passages(
            with_extra_columns(docs, "removed", "spans")
        ).collect()
    }
    assert (
        actual[1].text == "First\tline.\nLast  line."
        and actual[1].removed == [(2, 42)]
        and actual[1].extra == "mine"
    )
    assert actual[999].removed == [(319_960, 320_000)] and actual[2].text is None


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_window_hash_collisions_are_resolved_by_comparing_words(monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "window_hashes", lambda hashes, width: np.zeros_like(hashes)
    )
    words = TokenizedTexts([b"a b c", b"x a b"])
    assert substring_dedup._is_duplicate_window(
        words, words.windows(2)[1], 2
    ).tolist() == [True, False, False, True]


def test_duplicate_text_is_emitted_once_and_origins_are_balanced_across_buckets():
    batch = pa.record_batch(
        {"id_hash": np.arange(1000), "text_hash": np.zeros(1000, np.int64)}
    )
    buckets, origins, strings = substring_dedup._Router(35, 6, 50)._outgoing(
        batch, [prose(1, 35).encode()] * 1000
    )
    assert (
        sum(map(bool, strings)) == 1
        and origins["known"].all()
        and np.bincount(buckets).max() <= 21
    )


def test_skew_from_frequent_minimiser_is_detected_and_rebalanced(spark):
    texts = [
        f"{prose(seed, 20)} {prose(2, 25)} {prose(seed + 5000, 20)}"
        for seed in range(10, 2000)
    ]
    base_router = substring_dedup._Router(35, 6, 100)
    words = TokenizedTexts([text.encode() for text in texts])
    df = documents(spark, enumerate(texts)).selectExpr("cast(text AS binary) AS text")
    skew_aware_router = substring_dedup._Router(
        35, 6, 100, substring_dedup._find_skewed_buckets(df, base_router, 1000)
    )
    sizes_before, sizes_after = (
        np.bincount(router._super_kmers(words)[0])
        for router in (base_router, skew_aware_router)
    )
    assert (
        sizes_before.max() > 10 * sizes_before.mean()
        and sizes_after.max() < 2 * sizes_after.mean()
    )
