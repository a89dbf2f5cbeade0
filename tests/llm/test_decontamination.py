import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinreach.llm.decontamination import decontaminate, find_contamination
from kinreach.llm.suffix_array import SuffixArray
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, make_df

QUESTION = prose(1, 40).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[20:]) + " " + prose(2, 20)),
    (11, "Short, ITEM!"),
    (12, "short item"),
    (13, "item two"),
    (14, "ha " * 20),
    (15, " ".join(LONG_ROW[1].split()[-13:])),
    (16, None),
    (17, "?!"),
    (None, prose(3, 15)),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", items)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=40),
    st.lists(st.integers(0, 2), min_size=1, max_size=4),
)
def test_suffix_array_is_sorted_and_finds_all_occurrences(ids, query):
    ids = [*ids, 3]
    suffix_array = SuffixArray(np.array(ids))
    assert suffix_array.order.tolist() == sorted(
        range(len(ids)), key=lambda start: ids[start:]
    )
    [low], [high] = suffix_array.search(
        np.array(query), np.array([0]), np.array([len(query)])
    )
    assert sorted(suffix_array.order[low:high]) == [
        i for i in range(len(ids)) if ids[i : i + len(query)] == query
    ]


@pytest.mark.parametrize("block_bytes", [2**20, 400])
def test_contamination_matches_brute_force_with_single_and_multiple_passes(
    spark, block_bytes
):
    texts = [
        " ".join(QUESTION[:12]),
        " ".join(QUESTION[12:24]),
        "-".join(QUESTION[:13]).replace("a", "A"),
        "ha " * 99,
    ]
    texts += [
        f"{prose(seed, seed)} {apply_random_edits(' '.join(QUESTION), seed, 2)} {prose(3, 15)}"
        for seed in range(30)
    ]
    texts += [
        "a short\nitem two, a short item",
        "short",
        "item",
        "short item " + "z " * 38,
        "short item " + "z " * 39,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, LONG_ROW]
    docs = with_extra_columns(documents(spark, rows).coalesce(2), "matches", "n_hit")
    result = find_contamination(docs, make_benchmark_df(spark), block_bytes=block_bytes)
    result = result.selectExpr(
        "doc_id", "n_words", "n_hit", "array_compact(matches.item_id)", "contaminated"
    )
    assert_same_rows(result, brute_force.compute_contamination(rows, BENCHMARK_ITEMS))


def test_reports_longest_match_offsets_in_document_and_benchmark_item(spark):
    text = " ".join(["x", *QUESTION[:14], "y", *QUESTION[3:30], "z", *QUESTION[3:30]])
    result = find_contamination(
        documents(spark, [(1, text)]), make_benchmark_df(spark)
    ).first()
    assert result.matches == [("2", 27, 16, 3)] and result.hit_spans == [
        (1, 15),
        (16, 43),
        (44, 71),
    ]


def test_removes_only_contaminated_rows(spark):
    docs = with_extra_columns(
        documents(spark, [(1, " ".join(QUESTION)), *EDGE_CASE_ROWS]), "contaminated"
    )
    assert decontaminate(docs, make_benchmark_df(spark)).collect() == docs.collect()[1:]
    assert decontaminate(docs, make_benchmark_df(spark, [])).collect() == docs.collect()
    assert decontaminate(documents(spark, []), make_benchmark_df(spark)).collect() == []
