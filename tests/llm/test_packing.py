import os
import random
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinreach.llm import tokens
from kinreach.llm.bins import best_fit_decreasing, lower_bound
from kinreach.llm.packing import assemble_sequences, pack
from kinreach.llm.queries import TOKENIZER_FILE, tokenizer_path
from kinreach.llm.tokens import make_text_encoder, tokenize_into_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, with_extra_columns
from tests.support import assert_same_rows, make_df


@cache
def tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(
        min_bin_count(rest, capacity, option) for option in {*options, (*loads, first)}
    )


def validate_and_count_sequences(pieces: list, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text() | st.text("aSzÉÿßİ'.,!:;?<|#1 \ń \x1c"),
    st.sampled_from([TOKENIZER_FILE, "byte_bpe_50k.json"]),
)
def test_encoder_matches_tokenizer_ids(text, name):
    expected = tokenizer(name).encode(text, add_special_tokens=False).ids
    assert (
        unpack_token_ids(make_text_encoder(tokenizer(name))([text.encode()])[0])
        == expected
    )


def test_word_cache_is_used_and_stays_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 5000)
    encode = make_text_encoder(tokenizer())
    text = prose(1, 2000).title()
    assert (
        unpack_token_ids(encode([text.encode()])[0]) == tokenizer().encode(text).ids
        and len(encode.__self__) < 50
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=7)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(case[1], np.int64)
    loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    assert (
        lengths.sum() / capacity
        <= lower_bound(lengths, capacity)
        <= min_bin_count(case[1], capacity)
        <= len(loads)
    )
    assert (loads <= capacity).all()


def test_dual_feasible_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 100), 100) == 50
    assert lower_bound(np.array([60] * 10 + [45] * 10), 100) == 15


def test_best_fit_selects_tightest_bin():
    assert best_fit_decreasing(np.array([1, 4, 5, 7]), 10).tolist() == [1, 1, 1, 0]


def test_assembled_sequences_preserve_all_tokens(spark):
    rows = (
        [(seed, prose(seed, seed * 3)) for seed in range(40)]
        + [(40, "a " * 63), (41, "a " * 64)]
        + EDGE_CASE_ROWS
    )
    pieces_df = tokenize_into_pieces(
        with_extra_columns(documents(spark, rows), "length"),
        tokenizer_path(),
        piece_tokens=64,
    )
    actual = []
    for sequence in assemble_sequences(pack(pieces_df, capacity=64).pieces).collect():
        ids, ends = unpack_token_ids(sequence.ids), [
            part.offset for part in sequence.pieces[1:]
        ] + [sequence.length]
        assert len(ids) == sequence.length <= 64
        actual += [
            (part.doc_id, part.piece, ids[part.offset : end])
            for part, end in zip(sequence.pieces, ends)
        ]
    encoded = [
        (doc_id, tokenizer().encode(text or "", add_special_tokens=False).ids + [0])
        for doc_id, text in rows
    ]
    assert_same_rows(
        actual,
        [
            (i, start // 64, ids[start : start + 64])
            for i, ids in encoded
            for start in range(0, len(ids), 64)
        ],
    )


def test_exchanging_pieces_between_partitions_with_optimality_gap_reduces_sequence_count(
    spark,
):
    lengths = random.Random(0).choices(range(22, 62), k=3000)
    df = with_extra_columns(
        make_df(spark, "length long", zip(lengths)), "sequence_id", "offset"
    )
    packed_df, attempts = pack(df, capacity=100, partition_pieces=60, max_exchanges=2)
    pieces = packed_df.collect()
    assert (
        sorted(piece.length for piece in pieces) == sorted(lengths)
        and pieces[0].item == "mine"
    )
    assert attempts[0].with_gap > 1 and len(attempts) > 1
    assert (
        lower_bound(np.array(lengths), 100)
        <= validate_and_count_sequences(pieces, 100)
        < attempts[0].sequences
    )


def test_certified_partitions_are_not_repacked(spark):
    packed_df, attempts = pack(
        make_df(spark, "length long", [(34,)] * 200), capacity=100, partition_pieces=50
    )
    assert [attempt.with_gap for attempt in attempts] == [0] and all(
        piece.certified for piece in packed_df.collect()
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(make_df(spark, "length long", [(5,), (length,)]), capacity=100)
