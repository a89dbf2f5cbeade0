"""Benchmark decontamination with suffix arrays of the training text.

A word-level suffix array is built in place for each corpus shard (a few megabytes of whole documents). Every suffix
of every benchmark item is then looked up in it by binary search. Words are compared by exact ids, and the corpus is
never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from kinreach.llm.arrays import (
    Lists,
    merge_spans,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
    find_run_offsets,
)
from kinreach.llm.batches import BLOCK_BYTES, per_text, text_bytes
from kinreach.llm.frames import private_name, stored
from kinreach.llm.suffix_array import SuffixArray
from kinreach.llm.words import NOT_SPACE_OR_PUNCTUATION, TokenizedTexts

# Approximate size of the benchmark block sent to the tasks. Larger benchmarks need one corpus pass per block.
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_TYPE = (
    "array<struct<item_id: string, length: long, start: long, item_start: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its verbatim overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Positions are zero-based
    word offsets. A match requires ``window_words`` words, or the entire item if it is shorter. ``matches`` holds the
    longest match per item, with ties broken by earliest position. ``hit_spans`` covers all matched words, ``n_hit``
    counts them, and ``n_words`` is the total word count. A document with hits is ``contaminated`` if at least
    ``min_hit_percent`` percent of its words are matched.

    Null texts have no words, and items without words never match. Duplicate items count once. Items with a null
    ``item_id`` are matched normally and reported with that null id.
    """
    result_col = private_name("found")
    result_schema = (
        f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, matches {_MATCHES_TYPE}"
    )
    docs = docs.withColumns(
        {"hit_spans": array().cast(_SPANS_TYPE), "matches": array().cast(_MATCHES_TYPE)}
    )
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark, window_words, block_bytes)
    ):
        docs = stored(docs) if block_index else docs
        # Make shards at least as large as the block, so search cost stays comparable to building the suffix arrays.
        search_fn = partial(_search_shard, items)
        shard_bytes = max(BLOCK_BYTES, items.text_bytes)
        docs = docs.withColumn(
            result_col,
            per_text(
                search_fn, result_schema, col("hit_spans"), block_bytes=shard_bytes
            ),
        )
        updated_cols = {
            name: col(result_col)[name] for name in ("n_words", "n_hit", "hit_spans")
        }
        matches = sort_array(concat("matches", col(result_col)["matches"]))
        docs = docs.withColumns({**updated_cols, "matches": matches}).drop(result_col)
    hit_count = col("n_hit")
    return docs.withColumn(
        "contaminated",
        (hit_count > 0) & (100 * hit_count >= min_hit_percent * col("n_words")),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, forwarding ``options`` to it."""
    flagged_df = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, **options
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


class _BenchmarkIndex(NamedTuple):
    """Concatenated distinct benchmark texts, and the suffixes that are long enough to match."""

    item_ids: list[list[str | None]]  # per text
    offsets: np.ndarray  # per text: offset of its first word
    words: pa.DictionaryArray
    text: np.ndarray  # per suffix: index of its text
    start: np.ndarray  # per suffix: offset of its first word
    width: np.ndarray  # per suffix: minimum match length in words
    text_bytes: int


def _iter_benchmark_blocks(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[_BenchmarkIndex]:
    items = benchmark.select(col("item_id").cast("string"), text_bytes()).distinct()
    total_bytes = (
        items.agg(
            F.sum(octet_length("text") + zeroifnull(octet_length("item_id")))
        ).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(num_blocks):
        ids_by_text: dict[bytes, list[str | None]] = {}
        for item_id, text in items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_index
        ).collect():
            ids_by_text.setdefault(bytes(text), []).append(item_id)
        words = _tokenize_words(list(ids_by_text))
        widths = np.clip(words.counts, 1, window_words)
        suffix_counts = words.counts - widths + 1
        text = sizes_to_parent_indices(suffix_counts)
        start = ranges(words.offsets[:-1], suffix_counts)
        item_ids = list(ids_by_text.values())
        yield _BenchmarkIndex(
            item_ids,
            words.offsets,
            words.encoded(),
            text,
            start,
            widths[text],
            len(words.data),
        )


def _tokenize_words(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts([text.lower() for text in texts], NOT_SPACE_OR_PUNCTUATION)


class _DocumentShard:
    """Documents concatenated as word ids. Each ends with a unique sentinel, so matches cannot span documents."""

    def __init__(self, texts: list[bytes]):
        words = _tokenize_words(texts)
        encoded = words.encoded()
        self.counts = words.counts
        self.offsets = sizes_to_offsets(words.counts + 1)
        self.vocabulary = encoded.dictionary
        sentinels = len(self.vocabulary) + np.arange(len(texts))
        self.suffixes = SuffixArray(
            np.insert(encoded.indices.to_numpy(), words.offsets[1:], sentinels)
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def matches(
        self, items: _BenchmarkIndex
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each matching item suffix, in reverse order, with its shard positions and the match length at each."""
        query = (
            pc.index_in(items.words.dictionary, self.vocabulary)
            .fill_null(-1)
            .take(items.words.indices)
            .to_numpy()
        )
        oov_cumsum = sizes_to_offsets(query < 0)
        candidates = np.flatnonzero(
            oov_cumsum[items.start] == oov_cumsum[items.start + items.width]
        )
        low, high = self.suffixes.search(
            query, items.start[candidates], items.width[candidates]
        )

        # If the next suffix matches at the next position, this match is one word longer than that one.
        length_at = np.zeros(self.offsets[-1], np.int64)
        suffix_at = np.full(self.offsets[-1], -1)
        for index in np.flatnonzero(low < high)[::-1]:
            suffix = candidates[index]
            positions = self.suffixes.order[low[index] : high[index]]
            within_item = (
                items.start[suffix] + items.width[suffix]
                < items.offsets[items.text[suffix] + 1]
            )
            can_extend = within_item & (suffix_at[positions + 1] == suffix + 1)
            lengths = np.where(
                can_extend, length_at[positions + 1] + 1, items.width[suffix]
            )
            length_at[positions], suffix_at[positions] = lengths, suffix
            yield suffix, positions, lengths


def _search_shard(
    items: _BenchmarkIndex, texts: list[bytes], earlier_spans: pa.ListArray
) -> tuple:
    shard = _DocumentShard(texts)
    hit_lengths = np.zeros(shard.offsets[-1], np.int64)
    starts, ends = (field.to_numpy() for field in earlier_spans.flatten().flatten())
    hit_lengths[
        shard.offsets[sizes_to_parent_indices(earlier_spans.value_lengths().to_numpy())]
        + starts
    ] = (ends - starts)

    longest_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
    for suffix, positions, lengths in shard.matches(items):
        hit_lengths[positions] = np.maximum(hit_lengths[positions], lengths)
        text_index, doc_indices = items.text[suffix], shard.document_at(positions)
        order = np.lexsort((positions, -lengths, doc_indices))
        for best in order[find_run_offsets(doc_indices[order])[:-1]]:
            doc_index = doc_indices[best]
            match = (
                -lengths[best],
                positions[best] - shard.offsets[doc_index],
                items.start[suffix] - items.offsets[text_index],
            )
            longest_matches[doc_index, text_index] = min(
                match, longest_matches.get((doc_index, text_index), match)
            )
    matches = [[] for _ in texts]
    for (doc_index, text_index), (
        neg_length,
        start,
        item_start,
    ) in longest_matches.items():
        matches[doc_index] += [
            (item_id, -neg_length, start, item_start)
            for item_id in items.item_ids[text_index]
        ]
    return shard.counts, *_compute_hit_spans(shard, hit_lengths), matches


def _compute_hit_spans(
    shard: _DocumentShard, hit_lengths: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each document's matched word count and merged spans, given the hit length starting at each position."""
    positions = np.flatnonzero(hit_lengths)
    starts, ends = merge_spans(positions, positions + hit_lengths[positions])
    doc_indices = shard.document_at(starts)
    doc_starts = shard.offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    offsets = Lists.grouped(starts, doc_indices, len(shard.counts)).offsets
    return np.diff(sizes_to_offsets(ends - starts)[offsets]), pa.ListArray.from_arrays(
        offsets, spans
    )
