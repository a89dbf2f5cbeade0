"""Exact substring deduplication, using the super-k-mer partitioning scheme of k-mer counters.

A *window* is a word n-gram, and its *minimiser* is the smallest hash among the shorter n-grams it contains. Identical
windows have the same minimiser, so they land in the same bucket. Consecutive windows usually share a minimiser and are
shuffled as one string, a *super-k-mer*. The shuffle is therefore about three compressed copies of the corpus, instead
of one copy per word in a window.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, struct, when

from kinreach.llm.arrays import merge_spans, is_duplicated, find_run_offsets
from kinreach.llm.batches import per_text, iter_text_blocks, text_bytes
from kinreach.llm.frames import (
    estimate_bucket_count,
    repartition_by_bucket,
    private_name,
    row_key,
    stored,
    with_struct_fields,
)
from kinreach.llm.words import TokenizedTexts, sliding_reduce, window_hashes

BUCKET_BYTES = 6 * 2**20
# A bucket over this multiple of the expected size is skewed. Its windows are partitioned by their own hash instead.
SKEW_FACTOR = 3
PACKING_BLOCK_BYTES = 4 * 2**20
COMPARISON_BATCH_SIZE = 50_000

# The source row and word span of a super-k-mer, and whether the map side already found it to be a duplicate.
_ORIGIN_DTYPE = np.dtype(
    [
        ("id_hash", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("known", "?"),
    ]
)
_SPAN_COLUMNS = ("id_hash", "text_hash", "start", "end")


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    minimiser_words: int = 6,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove from ``text`` every word in a window that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, so duplicate documents and
    rows lose all their words if they are at least one window long. Whitespace in the remaining text is preserved.
    Adds ``n_words``, ``n_removed`` and ``removed``, the half-open spans of word positions. A null text has no words
    and stays null.
    """
    key_col, spans_col, kept_col = map(private_name, ("key", "spans", "kept"))
    spans_df = _find_repeated_spans(
        docs, window_words, minimiser_words, bucket_bytes
    ).toDF(key_col, spans_col)
    schema = f"n_words long, n_removed long, removed array<struct<start: long, end: long>>, {kept_col} binary"
    deduped_df = with_struct_fields(
        docs.withColumn(key_col, row_key()).join(spans_df, key_col, "left"),
        per_text(_remove_spans, schema, col(spans_col)),
    )
    return deduped_df.withColumn(
        "text", when(col("text").isNotNull(), col(kept_col).cast("string"))
    ).drop(key_col, spans_col, kept_col)


def _find_repeated_spans(
    docs: DataFrame, window_words: int, minimiser_words: int, bucket_bytes: int
) -> DataFrame:
    """Return a materialized table of row keys with duplicate windows and the word spans covering exactly those."""
    if not 1 <= minimiser_words <= window_words:
        raise ValueError(
            "a minimiser needs at least one word and must fit into a window"
        )
    windows_per_super_kmer = (window_words - minimiser_words + 2) / 2
    text_bytes_per_bucket = (
        bucket_bytes
        * windows_per_super_kmer
        / (windows_per_super_kmer + window_words - 1)
    )
    router = _Router(
        window_words,
        minimiser_words,
        estimate_bucket_count(docs, text_bytes_per_bucket),
    )
    texts = docs.select(row_key().alias("key"), text_bytes()).select("key.*", "text")

    router = replace(router, crowded=_find_skewed_buckets(texts, router, bucket_bytes))
    packed_df = texts.mapInArrow(
        router.pack, "bucket long, origins binary, strings binary"
    )

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return router.count(batches)

    grouped_by_bucket = repartition_by_bucket(
        packed_df, "bucket", router.buckets
    ).groupBy("bucket")
    spans_df = grouped_by_bucket.applyInArrow(
        find_bucket_duplicates, "id_hash long, text_hash long, start int, end int"
    )
    grouped_by_key = spans_df.groupBy(struct("id_hash", "text_hash").alias("key"))
    return stored(
        grouped_by_key.agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans")
        )
    )


def _find_skewed_buckets(
    texts: DataFrame, router: "_Router", bucket_bytes: int
) -> tuple[int, ...]:
    """Return the buckets skewed by frequent minimisers. At most one in ``SKEW_FACTOR`` buckets can qualify."""
    loads_df = texts.select("text").mapInArrow(router.weigh, "bucket long, load long")
    loads_df = stored(loads_df.groupBy("bucket").agg(F.sum("load").alias("load")))
    expected_load = max(
        bucket_bytes, (loads_df.agg(F.sum("load")).first()[0] or 0) / router.buckets
    )
    return tuple(
        row.bucket
        for row in loads_df.filter(col("load") > SKEW_FACTOR * expected_load).collect()
    )


@dataclass(frozen=True)
class _Router:
    window_words: int
    minimiser_words: int
    buckets: int
    crowded: tuple[int, ...] = ()

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the number of bytes each bucket would receive from each block of texts."""
        for batch in batches:
            for _, texts in iter_text_blocks(batch["text"], PACKING_BLOCK_BYTES):
                words = TokenizedTexts(texts)
                bucket_ids, _, first_word, widths = self._super_kmers(words)
                bucket_starts = find_run_offsets(bucket_ids)[:-1]
                loads = np.add.reduceat(
                    words.ends[first_word + widths - 1] - words.starts[first_word],
                    bucket_starts,
                )
                yield pa.record_batch(
                    {"bucket": bucket_ids[bucket_starts], "load": loads}
                )

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize super-k-mers into one compressed record per bucket and block of texts."""
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"], PACKING_BLOCK_BYTES):
                bucket_ids, origins, strings = self._outgoing(batch[rows], texts)
                bucket_offsets = find_run_offsets(bucket_ids)
                bucket_slices = list(map(slice, bucket_offsets, bucket_offsets[1:]))
                yield pa.record_batch(
                    {
                        "bucket": bucket_ids[bucket_offsets[:-1]],
                        "origins": pa.array(
                            [
                                compress(origins[part].tobytes())
                                for part in bucket_slices
                            ],
                            pa.binary(),
                        ),
                        "strings": pa.array(
                            [
                                compress(b"\n".join(strings[part]))
                                for part in bucket_slices
                            ],
                            pa.binary(),
                        ),
                    }
                )

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the spans of a bucket's duplicate windows. Repeats of a string are emitted immediately, not buffered."""
        decompress = zstandard.ZstdDecompressor().decompress
        dictionary: dict[bytes, int] = {}
        first_origins, duplicate_codes = [], set()
        for batch in batches:
            origins = np.frombuffer(
                b"".join(map(decompress, batch["origins"].to_pylist())), _ORIGIN_DTYPE
            )
            codes, is_new = _dictionary_encode(
                b"\n".join(map(decompress, batch["strings"].to_pylist())).split(b"\n"),
                dictionary,
            )
            first_origins.append(origins[is_new])
            duplicate_codes.update(codes[~is_new].tolist())
            yield _to_span_batch(origins[~is_new])
        origins = np.concatenate(first_origins)
        origins["known"][list(duplicate_codes)] = True
        yield _to_span_batch(origins[origins["known"]])
        yield _to_span_batch(
            self._repeated_parts(TokenizedTexts(list(dictionary)), origins)
        )

    def _repeated_parts(self, words: TokenizedTexts, origins: np.ndarray) -> np.ndarray:
        """Return the runs of duplicate windows within the distinct strings that are not duplicated in full."""
        string_idx, first_word = words.windows(self.window_words)
        is_duplicate = (
            _is_duplicate_window(words, first_word, self.window_words)
            & ~origins["known"][string_idx]
        )
        string_idx = string_idx[is_duplicate]
        first_word = first_word[is_duplicate]
        run_offsets = find_run_offsets(
            string_idx, first_word - np.arange(len(first_word))
        )
        string_idx = string_idx[run_offsets[:-1]]
        first_word = first_word[run_offsets[:-1]]
        spans = origins[string_idx]
        spans["start"] += first_word - words.offsets[string_idx]
        spans["end"] = spans["start"] + np.diff(run_offsets) + self.window_words - 1
        return spans

    def _super_kmers(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Return the bucket, text index, first word index and word count of each super-k-mer, sorted by bucket."""
        text_idx, first_word = words.windows(self.window_words)
        hashes = words.hashes()
        n_candidates = self.window_words - self.minimiser_words + 1
        keys = sliding_reduce(
            window_hashes(hashes, self.minimiser_words), n_candidates, np.minimum
        )[first_word]
        if self.crowded:
            is_skewed = np.isin((keys % self.buckets).view(np.int64), self.crowded)
            keys = np.where(
                is_skewed, window_hashes(hashes, self.window_words)[first_word], keys
            )
        run_offsets = find_run_offsets(text_idx, keys)
        bucket_ids = (keys[run_offsets[:-1]] % self.buckets).view(np.int64)
        order = np.argsort(bucket_ids, kind="stable")
        return (
            bucket_ids[order],
            text_idx[run_offsets[order]],
            first_word[run_offsets[order]],
            np.diff(run_offsets)[order] + self.window_words - 1,
        )

    def _outgoing(
        self, batch: pa.RecordBatch, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Return the buckets, origins and strings of a block's super-k-mers, sorted by bucket.

        A string that occurs several times in the block is flagged as a ``known`` duplicate and shuffled only once.
        Its other origins need no counting, so they are sent without the string and partitioned by row key. This
        keeps duplicates from skewing a bucket.
        """
        words = TokenizedTexts([b" ".join(text.split()) for text in texts])
        bucket_ids, text_idx, first_word, widths = self._super_kmers(words)
        strings = words.passages(first_word, widths)
        codes, is_first = _dictionary_encode(strings, {})

        origins = np.empty(len(strings), _ORIGIN_DTYPE)
        origins["id_hash"], origins["text_hash"] = (
            batch["id_hash"].to_numpy()[text_idx],
            batch["text_hash"].to_numpy()[text_idx],
        )
        origins["start"] = first_word - words.offsets[text_idx]
        origins["end"] = origins["start"] + widths
        origins["known"] = is_duplicated(codes)
        bucket_ids = np.where(
            is_first,
            bucket_ids,
            (origins["id_hash"] ^ origins["text_hash"]) % self.buckets,
        )
        order = np.argsort(bucket_ids, kind="stable")
        return (
            bucket_ids[order],
            origins[order],
            [strings[row] if is_first[row] else b"" for row in order.tolist()],
        )


def _dictionary_encode(
    strings: list[bytes], dictionary: dict[bytes, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode strings, adding unseen ones to ``dictionary``. Return their codes and a mask of the new entries."""
    max_code = len(dictionary) - 1
    codes = np.array(
        [dictionary.setdefault(string, len(dictionary)) for string in strings], np.int64
    )
    return codes, np.diff(np.maximum.accumulate(np.append(max_code, codes))) > 0


def _to_span_batch(origins: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: origins[name].copy() for name in _SPAN_COLUMNS})


def _is_duplicate_window(
    words: TokenizedTexts, first_word: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows that are byte-identical to another window.

    Sorting by hash makes identical windows adjacent, and adjacent windows with equal hashes are compared. On a hash
    collision, all windows with that hash are counted by their bytes instead.
    """
    hashes = window_hashes(words.hashes(), width)[first_word]
    order = np.argsort(hashes)
    candidates = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate = np.zeros(len(first_word), bool)
    for chunk in np.split(
        candidates, range(COMPARISON_BATCH_SIZE, len(candidates), COMPARISON_BATCH_SIZE)
    ):
        left, right = order[chunk], order[chunk + 1]
        is_equal = np.fromiter(
            map(
                eq,
                words.passages(first_word[left], width),
                words.passages(first_word[right], width),
            ),
            bool,
        )
        is_duplicate[left[is_equal]] = is_duplicate[right[is_equal]] = True
        if not is_equal.all():
            colliding = np.flatnonzero(np.isin(hashes, hashes[left[~is_equal]]))
            counts = Counter(windows := words.passages(first_word[colliding], width))
            is_duplicate[colliding] = [counts[window] > 1 for window in windows]
    return is_duplicate


def _remove_spans(texts: list[bytes], spans: pa.ListArray) -> tuple:
    """Return the word count, removed word count, merged spans and remaining bytes of each text."""
    words = TokenizedTexts(texts)
    n_removed = np.zeros(len(texts), np.int64)
    removed_spans = [[] for _ in texts]
    remaining_texts = list(texts)
    for row in np.flatnonzero(spans.is_valid()):
        starts, ends = merge_spans(
            *(field.to_numpy() for field in spans[row].values.flatten())
        )
        n_removed[row], removed_spans[row] = (ends - starts).sum(), list(
            zip(starts.tolist(), ends.tolist())
        )
        text, word_slice = texts[row], slice(words.offsets[row], words.offsets[row + 1])
        byte_offsets = np.append(
            words.starts[word_slice] - words.text_starts[row], len(text)
        )
        remaining_texts[row] = b"".join(
            text[start:end]
            for start, end in zip(
                [0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)]
            )
        )
    return words.counts, n_removed, removed_spans, remaining_texts
