"""Signature stage of the Jaccard similarity join: compute each distinct text's shingle set and its join signatures.

Texts are hash-partitioned by content into small *shards*. Each shard sends its local count for a signature to the
*bucket* that aggregates that signature, and receives global counts for the signatures that also occur in other shards.
Even a signature found in a third of all documents therefore costs only one count per shard, and no document IDs are
shuffled with the counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    monotonically_increasing_id,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from kinreach.llm.arrays import (
    Lists,
    sizes_to_offsets,
    find_run_offsets,
    hash_to_bucket,
)
from kinreach.llm.batches import apply_in_arrow, text_bytes
from kinreach.llm.frames import estimate_bucket_count, repartition_by_bucket, stored
from kinreach.llm.partenum import PartEnum
from kinreach.llm.words import TokenizedTexts, window_hashes

SHARD_BYTES = 4 * 2**20

_SHARD_COUNTS_SCHEMA = "bucket long, shard int, keys array<int>, counts array<int>"
_GLOBAL_COUNTS_SCHEMA = "shard int, keys array<long>, counts array<long>"
_SETS_SCHEMA = "digest binary, n_shingles long, shingles array<long>, prefix array<long>, commonness double"


def text_digest() -> Column:
    """Return the SHA-256 digest that identifies a text."""
    return unhex(sha2(text_bytes(), 256)).alias("digest")


def build_signature_sets(
    docs: DataFrame,
    scheme: PartEnum,
    shingle_words: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Materialize one row per distinct text with its ``digest``, ``n_shingles`` and a unique ``node`` ID.

    Texts that may have a match also get their ``shingles``, the shared signatures in their ``prefix``, and the prefix's
    ``commonness``, which is highest for the original text in a cluster of near-duplicates.
    """
    counter = _SignatureCounter(
        scheme, shingle_words, estimate_bucket_count(docs, shard_bytes)
    )
    texts = docs.select(
        pmod(xxhash64(text_bytes()), counter.buckets).alias("shard"),
        text_digest(),
        text_bytes(),
    )
    texts = repartition_by_bucket(
        texts.mapInArrow(_deduplicate_batches, texts.schema), "shard", counter.buckets
    )
    shards = texts.dropDuplicates(["shard", "digest"]).groupBy("shard")
    shard_counts = repartition_by_bucket(
        apply_in_arrow(shards, counter.report, _SHARD_COUNTS_SCHEMA),
        "bucket",
        counter.buckets,
    )
    global_counts = repartition_by_bucket(
        shard_counts.groupBy("bucket").applyInArrow(
            _aggregate_shard_counts, _GLOBAL_COUNTS_SCHEMA
        ),
        "shard",
        counter.buckets,
    )
    cogrouped = shards.cogroup(global_counts.groupBy("shard"))
    sets = cogrouped.applyInArrow(
        lambda shard, counts: counter.choose_prefixes(shard, counts), _SETS_SCHEMA
    )
    return stored(sets.withColumn("node", monotonically_increasing_id()))


def compute_shingle_sets(texts: list[bytes], shingle_words: int) -> Lists:
    """Return the distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = TokenizedTexts([text.lower() for text in texts])
    hashes = words.hashes()
    shingles = window_hashes(hashes, shingle_words)

    def get_sorted_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_words:
            return window_hashes(hashes[start:end], end - start)
        return np.sort(shingles[start : end - shingle_words + 1])

    bounds = words.offsets.tolist()
    multisets = list(map(get_sorted_shingles, bounds, bounds[1:]))
    multisets = Lists(
        np.concatenate(multisets),
        sizes_to_offsets([len(multiset) for multiset in multisets]),
    )
    text_indices = multisets.owners
    distinct_indices = find_run_offsets(text_indices, multisets.values)[:-1]
    return Lists.grouped(
        multisets.values[distinct_indices], text_indices[distinct_indices], len(texts)
    )


@dataclass(frozen=True)
class _SignatureCounter:
    scheme: PartEnum
    shingle_words: int
    buckets: int

    def report(self, shard: pa.Table) -> pa.Table:
        """Count this shard's signatures and return one row per bucket."""
        sets = compute_shingle_sets(shard["text"].to_pylist(), self.shingle_words)
        keys, counts = np.unique(
            self._keys(self.scheme.sign(sets).values), return_counts=True
        )
        offsets = find_run_offsets(keys >> 32)
        return pa.table(
            {
                "bucket": keys[offsets[:-1]] >> 32,
                "shard": pa.repeat(shard["shard"][0], len(offsets) - 1),
                "keys": Lists(keys.astype(np.uint32), offsets).to_arrow(),
                "counts": Lists(counts.astype(np.int32), offsets).to_arrow(),
            }
        )

    def choose_prefixes(self, shard: pa.Table, global_counts: pa.Table) -> pa.Table:
        """Recompute the shard's signatures and select each text's prefix using the corpus-wide counts."""
        sets = compute_shingle_sets(shard["text"].to_pylist(), self.shingle_words)
        signatures = self.scheme.sign(sets)
        keys, inverse, counts = np.unique(
            self._keys(signatures.values), return_inverse=True, return_counts=True
        )
        global_keys, totals = (
            Lists.from_arrow(global_counts[name]).values for name in ("keys", "counts")
        )
        counts[np.searchsorted(keys, global_keys)] = totals

        prefixes = self.scheme.prefixes(
            signatures, counts[inverse].reshape(signatures.values.shape)
        )
        is_shared = prefixes.counts > 1
        prefix_lengths = np.bincount(prefixes.owner, minlength=len(shard))
        is_candidate = prefix_lengths > 0
        return pa.table(
            {
                "digest": shard["digest"],
                "n_shingles": sets.sizes,
                "shingles": Lists(
                    sets.values[is_candidate[sets.owners]],
                    sizes_to_offsets(sets.sizes * is_candidate),
                ).to_arrow(),
                "prefix": Lists.grouped(
                    prefixes.values[is_shared], prefixes.owner[is_shared], len(shard)
                ).to_arrow(),
                "commonness": np.bincount(
                    prefixes.owner, np.log(prefixes.counts), len(shard)
                )
                / np.maximum(prefix_lengths, 1),
            }
        )

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each signature's bucket and its low 32 bits into a single key.

        The rare collisions only inflate a signature's count, so no similar pair is missed.
        """
        signatures = signatures.ravel()
        return hash_to_bucket(signatures, self.buckets) << 32 | signatures.astype(
            np.uint32
        )


def _aggregate_shard_counts(reports: pa.Table) -> pa.Table:
    """Return, for each shard, the global counts of its signatures that also occur in other shards."""
    keys = Lists.from_arrow(reports["keys"])
    local_counts = Lists.from_arrow(reports["counts"]).values
    inverse = np.unique(keys.values, return_inverse=True)[1]
    totals = np.bincount(inverse, local_counts).astype(np.int64)[inverse]
    in_other_shards = totals > local_counts
    full_keys = np.int64(reports["bucket"][0].as_py() << 32) | keys.values[
        in_other_shards
    ].view(np.uint32)
    shared_keys = Lists.grouped(full_keys, keys.owners[in_other_shards], len(reports))
    counts = Lists(totals[in_other_shards], shared_keys.offsets)
    global_counts = pa.table(
        {
            "shard": reports["shard"],
            "keys": shared_keys.to_arrow(),
            "counts": counts.to_arrow(),
        }
    )
    return global_counts.filter(shared_keys.sizes > 0)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within each batch before the shuffle, so that heavily duplicated texts do not skew a shard."""
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["digest"]), batch["digest"]))
