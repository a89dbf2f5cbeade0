"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Within a size band, a Jaccard threshold bounds the Hamming distance between two sets. The feature domain is
partitioned into enough *groups* that similar sets must nearly agree on at least one, and each group is partitioned
into *parts*. A signature hashes a set's features in one subset of a group's parts, and all subsets of a fixed size are
enumerated. Sets that nearly agree on a group match exactly on one such subset, and therefore share its signature.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np

from kinreach.llm.arrays import (
    Lists,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
    hash_to_bucket,
)


class Signatures(NamedTuple):
    """Signatures by group. A set has one *entry* per size band that it or a larger match can fall in, each with groups."""

    owner: np.ndarray  # per entry: index of its set
    distance: np.ndarray  # per entry: maximum Hamming distance to a matching set
    entry: np.ndarray  # per group: index of its entry
    values: np.ndarray  # per group: a row with one signature per subset of its parts


class Prefixes(NamedTuple):
    """Prefix signatures used as join keys, ordered by set, with their frequencies across all sets."""

    owner: np.ndarray
    values: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme guaranteeing that two sets with Jaccard similarity of at least ``percent`` share a signature.

    Each subset omits ``tolerance`` of a group's ``parts``. There are ``spare`` times as many groups as the
    guarantee requires, so that prefix filtering can drop a set's most frequent signatures.
    """

    percent: int = 80
    parts: int = 3
    tolerance: int = 1
    spare: float = 1.35

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 <= self.tolerance < self.parts
            and self.spare >= 1
        ):
            raise ValueError(
                f"{self} needs 0 < percent <= 100, 0 <= tolerance < parts and spare >= 1"
            )

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest Hamming distance at which sets of these sizes meet the similarity threshold."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def sign(self, sets: Lists) -> Signatures:
        """Compute all signatures for sets of 64-bit hashes. Band ``b`` covers sizes in ``(2**(b - 1), 2**b]``."""
        sizes = sets.sizes
        max_match_sizes = sizes * 100 // self.percent
        band_counts = np.where(
            sizes > 0, _size_band(max_match_sizes) - _size_band(sizes) + 1, 0
        )
        set_idx = sizes_to_parent_indices(band_counts)
        band_max = 1 << ranges(_size_band(sizes), band_counts)
        entry_sizes = sizes[set_idx]
        group_counts = np.ceil(
            self.spare
            * (self.max_distance(band_max, band_max) + 1)
            / (self.tolerance + 1)
        ).astype(np.int64)

        features = sets.values[ranges(sets.offsets[set_idx], entry_sizes)]
        part_offsets = sizes_to_offsets(group_counts * self.parts)
        part_idx = np.repeat(part_offsets[:-1], entry_sizes) + hash_to_bucket(
            features, np.repeat(group_counts * self.parts, entry_sizes)
        )
        part_hashes = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(part_hashes, part_idx, features)

        entry_idx = sizes_to_parent_indices(group_counts)
        group_ids = mix64(band_max.view(np.uint64))[entry_idx] + ranges(
            0, group_counts
        ).view(np.uint64)
        subsets = list(combinations(range(self.parts), self.parts - self.tolerance))
        values = [
            mix64(
                sum(
                    (part_hashes[part :: self.parts] for part in subset),
                    mix64(group_ids * len(subsets) + subset_idx),
                )
            )
            for subset_idx, subset in enumerate(subsets)
        ]
        max_distances = self.max_distance(
            entry_sizes, np.minimum(max_match_sizes[set_idx], band_max)
        )
        return Signatures(set_idx, max_distances, entry_idx, np.stack(values, axis=1))

    def prefixes(self, signatures: Signatures, counts: np.ndarray) -> Prefixes:
        """Select each entry's rarest signatures, just enough that no matching set can differ in all of them.

        All sets use the same signature ordering, so the rarest signature two similar sets share is in both prefixes.
        An entry whose prefix would contain only signatures unique to its set cannot have a match and is pruned.
        """
        set_idx, max_distances, entry_idx, values = signatures
        mismatch_costs = self._cost_of_spoiling()
        min_distances = np.bincount(
            entry_idx, mismatch_costs[(counts == 1).sum(axis=1)], len(set_idx)
        )
        is_candidate = (min_distances <= max_distances)[entry_idx]
        values = values[is_candidate]
        counts = counts[is_candidate]

        marginal_costs = np.diff(mismatch_costs)[
            np.argsort(np.lexsort((values, counts)))
        ].ravel()
        entry_idx = np.repeat(entry_idx[is_candidate], values.shape[1])
        values = values.ravel()
        counts = counts.ravel()
        order = np.lexsort((values, counts, entry_idx))
        cumulative_costs = sizes_to_offsets(marginal_costs[order])[:-1]
        prefix_idx = order[
            cumulative_costs - cumulative_costs[np.searchsorted(entry_idx, entry_idx)]
            <= max_distances[entry_idx]
        ]
        return Prefixes(
            set_idx[entry_idx[prefix_idx]], values[prefix_idx], counts[prefix_idx]
        )

    def _cost_of_spoiling(self) -> np.ndarray:
        """Return, for each ``k``, the minimum number of differing features that can change ``k`` signatures of a group."""
        subset_size = self.parts - self.tolerance
        mismatch_counts = [
            comb(self.parts, subset_size) - comb(self.parts - num_changed, subset_size)
            for num_changed in range(self.tolerance + 2)
        ]
        return np.searchsorted(mismatch_counts, np.arange(mismatch_counts[-1] + 1))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64)
