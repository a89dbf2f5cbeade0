"""A small neural network that predicts a token from its left and right context.

Each context position has its own embedding table. The summed embeddings pass through a ReLU and then a hierarchical
softmax (Morin and Bengio, 2005): the tokens are the leaves of a binary tree, and every internal node is a logistic unit
that chooses a branch. Probabilities are therefore exactly normalised, at a cost logarithmic in the vocabulary size.

A *window* is a row of token ids with the target token at the centre.
"""

import math
from functools import cache
from typing import NamedTuple

import numpy as np

from kinreach.llm.arrays import sizes_to_offsets

BATCH_WINDOWS = 512
INITIAL_SCALE = 0.1
# The number of windows scored, and of training batches prepared, at a time. Neither affects the results.
SCORING_BATCH_WINDOWS = 8192
PREFETCH_BATCHES = 24
# Each row's gradient terms are zero-padded to one of these lengths, so that many rows can be summed in one operation.
STACK_HEIGHTS = [2**power for power in range((BATCH_WINDOWS - 1).bit_length() + 1)]
# A batch visits nearly every node in the top levels of the tree, so their gradients use one dense matrix product.
DENSE_LEVELS = 6
# NumPy sums a row in this many interleaved lanes, then adds the lanes pairwise.
SUM_LANES = 8


class WindowNetwork(NamedTuple):
    """``weights[p, t]`` embeds token ``t`` at window position ``p``. The centre position stores the tree node weights.

    Node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``, and hidden unit 0 is a bias fixed at 1.
    """

    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, radius: int, hidden_units: int, seed: int
    ) -> "WindowNetwork":
        """Initialize a network to the unigram distribution of ``counts``, whose length must be a power of two."""
        shape = 2 * radius + 1, len(counts), hidden_units
        weights = (
            np.random.default_rng(seed)
            .normal(0, INITIAL_SCALE, shape)
            .astype(np.float32)
        )
        weights[radius] = 0
        while len(counts) > 1:
            left, right = counts[0::2], counts[1::2]
            weights[radius, len(left) : len(counts), 0] = np.log(right / left)
            counts = left + right
        return cls(weights)

    @property
    def radius(self) -> int:
        return len(self.weights) // 2

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each window's centre token given its context."""
        log_probs = np.empty(len(windows))
        node_weights = self.weights[self.radius]
        for start in range(0, len(windows), SCORING_BATCH_WINDOWS):
            batch = slice(start, start + SCORING_BATCH_WINDOWS)
            tokens = windows[batch].T.astype(np.intp, order="C")
            hidden = self.weights[0].take(tokens[0], axis=0)
            nodes = tokens[self.radius] + len(node_weights)
            buffer, margins = np.empty_like(hidden), []
            for position in range(1, len(tokens)):
                if position != self.radius:
                    hidden += _gather_rows(
                        self.weights[position], tokens[position], buffer
                    )
            buffer.fill(0)
            _relu_inplace(hidden, buffer)
            signs = (
                _build_tree_paths(len(node_weights))[1]
                .take(tokens[self.radius], axis=0)
                .T.astype(np.float32, order="C")
            )
            # Process one tree level at a time, because the weights of whole paths would not fit in the CPU cache.
            for level_signs in signs:
                nodes >>= 1
                margins.append(
                    level_signs
                    * np.einsum(
                        "wh,wh->w", _gather_rows(node_weights, nodes, buffer), hidden
                    )
                )
            normalisers = math.prod(1 + np.exp(-np.abs(margin)) for margin in margins)
            log_probs[batch] = _sum_rows(
                [np.minimum(margin, 0) for margin in margins]
            ) - np.log(normalisers)
        return log_probs

    def trained(self, windows: np.ndarray, learning_rate: float) -> "WindowNetwork":
        """Return a new network trained with one epoch of row-wise Adagrad over the windows, in input order."""
        processor = _BatchProcessor(self.weights.copy())
        remainder_start = len(windows) // BATCH_WINDOWS * BATCH_WINDOWS
        full_batches = windows[:remainder_start].reshape(
            -1, BATCH_WINDOWS, len(self.weights)
        )
        for start in range(0, len(full_batches), PREFETCH_BATCHES):
            processor.learn(
                full_batches[start : start + PREFETCH_BATCHES], learning_rate
            )
        if remainder_start < len(windows):
            processor.learn(windows[None, remainder_start:], learning_rate)
        return WindowNetwork(processor.weights)


@cache
def _build_tree_paths(leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's ancestor nodes and the branch taken at each: +1 for right, -1 for left."""
    path_nodes = np.arange(leaves, 2 * leaves)[:, None] >> np.arange(
        leaves.bit_length() - 1
    )
    return (path_nodes >> 1).astype(np.min_scalar_type(leaves)), (
        path_nodes & 1
    ).astype(np.int8) * 2 - 1


def _gather_rows(table: np.ndarray, rows: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    """Gather rows into the start of ``buffer``. Indices must be valid: bounds checking would make NumPy copy twice."""
    return table.take(rows, axis=0, out=buffer[: len(rows)], mode="clip")


def _sum_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Sum each row with the same rounding as ``sum(axis=1)``, but without its loop overhead for every short row."""
    remainder_start = len(columns) // SUM_LANES * SUM_LANES
    lanes = [sum(columns[lane:remainder_start:SUM_LANES]) for lane in range(SUM_LANES)]
    while len(lanes) > 1:
        lanes = [left + right for left, right in zip(lanes[0::2], lanes[1::2])]
    return sum(columns[remainder_start:], lanes[0])


def _relu_inplace(hidden: np.ndarray, zeros: np.ndarray) -> None:
    """Set the bias unit and apply ReLU in place. NumPy compares against an array of zeros faster than a scalar."""
    hidden[:, 0] = 1
    np.maximum(hidden, zeros, out=hidden)


class _ScatterAddPlan(NamedTuple):
    """Precomputed indices for summing a batch's gradient terms by weight row.

    The distinct ``rows`` are grouped by padded term count, with ``counts[i]`` rows for ``STACK_HEIGHTS[i]``. For each
    group, ``terms`` lists the first term of every row, then the second term of every row, and so on.
    """

    rows: np.ndarray
    terms: np.ndarray
    counts: list[int]


def _build_scatter_add_plans(
    rows: np.ndarray, terms: np.ndarray, zero_term_idx: int
) -> list[_ScatterAddPlan]:
    """Build one plan per batch, where batch ``b`` adds the term at index ``terms[i]`` to row ``rows[b, i]``."""
    (n_batches, batch_len), n_heights = rows.shape, len(STACK_HEIGHTS)
    order = rows.argsort(kind="stable")
    terms = terms.take(order.ravel())
    order += np.arange(0, rows.size, batch_len)[:, None]
    rows, is_boundary = rows.take(order.ravel()), np.empty(rows.size + 1, bool)
    np.not_equal(rows[1:], rows[:-1], out=is_boundary[1:-1])
    is_boundary[::batch_len] = True
    offsets = np.flatnonzero(is_boundary)
    starts, sizes = offsets[:-1], np.diff(offsets)

    groups = starts // batch_len * n_heights + np.searchsorted(
        STACK_HEIGHTS, np.arange(BATCH_WINDOWS + 1)
    ).take(sizes)
    order = groups.astype(np.min_scalar_type(n_batches * n_heights)).argsort(
        kind="stable"
    )
    counts = np.bincount(groups, minlength=n_batches * n_heights).reshape(
        n_batches, n_heights
    )
    row_offsets = sizes_to_offsets(counts.ravel())
    slot_offsets = sizes_to_offsets((counts * STACK_HEIGHTS).ravel())
    first_slots = np.empty_like(order)
    first_slots[order] = np.arange(len(order))
    first_slots += (slot_offsets - row_offsets).take(groups)

    # Delta-encode the slots: a row's terms are strided by its group's row count, and the delta of its first term is
    # relative to the previous row's last term.
    strides = counts.take(groups)
    deltas = strides.repeat(sizes)
    first_slots[1:] -= (first_slots + strides * (sizes - 1))[:-1]
    deltas[starts] = first_slots
    slots = np.full(slot_offsets[-1], zero_term_idx, terms.dtype)
    slots[np.cumsum(deltas, out=deltas)] = terms
    rows = np.split(rows.take(starts.take(order)), row_offsets[n_heights:-1:n_heights])
    return list(
        map(
            _ScatterAddPlan,
            rows,
            np.split(slots, slot_offsets[n_heights:-1:n_heights]),
            counts.tolist(),
        )
    )


class _BatchProcessor:
    """Trains on successive batches in one preallocated buffer, since allocation costs as much as the arithmetic.

    The buffer first holds the weights on a batch's tree paths, and then its gradient terms, followed by their sums.
    """

    def __init__(self, weights: np.ndarray):
        n_positions, leaves, width = weights.shape
        depth = leaves.bit_length() - 1
        self.weights = weights
        self._table = weights.reshape(-1, width)
        self._middle = n_positions // 2
        self._leaves = leaves
        self._low = max(depth - DENSE_LEVELS, 0)
        self._neighbours = np.delete(np.arange(n_positions), self._middle)
        self._top_rows = self._middle * leaves + np.arange(leaves >> self._low)
        max_terms = len(self._top_rows) + BATCH_WINDOWS * (depth + n_positions)
        self._work = np.empty(
            (4 * max_terms + BATCH_WINDOWS * len(self._top_rows) // width, width),
            np.float32,
        )
        self._layers = np.zeros((3, BATCH_WINDOWS, width), np.float32)
        self._sums_start = (self._low + 1) * BATCH_WINDOWS + 1
        self._squares = np.ones(n_positions * leaves, np.float32)
        self._lanes = np.eye(SUM_LANES, dtype=np.float32)[np.arange(width) % SUM_LANES]
        self._whole_rows = self._table.view((np.void, width * weights.itemsize))

    def learn(self, batches: np.ndarray, learning_rate: float) -> None:
        """Run one Adagrad step per batch. Anything independent of the weights is precomputed for all batches."""
        batch_size = batches.shape[1]
        n_sparse_levels = self._low
        n_dense_rows = len(self._top_rows)
        tokens = batches.transpose(0, 2, 1).astype(
            np.min_scalar_type(len(self._table)), order="C"
        )
        nodes, signs = (
            table.take(tokens[:, self._middle], axis=0)
            for table in _build_tree_paths(self._leaves)
        )
        nodes_by_level = nodes.transpose(0, 2, 1).astype(tokens.dtype, order="C")
        dense_indices = nodes_by_level[:, n_sparse_levels:] + np.arange(
            0,
            batch_size * n_dense_rows,
            n_dense_rows,
            np.min_scalar_type(batch_size * n_dense_rows),
        )
        embedding_rows = tokens.take(self._neighbours, axis=1)
        embedding_rows += (self._neighbours * self._leaves).astype(tokens.dtype)[
            :, None
        ]
        rows = np.concatenate(
            [
                nodes_by_level[:, :n_sparse_levels] + self._middle * self._leaves,
                embedding_rows,
            ],
            axis=1,
        )
        # All context positions in a window share one gradient term.
        terms = np.minimum(np.arange(rows.shape[1]), n_sparse_levels)[
            :, None
        ] * batch_size + np.arange(batch_size)
        terms = terms.ravel().astype(np.min_scalar_type(terms.size))
        plans = _build_scatter_add_plans(
            rows.reshape(len(batches), -1), terms, (n_sparse_levels + 1) * batch_size
        )
        for batch in zip(embedding_rows, nodes, signs, dense_indices, plans):
            self._step(*self._gradients(*batch), learning_rate)

    def _step(
        self, rows: np.ndarray, gradients: np.ndarray, learning_rate: float
    ) -> None:
        buffer = (
            self._work[: len(rows)]
            if len(rows) <= self._sums_start
            else np.empty_like(gradients)
        )
        accumulated_squares = self._squares.take(rows) + self._mean_squares(
            gradients, buffer
        )
        self._squares[rows] = accumulated_squares
        gradients *= (learning_rate / np.sqrt(accumulated_squares))[:, None]
        gradients += _gather_rows(self._table, rows, buffer)
        self._whole_rows.put(rows, gradients.view(self._whole_rows.dtype))

    def _mean_squares(self, gradients: np.ndarray, buffer: np.ndarray) -> np.ndarray:
        """Return each row's mean square, avoiding the loop overhead that ``mean`` has for every short row."""
        sums = (np.square(gradients, out=buffer) @ self._lanes).ravel()
        while len(sums) > len(gradients):
            sums = sums[0::2] + sums[1::2]
        return sums / gradients.shape[1]

    def _gradients(
        self,
        embedding_rows: np.ndarray,
        nodes: np.ndarray,
        signs: np.ndarray,
        dense_indices: np.ndarray,
        plan: _ScatterAddPlan,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct weight rows a batch uses and the log-likelihood gradient for each."""
        batch_size = len(nodes)
        width = self._table.shape[1]
        n_sparse_levels = self._low
        n_dense_rows = len(self._top_rows)
        embedding_rows = _gather_rows(
            self._table,
            embedding_rows,
            self._work[: embedding_rows.size].reshape(-1, batch_size, width),
        )
        hidden, hidden_grad, zeros = self._layers[:, :batch_size]
        _relu_inplace(np.add.reduce(embedding_rows, out=hidden, initial=None), zeros)
        node_weights = _gather_rows(
            self.weights[self._middle],
            nodes,
            self._work[: nodes.size].reshape(batch_size, -1, width),
        )
        errors = np.einsum("wnh,wh->wn", node_weights, hidden)
        errors *= 0.5
        np.subtract(signs, np.tanh(errors, out=errors), out=errors)
        errors *= 0.5
        np.einsum("wn,wnh->wh", errors, node_weights, out=hidden_grad)
        hidden_grad[:, 0] = 0

        errors = errors.T.copy()
        zero_term_idx = (n_sparse_levels + 1) * batch_size
        terms = self._work[:zero_term_idx].reshape(-1, batch_size, width)
        sums = self._work[self._sums_start :]
        dense_errors = (
            sums[n_dense_rows:]
            .ravel()[: batch_size * n_dense_rows]
            .reshape(batch_size, n_dense_rows)
        )
        dense_errors.fill(0)
        dense_errors.ravel()[dense_indices.astype(np.intp).ravel()] = errors[
            n_sparse_levels:
        ].ravel()
        np.matmul(dense_errors.T, hidden, out=sums[:n_dense_rows])
        np.einsum(
            "nw,wh->nwh", errors[:n_sparse_levels], hidden, out=terms[:n_sparse_levels]
        )
        np.multiply(hidden_grad, hidden > 0, out=terms[n_sparse_levels])
        self._work[zero_term_idx] = 0
        self._add_up(plan, self._work[: zero_term_idx + 1], sums[n_dense_rows:])
        return (
            np.concatenate([self._top_rows, plan.rows]),
            sums[: n_dense_rows + len(plan.rows)],
        )

    @staticmethod
    def _add_up(plan: _ScatterAddPlan, terms: np.ndarray, sums: np.ndarray) -> None:
        """Sum each row's terms, in order, into the start of ``sums``. The rest of ``sums`` is used as scratch space."""
        slots = plan.terms.astype(np.intp)
        for height, n_rows in zip(STACK_HEIGHTS, plan.counts):
            if height == 1:
                _gather_rows(terms, slots[:n_rows], sums)
            elif n_rows:
                stacked_terms = _gather_rows(
                    terms, slots[: height * n_rows], sums[n_rows:]
                )
                np.add.reduce(
                    stacked_terms.reshape(height, n_rows, -1),
                    out=sums[:n_rows],
                    initial=None,
                )
            slots = slots[height * n_rows :]
            sums = sums[n_rows:]
