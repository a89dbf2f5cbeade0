"""Brute-force reference implementations of the exact operators, over (doc_id, text) rows."""

import re
from collections import Counter
from itertools import combinations

from tests.llm.corpora import lower, split_words


def runs(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(text: str | None) -> set[tuple]:
    words = split_words(lower(text))
    return set(runs(words, min(5, len(words)))) if words else set()


def links(sets: list[set], threshold_percent: int = 80) -> dict[tuple[int, int], float]:
    similarities = {}
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_percent * (
            union := len(a) + len(b) - overlap
        ):
            similarities[i, j] = overlap / union
    return similarities


def components(rows: list[tuple]) -> list[tuple]:
    sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, j in links(sets):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [
            doc_id
            for (doc_id, _), other_label in zip(rows, labels)
            if other_label == label and doc_id is not None
        ]
        for label in labels
    ]
    return [
        (doc_id, len(shingle_set), min(ids, default=None))
        for (doc_id, _), shingle_set, ids in zip(rows, sets, member_ids)
    ]


def find_duplicate_positions(ngrams: list[tuple], counts: Counter) -> set[int]:
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(len(ngram))
    }


def remove_duplicate_spans(rows: list[tuple], width: int) -> list[tuple]:
    counts = Counter(
        ngram for _, text in rows for ngram in runs(split_words(text), width)
    )
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_positions = find_duplicate_positions(runs(words, width), counts)
        result.append(
            (
                doc_id,
                len(words),
                len(duplicate_positions),
                [word for i, word in enumerate(words) if i not in duplicate_positions],
            )
        )
    return result


def compute_contamination(
    rows: list[tuple], items: list[tuple], width: int = 13
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in runs(words, min(width, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    result = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(runs(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        non_null_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                non_null_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return result


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeated_words = len(
        find_duplicate_positions(runs(words, 3), Counter(runs(words, 3)))
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )
