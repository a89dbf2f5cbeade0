"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams of length one to three, in descending order of frequency. N-grams
are extracted from words, which are lower-cased runs of letters padded with a space on each side. Frequency ties are
broken by shorter length, then by lower code points.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from kinreach.llm.arrays import sizes_to_parent_indices, ranges, find_run_offsets
from kinreach.llm.batches import per_text, iter_text_blocks, text_bytes
from kinreach.llm.frames import with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

GRAM_CHARACTERS = 3
_CODE_POINT_BITS = 21
# Unicode has fewer than 2**18 letters, which leaves nine bits of the sort key for the text index.
_LETTER_BITS = 18
_TEXTS_PER_SORT = 2**9
_BLOCK_BYTES = 2**18


class LanguageProfiles(NamedTuple):
    """``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``, or -1. The last row is for unseen n-grams."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def fit_language_profiles(train_df: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang``, ignoring rows with no language or text."""
    texts_df = train_df.filter(col("lang").isNotNull()).select("lang", text_bytes())
    counts_df = texts_df.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, count long"
    )
    counts_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked_df = counts_df.withColumn(
        "rank",
        row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram")),
    )
    sorted_grams = sort_array(collect_list(struct("rank", "gram")))["gram"]
    grams_by_language = dict(
        ranked_df.filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sorted_grams)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(grams_by_language) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it hardly names languages"
        )

    languages = sorted(grams_by_language)
    grams = np.array(sorted(set().union(*grams_by_language.values())), np.int64)
    ranks = np.full((len(grams) + 1, len(languages)), -1, np.int32)
    for lang_index, language in enumerate(languages):
        ranks[np.searchsorted(grams, grams_by_language[language]), lang_index] = (
            np.arange(len(grams_by_language[language]))
        )
    return LanguageProfiles(languages, grams, ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_grams: int = 300
) -> DataFrame:
    """Add ``lang_pred``, the language whose profile is nearest to the full text's, and a ``score`` from 0 to 1.

    The out-of-place distance sums the rank differences of the text's ``document_grams`` most frequent n-grams. An
    n-gram missing from a profile incurs a penalty equal to the profile size. The score is 1 minus the ratio of the
    distance to its maximum possible value. Ties go to the first language in sort order. Null texts and texts without
    letters get ``und`` and 0, as do all texts if ``profiles`` has no languages.
    """
    predict_fn = partial(
        _find_nearest_profiles, profiles, min(document_grams, profiles.size)
    )
    return with_struct_fields(
        docs,
        per_text(
            predict_fn, "lang_pred string, score double", block_bytes=_BLOCK_BYTES
        ),
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.4
) -> DataFrame:
    """Drop rows that have no letters or score below ``min_score``, such as gibberish or text in an unknown script."""
    scored_df = identify_languages(
        docs.select(struct("*").alias("row"), "text"), profiles
    )
    return scored_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tables = []
        for rows, texts in iter_text_blocks(batch["text"]):
            texts_by_language = defaultdict(list)
            for language, text in zip(batch["lang"][rows].to_pylist(), texts):
                texts_by_language[language].append(text)
            for language, language_texts in texts_by_language.items():
                _, grams, counts = _count_ngrams([b" ".join(language_texts)])
                tables.append(
                    pa.table(
                        {
                            "lang": pa.repeat(language, len(grams)),
                            "gram": grams,
                            "count": counts,
                        }
                    )
                )
        totals = (
            pa.concat_tables(tables)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def _find_nearest_profiles(
    profiles: LanguageProfiles, document_grams: int, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    for chunk_start in range(
        0, len(texts) if profiles.languages else 0, _TEXTS_PER_SORT
    ):
        text_indices, grams, counts = _count_ngrams(
            texts[chunk_start : chunk_start + _TEXTS_PER_SORT]
        )
        order = np.argsort((text_indices << 32) - counts, kind="stable")
        doc_ranks = ranges(0, np.bincount(text_indices))
        top_mask = doc_ranks < document_grams
        text_indices = text_indices[order[top_mask]]
        grams = grams[order[top_mask]]
        doc_ranks = doc_ranks[top_mask]

        profile_ranks = profiles.ranks[
            pc.index_in(grams, pa.array(profiles.grams)).fill_null(-1).to_numpy()
        ]
        out_of_place = np.where(
            profile_ranks < 0, profiles.size, np.abs(profile_ranks - doc_ranks[:, None])
        )
        run_offsets = find_run_offsets(text_indices)
        distances = np.add.reduceat(out_of_place, run_offsets[:-1])
        row_indices = chunk_start + text_indices[run_offsets[:-1]]
        predictions[row_indices] = np.array(profiles.languages, object)[
            distances.argmin(axis=1)
        ]
        scores[row_indices] = 1 - distances.min(axis=1) / (
            np.diff(run_offsets) * profiles.size
        )
    return predictions, scores


def _count_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, distinct n-grams as packed code points, and counts, ordered by length, text and n-gram.

    Only the longest n-grams are sorted. The shorter ones are their prefixes, so they also end up in contiguous runs.
    """
    text_indices, char_ids, alphabet = _encode_characters(texts)
    keys, letter_mask = text_indices, 2**_LETTER_BITS - 1
    for offset in range(GRAM_CHARACTERS):
        keys = keys << _LETTER_BITS | np.roll(char_ids, -offset)
    keys.sort()

    results, positions = [], np.arange(len(keys) + 1)
    for length in range(GRAM_CHARACTERS, 0, -1):
        run_offsets = find_run_offsets(keys)
        keys, positions = keys[run_offsets[:-1]], positions[run_offsets]
        code_points = [
            alphabet[keys >> offset * _LETTER_BITS & letter_mask]
            for offset in range(length)
        ]
        grams = sum(
            points << offset * _CODE_POINT_BITS
            for offset, points in enumerate(code_points)
        )
        is_valid = np.all(code_points, axis=0) & np.all(
            np.not_equal([grams, *code_points[1:-1]], ord(" ")), axis=0
        )
        results.append(
            (
                keys[is_valid] >> length * _LETTER_BITS,
                grams[is_valid],
                np.diff(positions)[is_valid],
            )
        )
        keys = keys >> _LETTER_BITS
    return tuple(map(np.concatenate, zip(*reversed(results))))


def _encode_characters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each character's text index and id, and the code point for each id. Id 0 is end-of-text and 1 is space."""
    padded = [f" {text.decode(errors='replace').lower()}  " for text in texts]
    lengths = [len(text) for text in padded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [0, ord(" "), *(point for point in distinct_points if chr(point).isalpha())],
        np.int64,
    )
    id_lookup = np.ones(distinct_points[-1] + 1, np.int32)
    id_lookup[alphabet[2:]] = np.arange(2, len(alphabet))
    char_ids = id_lookup[code_points]
    char_ids[np.cumsum(lengths) - 1] = 0
    keep_mask = (char_ids != 1) | (np.roll(char_ids, 1) != 1)
    return sizes_to_parent_indices(lengths)[keep_mask], char_ids[keep_mask], alphabet
