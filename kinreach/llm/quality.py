"""Quality filtering by compression ratio.

Prose of a given length has a predictable compression ratio. Repetitive text falls far below that ratio, and encoded
or random text stays above it. Each text is checked against the thresholds for its length band. Its fixed-size chunks
are checked as well, to catch texts whose repetitive and random sections would otherwise average out.
"""

from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    isnull,
    lit,
    log2,
    percentile,
    size,
    when,
    xxhash64,
)

from kinreach.llm.arrays import mix64, sizes_to_parent_indices, is_duplicated
from kinreach.llm.batches import per_text
from kinreach.llm.frames import nested_literal, with_struct_fields
from kinreach.llm.words import TokenizedTexts, build_byte_table, window_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW_WORDS = 3

COMPRESSION_LEVEL = 3
CHUNK_BYTES = 2048
# Length bands are log-spaced, two per doubling, and extend beyond Spark's maximum string length.
BANDS_PER_OCTAVE = 2
BANDS = 32 * BANDS_PER_OCTAVE
# Weight of each band's prior during calibration, expressed as a number of documents.
PRIOR_DOCUMENTS = 30
# The standard outlier threshold (Iglewicz and Hoaglin, 1993), and the interquartile range of a standard normal.
OUTLIER_DEVIATIONS = 3.5
IQR_TO_STDDEV_RATIO = 1.349

_SYMBOL_TABLE = build_byte_table(rb"[#*$%&|<>]")
_WORD_CHAR_START_TABLE = build_byte_table(rb"[^\x20\x09-\x0D\x80-\xBF]")
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_bytes long, ratio double, chunk_ratios array<float>"
)


def _band_midpoint_length(band: int) -> float:
    return 2 ** ((band + 0.5) / BANDS_PER_OCTAVE)


def _expected_prose_ratio(band: int) -> float:
    """Estimate the typical ratio of Latin-script prose: 0.68 at 256 bytes, 0.47 at 4 KB, 0.40 at 64 KB."""
    length = _band_midpoint_length(band)
    return 0.37 + 2.7 * length**-0.4 + 9 / length


def _min_margin(band: int) -> float:
    """Return the margin for style and random variation in clean prose: 18% at 256 bytes, 8% at 4 KB, 6% at 64 KB."""
    return 0.05 + 2 * _band_midpoint_length(band) ** -0.5


class CompressionBands(NamedTuple):
    """Compression ratio thresholds per length band, from ``typical * (1 - margin)`` to ``typical * upper``."""

    typical: tuple[float, ...] = tuple(map(_expected_prose_ratio, range(BANDS)))
    margins: tuple[float, ...] = (0.5,) * BANDS
    upper: float = 1.25
    max_odd_chunk_share: float = 0.4

    def limits(self, length: Column) -> tuple[Column, Column]:
        typical, margin = (
            get(nested_literal(values, "array<double>"), _length_band(length))
            for values in (self.typical, self.margins)
        )
        return typical * (1 - margin), typical * self.upper


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics for each full text. Words are split on ASCII whitespace, and null is treated as empty.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by trigrams that occur more than once in the text. ``base_failed`` flags
    texts with too few words or too many repeated words. ``ratio`` is the compressed size divided by ``n_bytes``, null
    for an empty text, and ``chunk_ratios`` is the same per chunk; the last chunk overlaps the previous one so that it
    is full-size. Identical texts have the same ``text_hash``.
    """
    metrics_df = with_struct_fields(
        docs, per_text(_compute_text_metrics, _METRICS_SCHEMA)
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "text_hash": xxhash64("text")}
    )


def calibrate_bands(
    metrics_df: DataFrame, prior: CompressionBands = CompressionBands()
) -> CompressionBands:
    """Update each band from the prior towards the corpus median and spread, weighted by the band's text count.

    The margin extends to the outlier threshold but never exceeds the prior margin. It has a minimum width, because a
    band full of near-duplicates has no spread. Texts are deduplicated, and those failing the base rules or the prior
    limits are excluded, so that a large volume of junk cannot skew the baseline. Ratios are rounded to three decimals
    to keep exact quartiles cheap. Writing systems compress differently, so calibrate and filter each one separately.
    """
    valid_df = metrics_df.filter(
        ~col("base_failed") & col("ratio").between(*prior.limits(col("n_bytes")))
    )
    ratios_df = valid_df.select(
        "text_hash",
        _length_band(col("n_bytes")).alias("band"),
        F.round("ratio", 3).alias("ratio"),
    )
    quartiles_df = (
        ratios_df.distinct()
        .groupBy("band")
        .agg(F.count("*"), percentile("ratio", [0.25, 0.5, 0.75]))
    )
    typical = list(prior.typical)
    margins = list(prior.margins)
    for band, count, (q1, median, q3) in quartiles_df.collect():
        weight = count / (count + PRIOR_DOCUMENTS)
        margin = OUTLIER_DEVIATIONS * (q3 - q1) / IQR_TO_STDDEV_RATIO / median
        typical[band] += weight * (median - typical[band])
        margins[band] -= weight * max(margins[band] - max(margin, _min_margin(band)), 0)
    return prior._replace(typical=tuple(typical), margins=tuple(margins))


def apply_quality_rules(
    metrics_df: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Add ``flaw``, the first compression rule a text fails, and ``kept``, true if it passes these and the base rules.

    Limits are inclusive, and ``flaw`` is null for an empty text.
    """
    lower, upper = bands.limits(col("n_bytes"))
    chunk_limits = bands.limits(lit(CHUNK_BYTES))
    num_outlier_chunks = size(
        F.filter("chunk_ratios", lambda ratio: ~ratio.between(*chunk_limits))
    )
    failure_reason = (
        when(col("ratio") < lower, "repetitive")
        .when(col("ratio") > upper, "incompressible")
        .when(
            num_outlier_chunks > bands.max_odd_chunk_share * size("chunk_ratios"),
            "odd_chunks",
        )
    )
    return metrics_df.withColumn("flaw", failure_reason).withColumn(
        "kept", isnull("flaw") & ~col("base_failed")
    )


def _length_band(length: Column) -> Column:
    return floor(BANDS_PER_OCTAVE * log2(length + 1)).cast("int")


def _compute_text_metrics(texts: list[bytes]) -> tuple:
    words = TokenizedTexts(texts)
    compress = zstandard.ZstdCompressor(COMPRESSION_LEVEL).compress
    return (
        words.counts,
        [text.translate(_WORD_CHAR_START_TABLE).count(1) for text in texts],
        [text.translate(_SYMBOL_TABLE).count(1) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
        [len(text) for text in texts],
        [len(compress(text)) / len(text) if text else None for text in texts],
        [
            [len(compress(chunk)) / CHUNK_BYTES for chunk in _split_into_chunks(text)]
            for text in texts
        ],
    )


def _split_into_chunks(text: bytes) -> list[bytes]:
    if len(text) < CHUNK_BYTES:
        return []
    starts = (
        min(start, len(text) - CHUNK_BYTES)
        for start in range(0, len(text), CHUNK_BYTES)
    )
    return [text[start : start + CHUNK_BYTES] for start in starts]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    text_idx, window_starts = words.windows(REPEAT_WINDOW_WORDS)
    window_starts = window_starts[
        is_duplicated(
            window_hashes(words.hashes(), REPEAT_WINDOW_WORDS)[window_starts]
            + mix64(text_idx.view(np.uint64))
        )
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_repeated[window_starts + offset] = True
    return np.bincount(
        sizes_to_parent_indices(words.counts)[is_repeated], minlength=len(words.counts)
    )
