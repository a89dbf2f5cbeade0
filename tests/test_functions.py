from datetime import date, datetime
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, lit

from kinreach.functions import buckets, tags, times
from kinreach.functions.draws import draw
from kinreach.functions.text import strip_ends, trim
from kinreach.sources.lines import IDMAP_FORMAT, MATCH_FORMAT, TAG_FORMAT
from tests.odd_tables import BOUNDARY_TIMES, UNPARSEABLE_TIMES
from tests.support import make_df


@pytest.fixture
def apply(spark):
    def apply(function, values, data_type="string"):
        df = make_df(spark, f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return apply


@pytest.mark.parametrize(
    "bucket, expected",
    [
        (buckets.ipnum, {0: 0, 1: 1, 6: 6, 7: 0}),
        (buckets.sitenum, {0: 0, 1: 1, 5: 5, 6: 6, 13: 6, 14: 0, 2**40: 0}),
        (buckets.bidnum, {1: 1, 3: 3, 4: 4, 8: 4, 9: 0}),
        (buckets.hournum, {0: None, 1: 1, 14: 14, 15: 15, 19: 15, 20: 16, 24: 16}),
        (buckets.uanum, {0: None, 4: 4, 5: 5, 7: 5, 8: None, 9: 6, 2**40: 6}),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_count_bucket_boundaries(apply, bucket, expected):
    assert apply(bucket, [*expected, None], "long") == [*expected.values(), None]


@pytest.mark.parametrize(
    "bucket, expected_per_hundred",
    [
        (
            buckets.bidhourrate,
            {
                1: 0,
                200: 0,
                201: 1,
                500: 1,
                501: 2,
                900: 2,
                901: 3,
                1200: 3,
                1201: 4,
                5000: 4,
                5001: 5,
            },
        ),
        (buckets.sitehourrate, {89: 0, 90: 1, 120: 1, 121: 2, 200: 2, 201: 3}),
        (buckets.bidiprate, {1200: 0, 1201: 1, 3600: 1, 3601: 2}),
        (
            buckets.siteiprate,
            {
                100: 0,
                101: 1,
                200: 1,
                201: 2,
                300: 2,
                301: 3,
                400: 3,
                401: 4,
                700: 4,
                701: 5,
            },
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_rate_bucket_boundaries(apply, bucket, expected_per_hundred):
    actual = apply(
        lambda numerator: bucket(numerator, lit(100)),
        [*expected_per_hundred, 0, None],
        "long",
    )
    assert actual == [*expected_per_hundred.values(), None, None]


def test_strict_buckets_raise_only_on_unmapped_values(apply):
    assert apply(
        lambda count: buckets.uanum(count, strict=True), [7, 9, None], "long"
    ) == [5, 6, None]
    with pytest.raises(SparkRuntimeException, match="uanum has no bucket for 8"):
        apply(lambda count: buckets.uanum(count, strict=True), [8], "long")
    with pytest.raises(SparkRuntimeException, match="bidiprate has no bucket"):
        apply(lambda bids: buckets.bidiprate(bids, lit(1), strict=True), [0], "long")


def test_trim_removes_control_characters_but_keeps_unicode_whitespace(apply):
    assert apply(trim, ["\x00\x01 a b\x1f\t", " a　", " \t"]) == ["a b", " a　", ""]


def test_strip_ends_counts_code_points(apply):
    assert apply(strip_ends, ["{ab}", "😀a😀", "ab", "a", "", None]) == [
        "ab",
        "a",
        "",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("line_format", [IDMAP_FORMAT, MATCH_FORMAT, TAG_FORMAT])
def test_line_formats_match_python_split(apply, line_format):
    separator = line_format.separator
    prefix = separator * (line_format.min_fields - 2)
    lines = [
        prefix + "".join(suffix)
        for length in range(6)
        for suffix in product(["a", " ", separator], repeat=length)
    ]
    counts = [
        len(content.split(separator)) if (content := line.rstrip(separator)) else 0
        for line in lines
    ]
    expected_validity = [
        line_format.min_fields <= count <= (line_format.max_fields or count)
        for count in counts
    ]
    assert apply(line_format.field_count, lines) == counts
    assert apply(line_format.is_well_formed, lines) == expected_validity
    assert apply(line_format.accepts, counts, "int") == expected_validity


def test_only_valid_timestamps_in_exact_format_are_parseable(apply):
    assert apply(times.is_readable, UNPARSEABLE_TIMES) == [False] * len(
        UNPARSEABLE_TIMES
    )
    assert all(apply(times.is_readable, [*BOUNDARY_TIMES, "2024-02-29 07:01:02"]))
    assert apply(times.hour_of, ["2017-12-12 07:01:02", "2024-03-10 02:30:00"]) == [
        7,
        2,
    ]


def test_hour_bitmask_decodes_to_hours(apply):
    assert apply(times.hours_in, [0, 1 | 1 << 7 | 1 << 23], "int") == [[], [0, 7, 23]]


def test_prefix_date_range():
    assert times.prefix_date_range("2024-02-29") == (
        date(2024, 2, 29),
        date(2024, 2, 29),
    )
    assert times.prefix_date_range("2024-02-2") == (
        date(2024, 2, 20),
        date(2024, 2, 29),
    )
    assert times.prefix_date_range("2023-02") == (date(2023, 2, 1), date(2023, 2, 28))
    assert times.prefix_date_range("2024") == (date(2024, 1, 1), date(2024, 12, 31))


@pytest.mark.parametrize("prefix", ["", "24", "2023-02-29", "2024-*", "../2024"])
def test_prefix_date_range_rejects_invalid_prefixes(prefix):
    with pytest.raises(ValueError):
        times.prefix_date_range(prefix)


def test_tag_lines_and_messages(apply):
    timestamp = datetime(2024, 3, 2, 6, 30, 5)
    lines = apply(
        lambda uid: tags.format_tag_line(
            uid, tags.build_audience_tag(lit("42"), timestamp)
        ),
        ["a", "", "a,b"],
    )
    assert lines[0] == "a,{X:MO!Y:LK!Z:01!C:42!V:1!T:2403020630}"
    assert apply(tags.tagged_uid, lines) == ["a", "", "a,b"]
    messages = apply(
        lambda tag: tags.format_tag_message("100", lit("d,1"), tag, timestamp),
        ["a,b，c"],
    )
    assert messages == ["100\t\td,1\ta!b，c|~|2024-03-02 06:30:05"]
    assert apply(tags.message_uid, messages) == ["d,1"]


def test_draws_are_uniform_and_independent_between_seeds(spark):
    draws = spark.range(100_000).select(
        draw(0, "id").alias("a"), draw(1, "id").alias("b")
    )
    stats = draws.agg(F.min("a"), F.max("a"), avg("a"), corr("a", "b")).first()
    assert 0 <= stats[0] and stats[1] < 1
    assert tuple(stats) == pytest.approx((0, 1, 0.5, 0), abs=0.01)
