"""Test models and reports against hand-computed results on small inputs."""

from datetime import date
from math import log

import pytest

from kinreach import schemas
from kinreach.models import challengers, evaluation, naive_bayes, spark_ml
from kinreach.operators.audiences import get_new_member_tags
from kinreach.reports import audiences, scoring, selections, training
from tests.support import assert_same_rows, make_df

EARLIER = date(2024, 2, 1)
DAY = date(2024, 2, 2)
LATER = date(2024, 2, 3)
FEATURES_SCHEMA = (
    "hourcount long, sitenum double, bidnum double, bidhourrate int, sitehourrate int"
)
OTHER_FEATURES = (1.0, 1.0, 0, 1)

# Only hourcount varies: it is 1 for three of the four negatives, and 2 for the other negative and both positives.
# The smoothed priors (negative, positive) are 5/8 and 3/8, and the likelihoods of hourcount=1 are 4/6 and 1/4.
# The joint probabilities are therefore 5/12 vs. 3/32 for hourcount=1, and 5/24 vs. 9/32 for hourcount=2.
P0_ONE_HOUR, P0_TWO_HOURS = 40 / 49, 20 / 47


@pytest.fixture(scope="module")
def training_rows(spark):
    examples = [(1, 0), (1, 0), (1, 0), (2, 0), (2, 1), (2, 1)]
    rows = [
        (str(i), hours, *OTHER_FEATURES, label, "1", EARLIER)
        for i, (hours, label) in enumerate(examples)
    ]
    return make_df(spark, schemas.TRAINING_ROWS_SCHEMA, rows)


@pytest.fixture(scope="module")
def cards(training_rows):
    return naive_bayes.build_scorecards(naive_bayes.fit(training_rows), ["cid"])


@pytest.fixture(scope="module")
def users(spark):
    """Users to score. User g has an hourcount (9) that does not appear in the training data."""
    hours_by_user = {"a": 2, "b": 2, "c": 1, "d": 1, "e": 1, "f": 1, "g": 9}
    rows = [
        (DAY, agsid, hours, *OTHER_FEATURES) for agsid, hours in hours_by_user.items()
    ]
    return make_df(spark, f"log_day date, agsid string, {FEATURES_SCHEMA}", rows)


def conversions(spark, **days):
    return make_df(
        spark,
        "cid string, agsid string, log_day date",
        [("1", agsid, day) for agsid, day in days.items()],
    )


def test_spark_ml_model_scores(training_rows, users, folder):
    spark_ml.archive(training_rows, folder)
    expected = [
        (agsid, P0_TWO_HOURS if agsid in "ab" else P0_ONE_HOUR) for agsid in "abcdef"
    ]
    assert_same_rows(spark_ml.score(users, folder).select("agsid", "p0"), expected)


def test_logistic_scores(spark, users):
    weights = [("1", "intercept", 0, log(0.5)), ("1", "hourcount", 2, log(6))]
    actual = challengers.score_logistic(
        users, make_df(spark, challengers.LOGISTIC_WEIGHTS_SCHEMA, weights)
    )
    assert_same_rows(
        actual.select("agsid", "p1"),
        [(agsid, 3 / 4 if agsid in "ab" else 1 / 3) for agsid in "abcdefg"],
    )


def test_auc_counts_ties_as_half(spark):
    # Of the six positive-negative pairs, five are ranked correctly and one is tied.
    rows = [
        ("1", log(3), 0, 1),
        ("1", 0.0, 1, 1),
        ("1", -log(3), 2, 0),
        ("1", None, 4, 1),
    ]
    scored_df = make_df(
        spark, "cid string, log_odds double, negatives long, positives long", rows
    )
    assert_same_rows(
        evaluation.quality(scored_df, ["cid"]),
        [("1", 2, 3, 5, 5.5 / 6, (3 * log(4 / 3) + 2 * log(2)) / 5)],
    )


def test_calibration(spark, users, cards):
    # Two of the six scored users convert, one in each score bin.
    actual = scoring.compute_calibration(
        users, cards, conversions(spark, a=DAY, c=DAY, g=DAY)
    )
    assert_same_rows(
        actual,
        [("1", 4, 2, 1, 27 / 47, 1 / 2, 3 / 2), ("1", 8, 4, 1, 9 / 49, 1 / 4, 3 / 4)],
    )


def test_feature_drift(users, training_rows):
    # With add-one smoothing, hourcounts 1, 2 and 9 have counts 4, 2, 1 among negatives and 5, 3, 2 among users.
    psi = sum(
        (current - baseline) * log(current / baseline)
        for baseline, current in [(4 / 7, 0.5), (2 / 7, 0.3), (1 / 7, 0.2)]
    )
    actual = scoring.compute_feature_drift(users, training_rows).filter(
        "feature IN ('hourcount', 'bidnum')"
    )
    assert_same_rows(
        actual, [("1", DAY, "hourcount", 3, psi), ("1", DAY, "bidnum", 1, 0.0)]
    )


def test_mutual_information(spark):
    # hourcount fully determines the label, while sitenum is independent of it.
    rows = [
        (agsid, hours, sites, *[0] * 8)
        for agsid, hours, sites in zip("abcd", (1, 1, 2, 2), (1, 2, 1, 2))
    ]
    features_df = make_df(
        spark,
        ", ".join(
            ["agsid string", *(f"{name} int" for name in training.CANDIDATE_FEATURES)]
        ),
        rows,
    )
    actual = training.compute_mutual_information(
        features_df, conversions(spark, a=DAY, b=DAY), ["1"]
    ).filter("categories > 1")
    assert_same_rows(actual, [("1", "hourcount", 2, log(2)), ("1", "sitenum", 2, 0.0)])


def test_conversion_lift(spark):
    # User a has already converted and is excluded from both groups. One of the two audience members (b, c)
    # converts later, as does one of the four non-members.
    tag_lines = make_df(
        spark,
        schemas.TAG_LINES_SCHEMA,
        [(f"{uid},t", "1", DAY) for uid in ("a", "b", "b", "c", "stranger")],
    )
    pairs = make_df(spark, "agsid string", zip("abcdefg"))
    actual = audiences.compute_conversion_lift(
        tag_lines, pairs, conversions(spark, a=DAY, b=LATER, d=LATER)
    )
    assert_same_rows(actual, [("1", DAY, 2, 4, 1, 1, 2.0)])


def test_backtest(spark, users, cards):
    # The prospects are b to f. An audience of size 2 contains b and c, capturing one of the later converters (b, f).
    actual = selections.backtest_audiences(
        users, cards, conversions(spark, a=DAY, b=LATER, f=LATER), {"1": 2}
    )
    assert_same_rows(actual, [("1", DAY, 5, 2, 2, 1, 1 / 2, 5 / 4)])


def test_audience_traits(users, cards):
    # Users with hourcount=2 make up two thirds of the audience (a, b, c) but only one third of the scored users.
    actual = selections.compute_audience_traits(users, cards, {"1": 3}).filter(
        "feature = 'hourcount'"
    )
    assert_same_rows(
        actual,
        [("1", DAY, "hourcount", 1, 4, 1, 0.5), ("1", DAY, "hourcount", 2, 2, 2, 2.0)],
    )


def test_new_member_tags_include_returning_users(spark):
    lines_by_day = {
        EARLIER: ["a,1", "b,1"],
        DAY: ["b,2", "c,2", "c,3"],
        LATER: ["a,4", "c,4", ",4"],
    }
    tag_lines = make_df(
        spark,
        schemas.TAG_LINES_SCHEMA,
        [(line, "1", day) for day, lines in lines_by_day.items() for line in lines],
    )
    expected = [
        (EARLIER, "a", "1"),
        (EARLIER, "b", "1"),
        (DAY, "c", "3"),
        (LATER, "a", "4"),
    ]
    assert_same_rows(get_new_member_tags(tag_lines).drop("cid"), expected)
