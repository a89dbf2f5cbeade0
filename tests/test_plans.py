"""Check which data selected queries send through their large shuffles."""

import re

import pytest

from kinreach.operators.activity import COOKIE_KEYS, sightings
from kinreach.queries import features, inputs, training
from kinreach.session import settings
from kinreach.sources.archive import Archive
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


def get_shuffled_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput.*", plan)))
    )


@pytest.mark.parametrize(
    "query",
    [
        inputs.bid_delivery_report,
        features.user_agent_hour_features,
        training.feature_information,
    ],
)
def test_user_agents_are_hashed_before_shuffle(spark, odd_archive, query):
    plan = get_executed_plan(query(spark, odd_archive))
    assert "log_day" in get_shuffled_columns(plan) and "ua" not in get_shuffled_columns(
        plan
    )
    assert re.search(r"sha2\(.*ua#", plan)


@pytest.mark.parametrize("traits", [("ua",), ("site", "ua")])
def test_sightings_contain_only_hashed_user_agents(spark, odd_archive, traits):
    sightings_df = sightings(
        Archive(spark, odd_archive).web_bids(), COOKIE_KEYS, traits
    )
    user_agents_df = (
        sightings_df.filter("trait = 1") if len(traits) > 1 else sightings_df
    )
    assert user_agents_df.selectExpr("length(value)").distinct().collect() == [(32,)]


@pytest.mark.parametrize(
    "query", [training.converter_coverage, training.converter_repeat_effect]
)
def test_bids_are_semi_joined_to_converters_before_aggregation(
    spark, odd_archive, query
):
    plan = get_executed_plan(query(spark, odd_archive))
    [pre_aggregation_plan] = re.findall(
        r"bid_log\.parquet(.*?)partial_count", plan, re.DOTALL
    )
    assert "Join type: LeftSemi" in pre_aggregation_plan
    assert "aguserid" not in get_shuffled_columns(pre_aggregation_plan)
