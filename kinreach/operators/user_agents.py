"""User-agent families: classification by ordered rules, a frequency dictionary, and multi-hot vectors."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    getbit,
    isnull,
    lit,
    octet_length,
    row_number,
    size,
    transform,
    when,
    zeroifnull,
)

from kinreach.operators.bounded import collect_bounded, materialize_lookup

UNKNOWN = "unknown"
MULTI_HOT_WIDTH = 50

# Limits on the number and byte length of user agents in the broadcast lookup. The rest are matched against the rules.
MAX_LOOKUP_USER_AGENTS = 50_000
MAX_LOOKUP_USER_AGENT_BYTES = 512


class FamilyRules:
    """The rule table as column expressions. The lowest-numbered rule whose token occurs in the user agent applies."""

    def __init__(self, ua_rules: DataFrame):
        self._rules = sorted(collect_bounded(ua_rules), key=lambda rule: rule.rule_no)

    @cached_property
    def agent(self) -> Column:
        """The browser or bot family derived from the ``ua`` column."""
        return self._family("agent").alias("uafamily")

    @cached_property
    def system(self) -> Column:
        """The operating-system family derived from the ``ua`` column."""
        return self._family("os").alias("osfamily")

    def _family(self, kind: str) -> Column:
        ua = col("ua")
        matches = [
            when(ua.contains(rule.token), rule.family)
            for rule in self._rules
            if rule.kind == kind
        ]
        return coalesce(*matches, lit(UNKNOWN))


def classify_user_agents(bid_log: DataFrame, rules: FamilyRules) -> DataFrame:
    """Classify each distinct user agent once, including null, and return its families and bid count."""
    return (
        bid_log.groupBy("ua")
        .agg(count("*").alias("bids"))
        .select("ua", rules.agent, rules.system, "bids")
    )


def with_ua_family(df: DataFrame, rules: FamilyRules) -> DataFrame:
    """Replace ``ua`` with ``uafamily`` without shuffling the input rows and their long strings.

    The most frequent user agents are classified once and broadcast. The rest are classified map-side, row by row.
    """
    ua_counts = (
        df.filter(octet_length("ua") <= MAX_LOOKUP_USER_AGENT_BYTES)
        .groupBy("ua")
        .count()
    )
    top_user_agents = ua_counts.orderBy(desc("count")).limit(MAX_LOOKUP_USER_AGENTS)
    lookup = materialize_lookup(top_user_agents.select("ua", rules.agent))
    return (
        df.join(lookup, "ua", "left")
        .withColumn("uafamily", coalesce("uafamily", rules.agent))
        .drop("ua")
    )


def build_family_dictionary(bid_log: DataFrame, rules: FamilyRules) -> DataFrame:
    """Index agent families from 0 by descending bid count. The unpartitioned window has only one row per family."""
    families = (
        classify_user_agents(bid_log, rules)
        .groupBy("uafamily")
        .agg(F.sum("bids").alias("bids"))
    )
    family_index = row_number().over(Window.orderBy(desc("bids"), "uafamily")) - 1
    return families.select("uafamily", family_index.alias("numua"), "bids")


def encode_multi_hot(
    families: DataFrame, dictionary: DataFrame, keys: Sequence[str] = ("aguserid",)
) -> DataFrame:
    """Encode ``with_ua_family`` output as one vector ``uav`` per key, with 1.0 at the index of each observed family.

    ``unplaced`` counts the key's families that are missing from the dictionary or indexed beyond the vector width.
    """
    bit = expr("shiftleft(1L, numua)").alias("bit")
    family_bits = materialize_lookup(
        dictionary.filter(col("numua") < MULTI_HOT_WIDTH).select("uafamily", bit)
    )
    unencoded_count = size(collect_set(when(isnull("bit"), col("uafamily")))).alias(
        "unplaced"
    )
    bitmasks = families.join(family_bits, "uafamily", "left").groupBy(*keys)
    bitmasks = bitmasks.agg(zeroifnull(bit_or("bit")).alias("bits"), unencoded_count)
    vector = transform(
        lit(list(range(MULTI_HOT_WIDTH))),
        lambda index: getbit("bits", index).cast("double"),
    )
    return bitmasks.select(*keys, vector.alias("uav"), "unplaced")
