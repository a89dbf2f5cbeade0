"""Queries that classify and encode the user agents in the bid log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kinreach.operators.sampling import sample_rows
from kinreach.operators.user_agents import (
    FamilyRules,
    classify_user_agents,
    build_family_dictionary,
)
from kinreach.plans import artifacts
from kinreach.queries.rehearsal import resolve_output_folder
from kinreach.sources.archive import Archive

DICTIONARY_SAMPLE_ROWS = 1_000_000


def ua_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct user agent with its browser family, OS family and bid count."""
    archive = Archive(spark, sf_dir)
    return classify_user_agents(
        archive.bid_log().filter("ua IS NOT NULL"), FamilyRules(archive.ua_rules())
    )


def ua_dictionary_build(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Index user-agent families by bid count over the full log, then save and return the dictionary."""
    archive = Archive(spark, sf_dir)
    dictionary = build_family_dictionary(
        archive.bid_log(), FamilyRules(archive.ua_rules())
    )
    return artifacts.save(
        dictionary, resolve_output_folder(spark, folder, "ua_dictionary")
    )


def ua_dictionary_sampled(
    spark: SparkSession,
    sf_dir: str,
    sample_size: int = DICTIONARY_SAMPLE_ROWS,
    folder: str | None = None,
) -> DataFrame:
    """Build and save the family dictionary from a random sample of bids (one million by default)."""
    archive = Archive(spark, sf_dir)
    dictionary = build_family_dictionary(
        sample_rows(archive.bid_log(), ["ua"], sample_size),
        FamilyRules(archive.ua_rules()),
    )
    dictionary_dir = resolve_output_folder(spark, folder, "ua_dictionary")
    return artifacts.save(
        dictionary.withColumnRenamed("bids", "sampled"), dictionary_dir
    )


def ua_multi_hot(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Encode each cookie's user-agent families as a 50-element multi-hot vector.

    Uses the dictionary saved in ``folder``, building it first if it is missing.
    """
    archive = Archive(spark, sf_dir)
    dictionary_dir = resolve_output_folder(spark, folder, "ua_dictionary")
    bid_log = archive.bid_log()
    rules = FamilyRules(archive.ua_rules())
    if not dictionary_dir.is_finished():
        artifacts.save(build_family_dictionary(bid_log, rules), dictionary_dir)
    return artifacts.encode_user_agents(bid_log, rules, dictionary_dir)


def ua_daily_encoding(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Encode each day's cookies with the first day's dictionary, so vector indices stay stable across days."""
    archive = Archive(spark, sf_dir)
    dictionary_dir = resolve_output_folder(spark, folder, "ua_dictionary")
    bid_log = archive.bid_log()
    rules = FamilyRules(archive.ua_rules())
    if not dictionary_dir.is_finished():
        first_day = bid_log.agg(F.min("log_day")).first()[0]
        artifacts.save(
            build_family_dictionary(bid_log.filter(col("log_day") == first_day), rules),
            dictionary_dir,
        )
    return artifacts.encode_daily_user_agents(bid_log, rules, dictionary_dir)
