"""Small artifacts used by downstream jobs: the user-agent dictionary, challenger models, segment means and sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array
from pyspark.sql.types import StructType

from kinreach.events import Listener, log_event
from kinreach.operators.activity import COOKIE_KEYS
from kinreach.operators.bounded import collect_bounded
from kinreach.operators.user_agents import (
    MULTI_HOT_WIDTH,
    FamilyRules,
    encode_multi_hot,
    with_ua_family,
)
from kinreach.sources.bids import has_cookie
from kinreach.storage.folders import Folder
from kinreach.storage.scratch import materialize

_SCHEMA_FILE = "_schema.json"


def save(df: DataFrame, folder: Folder, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet, refusing to overwrite existing output, and return the reloaded DataFrame."""

    def write(path: str) -> None:
        df.write.partitionBy(*partition_by).parquet(path)
        Folder(folder.spark, path).write_json(_SCHEMA_FILE, df.schema.jsonValue())

    folder.write_once(write)
    return load(folder)


def load(folder: Folder) -> DataFrame:
    """Read the output of a completed ``save``, using the saved schema so a campaign id like "007" stays a string."""
    schema = StructType.fromJson(folder.require_finished().read_json(_SCHEMA_FILE))
    df = folder.spark.read.schema(schema).parquet(folder.path).select(schema.names)
    return df.fillna("", "cid") if "cid" in schema.names else df


def encode_user_agents(
    bid_log: DataFrame,
    rules: FamilyRules,
    dictionary_folder: Folder,
    listener: Listener = log_event,
) -> DataFrame:
    """Multi-hot encode each cookie's agent families with a saved dictionary. Report families beyond the vector width."""
    dictionary = load(dictionary_folder)
    rare_families = collect_bounded(
        dictionary.filter(col("numua") >= MULTI_HOT_WIDTH).select("uafamily")
    )
    listener(
        "families_beyond_vector",
        {"families": sorted(row.uafamily for row in rare_families)},
    )
    families = with_ua_family(
        bid_log.filter(has_cookie()).select("aguserid", "ua"), rules
    )
    return encode_multi_hot(families, dictionary).drop("unplaced")


def encode_daily_user_agents(
    bid_log: DataFrame,
    rules: FamilyRules,
    dictionary_folder: Folder,
    listener: Listener = log_event,
) -> DataFrame:
    """Multi-hot encode agent families per day and cookie, with a count of unencoded families. Report those per day."""
    dictionary = load(dictionary_folder)
    families = materialize(
        with_ua_family(
            bid_log.filter(has_cookie()).select(*COOKIE_KEYS, "ua"), rules
        ).distinct()
    )
    unencoded = families.join(
        dictionary.filter(col("numua") < MULTI_HOT_WIDTH), "uafamily", "left_anti"
    )
    for day, family_names in sorted(
        collect_bounded(
            unencoded.groupBy("log_day").agg(sort_array(collect_set("uafamily")))
        )
    ):
        listener("families_unplaced", {"log_day": day, "families": family_names})
    return encode_multi_hot(families, dictionary, COOKIE_KEYS)
