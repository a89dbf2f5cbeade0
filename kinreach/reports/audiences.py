"""Reports on published audiences: overlap, conversion lift and top sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    try_divide,
    when,
)

from kinreach.operators.activity import COOKIE_KEYS
from kinreach.operators.audiences import TAG_FILE_KEY, get_current_member_pairs, members
from kinreach.operators.bounded import (
    collect_distinct_values,
    cross_join_campaigns,
    materialize_lookup,
)
from kinreach.operators.joins import bloom_prefilter
from kinreach.operators.labels import converters
from kinreach.operators.site_links import SiteLinks, count_site_visits
from kinreach.storage.scratch import materialize

NUM_TOP_SITES = 20


def overlap(tag_lines: DataFrame) -> DataFrame:
    """Compute the sizes, shared user count and Jaccard index for each pair of campaign audiences per run day.

    Users are pre-aggregated by campaign combination to avoid a self-join of the audiences.
    """
    campaigns = sort_array(collect_set("cid")).alias("cids")
    combination_counts = (
        members(tag_lines)
        .groupBy("run_day", "uid")
        .agg(campaigns)
        .groupBy("run_day", "cids")
        .count()
    )
    campaign_pairs = cross_join_campaigns(
        combination_counts.withColumn("cid_a", explode("cids")),
        collect_distinct_values(tag_lines, "cid"),
        "cid_b",
    )
    shared_count = when(array_contains("cids", col("cid_b")), col("count")).otherwise(0)
    # A campaign's largest overlap is with itself, so the maximum equals its audience size.
    size_columns = {
        f"size_{side}": F.max("shared").over(
            Window.partitionBy("run_day", f"cid_{side}")
        )
        for side in "ab"
    }
    jaccard = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    return (
        campaign_pairs.groupBy("run_day", "cid_a", "cid_b")
        .agg(F.sum(shared_count).alias("shared"))
        .withColumns(size_columns)
        .filter((col("cid_a") < col("cid_b")) & (col("size_b") > 0))
        .select(
            "run_day",
            "cid_a",
            "cid_b",
            "size_a",
            "size_b",
            "shared",
            jaccard.alias("jaccard"),
        )
    )


def compute_conversion_lift(
    tag_lines: DataFrame, pairs: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compare the post-run conversion rates of tagged users and all other known users, per tag file.

    Users who converted on or before the run day are excluded from both groups. Untagged counts are derived by
    subtraction to avoid replicating the population for each file.
    """
    population = materialize(
        pairs.filter(col("agsid") != "").select("agsid").distinct()
    )
    known_converters = materialize(
        converters(conversions).join(population, "agsid", "left_semi")
    )
    already_converted = col("first_day") <= col("run_day")
    converted_after_run = col("first_day") > col("run_day")

    new_converter_counts = known_converters.groupBy("cid", "first_day").count()
    population_counts = (
        tag_lines.select(*TAG_FILE_KEY)
        .distinct()
        .join(new_converter_counts, "cid", "left")
        .groupBy(*TAG_FILE_KEY)
        .agg(
            (
                population.count()
                - F.sum(when(already_converted, col("count")).otherwise(0))
            ).alias("eligible"),
            F.sum(when(converted_after_run, col("count")).otherwise(0)).alias(
                "converted"
            ),
        )
    )
    tagged_counts = (
        members(tag_lines)
        .distinct()
        .withColumnRenamed("uid", "agsid")
        .join(population, "agsid")
        .join(known_converters, ["cid", "agsid"], "left")
        .groupBy(*TAG_FILE_KEY)
        .agg(
            (count("*") - count_if(already_converted)).alias("tagged"),
            count_if(converted_after_run).alias("tagged_converted"),
        )
    )
    counts = population_counts.join(tagged_counts, list(TAG_FILE_KEY), "left").fillna(0)
    counts = counts.select(
        *TAG_FILE_KEY,
        "tagged",
        (col("eligible") - col("tagged")).alias("untagged"),
        "tagged_converted",
        (col("converted") - col("tagged_converted")).alias("untagged_converted"),
    )
    conversion_rates = [
        try_divide(f"{group}_converted", group) for group in ("tagged", "untagged")
    ]
    return counts.withColumn("lift", try_divide(*conversion_rates))


def get_top_sites(
    tag_lines: DataFrame,
    pairs: DataFrame,
    bids: DataFrame,
    num_sites: int = NUM_TOP_SITES,
) -> DataFrame:
    """Return the sites with the most visitors from each campaign's latest audience, with those visitors' bid counts.

    Bids are totalled only for the top sites, and per cookie to avoid double counting when members share one.
    Spark applies the top-N limit within each partition before the final ranking.
    """
    audience = materialize(get_current_member_pairs(tag_lines, pairs))
    visits = materialize(
        count_site_visits(bloom_prefilter(bids, audience, COOKIE_KEYS))
    )
    site_links = SiteLinks(visits, audience.drop("cid"))
    visitor_counts = site_links.to_sites(
        audience.select("cid", "agsid", lit(1).alias("users")).distinct(), by=["cid"]
    )
    site_rank = row_number().over(
        Window.partitionBy("cid").orderBy(desc("users"), "site")
    )
    top_sites = materialize_lookup(
        visitor_counts.withColumn("place", site_rank).filter(col("place") <= num_sites)
    )
    join_keys = ["cid", *COOKIE_KEYS]
    member_visits = visits.join(top_sites, "site").join(
        audience.select(join_keys).distinct(), join_keys
    )
    return member_visits.groupBy("cid", "place", "site", "users").agg(
        F.sum("bids").alias("bids")
    )
