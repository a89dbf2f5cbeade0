"""Graph queries over the ID map and site visits."""

from pyspark.sql import DataFrame, SparkSession

from kinreach.operators import features, identity, site_graph
from kinreach.operators.labels import converters
from kinreach.operators.neighbours import find_site_neighbours
from kinreach.operators.site_links import SiteLinks, count_site_visits
from kinreach.sources.archive import Archive
from kinreach.storage.scratch import materialize


def identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each agsid's identity cluster (its connected component in the ID graph) and the cluster size."""
    return identity.assign_user_clusters(
        identity.build_identity_edges(Archive(spark, sf_dir).pairs())
    )


def cluster_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily features per identity cluster, counting each bid on a shared cookie only once."""
    archive = Archive(spark, sf_dir)
    clusters = identity.assign_cookie_clusters(
        identity.build_identity_edges(archive.pairs())
    )
    return features.build_cluster_features(archive.bid_log(), clusters)


def converter_linked_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find non-converters linked to a converter through shared cookies. These are unreliable negative examples."""
    archive = Archive(spark, sf_dir)
    seeds = converters(archive.conversions(), archive.cids())
    return identity.find_nearest_converters(
        identity.build_identity_edges(archive.pairs()), seeds
    )


def site_affinity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sites where each active campaign's converters are overrepresented relative to other users."""
    archive = Archive(spark, sf_dir)
    links = SiteLinks(count_site_visits(archive.web_bids()), archive.pairs())
    return site_graph.site_affinity(links, archive.conversions(), archive.cids())


def site_graph_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each user's proximity to an active campaign's converters using PageRank on the user-site graph."""
    archive = Archive(spark, sf_dir)
    links = SiteLinks(count_site_visits(archive.web_bids()), archive.pairs())
    return site_graph.compute_pagerank_scores(
        links, archive.conversions(), archive.cids()
    )


def converter_site_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match users to an active campaign's converters with whom they share at least half of their combined sites."""
    archive = Archive(spark, sf_dir)
    seeds = materialize(converters(archive.conversions(), archive.cids()))
    return find_site_neighbours(
        count_site_visits(archive.web_bids()), archive.pairs(), seeds
    )
