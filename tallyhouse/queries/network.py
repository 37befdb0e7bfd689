"""Growth analytics queries on the referral graph."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import network
from tallyhouse.sources.tables import (
    Scratch,
    new_folder_path,
    read_table,
    read_tables,
    store,
)


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the invitation conversion rate and conversions per active user."""
    return network.network_kpis(
        *read_tables(spark, data_dir, "referrals", "app_events")
    )


def k_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions per active user as a proxy for the K-factor."""
    return network_kpis(spark, data_dir).select(
        "conversions", "active_users", "k_factor_proxy"
    )


def referrer_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each referrer's invitations and conversions."""
    return network.compute_referrer_degree(read_table(spark, data_dir, "referrals"))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrers by number of invitations sent, to show how concentrated referral activity is."""
    return network.degree_histogram(referrer_degree(spark, data_dir))


def top_referrers(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` referrers by conversions, with their conversion rates."""
    return network.top_referrers(referrer_degree(spark, data_dir), k)


def super_spreaders(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Return the top ``k`` referrers by conversions, breaking ties by invitation count."""
    return network.get_top_referrers(referrer_degree(spark, data_dir), k)


def school_network(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` schools by conversions from their users' invitations."""
    return network.school_network(
        referrer_degree(spark, data_dir), read_table(spark, data_dir, "app_users"), k
    )


def viral_coefficient_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the viral coefficient into invitation and conversion rates, by signup month and channel.

    This shows whether a cohort's growth is limited by low invitation volume or by low conversion.
    """
    return network.viral_coefficient_by_cohort(
        *read_tables(spark, data_dir, "app_users", "referrals")
    )


def referral_depth(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the root referrer and depth of each user in a referral chain.

    The user count per depth is written alongside the result.
    """
    out = out or new_folder_path(spark, "depth")
    depths = network.compute_referral_depth(
        read_table(spark, data_dir, "referrals"), f"{out}/users"
    )
    store(network.compute_depth_distribution(depths), f"{out}/distribution")
    return depths


def fct_network_effects_school(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write network effect metrics for each school, based on the referral chains that originate there."""
    referrals, users = read_tables(spark, data_dir, "referrals", "app_users")
    with Scratch(spark) as scratch:
        depths = network.compute_referral_depth(referrals, f"{scratch.path}/depths")
        return store(network.compute_school_network_effects(depths, users), out)


def referral_downline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and spend of each referrer's descendants in the referral graph.

    Direct conversions alone understate the impact of referrers whose invitees go on to invite others.
    """
    return network.referral_downline(
        *read_tables(spark, data_dir, "referrals", "purchases")
    )
