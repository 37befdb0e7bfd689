"""Referral network metrics: referrer degree, viral coefficients and referral trees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.measures import (
    MICROS_PER_DOLLAR,
    micros,
    coalesce_zero,
    total,
)
from tallyhouse.functions.rules import is_converted, is_event
from tallyhouse.functions.times import month_start
from tallyhouse.operators import graphs
from tallyhouse.operators.deliveries import (
    conversions,
    get_first_conversions,
    get_latest_records,
)
from tallyhouse.operators.joins import combine_aggregates, union_all
from tallyhouse.operators.ordering import top_k
from tallyhouse.sources.tables import Scratch, store


def compute_referrer_degree(referrals: DataFrame) -> DataFrame:
    """Count sent and converted referral rows per referrer. Users with no referrals are omitted."""
    return referrals.groupBy("referrer_user_id").agg(
        F.count("*").alias("referrals_sent"),
        F.count_if(is_converted()).alias("conversions"),
    )


def _with_conversion_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "conversion_rate", F.col("conversions") / F.col("referrals_sent")
    )


def degree_histogram(degree: DataFrame) -> DataFrame:
    """Count referrers by the number of referrals sent."""
    return (
        degree.groupBy("referrals_sent")
        .agg(F.count("*").alias("users"))
        .orderBy("referrals_sent")
    )


def top_referrers(degree: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` referrers by conversions, with their conversion rates."""
    return top_k(
        _with_conversion_rate(degree), k, by=["conversions"], key=["referrer_user_id"]
    )


def get_top_referrers(degree: DataFrame, k: int = 25) -> DataFrame:
    """Return the top ``k`` referrers by conversions, then by referrals sent."""
    return top_k(
        degree, k, by=["conversions", "referrals_sent"], key=["referrer_user_id"]
    )


def school_network(degree: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` schools by their referrers' conversions, excluding unknown referrers."""
    school_totals = (
        degree.join(
            users.selectExpr("user_id AS referrer_user_id", "school_id"),
            "referrer_user_id",
        )
        .groupBy("school_id")
        .agg(*[F.sum(name).alias(name) for name in ("referrals_sent", "conversions")])
    )
    return top_k(
        _with_conversion_rate(school_totals), k, by=["conversions"], key=["school_id"]
    )


def network_kpis(referrals: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row with the conversion rate and a viral coefficient proxy (conversions per active user).

    App opens with a null ``user_id`` collectively count as one active user.
    """
    counts = referrals.agg(
        F.count("*").alias("total_referrals"),
        F.count_if(is_converted()).alias("total_conversions"),
        F.count_if(is_converted() & F.col("referred_user_id").isNotNull()).alias(
            "conversions"
        ),
    )
    active_users = (
        events.filter(is_event(program.APP_OPEN)).select("user_id").distinct()
    )
    return combine_aggregates(
        counts, active_users.agg(F.count("*").alias("active_users"))
    ).select(
        "total_referrals",
        "total_conversions",
        F.try_divide("total_conversions", "total_referrals").alias("conversion_rate"),
        "conversions",
        "active_users",
        F.try_divide("conversions", "active_users").alias("k_factor_proxy"),
    )


def viral_coefficient_by_cohort(users: DataFrame, referrals: DataFrame) -> DataFrame:
    """Compute the k-factor, invites per user and conversion rate by signup month and channel."""
    latest_referrals = get_latest_records(
        referrals,
        "referral_id",
        F.col("referrer_user_id").alias("user_id"),
        is_converted().alias("converted"),
    )
    referrer_counts = latest_referrals.groupBy("user_id").agg(
        F.count("*").alias("invites"), F.count_if("converted").alias("conversions")
    )
    return (
        users.join(referrer_counts, "user_id", "left")
        .groupBy(month_start("created_at").alias("cohort_month"), "marketing_channel")
        .agg(
            F.count("*").alias("users"),
            F.count("invites").alias("inviters"),
            total("invites").alias("invites"),
            total("conversions").alias("conversions"),
        )
        .withColumns(
            {
                "invites_per_user": F.col("invites") / F.col("users"),
                "conversion_rate": F.try_divide("conversions", "invites"),
                "k_factor": F.col("conversions") / F.col("users"),
            }
        )
    )


def build_referral_edges(referrals: DataFrame) -> DataFrame:
    """Link each referred user (``node``) to their first converting referrer (``parent``), ignoring self-referrals."""
    converted = conversions(
        referrals, "referrer_user_id", "referred_user_id", "converted_at"
    )
    earliest = get_first_conversions(
        converted.filter("referrer_user_id != referred_user_id"), "referrer_user_id"
    )
    return earliest.toDF("node", "parent")


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Return every node in the edge list, including roots, with its ``parent`` and ``children`` count."""
    return (
        union_all([edges, edges.selectExpr("parent AS node", "node AS child")])
        .groupBy("node")
        .agg(F.max("parent").alias("parent"), F.count("child").alias("children"))
    )


def compute_referral_depth(referrals: DataFrame, path: str | None = None) -> DataFrame:
    """Compute and store each user's root referrer and depth. Both are null if the chain ends in a cycle."""
    is_root = F.col("parent").isNull()
    with Scratch(referrals.sparkSession) as scratch:
        edges = scratch.keep(build_referral_edges(referrals))
        nodes_with_roots = _build_nodes(edges).join(
            graphs.trace_roots(edges, scratch), "node", "left"
        )
        depths = nodes_with_roots.select(
            F.col("node").alias("user_id"),
            F.col("parent").alias("parent_user_id"),
            F.when(is_root, F.col("node"))
            .otherwise(F.col("root"))
            .alias("root_user_id"),
            F.when(is_root, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
        )
        return store(depths, path)


def compute_depth_distribution(depths: DataFrame) -> DataFrame:
    """Count users at each depth in the output of ``compute_referral_depth``."""
    return depths.groupBy("depth").agg(F.count("*").alias("users"))


def compute_school_network_effects(depths: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_referral_depth`` into referral growth metrics per school.

    Each referred user is counted once, under their root referrer's school; unknown schools are grouped
    under null. ``amplification`` is the ratio of all referred users to directly referred users.
    """
    tree_stats = (
        depths.filter("depth > 0")
        .groupBy(F.col("root_user_id").alias("user_id"))
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("depth") == 1).alias("direct"),
            F.max("depth").alias("depth"),
        )
    )
    return (
        tree_stats.join(users, "user_id", "left")
        .groupBy("school_id")
        .agg(
            F.count("*").alias("original_referrers"),
            F.sum("direct").alias("directly_referred"),
            F.sum("size").alias("referred_users"),
            F.max("depth").alias("generations"),
        )
        .withColumn(
            "amplification", F.col("referred_users") / F.col("directly_referred")
        )
    )


def referral_downline(referrals: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the count and total spend of each referrer's directly and indirectly referred users."""
    spend = (
        get_latest_records(purchases, "purchase_id", "user_id", "price_paid")
        .groupBy(F.col("user_id").alias("node"))
        .agg(F.sum(micros("price_paid")).alias("weight"))
    )
    nodes = (
        _build_nodes(build_referral_edges(referrals))
        .join(spend, "node", "left")
        .withColumn("weight", coalesce_zero("weight"))
    )
    with Scratch(referrals.sparkSession) as scratch:
        nodes = scratch.keep(nodes)
        return store(
            graphs.aggregate_descendants(
                nodes.select("node", "parent", "weight"), scratch
            )
            .join(nodes.filter("children > 0").select("node", "children"), "node")
            .select(
                F.col("node").alias("user_id"),
                F.col("children").alias("direct_referrals"),
                F.col("descendants").alias("downline_users"),
                F.col("generations").cast("int"),
                (F.col("descendant_weight") / MICROS_PER_DOLLAR).alias(
                    "downline_spend"
                ),
            )
        )
