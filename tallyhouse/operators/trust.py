"""Abuse detection: shared devices, invitation bursts and referral rule violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.identity import device_key, email_key
from tallyhouse.functions.measures import coalesce_zero, total
from tallyhouse.functions.rules import is_converted
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.deliveries import (
    conversions,
    get_first_conversions,
    get_latest_records,
)
from tallyhouse.operators.joins import lookup_join, combine_aggregates
from tallyhouse.operators.ordering import top_k
from tallyhouse.sources.tables import Scratch, store


def device_reuse(users: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` shared devices by account count. An empty string counts as a device ID here."""
    shared_devices = (
        users.filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count("*").alias("users_on_device"))
        .filter("users_on_device > 1")
    )
    return top_k(shared_devices, k, by=["users_on_device"], key=["device_id"])


def referral_velocity(
    referrals: DataFrame, min_per_day: int = program.BURST_INVITES, k: int = 50
) -> DataFrame:
    """Return the top ``k`` (referrer, date) pairs by invitation count, among those with at least ``min_per_day``."""
    bursts = (
        referrals.groupBy("referrer_user_id", F.to_date("sent_at").alias("d"))
        .agg(F.count("*").alias("invites_sent"))
        .filter(F.col("invites_sent") >= min_per_day)
    )
    return top_k(bursts, k, by=["invites_sent"], key=["referrer_user_id", "d"])


def suspicious_device_clusters(
    users: DataFrame, referrals: DataFrame, k: int = 25
) -> DataFrame:
    """Return the top ``k`` shared devices by the number of converted referral rows for their accounts."""
    conversion_counts = (
        referrals.filter(is_converted())
        .groupBy(F.col("referred_user_id").alias("user_id"))
        .count()
    )
    shared_devices = (
        users.filter(F.col("device_id").isNotNull())
        .join(conversion_counts, "user_id", "left")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("users_on_device"),
            total("count").alias("converted_users_on_device"),
        )
        .filter("users_on_device > 1")
    )
    return top_k(
        shared_devices,
        k,
        by=["converted_users_on_device", "users_on_device"],
        key=["device_id"],
    )


def referral_rule_violations(referrals: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per conversion and violated rule. Null or blank values never trigger a violation."""
    converted = conversions(
        referrals,
        "referrer_user_id",
        "referred_user_id",
        "referred_email",
        "sent_at",
        "converted_at",
    ).filter(F.col("referred_user_id").isNotNull())
    referrers = users.select(
        F.col("user_id").alias("referrer_user_id"),
        device_key().alias("referrer_device"),
        email_key("email").alias("referrer_email"),
    )
    accounts = users.select(
        F.col("user_id").alias("referred_user_id"), "device_id", "created_at"
    )
    referred_users = (
        get_first_conversions(converted, "referral_id")
        .withColumnRenamed("referral_id", "first_referral_id")
        .join(accounts, "referred_user_id", "left")
    )
    is_different_user = F.col("referrer_user_id") != F.col("referred_user_id")
    rules = {
        "same_user": ~is_different_user,
        "same_device": is_different_user
        & (F.col("referrer_device") == F.col("device_id")),
        "same_email": is_different_user
        & (F.col("referrer_email") == email_key("referred_email")),
        "existing_user": F.col("created_at") < F.col("sent_at"),
        "converted_again": F.col("referral_id") != F.col("first_referral_id"),
    }
    violations = F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )
    probe = referrals.filter(is_converted())
    with_referrer = lookup_join(converted, referrers, "referrer_user_id", probe=probe)
    return lookup_join(
        with_referrer, referred_users, "referred_user_id", probe=probe
    ).select(
        "referral_id",
        F.explode(violations).alias("violation"),
        "referrer_user_id",
        "referred_user_id",
    )


def rewards_to_withhold(
    ledger: DataFrame, violations: DataFrame, amount: float = program.REWARD_AMOUNT
) -> DataFrame:
    """Return unredeemed awards for referrals in ``referral_rule_violations``, with the violated rules and amount."""
    rules = F.array_join(F.sort_array(F.collect_set("violation")), ",").alias(
        "violations"
    )
    unredeemed = ledger.filter(F.isnull("redeemed_at")).drop("redeemed_at")
    withheld = lookup_join(
        unredeemed, violations.groupBy("referral_id").agg(rules), "referral_id", "inner"
    )
    return withheld.withColumn("amount", F.lit(float(amount)))


def compute_trust_safety_signals(
    users: DataFrame, referrals: DataFrame, burst_invites: int = program.BURST_INVITES
) -> DataFrame:
    """Compute per-user abuse signals: accounts on their device, peak daily invites and same-device conversions."""
    devices = users.select("user_id", device_key().alias("device"))
    shared_devices = (
        devices.groupBy("device")
        .agg(F.count("*").alias("users_on_device"))
        .filter("users_on_device > 1")
    )
    latest_referrals = get_latest_records(
        referrals,
        "referral_id",
        F.col("referrer_user_id").alias("user_id"),
        F.to_date("sent_at").alias("d"),
        is_converted().alias("converted"),
    )
    referrer_stats = (
        latest_referrals.groupBy("user_id", "d")
        .agg(
            F.count("d").alias("invites"), F.count_if("converted").alias("conversions")
        )
        .groupBy("user_id")
        .agg(
            F.max("invites").alias("max_daily_invites"),
            F.sum("conversions").alias("conversions"),
        )
    )
    conversions_by_device = (
        lookup_join(
            conversions(referrals, "referrer_user_id", "referred_user_id"),
            devices.withColumnRenamed("user_id", "referred_user_id"),
            "referred_user_id",
            "inner",
            probe=referrals.filter(is_converted()),
        )
        .groupBy(F.col("referrer_user_id").alias("user_id"), "device")
        .agg(F.count("*").alias("same_device_conversions"))
    )
    count_columns = ("max_daily_invites", "conversions", "same_device_conversions")
    return (
        lookup_join(devices, shared_devices, "device")
        .join(referrer_stats, "user_id", "left")
        .join(conversions_by_device, ["user_id", "device"], "left")
        .select(
            "user_id",
            F.coalesce(
                "users_on_device", F.col("device").isNotNull().cast("bigint")
            ).alias("users_on_device"),
            *[coalesce_zero(name).alias(name) for name in count_columns],
        )
        .withColumn(
            "is_flagged",
            (F.col("users_on_device") > 1)
            | (F.col("max_daily_invites") >= burst_invites)
            | (F.col("same_device_conversions") > 0),
        )
    )


def find_ring_members(users: DataFrame) -> DataFrame:
    """Find users transitively linked by a shared device or email. ``ring_id`` is the ring's minimum user ID.

    Each shared device or email is represented by its minimum user ID, and each user who shares both
    adds one edge between those representatives. This avoids a pairwise join on heavily shared devices.
    """
    identifiers = users.select(
        "user_id", device_key().alias("device"), email_key("email").alias("email")
    )

    def get_representatives(identifier: str, output_col: str) -> DataFrame:
        groups = identifiers.groupBy(identifier).agg(
            F.min("user_id").alias(output_col), F.count("*").alias("n")
        )
        return groups.filter("n > 1").drop("n")

    by_device = lookup_join(identifiers, get_representatives("device", "a"), "device")
    with Scratch(users.sparkSession) as scratch:
        linked = scratch.keep(
            lookup_join(
                by_device, get_representatives("email", "b"), "email", probe=identifiers
            )
            .selectExpr("user_id", "a", "b", "least(a, b) AS node")
            .filter("node IS NOT NULL")
        )
        components = connected_components(linked.select("a", "b"), scratch)
        return store(
            lookup_join(linked, components, "node").selectExpr(
                "user_id", "coalesce(component, node) AS ring_id"
            )
        )


def abuse_rings(users: DataFrame, referrals: DataFrame) -> DataFrame:
    """Return each member of a ring of linked accounts, with the ring's size and internal conversion count."""
    members = find_ring_members(users)
    converted = conversions(referrals, "referrer_user_id", "referred_user_id")
    probe = referrals.filter(is_converted())
    for user_col, ring_col in (
        ("referrer_user_id", "ring_id"),
        ("referred_user_id", "other_ring_id"),
    ):
        converted = lookup_join(
            converted, members.toDF(user_col, ring_col), user_col, "inner", probe=probe
        )
    intra_ring_conversions = converted.filter("ring_id = other_ring_id")
    ring_stats = combine_aggregates(
        members.groupBy("ring_id").agg(F.count("*").alias("ring_size")),
        intra_ring_conversions.groupBy("ring_id").agg(F.count("*").alias("inside")),
        by=["ring_id"],
    )
    return lookup_join(members, ring_stats, "ring_id").select(
        "user_id",
        "ring_id",
        "ring_size",
        coalesce_zero("inside").alias("inside_conversions"),
    )
