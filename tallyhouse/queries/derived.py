"""Queries that derive source datasets from other source tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import derivations
from tallyhouse.operators.sampling import weighted_sample
from tallyhouse.sources.tables import read_tables


def price_purchases(
    spark: SparkSession,
    data_dir: str,
    category: str = "Snacks",
    discount: Decimal = Decimal("0.15"),
) -> DataFrame:
    """Compute the price and points of each receipt line from the catalog, with one category discounted.

    Recorded amounts are ignored, so the result can be compared with them to estimate a promotion's cost.
    """
    return derivations.price_purchases(
        *read_tables(spark, data_dir, "purchases", "products"), {category: discount}
    )


def derive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive install, invitation, award and scan events from users, referrals and purchases.

    The result is a fallback for missing app tracking data.
    """
    return derivations.derive_events(
        *read_tables(spark, data_dir, "app_users", "referrals", "purchases")
    )


def register_referred_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users plus the converted invitees missing from the user export.

    Without a user record, their purchases cannot be attributed to a school.
    """
    return derivations.register_referred_users(
        *read_tables(spark, data_dir, "app_users", "referrals")
    )


def weighted_user_sample(
    spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42
) -> DataFrame:
    """Sample users with replacement, weighted by their purchase row count.

    The sample is deterministic for a given seed.
    """
    users, purchases = read_tables(spark, data_dir, "app_users", "purchases")
    weights = (
        purchases.groupBy("user_id")
        .agg(F.count("*").alias("weight"))
        .join(users, "user_id", "left_semi")
    )
    return weighted_sample(weights, "user_id", "weight", n, seed)
