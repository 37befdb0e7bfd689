"""Derive prices, missing accounts and an event log from other source data."""

import json
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.rules import is_converted
from tallyhouse.operators.deliveries import (
    conversions,
    get_first_conversions,
    get_latest_records,
)
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.ordering import hash_block, with_row_index
from tallyhouse.sources.schemas import SOURCES

MINIMUM_PRICE = Decimal("0.50")

# A derived event's id is source_id * EVENT_ID_SLOTS + slot, where the slot identifies the kind of event.
EVENT_ID_SLOTS = 8
# Source ids of this magnitude would overflow a bigint. Their events use a row index and the last slot.
SOURCE_ID_LIMIT = 2**63 // EVENT_ID_SLOTS


def price_purchases(
    lines: DataFrame, products: DataFrame, discounts: Mapping[str, Decimal]
) -> DataFrame:
    """Price purchase lines from the catalog with per-category discounts, and add points, weekday and hour.

    Uses decimal arithmetic with half-even rounding. Lines that cannot be priced get null price and points.
    """
    discount = F.coalesce(
        *[
            F.when(F.col("category") == category, F.lit(rate))
            for category, rate in discounts.items()
        ],
        F.lit(0)
    )
    catalog = products.select(
        "product_id",
        (
            F.bround("price", 2).cast("decimal(14,2)")
            * (1 - discount).cast("decimal(5,4)")
        ).alias("unit_price"),
        "points_per_dollar",
    )
    amount = F.col("unit_price") * F.col("quantity")
    price_paid = F.bround(
        F.when(amount < MINIMUM_PRICE, MINIMUM_PRICE).otherwise(amount), 2
    ).cast("decimal(24,2)")
    return lookup_join(
        lines.select("purchase_id", "product_id", "quantity", "purchased_at"),
        catalog,
        "product_id",
    ).select(
        "purchase_id",
        "product_id",
        "quantity",
        price_paid.cast("double").alias("price_paid"),
        F.bround(price_paid * F.col("points_per_dollar"))
        .cast("bigint")
        .alias("points_earned"),
        F.date_format(F.to_date("purchased_at"), "EEEE").alias("day_of_week"),
        F.hour("purchased_at").alias("hour_of_day"),
    )


def register_referred_users(users: DataFrame, referrals: DataFrame) -> DataFrame:
    """Return all users, plus a new account flagged ``is_added`` for each converted user missing from ``users``.

    A new account takes its email and signup time from the user's first conversion, and inherits the
    referrer's school.
    """
    converted_df = conversions(
        referrals,
        "referrer_user_id",
        "referred_user_id",
        "referred_email",
        "converted_at",
    )
    missing_users = (
        get_first_conversions(
            converted_df, "referrer_user_id", "referred_email", "converted_at"
        )
        .withColumnRenamed("referred_user_id", "user_id")
        .filter(F.col("user_id").isNotNull())
        .join(users, "user_id", "left_anti")
    )
    school_lookup = users.selectExpr("user_id AS referrer_user_id", "school_id")
    new_users = lookup_join(
        missing_users,
        school_lookup,
        "referrer_user_id",
        probe=referrals.filter(is_converted()),
    ).select(
        "user_id",
        F.lower("referred_email").alias("email"),
        "school_id",
        F.col("converted_at").alias("created_at"),
        F.lit("referral").alias("marketing_channel"),
        F.lit(True).alias("is_added"),
    )
    return union_all(
        [
            users.select(*SOURCES["app_users"].names, F.lit(False).alias("is_added")),
            new_users,
        ]
    )


def _build_event(
    slot: int, event_type: str, user_column: str, time_column: str, **metadata: str
) -> Column:
    return F.struct(
        F.lit(slot).alias("slot"),
        F.col(user_column).alias("user_id"),
        F.lit(event_type).alias("event_type"),
        F.col(time_column).alias("event_at"),
        F.lit(json.dumps(metadata, separators=(",", ":"))).alias("metadata_json"),
    )


def _build_implied_events(
    users: DataFrame, referrals: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Build the events implied by each source row, with that row's id as ``source_id``."""
    award_event = program.REWARD_AWARDED
    invitation = _build_event(1, program.INVITE_SENT, "referrer_user_id", "sent_at")
    awards = [
        _build_event(
            2,
            award_event,
            "referrer_user_id",
            "converted_at",
            reward_type=program.REFERRER_BONUS,
        ),
        _build_event(
            3,
            award_event,
            "referred_user_id",
            "converted_at",
            reward_type=program.REFERRED_BONUS,
        ),
    ]
    is_rewarded = (
        is_converted()
        & F.col("referred_user_id").isNotNull()
        & F.col("converted_at").isNotNull()
    )
    referral_events = get_latest_records(
        referrals,
        "referral_id",
        "referrer_user_id",
        "referred_user_id",
        "sent_at",
        "converted_at",
        is_rewarded.alias("is_rewarded"),
    ).select(
        F.col("referral_id").alias("source_id"),
        "referral_id",
        F.inline(
            F.when(F.col("is_rewarded"), F.array(invitation, *awards)).otherwise(
                F.array(invitation)
            )
        ),
    )
    install = _build_event(0, program.INSTALL, "user_id", "created_at")
    scan = _build_event(4, program.SCAN_COMPLETED, "user_id", "purchased_at")
    latest_purchases = get_latest_records(
        purchases, "purchase_id", "user_id", "purchased_at"
    )
    return union_all(
        [
            referral_events,
            users.select(
                F.col("user_id").alias("source_id"), F.inline(F.array(install))
            ),
            latest_purchases.select(
                F.col("purchase_id").alias("source_id"), F.inline(F.array(scan))
            ),
        ]
    )


def derive_events(
    users: DataFrame, referrals: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Derive an event log of installs, invitations, awards and scans from the other sources.

    Event ids are computed from source ids, so they need no shuffle, avoid hash collisions,
    and remain stable as the sources grow.
    """
    sources = {"user_id": users, "referral_id": referrals, "purchase_id": purchases}
    id_in_range = {
        key: F.col(key).between(-SOURCE_ID_LIMIT, SOURCE_ID_LIMIT - 1)
        for key in sources
    }
    in_range_events = _build_implied_events(
        *[df.filter(id_in_range[key]) for key, df in sources.items()]
    )
    event_dfs = [
        in_range_events.withColumn(
            "event_id", F.col("source_id") * EVENT_ID_SLOTS + F.col("slot")
        )
    ]

    # Parquet statistics can rule out oversized ids without reading any rows.
    oversized = {key: df.filter(~id_in_range[key]) for key, df in sources.items()}
    if not union_all(df.select(key) for key, df in oversized.items()).isEmpty():
        indexed_events = with_row_index(
            _build_implied_events(*oversized.values()),
            "n",
            block=hash_block("source_id"),
            order=["source_id", "slot"],
        )
        event_dfs.append(
            indexed_events.withColumn(
                "event_id", F.col("n") * EVENT_ID_SLOTS + (EVENT_ID_SLOTS - 1)
            )
        )
    return union_all(event_dfs).select(*SOURCES["app_events"].names)
