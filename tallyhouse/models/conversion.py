"""Conversion prediction for referral invitations."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.identity import email_key
from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.functions.rules import is_converted
from tallyhouse.functions.times import days_between, epoch_hour, timestamp
from tallyhouse.models.classifier import fit_classifier, with_probability
from tallyhouse.operators.deliveries import get_latest_records
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.tables import Scratch, store

FEATURES = (
    "email_domain",
    "user_type",
    "marketing_channel",
    "verified",
    "account_age",
    "recent_invites",
)

MINUTES_PER_DAY = 1440


def build_invitation_features(
    referrals: DataFrame, users: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build the ``converted`` label and the features known at send time for each referral with a ``sent_at``.

    Features are the invitee's email domain, the referrer's account attributes and their bucketed invitation
    count over the previous 24 hours, since bursts rarely convert. To avoid target leakage, none uses an outcome.
    """
    invitations = scratch.keep(
        get_latest_records(
            referrals,
            "referral_id",
            F.col("referrer_user_id").alias("user_id"),
            "sent_at",
            F.substring_index(email_key("referred_email"), "@", -1).alias(
                "email_domain"
            ),
            is_converted().eqNullSafe(True).alias("converted"),
        )
        .filter(F.isnotnull("sent_at"))
        .withColumn("minute", epoch_hour("sent_at") * 60 + F.minute("sent_at"))
    )
    # Pre-aggregate by minute so the window size stays bounded regardless of a referrer's invitation volume.
    lookback_window = (
        Window.partitionBy("user_id")
        .orderBy("minute")
        .rangeBetween(-MINUTES_PER_DAY, -1)
    )
    log2_bucket = F.floor(
        F.log2(1 + coalesce_zero(F.sum("count").over(lookback_window)))
    )
    velocity = (
        invitations.groupBy("user_id", "minute")
        .count()
        .select("user_id", "minute", log2_bucket.cast("string").alias("recent_invites"))
    )
    accounts = users.select(
        "user_id", "user_type", "marketing_channel", "is_verified", "created_at"
    )
    return lookup_join(
        lookup_join(invitations, velocity, ["user_id", "minute"]),
        accounts,
        "user_id",
        probe=invitations,
    ).select(
        "referral_id",
        "sent_at",
        "converted",
        "email_domain",
        "user_type",
        "marketing_channel",
        F.col("is_verified").cast("string").alias("verified"),
        F.log1p(F.greatest(days_between("created_at", "sent_at"), F.lit(0))).alias(
            "account_age"
        ),
        "recent_invites",
    )


def score_invitations(
    referrals: DataFrame, users: DataFrame, cutoff: datetime, folder: str
) -> DataFrame:
    """Train on referrals sent before ``cutoff`` and score those sent at or after it.

    The model is saved alongside earlier versions in ``<folder>/models``, and ``<folder>/predictions`` is overwritten.
    """
    is_train = F.col("sent_at") < timestamp(cutoff)
    with Scratch(referrals.sparkSession) as scratch:
        features = scratch.keep(build_invitation_features(referrals, users, scratch))
        model_path = fit_classifier(
            features.filter(is_train), FEATURES, "converted", f"{folder}/models"
        )
        predictions = with_probability(features.filter(~is_train), model_path)
        return store(
            predictions.select("referral_id", "probability", "converted"),
            f"{folder}/predictions",
        )
