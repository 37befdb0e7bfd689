"""PII masking for analytics, and redaction for erasure requests and retention expiry."""

import re
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.identity import device_key, email_key, hmac_sha256
from tallyhouse.functions.parsing import named
from tallyhouse.functions.rules import REWARD_TYPE_PATTERN
from tallyhouse.functions.times import timestamp
from tallyhouse.operators.joins import lookup_join, lookup_join_all, union_all

# Columns that personally identify a row's owner.
PII_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "device_id",
    "email_token",
    "device_token",
)

# Matches the name of every user ID column. A ``ring_id`` is the user ID of the ring's first member.
USER_ID_COLUMN_PATTERN = re.compile(r"(\w+_)?user_id|ring_id")

# The first of these columns present in a table identifies the row's owner. Other IDs are only references.
OWNER_COLUMNS = ("user_id", "referrer_user_id")

# Matches email-like substrings in free text.
EMAIL_PATTERN = r'(?<![^\s",:<>])[^\s",:<>@]++@[^\s",:<>]++'

# Captures the user ID, the second field in both feeds, even from otherwise malformed lines.
LINE_OWNER_PATTERN = r'\A(?:"[^"]*"|[^,]*),[\s"]*(-?[0-9]+)[\s"]*(?:,|\z)'

# Row statuses assigned by ``redact``.
KEPT = "kept"
ANONYMIZED = "anonymized"
ERASED = "erased"


class DataSubjects(NamedTuple):
    """The data subjects whose records must be erased or anonymized.

    ``users`` has one row per subject with ``user_id`` and an ``erase`` flag: true to delete their rows,
    false to anonymize them. ``emails`` holds the subjects' distinct ``email_key`` values.
    """

    users: DataFrame
    emails: DataFrame


def mask_users(users: DataFrame, secret: str) -> DataFrame:
    """Drop user names and replace emails and device IDs with deterministic HMAC tokens."""
    spark = users.sparkSession
    return users.select(
        "user_id",
        hmac_sha256(spark, F.concat(F.lit("email:"), email_key("email")), secret).alias(
            "email_token"
        ),
        hmac_sha256(spark, F.concat(F.lit("device:"), device_key()), secret).alias(
            "device_token"
        ),
        "school_id",
        "created_at",
        "user_type",
        "is_verified",
        "marketing_channel",
    )


def _extract_line_owner_id() -> Column:
    return F.regexp_extract("line_text", LINE_OWNER_PATTERN, 1).try_cast("bigint")


def find_inactive_users(
    users: DataFrame,
    referrals: DataFrame,
    purchases: DataFrame,
    events: DataFrame,
    landed_lines: DataFrame | None = None,
    *,
    inactive_since: datetime,
) -> DataFrame:
    """Return the ``user_id`` of each user whose latest activity, including signup, precedes ``inactive_since``."""
    activity_sources = [
        users.select("user_id", "created_at"),
        referrals.select("referrer_user_id", "sent_at"),
        referrals.select("referred_user_id", "converted_at"),
        purchases.select("user_id", "purchased_at"),
        events.select("user_id", "event_at"),
    ]
    if landed_lines is not None:
        activity_sources.append(
            landed_lines.select(_extract_line_owner_id(), "landed_at")
        )
    return (
        union_all(df.toDF("user_id", "seen_at") for df in activity_sources)
        .groupBy("user_id")
        .agg(F.max("seen_at").alias("seen_at"))
        .filter(F.isnotnull("user_id") & (F.col("seen_at") < timestamp(inactive_since)))
        .select("user_id")
    )


def find_subjects(
    users: DataFrame,
    referrals: DataFrame,
    requests: DataFrame | None = None,
    inactive_users: DataFrame | None = None,
) -> DataSubjects:
    """Resolve erasure requests and inactive users to data subject IDs and emails.

    A request specifies a ``user_id`` or an ``email``; invitees who never signed up have only an email.
    Requesters are flagged for erasure, and users who are only inactive are flagged for anonymization.
    """
    requests = users.limit(0) if requests is None else requests
    inactive_users = users.limit(0) if inactive_users is None else inactive_users
    accounts = users.select("user_id", email_key("email").alias("email_key"))
    request_emails = requests.select(email_key("email").alias("email_key")).distinct()
    matched_accounts = lookup_join(accounts, request_emails, "email_key", "left_semi")
    subject_users = (
        union_all(
            df.select("user_id", F.lit(erase).alias("erase"))
            for df, erase in (
                (requests, True),
                (matched_accounts, True),
                (inactive_users, False),
            )
        )
        .filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.max("erase").alias("erase"))
    )
    invitees = referrals.select(
        "referred_user_id", email_key("referred_email")
    ).distinct()
    subject_emails = lookup_join(
        accounts.union(invitees), subject_users, "user_id", "left_semi"
    ).select("email_key")
    return DataSubjects(
        subject_users, subject_emails.union(request_emails).dropna().distinct()
    )


def redact(df: DataFrame, subjects: DataSubjects) -> DataFrame:
    """Null out the subjects' PII in any table and add a ``redaction`` status column.

    Rules are inferred from column names, so raw, mart and quarantine tables need no table-specific
    configuration. A row is marked 'erased', and must be dropped by the caller, if it belongs to an erased
    user or is a landed line of any subject. Other users' rows are retained, with erased user IDs and
    invited subjects' emails set to null. A subject's free-form metadata is reduced to the reward type.
    """
    columns = df.columns
    id_columns = _get_user_id_columns(df)
    if not id_columns:
        return df.withColumn("redaction", F.lit(KEPT))
    owner_column = next(
        (name for name in (*OWNER_COLUMNS, "line_text") if name in id_columns), None
    )

    flagged = df.withColumns(
        {f"_id_{name}": value for name, value in id_columns.items()}
    )
    # Most subjects are only inactive, so look them up only for IDs that have associated PII in the row.
    ids_with_pii = (
        {owner_column}
        if {*PII_COLUMNS, "metadata_json", "line_text"}.intersection(columns)
        else set()
    )
    ids_with_pii |= {"referred_user_id"} if "referred_email" in columns else set()
    users = {
        name: subjects.users if name in ids_with_pii else subjects.users.filter("erase")
        for name in id_columns
    }
    lookups = {
        f"_id_{name}": users[name].toDF(f"_id_{name}", f"_erase_{name}")
        for name in id_columns
    }
    if "referred_email" in columns:
        flagged = flagged.withColumn("_email", email_key("referred_email"))
        lookups["_email"] = subjects.emails.selectExpr(
            "email_key AS _email", "true AS _listed"
        )
    flagged = lookup_join_all(flagged, lookups, never_broadcast=["_email"])

    def must_erase(name: str | None) -> Column:
        """Return the erase flag: true to erase, false to anonymize, and null if no subject matched."""
        return (
            F.col(f"_erase_{name}")
            if name in id_columns
            else F.lit(None).cast("boolean")
        )

    is_subject = must_erase(owner_column).isNotNull()
    redactions = {
        name: F.when(~is_subject, F.col(name))
        for name in PII_COLUMNS
        if name in columns
    }
    redactions |= {
        name: F.when(must_erase(name), None).otherwise(F.col(name))
        for name in id_columns
        if name != owner_column
    }
    if "metadata_json" in columns:
        redacted_json = F.concat(
            F.lit("{"),
            F.regexp_extract("metadata_json", REWARD_TYPE_PATTERN, 0),
            F.lit("}"),
        )
        redactions["metadata_json"] = F.when(is_subject, redacted_json).otherwise(
            F.col("metadata_json")
        )
    if "referred_email" in columns:
        should_keep_email = must_erase("referred_user_id").isNull() & F.isnull(
            "_listed"
        )
        redactions["referred_email"] = F.when(
            should_keep_email, F.col("referred_email")
        )

    is_erased = is_subject if "line_text" in columns else must_erase(owner_column)
    change_flags = [
        ~value.eqNullSafe(F.col(name)) for name, value in redactions.items()
    ]
    is_changed = F.array_contains(F.array(F.lit(False), *change_flags), True)
    return flagged.select(
        *[
            redactions[name].alias(name) if name in redactions else named(name)
            for name in columns
        ],
        F.when(is_erased, ERASED)
        .when(is_changed, ANONYMIZED)
        .otherwise(KEPT)
        .alias("redaction"),
    )


def find_residual_pii(df: DataFrame, subjects: DataSubjects) -> DataFrame:
    """Return one row per occurrence of an erased user's ID, or of a subject's email in any text column.

    Values are scanned independently of the ``redact`` rules. Only the ``email`` column of
    non-subject accounts is exempt, since users may share an address.
    """
    id_columns = _get_user_id_columns(df)
    user_ids = df.select(
        F.explode(F.array(*id_columns.values()).cast("array<bigint>")).alias("user_id")
    )
    if "user_id" in id_columns and "email" in df.columns:
        df = lookup_join(
            df.withColumn("_owner", id_columns["user_id"]),
            subjects.users.toDF("_owner", "_erase"),
            "_owner",
        )
        df = df.withColumn("email", F.when(F.isnotnull("_erase"), F.col("email")))
    text = F.concat_ws(
        " ",
        *[named(name).cast("string") for name, dtype in df.dtypes if "string" in dtype],
    )
    emails = F.explode(
        F.regexp_extract_all(F.lower(text), F.lit(EMAIL_PATTERN), 0)
    ).alias("email_key")
    # Use a sort-merge join: few rows contain an email, and a broadcast would send the
    # full list through the driver for every table.
    subject_emails = subjects.emails.hint("merge")
    return union_all(
        [
            user_ids.join(subjects.users.filter("erase"), "user_id", "left_semi"),
            df.filter(text.contains("@"))
            .select(emails)
            .join(subject_emails, "email_key", "left_semi"),
        ]
    )


def _get_user_id_columns(df: DataFrame) -> dict[str, Column]:
    """Map each column that contains a user ID to an expression that extracts it."""
    id_columns = {
        name: F.col(name).try_cast("bigint")
        for name in df.columns
        if USER_ID_COLUMN_PATTERN.fullmatch(name)
    }
    return id_columns | (
        {"line_text": _extract_line_owner_id()} if "line_text" in df.columns else {}
    )
