import pytest

from tallyhouse.functions.rules import eligibility_status
from tallyhouse.operators import marts
from tallyhouse.operators.checks import check_unique
from tallyhouse.operators.staging import stage
from tests.support import at, rows_of, table

REFERRER, INVITEE = 1, 2
MILESTONES = {
    "install": "2024-03-01 00:30",
    "referral_applied": "2024-03-01 02:30",
    "onboarding_complete": "2024-03-01 03:00",
    "school_linked": "2024-03-02",
}

# Each case is (overrides to a valid referral, expected within_48h_window, expected eligibility status).
REFERRAL_CASES = {
    "flawless": ({}, True, "eligible"),
    "48 hour boundaries": ({"referral_applied": "2024-03-03 00:59"}, True, "eligible"),
    "49 boundaries in 48 whole hours": (
        {"referral_applied": "2024-03-03 01:10"},
        False,
        "over_48h",
    ),
    "applied before the install": (
        {"referral_applied": "2024-02-01"},
        True,
        "eligible",
    ),
    "applied in a skipped clock hour": (
        {"install": "2024-03-08 02:10", "referral_applied": "2024-03-10 02:50"},
        True,
        "eligible",
    ),
    "never applied": ({"referral_applied": None}, None, "missing_events"),
    "never applied or onboarded": (
        {"referral_applied": None, "onboarding_complete": None},
        None,
        "missing_onboarding",
    ),
    "late and not onboarded": (
        {"referral_applied": "2024-03-04", "onboarding_complete": None},
        False,
        "over_48h",
    ),
    "no school": ({"school_linked": None}, True, "missing_qualifying_action"),
    "no school but an old purchase": (
        {"school_linked": None, "purchased_at": "2020-01-01"},
        True,
        "eligible",
    ),
    "events by the referrer": ({"actor": REFERRER}, None, "missing_onboarding"),
    "only clicked": ({"status": "clicked"}, True, "not_converted"),
    "capitalized status": ({"status": "Converted"}, True, "not_converted"),
    "no status": ({"status": None}, True, "eligible"),
}


@pytest.mark.parametrize(
    ("change", "in_time", "verdict"), REFERRAL_CASES.values(), ids=REFERRAL_CASES
)
def test_referral_eligibility_rules(spark, change, in_time, verdict):
    case = {
        **MILESTONES,
        "status": "converted",
        "actor": INVITEE,
        "purchased_at": None,
        **change,
    }
    referral = {
        "referrer_user_id": REFERRER,
        "referred_user_id": INVITEE,
        "status": case["status"],
    }
    events = [
        {
            "user_id": case["actor"],
            "referral_id": 1,
            "event_type": name,
            "event_at": case[name],
        }
        for name in MILESTONES
    ]
    fact = marts.fct_referral(
        table(spark, "referrals", referral),
        table(spark, "app_events", *events),
        table(
            spark,
            "purchases",
            {"user_id": INVITEE, "purchased_at": case["purchased_at"]},
        ),
    )
    actual = fact.select("within_48h_window", "eligible_referral", eligibility_status())
    assert rows_of(actual) == [(in_time, verdict == "eligible", verdict)]


def test_compliance_window_is_configurable(spark):
    events = [
        {"user_id": 2, "referral_id": 1, "event_type": name, "event_at": time}
        for name, time in MILESTONES.items()
    ]
    referrals = table(spark, "referrals", {"referred_user_id": 2})
    actual = marts.with_window_compliance(
        referrals, table(spark, "app_events", *events), hours=1
    )
    assert rows_of(actual, "within_48h_window") == [(False,)]


def make_reward_event(
    kind: str,
    day: int,
    metadata: str | None = '{"reward_type":"referrer_bonus"}',
    **overrides,
) -> dict:
    event = {
        "event_type": f"reward_{kind}",
        "event_at": f"2024-03-{day:02}",
        "metadata_json": metadata,
    }
    return {"referral_id": 7, "user_id": 42, **event, **overrides}


def ledger(spark, *events):
    return marts.fct_rewards(table(spark, "app_events", *events))


def test_award_matches_earliest_redemption_even_before_award_time(spark):
    rewards = ledger(
        spark,
        make_reward_event("awarded", 5),
        make_reward_event("awarded", 5),
        make_reward_event("redeemed", 9),
        make_reward_event("redeemed", 2),
    )
    assert rows_of(rewards) == [
        (
            "da660a81a9c2ca39c75df2aac86fdbee",
            7,
            42,
            "referrer_bonus",
            at("2024-03-05"),
            at("2024-03-02"),
        )
    ]


def test_awards_with_different_timestamps_share_reward_id(spark):
    rewards = ledger(
        spark, make_reward_event("awarded", 5), make_reward_event("awarded", 6)
    )
    assert rows_of(check_unique(rewards, "reward_id"), "n_records") == [(2,)]


def test_redemption_without_award_produces_no_row(spark):
    assert ledger(spark, make_reward_event("redeemed", 5)).isEmpty()


def test_null_and_unparseable_reward_types_share_redemption_but_remain_distinct(spark):
    rewards = ledger(
        spark,
        make_reward_event("awarded", 5, None),
        make_reward_event("awarded", 5, '{"reward_type": "x"}'),
        make_reward_event("redeemed", 6, "{}"),
    )
    assert rows_of(rewards, "reward_type", "redeemed_at") == [
        (None, at("2024-03-06")),
        ("", at("2024-03-06")),
    ]


def test_award_without_referral_has_null_id_and_is_never_redeemed(spark):
    rewards = ledger(
        spark,
        make_reward_event("awarded", 5, referral_id=None),
        make_reward_event("redeemed", 6, referral_id=None),
    )
    assert rows_of(rewards, "reward_id", "redeemed_at") == [(None, None)]


def test_staging_lowercases_emails_and_preserves_whitespace(spark):
    staged = stage(
        table(
            spark, "app_users", {"email": " ÉVA@Example.Test ", "first_name": " Éva"}
        ),
        "app_users",
    )
    assert rows_of(staged, "email", "first_name") == [(" éva@example.test ", " Éva")]
    assert "_ingested_at" not in staged.columns


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_staging_casts_valid_integers_and_rejects_invalid_values(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    products = table(spark, "products", {}).drop("points_per_dollar")
    staged = stage(products.selectExpr("*", "3L AS points_per_dollar"), "products")
    assert rows_of(staged, "points_per_dollar") == [(3,)]
    for value in ("2.7D", "'three'", "5000000000L"):
        with pytest.raises(Exception, match="points_per_dollar is not a valid int"):
            stage(
                products.selectExpr("*", f"{value} AS points_per_dollar"), "products"
            ).collect()
