"""Test reports against hand-calculated results for a small synthetic dataset."""

from datetime import date

import pytest

from tallyhouse.queries import catalog
from tests.support import at, rows_of, write_data_folder

JANUARY = date(2024, 1, 1)
BONUS = '{"reward_type":"referrer_bonus"}'


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "schools": [{"state": "CA"}],
    "products": [{}],
    "app_users": rows_to_dicts(
        "user_id school_id created_at marketing_channel device_id email user_type",
        (1, 1, "2024-01-01", "organic", "a", "one@example.test", "parent"),
        (2, 1, "2024-01-07 23:00", "referral", "a", "two@example.test"),
        (3, 9, "2024-01-08", "referral", "", " TWO@example.test"),
        (4, None, None, None, "", " "),
    ),
    "referrals": rows_to_dicts(
        "referral_id referrer_user_id referred_user_id status sent_at converted_at referred_email _ingested_at",
        (1, 1, None, "clicked", "2024-01-07", None, None, "2024-06-01"),
        (1, 1, 2, "converted", "2024-01-07", "2024-01-07 23:00"),
        (1, 1, 2, "converted", "2024-01-07", "2024-01-07 23:00"),
        (2, 1, 3, "converted", "2024-01-09", "2024-01-09", " ONE@example.test"),
        (3, 3, 3, "converted", "2024-01-09"),
        (4,),
    ),
    "purchases": rows_to_dicts(
        "purchase_id user_id product_id purchased_at price_paid points_earned",
        (1, 2, 1, "2024-01-08 11:00", 2.5, 5),
        (2, 2, 7, "2024-01-01"),
        (3, 8, None, None, 1.25, 1),
    ),
    "app_events": rows_to_dicts(
        "event_id user_id referral_id event_type event_at metadata_json",
        # From install to referral_applied, referral 1 crosses 48 hour boundaries and referral 2 crosses 49.
        (1, 2, 1, "install", "2024-01-07 23:30"),
        (2, 2, 1, "referral_applied", "2024-01-09 23:59"),
        (3, 2, 1, "onboarding_complete", "2024-01-10"),
        (4, 3, 2, "install", "2024-01-08 00:59"),
        (5, 3, 2, "referral_applied", "2024-01-10 01:00"),
        (6, 3, 2, "school_linked", "2024-01-10"),
        # Milestone events logged with the referrer's user_id are ignored.
        (7, 1, 2, "onboarding_complete", "2024-01-10"),
        (8, 1, 1, "reward_awarded", "2024-01-12", BONUS),
        (9, 1, 1, "reward_redeemed", "2024-01-20", BONUS),
        (10, 2, 1, "reward_awarded", "2024-01-12 00:30", '{"reward_type": "spaced"}'),
        (11, 3, 2, "reward_awarded", "2024-06-17"),
        (12, 1, None, "reward_awarded", None, BONUS),
        (13, 1, None, "app_open", "2024-01-01"),
        (14, 1, None, "app_open", "2024-01-29"),
        (15, 2, None, "app_open", "2024-01-08"),
        (16, None, None, "app_open", "2024-01-08"),
        (17, 1, None, "receipt_scan_started", "2024-01-02"),
        (17, 1, None, "receipt_scan_started", "2024-01-02"),
        (18, 1, None, "receipt_scan_completed", "2024-01-07 23:59:59"),
        (19, 1, None, "incentive_viewed", "2024-01-08"),
    ),
    "run_artifacts": rows_to_dicts(
        "run_id kind body",
        (
            "a",
            "results",
            '{"results":[{"status":"pass"},{"status":"pass"},{"status":"warn"},{"status":"error"}]}',
        ),
        # This JSON body is intentionally truncated.
        ("b", "results", '{"results":[{"status":"pass"}'),
    ),
}

# Keyed by query name, with a filter after the colon when only a subset of rows was calculated by hand.
EXPECTED_RESULTS = {
    "referral_funnel": [
        (None, 1, 0, 0),
        ("clicked", 1, 0, 0),
        ("converted", 4, 0.5, 0.5),
    ],
    "compliance_buckets": [("missing_events", 1), ("over_48h", 1), ("within_48h", 2)],
    "outstanding_rewards": [(None, 1), ("", 1), ("referrer_bonus", 1)],
    "overview_kpis": [(4, 1, 3, 6)],
    "network_kpis": [(6, 4, 4 / 6, 4, 3, 4 / 3)],
    "k_factor": [(4, 3, 4 / 3)],
    "degree_histogram": [(1, 2), (4, 1)],
    "school_network": [(1, 4, 3, 0.75), (9, 1, 1, 1)],
    "device_reuse": [("", 2), ("a", 2)],
    "suspicious_device_clusters": [("", 2, 2), ("a", 2, 2)],
    "quality_signals": [(4 / 6, 2 / 6, 2 / 6, 2, 1, 0.5, 3.75, 6)],
    "check_result_summary": [
        ("a", "error", 1, 4, 2, 1, 1),
        ("a", "pass", 2, 4, 2, 1, 1),
        ("a", "warn", 1, 4, 2, 1, 1),
    ],
    "check_failure_rows": [
        ("app_events", "not_null", "user_id", 16, 1),
        ("app_events", "unique", "event_id", 17, 2),
        ("app_users", "not_null", "school_id", 4, 1),
        ("purchases", "not_null", "product_id", 3, 1),
        ("referrals", "not_null", "referrer_user_id", 4, 1),
        ("referrals", "unique", "referral_id", 1, 3),
    ],
    "retention_cohorts": [
        (JANUARY, 0, 2, 1, 0.5),
        (JANUARY, 1, 2, 1, 0.5),
        (JANUARY, 4, 2, 1, 0.5),
    ],
    "time_to_value": [
        (JANUARY, "organic", 1, 0, None, None, None),
        (JANUARY, "referral", 2, 2, 30, 30, 44.4),
    ],
    "feature_retention": [
        ("incentive_viewed", 3, 0, None, 1 / 3, None),
        ("invite_sent", 3, 0, None, 1 / 3, None),
        ("receipt_scan_completed", 3, 1, 1, 0, None),
        ("school_linked", 3, 1, 0, 0.5, 0),
    ],
    "conversion_by_segment": [
        ("all", "all", 4, 3, 3, 0.75, 0.75),
        ("channel", None, 1, 0, 0, 0, 0),
        ("channel", "organic", 2, 2, 2, 1, 1),
        ("channel", "referral", 1, 1, 1, 1, 1),
        ("cohort", None, 1, 0, 0, 0, 0),
        ("cohort", "2024-01", 3, 3, 3, 1, 1),
        ("school", None, 1, 0, 0, 0, 0),
        ("school", "1", 2, 2, 2, 1, 1),
        ("school", "9", 1, 1, 1, 1, 1),
        ("user_type", None, 2, 1, 1, 0.5, 0.5),
        ("user_type", "parent", 2, 2, 2, 1, 1),
    ],
    "viral_coefficient_by_cohort": [
        (None, None, 1, 0, 0, 0, 0, None, 0),
        (JANUARY, "organic", 1, 1, 2, 2, 2, 1, 2),
        (JANUARY, "referral", 2, 1, 1, 1, 0.5, 1, 0.5),
    ],
    "unearned_rewards": [
        (11, 2, 3, at("2024-06-17"), "missing_onboarding"),
        (12, None, 1, None, "unknown_referral"),
    ],
    "pending_rewards": [
        (1, "referred", 2, at("2024-01-10"), at("2024-01-12 00:30"), 48.5)
    ],
    "referral_rule_violations": [
        (1, "same_device", 1, 2),
        (2, "existing_user", 1, 3),
        (2, "same_email", 1, 3),
        (3, "converted_again", 3, 3),
        (3, "existing_user", 3, 3),
        (3, "same_user", 3, 3),
    ],
    "rewards_to_withhold: referral_id = 2": [
        (
            "cdb889452e17f706b29aadd9b7bbd899",
            2,
            3,
            None,
            at("2024-06-17"),
            "existing_user,same_email",
            5,
        )
    ],
    "fct_trust_safety_signals": [
        (1, 2, 1, 2, 1, True),
        (2, 2, 0, 0, 0, True),
        (3, 0, 1, 1, 0, False),
        (4, 0, 0, 0, 0, False),
    ],
    "abuse_rings": [(1, 1, 3, 3), (2, 1, 3, 3), (3, 1, 3, 3)],
    "acquisition_cost": [
        (None, 1, 0, 0, None),
        ("organic", 1, 1, 0, 0),
        ("referral", 2, 1, 15, 15),
    ],
    "fct_reward_forecast_day: reward_type IS NULL AND day IN (0, 14)": [
        (None, 0, 1, 0, 5),
        (None, 14, 1, 1.658157, 3.341843),
    ],
    "foreign_key_check": [
        ("app_events", "referral_id", "referrals", 11, 0, 0, "pass"),
        ("app_events", "user_id", "app_users", 19, 0, 0, "pass"),
        ("app_users", "school_id", "schools", 3, 1, 1, "fail"),
        ("purchases", "product_id", "products", 2, 1, 1, "fail"),
        ("purchases", "user_id", "app_users", 3, 1, 1, "fail"),
        ("referrals", "referred_user_id", "app_users", 4, 0, 0, "pass"),
        ("referrals", "referrer_user_id", "app_users", 5, 0, 0, "pass"),
    ],
    "daily_volume_anomalies: table_name = 'referrals' AND dayofyear(d) IN (1, 6, 7, 8)": [
        ("referrals", JANUARY, 0, None, None, False),
        ("referrals", date(2024, 1, 6), 0, 0, None, False),
        ("referrals", date(2024, 1, 7), 3, 3, None, True),
        ("referrals", date(2024, 1, 8), 0, -3, -1, True),
    ],
    "late_arrival_profile: table_name = 'purchases'": [
        ("purchases", 175, 1, 0.5),
        ("purchases", 182, 1, 1),
    ],
    "fct_network_effects_school": [(1, 1, 2, 2, 1, 1)],
    "fundraising_rollup: geo_level IN ('all', 'state') AND NOT (by_month OR by_category)": [
        ("all", False, False, None, None, None, None, None, 3, 2, 3.75, 6),
        ("state", False, False, None, None, None, None, None, 1, 1, 1.25, 1),
        ("state", False, False, "CA", None, None, None, None, 2, 1, 2.5, 5),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("question", EXPECTED_RESULTS)
def test_report_matches_hand_calculated_results(spark, example_dir, question):
    query_name, _, condition = question.partition(":")
    actual = rows_of(
        catalog()[query_name](spark, example_dir).filter(condition or "true")
    )
    expected = [
        [pytest.approx(v) if isinstance(v, float) else v for v in row]
        for row in EXPECTED_RESULTS[question]
    ]
    assert list(map(list, actual)) == expected
