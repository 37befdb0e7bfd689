"""Test report boundary conditions, parameters and row ordering on small hand-written datasets."""

from datetime import date, timedelta

import pytest

from tallyhouse.operators import (
    engagement,
    finance,
    journeys,
    marts,
    network,
    referrals,
    trust,
)
from tallyhouse.operators.finance import Scenario
from tests.support import at, rows_of, table


def events(spark, *type_time_pairs):
    rows = [
        {"user_id": 1, "event_type": event_type, "event_at": time}
        for event_type, time in type_time_pairs
    ]
    return table(spark, "app_events", *rows)


def test_date_range_includes_entire_end_date(spark):
    times = [
        "2024-02-29 23:59:59",
        "2024-03-01",
        "2024-03-02 23:59:59.999999",
        "2024-03-03",
        None,
    ]
    events_df = events(spark, *[("receipt_scan_started", time) for time in times])
    start, end = date(2024, 3, 1), date(2024, 3, 2)
    funnel = engagement.engagement_funnel(events_df, start, end)
    assert rows_of(funnel, "app_opens", "scan_started", "open_to_scan_rate") == [
        (0, 2, 2.0)
    ]
    assert rows_of(engagement.daily_activity(events_df, start, end)) == [
        (start, 0, 1, 0),
        (end, 0, 1, 0),
    ]


def test_unknown_buyer_has_null_school_and_is_excluded_from_user_types(spark):
    users = table(spark, "app_users", {"school_id": 5, "user_type": "parent"})
    rows = [
        {"user_id": user_id, "price_paid": 2.5, "purchased_at": "2024-03-01"}
        for user_id in (1, 9)
    ]
    purchases = table(spark, "purchases", *rows)
    day = date(2024, 3, 1)
    assert [
        row.school_id
        for row in engagement.top_schools_by_spend(purchases, users).collect()
    ] == [5, None]
    assert rows_of(engagement.engagement_by_user_type(purchases, users, day, day)) == [
        ("parent", 1, 2.5)
    ]


def test_spend_is_compared_in_cents(spark):
    users = table(spark, "app_users", {"school_id": 1}, {"school_id": 2})
    rows = [
        {"user_id": user_id, "price_paid": price}
        for user_id, price in ((1, 0.3), (2, 0.1), (2, 0.2))
    ]
    top_school = engagement.top_schools_by_spend(
        table(spark, "purchases", *rows), users, k=1
    )
    assert rows_of(top_school, "school_id", "total_spend") == [(1, 0.3)]


def test_ties_are_broken_by_ascending_key_with_nulls_last(spark):
    referrals_df = table(
        spark,
        "referrals",
        *[{"referrer_user_id": user_id} for user_id in (None, 3, 2, 3)],
    )
    degree = network.compute_referrer_degree(referrals_df)
    assert [row[0] for row in network.top_referrers(degree).collect()] == [2, 3, None]
    assert [row[0] for row in network.get_top_referrers(degree, k=2).collect()] == [
        3,
        2,
    ]


def test_statuses_are_sorted_by_count_descending(spark):
    df = table(
        spark,
        "referrals",
        *[{"status": status} for status in ("clicked", "sent", "sent")],
    )
    assert [
        tuple(row) for row in referrals.count_referrals_by_status(df).collect()
    ] == [("sent", 2), ("clicked", 1)]


def test_referral_burst_must_fall_within_one_calendar_day(spark):
    same_day = [{"referrer_user_id": 1, "sent_at": "2024-03-01 12:00"}] * 8
    around_midnight = [
        {"referrer_user_id": 2, "sent_at": time}
        for time in ("2024-03-01 23:59", "2024-03-02")
    ] * 4
    bursts = trust.referral_velocity(
        table(spark, "referrals", *same_day, *around_midnight)
    )
    assert rows_of(bursts) == [(1, date(2024, 3, 1), 8)]


def test_rewards_timeline_includes_redemption_only_days_and_sorts_null_dates_last(
    spark,
):
    events_df = table(
        spark,
        "app_events",
        {
            "referral_id": 1,
            "user_id": 1,
            "event_type": "reward_awarded",
            "event_at": "2024-03-01",
        },
        {
            "referral_id": 1,
            "user_id": 1,
            "event_type": "reward_redeemed",
            "event_at": "2024-03-04",
        },
        {"referral_id": 2, "user_id": 1, "event_type": "reward_awarded"},
    )
    assert [
        tuple(row)
        for row in referrals.build_rewards_timeline(
            marts.fct_rewards(events_df)
        ).collect()
    ] == [
        (date(2024, 3, 1), 1, 0, 1, 0),
        (date(2024, 3, 4), 0, 1, 1, 1),
        (None, 1, 0, 2, 1),
    ]


def test_funnel_step_counts_only_at_or_after_previous_step(spark):
    df = events(
        spark,
        ("b", "2024-03-01"),
        ("c", "2024-03-01"),
        ("a", "2024-03-02"),
        ("b", "2024-03-02"),
    )
    assert rows_of(
        journeys.compute_ordered_funnels(df, [journeys.Funnel("letters", "abcd")]).drop(
            "funnel"
        )
    ) == [
        (1, "a", 1, None),
        (2, "b", 1, 0.0),
        (3, "c", 0, 1.0),
        (4, "d", 0, None),
    ]


@pytest.mark.parametrize(
    ("delay", "completed"),
    [(timedelta(minutes=30), 144), (timedelta(seconds=1800.001), 0)],
)
def test_scan_events_are_matched_regardless_of_time_of_day(spark, delay, completed):
    start_times = [at("2024-03-10") + timedelta(minutes=10 * n) for n in range(144)]
    event_rows = [
        {"user_id": user_id, "event_type": f"receipt_scan_{step}", "event_at": time}
        for user_id, start in enumerate(start_times)
        for step, time in (("started", start), ("completed", start + delay))
    ]
    attempts = journeys.summarize_scan_attempts(table(spark, "app_events", *event_rows))
    assert rows_of(attempts, "d", "attempts", "completed") == [
        (date(2024, 3, 10), 144, completed)
    ]


@pytest.fixture
def baseline(spark):
    return finance.forecast_baseline(table(spark, "referrals", *[{}] * 1000))


def test_default_scenario_forecast(baseline):
    forecast = finance.forecast_scenarios(
        finance.with_scenarios(baseline, [Scenario()])
    )
    totals = rows_of(
        forecast,
        "expected_awards",
        "expected_redeems",
        "total_liability",
        "expected_cash_out",
    )
    assert totals == [(250, 187.5, 1250, 937.5)]

    curve = finance.redemption_curve(forecast)
    daily_rows = rows_of(curve, "day", "cumulative_redeemed", "remaining_liability")
    assert len(daily_rows) == 61
    assert daily_rows[0] == (0, 0, 1250)
    assert daily_rows[14] == pytest.approx((14, 592.61, 657.39), abs=0.005)
    assert daily_rows[60] == pytest.approx((60, 924.60, 325.40), abs=0.005)

    weekly_rows = rows_of(finance.weekly_forecast(curve))
    assert len(weekly_rows) == 9
    assert weekly_rows[0] == pytest.approx((0, 326.78, 1250), abs=0.005)


def test_scenario_supports_two_sided_rewards(baseline):
    scenarios = finance.with_scenarios(
        baseline, [Scenario(), Scenario(awards_per_conversion=2, reward_amount=10)]
    )
    assert rows_of(finance.forecast_scenarios(scenarios), "total_liability") == [
        (1250,),
        (5000,),
    ]
