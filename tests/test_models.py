"""Evaluate the models against held-out outcomes and check for data leakage."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import churn, conversion, redemption, trend
from tallyhouse.queries import predictions, sql
from tallyhouse.sources.tables import literal_table, read_tables
from tests.support import assert_same_table, rows_of, run_sql


def area_under_curve(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_probabilities(left_df, right_df, key: str) -> None:
    assert rows_of(left_df, key, "probability") == rows_of(right_df, key, "probability")


def test_conversion_model_auc_and_calibration_on_holdout(spark, large_dir, tmp_path):
    scored = predictions.conversion_model(spark, large_dir, str(tmp_path))
    assert_same_table(
        scored.drop("probability"),
        run_sql(large_dir, sql.statement("invitation_outcomes")),
    )
    scores = scored.toPandas()
    assert area_under_curve(scores.probability, scores.converted) >= 0.57
    assert scores.probability.mean() == pytest.approx(scores.converted.mean(), abs=0.05)
    assert len(list(tmp_path.glob("models/*/stages"))) == 1


def test_conversion_scores_have_no_target_leakage(spark, awkward_dir, tmp_path):
    cutoff = datetime(2024, 5, 1)
    referrals, users = read_tables(spark, awkward_dir, "referrals", "app_users")
    outcome_cols = ("status", "referred_user_id", "converted_at")
    masked = referrals.withColumns(
        {
            name: F.expr(f"if(sent_at < '2024-05-01', {name}, NULL)")
            for name in outcome_cols
        }
    )
    scored = conversion.score_invitations(referrals, users, cutoff, f"{tmp_path}/a")
    assert_same_table(
        scored.drop("probability"),
        run_sql(awkward_dir, sql.statement("invitation_outcomes")),
    )
    assert scored.toPandas().probability.between(0, 1).all()
    rescored = conversion.score_invitations(
        masked.union(masked), users, cutoff, f"{tmp_path}/b"
    )
    assert_same_probabilities(scored, rescored, "referral_id")


def test_churn_model_auc_and_calibration_on_holdout(spark, data_dir):
    scored = predictions.churn_model(spark, data_dir)
    assert_same_table(
        scored.drop("probability"), run_sql(data_dir, sql.statement("churn_outcomes"))
    )
    scores = scored.toPandas()
    assert area_under_curve(scores.probability, scores.churned) >= 0.68
    assert scores.probability.mean() == pytest.approx(scores.churned.mean(), abs=0.1)


def test_churn_scores_ignore_data_on_or_after_cutoff(spark, awkward_dir, tmp_path):
    cutoff = date(2024, 6, 1)
    events, users, purchases = read_tables(
        spark, awkward_dir, "app_events", "app_users", "purchases"
    )
    scored = churn.score_churn(events, users, purchases, cutoff, f"{tmp_path}/a")
    assert_same_table(
        scored.drop("probability"),
        run_sql(awkward_dir, sql.statement("churn_outcomes")),
    )
    pre_cutoff = (
        events.where("event_at < '2024-06-01'"),
        users,
        purchases.where("purchased_at < '2024-06-01'"),
    )
    assert_same_probabilities(
        scored, churn.score_churn(*pre_cutoff, cutoff, f"{tmp_path}/b"), "user_id"
    )


def test_probability_defaults_to_half_without_training_data(
    spark, awkward_dir, tmp_path
):
    scored = predictions.conversion_model(
        spark, awkward_dir, str(tmp_path), cutoff=datetime(1900, 1, 1)
    )
    assert set(rows_of(scored, "probability")) == {(0.5,)}


def log_likelihood(awards, rates, waits):
    """Compute the log-likelihood of awards over a grid of redemption rates (rows) and mean wait times (columns)."""
    redeemed_days = awards.days[~awards.is_open].to_numpy()
    censored_days = awards.days[awards.is_open].to_numpy()
    rates = np.reshape(rates, (-1, 1, 1))
    waits = np.reshape(waits, (1, -1, 1))
    redeemed_terms = np.log(rates / waits) - redeemed_days / waits
    return redeemed_terms.sum(axis=2) + np.log(
        1 - rates + rates * np.exp(-censored_days / waits)
    ).sum(axis=2)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_redemption_fit_maximizes_likelihood(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ledger = (
        run_sql(folder, sql.statement("award_waits"))
        .to_pandas()
        .fillna({"reward_type": "null"})
    )
    fits = predictions.redemption_model(spark, folder)
    assert fits.count() == ledger.reward_type.nunique()
    for (
        reward_type,
        award_count,
        redeemed_count,
        rate,
        wait,
        fitted_loglik,
    ) in fits.fillna("null").collect():
        awards = ledger[ledger.reward_type == reward_type]
        assert (award_count, redeemed_count) == (len(awards), (~awards.is_open).sum())
        assert 0.3 <= rate <= 0.95 and 3 <= wait <= 60
        assert fitted_loglik == pytest.approx(
            log_likelihood(awards, rate, wait).item(), rel=1e-9
        )
        scale_factors = 1 + np.linspace(-0.01, 0.01, 21)
        rates = np.clip([*np.linspace(0.3, 0.95, 66), *rate * scale_factors], 0.3, 0.95)
        waits = np.clip([*np.linspace(3, 60, 115), *wait * scale_factors], 3, 60)
        assert log_likelihood(awards, rates, waits).max() - fitted_loglik <= 1e-7 * abs(
            fitted_loglik
        )

    fit = fits.where("reward_type = 'referrer_bonus'").first()
    scenario = redemption.build_fitted_scenario(fits, "referrer_bonus", horizon_days=30)
    assert (scenario.redeem_rate, scenario.avg_days_to_redeem) == (
        fit.redeem_rate,
        fit.avg_days_to_redeem,
    )


def test_forecast_totals_are_close_to_actuals(spark, large_dir):
    forecast = predictions.conversion_forecast(spark, large_dir)
    assert_same_table(
        forecast.drop("forecast"),
        run_sql(large_dir, sql.statement("state_conversions")),
    )
    totals = rows_of(
        forecast.rollup("state").sum("forecast", "actual").where("`sum(actual)` >= 100")
    )
    assert totals
    for _, predicted, actual in totals:
        assert abs(predicted - actual) <= 0.25 * actual + 4 * math.sqrt(actual)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_forecast_is_never_null_or_negative(spark, request, folder):
    folder = request.getfixturevalue(folder)
    forecast = predictions.conversion_forecast(spark, folder)
    valid_df = forecast.where("forecast >= 0").drop("forecast")
    assert_same_table(valid_df, run_sql(folder, sql.statement("state_conversions")))


def test_forecast_extrapolates_constant_history_and_ignores_future_data(spark):
    history = [
        (state, date(2024, 5, day), n)
        for state, n in (("CA", 6), (None, 2))
        for day in range(1, 32)
    ]
    daily = literal_table(
        spark,
        [*history, ("CA", date(2024, 6, 1), 900)],
        "state string, d date, actual bigint",
    )
    forecast = trend.forecast_conversions(daily, date(2024, 6, 1), horizon_days=1)
    assert rows_of(forecast, "state", "forecast", "actual") == [
        (None, pytest.approx(2), 0),
        ("CA", pytest.approx(6), 900),
    ]


def test_trend_uses_full_history_with_decaying_weights(spark):
    cutoff = date(2024, 6, 1)

    def measure_spike_effect(days_ago: int) -> float:
        history = [
            ("CA", cutoff - timedelta(days=age), 500 if age == days_ago else 10)
            for age in range(1, 201)
        ]
        daily = literal_table(spark, history, "state string, d date, actual bigint")
        return abs(
            trend.forecast_conversions(daily, cutoff, horizon_days=1).first().forecast
            - 10
        )

    assert (
        0.01
        < measure_spike_effect(190)
        < measure_spike_effect(100)
        < measure_spike_effect(2)
    )
