"""Test the accuracy of approximate reports against exact results."""

import pytest

from tallyhouse.queries import sql
from tallyhouse.queries.engagement import active_users_approx
from tallyhouse.queries.referrals import latency_quantiles_approx
from tests.support import rows_of, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_user_estimates_are_within_five_percent(spark, folder):
    exact = run_sql(folder, sql.statement("active_users")).sort_by("d").to_pylist()
    estimates = rows_of(active_users_approx(spark, folder))
    assert [row[0] for row in estimates] == [row["d"] for row in exact]
    for (_, *actual), expected in zip(estimates, exact):
        assert actual == pytest.approx(
            [expected["dau"], expected["wau"], expected["mau"]], rel=0.05, abs=2
        )


def test_latency_quantiles_are_within_rank_error_bound(spark, folder):
    latencies = run_sql(folder, sql.statement("latencies")).to_pandas()
    quantiles = rows_of(latency_quantiles_approx(spark, folder))
    assert len(quantiles) == 9
    for measure, pct, n, hours in quantiles:
        values = latencies.hours[latencies.measure == measure]
        assert n == len(values)
        if n == 0:
            assert hours is None
        else:
            assert (abs(values - hours) < 1e-9).any()
            assert (values < hours - 1e-9).sum() <= (pct / 100 + 0.001) * n + 1
            assert (values <= hours + 1e-9).sum() >= (pct / 100 - 0.001) * n - 1
