import math
from collections import Counter
from decimal import Decimal

import pytest

from tallyhouse.operators import derivations
from tallyhouse.operators.sampling import weighted_sample
from tallyhouse.queries import sql
from tallyhouse.queries.derived import weighted_user_sample
from tallyhouse.sources.tables import literal_table, read_tables
from tests.support import rows_of, run_sql, table


def test_pricing_applies_minimum_price_and_rounds_half_to_even(spark):
    products = table(
        spark,
        "products",
        {"category": "Snacks", "price": 2.5, "points_per_dollar": 1},
        {"category": "Snacks", "price": 1.5, "points_per_dollar": 2},
        {"category": "Dairy", "price": 0.1, "points_per_dollar": 5},
        {"category": "Dairy", "price": None, "points_per_dollar": 5},
    )
    purchases = table(
        spark, "purchases", *[{"product_id": n, "quantity": 1} for n in range(1, 6)]
    )
    priced = derivations.price_purchases(
        purchases, products, {"Snacks": Decimal("0.15")}
    )
    assert rows_of(priced, "product_id", "price_paid", "points_earned") == [
        (1, 2.12, 2),
        (2, 1.28, 3),
        (3, 0.5, 2),
        (4, None, None),
        (5, None, None),
    ]


def test_register_referred_users_is_idempotent(spark, awkward_dir):
    users, referrals = read_tables(spark, awkward_dir, "app_users", "referrals")
    registered = derivations.register_referred_users(users, referrals)
    assert not registered.filter("is_added").isEmpty()
    assert (
        derivations.register_referred_users(registered, referrals)
        .filter("is_added")
        .isEmpty()
    )


def test_event_ids_are_unique_and_deterministic_across_source_id_range(spark):
    ids = [0, 1, -1, 2**60 - 1, 2**60, -(2**60), -(2**60) - 1, 2**63 - 1, -(2**63)]
    converted = {
        "status": "converted",
        "referred_user_id": 1,
        "converted_at": "2024-03-01",
    }
    sources = [
        table(spark, "app_users", *[{"user_id": n} for n in ids]),
        table(spark, "referrals", *[{"referral_id": n, **converted} for n in ids]),
        table(spark, "purchases", *[{"purchase_id": n} for n in ids]),
    ]
    events = rows_of(derivations.derive_events(*sources))
    assert len({event[0] for event in events} - {None}) == len(events) == 5 * len(ids)
    assert (
        rows_of(derivations.derive_events(*[df.repartition(3) for df in sources]))
        == events
    )


def assert_proportional(sample_counts: Counter, weights: dict, n: int) -> None:
    assert set(sample_counts) <= set(weights)
    total_weight = sum(weights.values())
    for key, weight in weights.items():
        share = weight / total_weight
        assert abs(sample_counts[key] - n * share) <= 5 + 6 * math.sqrt(
            n * share * (1 - share)
        ), key


def test_users_are_sampled_in_proportion_to_purchases(spark, data_dir):
    purchase_counts = run_sql(data_dir, sql.statement("user_weights"))
    weights = dict(zip(*purchase_counts.to_pydict().values()))
    draws = rows_of(weighted_user_sample(spark, data_dir))
    assert [draw_no for draw_no, _, _ in draws] == list(range(1, 10_001))
    assert all(weights[user_id] == weight for _, user_id, weight in draws)
    assert_proportional(Counter(user_id for _, user_id, _ in draws), weights, 10_000)


@pytest.mark.parametrize(
    ("kind", "weights"),
    [("bigint", [1, 1, 2, 12]), ("double", [0.01, 0.04, 0.2, 0.75])],
)
def test_weighted_sample_depends_on_seed_but_not_partitioning(spark, kind, weights):
    df = literal_table(
        spark, enumerate([*weights, 0, -3, None]), f"id bigint, weight {kind}"
    )
    draws = rows_of(weighted_sample(df, "id", "weight", 4000, seed=7))
    assert_proportional(
        Counter(key for _, key, _ in draws), dict(enumerate(weights)), 4000
    )
    assert (
        rows_of(weighted_sample(df.repartition(3), "id", "weight", 4000, seed=7))
        == draws
    )
    assert rows_of(weighted_sample(df, "id", "weight", 4000, seed=8)) != draws


def test_weighted_sample_is_empty_for_empty_input(spark, empty_dir):
    assert weighted_user_sample(spark, empty_dir).isEmpty()
