import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import checks, contracts, health
from tallyhouse.operators.checks import Check
from tallyhouse.plans.gate import run_checks, run_gate
from tallyhouse.plans.star_schema import StarSchema
from tallyhouse.queries import quality, sql
from tallyhouse.sources.tables import literal_table
from tests.support import (
    assert_same_table,
    at,
    rows_of,
    run_sql,
    table,
    write_data_folder,
)


def test_unique_check_counts_values_and_not_null_check_counts_rows(spark):
    df = literal_table(
        spark, [(1, 1), (1, 2), (1, 2), (None, 3), (None, 3)], "a int, b int"
    )
    suite = [
        Check("t", check_type, column)
        for check_type in ("not_null", "unique")
        for column in "ab"
    ]
    assert rows_of(checks.check_relation(df, suite)) == [
        ("t", "not_null", "a", 2, "fail"),
        ("t", "not_null", "b", 0, "pass"),
        ("t", "unique", "a", 1, "fail"),
        ("t", "unique", "b", 2, "fail"),
    ]


def test_custom_check_type_requires_failure_query():
    with pytest.raises(ValueError):
        Check("t", "positive", "a")


@pytest.mark.parametrize(("outside", "failures"), [(1, 0), (2, 1)])
def test_window_check_tolerates_one_out_of_range_event_per_thousand(
    spark, outside, failures
):
    times = (
        ["2024-07-01"] * outside + [None] + ["2024-06-30 23:59:59"] * (999 - outside)
    )
    out_of_scope = [
        {"event_type": event_type, "event_at": "2020-01-01"}
        for event_type in ("install", None)
    ]
    app_opens = [{"event_type": "app_open", "event_at": time} for time in times]
    events = table(spark, "app_events", *app_opens, *out_of_scope)
    assert rows_of(checks.check_events_in_window(events)) == [
        (1000, outside, outside / 1000, failures)
    ]
    suite = [
        check
        for check in checks.build_staging_checks()
        if check.relation == "stg_app_events"
    ]
    for subset in (suite, suite[-1:]):
        assert ("in_window", failures) in rows_of(
            checks.check_relation(events, subset), "check_type", "failures"
        )


def test_event_log_checks_share_one_scan(spark, data_dir, rows_scanned):
    star = StarSchema(spark, data_dir)
    scanned = rows_scanned(
        "app_events.parquet",
        lambda: run_checks(spark, star, checks.build_staging_checks()),
    )
    assert scanned == star["stg_app_events"].count()


def test_quality_gate_accepts_custom_checks_and_persists_results_per_run(
    spark, tmp_path
):
    star = StarSchema(
        spark,
        write_data_folder(
            tmp_path / "data", products=[{"price": -1.0}, {"price": 2.0}]
        ),
    )
    price_check = Check(
        "dim_product", "positive", "price", lambda df: df.filter("price <= 0")
    )
    assert run_gate(spark, star, f"{tmp_path}/results", "a").passed
    assert not run_gate(
        spark,
        star,
        f"{tmp_path}/results",
        "b",
        [*checks.build_standard_checks(), price_check],
    ).passed
    run_totals = (
        spark.read.parquet(f"{tmp_path}/results")
        .groupBy("run_id")
        .agg(F.count("*"), F.sum("failures"))
    )
    assert rows_of(run_totals) == [("a", 30, 0), ("b", 31, 1)]


def test_source_cleanup_satisfies_key_checks_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    quality.source_cleanup(spark, awkward_dir, str(tmp_path))
    failed_checks = quality.quality_gate(spark, f"{tmp_path}/kept").filter(
        "status = 'fail'"
    )
    assert rows_of(failed_checks, "check_type") == [("in_window",)]
    assert set(
        rows_of(
            quality.source_cleanup(spark, f"{tmp_path}/kept"),
            "superseded",
            "quarantined",
        )
    ) == {(0, 0)}
    reasons = (
        spark.read.parquet(f"{tmp_path}/quarantine/app_events.parquet")
        .select("quarantine_reason")
        .distinct()
    )
    assert rows_of(reasons) == [
        ("award_without_referral",),
        ("null_user_id",),
        ("repeated_award",),
    ]


def test_contract_evaluation_checks_row_count_and_freshness(spark):
    users = table(spark, "app_users", {"created_at": "2024-06-01"}, {}).drop(
        "_ingested_at"
    )
    relations = {
        "raw": table(spark, "app_users", {}),
        "users": users,
        "empty": users.limit(0),
    }
    contracts_df = table(
        spark,
        "data_contracts",
        {
            "name": "users",
            "freshness_field": "created_at",
            "sla": {"min_rows": 2, "fresh_within_days": 33},
        },
        {
            "name": "users",
            "freshness_field": "created_at",
            "sla": {"min_rows": 3, "fresh_within_days": 32},
        },
        {"name": "users", "freshness_field": "email"},
        {"name": "raw", "freshness_field": "created_at"},
        {"name": "empty", "freshness_field": "created_at"},
        {"name": "missing", "freshness_field": "paid_at"},
    )
    results = contracts.evaluate_contracts(relations, contracts_df, at("2024-07-04"))
    assert rows_of(results, "dataset", "status", "age_days", "checks") == [
        ("empty", "FAIL", None, "ROWCOUNT_OK, FRESHNESS_COL=created_at, STALE>9999d"),
        ("missing", "ERROR", None, None),
        ("raw", "PASS", 3.0, "ROWCOUNT_OK, FRESHNESS_COL=_ingested_at, FRESH_OK"),
        (
            "users",
            "ERROR",
            None,
            "ROWCOUNT_OK, FRESHNESS_COL_MISSING=_ingested_at,email, FRESH_NA",
        ),
        ("users", "FAIL", 33.0, "ROWCOUNT<3, FRESHNESS_COL=created_at, STALE>32d"),
        ("users", "PASS", 33.0, "ROWCOUNT_OK, FRESHNESS_COL=created_at, FRESH_OK"),
    ]


def test_unreadable_dataset_does_not_block_other_contracts(spark, tmp_path):
    specs = [
        {"name": f"raw.{name}", "critical_tests": ["not_null(created_at)"]}
        for name in ("products", "schools")
    ]
    folder = write_data_folder(tmp_path, schools=[{}], data_contracts=specs)
    # This file is intentionally corrupt.
    (tmp_path / "products.parquet").write_text("not Parquet at all")
    results = quality.contract_evaluation(spark, folder).selectExpr(
        "dataset", "status", "error_text IS NOT NULL"
    )
    assert rows_of(results) == [
        ("raw.products", "ERROR", True),
        ("raw.schools", "PASS", False),
    ]
    critical_results = quality.contract_critical_tests(spark, folder)
    assert rows_of(critical_results, "dataset", "failures", "status") == [
        ("raw.products", None, "error"),
        ("raw.schools", 1, "fail"),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_contract_evaluation_matches_reference_sql_and_is_persisted(
    spark, request, tmp_path, folder
):
    folder = request.getfixturevalue(folder)
    results = quality.contract_evaluation(spark, folder, str(tmp_path))
    assert_same_table(
        results.drop("error_text"), run_sql(folder, sql.statement("contract_verdicts"))
    )
    assert results.filter("isnull(error_text) = isnull(row_count)").isEmpty()
    assert {"primary_key", "description", "critical_tests"} <= set(
        spark.read.parquet(f"{tmp_path}/verdicts").columns
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/summary"),
        run_sql(folder, sql.statement("contract_summary")),
    )


def test_compare_tables_treats_nulls_as_equal(spark):
    schema = "id int, a int, b string"
    old_df = literal_table(
        spark, [(1, None, None), (2, 1, None), (3, None, None)], schema
    )
    new_df = literal_table(
        spark, [(1, None, None), (2, None, ""), (4, None, None)], schema
    )
    differences = rows_of(
        health.compare_tables(old_df, new_df, "id"), "id", "change", "changed_columns"
    )
    assert differences == [
        (2, "changed", "a,b"),
        (3, "removed", None),
        (4, "added", None),
    ]
