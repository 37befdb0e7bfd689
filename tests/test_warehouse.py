import json
from pathlib import Path

import pytest

from tallyhouse.operators import drift, runs
from tallyhouse.operators.checks import Check
from tallyhouse.operators.marts import PURCHASE_FACT_COLUMNS
from tallyhouse.plans.loading import export_sources
from tallyhouse.plans.run import RunFailed, WarehouseRun, run_warehouse
from tallyhouse.plans.star_schema import StarSchema, StoredStarSchema
from tallyhouse.plans.warehouse import ChecksFailed, NoSnapshot, Warehouse
from tallyhouse.queries import sql
from tallyhouse.queries.quality import check_results_capture
from tallyhouse.queries.referrals import compliance_buckets, referral_funnel
from tallyhouse.queries.warehouse import schema_snapshot_capture
from tallyhouse.sources.run_files import read_run_artifacts, read_run_logs
from tallyhouse.sources.schemas import SOURCES
from tests.support import assert_same_table, rows_of, run_sql, table

AWARD = {
    "user_id": 1,
    "referral_id": 1,
    "event_type": "reward_awarded",
    "event_at": "2024-03-01",
}
VALID_TABLES = {
    "schools": [{"state": "CA"}, {"state": "O'Hara"}],
    "products": [{}],
    "app_users": [{"school_id": 1}],
    "referrals": [{"referrer_user_id": 1}],
    "purchases": [{"user_id": 1, "product_id": 1}],
    "app_events": [AWARD],
}


def sources(spark, **overrides):
    return {
        name: table(spark, name, *(VALID_TABLES | overrides)[name]) for name in SOURCES
    }


def get_file_mtimes(folder) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Build a warehouse with one successful run, then three failures: staging check, mart check and missing file."""
    folder = tmp_path_factory.mktemp("runs")
    exports = {
        "r1": sources(spark),
        "r2": sources(spark, products=[{"product_id": 1}] * 2),
        "r3": sources(spark, app_events=[AWARD, AWARD | {"event_at": "2024-03-02"}]),
    }
    for run_id, tables in exports.items():
        export_sources(spark, tables, f"{folder}/{run_id}")
    run_warehouse(spark, f"{folder}/r1", f"{folder}/warehouse", "r1")
    for run_id in ("r2", "r3", "r4"):
        with pytest.raises(RunFailed):
            run_warehouse(spark, f"{folder}/{run_id}", f"{folder}/warehouse", run_id)
    return Warehouse(spark, f"{folder}/warehouse")


def test_runs_stop_at_first_failed_step_and_are_not_published(warehouse):
    report = warehouse.run_report()
    assert rows_of(report.groupBy("run_id", "run_status", "is_current").count()) == [
        ("r1", "success", True, 5),
        ("r2", "failed", False, 3),
        ("r3", "failed", False, 5),
        ("r4", "failed", False, 1),
    ]
    assert rows_of(
        report.filter("step_status = 'failed'"), "run_id", "step", "failed_checks"
    ) == [
        ("r2", "check_staging", 1),
        ("r3", "check_marts", 1),
        ("r4", "load", None),
    ]
    assert [release["run_id"] for release in warehouse.releases()] == ["r1"]


def test_run_reports_read_recorded_artifacts_and_logs(spark, warehouse):
    artifacts = read_run_artifacts(spark, warehouse.records_dir)
    check_counts = runs.check_results(artifacts, ["test"]).groupBy("run_id").count()
    assert rows_of(check_counts) == [("r1", 30), ("r2", 18), ("r3", 30)]
    table_counts = (
        drift.build_schema_history(artifacts)
        .filter("ordinal = 1")
        .groupBy("run_id")
        .count()
    )
    assert rows_of(table_counts) == [("r1", 18), ("r2", 12), ("r3", 18)]
    assert drift.schema_drift(artifacts).filter("change = 'changed'").isEmpty()
    errors = runs.search_logs(
        read_run_logs(spark, warehouse.records_dir), "error", max_lines=1
    )
    assert [line.split(" ", 1)[1].split(":")[0] for _, _, line in rows_of(errors)] == [
        "ERROR unique(stg_products.product_id)",
        "ERROR unique(fct_rewards.reward_id)",
        "ERROR FileNotFoundError",
    ]


def test_runs_record_execution_time_and_message_per_check(spark, warehouse):
    results = runs.check_results(read_run_artifacts(spark, warehouse.records_dir))
    assert results.filter("execution_time_s > 0").count() == results.count()
    assert rows_of(results.filter("message != ''"), "run_id", "name", "message") == [
        (
            "r2",
            "unique_stg_products_product_id",
            "unique(stg_products.product_id): 1 failures",
        ),
        (
            "r3",
            "unique_fct_rewards_reward_id",
            "unique(fct_rewards.reward_id): 1 failures",
        ),
    ]


def test_check_results_capture_matches_quality_gate_and_preserves_history(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "results_r0.json").write_text("{}")
    checks = run_sql(awkward_dir, sql.statement("quality_gate")).to_pylist()
    expected = [
        (
            "{check_type}_{relation}_{column_name}".format_map(c),
            c["status"],
            c["failures"],
        )
        for c in checks
    ]
    results = check_results_capture(spark, awkward_dir, str(tmp_path))
    assert rows_of(results, "name", "status", "failures") == sorted(expected)
    assert (tmp_path / "results_r0.json").exists()


def test_row_count_report_compares_run_manifests(warehouse):
    assert rows_of(
        warehouse.row_count_report().filter(
            "relation IN ('raw.products', 'dim_school')"
        )
    ) == [
        ("r1", "dim_school", 2, None, None, None, False),
        ("r1", "raw.products", 1, None, None, None, False),
        ("r2", "raw.products", 2, 1, 1, 1.0, True),
        ("r3", "dim_school", 2, 2, 0, 0.0, False),
        ("r3", "raw.products", 1, 2, -1, -0.5, True),
    ]


@pytest.mark.parametrize("report", [referral_funnel, compliance_buckets])
def test_snapshot_reports_read_materialized_marts(spark, warehouse, report):
    files = report(spark, warehouse.current().raw_dir).inputFiles()
    assert {Path(file).parent.name for file in files} == {"fct_referral.parquet"}


def test_new_source_column_is_added_to_raw_table_only_and_reported_as_drift(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    base_sources = sources(spark)
    evolved_sources = base_sources | {
        "schools": base_sources["schools"].selectExpr("*", "'x' AS district")
    }
    WarehouseRun(warehouse, "r1", lambda: base_sources, checks=[]).execute()
    WarehouseRun(warehouse, "r2", lambda: evolved_sources, checks=[]).execute()
    changes = drift.schema_drift(read_run_artifacts(spark, warehouse.records_dir))
    assert rows_of(changes, "table_name", "change", "column_name") == [
        ("raw.schools", "added", "district")
    ]


def test_published_run_is_immutable(spark, warehouse):
    mtimes_before = get_file_mtimes(warehouse.root)
    assert run_warehouse(spark, "/nowhere", warehouse.root, "r1")["status"] == "success"
    with pytest.raises(FileExistsError):
        warehouse.publish_marts("r1", {"dim_school": spark.range(1)})
    assert get_file_mtimes(warehouse.root) == mtimes_before


class InterruptedRun(WarehouseRun):
    def build_marts(self):
        self.snapshot.build_marts(["dim_school", "fct_purchase"])
        raise KeyboardInterrupt


def test_interrupted_run_resumes_and_failed_run_restarts(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(RunFailed):
        WarehouseRun(warehouse, "r1", lambda: sources(spark, app_users=[{}])).execute()
    with pytest.raises(KeyboardInterrupt):
        InterruptedRun(warehouse, "r1", lambda: sources(spark)).execute()
    assert warehouse.current_run() is None

    manifest = WarehouseRun(
        warehouse, "r1", lambda: pytest.fail("the load was already done")
    ).execute()
    assert [step.get("row_count") for step in manifest["steps"]] == [
        7,
        7,
        None,
        7,
        None,
    ]
    assert warehouse.current()["dim_school"].count() == 2
    results = json.loads((tmp_path / "records/results_r1.json").read_text())["results"]
    assert [result["status"] for result in results] == ["pass"] * 30


def test_snapshot_rejects_path_traversal_in_run_id(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path)).snapshot("../elsewhere")


@pytest.mark.parametrize(
    ("state", "found"),
    [("CA", [(1,)]), ("O'Hara", [(2,)]), ("' OR '1' = '1", []), ("\\", [])],
)
def test_parameter_binding_prevents_sql_injection(warehouse, state, found):
    assert (
        rows_of(
            warehouse.sql(
                "SELECT school_id FROM dim_school WHERE state = :state;",
                {"state": state},
            )
        )
        == found
    )
    assert (
        rows_of(
            warehouse.sql("SELECT school_id FROM raw_schools WHERE state = ?", [state])
        )
        == found
    )


def test_sql_resolves_user_and_event_table_aliases(warehouse):
    assert rows_of(
        warehouse.sql("SELECT count(*) FROM stg_events JOIN raw_users USING (user_id)")
    ) == [(1,)]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW dim_school",
        "INSERT INTO dim_school SELECT * FROM dim_school",
        "WITH s AS (SELECT * FROM dim_school) INSERT INTO dim_school SELECT * FROM s",
        "FROM dim_school INSERT OVERWRITE dim_school SELECT *",
        "/* SELECT */ CREATE TABLE copied AS SELECT 1",
        "SELECT 1; DROP VIEW dim_school",
        "EXECUTE IMMEDIATE 'DROP VIEW dim_school'",
        "SET spark.sql.ansi.enabled = false",
        "SELECT TRANSFORM(name) USING 'cat' FROM dim_school",
        "WITH t AS (SELECT TRANSFORM(name) USING 'cat' AS x FROM dim_school) SELECT 1 WHERE 'a' IN (FROM t)",
        "SELECT (SELECT reflect('java.lang.Math', 'abs', school_id) FROM dim_school LIMIT 1)",
        "SELECT 1 FROM dim_school WHERE EXISTS (SELECT try_reflect('java.lang.Math', 'random'))",
        "SELECT transform(array(1), x -> IDENTIFIER('java_' || 'method')('java.lang.Math', 'abs', x))",
    ],
)
def test_sql_rejects_non_read_only_statements(warehouse, statement):
    with pytest.raises(ValueError, match="read-only"):
        warehouse.sql(statement)


def test_sql_falls_back_to_default_snapshot_until_one_passes_checks(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    count_query = "SELECT count(*) FROM dim_school"
    checks = [Check("dim_school", "unique", "id")]
    with pytest.raises(ChecksFailed):
        warehouse.publish_marts(
            "seed", {"dim_school": spark.range(2).selectExpr("1 AS id")}, checks
        )
    for default_run in (None, "absent"):
        with pytest.raises(NoSnapshot):
            warehouse.sql(count_query, default_run=default_run)
    assert rows_of(warehouse.sql(count_query, default_run="seed")) == [(2,)]
    warehouse.publish_marts("next", {"dim_school": spark.range(3)}, checks)
    assert rows_of(warehouse.sql(count_query, default_run="seed")) == [(3,)]


def test_purchase_fact_round_trips_through_plain_parquet_reader(
    spark, awkward_dir, tmp_path
):
    StoredStarSchema(spark, awkward_dir, str(tmp_path)).build_marts(["fct_purchase"])
    stored_df = spark.read.parquet(f"{tmp_path}/fct_purchase.parquet")
    assert_same_table(stored_df, StarSchema(spark, awkward_dir)["fct_purchase"])


def test_schema_snapshots_cover_all_relations_and_are_retained(
    spark, awkward_dir, tmp_path
):
    first, second = (
        schema_snapshot_capture(spark, awkward_dir, str(tmp_path), run_id)
        for run_id in ("r1", "r2")
    )
    assert_same_table(first.drop("run_id"), second.drop("run_id"))
    assert rows_of(first.filter("ordinal = 1").groupBy("schema_name").count()) == [
        ("main", 12),
        ("raw", 6),
    ]
    assert set(
        rows_of(
            first.filter("column_name = '_ingested_at'"), "schema_name", "data_type"
        )
    ) == {("raw", "timestamp_ntz")}
    purchase_columns = rows_of(
        first.filter("table_name = 'fct_purchase'"),
        "ordinal",
        "column_name",
        "nullable",
    )
    assert purchase_columns == [
        (ordinal, name, "YES") for ordinal, name in enumerate(PURCHASE_FACT_COLUMNS, 1)
    ]
