"""Compare snapshots updated incrementally from synthetic landing files with a full cleanup and rebuild."""

from tallyhouse.cli import main
from tallyhouse.operators.cleanup import cleaned
from tallyhouse.plans.intake import LandingIntake
from tallyhouse.plans.release import CleanedRun, compare_runs, release_landed_files
from tallyhouse.plans.star_schema import MARTS, STAGING, StarSchema
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.queries.warehouse import landing_to_release
from tallyhouse.sources.tables import read_sources, store, table_path
from tests.support import assert_same_table, rows_of, write_data_folder

AWARD = {"user_id": 2, "referral_id": 1, "event_type": "reward_awarded"}
TABLES = {
    "schools": [{}],
    "app_users": [{"school_id": 1}] * 2,
    "referrals": [{"referrer_user_id": 1, "referred_user_id": 2}],
    "purchases": [{"user_id": 2, "product_id": 1, "purchased_at": "2024-03-01"}],
    "app_events": [
        AWARD | {"event_at": "2024-03-01"},
        AWARD | {"event_at": "2024-03-02"},
        AWARD | {"referral_id": 7},
    ],
}


def assert_matches_full_rebuild(
    spark, data_dir: str, warehouse: Warehouse, run_id: str, folder: str
) -> None:
    intake = LandingIntake(spark, f"{warehouse.root}/landed")
    sources = read_sources(spark, data_dir)
    for feed, source in {"events": "app_events", "purchases": "purchases"}.items():
        updates = intake.deliveries(feed, intake.runs)
        sources[source] = (
            sources[source]
            .join(updates, updates.columns[0], "left_anti")
            .unionByName(updates)
        )
    for name, df in sources.items():
        store(cleaned(df, name), table_path(folder, name))
    incremental = StarSchema(spark, warehouse.snapshot(run_id).raw_dir)
    rebuilt = StarSchema(spark, folder)
    for name in [*STAGING, *MARTS]:
        assert_same_table(incremental[name], rebuilt[name])


def test_incremental_release_handles_interruptions_duplicates_and_malformed_rows(
    spark, tmp_path, stop_before_commit
):
    data_dir = write_data_folder(tmp_path / "data", **TABLES)
    landing = tmp_path / "landing"
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    CleanedRun(warehouse, "r1", lambda: read_sources(spark, data_dir)).execute()
    first_run_files = sorted((tmp_path / "warehouse/runs/r1").rglob("*"))

    def write_landing_file(feed: str, filename: str, *lines: str) -> None:
        (landing / feed).mkdir(parents=True, exist_ok=True)
        (landing / feed / filename).write_text("\n".join(["header", *lines]))

    # Updating the first award to an install makes its quarantined duplicate valid. Referral 7's award is removed.
    write_landing_file(
        "events",
        "a.csv",
        "1,2,install,2024-03-01 00:00:00,1,",
        "3,2,app_open,,,",
        "damaged on purpose",
    )
    write_landing_file(
        "purchases", "b.csv", "1,1,1,,,,2024-03-01 00:00:00,,", "2,1,1,,,,,,"
    )
    stop_before_commit("purchases/raw", 1)
    assert main(["land", str(landing), warehouse.root, "r2"], spark) == 1
    assert warehouse.current_run() == "r1"
    release_landed_files(spark, str(landing), warehouse.root, "r2")
    assert rows_of(
        compare_runs(warehouse, "r1", "r2").filter("inserted + updated + deleted > 0")
    ) == [
        ("fct_purchase", 1, 1, 1, 0, 2, 0, "r2"),
        ("fct_referral", 1, 0, 1, 0, 1, 0, "r2"),
        ("fct_rewards", 2, 0, 1, 1, 1, 0, "r2"),
        ("stg_app_events", 2, 1, 2, 0, 3, 0, "r2"),
        ("stg_purchases", 1, 1, 1, 0, 2, 0, "r2"),
    ]

    write_landing_file("events", "c.csv", "9,2,reward_awarded,2024-02-01 00:00:00,1,")
    release_landed_files(spark, str(landing), warehouse.root, "r3")
    assert_matches_full_rebuild(spark, data_dir, warehouse, "r3", f"{tmp_path}/rebuilt")
    assert rows_of(warehouse.sql("SELECT event_id FROM raw_events")) == [
        (1,),
        (3,),
        (9,),
    ]
    intake = LandingIntake(spark, f"{warehouse.root}/landed")
    assert rows_of(intake.raw["events"].read(), "run_id", "event_id") == [
        ("r2", 1),
        ("r2", 3),
        ("r3", 9),
    ]
    assert rows_of(intake.quarantine["events"].read(), "line_no", "reason") == [
        (4, "malformed")
    ]
    assert sorted((tmp_path / "warehouse/runs/r1").rglob("*")) == first_run_files


def test_incremental_release_of_sample_data_matches_full_rebuild(
    spark, data_dir, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    report = landing_to_release(spark, data_dir, warehouse.root).collect()
    assert len(report) == 12 and all(
        row.rows_before + row.inserted - row.deleted == row.rows_after for row in report
    )
    assert_matches_full_rebuild(spark, data_dir, warehouse, "r2", f"{tmp_path}/rebuilt")
