from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.history import compute_scd2_changes
from tallyhouse.plans import incremental
from tallyhouse.plans.referral_fact import ReferralFact
from tallyhouse.plans.reward_fact import RewardFact
from tallyhouse.queries import catalog, sql
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.tables import read_table, store
from tests.support import (
    assert_same_table,
    at,
    rows_of,
    run_sql,
    table,
    write_data_folder,
)

# Each entry names a query, plus the table and commit number at which to inject a failure.
FAILURE_POINTS = [
    ("fct_purchase_incremental", "out", 2),
    ("fct_referral_incremental", "fact", 2),
    ("fct_referral_incremental", "purchase_times", 2),
    ("fct_user_day_incremental", "out", 3),
    ("fct_school_day_incremental", "ahead", 2),
    ("fct_rewards_incremental", "ledger", 2),
    ("raw_append_by_date", "purchases", 2),
    ("fct_school_day_backfill", "out", 2),
    ("product_history", "out", 2),
    ("landing_purchases_merge", "purchases", 2),
]


@pytest.mark.parametrize(("name", "table_name", "commit_no"), FAILURE_POINTS)
def test_interrupted_job_resumes_and_is_idempotent(
    spark, awkward_dir, tmp_path, stop_before_commit, name, table_name, commit_no
):
    query = catalog()[name]
    output_dir = f"{tmp_path}/out"
    stop_before_commit(table_name, commit_no)
    with pytest.raises(OSError, match="stopped by the test"):
        query(spark, awkward_dir, output_dir)
    for _ in range(2):
        assert_same_table(
            query(spark, awkward_dir, output_dir),
            run_sql(awkward_dir, sql.statement(name)),
        )


def test_new_rows_are_merged_by_next_incremental_run(spark, tmp_path):
    purchases = [{"_ingested_at": "2024-07-01"}, {"_ingested_at": "2024-07-02"}]
    for count in (1, 2):
        input_dir = write_data_folder(
            tmp_path / f"data{count}", purchases=purchases[:count]
        )
        assert (
            catalog()["fct_purchase_incremental"](
                spark, input_dir, f"{tmp_path}/out"
            ).count()
            == count
        )


def test_stale_load_does_not_overwrite_correction(spark, tmp_path):
    dimensions = table(spark, "app_users"), table(spark, "products")
    original = table(
        spark, "purchases", {"purchased_at": "2024-03-01", "_ingested_at": "2024-03-02"}
    )
    corrected = table(
        spark, "purchases", {"purchased_at": "2024-02-01", "_ingested_at": "2024-03-09"}
    )
    for load_id, df in (("a", original), ("b", corrected), ("a again", original)):
        fact = incremental.merge_purchase_load(str(tmp_path), load_id, df, *dimensions)
    assert rows_of(fact.read(), "purchase_id", "purchase_date") == [
        (1, date(2024, 2, 1))
    ]
    assert fact.read_dates(date(2024, 3, 1)).isEmpty()
    fact.drop_hidden_rows()
    assert list(fact.folders) == ["2024-02-01"]
    assert fact.loads == ["a", "b", "a again"]


def test_referral_fact_handles_early_arriving_events_and_corrections(
    spark, tmp_path, setting
):
    setting("spark.tallyhouse.idsPerBlock", "1")
    fact = ReferralFact(spark, str(tmp_path))

    def apply_load(day: str, **rows) -> list[tuple]:
        names = ("referrals", "app_events", "purchases")
        fact.apply(
            day,
            *[
                table(
                    spark, n, *[row | {"_ingested_at": day} for row in rows.get(n, ())]
                )
                for n in names
            ],
        )
        return rows_of(
            fact.read().filter("referral_id = 1"), "install_at", "first_purchase_at"
        )

    install = {
        "user_id": 7,
        "referral_id": 1,
        "event_type": "install",
        "event_at": "2024-03-01",
    }
    purchases = [
        {"user_id": 7, "purchased_at": day} for day in ("2024-03-02", "2024-03-05")
    ]
    assert (
        apply_load(
            "2024-04-01",
            app_events=[install],
            purchases=purchases,
            referrals=[{"referral_id": 2}],
        )
        == []
    )
    unaffected_partition = fact.fact.folders["2"]
    assert apply_load("2024-04-02", referrals=[{"referred_user_id": 7}]) == [
        (at("2024-03-01"), at("2024-03-02"))
    ]
    assert apply_load("2024-04-03", purchases=[purchases[0] | {"user_id": 8}]) == [
        (at("2024-03-01"), at("2024-03-05"))
    ]
    assert apply_load("2024-04-04", app_events=[{"event_type": "app_open"}]) == [
        (None, at("2024-03-05"))
    ]
    assert fact.fact.folders["2"] == unaffected_partition


def test_partially_applied_load_blocks_next_load(spark, tmp_path, stop_before_commit):
    empty_sources = [
        table(spark, name) for name in ("referrals", "app_events", "purchases")
    ]
    stop_before_commit("milestones", 1)
    with pytest.raises(OSError):
        ReferralFact(spark, str(tmp_path)).apply("a", *empty_sources)
    with pytest.raises(RuntimeError, match="load a stopped midway"):
        ReferralFact(spark, str(tmp_path)).apply("b", *empty_sources)


def test_daily_run_includes_late_events_only_within_seven_day_lookback(spark, tmp_path):
    events = [
        {"user_id": 1, "event_at": day} for day in ("2024-06-23 23:59:59", "2024-06-24")
    ]
    incremental.refresh_user_days(
        str(tmp_path), date(2024, 6, 30), table(spark, "app_events", *events)
    )
    fact = incremental.refresh_user_days(
        str(tmp_path), date(2024, 7, 1), table(spark, "app_events", *events, *events)
    )
    assert rows_of(fact.read(), "d", "events", "built_on") == [
        (date(2024, 6, 23), 1, date(2024, 6, 30)),
        (date(2024, 6, 24), 2, date(2024, 7, 1)),
    ]


def test_daily_run_backfills_missed_days(spark, tmp_path):
    incremental.refresh_user_days(
        str(tmp_path), date(2024, 6, 1), table(spark, "app_events")
    )
    events = table(spark, "app_events", {"user_id": 1, "event_at": "2024-06-01 09:00"})
    fact = incremental.refresh_user_days(str(tmp_path), date(2024, 7, 1), events)
    assert rows_of(fact.read(), "d", "events") == [(date(2024, 6, 1), 1)]


def test_daily_run_retains_future_dated_events(spark, tmp_path):
    future_event = {
        "user_id": 1,
        "event_at": "2024-06-28",
        "_ingested_at": "2024-01-05",
    }
    corrected = {
        "event_id": 2,
        "user_id": 1,
        "event_at": "2024-01-05",
        "_ingested_at": "2024-07-01 09:00",
    }
    for day in (date(2024, 6, 30), date(2024, 7, 1)):
        incremental.refresh_user_days(
            str(tmp_path), day, table(spark, "app_events", future_event, future_event)
        )
    fact = incremental.refresh_user_days(
        str(tmp_path), date(2024, 7, 2), table(spark, "app_events", corrected)
    )
    assert rows_of(fact.read(), "d", "events", "built_on") == [
        (date(2024, 6, 28), 1, date(2024, 7, 2))
    ]


def test_daily_run_scans_far_fewer_rows_than_initial_build(
    spark, data_dir, tmp_path, rows_scanned
):
    dated_events = read_table(spark, data_dir, "app_events").withColumn(
        "ingested_on", F.to_date("_ingested_at")
    )
    events = store(dated_events, f"{tmp_path}/events", "ingested_on")
    initial_row_count, daily_row_count = (
        rows_scanned(
            "/events",
            partial(
                incremental.refresh_user_days,
                f"{tmp_path}/fact",
                date(2024, 7, day),
                events,
            ),
        )
        for day in (1, 2)
    )
    assert 0 < daily_row_count < 0.15 * initial_row_count


def test_raw_table_prunes_files_by_date_or_load(spark, tmp_path):
    loads = {"a": ["2024-03-01", "2024-03-02", None], "b": ["2024-03-02"]}
    for run_id in ("a", "b", "a"):
        purchases = table(
            spark, "purchases", *[{"purchased_at": time} for time in loads[run_id]]
        )
        raw = incremental.append_raw_load(str(tmp_path), "purchases", run_id, purchases)
    by_date = raw.read_dates(date(2024, 3, 2))
    by_load = raw.read_loads(["b"])
    assert rows_of(by_date, "run_id", "purchase_id") == [("a", 2), ("b", 1)]
    assert [len(df.inputFiles()) for df in (raw.read(), by_date, by_load)] == [4, 2, 1]


def test_late_rewards_are_deferred_until_backfill(spark, tmp_path):
    def make_events(*specs: tuple[int, str, str | None]):
        rows = [
            {
                "referral_id": n,
                "user_id": 1,
                "event_type": f"reward_{kind}",
                "event_at": t,
            }
            for n, kind, t in specs
        ]
        return table(spark, "app_events", *rows)

    fact = RewardFact(spark, str(tmp_path))
    fact.apply(
        1,
        make_events(
            (1, "awarded", "2024-01-01"),
            (2, "awarded", "2024-05-30"),
            (3, "redeemed", "2024-01-02"),
        ),
    )
    recent = [
        (1, "redeemed", "2024-05-25"),
        (2, "awarded", "2024-05-30"),
        (3, "awarded", "2024-06-01"),
    ]
    fact.apply(
        2,
        make_events(*recent, (2, "redeemed", "2024-05-24"), (4, "awarded", None)),
        date(2024, 5, 25),
    )
    columns = "referral_id", "redeemed_at", "changed_in"
    assert rows_of(fact.ledger.read(), *columns) == [
        (1, at("2024-05-25"), 2),
        (2, None, 1),
        (3, at("2024-01-02"), 2),
    ]
    fact.count(3, fact.set_aside.read())
    assert rows_of(fact.ledger.read().filter("changed_in = 3"), *columns) == [
        (2, at("2024-05-24"), 3),
        (4, None, 3),
    ]


def test_school_history_adds_versions_only_for_new_or_changed_rows(spark, tmp_path):
    exports = {
        "2024-03-01": ["Oak", "Elm"],
        "2024-04-01": ["Oak", "Elm Park", "Ash"],
        "2024-05-01": ["Oak"],
    }
    for day, names in exports.items():
        input_dir = write_data_folder(
            tmp_path / day,
            schools=[{"name": name, "_ingested_at": day} for name in names],
        )
        history = catalog()["school_history"](spark, input_dir, f"{tmp_path}/history")
    assert rows_of(
        history, "school_id", "version_no", "name", "valid_from", "valid_to"
    ) == [
        (1, 1, "Oak", at("2024-03-01"), None),
        (2, 1, "Elm", at("2024-03-01"), at("2024-04-01")),
        (2, 2, "Elm Park", at("2024-04-01"), None),
        (3, 1, "Ash", at("2024-04-01"), None),
    ]


def test_full_scd2_build_matches_incremental_history(spark, awkward_dir):
    extracts = read_table(spark, awkward_dir, "product_extracts")
    history = compute_scd2_changes(
        extracts, "product_id", incremental.PRODUCT_ATTRIBUTES
    )
    assert_same_table(history, run_sql(awkward_dir, sql.statement("product_history")))
    assert compute_scd2_changes(
        extracts, "product_id", incremental.PRODUCT_ATTRIBUTES, history
    ).isEmpty()


def test_invalid_purchase_lines_are_quarantined_with_location_and_reason(
    spark, tmp_path
):
    # The last two lines are intentionally invalid.
    texts = [
        "header",
        "1,2,3,,,,,,",
        "2,2,3,1,4.5,,,,",
        "2,2,3,1,$4.50,,,,",
        "3,2,,,,,,,",
    ]
    lines = [
        {"feed": "purchases", "file_name": "a.csv", "line_no": n, "line_text": t}
        for n, t in enumerate(texts, 1)
    ]
    incremental.init_purchases_table(
        str(tmp_path), table(spark, "purchases", {"price_paid": 9.0})
    )
    merged = incremental.merge_landed_purchases(
        str(tmp_path), "a", table(spark, "landing_lines", *lines)
    ).read()
    assert rows_of(merged, "purchase_id", "price_paid", "merge_action") == [
        (1, None, "updated"),
        (2, 4.5, "inserted"),
    ]
    quarantine = PartitionedTable(spark, f"{tmp_path}/quarantine").read()
    assert rows_of(quarantine, "file_name", "line_no", "reason") == [
        ("a.csv", 4, "bad_value"),
        ("a.csv", 5, "missing_key"),
    ]
