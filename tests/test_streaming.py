from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.queries import catalog, sql
from tallyhouse.sources import partitioned
from tallyhouse.sources.csv_files import read_landing_files
from tallyhouse.sources.tables import read_table, store, table_path
from tallyhouse.streaming.ingest import EventDedup, LandingIngest
from tallyhouse.streaming.ledger import RewardLedger
from tallyhouse.streaming.metrics import DailyActivity, ReferralVelocity
from tests.support import (
    PAYLOAD_BYTES,
    assert_same_table,
    at,
    make_large_events,
    redeliver_events,
    rows_of,
    run_sql,
    table,
)

# Cover every (stream, table) pair, since a failure before any commit leaves a batch partially applied.
FAILURE_POINTS = [
    ("stream_landing_ingest", "raw"),
    ("stream_landing_ingest", "quarantine"),
    ("stream_event_dedup", "events"),
    ("stream_daily_activity", "counts"),
    ("stream_daily_activity", "counted"),
    ("stream_referral_velocity", "alerts"),
    ("stream_referral_velocity", "invitations"),
    ("stream_reward_ledger", "ledger"),
    ("stream_reward_ledger", "reward_events"),
]


@pytest.fixture(scope="module")
def dealt_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Return a directory of edge-case tables, each repartitioned into three files."""
    data_dir = str(tmp_path_factory.mktemp("dealt"))
    for name in ("landing_lines", "app_events", "referrals"):
        store(
            read_table(spark, awkward_dir, name).repartition(3),
            table_path(data_dir, name),
        )
    return data_dir


@pytest.mark.parametrize(("name", "table_name"), FAILURE_POINTS)
def test_stream_recovers_from_mid_batch_failure(
    spark, awkward_dir, dealt_dir, tmp_path, stop_before_commit, name, table_name
):
    run_stream = partial(
        catalog()[name], spark, dealt_dir, str(tmp_path), batch_bytes=1
    )
    stop_before_commit(table_name, 2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()
    assert_same_table(run_stream(), run_sql(awkward_dir, sql.statement(name)))
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) >= 3


def test_event_dedup_shuffles_payloads_only_on_write(
    spark, tmp_path, nothing_is_small, bytes_moved
):
    events = make_large_events(spark, 20_000)
    job = EventDedup(spark, str(tmp_path))
    newer = redeliver_events(events.filter("event_id % 100 = 0"), -1)
    older = redeliver_events(events.filter("event_id % 100 = 1"), -2, days_later=-1)
    batches = store(events.filter("event_id < 10000")), store(
        events.filter("event_id >= 9900").union(newer).union(older)
    )

    def process_batches() -> None:
        for batch_id, batch in enumerate(batches):
            job.apply(batch, batch_id)
        store(job.read())

    assert bytes_moved(process_batches)["shuffled"] < 1.3 * 20_000 * PAYLOAD_BYTES
    assert_same_table(job.read(), events.filter("event_id % 100 != 0").union(newer))


def test_new_landing_files_are_ingested_by_next_run(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for run_id, text in (
        ("first", "header\n1,2,,,,\n"),
        ("second", "header\n1,2,,,,\nbroken on purpose\n"),
    ):
        (tmp_path / f"landing/{run_id}.csv").write_text(text)
        job = LandingIngest(spark, f"{tmp_path}/tables", run_id=run_id)
        job.catch_up(
            read_landing_files(spark, f"{tmp_path}/landing", "events", stream=True)
        )
    assert rows_of(job.raw.read(), "run_id", "event_id") == [
        ("first", 1),
        ("second", 1),
    ]
    assert rows_of(job.quarantine.read(), "line_no", "line_text", "reason") == [
        (3, "broken on purpose", "malformed")
    ]


def test_stream_preserves_line_numbers_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.csv").write_text(
        "".join(f"{line_no},2,,,,\n" for line_no in range(1, 2001))
    )
    lines = read_landing_files(spark, f"{tmp_path}/landing", "events", stream=True)
    ingested_df = LandingIngest(spark, f"{tmp_path}/tables").catch_up(lines)
    assert rows_of(ingested_df, "line_no", "event_id") == [
        (line_no, line_no) for line_no in range(2, 2001)
    ]


def test_future_dated_event_does_not_mark_subsequent_events_late(spark, tmp_path):
    job = DailyActivity(spark, str(tmp_path))
    future_event = {"event_id": 1, "event_type": "app_open", "event_at": "2099-01-01"}
    job.apply(table(spark, "app_events", future_event), 0)
    job.apply(
        table(
            spark,
            "app_events",
            future_event,
            future_event | {"event_id": 2, "event_at": "2001-01-01"},
        ),
        1,
    )
    assert rows_of(job.read(), "d", "app_opens") == [
        (date(2001, 1, 1), 1),
        (date(2099, 1, 1), 1),
    ]


def test_velocity_alert_fires_in_batch_that_reaches_threshold(spark, tmp_path):
    job = ReferralVelocity(spark, str(tmp_path), threshold=3)
    alerts_by_batch = []
    for batch_id, ids in enumerate([(1, 2, 2), (2, 3), (4,)]):
        invitations = [
            {"referral_id": n, "referrer_user_id": 9, "sent_at": f"2024-03-01 0{n}:00"}
            for n in ids
        ]
        job.apply(table(spark, "referrals", *invitations), batch_id)
        alerts_by_batch.append(rows_of(job.read(), "invites_sent", "last_sent_at"))
    assert alerts_by_batch == [
        [],
        [(3, at("2024-03-01 03:00"))],
        [(4, at("2024-03-01 04:00"))],
    ]


def test_long_running_stream_bounds_state_folders_per_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_FOLDERS_PER_PARTITION", 2)
    job = DailyActivity(spark, str(tmp_path))
    for batch_id in range(4):
        app_opens = [{"event_type": "app_open", "event_at": "2024-03-01"}] * (
            batch_id + 1
        )
        job.apply(table(spark, "app_events", *app_opens), batch_id)
    assert rows_of(job.read(), "app_opens") == [(4,)]
    assert (
        max(
            map(
                len,
                partitioned.PartitionedTable(
                    spark, f"{tmp_path}/counted"
                ).folders.values(),
            )
        )
        <= 2
    )


def test_long_running_landing_ingest_bounds_folders_per_partition(spark, tmp_path):
    job = LandingIngest(spark, str(tmp_path))
    line = {
        "feed": "events",
        "line_no": 2,
        "line_text": "1,2,,,,",
        "landed_at": "2024-07-02",
    }
    batch = store(table(spark, "landing_lines", line))
    for batch_id in range(50):
        job.apply(batch, batch_id)
        assert (
            len(job.raw.folders["2024-07-02"]) <= partitioned.MAX_FOLDERS_PER_PARTITION
        )
    assert LandingIngest(spark, str(tmp_path)).raw.read().count() == 50


def test_ledger_buffers_redemptions_until_award_and_keeps_earliest(spark, tmp_path):
    job = RewardLedger(spark, str(tmp_path))
    redemptions_by_batch = []
    for batch_id, (action, day) in enumerate(
        [("redeemed", 9), ("awarded", 1), ("redeemed", 5)]
    ):
        event = {
            "referral_id": 1,
            "user_id": 1,
            "event_type": f"reward_{action}",
            "event_at": f"2024-03-0{day}",
        }
        job.apply(table(spark, "app_events", event), batch_id)
        redemptions_by_batch.append(rows_of(job.read(), "redeemed_at"))
    assert redemptions_by_batch == [[], [(at("2024-03-09"),)], [(at("2024-03-05"),)]]
