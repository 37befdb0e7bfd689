"""Test that cleaning, patching and comparing tables avoid shuffling unchanged rows."""

import pytest

from tallyhouse.operators import deliveries
from tallyhouse.operators.cleanup import cleaned, screen
from tallyhouse.sources.patches import Patch
from tallyhouse.sources.tables import read_table, store
from tests.support import (
    PAYLOAD_BYTES,
    assert_same_table,
    make_large_events,
    redeliver_events,
    rows_of,
)

EVENT_COUNT = 10_000


def test_cleaning_large_log_avoids_shuffling_most_payloads(
    spark, tmp_path, bytes_moved
):
    events = make_large_events(spark, EVENT_COUNT)
    updates = redeliver_events(events.filter("event_id % 100 = 0"), -1)
    event_log = store(events.union(updates))
    io_metrics = bytes_moved(
        lambda: store(cleaned(event_log, "app_events"), str(tmp_path))
    )
    assert io_metrics["shuffled"] < EVENT_COUNT * PAYLOAD_BYTES / 10
    assert_same_table(
        spark.read.parquet(str(tmp_path)),
        events.filter("event_id % 100 != 0").union(updates),
    )


@pytest.mark.parametrize(
    ("source", "words"),
    [("app_events", 2**20), ("app_events", 1), ("purchases", 2**20)],
)
def test_key_filter_does_not_change_screening_results(
    spark, awkward_dir, monkeypatch, source, words
):
    df = read_table(spark, awkward_dir, source)
    unfiltered = screen(df, source)
    monkeypatch.setattr(deliveries, "SHUFFLE_WHOLE_BYTES", 0)
    monkeypatch.setattr("tallyhouse.sources.key_filter.FILTER_WORDS", words)
    assert_same_table(screen(df, source), unfiltered)


def test_reading_patched_table_does_not_shuffle_base(
    spark, tmp_path, nothing_is_small, bytes_moved
):
    events = make_large_events(spark, EVENT_COUNT)
    patch = Patch(spark, f"{tmp_path}/patched")
    store(events.filter("event_id >= 500"), f"{tmp_path}/base")
    updates = redeliver_events(events.filter("event_id % 100 = 0"), -1)
    patch.write(f"{tmp_path}/base", "event_id", updates, updates)
    assert (
        bytes_moved(lambda: store(patch.read(spark.read)))["shuffled"]
        < EVENT_COUNT * PAYLOAD_BYTES / 10
    )
    assert_same_table(
        patch.read(spark.read),
        events.filter("event_id >= 500 AND event_id % 100 != 0").union(updates),
    )


def test_tables_with_same_base_are_compared_on_patched_keys_only(
    spark, tmp_path, nothing_is_small
):
    events = make_large_events(spark, 5)
    for name in ("base", "other"):
        store(events.filter("event_id < 4"), f"{tmp_path}/{name}")
    first_patch = Patch(spark, f"{tmp_path}/first")
    second_patch = Patch(spark, f"{tmp_path}/second")
    updates = redeliver_events(events.filter("event_id IN (1, 4)"), -1)
    first_patch.write(f"{tmp_path}/base", "event_id", updates, updates)
    second_patch.write(
        first_patch.table_path,
        "event_id",
        events.filter("event_id IN (2, 4)"),
        events.limit(0),
    )

    def collect_diff(patch: Patch, baseline: str) -> list[list[tuple]]:
        return [
            rows_of(df, "event_id", "user_id")
            for df in patch.unshared_rows(f"{tmp_path}/{baseline}")
        ]

    assert collect_diff(first_patch, "base") == [[(1, 1)], [(1, -1), (4, -1)]]
    assert collect_diff(second_patch, "first") == [
        [(1, -1), (2, 2), (4, -1)],
        [(1, -1)],
    ]
    assert second_patch.unshared_rows(f"{tmp_path}/other") is None
