from datetime import date

import pytest

from tallyhouse.sources.partitioned import (
    IDS_PER_BLOCK_SETTING,
    PartitionedTable,
    IdRangeTable,
)
from tallyhouse.sources.tables import literal_table
from tests.support import rows_of

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))
START = [(None, None, 1), (1, FIRST, 1), (2, SECOND, 1), (3, THIRD, 1)]


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(
        spark, values, "id bigint, d date, version int"
    )


@pytest.fixture
def stored(spark, tmp_path, rows):
    table = PartitionedTable(spark, f"{tmp_path}/table", "d")
    table.append("start", rows(*START))
    return table


def test_upsert_hides_superseded_rows_until_compaction_removes_them(stored, rows):
    folders_before = stored.folders
    stored.upsert(
        "next",
        rows((1, THIRD, 2), (2, FIRST, 0), (None, None, 2), (4, THIRD, 1)),
        ["id"],
        "version",
    )
    expected = [
        (None, None, 2),
        (1, THIRD, 2),
        (2, SECOND, 1),
        (3, THIRD, 1),
        (4, THIRD, 1),
    ]
    assert rows_of(stored.read()) == expected
    assert stored.read_dates(FIRST, FIRST).isEmpty() and stored.unused_folders() == []

    stored.drop_hidden_rows()
    assert rows_of(stored.read()) == expected
    assert str(FIRST) not in stored.folders
    assert stored.folders[str(SECOND)] == folders_before[str(SECOND)]
    assert (
        f"{stored.path}/data/{folders_before[str(FIRST)][0]}/d={FIRST}"
        in stored.unused_folders()
    )


def test_superseded_row_never_reappears(stored, rows):
    for version, day in enumerate([THIRD, FIRST, THIRD], 2):
        stored.upsert(None, rows((1, day, version)), ["id"])
        assert rows_of(stored.read().filter("id = 1")) == [(1, day, version)]
    stored.replace_dates(None, rows(), THIRD)
    assert rows_of(stored.read()) == [START[0], START[2]]


def test_sparse_upsert_writes_only_updated_rows(spark, tmp_path, setting):
    setting(IDS_PER_BLOCK_SETTING, "1000")
    table = IdRangeTable(spark, str(tmp_path), "id")
    ids = spark.range(10_000)
    table.append(None, ids.selectExpr("id", "1 AS version"))
    table.upsert(
        None,
        ids.filter("id % 50 = 0").selectExpr("id", "2 AS version"),
        ["id"],
        "version",
    )
    assert spark.read.parquet(f"{tmp_path}/data").count() == 10_200
    totals = table.read().selectExpr("count(*)", "count(DISTINCT id)", "sum(version)")
    assert rows_of(totals) == [(10_000, 10_000, 10_200)]


def test_replace_dates_clears_dates_without_rows_and_preserves_dates_out_of_range(
    stored, rows
):
    stored.replace_dates(None, rows((8, THIRD, 2), (9, FIRST, 2)), SECOND)
    assert rows_of(stored.read()) == [(None, None, 1), (1, FIRST, 1), (8, THIRD, 2)]


def test_append_is_idempotent_per_load_id(spark, stored, rows):
    for load_id in ("start", 0, 0, "start"):
        PartitionedTable(spark, stored.path).append(load_id, rows((9, FIRST, 1)))
    reopened = PartitionedTable(spark, stored.path)
    assert reopened.loads == ["start"]
    assert rows_of(reopened.read()) == [*START, (9, FIRST, 1)]


def test_interrupted_load_leaves_table_unchanged(
    spark, stored, rows, stop_before_commit
):
    stop_before_commit("table", 2)
    with pytest.raises(OSError):
        stored.append("next", rows((9, FIRST, 1)))
    reopened = PartitionedTable(spark, stored.path)
    assert rows_of(reopened.read()) == START
    reopened.append("next", rows((9, FIRST, 1)))
    assert rows_of(reopened.read()) == [*START, (9, FIRST, 1)]


def test_reader_has_snapshot_isolation_and_stale_writer_is_rejected(
    spark, stored, rows
):
    snapshot_df = stored.read()
    stale_writer = PartitionedTable(spark, stored.path)
    stored.replace_all(None, rows())
    assert stored.read().isEmpty()
    assert rows_of(snapshot_df) == START
    with pytest.raises(FileExistsError):
        stale_writer.append("late", rows((9, FIRST, 1)))


def test_compaction_merges_fragmented_partitions(stored, rows):
    stored.append("next", rows((9, FIRST, 1)))
    stored.compact(max_folders=1)
    assert set(map(len, stored.folders.values())) == {1}
    assert rows_of(stored.read()) == [*START, (9, FIRST, 1)]


def test_id_range_table_reads_only_matching_blocks(spark, tmp_path, rows, setting):
    setting(IDS_PER_BLOCK_SETTING, "2")
    IdRangeTable(spark, str(tmp_path), "id").append(None, rows(*START))
    setting(IDS_PER_BLOCK_SETTING, "1000")
    pruned_df = IdRangeTable(spark, str(tmp_path), "id").read_beside(
        rows((3, None, None))
    )
    assert rows_of(pruned_df) == START[2:]


def test_sparse_ids_produce_few_blocks(spark, tmp_path):
    table = IdRangeTable(spark, str(tmp_path), "id")
    table.append(None, spark.range(5000).selectExpr("xxhash64(id) AS id"))
    assert 1 < len(table.folders) <= 6
    assert table.read().count() == 5000
