import csv
import json
import os
import random
from datetime import UTC

import pytest

from tallyhouse.functions.parsing import checked_cast
from tallyhouse.operators.landing import with_line_numbers
from tallyhouse.plans import loading
from tallyhouse.queries.warehouse import stg_events_from_csv
from tallyhouse.sources import tables
from tallyhouse.sources.csv_files import read_csv, read_landing_files
from tallyhouse.sources.files import Journal, Location
from tallyhouse.sources.run_files import (
    read_contracts,
    read_run_artifacts,
    read_run_logs,
)
from tallyhouse.sources.schemas import DOUBLE, TIME
from tests.support import assert_same_table, at, rows_of, table, write_data_folder

EVENT_HEADER = "event_id,user_id,event_type,event_at,referral_id,metadata_json\n"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " x ",
        "\\",
        'a\\"b',
        '"',
        '""',
        "#x",
        "\x00",
        "\ufeff",
        "null",
        '😀,"' * 20_000,
    ]
    rows = [
        {
            "event_type": text,
            "metadata_json": text,
            "event_at": "2024-03-10 02:30:00.000001",
        }
        for text in texts
    ]
    events = table(
        spark, "app_events", *rows, {"event_id": 2**63 - 1, "event_at": "0001-01-01"}
    ).coalesce(1)
    loading.export_sources(spark, {"app_events": events}, str(tmp_path))
    assert_same_table(
        loading.read_export(spark, str(tmp_path), "app_events"),
        events.drop("_ingested_at"),
    )


def test_csv_round_trip_writes_far_fewer_bytes_than_raw_text(
    spark, tmp_path, bytes_moved
):
    metadata = '{"screen":"home",\n"note":"' + "made up, " * 20 + '"}'
    data_dir = write_data_folder(
        tmp_path / "data", app_events=[{"metadata_json": metadata}] * 5000
    )
    io_metrics = bytes_moved(
        lambda: stg_events_from_csv(spark, data_dir, f"{tmp_path}/out")
    )
    assert io_metrics["written"] < 5000 * len(metadata) / 4
    events = tables.read_table(spark, data_dir, "app_events")
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/out"), events.drop("_ingested_at")
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_single_file_export_maps_columns_by_header_name(spark, tmp_path, multiline):
    with open(tmp_path / "schools.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [
                [
                    "extra no.",
                    "created_at",
                    "name",
                    "school_id",
                    "address",
                    "city",
                    "state",
                    "zip_code",
                ],
                [
                    "x",
                    "2024-01-02 03:04:05",
                    'The "Oak" School',
                    7,
                    "1 Main St, Rear",
                    "",
                    "MA",
                    "01234",
                ],
            ]
        )
    assert rows_of(loading.read_export(spark, str(tmp_path), "schools", multiline)) == [
        (
            7,
            'The "Oak" School',
            "1 Main St, Rear",
            None,
            "MA",
            "01234",
            at("2024-01-02 03:04:05"),
            "x",
        )
    ]


def test_multiline_csv_is_read_across_multiple_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(['"', ",", "\n", "\r\n", "a", "é "], k=rng.randint(1, 40)))
        for _ in range(400)
    ]
    records = [
        (f"{n:03}", text, texts[n - 1])
        for n, text in enumerate([*texts, "over many splits\n" * 300])
    ]
    with open(tmp_path / "one.csv", "w", newline="") as file:
        csv.writer(file).writerows([("n", "a", "b"), *records])
    assert spark.read.text(f"{tmp_path}/one.csv").rdd.getNumPartitions() > 20
    assert rows_of(read_csv(spark, f"{tmp_path}/one.csv")) == records


@pytest.mark.parametrize("bytes_per_task", [7, 150, 10**6])
def test_read_csv_handles_partitions_with_splits_from_multiple_files(
    spark, tmp_path, setting, bytes_per_task
):
    setting("spark.sql.files.maxPartitionBytes", str(bytes_per_task))
    setting("spark.sql.files.openCostInBytes", "0")
    setting("spark.sql.files.minPartitionNum", "1")
    setting("spark.sql.files.maxPartitionNum", "5")
    records = [(f"{n:02}", '1,"2"\n\n' * (n % 4) + "end") for n in range(60)]
    for name, file_records in {
        "a": records[:7],
        "b": [],
        "c": records[7:40],
        "d": records[40:],
    }.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([("n", "text"), *file_records])
    assert rows_of(read_csv(spark, str(tmp_path))) == records


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="header .* is not a valid"):
        read_csv(spark, str(tmp_path)).collect()


def test_read_csv_supports_schema_inference(spark, tmp_path):
    (tmp_path / "t.csv").write_text("n,x\n1,2.5\n")
    assert read_csv(spark, f"{tmp_path}/t.csv", infer=True).dtypes == [
        ("n", "int"),
        ("x", "double"),
    ]


@pytest.mark.parametrize(
    "line",
    ["1,2.7,,,,", "1,2,,2024-02-30 00:00:00,,", "1,2,,", "1,2,,,,,x", '1,2,a"b,,,'],
)
def test_malformed_record_fails_load(spark, tmp_path, line):
    (tmp_path / "events.csv").write_text(EVENT_HEADER + line)
    events = loading.read_export(spark, str(tmp_path), "app_events")
    with pytest.raises(Exception, match="is not a valid|MALFORMED|FAILED_READ_FILE"):
        events.collect()


# These values are intentionally malformed.
MALFORMED_TIMESTAMPS = [
    "2024",
    "2024-03",
    "2024-03-01",
    "2024-03-01 23:00",
    "2024-03-01T23:00:00-08:00",
]
MALFORMED_PRICES = ["NaN", "Infinity", "1e999", "1.5d", "0x1p3"]


@pytest.mark.parametrize("text", MALFORMED_TIMESTAMPS + MALFORMED_PRICES)
def test_checked_cast_rejects_malformed_timestamps_and_prices(spark, text):
    cast_expr = checked_cast("text", TIME if text in MALFORMED_TIMESTAMPS else DOUBLE)
    with pytest.raises(Exception, match="is not a valid"):
        tables.literal_table(spark, [[text]], "text string").select(cast_expr).collect()


def test_checked_cast_accepts_fractional_seconds_and_scientific_notation(spark):
    raw_df = tables.literal_table(
        spark, [("2024-03-01T23:00:00.25", "-1.5E-4")], "time string, price string"
    )
    parsed_df = raw_df.select(checked_cast("time", TIME), checked_cast("price", DOUBLE))
    assert rows_of(parsed_df) == [(at("2024-03-01 23:00:00.25"), -0.00015)]


def test_missing_export_fails_before_loading(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="schools.csv"):
        loading.read_exports(spark, str(tmp_path))


def test_store_overwrites_all_partitions(spark, tmp_path, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    tables.store(spark.range(5).selectExpr("id AS part", "id"), str(tmp_path), "part")
    assert rows_of(
        tables.store(
            spark.range(1).selectExpr("id AS part", "9 AS id"), str(tmp_path), "part"
        )
    ) == [(0, 9)]


def test_store_refuses_to_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            tables.store(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scratch_tables_use_shared_dir_and_are_deleted_on_exit(
    spark, tmp_path, setting
):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting("spark.checkpoint.dir", tmp_path.as_uri())
    with tables.Scratch(spark) as scratch:
        materialized_df = scratch.keep(spark.range(3))
        assert materialized_df.count() == 3
        assert all(
            file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
        )
    assert list(tmp_path.iterdir()) == []


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(tables, "SHARED_FOLDER_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        tables.shared_folder(spark)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError):
        tables.collect_bounded(spark.range(4), limit=3)


def test_journal_rejects_conflicting_append(spark, tmp_path):
    journal = Journal(Location(spark, str(tmp_path)))
    first = journal.append({"who": "a"}, after=None)
    journal.append({"who": "b"}, after=first)
    with pytest.raises(FileExistsError):
        journal.append({"who": "c"}, after=first)
    assert [record["who"] for record in journal.records()] == ["a", "b"]


def test_landing_files_are_read_as_numbered_lines(spark, tmp_path):
    landed_at = at("2024-03-10 07:30")
    (tmp_path / "a.csv").write_bytes(b"header\r\n\r\nlast\r\n")
    os.utime(tmp_path / "a.csv", (landed_at.replace(tzinfo=UTC).timestamp(),) * 2)
    lines = with_line_numbers(read_landing_files(spark, str(tmp_path), "events"))
    assert rows_of(lines, "line_no", "line_text", "landed_at") == [
        (1, "header", landed_at),
        (2, "", landed_at),
        (3, "last", landed_at),
    ]


def test_landing_file_line_numbers_are_consecutive_across_splits(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "a.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    lines = read_landing_files(spark, str(tmp_path), "events")
    assert lines.select("split_start").distinct().count() > 10
    assert rows_of(with_line_numbers(lines), "line_no", "line_text") == [
        (n, str(n)) for n in range(1, 3001)
    ]


def test_reads_contracts_from_json(spark, tmp_path):
    contract = {
        "name": "stg_users",
        "sla": {"min_rows": 5},
        "critical_tests": ["unique(user_id)"],
    }
    (tmp_path / "terms.json").write_text(
        json.dumps({"contracts": [contract]}, indent=2)
    )
    expected = table(spark, "data_contracts", contract | {"name": "stg_app_users"})
    assert (
        read_contracts(spark, f"{tmp_path}/terms.json").collect() == expected.collect()
    )


def test_run_file_readers_support_custom_prefixes(spark, tmp_path):
    for name in ("job_7.json", "job_7.log", "checked_7.json", "other_7.json"):
        (tmp_path / name).write_text(f"{name}\n")
    artifacts = read_run_artifacts(
        spark, str(tmp_path), {"manifest": "job", "results": "checked"}
    )
    assert rows_of(artifacts.drop("file_name")) == [
        ("7", "manifest", "job_7.json\n"),
        ("7", "results", "checked_7.json\n"),
    ]
    assert rows_of(read_run_logs(spark, str(tmp_path), "job")) == [("7", "job_7.log\n")]
