import pytest

from tallyhouse.cli import main
from tallyhouse.plans.loading import export_sources
from tallyhouse.queries import catalog
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.tables import read_sources
from tallyhouse.streaming.ingest import EventDedup
from tests.support import rows_of, write_data_folder

NEXT_YEAR = ["--window", "2025-01-01", "2025-12-31"]


def test_cli_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args, exit_code: int = 0) -> str:
        assert main([str(arg) for arg in args], spark) == exit_code
        return "".join(capsys.readouterr())

    input_dir = write_data_folder(
        tmp_path / "data",
        app_users=[{"school_id": 1, "email": "someone@example.test"}],
        app_events=[
            {"user_id": 1, "event_type": "app_open", "event_at": f"2025-03-0{day}"}
            for day in (1, 2)
        ],
    )
    exports = tmp_path / "exports"
    warehouse = tmp_path / "warehouse"
    raw = tmp_path / "warehouse/runs/b"
    export_sources(spark, read_sources(spark, input_dir), str(exports))

    assert "failed at step check_staging" in run_cli(
        "run", exports, warehouse, "--run-id", "a", exit_code=1
    )
    assert "run b is published" in run_cli(
        "run", exports, warehouse, "--run-id", "b", *NEXT_YEAR
    )
    assert "in_window" in run_cli("gate", raw, tmp_path / "results", "b", exit_code=1)
    assert "someone@" in run_cli(
        "sql",
        warehouse,
        "SELECT * FROM dim_user WHERE user_id = :id",
        "--bind",
        "id",
        1,
    )
    assert "read-only" in run_cli("sql", warehouse, "DELETE FROM dim_user", exit_code=2)

    assert "check_marts" in run_cli(
        "runs", warehouse, "--collect-into", tmp_path / "ops"
    )
    assert "in_window(stg_app_events.event_at)" in run_cli(
        "query", "log_search", tmp_path / "ops"
    )
    run_cli(
        "query",
        "daily_activity",
        warehouse,
        "--start",
        "2025-03-02",
        "--save",
        tmp_path / "daily.csv",
    )
    assert rows_of(read_csv(spark, f"{tmp_path}/daily.csv")) == [
        ("2025-03-02", "1", "0", "0")
    ]

    run_cli("stream", "event_dedup", raw / "app_events.parquet", tmp_path / "events")
    assert EventDedup(spark, f"{tmp_path}/events").read().count() == 2

    (tmp_path / "requests.csv").write_text("user_id,email\n,someone@example.test\n")
    run_cli("erase", raw, tmp_path / "events", "--requests", tmp_path / "requests.csv")
    assert EventDedup(spark, f"{tmp_path}/events").read().isEmpty()


def test_help_lists_every_query_with_its_summary(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = "".join(capsys.readouterr().out.split())
    for name, query in catalog().items():
        summary = query.__doc__.splitlines()[0]
        assert name + summary.replace(" ", "") in help_text
