import json

from tallyhouse.operators import drift, runs
from tests.support import rows_of, table


def make_artifacts(spark, **bodies_by_kind):
    """Build run artifacts from a list of JSON documents or raw strings per kind, deriving run IDs from list indexes."""
    rows = [
        {
            "run_id": f"r{index:02}",
            "kind": kind,
            "body": body if isinstance(body, str) else json.dumps(body),
        }
        for kind, bodies in bodies_by_kind.items()
        for index, body in enumerate(bodies)
    ]
    return table(spark, "run_artifacts", *rows)


def snapshot(*columns: str) -> dict:
    entries = [
        dict(zip(("column", "type", "nullable"), [*column.split(), "YES"]))
        for column in columns
    ]
    return {"schemas": {"main": {"t": entries}}}


def test_run_history_reads_only_valid_json_objects(spark):
    # All but the first two bodies are intentionally invalid.
    bodies = [
        '{"status": "success"}',
        '{"duration_seconds": "long", "status": "failed"}',
        '{"status": "success"',
        '{"status": "success", "steps": [{"name": "a"}',
        '{"status": "success"} trailing',
        '{"status": "success",}',
        '{"duration_seconds": NaN, "status": "success"}',
        "{'status': 'success'}",
        '[{"status": "success"}]',
        '"text"',
        "",
    ]
    history = runs.run_history(make_artifacts(spark, manifest=bodies), recent=10)
    assert rows_of(history, "run_id", "status", "run_seconds", "is_recent") == [
        ("r00", "success", None, False),
        ("r01", "failed", None, True),
    ]


def test_schema_drift_counts_type_change_in_all_categories_and_ignores_column_order(
    spark,
):
    schemas = [
        snapshot("a INT", "b INT"),
        snapshot("b INT", "a INT"),
        snapshot("b INT", "a TEXT"),
        {},
        snapshot(),
    ]
    summary = drift.summarize_schema_drift(
        make_artifacts(spark, schema=schemas, manifest=["unreadable"] * 5)
    )
    assert rows_of(summary) == [("r02", "r01", "main.t", 1, 1, 1)]


def test_step_regression_uses_median_baseline_and_requires_minimum_history(spark):
    durations = [1, 2, 3, 4, 50, 6, 7.1]
    manifests = [
        {"steps": [{"name": "load", "return_code": 0, "duration_seconds": s}]}
        for s in durations
    ]
    results = runs.detect_step_duration_regressions(
        make_artifacts(spark, manifest=manifests)
    )
    assert rows_of(results, "baseline_seconds", "is_regression") == [
        *[(None, False)] * 5,
        (3, False),
        (3.5, True),
    ]


def test_filtering_check_results_preserves_result_numbers(spark):
    entries = [
        ("model.p.a", "success"),
        ("test.p.b.1f", "fail"),
        ("test.p.c.2e", "pass"),
    ]
    artifacts = make_artifacts(
        spark,
        results=[
            {"results": [{"unique_id": name, "status": s} for name, s in entries]}
        ],
    )
    assert rows_of(runs.check_results(artifacts), "result_no", "name") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert rows_of(
        runs.check_results(artifacts, ["test"], ["fail", "success"]), "result_no"
    ) == [(2,)]
    assert rows_of(
        runs.check_results(artifacts, unique_ids=["test.p.c.2e"]), "result_no"
    ) == [(3,)]


def test_log_search_is_literal_and_blank_query_matches_all_lines(spark):
    texts = {"empty": "", "blank": "\n", "mixed": "a.c\r\n\rabc\n"}
    logs = table(
        spark,
        "run_logs",
        *[{"run_id": run_id, "log_text": text} for run_id, text in texts.items()],
    )
    assert rows_of(runs.search_logs(logs, " ")) == [
        ("blank", 1, ""),
        ("mixed", 1, "a.c"),
        ("mixed", 2, ""),
        ("mixed", 3, "abc"),
    ]
    assert rows_of(runs.search_logs(logs, " A.C ")) == [("mixed", 1, "a.c")]


def test_json_body_with_trailing_content_is_rejected(spark):
    # All but the first two bodies are intentionally malformed.
    suffixes = ["", " \n", ',"steps":[]', ',"complete":true}', ",{}", ",1]", "}", " {}"]
    valid_json = '{"status":"success"}'
    rows = [
        {"run_id": str(n), "kind": "manifest", "body": valid_json + suffix}
        for n, suffix in enumerate(suffixes)
    ]
    assert rows_of(
        runs.parse_run_steps(table(spark, "run_artifacts", *rows)), "run_id"
    ) == [("0",), ("1",)]
