import json
import os
from collections.abc import Callable, Iterator

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.files import Journal
from tests.awkward import write_edge_case_folder
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.maxMetadataStringLength": "500",
            # Use a zone with daylight saving time, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sample datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(setting):
    """Disable automatic broadcast joins so that every join uses its large-table strategy."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def logged_events(spark, tmp_path_factory):
    """Return a function that runs an action and returns its Spark event log entries."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm

    def capture_events(action: Callable[[], object]) -> list[dict]:
        log_dir = tmp_path_factory.mktemp("events")
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return [json.loads(line) for line in (log_dir / "log").read_text().splitlines()]

    return capture_events


@pytest.fixture
def bytes_moved(logged_events):
    """Return a function that runs an action and reports its tasks' shuffle write, output and result bytes."""

    def measure(action: Callable[[], object]) -> dict[str, int]:
        tasks = [
            event["Task Metrics"]
            for event in logged_events(action)
            if "Task Metrics" in event
        ]
        return {
            "shuffled": sum(
                task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
            ),
            "written": sum(task["Output Metrics"]["Bytes Written"] for task in tasks),
            "returned": sum(task["Result Size"] for task in tasks),
        }

    return measure


@pytest.fixture
def rows_scanned(logged_events):
    """Return a function that runs an action and uses the event log to count the rows scanned from a table."""

    def find_scan_metric_ids(node: dict, table: str) -> Iterator[int]:
        if table in node["metadata"].get("Location", ""):
            yield from (
                m["accumulatorId"]
                for m in node["metrics"]
                if m["name"] == "number of output rows"
            )
        for child in node["children"]:
            yield from find_scan_metric_ids(child, table)

    def measure(table: str, action: Callable[[], object]) -> int:
        events = logged_events(action)
        ids = {
            acc_id
            for e in events
            if "sparkPlanInfo" in e
            for acc_id in find_scan_metric_ids(e["sparkPlanInfo"], table)
        }
        tasks = [e["Task Info"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
        return sum(
            int(metric["Update"])
            for task in tasks
            for metric in task["Accumulables"]
            if metric["ID"] in ids
        )

    return measure


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes a given table commit fail once, after its data files are written."""
    original_append = Journal.append

    def inject_failure(table_name: str, commit_no: int) -> None:
        def failing_append(journal, record, after):
            if (
                journal.folder.path.endswith(f"/{table_name}/journal")
                and after["number"] + 1 == commit_no
            ):
                monkeypatch.setattr(Journal, "append", original_append)
                raise OSError("stopped by the test")
            return original_append(journal, record, after)

        monkeypatch.setattr(Journal, "append", failing_append)

    return inject_failure
