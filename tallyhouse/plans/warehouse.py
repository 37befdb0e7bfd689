"""A directory of immutable snapshots, one of which is current::

<root>/runs/<run id>/    a snapshot: a data directory with the six raw tables and the six marts
<root>/landed/           raw tables and quarantined records from landed files
<root>/records/          every run's manifest, log, check results and schemas
<root>/releases/         one record per published run; the latest is current
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.checks import Check
from tallyhouse.operators.runs import compute_row_count_deltas, parse_run_steps
from tallyhouse.plans.gate import run_checks
from tallyhouse.plans.records import utc_timestamp
from tallyhouse.plans.star_schema import StoredStarSchema, get_view_names
from tallyhouse.session import map_concurrently
from tallyhouse.sources.files import Journal, Location
from tallyhouse.sources.run_files import read_run_artifacts, read_run_logs
from tallyhouse.sources.tables import store, table_path

RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

# Plan nodes for TRANSFORM, reflect, java_method and try_reflect, which let a query execute arbitrary code.
CODE_EXECUTION_NODES = {"ScriptTransformation", "CallMethodViaReflection", "TryReflect"}


class NoSnapshot(LookupError):
    """Raised when there is no published snapshot and no default snapshot."""


class ChecksFailed(RuntimeError):
    """Raised when failed checks prevent a snapshot from being published."""


class Warehouse:
    """A snapshot store. Readers see only published runs, and one release record switches all tables atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.records_dir = f"{root}/records"
        self._releases = Journal(Location(spark, f"{root}/releases"))

    def snapshot(self, run_id: str) -> StoredStarSchema:
        """Return a run's snapshot, whether or not it is published."""
        if not RUN_ID_PATTERN.fullmatch(run_id):
            raise ValueError(
                f"a run id may hold only letters, digits, '_', '.' and '-': {run_id!r}"
            )
        run_dir = f"{self.root}/runs/{run_id}"
        return StoredStarSchema(self.spark, raw_dir=run_dir, marts_dir=run_dir)

    def draft(self, run_id: str) -> StoredStarSchema:
        """Return a run's snapshot for writing. The run must never have been published."""
        if self.is_published(run_id):
            raise FileExistsError(f"run {run_id} is already published")
        return self.snapshot(run_id)

    def releases(self) -> list[dict[str, Any]]:
        """Return all release records, oldest first."""
        return self._releases.records()

    def is_published(self, run_id: str) -> bool:
        """Return whether a run has ever been published, after which its tables must not change."""
        return any(release["run_id"] == run_id for release in self.releases())

    def current_run(self) -> str | None:
        """Return the ID of the run currently served to readers, if any."""
        release = self._releases.last()
        return release["run_id"] if release else None

    def current(self, default_run: str | None = None) -> StoredStarSchema:
        """Return the current snapshot. Reuse it to keep related reads consistent if another run is published."""
        run_id = self.current_run() or default_run
        if run_id is None or not self.snapshot(run_id).available():
            raise NoSnapshot(
                f"{self.root} has no published snapshot and no default one"
            )
        return self.snapshot(run_id)

    def publish(self, run_id: str) -> None:
        """Make a run current. Republishing an earlier run rolls back to it."""
        if not self.snapshot(run_id).available():
            raise NoSnapshot(f"run {run_id} has stored no tables")
        self._releases.append(
            {"run_id": run_id, "published_at_utc": utc_timestamp()},
            after=self._releases.last(),
        )

    def publish_marts(
        self, run_id: str, marts: Mapping[str, DataFrame], checks: Iterable[Check] = ()
    ) -> None:
        """Write externally built marts, run checks on the written tables, and publish if all pass."""
        snapshot = self.draft(run_id)
        map_concurrently(
            self.spark, lambda name: snapshot.store_mart(name, marts[name]), marts
        )
        failed = [
            str(result)
            for result in run_checks(self.spark, snapshot, checks)
            if result.failures
        ]
        if failed:
            raise ChecksFailed("; ".join(failed))
        self.publish(run_id)

    def run_report(self) -> DataFrame:
        """Return one row per run and executed step, based on the stored manifests and the current release."""
        return parse_run_steps(read_run_artifacts(self.spark, self.records_dir)).select(
            "run_id",
            "step_no",
            F.col("step_name").alias("step"),
            "row_count",
            "failed_checks",
            F.when(F.col("return_code") == 0, "success")
            .when(F.col("return_code") != 0, "failed")
            .alias("step_status"),
            F.col("status").alias("run_status"),
            F.col("run_id").eqNullSafe(self.current_run()).alias("is_current"),
        )

    def row_count_report(self) -> DataFrame:
        """Return each table's row count deltas between runs, using only the manifests."""
        return compute_row_count_deltas(
            read_run_artifacts(self.spark, self.records_dir)
        )

    def collect_records(self, data_dir: str) -> None:
        """Write all run artifacts and logs to the ``run_artifacts`` and ``run_logs`` tables in ``data_dir``."""
        store(
            read_run_artifacts(self.spark, self.records_dir),
            table_path(data_dir, "run_artifacts"),
        )
        store(
            read_run_logs(self.spark, self.records_dir),
            table_path(data_dir, "run_logs"),
        )

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Any] | Sequence[Any] | None = None,
        default_run: str | None = None,
    ) -> DataFrame:
        """Run a query against the current snapshot, binding ``:name`` or ``?`` parameters as values.

        Non-query statements, and queries that call scripts or Java methods, are rejected before execution.
        The snapshot's relations are registered as temporary views, with raw tables named like ``raw_purchases``.
        """
        try:
            self.spark._jsparkSession.sessionState().sqlParser().parseQuery(
                statement.strip().rstrip(";")
            )
        except ParseException as error:
            raise ValueError(
                f"only a valid, read-only query can be run: {error}"
            ) from error
        snapshot = self.current(default_run)
        # Loading a large table lists all its files, so load only the tables the statement might reference.
        tokens = set(
            re.findall(
                r"\w+", f"{statement} {parameters}".lower().replace("raw.", "raw_")
            )
        )
        referenced_relations = {
            name for name in snapshot if get_view_names(name) & tokens
        }
        # Drop stale views so that a table missing from this snapshot cannot resolve to another snapshot's data.
        for view in {
            view for name in referenced_relations for view in get_view_names(name)
        }:
            self.spark.catalog.dropTempView(view)
        snapshot.create_views(referenced_relations.intersection(snapshot.available()))
        sql_args = (
            dict(parameters)
            if isinstance(parameters, Mapping)
            else list(parameters or ())
        )
        result = self.spark.sql(statement, args=sql_args or None)
        if unsafe_nodes := CODE_EXECUTION_NODES.intersection(
            _iter_plan_node_names(result)
        ):
            raise ValueError(
                f"only a read-only query can be run, and this one has a {min(unsafe_nodes)}"
            )
        return result


def _iter_plan_node_names(df: DataFrame) -> Iterator[str]:
    """Iterate over the names of all operators and expressions in the analyzed plan, including subqueries."""

    def seq_to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    plans, expressions = [df._jdf.queryExecution().analyzed()], []
    for plan in plans:
        plans += seq_to_list(plan.children()) + seq_to_list(plan.subqueries())
        expressions += seq_to_list(plan.expressions())
    for expression in expressions:
        expressions += seq_to_list(expression.children())
    return (node.nodeName() for node in plans + expressions)
