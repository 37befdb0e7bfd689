"""The batch job: load, stage, check, build the marts, check again, and publish only on success."""

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.checks import Check, build_standard_checks
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.gate import CheckResult, run_checks
from tallyhouse.plans.loading import ingest_raw, read_exports
from tallyhouse.plans.records import RunRecords, utc_now, utc_timestamp
from tallyhouse.plans.star_schema import MARTS, RAW, STAGING
from tallyhouse.plans.warehouse import Warehouse

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"

# Maps each build step to the relations it creates.
RELATIONS_BY_STEP = {"load": RAW, "stage": STAGING, "build_marts": MARTS}


class RunFailed(RuntimeError):
    """Raised when a step of a run fails. Readers still see the previous snapshot."""

    def __init__(self, manifest: dict[str, Any]):
        super().__init__(
            "run {run_id} failed at step {failed_step}; see {log_path}".format_map(
                manifest
            )
        )
        self.manifest = manifest


class WarehouseRun:
    """A single run of the batch job over the sources returned by ``read_sources``.

    The manifest is saved after every step, so re-executing a run ID resumes an interrupted run
    at its unfinished step, restarts a failed run, and is a no-op for a published run. Steps
    fully overwrite their tables, so retries are idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str,
        read_sources: Callable[[], Mapping[str, DataFrame]],
        *,
        loaded_at: datetime | None = None,
        checks: Iterable[Check] | None = None,
    ):
        self.warehouse = warehouse
        self.run_id = run_id
        self.snapshot = warehouse.snapshot(run_id)
        self._read_sources = read_sources
        self._loaded_at = loaded_at or utc_now()
        self._checks = build_standard_checks() if checks is None else list(checks)
        self._records = RunRecords(warehouse.spark, warehouse.records_dir, run_id)

    def execute(self) -> dict[str, Any]:
        """Run the remaining steps and publish. Return the manifest, or raise ``RunFailed``."""
        manifest = self._records.read_manifest()
        if self.warehouse.is_published(self.run_id):
            return manifest
        if manifest is None or manifest["status"] == FAILED:
            manifest = {
                "run_id": self.run_id,
                "status": RUNNING,
                "started_at_utc": utc_timestamp(),
                "log_path": self._records.log_path,
                "steps": [],
            }
        for step in self.steps()[len(manifest["steps"]) :]:
            self._records.write_manifest(manifest)
            entry, error = self._attempt(step)
            manifest["steps"].append(entry)
            if entry["return_code"]:
                raise RunFailed(
                    self._close(manifest, status=FAILED, failed_step=entry["name"])
                ) from error
        manifest = self._close(manifest, status=SUCCESS)
        self.warehouse.publish(self.run_id)
        self._records.log("published")
        return manifest

    def steps(self) -> Sequence[Callable[[], dict[str, Any]]]:
        """Return the steps in execution order. Each step returns the fields for its manifest entry."""
        return (
            self.load,
            self.stage,
            self.check_staging,
            self.build_marts,
            self.check_marts,
        )

    def load(self) -> dict[str, Any]:
        """Ingest the sources into this run's raw tables."""
        raw_tables = ingest_raw(
            self.warehouse.spark,
            self._read_sources(),
            self.snapshot.raw_dir,
            self._loaded_at,
        )
        return count_rows({name: raw_tables[source] for name, source in RAW.items()})

    def stage(self) -> dict[str, Any]:
        """Define the staging views over the raw tables."""
        return {"row_count": count_rows(self.snapshot.only(STAGING))["row_count"]}

    def check_staging(self) -> dict[str, Any]:
        """Run the non-mart checks, so that bad input fails before the expensive mart build."""
        return self._check(
            [check for check in self._checks if check.relation not in MARTS]
        )

    def build_marts(self) -> dict[str, Any]:
        """Materialize the six marts."""
        self.snapshot.build_marts()
        return count_rows(self.snapshot.only(MARTS))

    def check_marts(self) -> dict[str, Any]:
        """Run the checks on the materialized marts."""
        return self._check([check for check in self._checks if check.relation in MARTS])

    def _check(self, checks: list[Check]) -> dict[str, Any]:
        results = run_checks(self.warehouse.spark, self.snapshot, checks)
        failed = [result for result in results if result.failures]
        for result in failed:
            self._records.log(f"ERROR {result}")
        return {
            "checks": [result._asdict() for result in results],
            "failed_checks": len(failed),
        }

    def _attempt(
        self, step: Callable[[], dict[str, Any]]
    ) -> tuple[dict[str, Any], Exception | None]:
        """Run a step and return its manifest entry along with the exception it raised, if any."""
        self._records.log(f"{step.__name__} started")
        start_time, error = time.monotonic(), None
        try:
            result = step()
        except Exception as exc:
            result, error = {
                "error": f"{type(exc).__name__}: {exc}".splitlines()[0]
            }, exc
            self._records.log(f"ERROR {type(exc).__name__}: {exc}")
        has_failed = error is not None or result.get("failed_checks", 0) > 0
        duration = round(time.monotonic() - start_time, 3)
        self._records.log(
            f"{step.__name__} {'failed' if has_failed else 'finished'} after {duration} s"
        )
        return {
            "name": step.__name__,
            "return_code": int(has_failed),
            "duration_seconds": duration,
            **result,
        }, error

    def _close(self, manifest: dict[str, Any], **status_fields: str) -> dict[str, Any]:
        """Write the schemas and check results of the executed steps only, then the final manifest."""
        steps = manifest["steps"]
        built_relations = [
            name
            for step in steps
            if not step["return_code"]
            for name in RELATIONS_BY_STEP.get(step["name"], ())
        ]
        self._records.write_schemas(self.snapshot.only(built_relations))
        self._records.write_results(
            CheckResult(**result) for step in steps for result in step.get("checks", ())
        )
        duration = round(sum(step["duration_seconds"] for step in steps), 3)
        manifest = {
            **manifest,
            **status_fields,
            "ended_at_utc": utc_timestamp(),
            "duration_seconds": duration,
        }
        self._records.write_manifest(manifest)
        return manifest


def count_rows(relations: Mapping[str, DataFrame]) -> dict[str, Any]:
    """Return the per-relation and total row counts for a step's manifest entry."""
    tagged_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in relations.items()
    )
    counts = dict.fromkeys(relations, 0) | dict(
        tagged_df.groupBy("name").count().collect()
    )
    return {"row_count": sum(counts.values()), "table_rows": counts}


def run_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_id: str | None = None,
    *,
    loaded_at: datetime | None = None,
    checks: Iterable[Check] | None = None,
    multiline: bool = True,
) -> dict[str, Any]:
    """Build and publish a snapshot from a directory of CSV exports; raise ``RunFailed`` on failure.

    The run ID defaults to the current UTC time, so that IDs sort chronologically.
    """
    run = WarehouseRun(
        Warehouse(spark, warehouse_dir),
        run_id or f"{utc_now():%Y%m%dT%H%M%SZ}",
        lambda: read_exports(spark, source_dir, multiline),
        loaded_at=loaded_at,
        checks=checks,
    )
    return run.execute()
