"""Artifacts written by each warehouse run: manifest, log, check results and schema snapshot.

``sources.run_files`` loads a directory of these artifacts into the tables used by the run reports.
"""

import json
import logging
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.gate import CheckResult
from tallyhouse.sources.files import Location

logger = logging.getLogger(__name__)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the warehouse."""
    return datetime.now(UTC).replace(tzinfo=None)


def utc_timestamp() -> str:
    """Return the current UTC time in the ISO 8601 format used in run artifacts."""
    return f"{utc_now().isoformat()}Z"


class RunRecords:
    """Reads and writes the artifacts of one run. File names include the run ID to keep runs isolated."""

    def __init__(self, spark: SparkSession, folder: str, run_id: str):
        self._folder = Location(spark, folder)
        self._run_id = run_id
        self._log = self._folder / f"run_{run_id}.log"
        self.log_path = self._log.path

    def log(self, message: str) -> None:
        """Append a line to the run log, which persists across restarts."""
        logger.info("run %s: %s", self._run_id, message)
        existing_log = self._log.read_text() if self._log.exists() else ""
        self._log.write_text(f"{existing_log}{utc_timestamp()} {message}\n")

    def read_manifest(self) -> dict[str, Any] | None:
        """Return the manifest, or None if it is missing or was truncated by an interrupted write."""
        manifest_file = self._artifact("manifest")
        try:
            return (
                json.loads(manifest_file.read_text())
                if manifest_file.exists()
                else None
            )
        except json.JSONDecodeError:
            return None

    def write_manifest(self, manifest: Mapping[str, Any]) -> None:
        """Overwrite the manifest."""
        self._write("manifest", manifest)

    def write_results(self, check_results: Iterable[CheckResult]) -> None:
        """Write the check results, overwriting those of any previous attempt."""
        results = [
            {
                "unique_id": f"test.tallyhouse.{check.check_type}_{check.relation}_{check.column_name}",
                "status": check.status,
                "failures": check.failures,
                "execution_time": check.seconds,
                "message": str(check) if check.failures else "",
            }
            for check in check_results
        ]
        self._write(
            "results",
            {"metadata": {"generated_at": utc_timestamp()}, "results": results},
        )

    def write_schemas(self, relations: Mapping[str, DataFrame]) -> None:
        """Write a schema snapshot of the relations. Names not qualified as ``schema.table`` default to 'main'."""
        schemas: dict[str, dict[str, list]] = {}
        for name, df in relations.items():
            schema, _, table = name.rpartition(".")
            schemas.setdefault(schema or "main", {})[table] = [
                {
                    "column": field.name,
                    "type": field.dataType.simpleString(),
                    "nullable": "YES" if field.nullable else "NO",
                }
                for field in df.schema
            ]
        self._write("schema", {"captured_at_utc": utc_timestamp(), "schemas": schemas})

    def _artifact(self, artifact_type: str) -> Location:
        return self._folder / f"{artifact_type}_{self._run_id}.json"

    def _write(self, artifact_type: str, payload: Mapping[str, Any]) -> None:
        self._artifact(artifact_type).write_text(json.dumps(payload, indent=1))
