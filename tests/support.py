"""Helpers for building test tables and comparing results. All test people, schools and addresses are fictional."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import INGESTED_AT, TABLES, TIME

DEFAULT_INGESTED_AT = "2024-07-01"
PAYLOAD_BYTES = 1024


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table from partial rows, with sequential IDs, parsed timestamp strings and null defaults."""
    schema = TABLES[name]
    defaults = {INGESTED_AT: DEFAULT_INGESTED_AT} if INGESTED_AT in schema.names else {}
    records = []
    for row_id, row in enumerate(rows, 1):
        record = {**defaults, **({schema.names[0]: row_id} if defaults else {}), **row}
        time_cols = [
            key
            for key, value in record.items()
            if schema[key].dataType == TIME and isinstance(value, str)
        ]
        records.append(record | {key: at(record[key]) for key in time_cols})
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, list(rows)), TABLES[name])


def make_large_events(spark: SparkSession, count: int) -> DataFrame:
    """Generate events with IDs from 0, each with ``PAYLOAD_BYTES`` of metadata that resists shuffle compression."""
    digests = ", ".join(
        f"sha2(concat(id, '-{part}'), 512)" for part in range(PAYLOAD_BYTES // 128)
    )
    return spark.range(count, numPartitions=2).selectExpr(
        "id AS event_id",
        "id AS user_id",
        "'app_open' AS event_type",
        "TIMESTAMP_NTZ '2024-03-01' AS event_at",
        "bigint(NULL) AS referral_id",
        f"concat({digests}) AS metadata_json",
        f"TIMESTAMP_NTZ '{DEFAULT_INGESTED_AT}' AS {INGESTED_AT}",
    )


def redeliver_events(events: DataFrame, user_id: int, days_later: int = 1) -> DataFrame:
    """Simulate a redelivery by replacing the user ID and shifting the ingestion time by ``days_later`` days."""
    ingested_at = F.expr(f"{INGESTED_AT} + INTERVAL {days_later} DAYS")
    return events.withColumns(
        {"user_id": F.lit(user_id).cast("bigint"), INGESTED_AT: ingested_at}
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet and return the path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_arrow_rows(actual), _arrow_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _column_types(pa_table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in pa_table.schema
    ]


def _arrow_rows(pa_table: pa.Table) -> list[tuple]:
    return _sort_rows(zip(*[column.to_pylist() for column in pa_table.columns]))


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ],
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
