"""Validate datasets against their data contracts: row count, freshness and critical tests.

The hand-written contracts determine which jobs to run, so their names and tests are collected to the
driver. Each dataset is measured in a separate job, so an unreadable one does not block the others.
"""

import re
from collections.abc import Mapping
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import days_between, timestamp
from tallyhouse.operators.checks import NOT_NULL, UNIQUE, Check, check_relation
from tallyhouse.session import map_concurrently
from tallyhouse.sources.schemas import INGESTED_AT
from tallyhouse.sources.tables import collect_bounded, literal_table

# Default SLAs for contracts that do not specify their own.
DEFAULT_MIN_ROWS = 0
DEFAULT_FRESH_WITHIN_DAYS = 9999

STATUSES = ("PASS", "FAIL", "ERROR")
TIME_TYPES = ("timestamp_ntz", "timestamp", "date")
TEST_PATTERN = re.compile(rf"({NOT_NULL}|{UNIQUE})\((.+)\)")
READ_ERRORS = (KeyError, FileNotFoundError, PySparkException, Py4JJavaError)


def measure_table_freshness(
    df: DataFrame, fallback_column: str | None = None
) -> DataFrame:
    """Return one row with a table's row count, latest timestamp and the ``freshness_field`` used.

    Ingestion time is preferred, because a day without activity does not mean the table is stale. The field
    is null if the table has neither that nor ``fallback_column`` as a timestamp or date column.
    """
    dtypes = dict(df.dtypes)
    field = next(
        (
            name
            for name in (INGESTED_AT, fallback_column)
            if dtypes.get(name) in TIME_TYPES
        ),
        None,
    )
    return df.agg(
        F.lit(field).cast("string").alias("freshness_field"),
        (F.max(field) if field else F.lit(None))
        .cast("timestamp_ntz")
        .alias("max_freshness_ts"),
        F.count("*").alias("row_count"),
    )


def _measure_datasets(
    relations: Mapping[str, DataFrame], contracts: DataFrame
) -> DataFrame:
    def measure(request: tuple[str, str | None]) -> tuple:
        dataset, field = request
        try:
            return *measure_table_freshness(relations[dataset], field).first(), None
        except READ_ERRORS as error:
            return field, None, None, f"{type(error).__name__}: {error}".splitlines()[0]

    spark = contracts.sparkSession
    requests = {
        tuple(row)
        for row in collect_bounded(contracts.select("name", "freshness_field"))
    }
    return literal_table(
        spark,
        [
            (*request, *metrics)
            for request, metrics in map_concurrently(spark, measure, requests).items()
        ],
        "dataset string, asked_field string, freshness_field string, max_freshness_ts timestamp_ntz, "
        "row_count bigint, error_text string",
    )


def evaluate_contracts(
    relations: Mapping[str, DataFrame], contracts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one result row per contract, evaluated at the UTC time ``as_of``.

    The status is ERROR if the dataset is unreadable or has no freshness column, FAIL if it has too few rows
    or is stale, and PASS otherwise. A dataset with no timestamp values is stale. ``checks`` lists the reasons.
    """
    contract_slas = contracts.withColumnRenamed(
        "freshness_field", "declared_field"
    ).withColumns(
        {
            "sla_min_rows": F.coalesce("sla.min_rows", F.lit(DEFAULT_MIN_ROWS)),
            "sla_fresh_within_days": F.coalesce(
                "sla.fresh_within_days", F.lit(DEFAULT_FRESH_WITHIN_DAYS)
            ),
        }
    )
    contract_metrics = contract_slas.join(
        _measure_datasets(relations, contracts),
        F.expr("name = dataset AND declared_field <=> asked_field"),
    )
    age_days = days_between("max_freshness_ts", timestamp(as_of))
    is_readable = F.isnull("error_text")
    has_field = F.isnotnull("freshness_field")
    has_min_rows = F.col("row_count") >= F.col("sla_min_rows")
    is_fresh = age_days <= F.col("sla_fresh_within_days")
    candidate_fields = F.concat_ws(
        ",", F.lit(INGESTED_AT), F.nullif("declared_field", F.lit(""))
    )
    check_messages = [
        F.when(has_min_rows, "ROWCOUNT_OK").otherwise(
            F.format_string("ROWCOUNT<%d", "sla_min_rows")
        ),
        F.when(
            has_field, F.format_string("FRESHNESS_COL=%s", "freshness_field")
        ).otherwise(F.format_string("FRESHNESS_COL_MISSING=%s", candidate_fields)),
        F.when(~has_field, "FRESH_NA")
        .when(is_fresh, "FRESH_OK")
        .otherwise(F.format_string("STALE>%dd", "sla_fresh_within_days")),
    ]
    status = (
        F.when(~is_readable | ~has_field, "ERROR")
        .when(has_min_rows & is_fresh, "PASS")
        .otherwise("FAIL")
    )
    return contract_metrics.select(
        "dataset",
        "layer",
        "owner",
        "freshness_field",
        "max_freshness_ts",
        F.bround(age_days, 2).alias("age_days"),
        "sla_fresh_within_days",
        "row_count",
        "sla_min_rows",
        status.alias("status"),
        F.when(is_readable, F.concat_ws(", ", *check_messages)).alias("checks"),
        "error_text",
        "primary_key",
        "description",
        F.array_join("critical_tests", "; ").alias("critical_tests"),
    )


def contract_summary(results: DataFrame) -> DataFrame:
    """Count ``contracts`` by status, including statuses with a count of zero."""
    counts = results.agg(
        *[F.count_if(F.col("status") == status).alias(status) for status in STATUSES]
    )
    return counts.unpivot([], list(STATUSES), "status", "contracts")


def run_critical_tests(
    relations: Mapping[str, DataFrame], contracts: DataFrame
) -> DataFrame:
    """The failures and status of each distinct test, such as ``unique(user_id)``, of each dataset.

    A test has the status 'error' if its form, its column or its dataset is unknown.
    """
    dataset_tests: dict[str, set[str]] = {}
    for dataset, tests in collect_bounded(
        contracts.select("name", F.array_compact("critical_tests"))
    ):
        dataset_tests.setdefault(dataset, set()).update(tests or ())

    def run_tests(dataset: str) -> dict[str, tuple[int, str]]:
        try:
            columns = relations[dataset].columns
            matches = filter(
                None, map(TEST_PATTERN.fullmatch, sorted(dataset_tests[dataset]))
            )
            checks = [
                Check(dataset, *match.groups())
                for match in matches
                if match[2] in columns
            ]
            results = (
                check_relation(relations[dataset], checks).collect() if checks else []
            )
        except READ_ERRORS:
            return {}
        return {
            f"{row.check_type}({row.column_name})": (row.failures, row.status)
            for row in results
        }

    runs = map_concurrently(
        contracts.sparkSession,
        run_tests,
        [name for name, tests in dataset_tests.items() if tests],
    )
    return literal_table(
        contracts.sparkSession,
        [
            (name, test, *runs[name].get(test, (None, "error")))
            for name in runs
            for test in sorted(dataset_tests[name])
        ],
        "dataset string, test string, failures bigint, status string",
    )
