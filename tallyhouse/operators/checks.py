"""Data quality checks, and the suite that a snapshot must pass before it is published."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.measures import total
from tallyhouse.functions.rules import is_event
from tallyhouse.functions.times import timestamp
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.schemas import SOURCES, id_column

NOT_NULL = "not_null"
UNIQUE = "unique"
PASS = "pass"
FAIL = "fail"

# Maximum fraction of events allowed outside the analytics window.
WINDOW_TOLERANCE = 0.001

# Columns that must be non-null in each source, in addition to its id.
REQUIRED_COLUMNS = {
    "app_users": ("school_id",),
    "referrals": ("referrer_user_id",),
    "purchases": ("user_id", "product_id"),
    "app_events": ("user_id",),
}

MART_KEYS = {
    "dim_school": "school_id",
    "dim_product": "product_id",
    "dim_user": "user_id",
    "fct_purchase": "purchase_id",
    "fct_referral": "referral_id",
    "fct_rewards": "reward_id",
}


@dataclass(frozen=True)
class FailureRateLimit:
    """A threshold that reports one failure if the fraction of invalid in-scope rows exceeds ``tolerance``.

    ``offends`` builds a predicate that is true for invalid rows and null for out-of-scope rows.
    """

    offends: Callable[[], Column]
    tolerance: float

    def failures(self, invalid_count: Column, in_scope_count: Column) -> Column:
        """Return 1 if the failure rate exceeds the tolerance, otherwise 0."""
        return (
            F.when(F.try_divide(invalid_count, in_scope_count) > self.tolerance, 1)
            .otherwise(0)
            .cast("bigint")
        )


@dataclass(frozen=True)
class Check:
    """A data quality check on one column of a relation.

    The types 'not_null' and 'unique' are built in. Any other type must provide either ``failing_rows``, a
    function that returns the relation's invalid rows, or a ``limit``, which needs no separate scan.
    """

    relation: str
    check_type: str
    column: str
    failing_rows: Callable[[DataFrame], DataFrame] | None = None
    limit: FailureRateLimit | None = None

    def __post_init__(self) -> None:
        if (
            sum(
                map(
                    bool,
                    [
                        self.check_type in (NOT_NULL, UNIQUE),
                        self.failing_rows,
                        self.limit,
                    ],
                )
            )
            != 1
        ):
            raise ValueError(
                f"give failing_rows or a limit for every type of check but {NOT_NULL} and {UNIQUE}"
            )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of ``column`` with its row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count("*").alias("n_records"))
        .filter("n_records > 1")
    )


def check_events_in_window(
    events: DataFrame,
    start: datetime = program.WINDOW_START,
    end: datetime = program.WINDOW_END,
    exclude: Sequence[str] = (program.INSTALL,),
    tolerance: float = WINDOW_TOLERANCE,
) -> DataFrame:
    """Return a summary row with one failure if the fraction of events outside the window exceeds ``tolerance``.

    Installs are excluded by default because accounts may predate the window. Events with a null type
    are also excluded. An event with a null timestamp counts as inside the window.
    """
    limit = _build_window_limit(start, end, exclude, tolerance)
    return (
        events.filter(_is_in_scope(exclude))
        .agg(
            F.count("*").alias("scoped_rows"),
            F.count_if(limit.offends()).alias("outside_rows"),
        )
        .withColumn("outside_share", F.try_divide("outside_rows", "scoped_rows"))
        .withColumn(
            "failures", limit.failures(F.col("outside_rows"), F.col("scoped_rows"))
        )
    )


def _is_in_scope(exclude: Sequence[str]) -> Column:
    return F.col("event_type").isNotNull() & ~is_event(*exclude)


def _build_window_limit(
    start: datetime, end: datetime, exclude: Sequence[str], tolerance: float
) -> FailureRateLimit:
    def is_outside() -> Column:
        is_inside = F.isnull("event_at") | F.col("event_at").between(
            timestamp(start), timestamp(end)
        )
        return F.when(_is_in_scope(exclude), ~is_inside)

    return FailureRateLimit(is_outside, tolerance)


def build_staging_checks(
    start: datetime = program.WINDOW_START, end: datetime = program.WINDOW_END
) -> list[Check]:
    """Build the 18 staging view checks for the given analytics window."""
    window_limit = _build_window_limit(start, end, [program.INSTALL], WINDOW_TOLERANCE)
    checks = []
    for source in SOURCES:
        required_columns = (id_column(source), *REQUIRED_COLUMNS.get(source, ()))
        checks += [
            Check(f"stg_{source}", NOT_NULL, column) for column in required_columns
        ]
        checks.append(Check(f"stg_{source}", UNIQUE, id_column(source)))
    return [
        *checks,
        Check("stg_app_events", "in_window", "event_at", limit=window_limit),
    ]


def build_mart_checks() -> list[Check]:
    """Build the 12 not-null and uniqueness checks on the marts' primary keys."""
    return [
        Check(mart, check_type, key)
        for mart, key in MART_KEYS.items()
        for check_type in (NOT_NULL, UNIQUE)
    ]


def build_standard_checks(
    start: datetime = program.WINDOW_START, end: datetime = program.WINDOW_END
) -> list[Check]:
    """Build the 30 checks that a snapshot must pass to be published."""
    return [*build_staging_checks(start, end), *build_mart_checks()]


def check_relation(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run checks on one relation and return one row per check with its failure count and status.

    A uniqueness check counts distinct duplicated values, not duplicate rows.
    """
    failure_counts = union_all(_count_failures(df, checks))
    return failure_counts.withColumn(
        "status", F.when(F.col("failures") == 0, PASS).otherwise(FAIL)
    )


def _count_failures(df: DataFrame, checks: Sequence[Check]) -> Iterator[DataFrame]:
    """Yield a relation's failure counts. Not-null and failure rate checks share the first uniqueness check's scan."""
    pending_checks = [
        check for check in checks if check.check_type == NOT_NULL or check.limit
    ]
    for check in checks:
        if check.failing_rows is not None:
            yield _aggregate_check_results(
                check.failing_rows(df), {check: F.count("*")}
            )
        elif check.check_type == UNIQUE:
            count_exprs, failures = _build_check_aggregates(pending_checks)
            value_counts = df.groupBy(check.column).agg(
                F.count(check.column).alias("_copies"), *count_exprs
            )
            yield _aggregate_check_results(
                value_counts, {check: F.count_if(F.col("_copies") > 1), **failures}
            )
            pending_checks = []
    if pending_checks:
        count_exprs, failures = _build_check_aggregates(pending_checks)
        yield _aggregate_check_results(df.agg(*count_exprs), failures)


def _build_check_aggregates(
    checks: Sequence[Check],
) -> tuple[list[Column], dict[Check, Column]]:
    """Build partial counts for any grouping, and the final aggregates that give each check's failure count."""
    count_exprs, failures = [], {}
    for index, check in enumerate(checks):
        invalid_alias = f"_offending_{index}"
        in_scope_alias = f"_in_scope_{index}"
        if check.limit:
            is_invalid = check.limit.offends()
            count_exprs += [
                F.count_if(is_invalid).alias(invalid_alias),
                F.count(is_invalid).alias(in_scope_alias),
            ]
            failures[check] = check.limit.failures(
                total(invalid_alias), total(in_scope_alias)
            )
        else:
            count_exprs.append(_count_nulls(check.column).alias(invalid_alias))
            failures[check] = total(invalid_alias)
    return count_exprs, failures


def _count_nulls(column: str) -> Column:
    return F.count_if(F.isnull(column))


def _aggregate_check_results(
    df: DataFrame, failures: Mapping[Check, Column]
) -> DataFrame:
    results = [
        F.struct(
            F.lit(check.relation), F.lit(check.check_type), F.lit(check.column), count
        )
        for check, count in failures.items()
    ]
    return df.agg(F.inline(F.array(*results))).toDF(
        "relation", "check_type", "column_name", "failures"
    )


def find_failing_records(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ids that fail each source's not-null and uniqueness checks, with their row counts."""
    failure_dfs = []
    for source, df in sources.items():
        key = id_column(source)
        violations = {(UNIQUE, key): F.when(F.count(key) > 1, F.count(key))}
        violations |= {
            (NOT_NULL, column): _count_nulls(column)
            for column in (key, *REQUIRED_COLUMNS.get(source, ()))
        }
        records = [
            F.struct(F.lit(source), F.lit(check_type), F.lit(column), F.col(key), count)
            for (check_type, column), count in violations.items()
        ]
        counts_by_id = (
            df.groupBy(key)
            .agg(F.array(*records).alias("records"))
            .select(F.inline("records"))
        )
        failure_dfs.append(
            counts_by_id.toDF(
                "table_name", "check_type", "column_name", "record_id", "n_records"
            )
        )
    return union_all(failure_dfs).filter("n_records > 0")
