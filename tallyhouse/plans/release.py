"""Incremental job that publishes a snapshot from landed files without a full rebuild.

The snapshot is equivalent to a full cleanup and rebuild, but stores each table as a patch on the last
fully built snapshot. Periodic full rebuilds keep the patches small.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.rules import is_event
from tallyhouse.operators import marts
from tallyhouse.operators.checks import NOT_NULL, UNIQUE, Check
from tallyhouse.operators.cleanup import REASON_COLUMN, DUPLICATE_AWARD, screen
from tallyhouse.operators.health import summarize_changes
from tallyhouse.operators.joins import lookup_join, combine_aggregates, union_all
from tallyhouse.operators.landing import FEEDS
from tallyhouse.operators.staging import stage
from tallyhouse.plans.intake import LandingIntake
from tallyhouse.plans.records import RunRecords
from tallyhouse.plans.run import RUNNING, WarehouseRun, count_rows
from tallyhouse.plans.star_schema import MARTS, RAW, STAGING, StarSchema
from tallyhouse.plans.warehouse import NoSnapshot, Warehouse
from tallyhouse.session import run_concurrently, map_concurrently
from tallyhouse.sources.csv_files import read_landing_files
from tallyhouse.sources.files import Location
from tallyhouse.sources.key_filter import filter_by_keys
from tallyhouse.sources.patches import Patch
from tallyhouse.sources.tables import Scratch, store, table_path

# Awards quarantined as duplicates during cleanup. One is restored if a correction removes the original.
QUARANTINED_AWARDS_TABLE = "held_back_awards"

# Tables that landed records never modify.
UNCHANGED_RELATIONS = [
    "schools",
    "products",
    "app_users",
    "referrals",
    "dim_school",
    "dim_product",
    "dim_user",
]


class CleanedRun(WarehouseRun):
    """A full rebuild from cleaned raw tables. All relations are built before any checks run."""

    def steps(self) -> Sequence[Callable[[], dict[str, Any]]]:
        return self.load, self.stage, self.build_marts, self.check

    def load(self) -> dict[str, Any]:
        """Write each source's valid rows as this run's raw tables."""
        sources = self._read_sources()

        def clean_source(name: str) -> None:
            validated = screen(sources[name], name)
            if name == "app_events":
                store(
                    validated.filter(F.col(REASON_COLUMN) == DUPLICATE_AWARD).drop(
                        REASON_COLUMN
                    ),
                    self._path(QUARANTINED_AWARDS_TABLE),
                )
            store(
                validated.filter(F.isnull(REASON_COLUMN)).drop(REASON_COLUMN),
                self._path(name),
            )

        map_concurrently(self.warehouse.spark, clean_source, sources)
        return count_rows(self.snapshot.only(RAW))

    def check(self) -> dict[str, Any]:
        """Run all checks."""
        return self._check(self._checks)

    def _path(self, table: str) -> str:
        return table_path(self.snapshot.raw_dir, table)


class LandingRun(CleanedRun):
    """An incremental run that applies landed ``lines`` to the snapshot of ``base_run`` (default: the current run).

    It applies every record missing from the base, so files ingested by a failed run are picked up by the next.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str,
        lines: DataFrame,
        *,
        base_run: str | None = None,
        checks: Iterable[Check] | None = None,
    ):
        super().__init__(warehouse, run_id, dict, checks=checks)
        self._lines = lines
        # A resumed run must use the same base snapshot it started with.
        load_step = (
            _read_load_step(warehouse, run_id)
            if (self._records.read_manifest() or {}).get("status") == RUNNING
            else {}
        )
        self._base_run = (
            load_step.get("base_run") or base_run or warehouse.current_run()
        )
        if not self._base_run:
            raise NoSnapshot(
                f"{warehouse.root} has no snapshot to apply landed files to"
            )
        self._base = warehouse.snapshot(self._base_run)

    def load(self) -> dict[str, Any]:
        """Ingest the new files and patch the raw tables with the latest valid record for each ID."""
        intake = self._intake()
        intake.take_in(self.run_id, self._lines)
        with Scratch(self.warehouse.spark) as scratch:
            events, purchases = map(scratch.keep, self._new_deliveries(intake.runs))
            run_concurrently(
                self.warehouse.spark,
                lambda: self._patch_events(events, scratch),
                lambda: self._patch("purchases", "purchase_id", purchases, purchases),
                *[partial(self._carry_over, table) for table in UNCHANGED_RELATIONS],
            )
        return {
            **count_rows(self.snapshot.only(RAW)),
            "base_run": self._base_run,
            "landed_runs": intake.runs,
        }

    def build_marts(self) -> dict[str, Any]:
        """Recompute the fact rows affected by the new records or the rows they replace."""
        snapshot = self.snapshot
        with Scratch(self.warehouse.spark) as scratch:
            events, purchases = self._new_deliveries(
                _read_load_step(self.warehouse, self.run_id)["landed_runs"]
            )
            affected_events = scratch.keep(
                self._with_replaced(events, "app_events", "event_id")
            )
            buyers = (
                self._with_replaced(purchases, "purchases", "purchase_id")
                .select("user_id")
                .distinct()
            )
            buyer_referrals = lookup_join(
                snapshot["stg_referrals"],
                buyers.toDF("referred_user_id"),
                "referred_user_id",
                "left_semi",
            )
            affected_ids = union_all(
                [affected_events.filter(marts.is_milestone()), buyer_referrals]
            ).select("referral_id")
            referrals = scratch.keep(
                snapshot["stg_referrals"].join(affected_ids, "referral_id", "left_semi")
            )
            referred_user_ids = referrals.selectExpr(
                "referred_user_id AS user_id"
            ).distinct()
            activity_dfs = (
                snapshot["stg_app_events"].filter(marts.is_milestone()),
                snapshot["stg_purchases"],
            )
            history = [
                lookup_join(df, referred_user_ids, "user_id", "left_semi")
                for df in activity_dfs
            ]

            reward_referral_ids = (
                marts.reward_events(affected_events).select("referral_id").distinct()
            )
            rewards = lookup_join(
                marts.reward_events(snapshot["stg_app_events"]),
                reward_referral_ids,
                "referral_id",
                "left_semi",
            )
            purchase_facts = marts.fct_purchase(
                purchases, snapshot["stg_app_users"], snapshot["stg_products"]
            )
            run_concurrently(
                self.warehouse.spark,
                lambda: self._patch(
                    "fct_purchase", "purchase_id", purchases, purchase_facts
                ),
                lambda: self._patch(
                    "fct_referral",
                    "referral_id",
                    referrals,
                    marts.fct_referral(referrals, *history),
                ),
                lambda: self._patch(
                    "fct_rewards",
                    "referral_id",
                    reward_referral_ids,
                    marts.reward_ledger(scratch.keep(rewards)),
                ),
            )
        return count_rows(snapshot.only(MARTS))

    def _intake(self) -> LandingIntake:
        return LandingIntake(self.warehouse.spark, f"{self.warehouse.root}/landed")

    def _new_deliveries(self, landed_runs: Sequence[str]) -> list[DataFrame]:
        """Return landed events and purchases not applied by the base (or a prior release, for a fully built base)."""
        lineage = [
            self._base_run,
            *(release["run_id"] for release in reversed(self.warehouse.releases())),
        ]
        applied_runs = next(
            filter(
                None,
                (
                    _read_load_step(self.warehouse, run_id).get("landed_runs")
                    for run_id in lineage
                ),
            ),
            [],
        )
        intake = self._intake()
        return [
            intake.deliveries(feed, set(landed_runs) - set(applied_runs))
            for feed in ("events", "purchases")
        ]

    def _with_replaced(self, updates: DataFrame, source: str, key: str) -> DataFrame:
        return union_all(
            [updates, filter_by_keys(self._base[f"raw.{source}"], updates.select(key))]
        )

    def _patch_events(self, events: DataFrame, scratch: Scratch) -> None:
        """Patch the events table, revalidating all awards of each affected referral to detect duplicates."""
        spark = self.warehouse.spark
        is_award = is_event(program.REWARD_AWARDED)
        quarantine_dir = Location(
            spark, table_path(self._base.raw_dir, QUARANTINED_AWARDS_TABLE)
        )
        quarantined = (
            spark.read.parquet(quarantine_dir.path)
            if quarantine_dir.exists()
            else events.limit(0)
        )
        quarantined = quarantined.join(events, "event_id", "left_anti")
        accepted = (
            self._base["raw.app_events"]
            .filter(is_award)
            .join(events, "event_id", "left_anti")
        )
        affected_awards = self._with_replaced(events, "app_events", "event_id").filter(
            is_award
        )
        referral_ids = scratch.keep(affected_awards.select("referral_id").distinct())

        related_awards = lookup_join(
            union_all([accepted, quarantined]), referral_ids, "referral_id", "left_semi"
        )
        validated = scratch.keep(
            screen(union_all([events, related_awards]), "app_events")
        )
        self._patch(
            "app_events",
            "event_id",
            validated,
            validated.filter(F.isnull(REASON_COLUMN)).drop(REASON_COLUMN),
        )
        duplicates = validated.filter(F.col(REASON_COLUMN) == DUPLICATE_AWARD).drop(
            REASON_COLUMN
        )
        store(
            union_all(
                [quarantined.join(validated, "event_id", "left_anti"), duplicates]
            ),
            self._path(QUARANTINED_AWARDS_TABLE),
        )

    def _patch(self, table: str, key: str, keys_df: DataFrame, df: DataFrame) -> None:
        Patch(self.warehouse.spark, self._path(table)).write(
            table_path(self._base.raw_dir, table), key, keys_df, df
        )

    def _carry_over(self, table: str) -> None:
        empty_df = self._base[table if table in MARTS else f"raw.{table}"].limit(0)
        self._patch(table, empty_df.columns[0], empty_df, empty_df)


def _read_load_step(warehouse: Warehouse, run_id: str) -> dict[str, Any]:
    """Return the manifest entry for a run's first step, or an empty dict if none is recorded yet."""
    return next(iter(_read_manifest_steps(warehouse, run_id)), {})


def _read_manifest_steps(warehouse: Warehouse, run_id: str) -> list[dict[str, Any]]:
    return (
        RunRecords(warehouse.spark, warehouse.records_dir, run_id).read_manifest() or {}
    ).get("steps", [])


def release_landed_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    run_id: str,
    *,
    checks: Iterable[Check] | None = None,
) -> dict[str, Any]:
    """Publish a snapshot with the new CSV files under ``<landing_dir>/<feed>``; raise ``RunFailed`` on failure."""
    feeds = sorted(set(FEEDS).intersection(Location(spark, landing_dir).names()))
    if not feeds:
        raise FileNotFoundError(
            f"{landing_dir} has no folder named after a feed: {', '.join(FEEDS)}"
        )
    lines = union_all(
        read_landing_files(spark, f"{landing_dir}/{feed}", feed) for feed in feeds
    )
    return LandingRun(
        Warehouse(spark, warehouse_dir), run_id, lines, checks=checks
    ).execute()


def compare_runs(warehouse: Warehouse, old_run: str, new_run: str) -> DataFrame:
    """Summarize row changes between two runs per staging view and mart, with the new run's failed check counts."""
    names = [*STAGING, *MARTS]
    old = warehouse.snapshot(old_run)
    new = warehouse.snapshot(new_run)
    failed_counts = Counter(
        result["relation"]
        for result in _read_check_results(warehouse, new_run)
        if result["failures"]
    )
    passed = _get_passed_checks(warehouse, old_run) & _get_passed_checks(
        warehouse, new_run
    )
    changes = map_concurrently(
        warehouse.spark, partial(_diff_relation, old, new, passed), names
    )
    return union_all(
        changes[name].select(
            F.lit(name).alias("relation"),
            "*",
            F.lit(failed_counts[name]).cast("bigint").alias("failed_checks"),
            F.lit(warehouse.current_run()).cast("string").alias("current_run"),
        )
        for name in names
    )


def _read_check_results(warehouse: Warehouse, run_id: str) -> list[dict[str, Any]]:
    return [
        result
        for step in _read_manifest_steps(warehouse, run_id)
        for result in step.get("checks", ())
    ]


def _get_passed_checks(warehouse: Warehouse, run_id: str) -> set[tuple[str, str, str]]:
    passed = [
        result
        for result in _read_check_results(warehouse, run_id)
        if not result["failures"]
    ]
    return {
        (result["relation"], result["check_type"], result["column_name"])
        for result in passed
    }


def _diff_relation(
    old: StarSchema, new: StarSchema, passed: set[tuple[str, str, str]], name: str
) -> DataFrame:
    """Diff a relation with ``summarize_changes``. Rows in files shared by both snapshots are counted, not compared.

    Skipping shared rows is safe only if the key is non-null and unique, so both runs must have passed those checks.
    """
    key = new[name].columns[0]
    table = STAGING.get(name, name)
    has_primary_key = {(name, NOT_NULL, key), (name, UNIQUE, key)} <= passed
    patch = Patch(new.spark, table_path(new.raw_dir, table))
    unshared_dfs = (
        patch.unshared_rows(table_path(old.raw_dir, table)) if has_primary_key else None
    )
    if unshared_dfs is None:
        return summarize_changes(old[name], new[name], key)
    before, after = (stage(df, table) if name in STAGING else df for df in unshared_dfs)
    summary = summarize_changes(before, after, key)
    row_counts = old[name].agg(F.count("*").alias("rows_before")), new[name].agg(
        F.count("*").alias("rows_after")
    )
    return combine_aggregates(
        summary.drop("rows_before", "rows_after"), *row_counts
    ).select(*summary.columns)
