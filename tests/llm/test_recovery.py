"""Test that jobs return the same rows after repeatedly losing the worker that holds their shuffle output."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.recipe import read_corpus_table
from tests.support import rows_of


def licenses_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    file_name = F.when(F.col("text").contains("License"), "LICENSE").otherwise(
        "notes.txt"
    )
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(
        documents_df.withColumn("path", F.concat_ws("/", "source", file_name))
    )


# The pipeline covers its five operators, so they are not listed separately.
JOBS = [
    queries.warc_archives,
    queries.language_spans,
    queries.embedding_near_duplicates,
    queries.cached_token_counts,
    licenses_by_source,
    corpus_pipeline.run,
]


@contextmanager
def losing_workers(spark: SparkSession, shuffles_between: int = 3) -> Iterator[None]:
    """Simulate losing the only worker, spacing failures `shuffles_between` shuffles apart so the job can finish."""
    sc = spark.sparkContext._jsc.sc()
    done = threading.Event()
    tracker = sc.env().mapOutputTracker()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_failures(min_shuffle_id: int) -> int:
        n_failures = 0
        while not done.wait(0.005):
            shuffle_ids = [
                int(shuffle_id)
                for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
            ]
            if any(
                tracker.getNumAvailableOutputs(shuffle_id)
                for shuffle_id in shuffle_ids
                if shuffle_id >= min_shuffle_id
            ):
                sc.dagScheduler().workerRemoved("worker", host, "lost by the test")
                n_failures, min_shuffle_id = (
                    n_failures + 1,
                    max(shuffle_ids) + shuffles_between,
                )
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        failures_future = pool.submit(inject_failures, sc.newShuffleId())
        try:
            yield
        finally:
            done.set()
    assert failures_future.result() > 0


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_root, nothing_is_small, job
):
    expected = rows_of(job(spark, f"{data_root}/sf0.001"))
    with losing_workers(spark):
        actual = rows_of(job(spark, f"{data_root}/sf0.001"))
    assert expected and actual == expected
