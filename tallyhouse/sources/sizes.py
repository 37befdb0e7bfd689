"""DataFrame size estimates based on file sizes, computed without running a Spark job."""

from pyspark.sql import DataFrame


def get_scanned_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the tables scanned to compute ``df``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` in bytes, assuming it has no more rows than its input tables.

    Spark estimates a join as the product of its input sizes, so the estimate is capped at the total input size.
    """
    return min(
        get_scanned_bytes(df),
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
