"""PII-masked exports for analysts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.privacy import mask_users
from tallyhouse.sources.tables import read_table, store

SECRET_SETTING = "spark.tallyhouse.masking.secret"


def masked_user_export(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write a masked user table for analysts, with names removed and emails and devices tokenized.

    Pass ``secret`` or set ``spark.tallyhouse.masking.secret`` in the Spark config. There is no default.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None)
    if not secret:
        raise ValueError(f"pass a secret or set {SECRET_SETTING}")
    return store(mask_users(read_table(spark, data_dir, "app_users"), secret), out)
