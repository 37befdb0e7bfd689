"""Read run artifacts, run logs and data contracts from small files into DataFrames.

Each reader returns the same columns as the input table of the same name, so reports accept
either. Each file is read in full by one task, and files are distributed across tasks.
"""

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.sources.schemas import SHORT_NAMES, TABLES

# File name prefix for each artifact type.
ARTIFACT_PREFIXES = {"manifest": "manifest", "schema": "schema", "results": "results"}


def _read_run_files(
    spark: SparkSession, folder: str, prefix: str, extension: str
) -> DataFrame:
    """Read each ``<prefix>_<run id>.<extension>`` file as a row of ``file_name``, ``run_id`` and text ``value``."""
    files_df = spark.read.text(
        folder,
        wholetext=True,
        pathGlobFilter=f"{prefix}_*.{extension}",
        recursiveFileLookup=True,
    )
    run_id = F.regexp_extract(
        "_metadata.file_name", rf"^{re.escape(prefix)}_(.*)\.{extension}$", 1
    )
    return files_df.select("_metadata.file_name", run_id.alias("run_id"), "value")


def read_run_artifacts(
    spark: SparkSession, folder: str, prefixes: Mapping[str, str] = ARTIFACT_PREFIXES
) -> DataFrame:
    """Read the JSON artifacts written by warehouse runs. Pass ``prefixes`` if the files use non-default names."""
    artifact_dfs = [
        _read_run_files(spark, folder, prefix, "json").select(
            "file_name", "run_id", F.lit(artifact_type), "value"
        )
        for artifact_type, prefix in prefixes.items()
    ]
    return reduce(lambda acc, df: acc.union(df), artifact_dfs).toDF(
        *TABLES["run_artifacts"].names
    )


def read_run_logs(spark: SparkSession, folder: str, prefix: str = "run") -> DataFrame:
    """Read the log files written by warehouse runs."""
    return _read_run_files(spark, folder, prefix, "log").selectExpr(
        "run_id", "value AS log_text"
    )


def read_contracts(spark: SparkSession, path: str) -> DataFrame:
    """Read data contracts from a JSON document of the form ``{"contracts": [...]}``.

    Dataset names that use a source's short name, such as ``stg_events``, are expanded to the full name.
    """
    schema = StructType().add("contracts", ArrayType(TABLES["data_contracts"]))
    contracts_df = spark.read.json(
        path, schema, multiLine=True, mode="FAILFAST"
    ).select(F.inline("contracts"))
    full_names = {
        layer + short: layer + name
        for name, short in SHORT_NAMES.items()
        for layer in ("raw.", "stg_")
    }
    return contracts_df.replace(full_names, subset=["name"])
