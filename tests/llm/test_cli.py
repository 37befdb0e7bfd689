"""Tests for the corpus jobs CLI."""

import pytest

from tallyhouse.llm import cli
from tallyhouse.llm.license_templates import get_template_rows
from tests.llm.support import make_df_with_clashing_columns, read_rows
from tests.support import rows_of


def test_help_lists_all_jobs():
    usage = cli.build_parser().format_help()
    assert [job.__name__ for job in cli.JOBS if job.__name__ not in usage] == []


def test_job_applies_options_and_does_not_overwrite_output(spark, data_root, tmp_path):
    corpus_dir = f"{data_root}/sf0.001"
    output_dir = f"{tmp_path}/counts"
    cache_dir = f"{tmp_path}/cache"
    args = [
        "cached_token_counts",
        corpus_dir,
        output_dir,
        "--cache-dir",
        cache_dir,
        "--limit",
        "40",
    ]
    cli.main(args)
    counts = rows_of(spark.read.parquet(output_dir), "n_tokens", "over_limit")
    assert (
        len(counts)
        == len(read_rows(corpus_dir, "documents"))
        >= spark.read.parquet(cache_dir).count()
        > 0
    )
    assert all(over_limit == (n_tokens > 40) for n_tokens, over_limit in counts)
    with pytest.raises(FileExistsError):
        cli.main(args)


def test_file_licenses_job_resolves_license_per_file(spark, tmp_path):
    name, license_text = next(iter(get_template_rows()))
    files = [
        (1, "app/LICENSE", license_text),
        (2, "app/src/main.py", "print()"),
        (3, "notes.txt", None),
    ]
    make_df_with_clashing_columns(
        spark, files, "doc_id long, path string, text string"
    ).write.parquet(f"{tmp_path}/files.parquet")
    cli.main(["file_licenses", str(tmp_path), f"{tmp_path}/licenses"])
    assert rows_of(spark.read.parquet(f"{tmp_path}/licenses"), "doc_id", "license") == [
        (1, name),
        (2, name),
        (3, None),
    ]
