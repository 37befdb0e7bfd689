"""Run a predefined corpus job and write its result as a Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session
from tallyhouse.sources.files import Location

JOBS = [
    queries.minhash_near_duplicates,
    queries.embedding_near_duplicates,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.language_spans,
    queries.file_licenses,
    queries.source_mixture,
    queries.cached_token_counts,
    queries.packed_token_ids,
    queries.warc_archives,
]

# Optional job parameters exposed as command-line options.
OPTIONS = {
    "out": {"help": "an unused folder for the files that the job writes"},
    "tokenizer": {
        "help": "a .json or .model file; by default byte_bpe_50k.json in TOKENIZER_DIR"
    },
    "cache_dir": {"help": "a folder of token counts to reuse and add to"},
    "limit": {
        "help": "the number of tokens above which a document is flagged",
        "type": int,
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and flags for its optional parameters."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the corpus folder")
        subparser.add_argument("result", help="an unused path for the resulting table")
        for name in inspect.signature(job).parameters:
            if name in OPTIONS:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **OPTIONS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, failing fast if the result path already exists."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    spark = build_session(options.pop("master"))
    if Location(spark, result_path).exists():
        raise FileExistsError(result_path)
    job(spark, **options).write.parquet(result_path)
