"""The command line for corpus jobs: `python -m boursekit.llm --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from boursekit.llm import queries
from boursekit.llm.token_counts import count_tokens, list_token_files
from boursekit.llm.warc_normaliser import list_archives, normalise_archives
from boursekit.session import build_session

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def normalised_archives(spark: SparkSession, files: str, folder: str) -> DataFrame:
    """Rewrite WARC files with a gzip member per record and an index, and report on each."""
    return normalise_archives(list_archives(spark, files), folder)


def token_counts(spark: SparkSession, files: str, end_id: int, dtype: str) -> DataFrame:
    """The place and the length of every document in flat token files."""
    return count_tokens(list_token_files(spark, files), end_id, dtype)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that `argv` names."""
    arguments = vars(_build_parser().parse_args(argv))
    job, master, output = (arguments.pop(name) for name in ("job", "master", "output"))
    job(build_session(master), **arguments).write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="boursekit.llm", description="Prepare a text corpus for training."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add(job: Callable[..., DataFrame]) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        command.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        command.add_argument(
            "--master",
            help="Spark master URL; by default that of spark-submit, or local",
        )
        command.set_defaults(job=job)
        return command

    for query in QUERIES:
        add(query).add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="corpus folder of Parquet tables",
        )
    archives = add(normalised_archives)
    tokens = add(token_counts)
    for command in (archives, tokens):
        command.add_argument(
            "--files", required=True, help="folder or glob of the files to read"
        )
    archives.add_argument(
        "--folder", required=True, help="folder for the new archives and their indexes"
    )
    tokens.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    tokens.add_argument(
        "--dtype",
        default="<u2",
        help="NumPy type of an id; by default 16 bits, little-endian",
    )
    return parser


if __name__ == "__main__":
    main()
