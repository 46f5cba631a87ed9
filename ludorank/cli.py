"""Command-line interface: `python -m ludorank JOB --data DIR [--out DIR] [--option VALUE ...]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ludorank import plans, streaming
from ludorank.session import build_session
from ludorank.sources.folders import Folder
from ludorank.sources.store import Table

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 60


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    return {
        name: getattr(module, name)
        for module in (plans, streaming)
        for name in module.__all__
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and show a preview of its result."""
    options = vars(_parser().parse_args(argv))
    job = all_jobs()[options.pop("job")]
    result_dir = options.pop("result", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ludorank").setLevel(logging.INFO)
    spark = spark or build_session()
    result = job(spark, **options)
    if result_dir:
        result = Table(Folder(spark, result_dir)).replace(result).read()
    result.show(PREVIEW_ROWS, PREVIEW_WIDTH)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ludorank",
        description="Run one job. @FILE reads arguments, such as credentials, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_options(job_parser, inspect.signature(job))
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, signature: inspect.Signature
) -> None:
    parser.add_argument(
        "--data",
        dest="data_dir",
        required=True,
        help="folder or JDBC address of the input tables",
    )
    if "out_dir" in signature.parameters:
        parser.add_argument(
            "--out", dest="out_dir", required=True, help="folder for outputs"
        )
    parser.add_argument("--result", help="folder in which to store the returned rows")
    for name, parameter in signature.parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=(
                    str if parameter.annotation.startswith("str") else parse_json_value
                ),
                help=f"default: {json.dumps(parameter.default)}",
            )


def parse_json_value(text: str) -> object:
    """Parse a JSON-encoded number, boolean, list or mapping."""
    return json.loads(text)
