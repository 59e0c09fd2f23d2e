"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from gridcast.catalogue import JOBS
from gridcast.jobs.releases import ReleaseRefusedError
from gridcast.session import build_session
from gridcast.settings import FeatureThresholds
from gridcast.sources.schemas import SCHEMAS, MissingColumnsError


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Paths are plain strings; other job parameters are parsed as JSON."""
    parser = argparse.ArgumentParser(
        "gridcast", description="Qualifying analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.split("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            is_path = parameter.annotation in (str, str | None)
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=str if is_path else json.loads,
                metavar="PATH" if is_path else "JSON",
                required=required,
                default=parameter.default,
                help=None if required else f"default: {parameter.default}",
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet files"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    save_path = options.pop("save")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gridcast").setLevel(logging.INFO)

    spark = build_session()
    if options.get("asked") is not None:
        request_rows = (
            {"request_id": index, **request}
            for index, request in enumerate(options["asked"], 1)
        )
        options["asked"] = SCHEMAS["prediction_requests"].from_rows(spark, request_rows)
    if options.get("entered") is not None:
        options["entered"] = SCHEMAS["qualifying"].from_rows(spark, options["entered"])
    if isinstance(options.get("rules"), dict):
        options["rules"] = FeatureThresholds(**options["rules"])
    try:
        result = job(spark, **options)
    except (FileNotFoundError, MissingColumnsError, ReleaseRefusedError) as error:
        parser.exit(1, f"gridcast: {error}\n")
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if show_rows:
        result.show(show_rows, truncate=40)
