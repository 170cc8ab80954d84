"""Command-line entry point: ``python -m txrisk JOB --source FOLDER [--output FOLDER] ...``."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence
from typing import get_args

from txrisk.plans.catalog import JOBS, Job
from txrisk.session import build_session
from txrisk.storage.outputs import publish
from txrisk.storage.scratch import scratch_scope
from txrisk.streaming.job import StreamOptions

_HELP = {
    "source": "folder that holds the input tables",
    "output": "where to write",
    "progress": "where the job keeps what it needs to resume",
    "as_of": "the moment that the run is for, like 2025-04-26T00:00Z",
    "wait": "milliseconds that a payment waits for its prediction",
    "delay": "milliseconds that the message about a window waits for stragglers",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = vars(_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    num_rows = args.pop("show")
    spark = build_session(args.pop("master"))
    job_parameters = inspect.signature(job).parameters
    if "options" in job_parameters:
        option_names = [
            option.name
            for option in dataclasses.fields(StreamOptions)
            if option.name in args
        ]
        args["options"] = StreamOptions(
            **{name: args.pop(name) for name in option_names}
        )
    report_output = None if "output" in job_parameters else args.pop("output", None)

    with scratch_scope():
        result_df = job(spark, **args)
        if report_output:
            result_df = publish(result_df, report_output)
        if num_rows:
            result_df.show(num_rows, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txrisk", description="Transaction-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=doc, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument(
            "--master",
            default=None,
            help="Spark master, unless spark-submit supplies it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each string or numeric job parameter, plus output and streaming options."""
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        candidate_types = (parameter.annotation, type(parameter.default))
        if parameter.default is None:
            candidate_types = get_args(parameter.annotation)
        if arg_type := next(
            (
                candidate
                for candidate in candidate_types
                if candidate in (str, int, float)
            ),
            None,
        ):
            # Scheduled runs must pass an explicit as-of timestamp.
            required = parameter.default is inspect.Parameter.empty or name == "as_of"
            help_text = _HELP.get(name, f"default: {parameter.default}")
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                required=required,
                help=help_text,
            )
    if "output" not in parameters:
        parser.add_argument("--output", help="where to store the result")
    if "options" in parameters:
        parser.add_argument(
            "--interval",
            help="keep running with a batch this often, such as '10 seconds'",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="read at most this many files in a batch",
        )
        parser.add_argument(
            "--state-partitions", type=int, help="partitions of a new query's state"
        )
        parser.add_argument(
            "--flush",
            action="store_true",
            help="the input has ended: send the open windows too",
        )
