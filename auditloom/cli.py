"""Command-line interface. Run ``python -m auditloom`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Sequence
from datetime import date

from auditloom import catalog
from auditloom.operators.inference import ClientFactory
from auditloom.operators.verdicts import ERROR, FAILED, PASSED
from auditloom.plans.insights.interpretation import store_insights
from auditloom.plans.overview.audits import AUDITS, run_audits
from auditloom.session import build_session
from auditloom.sources.inputs import Inputs
from auditloom.sources.tables import write_report

# Distinct codes let a scheduler tell bad data from a run error. Argument errors exit with 2, and crashes with 1.
EXIT_CODES = {PASSED: 0, FAILED: 3, ERROR: 4}


def client_factory(name: str) -> ClientFactory:
    """Resolve a ``module:factory`` reference to a client factory."""
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise ValueError(str(error)) from error


def named_path(assignment: str) -> tuple[str, str]:
    name, path = assignment.split("=", 1)
    return name, path


# Parsers for ``--set`` values, keyed by the job parameter's type annotation.
_OPTION_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "bool": {"true": True, "false": False}.__getitem__,
    "date": date.fromisoformat,
    "Sequence[str]": lambda value: value.split(","),
    "Sequence[date]": lambda value: [
        date.fromisoformat(day) for day in value.split(",")
    ],
    "Mapping[str, str]": lambda value: dict(map(named_path, value.split(","))),
    "ClientFactory": client_factory,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="auditloom", description="Audit the quality of business tables."
    )
    subparsers = parser.add_subparsers(required=True, dest="command")
    subparsers.add_parser("list", help="list the jobs")

    io_parser = argparse.ArgumentParser(add_help=False)
    path_kwargs = {"action": "append", "default": [], "type": named_path}
    io_parser.add_argument(
        "--input", help="the folder that holds the input tables under their names"
    )
    io_parser.add_argument(
        "--table",
        **path_kwargs,
        metavar="NAME=PATH",
        help="an input table that lies elsewhere",
    )
    io_parser.add_argument(
        "--output", required=True, help="the folder for all that is stored"
    )

    audit_parser = subparsers.add_parser(
        "audit", parents=[io_parser], help="audit whatever has changed"
    )
    audit_parser.add_argument(
        "--report",
        **path_kwargs,
        metavar="AUDIT=PATH",
        help="where to store an audit's report",
    )
    audit_parser.add_argument(
        "--only", nargs="+", choices=AUDITS, metavar="AUDIT", help=", ".join(AUDITS)
    )
    audit_parser.add_argument(
        "--client",
        type=client_factory,
        metavar="MODULE:FACTORY",
        help="ask this model about the findings",
    )

    audit_parser.add_argument(
        "--model", help="the model's name, which is passed to the client"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[io_parser], help="run one job and store its result"
    )
    run_parser.add_argument(
        "job",
        choices=catalog.discover_jobs(),
        metavar="JOB",
        help="a name from the list",
    )
    run_parser.add_argument(
        "--format", default="parquet", choices=("parquet", "csv", "json", "orc")
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's parameter",
    )
    return parser


def parse_job_options(
    job: catalog.Job, assignments: Sequence[str], output_dir: str
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into keyword arguments for a job."""
    parameters = inspect.signature(job).parameters
    parsers = {
        name: _OPTION_PARSERS.get(parameter.annotation.removesuffix(" | None"))
        for name, parameter in parameters.items()
        if parameter.default is not parameter.empty and name != "output_dir"
    }
    options: dict[str, object] = (
        {"output_dir": output_dir} if "output_dir" in parameters else {}
    )
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if not parsers.get(name):
            supported_options = (
                ", ".join(name for name, parser in parsers.items() if parser)
                or "nothing"
            )
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it takes {supported_options}"
            )
        try:
            options[name] = parsers[name](raw_value)
        except (ValueError, KeyError) as error:
            raise ValueError(f"cannot use {raw_value!r} as {name}: {error}") from error
    return options


def _run_audit_command(args: argparse.Namespace) -> int:
    spark = build_session()
    results_df = run_audits(
        spark, args.input, args.output, args.only, dict(args.report)
    )
    results_df.show(truncate=False)
    statuses = {
        result.audit_name: result.status for result in results_df.take(len(AUDITS))
    }
    request_paths = [
        f"{args.output}/{name}/request"
        for name, status in statuses.items()
        if status == FAILED
    ]
    if args.client and request_paths:
        requests_df = spark.read.parquet(*request_paths)
        insights_df = store_insights(
            requests_df, args.output, args.client, model=args.model
        )
        for insight in insights_df.take(len(AUDITS)):
            print(
                f"{insight.audit_name}:\n{insight.response or f'No answer: {insight.call_error}'}\n"
            )
    return max(EXIT_CODES[status] for status in statuses.values())


def _run_job_command(
    job: catalog.Job, options: dict[str, object], args: argparse.Namespace
) -> int:
    path = f"{args.output}/results/{job.__name__}"
    write_report(job(build_session(), args.input, **options), path, args.format).show(
        truncate=60
    )
    print(f"The whole result is in {path}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in catalog.discover_jobs().items():
            print(f"{name}: {catalog.get_job_description(job)}")
        return 0
    if not args.input and not args.table:
        parser.error("give --input, --table or both")
    args.input = Inputs(args.input, dict(args.table))
    if args.command == "audit":
        return _run_audit_command(args)
    job = catalog.discover_jobs()[args.job]
    try:
        options = parse_job_options(job, args.set, args.output)
    except ValueError as error:
        parser.error(str(error))
    return _run_job_command(job, options, args)


if __name__ == "__main__":
    sys.exit(main())
