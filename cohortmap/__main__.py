"""Command-line interface: run either workflow from its settings file, or list and run individual jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
import tomllib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortmap import plans
from cohortmap.errors import CohortmapError, SettingsError
from cohortmap.plans.census_map import run_census_map
from cohortmap.plans.study import STAGES, Study, run_study
from cohortmap.plans.study_settings import StudySettings
from cohortmap.session import build_session

WORKFLOWS = {"study": run_study, "census": run_census_map}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the `cohortmap.plans` functions that need only a session and input location, keyed by `module.function`."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and _is_job_function(member)
            ):
                jobs[f"{module_info.name}.{name}"] = member
    return jobs


def _is_job_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
        and parameter.kind is not parameter.VAR_KEYWORD
    ]
    has_job_params = required_params in (["spark", "source"], ["spark", "folder"])
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    session_parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog="cohortmap", description="Population-health analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, workflow in WORKFLOWS.items():
        workflow_parser = subparsers.add_parser(
            name, parents=[session_parser], help=_get_doc_summary(workflow)
        )
        workflow_parser.add_argument("settings", help="path of the TOML settings file")
    subparsers.choices["study"].add_argument(
        "--stage", choices=STAGES, help="run only this stage"
    )
    subparsers.add_parser("jobs", help="List the single jobs and what each is for.")
    run_parser = subparsers.add_parser(
        "run", parents=[session_parser], help="Run a single job."
    )
    run_parser.add_argument("job", help="a name from the list of jobs")
    run_parser.add_argument(
        "source", help="the folder or catalog namespace that holds the input"
    )
    run_parser.add_argument(
        "--set",
        type=tomllib.loads,
        action="append",
        default=[],
        help="a job argument, as a TOML line",
    )
    run_parser.add_argument(
        "--write",
        metavar="FOLDER",
        help="a new folder for the result; else its first rows are shown",
    )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = find_jobs().get(args.job)
    if job is None:
        raise SettingsError(
            f"There is no job {args.job}; the command 'jobs' lists them"
        )
    result_df = job(
        spark,
        args.source,
        **{name: value for job_args in args.set for name, value in job_args.items()},
    )
    if args.write:
        result_df.write.parquet(args.write)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name}\n    {_get_doc_summary(job)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortmap").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        if args.command == "run":
            _run_job(spark, args)
        elif args.command == "study" and args.stage:
            Study(spark, StudySettings.load(spark, args.settings)).run_stage(args.stage)
        else:
            WORKFLOWS[args.command](spark, args.settings).show(truncate=False)
    except CohortmapError as error:
        print(f"cohortmap: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
