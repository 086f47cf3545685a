"""The command line: list the jobs, run one, or query the catalog with SQL."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from quirelab import plans
from quirelab.plans.inputs import read_catalog
from quirelab.session import build_session


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``quirelab.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        jobs |= {name: getattr(module, name) for name in getattr(module, "__all__", [])}
    return jobs


def _assignment(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not '{text}'")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: Sequence[str]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="the folder of input tables")
    common.add_argument(
        "--result",
        help="write the returned rows to this new Parquet folder instead of showing them",
    )
    common.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    )
    common.add_argument(
        "--master", help="a Spark master URL; leave it out under spark-submit"
    )

    parser = argparse.ArgumentParser(prog="quirelab", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name every job with its purpose")
    commands.add_parser("describe", help="explain a job").add_argument(
        "job", choices=jobs, metavar="JOB"
    )
    run_parser = commands.add_parser("run", parents=[common], help="run a job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("--out", help="the folder for what the job stores")
    sql_parser = commands.add_parser(
        "sql", parents=[common], help="query books, authors, book_authors and titles"
    )
    sql_parser.add_argument("query", help="Spark SQL, with :name for each parameter")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    jobs = discover_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:28} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
            )
        )
        return
    if args.command == "describe":
        print(
            f"{args.job}{inspect.signature(jobs[args.job])}\n\n{inspect.getdoc(jobs[args.job])}"
        )
        return

    parameters = dict(args.set)
    if args.command == "sql":
        result = read_catalog(build_session(args.master), args.data).sql(
            args.query, parameters
        )
    else:
        parameters |= {"out_dir": args.out} if args.out else {}
        unknown = (
            parameters.keys() - inspect.signature(jobs[args.job]).parameters.keys()
        )
        if unknown:
            parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
        result = jobs[args.job](build_session(args.master), args.data, **parameters)

    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()
