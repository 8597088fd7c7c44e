"""Run one corpus job and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from rxlantern.llm import queries
from rxlantern.runtime import build_session
from rxlantern.sources.sinks import materialize_table

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rxlantern.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out", required=True, help="folder for the result and other files"
        )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    materialize_table(
        job(build_session(), args.data, **kwargs), f"{args.out}/results/{args.job}"
    ).show()


if __name__ == "__main__":
    main()
