"""Score, segment and target prescribers from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rxlantern.functions.scores import AS_OF_YEAR
from rxlantern.models.segments import STANDARD_CENTRES, collect_centres
from rxlantern.plans import (
    drugs,
    intake,
    outreach,
    predictions,
    reporting,
    rollover,
    segmentation,
    stages,
    steps,
    upkeep,
)
from rxlantern.plans.run import STAGE_INPUTS, RunSettings, TargetingRun
from rxlantern.runtime import build_session
from rxlantern.sources import schemas
from rxlantern.sources.extracts import import_extract
from rxlantern.sources.provenance import InputChangedError
from rxlantern.sources.sinks import materialize_table
from rxlantern.sources.stages import StageNotReadyError
from rxlantern.sources.tables import InputTables
from rxlantern.streaming import jobs, replay

_JOB_MODULES = (
    stages,
    intake,
    upkeep,
    rollover,
    reporting,
    outreach,
    segmentation,
    drugs,
    predictions,
    replay,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

STREAMS = {job.name: job for job in jobs.StreamJob.__subclasses__()}


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    centres = None
    if args.centres == "standard":
        centres = STANDARD_CENTRES
    elif args.centres:
        centres = collect_centres(spark.read.parquet(args.centres))
    settings = RunSettings(as_of=args.as_of, centres=centres, database=args.database)
    run = TargetingRun(spark, args.data, args.out, settings)
    if args.only:
        run.build_stage(args.only)
    else:
        run.build(*args.up_to, resume=args.resume)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    defaults = {
        name: p.default for name, p in inspect.signature(job).parameters.items()
    }
    options = {"out_dir": args.out} if "out_dir" in defaults else {}
    for name, _, value in (option.partition("=") for option in args.set):
        if not isinstance(defaults.get(name), int | str):
            raise SystemExit(f"rxlantern: {args.name} has no option {name}")
        options[name] = type(defaults[name])(value)
    materialize_table(
        job(spark, args.data, **options), f"{args.out}/results/{args.name}"
    ).show()


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    TargetingRun(spark, args.data, args.out).sql(args.statement).show(
        args.rows, truncate=False
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMS[args.name](InputTables(spark, args.data), args.out)
    query = job.start(jobs.read_parquet_stream(spark, args.inbox, job.input_schema))
    try:
        if args.once:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    import_extract(spark, args.extract, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rxlantern", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        if action is not _run_import:
            subparser.add_argument(
                "--out", required=True, help="folder for stages and outputs"
            )
        return subparser

    run = add_command("run", _run, "take raw claims through to target lists")
    scope = run.add_mutually_exclusive_group()
    scope.add_argument(
        "--up-to", nargs="+", default=[], choices=STAGE_INPUTS, help="last stages"
    )
    scope.add_argument(
        "--only", choices=STAGE_INPUTS, help="one stage, from its stored inputs"
    )
    run.add_argument(
        "--resume", action="store_true", help="keep stages that are up to date"
    )
    run.add_argument(
        "--as-of", type=int, default=AS_OF_YEAR, help="the most recent year"
    )
    run.add_argument(
        "--centres", help="'standard' or a stored table of centres; default: fit"
    )
    run.add_argument(
        "--database", help="also publish the SQL tables in this catalog database"
    )

    job = add_command("job", _run_job, "run one job and store its result")
    job.add_argument(
        "name", choices=JOBS, metavar="NAME", help="see the command 'list'"
    )
    job.add_argument(
        "--set", action="append", default=[], help="a job's option, as in year=2020"
    )

    sql = add_command(
        "sql", _run_sql, "query hcp_master and prescriptions of an earlier run"
    )
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=50, help="how many rows to print")

    stream = add_command(
        "stream", _run_stream, "keep a table current from arriving Parquet files"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--once", action="store_true", help="stop when the inbox is worked off"
    )

    extract = add_command(
        "import", _run_import, "make a data folder from a bare Parquet extract"
    )
    extract.add_argument("extract")

    subparsers.add_parser("list", help="list the jobs").set_defaults(action=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in JOBS.items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rxlantern").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except (schemas.SchemaError, StageNotReadyError, InputChangedError) as error:
        raise SystemExit(f"rxlantern: {error}") from error
