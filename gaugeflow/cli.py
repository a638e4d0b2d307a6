"""The command line: `python -m gaugeflow COMMAND`, or the same arguments after `spark-submit gaugeflow/__main__.py`."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas
from gaugeflow.jobs import catalog, classify, ingest, scoring, training
from gaugeflow.ml import logs
from gaugeflow.ml.forest import Forest
from gaugeflow.ml.scoring import TAG_MODES, Scoring
from gaugeflow.plans import checks, task_list
from gaugeflow.plans.bus_input import BusIngest
from gaugeflow.plans.config import Config, ConfigError, ForestSource
from gaugeflow.plans.launch import launch
from gaugeflow.plans.nodes import WiringError
from gaugeflow.plans.standard_nodes import build_core_registry
from gaugeflow.session import build_session
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sources.measurements import Measurements
from gaugeflow.sources.scan import ScopeError
from gaugeflow.sources.tables import Source
from gaugeflow.streaming.run import UNTIL_CAUGHT_UP, Pace

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if it refuses a configuration or finds problems in a task list."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(args.log_level)
    if args.command is None:
        for name, job in catalog.discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        _save_or_show(
            args.command(
                SparkSession.getActiveSession() or build_session("gaugeflow"), args
            ),
            args,
        )
    except (ConfigError, ScopeError, WiringError, checks.TaskListError) as problem:
        _save_or_show(getattr(problem, "report", None), args)
        print(f"error: {problem}", file=sys.stderr)
        return 1
    return 0


def _launch(spark: SparkSession, args: Namespace) -> None:
    """Run the tasks of a JSON configuration side by side."""
    launch(spark, Config.read(spark, args.config), args.output, args.state, _pace(args))


def _band(spark: SparkSession, args: Namespace) -> None:
    """Store the sensor points that are outside the normal band."""
    classify.run_band_classifier(
        spark, args.input, args.output, args.state, _pace(args)
    )


def _sensor_flow(spark: SparkSession, args: Namespace) -> None:
    """Store raw sensor messages as points, and the points outside the band as alerts."""
    ingest.run_sensor_flow(spark, args.input, args.output, args.state, _pace(args))


def _bus_ingest(spark: SparkSession, args: Namespace) -> None:
    """Store bus messages as typed points: all of them, or what the subscribers of an interface table receive."""
    interfaces = (
        Source(args.interfaces, schemas.BUS_INTERFACES).read(spark)
        if args.interfaces
        else None
    )
    settings = BusIngest(
        args.db,
        args.rp,
        args.batch_size,
        args.batch_timeout,
        interfaces,
        args.stats_interval,
    )
    settings.run(
        spark, args.input, args.output, args.state, args.keep_running, args.more_to_come
    )


def _forest(spark: SparkSession, args: Namespace) -> None:
    """Train or load the forest, and store a prediction for each machine log."""
    forest = ForestSource(args.model, args.training_table, args.training_csv)
    options = Scoring(tags=args.tags, profiling=args.profiling, on_bad=args.on_bad)
    scoring.run_forest_task(
        spark, args.input, args.output, args.state, forest, options, _pace(args)
    )


def _task_list(spark: SparkSession, args: Namespace) -> None:
    """Run the per-point tasks of a stored task list over mixed points."""
    tasks = Source(args.tasks, schemas.TASK_LIST).read(spark)
    points = Source(args.input, schemas.MIXED_POINTS)
    task_list.run_task_list(spark, tasks, points, args.output, args.state, _pace(args))


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the keys of a stored task list, or its wiring if the bus interfaces are given."""
    tasks = Source(args.tasks, schemas.TASK_LIST).read(spark)
    if args.interfaces is None:
        return checks.require_valid_tasks(checks.validate_required_keys(tasks))
    interfaces = Source(args.interfaces, schemas.BUS_INTERFACES).read(spark)
    return checks.require_valid_tasks(
        checks.validate_wiring(tasks, interfaces, build_core_registry())
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the forest on a folder of CSV files and save it."""
    return training.train_from_csv(spark, args.csv_folder, args.model)


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score stored machine logs with a saved forest, replacing the predictions of an earlier backfill."""
    machine_logs = Source(args.input, schemas.MACHINE_LOGS).read(spark)
    return scoring.backfill(
        machine_logs, Forest.load(spark, args.model), Outputs(spark, args.output)
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the stored measurements of an output folder by their exact names."""
    return Measurements(spark, args.output).sql(args.statement, args.db, args.rp)


def _job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one job on a data folder."""
    return catalog.discover_jobs()[args.name](spark, args.data_dir)


def _pace(args: Namespace) -> Pace:
    if args.max_files or args.max_bytes:
        return Pace(args.interval, args.max_files, args.max_bytes, args.more_to_come)
    return replace(
        UNTIL_CAUGHT_UP, interval=args.interval, more_to_come=args.more_to_come
    )


def _save_or_show(result: DataFrame | None, args: Namespace) -> None:
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=80)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="gaugeflow", description="Anomaly detection on plant telemetry."
    )
    parser.add_argument("--log-level", default="INFO")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the jobs.").set_defaults(command=None)

    resumed = ArgumentParser(add_help=False)
    resumed.add_argument(
        "--more-to-come",
        action="store_true",
        help="leave the last windows open for the next run",
    )
    paced = ArgumentParser(add_help=False, parents=[resumed])
    paced.add_argument(
        "--interval", help="keep running and look for new files this often, such as 10s"
    )
    bound = paced.add_mutually_exclusive_group()
    bound.add_argument("--max-files", type=int, help="the most files in one batch")
    bound.add_argument(
        "--max-bytes", type=int, help="the most bytes of input in one batch"
    )
    shown = ArgumentParser(add_help=False)
    shown.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    shown.add_argument("--rows", type=int, default=50, help="how many rows to show")

    def add(
        command: Command, positional: str, *shared: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=shared
        )
        added.set_defaults(command=command)
        for argument in positional.split():
            added.add_argument(argument)
        return added

    add(_launch, "config output state", paced)
    add(_band, "input output state", paced)
    add(_sensor_flow, "input output state", paced)
    add(_task_list, "tasks input output state", paced)
    add(_train, "csv_folder model", shown)
    add(_backfill, "model input output", shown)
    add(_check, "tasks", shown).add_argument("--interfaces")

    bus = add(_bus_ingest, "input output state", resumed)
    defaults = BusIngest()
    bus.add_argument("--db", default=defaults.db)
    bus.add_argument("--rp", default=defaults.rp)
    bus.add_argument("--batch-size", type=int, default=defaults.batch_size)
    bus.add_argument("--batch-timeout", default=defaults.batch_timeout)
    bus.add_argument(
        "--interfaces",
        help="a table of bus interfaces, whose subscribers say what is stored",
    )
    bus.add_argument(
        "--stats-interval",
        help="store the counters as statistics points this often, such as 10s",
    )
    bus.add_argument("--keep-running", action="store_true")

    forest = add(_forest, "input output state", paced)
    for origin in ("--model", "--training-table", "--training-csv"):
        forest.add_argument(origin)
    forest.add_argument("--tags", choices=TAG_MODES, default="own")
    forest.add_argument("--on-bad", choices=logs.BAD_RECORD_MODES, default="quarantine")
    forest.add_argument("--profiling", action="store_true")

    sql = add(_sql, "output statement", shown)
    sql.add_argument("--db", default=schemas.SENSOR_DB)
    sql.add_argument("--rp", default=schemas.DEFAULT_RP)

    job = add(_job, "", shown)
    job.add_argument("name", choices=catalog.discover_jobs(), metavar="name")
    job.add_argument("data_dir")
    return parser
