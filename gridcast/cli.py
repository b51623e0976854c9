"""Command-line interface: `train`, `score` and `maintain` for models, `list` and `run` for other jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from gridcast import plans, streaming
from gridcast.functions.dates import ISO_PATTERN
from gridcast.models import recipes
from gridcast.operators.reshape import union_all
from gridcast.plans.maintenance import RETENTION, maintain_run_store
from gridcast.plans.publishing import TABLE_NAMES
from gridcast.plans.training import EXPERIMENT, score_with_run
from gridcast.plans.winner_job import run_winner_job
from gridcast.session import build_session
from gridcast.sources.csv_files import feature_sources, read_csv_sources
from gridcast.tracking.store import RunStore


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in the job packages whose first parameters are `(spark, data_dir)`."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_job
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gridcast").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _train(options: argparse.Namespace) -> None:
    models = [
        (recipes.logistic_regression(options.c), options.logistic_table),
        (recipes.random_forest(options.trees, options.depth), options.forest_table),
        (recipes.boosted_trees(), options.boosted_table),
    ]
    report = run_winner_job(
        build_session(),
        options.sources,
        options.schema,
        options.experiment,
        options.store,
        [recipe for recipe, table in models if table],
        table_names={recipe.model_name: table for recipe, table in models if table},
        table_format=options.table_format,
        date_patterns=options.date_patterns,
        match_null_ids=options.match_null_ids,
        multiline=options.multiline,
    )
    for summary in (report.stages, report.comparison, report.verification):
        summary.show()


def _score(options: argparse.Namespace) -> None:
    spark = build_session()
    sources = read_csv_sources(spark, options.sources, multiline=options.multiline)
    tables = feature_sources(sources, options.date_patterns)
    score_with_run(
        RunStore(spark, options.store), options.run_id, tables
    ).write.parquet(options.save)


def _maintain(options: argparse.Namespace) -> None:
    spark = build_session()
    predictions = union_all(
        spark.table(table).select("run_id") for table in options.predictions
    )
    maintain_run_store(
        spark, options.store, predictions, timedelta(days=options.days)
    ).show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = find_jobs().get(options.job)
    if job is None:
        raise SystemExit(f"There is no job named {options.job}; `list` shows them all")
    output_kwargs = {
        name: vars(options)[name]
        for name in ("output_dir", "schema")
        if vars(options)[name]
    }
    for name in output_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no --{name.replace('_', '-')}")
    result = job(build_session(), options.data, **output_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--sources", required=True, help="folder of the five CSV tables"
    )
    csv_parser.add_argument(
        "--store", required=True, help="root folder of the run store"
    )
    csv_parser.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        help="whether fields hold line breaks; by default a scan finds out",
    )
    csv_parser.add_argument(
        "--date-patterns",
        nargs="+",
        default=[ISO_PATTERN],
        help="how birth dates may be written",
    )
    parser = argparse.ArgumentParser(
        prog="gridcast", description="Race-winner prediction on Spark."
    )
    commands = parser.add_subparsers(required=True)

    train = commands.add_parser(
        "train", parents=[csv_parser], help="train, record and publish the models"
    )
    train.add_argument(
        "--schema", required=True, help="catalog schema of the prediction tables"
    )
    train.add_argument(
        "--experiment", default=EXPERIMENT, help="name of the experiment"
    )
    train.add_argument(
        "--c", type=float, default=1.0, help="inverse strength of the logistic penalty"
    )
    train.add_argument(
        "--trees", type=int, default=300, help="number of trees in the forest"
    )
    train.add_argument("--depth", type=int, default=15, help="greatest depth of a tree")
    train.add_argument(
        "--logistic-table",
        default=TABLE_NAMES[recipes.LOGISTIC],
        help="empty to skip it",
    )
    train.add_argument(
        "--forest-table", default=TABLE_NAMES[recipes.FOREST], help="empty to skip it"
    )
    train.add_argument(
        "--boosted-table",
        help="also train boosted trees, and publish them to this table",
    )
    train.add_argument(
        "--table-format", default="parquet", help="format of the prediction tables"
    )
    train.add_argument(
        "--match-null-ids", action="store_true", help="let null ids join each other"
    )
    train.set_defaults(command=_train)

    score = commands.add_parser(
        "score", parents=[csv_parser], help="score entries with a recorded model"
    )
    score.add_argument("--run-id", required=True, help="the run whose model to load")
    score.add_argument(
        "--save", required=True, help="new Parquet folder for the scores"
    )
    score.set_defaults(command=_score)

    maintain = commands.add_parser(
        "maintain", help="archive old broken runs and compact a run store"
    )
    maintain.add_argument("--store", required=True, help="root folder of the run store")
    maintain.add_argument(
        "--predictions", nargs="+", required=True, help="tables whose runs must stay"
    )
    maintain.add_argument(
        "--days", type=float, default=RETENTION.days, help="how long broken runs stay"
    )
    maintain.set_defaults(command=_maintain)

    commands.add_parser(
        "list", help="describe the jobs that `run` offers"
    ).set_defaults(command=_list)

    run = commands.add_parser("run", help="run one job over a folder of Parquet tables")
    run.add_argument("job", help="a name that `list` shows")
    run.add_argument(
        "--data", required=True, help="folder of the tables, or the root of a run store"
    )
    run.add_argument(
        "--output-dir", help="where a job that keeps tables or runs stores them"
    )
    run.add_argument(
        "--schema", help="catalog schema, for a job that publishes predictions"
    )
    run.add_argument(
        "--save",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    run.set_defaults(command=_run)
    return parser
