"""Command-line interface for running refresh jobs, streaming jobs and queries.

A job that rejects its input or fails a quality check exits with status 1, so a scheduler can stop.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartlake.catalog import Query, all_queries
from cartlake.errors import BadInputError, MissingInputError, QualityError
from cartlake.jobs import full_refresh, holidays, ingest, layers, retention
from cartlake.jobs.portuguese import create_portuguese_views
from cartlake.session import build_session
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.schemas import CSV_DATASETS
from cartlake.streaming import wiring


def _get_input_paths(args: argparse.Namespace) -> dict[str, str]:
    return {
        dataset: f"{args.landing}/{getattr(args, dataset)}" for dataset in CSV_DATASETS
    }


def _create_lakehouse(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(
        spark, args.lakehouse, args.prefix, args.format, args.bucketed, args.monthly
    )


def _run_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest.refresh_bronze(
        _get_input_paths(args), _create_lakehouse(spark, args), args.sample
    ).show(truncate=False)


def _run_holidays(spark: SparkSession, args: argparse.Namespace) -> None:
    checks = holidays.refresh_holidays(
        args.holiday_url, _create_lakehouse(spark, args), *args.years
    )
    checks.show(truncate=False)


def _run_quality_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    lakehouse = _create_lakehouse(spark, args)
    layers.validate_bronze(lakehouse, lakehouse).orderBy("rule_no").show(truncate=False)


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    lakehouse = _create_lakehouse(spark, args)
    layers.refresh_silver(lakehouse, lakehouse).orderBy("check_no").show(truncate=False)


def _run_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    lakehouse = _create_lakehouse(spark, args)
    layers.refresh_gold(lakehouse, lakehouse).orderBy("check_no").show(truncate=False)
    if args.portuguese_views:
        create_portuguese_views(lakehouse)


def _run_all_layers(spark: SparkSession, args: argparse.Namespace) -> None:
    steps = full_refresh.refresh_all(
        _get_input_paths(args),
        args.holiday_url,
        _create_lakehouse(spark, args),
        sample_limit=args.sample,
        first_year=args.years[0],
        last_year=args.years[1],
        resume=args.resume,
        stop_after=args.stop_after,
    )
    print(f"Rebuilt: {', '.join(steps) or 'nothing'}")


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    staging_dir = _create_lakehouse(spark, args).path("_staging")
    staged = ingest.stage_csv(spark, args.path, args.table, staging_dir, args.limit)
    print(f"Staged {staged.row_count} rows at {staged.path}")


def _run_register(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest.register_staged(
        _create_lakehouse(spark, args), args.path, args.table, args.namespace
    )


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    erased_accounts = retention.erase_inactive_shoppers(
        _create_lakehouse(spark, args), args.inactive_since
    )
    print(f"Erased {erased_accounts.count()} accounts")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    batch_bytes = args.batch_mb and args.batch_mb * 1024 * 1024
    wiring.run_stream_job(
        args.name, spark, args.data_dir, args.root, args.every, args.final, batch_bytes
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = all_queries()[args.name](spark, args.data_dir, **dict(args.options))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _get_string_parameters(query: Query) -> list[str]:
    parameters = list(inspect.signature(query).parameters.values())[2:]
    return [param.name for param in parameters if param.annotation in (str, str | None)]


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    lakehouse_parser = argparse.ArgumentParser(add_help=False)
    lakehouse_parser.add_argument(
        "--lakehouse", required=True, help="root folder of the lakehouse"
    )
    lakehouse_parser.add_argument(
        "--prefix", default="", help="prefix of the catalog namespaces"
    )
    lakehouse_parser.add_argument(
        "--format", default="parquet", help="file format of the tables"
    )
    lakehouse_parser.add_argument(
        "--bucketed", action="store_true", help="bucket the silver orders by id"
    )
    lakehouse_parser.add_argument(
        "--monthly", action="store_true", help="divide the order fact by month"
    )

    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--landing", required=True, help="root folder of the CSV files"
    )
    for dataset in CSV_DATASETS:
        option = "--" + dataset.replace("_", "-")
        csv_parser.add_argument(
            option, default=dataset, help="file or folder under the landing root"
        )
    csv_parser.add_argument(
        "--sample", type=int, help="load only this many orders, with related rows"
    )

    holiday_parser = argparse.ArgumentParser(add_help=False)
    holiday_parser.add_argument(
        "--holiday-url", required=True, help="address with {year} in it"
    )
    years = (holidays.FIRST_YEAR, holidays.LAST_YEAR)
    holiday_parser.add_argument(
        "--years", type=int, nargs=2, default=years, metavar=("FIRST", "LAST")
    )

    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    commands = {}
    for name, action, parents, summary in (
        (
            "bronze",
            _run_bronze,
            [lakehouse_parser, csv_parser],
            "load the CSV files into bronze",
        ),
        (
            "holidays",
            _run_holidays,
            [lakehouse_parser, holiday_parser],
            "load the holidays into bronze",
        ),
        ("silver", _silver, [lakehouse_parser], "rebuild silver from bronze"),
        ("gold", _run_gold, [lakehouse_parser], "rebuild gold from silver"),
        (
            "all",
            _run_all_layers,
            [lakehouse_parser, csv_parser, holiday_parser],
            "run the four steps above in order",
        ),
        (
            "gate",
            _run_quality_gate,
            [lakehouse_parser],
            "apply the silver rules to every bronze row",
        ),
        (
            "stage",
            _run_stage,
            [lakehouse_parser],
            "stage any CSV files as all-text Parquet",
        ),
        (
            "register",
            _run_register,
            [lakehouse_parser],
            "publish Parquet data as an all-text table",
        ),
        (
            "erase",
            _run_erase,
            [lakehouse_parser],
            "erase the accounts of long-inactive shoppers",
        ),
        (
            "stream",
            _run_stream,
            [],
            "run a streaming job on a data folder that receives files",
        ),
        ("query", _run_query, [], "run a query on a data folder"),
        ("list", None, [], "list the queries"),
    ):
        commands[name] = subparsers.add_parser(name, parents=parents, help=summary)
        commands[name].set_defaults(action=action)
    commands["gold"].add_argument(
        "--portuguese-views",
        action="store_true",
        help="add views with Portuguese names",
    )
    commands["all"].add_argument(
        "--resume", action="store_true", help="go on with the latest run"
    )
    commands["all"].add_argument(
        "--stop-after", choices=full_refresh.STEPS, default="gold"
    )
    for name in ("stage", "register"):
        commands[name].add_argument("path")
        commands[name].add_argument("table")
    commands["stage"].add_argument(
        "--limit", type=int, help="stage only the first records"
    )
    commands["register"].add_argument("--namespace", default="bronze")
    commands["erase"].add_argument("--inactive-since", required=True, metavar="DATE")
    commands["stream"].add_argument("name", choices=wiring.JOBS)
    commands["stream"].add_argument("data_dir")
    commands["stream"].add_argument(
        "root", help="folder of the job's output and progress"
    )
    commands["stream"].add_argument(
        "--batch-mb", type=int, help="most input of one micro-batch"
    )
    run_mode_group = commands["stream"].add_mutually_exclusive_group()
    run_mode_group.add_argument(
        "--every", help="keep running, such as every '1 minute'"
    )
    run_mode_group.add_argument(
        "--final", action="store_true", help="the feeds have ended; stop waiting"
    )
    commands["query"].add_argument("name", choices=all_queries(), metavar="name")
    commands["query"].add_argument("data_dir")
    commands["query"].add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    commands["query"].add_argument(
        "--set",
        dest="options",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="set a text parameter of the query, such as its month or cutoff",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "query":
        allowed_params = _get_string_parameters(all_queries()[args.name])
        if any(name not in allowed_params for name, _ in args.options):
            parser.error(
                f"{args.name} lets you set: {', '.join(allowed_params) or 'nothing'}"
            )
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (MissingInputError, BadInputError, QualityError) as error:
        print(f"cartlake: {error}", file=sys.stderr)
        return 1
    return 0
