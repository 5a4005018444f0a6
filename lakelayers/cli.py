"""The command line, for a scheduler or a person: refresh and monitor a lake, or look into its data."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import lakelayers.queries
from lakelayers.functions.rule_names import CHECKED_LAYERS
from lakelayers.operators import suggestions
from lakelayers.operators.latest import DEFAULT_SEQUENCE
from lakelayers.plans.lake import Lake
from lakelayers.plans.load import REFRESHABLE_LAYERS, TableLoad
from lakelayers.plans.monitor import MonitorSpec
from lakelayers.plans.run import run
from lakelayers.plans.spec import TableSpec
from lakelayers.sources.landing import DELIVERY_COLUMNS


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of ``lakelayers.queries``, by name."""
    queries = {}
    for found in pkgutil.iter_modules(lakelayers.queries.__path__):
        if found.name != "inputs":
            module = importlib.import_module(f"lakelayers.queries.{found.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, or the one that the process was started with."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakelayers").setLevel(logging.INFO)
    arguments.command(arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakelayers", description=lakelayers.__doc__)
    commands = parser.add_subparsers(required=True, dest="mode")
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--root", required=True, help="the lake's folder or URI")
    lake.add_argument(
        "--schema", required=True, help="the catalog schema to publish to"
    )

    tables = argparse.ArgumentParser(add_help=False, parents=[lake])
    tables.add_argument(
        "--tables",
        default="lakelayers.plans.ledger:TABLES",
        help="MODULE:NAME of the definitions",
    )
    tables.add_argument(
        "--only", nargs="+", metavar="TABLE", help="take just these tables"
    )

    refresh = commands.add_parser(
        "default", parents=[tables], help="refresh the registered tables"
    )
    refresh.add_argument(
        "--layers", nargs="+", choices=REFRESHABLE_LAYERS, default=CHECKED_LAYERS
    )
    refresh.add_argument(
        "--full",
        action="store_true",
        help="reload from the landing files that are there now",
    )
    refresh.add_argument(
        "--concurrency", type=int, default=8, help="tables to refresh at a time"
    )
    refresh.set_defaults(command=_refresh)

    compact = commands.add_parser(
        "compact",
        parents=[tables],
        help="free the raw tables of old, overwritten changes",
    )
    compact.add_argument(
        "--up-to", required=True, help="the sequence value after which all changes stay"
    )
    compact.set_defaults(command=_compact)

    monitor = commands.add_parser(
        "monitoring", parents=[lake], help="rebuild the daily quality report"
    )
    monitor.add_argument(
        "--jobs", nargs="+", default=CHECKED_LAYERS, help="the jobs whose logs are read"
    )
    monitor.add_argument(
        "--log-path",
        help="where the logs are, with {job_id} for a job, if not in the lake",
    )
    monitor.add_argument(
        "--log-format",
        default=MonitorSpec.log_format,
        help="the data source that reads them",
    )
    monitor.add_argument(
        "--event-type",
        default=MonitorSpec.event_type,
        help="the events that carry rule results",
    )
    monitor.set_defaults(command=_monitor)

    live = commands.add_parser(
        "live", parents=[lake], help="update the live monitoring tables from new events"
    )
    live.set_defaults(command=_follow)

    query = commands.add_parser("query", help="run a named query")
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="the folder that holds the tables as NAME.parquet"
    )
    query.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    query.set_defaults(command=_query)

    suggest = commands.add_parser(
        "suggest", help="propose a definition for a new table from its Parquet files"
    )
    suggest.add_argument("table")
    suggest.add_argument("--files", required=True, help="the table's landing folder")
    suggest.add_argument(
        "--sequence",
        default=DEFAULT_SEQUENCE,
        help="the column that orders a key's versions",
    )
    suggest.set_defaults(command=_suggest)

    commands.add_parser("list", help="list the named queries").set_defaults(
        command=_list
    )
    return parser


def _tables(arguments: argparse.Namespace) -> Sequence[TableSpec]:
    tables: Sequence[TableSpec] = pkgutil.resolve_name(arguments.tables)
    if arguments.only:
        if unknown := set(arguments.only) - {spec.name for spec in tables}:
            raise SystemExit(
                f"not registered in {arguments.tables}: {', '.join(sorted(unknown))}"
            )
        tables = [spec for spec in tables if spec.name in arguments.only]
    return tables


def _refresh(arguments: argparse.Namespace) -> None:
    options = {
        "layers": arguments.layers,
        "full": arguments.full,
        "concurrency": arguments.concurrency,
    }
    run(_lake(arguments), "default", _tables(arguments), **options)


def _compact(arguments: argparse.Namespace) -> None:
    for spec in _tables(arguments):
        TableLoad(_lake(arguments), spec).compact(arguments.up_to)


def _monitor(arguments: argparse.Namespace) -> None:
    monitor = MonitorSpec(
        job_ids=arguments.jobs,
        event_type=arguments.event_type,
        log_path=arguments.log_path,
        log_format=arguments.log_format,
    )
    run(_lake(arguments), "monitoring", monitor=monitor)


def _follow(arguments: argparse.Namespace) -> None:
    run(_lake(arguments), "live")


def _query(arguments: argparse.Namespace) -> None:
    result = named_queries()[arguments.name](_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=100)


def _suggest(arguments: argparse.Namespace) -> None:
    landed = _session().read.parquet(
        arguments.files, mergeSchema=True, recursiveFileLookup=True
    )
    proposed = suggestions.suggest(landed.drop(*DELIVERY_COLUMNS), arguments.sequence)
    print(suggestions.as_definition(arguments.table, proposed, arguments.sequence))


def _list(_: argparse.Namespace) -> None:
    for name, function in named_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _lake(arguments: argparse.Namespace) -> Lake:
    return Lake(_session(), arguments.root, arguments.schema)


def _session() -> SparkSession:
    """Master, storage credentials and catalog come from the cluster's own configuration."""
    return SparkSession.builder.appName("lakelayers").getOrCreate()
