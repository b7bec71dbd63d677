"""The command line: build or refresh the warehouse, run one query, or list the queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from starmart.catalog import QUERIES
from starmart.plans import ANALYSIS_YEAR
from starmart.plans.incremental.warehouse import IncrementalWarehouse
from starmart.plans.warehouse.build import build_warehouse
from starmart.plans.warehouse.receipts import control_totals
from starmart.plans.warehouse.reports import summary_metrics
from starmart.runtime.session import build_session
from starmart.sources.conventions import SourceConventions
from starmart.sources.extracts import Extracts

_READERS = {"csv": Extracts.from_csv, "parquet": Extracts.from_parquet}


def _build_command(options: argparse.Namespace) -> None:
    spark = build_session()
    conventions = SourceConventions(
        **{f.name: getattr(options, f.name) for f in fields(SourceConventions)}
    )
    extracts = _READERS[options.format](spark, options.input, conventions)
    warehouse = build_warehouse(
        extracts, options.output, options.year, options.validate
    )
    control_totals(spark, warehouse.outputs, warehouse.tally).show(truncate=False)
    if warehouse.checks is not None:
        warehouse.checks.show(truncate=False)
        payments_df = warehouse.tables.get("fact_payments")
        summary_metrics(
            warehouse.checks, options.year, warehouse.tally, payments_df
        ).show()


def _refresh_command(options: argparse.Namespace) -> None:
    spark = build_session()
    extracts = _READERS[options.format](spark, options.input)
    incremental_warehouse = IncrementalWarehouse(spark, options.output)
    warehouse = incremental_warehouse.refresh(extracts, options.delivery, options.year)
    warehouse.checks.show(truncate=False)


def _run_command(options: argparse.Namespace) -> None:
    query = QUERIES[options.query]
    query_options = {
        name: getattr(options, name) for name in ("year", "output", "share", "seed")
    }
    query_kwargs = {
        name: value for name, value in query_options.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.query} takes no --{min(unsupported)}")
    result_df = query(build_session(), options.input, **query_kwargs)
    if options.save:
        result_df.write.mode("errorifexists").parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)


def _list_command(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")


def _add_convention_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("another system's export")
    for flag, help_text in (
        ("text-id", "an id column that holds text, such as plan_id"),
        ("time-format", "a further time format, such as 'dd/MM/yyyy HH:mm'"),
        ("missing-marker", "a further text that means no value"),
    ):
        dest = f"{flag.replace('-', '_')}s"
        group.add_argument(
            f"--{flag}", dest=dest, action="append", default=[], help=help_text
        )
    group.add_argument("--infer-types", action="store_true", help="of unknown columns")
    group.add_argument(
        "--allow-sessions-without-start",
        dest="sessions_need_start",
        action="store_false",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    build = subparsers.add_parser(
        "build", help="build, check and report on the star schema"
    )
    build.add_argument("input", help="folder of extracts")
    build.add_argument("output", help="folder for tables, checks and reports")
    build.add_argument(
        "--format", choices=_READERS, default="csv", help="of the extracts"
    )
    build.add_argument(
        "--year", type=int, default=ANALYSIS_YEAR, help="year to report on"
    )
    build.add_argument(
        "--validate", action=argparse.BooleanOptionalAction, default=True
    )
    _add_convention_arguments(build)
    build.set_defaults(command=_build_command)

    refresh = subparsers.add_parser(
        "refresh", help="apply one delivery to a stored warehouse"
    )
    refresh.add_argument(
        "input", help="folder of the delivery's extracts and the code lists"
    )
    refresh.add_argument("output", help="folder of the stored warehouse")
    refresh.add_argument(
        "delivery", type=int, help="the delivery's number, counted from 1"
    )
    refresh.add_argument(
        "--format", choices=_READERS, default="csv", help="of the extracts"
    )
    refresh.add_argument(
        "--year", type=int, default=ANALYSIS_YEAR, help="year to report on"
    )
    refresh.set_defaults(command=_refresh_command)

    run = subparsers.add_parser("run", help="run one query")
    run.add_argument(
        "query", choices=QUERIES, metavar="query", help="see the list command"
    )
    run.add_argument("input", help="folder of Parquet extracts")
    run.add_argument("--year", type=int, help="for a query about one year")
    run.add_argument("--output", help="for a query that keeps tables or a checkpoint")
    run.add_argument("--share", type=float, help="of the users, for the sample")
    run.add_argument("--seed", type=int, help="for the sample")
    run.add_argument("--save", help="new folder for the result, as Parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to show if not saved")
    run.set_defaults(command=_run_command)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_command
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse `arguments` (default: `sys.argv[1:]`) and run the selected command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    options.command(options)
