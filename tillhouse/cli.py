"""Run the scheduled jobs and ready-made queries from a shell or through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.refresh import refresh_lakehouse
from tillhouse.jobs.workflow import run_workflow
from tillhouse.plans import analysis, metrics, model, quality, reports, retrieval
from tillhouse.settings import (
    get_configured_encoder,
    get_configured_model,
    session_builder,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.customers import update_customers
from tillhouse.streaming.rejection_alerts import update_rejection_alerts
from tillhouse.streaming.return_profiles import update_return_profiles
from tillhouse.streaming.revenue import update_revenue
from tillhouse.streaming.sales_lines import update_sales_lines

STREAMING_TABLES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "customers": update_customers,
    "rejection_alerts": update_rejection_alerts,
    "return_profiles": update_return_profiles,
    "revenue": update_revenue,
    "sales_lines": update_sales_lines,
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``tillhouse.plans``, keyed by name."""
    return {
        name: query_fn
        for module in (quality, model, metrics, analysis, retrieval, reports)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in get_builtin_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    result = _run_command(session_builder().getOrCreate(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=80)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "refresh":
            return refresh_lakehouse(spark, args.landing, args.warehouse)
        case "workflow":
            return run_workflow(
                spark,
                args.landing,
                args.warehouse,
                spark.read.parquet(args.questions),
                model=get_configured_model(spark),
                encoder=get_configured_encoder(spark),
            )
        case "update":
            return STREAMING_TABLES[args.table](Warehouse(spark, args.warehouse))
        case "sql":
            Warehouse(spark, args.warehouse).register()
            return spark.sql(args.statement)
        case _:
            return get_builtin_queries()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, help_text: str, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        subparser.add_argument(
            "--output", metavar="PATH", help="write the result here as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="rows to show without --output"
        )
        return subparser

    add_command(
        "refresh", "load new files and update every table", "landing", "warehouse"
    )
    add_command(
        "workflow",
        "refresh, then write the four reports",
        "landing",
        "warehouse",
        "questions",
    )
    update_parser = add_command(
        "update", "apply new raw rows to a live table", "warehouse"
    )
    update_parser.add_argument("table", choices=STREAMING_TABLES)
    add_command("sql", "run SQL over the warehouse's tables", "warehouse").add_argument(
        "statement"
    )
    query_parser = add_command(
        "query", "run a ready-made query over a folder of raw tables", "data"
    )
    query_parser.add_argument("name", choices=get_builtin_queries(), metavar="NAME")
    return parser
