"""Command-line interface for listing and running queries and jobs."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pantrylens.plans.catalog import Catalog
from pantrylens.plans.refresh import DASHBOARD_PAGES
from pantrylens.plans.registry import all_queries
from pantrylens.session import get_session
from pantrylens.sources import exports
from pantrylens.sources.readers import FORMATS, MissingTableError, SchemaError
from pantrylens.sources.store import Store

_EXPORTERS = {
    "parquet": exports.export_parquet,
    "csv": exports.export_csv,
    "json": exports.export_json,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    queries = all_queries()
    if args.command == "list":
        for name, query in queries.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    if args.name not in queries:
        parser.error(f"there is no query named {args.name}; see the list command")
    if args.save and not args.output:
        parser.error("--save needs --output")
    query = queries[args.name]
    try:
        query_kwargs = _build_query_kwargs(query, args.set, args.output)
    except ValueError as error:
        parser.error(str(error))

    spark = get_session(args.master)
    store = Store(spark, args.store) if args.store else None
    catalog = Catalog(spark, args.sources, store, args.format, query in DASHBOARD_PAGES)
    try:
        result = query(spark, catalog, **query_kwargs)
    except (MissingTableError, SchemaError) as error:
        print(f"pantrylens: {error}", file=sys.stderr)
        return 1
    if args.save:
        result = _EXPORTERS[args.save](result, f"{args.output}/results", args.name)
    result.show(args.rows, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pantrylens", description="Food-insecurity analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe every query and job")
    run = commands.add_parser("run", help="run a query or job and show its first rows")
    run.add_argument("name")
    run.add_argument("--sources", metavar="DIR", help="folder of delivered tables")
    run.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of the sources"
    )
    run.add_argument("--store", metavar="DIR", help="use the core tables of this store")
    run.add_argument(
        "--output", metavar="DIR", help="folder for whatever the job writes"
    )
    run.add_argument(
        "--save", choices=list(_EXPORTERS), help="write the result to OUTPUT/results"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, as text or JSON; may be repeated",
    )
    run.add_argument("--rows", type=int, default=25, help="how many rows to show")
    run.add_argument("--master", help="Spark master, when not run through spark-submit")
    return parser


def _build_query_kwargs(
    query: Callable, settings: Sequence[str], output_dir: str | None
) -> dict[str, Any]:
    """Build kwargs for ``query``. JSON objects override fields of dataclass defaults (weights)."""
    params = dict(list(inspect.signature(query).parameters.items())[2:])
    kwargs: dict[str, Any] = (
        {"output_dir": output_dir} if "output_dir" in params else {}
    )
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in params:
            raise ValueError(
                f"{query.__name__} has no parameter {name}; it takes {list(params)}"
            )
        default = params[name].default
        is_string = params[name].annotation.startswith("str")
        try:
            value = raw_value if is_string else json.loads(raw_value)
            is_dataclass = dataclasses.is_dataclass(default)
            kwargs[name] = (
                dataclasses.replace(default, **value) if is_dataclass else value
            )
        except (ValueError, TypeError) as error:
            raise ValueError(f"cannot read {setting}: {error}") from error
    return kwargs
